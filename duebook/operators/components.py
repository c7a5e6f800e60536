"""Connected components of an undirected graph with orderable node IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duebook.functions.sql import columns
from duebook.operators.joins import lookup_join
from duebook.operators.lineage import checkpoint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each ``node`` to its ``component``, identified by its minimum node.

    Minimum nodes, including isolated nodes, are omitted because each is its own component ID.

    The graph is contracted with the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond". No task needs all the neighbours of a node.
    """
    edges_df = _canonicalize_edges(edges_df)
    while not _has_converged(edges_df):
        edges_df = _small_star(_large_star(edges_df))
    return edges_df.selectExpr("a AS node", "b AS component")


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the larger node ``a`` to the smaller node ``b``, and deduplicate."""
    return checkpoint(
        edges_df.filter("a <> b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("a").agg(*columns(lowest="min(b)"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup_join(
        edges_df, _min_neighbours(edges_df).withColumnRenamed("a", "b"), ["b"], "left"
    )
    return _canonicalize_edges(joined_df.selectExpr("a", "coalesce(lowest, b) AS b"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(edges_df, _min_neighbours(edges_df), ["a"])
    return _canonicalize_edges(
        joined_df.selectExpr("if(b = lowest, a, b) AS a", "lowest AS b")
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Check whether every node is either the root of a star or a leaf connected only to its root."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, a, true, b, false) AS (node, outgoing)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        *columns(points="any(outgoing)", degree="count(*)")
    )
    return degrees_df.filter("points AND degree > 1").isEmpty()
