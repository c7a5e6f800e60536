"""A decision forest represented as a node table, the format used to import, store and score forests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from duebook.functions.sql import columns, literal
from duebook.operators.small import collect_bounded
from duebook.risk.descent import TreeTraversal, node_order_by_level
from duebook.risk.features import available_features, model_input_expr

NODE_COLUMNS = ("tree_no", "node_no", "feature", "threshold", "probability")

MAX_NODES = 2_000_000
MAX_INLINE_NODES = 2_000

# Probabilities are summed as integer multiples of 1 / _FIXED_POINT_SCALE, so their mean rounds exactly.
_FIXED_POINT_SCALE = 10**12

# Down to this depth, evaluating every split for the whole batch is faster than following each row's path.
_TOP_LEVELS = 9
_MAX_TOP_LEVEL_SPLITS = 4096


class _NodeArrays(NamedTuple):
    """Nodes as arrays, with features and children stored as indices. Where traversal stops, a node is its own child."""

    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    units: np.ndarray


@dataclass(frozen=True, eq=False)
class NodeForest:
    """A forest model that scores rows map-side, without a join or shuffle.

    ``nodes`` has the ``NODE_COLUMNS``. Node 1 is a tree's root, and node n has the children 2n (for
    values <= the threshold) and 2n + 1.

    Trees are evaluated on Arrow batches. An ``inline`` forest computes the same probabilities in a single SQL
    expression, which needs no Python on the executors but only compiles well up to a few thousand nodes.
    """

    nodes: pd.DataFrame
    inline: bool = False

    @classmethod
    def from_table(cls, nodes_df: DataFrame, inline: bool = False) -> NodeForest:
        return cls(
            collect_bounded(
                nodes_df.selectExpr(*NODE_COLUMNS), MAX_NODES, "the forest"
            ).to_pandas(),
            inline,
        )

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add ``probability``, the mean prediction across trees.

        Traversal stops at a node with an unknown feature or no threshold, or whose next child is missing.
        """
        feature_names = available_features(df)
        input_exprs = {f"_{name}": model_input_expr(name) for name in feature_names}
        if self.inline:
            total = _inline_forest_expr(
                self._steps(feature_names), self._roots, list(input_exprs)
            )
        else:
            total = self._walked(df, by_feature=False)[0]
        inputs_df = df.select("*", *columns(**input_exprs))
        return inputs_df.withColumn(
            "probability", total / (len(self._roots) * _FIXED_POINT_SCALE)
        ).drop(*input_exprs)

    def with_contributions(self, df: DataFrame) -> DataFrame:
        """Add ``base_score``, the mean root probability, and ``from_<feature>``, each feature's contribution.

        The change in probability at each split on the decision path is attributed to the split feature.
        Before rounding to six decimals, the base score and contributions sum to the row's probability.
        """
        root_total = int(_units(self.nodes.probability)[self._roots].sum())
        totals = {
            f"from_{name}": f"_credits[{i}]"
            for i, name in enumerate(available_features(df))
        }
        means = {
            name: _fixed_point_mean(total, len(self._roots))
            for name, total in {"base_score": f"{root_total}L", **totals}.items()
        }
        return df.withColumn("_credits", self._walked(df, by_feature=True)).select(
            *df.columns, *columns(**means)
        )

    @property
    def _roots(self) -> list[int]:
        roots = np.flatnonzero(self.nodes.node_no == 1).tolist()
        if not roots:
            raise ValueError("the forest has no tree with a root")
        return roots

    def _walked(self, df: DataFrame, by_feature: bool) -> Column:
        """Return an array column of fixed-point sums across trees: per-feature contributions or one probability total.

        Each batch traverses one tree at a time, which keeps that tree in the CPU cache.
        """
        feature_names = available_features(df)
        roots = self._roots
        depth = int(self.nodes.node_no.max()).bit_length() - 1
        # Compile fewer top levels for sparse trees, so the compiled arrays stay about the size of the forest.
        num_levels = (
            0
            if by_feature
            else min(depth, _TOP_LEVELS, (len(self.nodes) // len(roots)).bit_length())
        )
        node_arrays = self._steps(feature_names)
        # Broadcast at most MAX_NODES nodes, as plain arrays so that executors don't need this package installed.
        broadcast_arrays = df.sparkSession.sparkContext.broadcast(
            (*node_arrays, *_compile_top_levels(node_arrays, roots, num_levels))
        )

        @arrow_udf("array<bigint>")
        def score_batch(*inputs: pa.Array) -> pa.Array:
            (
                features,
                thresholds,
                children,
                scaled_probs,
                top_thresholds,
                splits_by_level,
                frontiers,
            ) = broadcast_arrays.value
            values = np.column_stack([column.to_numpy() for column in inputs])
            split_masks = (
                column.to_numpy() > cutoffs[:, None]
                for column, cutoffs in zip(inputs, top_thresholds)
            )
            traversal = TreeTraversal(split_masks, len(values), len(splits_by_level))
            row_offsets = np.arange(len(values)) * len(inputs)
            width = len(inputs) if by_feature else 1
            totals = np.zeros(len(values) * width, np.int64)
            for tree_idx, frontier in enumerate(frontiers):
                node_idx = frontier.take(
                    traversal.places([splits[tree_idx] for splits in splits_by_level])
                )
                for _ in range(depth - len(splits_by_level)):
                    value_idx = row_offsets + features.take(node_idx)
                    parent_idx = node_idx
                    node_idx = children.take(
                        2 * node_idx
                        + (values.take(value_idx) > thresholds.take(node_idx))
                    )
                    if by_feature:
                        totals[value_idx] += scaled_probs.take(
                            node_idx
                        ) - scaled_probs.take(parent_idx)
                if not by_feature:
                    totals += scaled_probs.take(node_idx)
            return pa.ListArray.from_arrays(
                np.arange(len(values) + 1, dtype=np.int32) * width, totals
            )

        return score_batch(*(expr(model_input_expr(name)) for name in feature_names))

    def _steps(self, feature_names: Sequence[str]) -> _NodeArrays:
        nodes = self.nodes
        feature_idx = pd.Index(feature_names).get_indexer(nodes.feature)
        is_split = (feature_idx >= 0) & nodes.threshold.notna().to_numpy()
        node_keys = pd.MultiIndex.from_arrays([nodes.tree_no, nodes.node_no])
        children = []
        for side in (0, 1):
            child_idx = node_keys.get_indexer(
                pd.MultiIndex.from_arrays([nodes.tree_no, 2 * nodes.node_no + side])
            )
            children.append(
                np.where(is_split & (child_idx >= 0), child_idx, np.arange(len(nodes)))
            )
        thresholds = nodes.threshold.to_numpy(float)
        return _NodeArrays(
            feature_idx.clip(min=0),
            thresholds,
            np.column_stack(children),
            _units(nodes.probability),
        )


def _compile_top_levels(
    node_arrays: _NodeArrays, roots: Sequence[int], num_levels: int
) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Compile the top ``num_levels`` of all trees for ``TreeTraversal``, or fewer if they have too many distinct splits.

    Returns the distinct thresholds per feature, the split indices per level and tree, and each tree's
    frontier (the nodes just below the compiled levels).
    """
    nodes_by_level = [np.array(roots)[:, None]]
    for _ in range(num_levels):
        nodes_by_level.append(
            node_arrays.children[nodes_by_level[-1]].reshape(len(roots), -1)
        )
    top_nodes = np.hstack(nodes_by_level)[:, : 2**num_levels - 1]
    # A node without a threshold is its own child, so any placeholder threshold works.
    thresholds = np.where(
        np.isnan(node_arrays.thresholds), np.inf, node_arrays.thresholds
    )
    splits = np.column_stack([node_arrays.features, thresholds])[top_nodes.ravel()]
    distinct_splits, split_idx = np.unique(splits, axis=0, return_inverse=True)
    if len(distinct_splits) > _MAX_TOP_LEVEL_SPLITS:
        return _compile_top_levels(node_arrays, roots, num_levels - 1)
    top_thresholds = [
        distinct_splits[distinct_splits[:, 0] == feature, 1]
        for feature in range(node_arrays.features.max() + 1)
    ]
    return (
        top_thresholds,
        [
            split_idx.reshape(top_nodes.shape).take(order - 1, axis=1)
            for order in node_order_by_level(num_levels)
        ],
        nodes_by_level[-1],
    )


def _units(probabilities: pd.Series) -> np.ndarray:
    return np.rint(probabilities.to_numpy() * _FIXED_POINT_SCALE).astype(np.int64)


def _fixed_point_mean(sum_expr: str, num_trees: int) -> str:
    """Build SQL for a fixed-point sum's mean to six decimals, rounding half away from zero in integer arithmetic."""
    divisor = num_trees * _FIXED_POINT_SCALE // 10**6
    return f"cast((2 * {sum_expr} + if({sum_expr} < 0, -1, 1) * {divisor}L) DIV {2 * divisor}L * 0.000001 AS decimal(9,6))"


def _inline_forest_expr(
    node_arrays: _NodeArrays, roots: Sequence[int], input_cols: Sequence[str]
) -> Column:
    """Compile the forest to nested SQL conditionals that are evaluated in the JVM."""

    def build_subtree_sql(node_idx: int) -> str:
        left, right = (
            (
                f"{node_arrays.units[node_idx]}L"
                if child == node_idx
                else build_subtree_sql(child)
            )
            for child in node_arrays.children[node_idx]
        )
        if left == right:
            return left
        return f"if({input_cols[node_arrays.features[node_idx]]} <= {literal(node_arrays.thresholds[node_idx])}, {left}, {right})"

    # Summing the trees with "+" would generate a single Java method too large for JIT compilation.
    return expr(
        f"aggregate(array({', '.join(map(build_subtree_sql, roots))}), 0L, (total, tree) -> total + tree)"
    )
