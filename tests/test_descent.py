"""Compare vectorized tree traversal (64 rows at a time) with a row-wise reference implementation."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from duebook.risk.descent import TreeTraversal, node_order_by_level


def reference_leaf_indices(split_results, split_indices, levels):
    nodes = np.ones(split_results.shape[1], int)
    for _ in range(levels):
        nodes = 2 * nodes + split_results[split_indices[nodes], np.arange(len(nodes))]
    return nodes - 2**levels


@pytest.mark.parametrize("rows", [1, 64, 1001])
@pytest.mark.parametrize("levels", [0, 1, 8, 9])
def test_leaf_indices_match_row_wise_traversal(rows, levels):
    rng = np.random.default_rng(levels)
    split_results = rng.random((40, rows)) < 0.5
    traversal = TreeTraversal([split_results[:7], split_results[7:]], rows, levels)
    for split_indices in rng.integers(40, size=(3, 2**levels)):
        leaf_indices = traversal.places(
            [split_indices[order] for order in node_order_by_level(levels)]
        )
        assert (
            leaf_indices.tolist()
            == reference_leaf_indices(split_results, split_indices, levels).tolist()
        )


def test_deep_tree_peak_memory_is_well_below_one_bit_per_row_per_node():
    rng = np.random.default_rng(0)
    rows = 10_001
    levels = 12
    split_results = rng.random((40, rows)) < 0.5
    split_indices = rng.integers(-1, 40, size=2**levels)
    tracemalloc.start()
    leaf_indices = TreeTraversal([split_results], rows, levels).places(
        [split_indices[order] for order in node_order_by_level(levels)]
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        leaf_indices.tolist()
        == reference_leaf_indices(split_results, split_indices, levels).tolist()
    )
    assert 8 * peak_bytes < rows * 2**levels / 4
