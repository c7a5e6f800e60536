import math

import numpy as np
import pytest

from duebook.llm import queries
from duebook.llm.neighbours import build_index, find_nearest_neighbours, recall
from duebook.llm.vantage_tree import KnnSearch, VantagePointTree
from duebook.operators.small import create_local_df
from tests.helpers import assert_same_rows, get_data_dir
from tests.llm.corpus import read_sample_rows, add_conflicting_columns

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


def vectors(spark, rows):
    return add_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )


def brute_force_knn(rows: list[tuple], query_ids: range, k: int = 5) -> list[tuple]:
    unit_vectors = {
        vec_id: np.array(vector) / math.hypot(*vector) for vec_id, vector in rows
    }
    result = []
    for query_id in query_ids:
        ranked = sorted(
            (-math.fsum(unit_vectors[query_id] * vector), vec_id)
            for vec_id, vector in unit_vectors.items()
            if vec_id != query_id
        )
        result += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return result


def generate_low_rank_vectors(num_vectors: int, rank: int) -> np.ndarray:
    """Generate 32-dimensional vectors in a low-rank subspace so that tree pruning is effective."""
    rng = np.random.default_rng(rank)
    return rng.normal(size=(num_vectors, rank)) @ rng.normal(size=(rank, 32))


def test_unrelaxed_search_is_exact_with_many_duplicate_vectors(spark):
    points = generate_low_rank_vectors(900, 4)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    index = build_index(vectors(spark, rows), shard_bytes=60_000, leaf_size=4)
    result = find_nearest_neighbours(
        index, vectors(spark, rows[::20]), relaxation=1, block_bytes=4000
    )
    assert_same_rows(result.collect(), brute_force_knn(rows, range(0, 900, 20)))
    assert (
        max(len(tree.ids) // 8 for tree in index.trees.collect())
        < 1.3 * 900 / index.shards
    )


def test_results_are_independent_of_pass_count(spark):
    rows = list(enumerate(generate_low_rank_vectors(600, 8).tolist()))
    index = build_index(vectors(spark, rows), shard_bytes=60_000, leaf_size=4)
    query_df = vectors(spark, rows[::10] + rows[:1] * 30)
    single_pass, multi_pass = (
        find_nearest_neighbours(index, query_df, block_bytes=4000, blocks_per_pass=n)
        for n in (100, 2)
    )
    assert single_pass.count() == 60 * 5
    assert sorted(multi_pass.collect()) == sorted(single_pass.collect())


@pytest.mark.parametrize("spanned", [3, 8])
def test_relaxation_reduces_comparisons_within_approximation_bound(spanned):
    points = generate_low_rank_vectors(6000, spanned)
    tree = VantagePointTree.build(np.arange(6000), points, 16)
    exact, relaxed = (
        KnnSearch(tree, np.arange(200), points[:200], 5, factor) for factor in (1, 2)
    )
    assert relaxed.compared < exact.compared < 0.6 * 200 * 6000
    assert (np.sqrt(1 - relaxed.scores) <= 2 * np.sqrt(1 - exact.scores) + 1e-6).all()
    assert (
        np.mean(
            [
                np.isin(expected_ids, actual_ids)
                for expected_ids, actual_ids in zip(exact.ids, relaxed.ids)
            ]
        )
        >= 0.9
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [0.0, 1e-300]),
        (3, [0.0, 1e300]),
        (4, [1.0, 0.0, 0.0]),
    ]
    vectors_df = vectors(
        spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    expected = [
        (1, 1, 2, 0.0),
        (1, 2, 3, 0.0),
        (2, 1, 3, 1.0),
        (2, 2, 1, 0.0),
        (3, 1, 2, 1.0),
        (3, 2, 1, 0.0),
    ]
    assert_same_rows(
        find_nearest_neighbours(build_index(vectors_df), vectors_df).collect(), expected
    )


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(1, [1.0])])
    assert find_nearest_neighbours(build_index(empty_df), single_row_df).collect() == []
    assert find_nearest_neighbours(build_index(single_row_df), empty_df).collect() == []


def test_query_has_high_recall_against_brute_force(spark):
    rows = read_sample_rows("embeddings", "vec_id", "embedding", scale="sf0.1")
    exact = create_local_df(
        spark, brute_force_knn(rows, range(0, len(rows), 50)), RESULT_SCHEMA
    )
    result = queries.nearest_vectors(spark, get_data_dir("sf0.1"))
    assert result.dtypes == exact.dtypes and result.count() == exact.count()
    assert recall(result, exact) >= 0.9
    assert recall(exact.filter("rank > 1"), exact) == pytest.approx(0.8)
