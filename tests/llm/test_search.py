"""Test top-k vector search against a brute-force reference."""

import numpy as np
import pytest

from tallyhouse.llm.kd_tree import NO_ID, NO_SCORE, KDTree
from tallyhouse.llm.search import top_k
from tallyhouse.session import create_small_dataframe
from tests.helpers import assert_rows

SCHEMA = "vec_id long, embedding array<long>"


def brute_force_search(queries: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        )
        results += [
            (query_id, rank, neighbor_id, -score)
            for rank, (score, neighbor_id) in enumerate(scored[:k], start=1)
        ]
    return results


@pytest.mark.parametrize("largest", [2, 100, 10**9])
def test_kd_tree_is_exact_with_ties_and_beyond_double_precision(largest):
    points = np.random.default_rng(1).integers(-largest, largest, (500, 5))
    ids = np.random.default_rng(2).permutation(500)
    thresholds = np.full(20, NO_SCORE), np.full(20, NO_ID)
    actual = KDTree(ids, points, leaf_size=8).search(
        ids[:20], points[:20], 7, *thresholds
    )
    rows = list(zip(ids.tolist(), points.tolist()))
    expected = [
        (query_id, neighbor_id, score)
        for query_id, _, neighbor_id, score in brute_force_search(rows[:20], rows, 7)
    ]
    assert list(zip(*(column.tolist() for column in actual))) == expected


def test_kd_tree_prunes_by_bounding_box_and_initial_threshold():
    points = np.random.default_rng(1).integers(-999, 999, (4000, 3))
    ids = np.arange(4000)
    tree = KDTree(ids, points, leaf_size=16)
    assert not len(
        tree.search(ids[:9], points[:9], 5, np.full(9, 10**7), np.full(9, 0))[0]
    )
    assert tree.scored == 0
    tree.search(ids[:9], points[:9], 5, np.full(9, NO_SCORE), np.full(9, NO_ID))
    assert tree.scored < 9 * 4000 / 5


def test_top_k_matches_brute_force_across_shards_with_edge_cases(spark):
    rows = list(enumerate(np.random.default_rng(1).integers(-3, 4, (200, 4)).tolist()))
    rows += [
        *[(300, [3, 3, 3, 3])] * 2,
        (400, [0, 0, 0, 0]),
        (500, [1]),
        (501, [2]),
        (600, [1, 2]),
    ]
    queries = [
        (vec_id, vector) for vec_id, vector in dict(rows).items() if vec_id % 4 == 0
    ]
    invalid_rows = [
        (None, [9, 9, 9, 9]),
        (700, None),
        (704, []),
        (708, [9, 9, 9, None]),
        (712, [2**40] * 4),
    ]
    queries_df = create_small_dataframe(
        spark, [*queries, *invalid_rows, (500, [7])], SCHEMA
    )
    corpus_df = create_small_dataframe(spark, rows + invalid_rows, SCHEMA).selectExpr(
        "*", "'mine' AS score"
    )
    assert_rows(
        top_k(queries_df, corpus_df, k=20, shard_size=20),
        brute_force_search(queries, rows, 20),
    )
