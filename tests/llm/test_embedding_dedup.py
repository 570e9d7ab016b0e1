"""Test embedding deduplication against a double-precision all-pairs comparison."""

import numpy as np
import pytest

from tallyhouse.llm.embedding_dedup import (
    link_tile,
    find_near_duplicate_vectors,
    quantize,
)
from tallyhouse.session import create_small_dataframe
from tests.helpers import assert_rows
from tests.llm.made_up import find_connected_components

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(count: int, dim: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(5, dim))[rng.integers(5, size=count)]
    return (
        (centers + 0.3 * rng.normal(size=(count, dim)))
        .astype(np.float32)
        .astype(np.float64)
    )


def test_quantized_dot_products_are_within_error_bound():
    unit_vectors = normalize_vectors(
        np.random.default_rng(1).standard_cauchy((300, 16))
    )
    codes, scales, errors = quantize(unit_vectors)
    estimates = (codes * scales[:, None]) @ (codes * scales[:, None]).T
    assert codes.dtype == np.int8
    assert (
        np.abs(estimates - unit_vectors @ unit_vectors.T)
        <= np.outer(1 + errors, 1 + errors) - 1
    ).all()


@pytest.mark.parametrize("width", [2, 64, 1100])
def test_link_tile_counts_pairs_above_threshold_exactly(width):
    vectors = make_clustered_vectors(400, width)
    indices = np.arange(400)
    cosines = normalize_vectors(vectors) @ normalize_vectors(vectors).T
    for threshold in np.sort(cosines[0])[-30] + np.array([-1e-12, 1e-12]):
        neighbor_counts, _ = link_tile(
            vectors, np.ones(400, np.int64), indices, indices, threshold
        )
        assert (
            neighbor_counts.tolist()
            == ((cosines >= threshold).sum(axis=1) - 1).tolist()
        )


def test_finds_near_duplicates_across_blocks_with_skew_and_edge_cases(shuffling_spark):
    vectors = make_clustered_vectors(300, 8)
    vectors[::3] = vectors[0]
    labels = np.arange(300) % 2
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    components = find_connected_components(range(300), zip(*np.nonzero(adjacency)))
    rows = [(i, vectors[i].tolist(), int(labels[i])) for i in range(300)]
    expected = [(i, int(adjacency[i].sum()) - 1, components[i]) for i in range(300)]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    for vec_id, vector in enumerate(invalid_vectors * 2, start=1000):
        rows.append((vec_id, vector, 0))
        expected.append((vec_id, 0, vec_id))
    rows += [
        (400, [1.0], None),
        (401, [1.0], None),
        (402, [1.0], 0),
        (None, None, None),
    ]
    expected += [(400, 0, 400), (401, 0, 401), (402, 0, 402), (None, 0, None)]
    rows += [(500, [3e38, 3e38], 7), (500, [3e38, 3e38], 7), (None, [1e-40, 1e-40], 7)]
    expected += [(500, 2, 500), (500, 2, 500), (None, 2, 500)]

    vectors_df = create_small_dataframe(
        shuffling_spark, [(*row, "mine") for row in rows], SCHEMA
    )
    assert_rows(find_near_duplicate_vectors(vectors_df, 0.93, block_size=30), expected)
