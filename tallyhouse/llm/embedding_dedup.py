"""Exact near-duplicate search over embeddings, using int8 dot products with strict error bounds.

Identical vectors are deduplicated first. Each label's vectors are then split into blocks, and each
pair of blocks forms a tile. A tile computes dot products of its int8-quantized unit vectors. If
``e`` is the norm of a vector's quantization error, a dot product is off by at most
``e1 + e2 + e1 * e2``. This bound decides nearly all pairs; only those within it of the threshold
are recomputed in double precision. A tile emits a link count and a union-find root per vector
instead of the matching pairs.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.clusters import UnionFind, find_clusters
from tallyhouse.llm.expressions import is_finite_vector
from tallyhouse.llm.tasks import to_matrix, configure_executors
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.staging import hash_repartition, stage, temporary_stages

#: Tolerance for rounding error in single-precision arithmetic on the quantized codes.
_ROUNDING_TOLERANCE = 1e-5

#: Per-batch limit on dot products held in memory and on vector elements gathered for recomputation.
_MAX_MATRIX_CELLS = 1 << 20


class QuantizedVectors(NamedTuple):
    """Quantized matrix. Row ``i`` is within L2 distance ``errors[i]`` of ``codes[i] * scales[i]``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def quantize(unit_vectors: np.ndarray) -> QuantizedVectors:
    """Quantize unit vectors to int8 with one scale per vector."""
    scales = np.abs(unit_vectors).max(axis=1) / 127
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    return QuantizedVectors(
        codes, scales, np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
    )


def find_near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float, block_size: int = 4096
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` and ``component_id`` (the smallest reachable id) for each row.

    Two rows are linked if they have the same ``label`` and the cosine similarity of their
    ``embedding`` is at least ``min_cosine``, which must not exceed 1. A row is never linked if its
    label is null, or its vector is null, empty or zero or has a null or non-finite element. Vectors
    of different dimensions are never linked. Duplicate rows link to each other. Rows with a null id
    are included, but ``component_id`` is null only if the component has no other id. Other columns
    are ignored, and empty input produces no rows.

    Each vector is replicated to as many tiles as its label has blocks. For very large labels,
    increase ``block_size`` as long as two blocks still fit in a task's memory.
    """
    configure_executors(vectors.sparkSession)
    is_valid_vector = is_finite_vector("embedding") & F.exists(
        "embedding", lambda value: value != 0
    )
    digest = F.unhex(F.sha2(F.to_json(F.struct("label", "embedding")), 256))
    digest = F.when(F.isnotnull("label") & is_valid_vector, digest).alias("digest")
    with temporary_stages() as keep:
        hashed_vectors = stage(vectors.select("vec_id", "label", "embedding", digest))
        nodes = stage(
            hashed_vectors.filter("digest IS NOT NULL")
            .groupBy("digest", "label", F.size("embedding").alias("width"))
            .agg(
                F.first("embedding").alias("embedding"),
                F.min("vec_id").alias("first_id"),
                F.count("*").alias("copies"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        result = lookup(
            hashed_vectors, _linked_nodes(nodes, min_cosine, block_size), "digest"
        ).selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(smallest, vec_id) AS component_id",
        )
        return keep(stage(result))


def _linked_nodes(nodes: DataFrame, min_cosine: float, block_size: int) -> DataFrame:
    """Return each linked ``digest`` with its link count and its component's ``smallest`` id."""
    tile_results = stage(_compare_tiles(nodes, min_cosine, block_size))
    degrees = tile_results.groupBy("node").agg(F.sum("links").alias("links"))
    clusters = find_clusters(
        tile_results.selectExpr("node AS a", "root AS b").filter("a <> b")
    )
    linked = (
        nodes.join(degrees, "node", "left")
        .join(clusters, "node", "left")
        .selectExpr(
            "digest",
            "first_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(cluster, node) AS cluster",
        )
    )
    linked = stage(linked.filter("n_links > 0"))
    min_ids = stage(linked.groupBy("cluster").agg(F.min("first_id").alias("smallest")))
    return lookup(linked, min_ids, "cluster")


def _compare_tiles(nodes: DataFrame, min_cosine: float, block_size: int) -> DataFrame:
    """Return each linked ``node`` per tile, with its ``links`` (counting copies) and ``root``."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        ids, copies, blocks = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        side_indices = (
            np.flatnonzero(blocks == tile[side].to_numpy()) for side in ("low", "high")
        )
        degrees, roots = link_tile(
            to_matrix(tile["embedding"]), copies, *side_indices, min_cosine
        )
        return pa.table({"node": ids, "links": degrees, "root": ids[roots]}).filter(
            degrees > 0
        )

    group_keys = ["label", "width"]
    tile_keys = ["label", "width", "low", "high"]
    group_sizes = nodes.groupBy(group_keys).count().filter("count > 1")
    group_sizes = stage(
        group_sizes.selectExpr(*group_keys, f"ceil(count / {block_size}) AS blocks")
    )
    replicated = (
        lookup(nodes, group_sizes, group_keys, "inner")
        .withColumn("block", F.expr("pmod(xxhash64(digest), blocks)"))
        .withColumn("other", F.expr("explode(sequence(0, blocks - 1))"))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*tile_keys, "block", "node", "copies", "embedding")
    )
    tiles = hash_repartition(replicated, *tile_keys).groupBy(tile_keys)
    return tiles.applyInArrow(compare_tile, "node long, links long, root long")


def link_tile(
    vectors: np.ndarray,
    copies: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare two sets of rows and return each vector's link count and union-find root.

    The row indices ``left`` and ``right`` must be identical or disjoint. A link to a vector counts
    once for each of its ``copies``.
    """
    unit_vectors = vectors.astype(np.float64)
    unit_vectors /= np.abs(unit_vectors).max(axis=1, keepdims=True)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    codes, scales, errors = quantize(unit_vectors)
    # BLAS has no int8 matmul. Floats represent these integers and their dot products exactly.
    codes = codes.astype(np.float32 if codes.shape[1] * 127**2 < 2**24 else np.float64)
    right_codes = codes[right].T
    right_scales = scales[right].astype(np.float32)
    max_right_error = errors[right].max(initial=0)

    degrees = np.zeros(len(unit_vectors), np.int64)
    union_find = UnionFind(len(unit_vectors))
    is_diagonal = np.array_equal(left, right)
    for rows in np.array_split(left, len(left) * len(right) // _MAX_MATRIX_CELLS + 1):
        dot_products = (codes[rows] @ right_codes) * right_scales
        thresholds = min_cosine - _error_bound(errors[rows], max_right_error)
        i, j = np.nonzero(
            dot_products >= (thresholds / scales[rows]).astype(np.float32)[:, None]
        )
        if is_diagonal:
            i, j = np.stack([i, j])[:, rows[i] < right[j]]
        src, dst = rows[i], right[j]
        margins = dot_products[i, j] * scales[src] - min_cosine
        bounds = _error_bound(errors[src], errors[dst])
        is_link = margins > bounds
        undecided = np.flatnonzero(np.abs(margins) <= bounds)
        for pairs in np.array_split(
            undecided, len(undecided) * unit_vectors.shape[1] // _MAX_MATRIX_CELLS + 1
        ):
            is_link[pairs] = (unit_vectors[src[pairs]] * unit_vectors[dst[pairs]]).sum(
                axis=1
            ) >= min_cosine
        src, dst = src[is_link], dst[is_link]
        np.add.at(degrees, src, copies[dst])
        np.add.at(degrees, dst, copies[src])
        union_find.unite(src, dst)
    return degrees, union_find.roots


def _error_bound(left_error: np.ndarray, right_error: np.ndarray) -> np.ndarray:
    return left_error + right_error + left_error * right_error + _ROUNDING_TOLERANCE
