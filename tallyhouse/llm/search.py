"""Exact top-k search by inner product, with a KD-tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size, and each task
searches one shard for one block. Shards are searched in rounds that grow eightfold. After each round,
a query's current k-th result becomes the threshold for pruning bounding boxes and vectors in the
next. Each round therefore returns a small multiple of k rows per query, whatever its shard count.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.kd_tree import NO_ID, NO_SCORE, KDTree
from tallyhouse.llm.tasks import to_matrix, configure_executors
from tallyhouse.operators.staging import (
    release,
    hash_repartition,
    stage,
    stage_with_count,
    temporary_stages,
)

_WAVE_GROWTH_FACTOR = 8
_RESULT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)


def top_k(
    queries: DataFrame, vectors: DataFrame, k: int, shard_size: int = 32768
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``embedding``; other columns are ignored. The score is
    the inner product, with ties broken by ascending id. A query is compared with all vectors of the
    same dimension and a different id. ``shard_size`` is an approximate limit on shard and block size.

    Rows with null ids are dropped, as are vectors that are null, are empty, contain a null, or have a
    norm large enough to overflow a score. Duplicate rows in ``vectors`` are separate results, while
    queries are deduplicated by id, keeping the smallest vector. An empty input returns no rows.
    """
    configure_executors(vectors.sparkSession)
    with temporary_stages() as keep:
        query_df = _filter_valid_vectors(queries).groupBy(
            F.col("vec_id").alias("query_id")
        )
        query_df, query_count = stage_with_count(
            query_df.agg(F.min("embedding").alias("embedding"))
        )
        vectors, vector_count = stage_with_count(_filter_valid_vectors(vectors))
        # Split even a small search into enough (shard, block) pairs to use every core.
        min_splits = (
            math.isqrt(vectors.sparkSession.sparkContext.defaultParallelism) + 1
        )
        shards, blocks = (
            max(min_splits, -(-count // shard_size))
            for count in (vector_count, query_count)
        )

        results, next_shard = None, 0
        while next_shard < shards:
            shard_ids = range(
                next_shard, min(shards, max(1, next_shard * _WAVE_GROWTH_FACTOR))
            )
            matches = _search_shards(
                _with_score_thresholds(query_df, results, k),
                vectors,
                k,
                shard_ids,
                shards,
                blocks,
            )
            merged = stage(
                _rank_top_k(
                    matches.union(results.drop("rank")) if next_shard else matches, k
                )
            )
            if next_shard:
                release(results)
            results, next_shard = merged, shard_ids.stop
        return keep(results)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = "aggregate(embedding, 0D, (total, x) -> total + double(x) * x)"
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<long>")
    )
    return typed_df.filter(
        f"vec_id IS NOT NULL AND size(embedding) > 0 AND {squared_norm} < 9.2e18"
    )


def _with_score_thresholds(
    queries: DataFrame, results: DataFrame | None, k: int
) -> DataFrame:
    """Add the ``score`` and ``vec_id`` of each query's current k-th result, or nulls if it has none."""
    if results is None:
        return queries.selectExpr(
            "*", "bigint(NULL) AS vec_id", "bigint(NULL) AS score"
        )
    return queries.join(results.filter(f"rank = {k}").drop("rank"), "query_id", "left")


def _search_shards(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_ids: range,
    shards: int,
    blocks: int,
) -> DataFrame:
    """Return each query's top ``k`` matches that beat its threshold, for each shard in ``shard_ids``."""

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not (len(block) and len(shard)):
            return _RESULT_SCHEMA.empty_table()
        tree = KDTree(shard["vec_id"].to_numpy(), to_matrix(shard["embedding"]))
        thresholds = block["score"].fill_null(NO_SCORE), block["vec_id"].fill_null(
            NO_ID
        )
        query_arrays = block["query_id"].to_numpy(), to_matrix(block["embedding"])
        matches = tree.search(
            *query_arrays, k, *(threshold.to_numpy() for threshold in thresholds)
        )
        return pa.table(list(matches), schema=_RESULT_SCHEMA)

    keys = ["width", "shard", "block"]
    dimension_expr = "size(embedding) AS width"
    query_df = queries.selectExpr(
        "*",
        dimension_expr,
        f"explode(sequence({shard_ids[0]}L, {shard_ids[-1]}L)) AS shard",
        f"pmod(xxhash64(query_id), {blocks}) AS block",
    )
    vector_df = (
        vectors.selectExpr(
            "*", dimension_expr, f"pmod(xxhash64(vec_id), {shards}) AS shard"
        )
        .filter(F.col("shard").between(shard_ids[0], shard_ids[-1]))
        .selectExpr("*", f"explode(sequence(0L, {blocks - 1}L)) AS block")
    )
    cogrouped = (
        hash_repartition(query_df, *keys)
        .groupBy(keys)
        .cogroup(hash_repartition(vector_df, *keys).groupBy(keys))
    )
    return cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(f"rank <= {k}")
