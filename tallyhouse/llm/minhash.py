"""Near-duplicate document detection using MinHash LSH over word shingles.

1. Compute a MinHash sketch of each text map-side. Texts with identical shingle sets become one node.
2. Assign nodes to LSH buckets by band. Each bucket yields a star of candidate edges around one center,
   so the candidate count is linear in the bucket size. Verify the edges on the full shingle sets.
3. A member that is not similar to its center may still be similar to another member. In buckets that
   still span several clusters, compare members outside the largest cluster with the others in
   bounded tiles, using a prefilter with no false negatives. Verify the pairs that pass.

The resulting clusters are the connected components of all similar pairs that share a bucket,
regardless of which centers were chosen.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import shingles
from tallyhouse.llm.clusters import find_clusters
from tallyhouse.llm.tasks import map_text_batches
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.staging import (
    release,
    hash_repartition,
    stage,
    stage_with_metrics,
    temporary_stages,
)

#: Approximate number of bucket members per block in the pairwise prefilter.
BLOCK_SIZE = 256

#: Approximate number of star leaves per verification chunk. Each chunk gets a copy of the center's text.
STAR_CHUNK_SIZE = 32

_COARSE_WORDS = shingles.MIN_BITMAP_WORDS

#: Replaces a null id so that it sorts last.
_NULL_ID_SENTINEL = 2**63 - 1

#: Composite row key, unique except for exact duplicates. Neither part is ever null.
_ROW_KEY = (
    f"coalesce(bigint(doc_id), {_NULL_ID_SENTINEL}) AS id_key",
    "xxhash64(text) AS text_key",
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding parameters.

    Two texts match if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``percent`` percent. The number of bands, each of ``band_size`` hashes, is chosen so that a pair
    exactly at the threshold shares no bucket with probability at most ``miss_rate``.
    """

    percent: int = 80
    width: int = 5
    band_size: int = 6
    miss_rate: float = 1e-5

    @property
    def bands(self) -> int:
        band_miss_rate = 1 - (self.percent / 100) ** self.band_size
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )


def near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its component's smallest id).

    A null or empty text has no shingles and forms its own component. Rows with duplicate ids are
    compared independently by text. Rows with a null id are included, but ``component_id`` is null only
    if the component has no other id. Other columns are ignored, and empty input returns no rows.
    """
    return _with_canonical_keys(docs, similarity).selectExpr(
        "doc_id",
        "n_shingles",
        f"nullif(keeper.id_key, {_NULL_ID_SENTINEL}) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the smallest id in each component found by :func:`near_duplicates`.

    Rows with the same id and text are deduplicated. Rows without words are always kept.
    """
    join_keys = ["id_key", "text_key"]
    duplicate_keys, metrics = stage_with_metrics(
        _with_canonical_keys(docs, similarity)
        .filter("n_shingles > 0")
        .groupBy(*join_keys, F.expr("keeper = struct(id_key, text_key) AS is_kept"))
        .count()
        .filter("count > 1 OR NOT is_kept"),
        repeated=F.count_if("is_kept"),
    )
    rows = docs.selectExpr("struct(*) AS row", *_ROW_KEY)
    deduplicated = lookup(
        rows, duplicate_keys.select(join_keys), join_keys, "anti", wide_rows=True
    ).select("row")
    if metrics["repeated"]:
        duplicates = lookup(
            rows,
            duplicate_keys.filter("is_kept").select(join_keys),
            join_keys,
            "semi",
            wide_rows=True,
        )
        canonical_rows = duplicates.groupBy(join_keys).agg(
            F.expr("min_by(row, to_json(row)) AS row")
        )
        deduplicated = deduplicated.union(canonical_rows.select("row"))
    return deduplicated.select("row.*")


def _with_canonical_keys(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, key and ``keeper`` (its component's smallest key)."""
    keyed_docs = docs.selectExpr("bigint(doc_id) AS doc_id", *_ROW_KEY, "text")
    row_key = F.struct("id_key", "text_key")
    with temporary_stages() as keep:
        sketches = stage(_compute_sketches(keyed_docs, similarity))
        nodes = stage(
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(
                F.min(row_key).alias("first"),
                F.count("*").alias("copies"),
                F.first("buckets").alias("buckets"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        clustered = nodes.join(
            _cluster_nodes(nodes, keyed_docs, similarity), "node", "left"
        ).selectExpr(
            "digest",
            "first",
            "coalesce(cluster, if(copies > 1, node, NULL)) AS cluster",
        )
        clustered = stage(clustered.filter("cluster IS NOT NULL"))
        canonical_keys = stage(
            clustered.groupBy("cluster").agg(F.min("first").alias("keeper"))
        )
        keys_by_digest = lookup(clustered, canonical_keys, "cluster").select(
            "digest", "keeper"
        )
        rows = lookup(sketches.drop("buckets"), keys_by_digest, "digest").drop("digest")
        return keep(stage(rows.withColumn("keeper", F.coalesce("keeper", row_key))))


def _cluster_nodes(
    nodes: DataFrame, keyed_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``cluster`` of each ``node`` that has a verified edge."""
    members = stage(_shared_buckets(nodes))
    texts = _stage_node_texts(
        nodes.join(members.select("node").distinct(), "node"), keyed_docs
    )
    star_edges = members.filter("node <> center").select("center", "node", "size")
    clusters = find_clusters(_verify_candidates(star_edges, texts, similarity))
    candidates = _find_cross_cluster_candidates(members, clusters, texts, similarity)
    return find_clusters(
        _verify_candidates(candidates, texts, similarity).union(
            clusters.filter("node <> cluster")
        )
    )


def _compute_sketches(keyed_docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replace each text with its shingle set's size, 128-bit ``digest`` and LSH ``buckets``."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = shingles.shingle_sets(batch["text"], similarity.width)
            signatures = shingles.minhash_signatures(
                shingle_sets, similarity.bands * similarity.band_size
            )
            buckets = shingles.band_buckets(signatures, similarity.bands)
            yield (
                batch.drop_columns("text")
                .append_column(
                    "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
                )
                .append_column(
                    "digest",
                    pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
                )
                .append_column("buckets", pa.array(list(buckets), pa.list_(pa.int64())))
            )

    sketch_schema = "n_shingles long, digest binary, buckets array<long>"
    return map_text_batches(
        keyed_docs,
        sketch_batches,
        f"doc_id long, id_key long, text_key long, {sketch_schema}",
    )


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of each multi-node ``bucket``, with the bucket's ``size`` and ``center``.

    The center is the member with the most copies, since the others most likely derive from it.
    """
    entries = nodes.selectExpr("node", "copies", "explode(buckets) AS bucket")
    priority = "copies + shiftrightunsigned(xxhash64(bucket, node), 40) / pow(2, 24)"
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.expr(f"max_by(node, {priority}) AS center")
    )
    shared_buckets = stage(buckets.filter("size > 1"))
    return lookup(entries.drop("copies"), shared_buckets, "bucket", "inner")


def _stage_node_texts(nodes: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    """Stage one ``text`` per ``node`` to avoid rescanning the corpus."""
    node_keys, key_metrics = stage_with_metrics(
        nodes.select("node", "first.*"), rows=F.count("*")
    )
    texts = lookup(
        keyed_docs, node_keys, ["id_key", "text_key"], "inner", wide_rows=True
    )
    texts, text_metrics = stage_with_metrics(
        texts.select("node", "text"), rows=F.count("*")
    )
    if text_metrics == key_metrics:
        return texts
    deduplicated = stage(texts.dropDuplicates(["node"]))
    release(texts)
    return deduplicated


def _chunk_id(count: str, size: int) -> Column:
    """Return a node's chunk id when ``count`` nodes are hashed into chunks of roughly ``size``."""
    return F.expr(f"pmod(xxhash64(node), {count} div {size} + 1)")


def _explode_chunk_ids(count: str, size: int) -> Column:
    return F.expr(f"explode(sequence(0, {count} div {size}))")


def _verify_candidates(
    edges: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate edges that meet the Jaccard threshold, as columns ``a`` and ``b``.

    Each input edge connects a ``center`` to a ``node`` and carries its star's ``size``. Stars are
    split into chunks of consecutive rows with the center's text first, so a task holds one center
    at a time and a large star is spread across many tasks.
    """

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        center_shingles = None
        for batch in batches:
            shingle_sets = shingles.shingle_sets(batch["text"], similarity.width)
            is_match = np.zeros(len(shingle_sets), bool)
            for i, is_leaf in enumerate(batch["is_leaf"].to_pylist()):
                if is_leaf:
                    intersection_size = shingles.intersection_size(
                        shingle_sets[i], center_shingles
                    )
                    union_size = (
                        len(shingle_sets[i]) + len(center_shingles) - intersection_size
                    )
                    is_match[i] = (
                        100 * intersection_size >= similarity.percent * union_size
                    )
                else:
                    center_shingles = shingle_sets[i]
            yield pa.record_batch({"a": batch["center"], "b": batch["node"]}).filter(
                is_match
            )

    chunk_keys = ["center", "arm"]
    chunk_members = (
        edges.groupBy("center", "node")
        .agg(_chunk_id("max(size)", STAR_CHUNK_SIZE).alias("arm"))
        .selectExpr(*chunk_keys, "explode(array(center, node)) AS node")
        .distinct()
    )
    chunk_texts = lookup(texts, stage(chunk_members), "node", "inner", wide_rows=True)
    chunks = hash_repartition(
        chunk_texts.withColumn("is_leaf", F.expr("node <> center")), *chunk_keys
    )
    return map_text_batches(
        chunks.sortWithinPartitions(*chunk_keys, "is_leaf"),
        verify_batches,
        "a long, b long",
    )


def _find_cross_cluster_candidates(
    members: DataFrame,
    clusters: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return edges between potentially similar leaves that share a bucket but not a cluster."""
    leaves = members.filter("size > 2 AND node <> center").join(
        clusters, "node", "left"
    )
    leaves = stage(
        leaves.selectExpr("bucket", "node", "coalesce(cluster, node) AS cluster")
    )
    multi_cluster_buckets = stage(
        leaves.groupBy("bucket", "cluster")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max_by(cluster, count) AS largest"),
            F.expr("sum(count) AS leaves"),
            F.expr("sum(count) - max(count) AS strays"),
        )
        .filter("strays > 0")
    )
    leaves = stage(lookup(leaves, multi_cluster_buckets, "bucket", "inner"))
    leaf_nodes = stage(leaves.select("node").distinct())
    bitmaps = stage(
        _bitmaps(lookup(texts, leaf_nodes, "node", "semi", wide_rows=True), similarity)
    )

    leaves_with_bitmaps = leaves.join(bitmaps, "node")
    columns = ["bucket", "node", "cluster", "largest", "strays", "n", "coarse", "fine"]
    minority_leaves = leaves_with_bitmaps.filter("cluster <> largest").select(
        *columns,
        _chunk_id("strays", BLOCK_SIZE).alias("stray_block"),
        _explode_chunk_ids("leaves", BLOCK_SIZE).alias("leaf_block"),
    )
    all_leaves = leaves_with_bitmaps.select(
        *columns,
        _explode_chunk_ids("strays", BLOCK_SIZE).alias("stray_block"),
        _chunk_id("leaves", BLOCK_SIZE).alias("leaf_block"),
    )
    tile_keys = ["bucket", "stray_block", "leaf_block"]
    return (
        hash_repartition(minority_leaves, *tile_keys)
        .alias("one")
        .join(
            hash_repartition(all_leaves, *tile_keys).alias("other").hint("merge"),
            tile_keys,
        )
        .filter("one.cluster <> other.cluster")
        .filter("one.node < other.node OR other.cluster = other.largest")
        .filter(_may_be_similar(similarity.percent))
        .selectExpr("other.node AS center", "one.node AS node", "one.strays AS size")
    )


def _bitmaps(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each node's shingle count ``n``, parity bitmap ``fine`` and XOR-folded bitmap ``coarse``."""

    def compute_bitmaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = shingles.shingle_sets(batch["text"], similarity.width)
            fine = list(map(shingles.parity_bitmap, shingle_sets))
            coarse = [
                np.bitwise_xor.reduce(bitmap.reshape(-1, _COARSE_WORDS))
                for bitmap in fine
            ]
            columns = [batch["node"], list(map(len, shingle_sets)), coarse, fine]
            yield pa.record_batch(columns, names=["node", "n", "coarse", "fine"])

    return map_text_batches(
        texts,
        compute_bitmaps,
        "node long, n long, coarse array<long>, fine array<long>",
    )


def _may_be_similar(percent: int) -> str:
    """Build a SQL prefilter on the sizes and bitmaps of ``one`` and ``other``, cheapest check first."""

    def within_threshold(distance: str) -> str:
        return f"({distance}) * {100 + percent} <= (one.n + other.n) * {100 - percent}"

    coarse_distances = [
        f"bit_count(one.coarse[{i}] ^ other.coarse[{i}])" for i in range(_COARSE_WORDS)
    ]
    width = "least(size(one.fine), size(other.fine))"
    upper_half = (
        f"coalesce(get(one.fine, at + {width}), get(other.fine, at + {width}), 0)"
    )
    word_distance = f"bit_count(one.fine[at] ^ other.fine[at] ^ {upper_half})"
    fine_distance = f"aggregate(sequence(0, {width} - 1), 0L, (total, at) -> total + {word_distance})"
    widths_compatible = f"size(one.fine) + size(other.fine) <= 3 * {width}"
    lower_bounds = [
        "abs(one.n - other.n)",
        " + ".join(coarse_distances),
        f"if({widths_compatible}, {fine_distance}, 0)",
    ]
    return " AND ".join(map(within_threshold, lower_bounds))
