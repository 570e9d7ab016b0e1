"""Skew-tolerant joins to dimension tables of any size."""

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.operators.staging import release, stage
from tallyhouse.sources import files

#: Row and file count limits for broadcasting a dimension, regardless of its size in bytes.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_FILES = 1000

#: Broadcast dimensions up to this size to avoid shuffling wide rows, such as free text.
WIDE_ROWS_BROADCAST_BYTES = 8 << 20

#: Broadcast dimensions up to this size to avoid shuffling a fact table.
FACTS_BROADCAST_BYTES = 32 << 20

#: Fraction of fact rows sampled to find the most referenced rows of a larger dimension.
USAGE_FRACTION = 0.05

#: Fraction of rows sampled to detect hot keys.
SAMPLE_FRACTION = 0.01

#: A key is hot if it would fill this fraction of a shuffle partition on its own ...
MIN_PARTITION_SHARE = 0.1

#: ... and it has at least this many rows in the sample.
MIN_SAMPLED_ROWS = 20

#: Maximum number of keys to salt. Any other key has at most a few thousandths of the rows.
MAX_SPREAD_KEYS = 1000

JoinKey = str | Sequence[str]


class HotKeySample:
    """Lazily detects the hot values of one or more join keys in a single sampling pass."""

    def __init__(self, rows: DataFrame, *keys: JoinKey):
        self._rows = rows
        self._hashes = [_key_hash(key) for key in keys]

    def frequent(self, key: JoinKey) -> list[int]:
        """Return the hashes of the join key's hot values."""
        position = self._hashes.index(_key_hash(key)) + 1
        return [row.value for row in self._frequent if row.place == position]

    @cached_property
    def _frequent(self) -> list[Row]:
        # The constant at position 0 counts every sampled row, so the top count is the sample size.
        keys = self._rows.selectExpr(f"array(0L, {', '.join(self._hashes)}) AS keys")
        sampled = keys.sample(SAMPLE_FRACTION, seed=1).selectExpr(
            "posexplode(keys) AS (place, value)"
        )
        counts = sampled.groupBy("place", "value").agg(F.count("*").alias("rows"))
        ranked = counts.filter(f"rows >= {MIN_SAMPLED_ROWS}").orderBy(F.desc("rows"))
        top_keys = ranked.take(MAX_SPREAD_KEYS + 1)
        min_share = MIN_PARTITION_SHARE / _shuffle_partitions(self._rows)
        return [row for row in top_keys if row.rows >= min_share * top_keys[0].rows]


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    on: JoinKey,
    how: str = "left",
    sample: HotKeySample | None = None,
    wide_rows: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``dimension`` that has one or a few rows per key.

    A dimension that passes :func:`fits_broadcast` is broadcast. Otherwise both sides are
    shuffled, with hot keys (including null) salted and their dimension rows replicated for
    each salt value. Either way, the result is the same as a plain join.

    ``how`` is left, inner, semi or anti. Pass a ``sample`` to reuse it across joins of the same
    table, or to detect hot keys from a cheaper DataFrame with the same keys.
    """
    join_keys = _key_columns(on)
    if fits_broadcast(dimension, wide_rows):
        return rows.join(F.broadcast(dimension), join_keys, how)

    hot_hashes = (sample or HotKeySample(rows, on)).frequent(on)
    if not hot_hashes:
        return rows.join(dimension, join_keys, how)

    is_hot_key = (
        f"{_key_hash(on)} IN ({', '.join(f'{value}L' for value in hot_hashes)})"
    )
    num_salts = _shuffle_partitions(rows)
    # Salting by partition ID also distributes identical rows and is stable across task retries.
    salt = f"if({is_hot_key}, spark_partition_id() % {num_salts}, 0) AS _salt"
    all_salts = f"explode(sequence(0, if({is_hot_key}, {num_salts - 1}, 0))) AS _salt"
    salted = rows.selectExpr("*", salt)
    replicated = dimension.selectExpr("*", all_salts)
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def lookup_with_partial_broadcast(
    facts: DataFrame, dimension: DataFrame, on: str, sample: HotKeySample | None = None
) -> DataFrame:
    """Run a left :func:`lookup` that minimizes shuffling of ``facts`` much larger than the dimension.

    If the dimension is too large to broadcast, only its most referenced rows are broadcast. Only
    the unmatched facts are shuffled, so the cost rises gradually as the dimension grows.
    """
    if fits_broadcast(dimension, allowance=FACTS_BROADCAST_BYTES):
        return facts.join(F.broadcast(dimension), on, "left")
    sample = sample or HotKeySample(facts, on)
    if _broadcast_threshold(dimension) > 0:
        hot_rows = _hot_dimension_rows(dimension, facts, on, MAX_BROADCAST_ROWS // 2)
        if fits_broadcast(hot_rows, allowance=FACTS_BROADCAST_BYTES):
            unmatched = facts.join(F.broadcast(hot_rows.select(on)), on, "anti")
            matched = facts.join(F.broadcast(hot_rows), on)
            return matched.unionByName(lookup(unmatched, dimension, on, sample=sample))
    return lookup(facts, dimension, on, sample=sample)


def _hot_dimension_rows(
    dimension: DataFrame, facts: DataFrame, on: str, max_keys: int
) -> DataFrame:
    """Stage and return the dimension rows for the most frequent keys in a sample of ``facts``."""
    key_counts = stage(
        facts.select(on)
        .sample(USAGE_FRACTION, seed=1)
        .groupBy(on)
        .agg(F.count("*").alias("uses"))
    )
    frequency_cutoff = 0
    for frequency, num_keys in sorted(
        key_counts.groupBy("uses").count().collect(), reverse=True
    ):
        max_keys -= num_keys
        if max_keys < 0:
            frequency_cutoff = frequency
            break
    hot_rows = stage(
        dimension.join(key_counts.filter(f"uses > {frequency_cutoff}"), on, "semi")
    )
    release(key_counts)
    return hot_rows


def fits_broadcast(
    dimension: DataFrame, wide_rows: bool = False, allowance: int = 0
) -> bool:
    """Return whether the Parquet columns that a DataFrame reads are small enough to broadcast.

    They must be within ``spark.sql.autoBroadcastJoinThreshold`` and, because Parquet can compress
    a row to a few bits, within ``MAX_BROADCAST_ROWS``. The estimate only holds if the DataFrame has
    no more rows than its input files; otherwise stage it first. Non-Parquet sources never qualify.
    Unless broadcasting is disabled, the byte limit is raised to at least ``allowance``, and to at
    least ``WIDE_ROWS_BROADCAST_BYTES`` if the other side of the join has ``wide_rows``.
    """
    spark = dimension.sparkSession
    max_bytes = _broadcast_threshold(dimension)
    if max_bytes <= 0:
        return False
    max_bytes = max(max_bytes, allowance, WIDE_ROWS_BROADCAST_BYTES if wide_rows else 0)

    total_bytes = total_rows = 0
    scans = dimension._jdf.queryExecution().sparkPlan().collectLeaves()
    for scan in map(scans.apply, range(scans.size())):
        if not scan.nodeName().startswith("Scan parquet"):
            return False
        paths = scan.relation().inputFiles()
        if len(paths) > MAX_BROADCAST_FILES:
            return False
        columns = {name.lower() for name in scan.requiredSchema().fieldNames()}
        for path in paths:
            num_bytes, num_rows = files.get_parquet_size(spark, path, columns)
            total_bytes = total_bytes + num_bytes
            total_rows = total_rows + num_rows
            if total_bytes > max_bytes or total_rows > MAX_BROADCAST_ROWS:
                return False
    return True


def _broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _key_columns(key: JoinKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _key_hash(key: JoinKey) -> str:
    # Cast to string so both sides hash to the same value even if their integer types differ.
    return "xxhash64({})".format(
        ", ".join(f"string(`{name}`)" for name in _key_columns(key))
    )


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def flag_key_exists(
    rows: DataFrame,
    parent: DataFrame,
    on: str,
    flag_col: str,
    sample: HotKeySample | None = None,
) -> DataFrame:
    """Add a boolean ``flag_col`` for whether the row's key exists in ``parent``; false for null keys."""
    parent_keys = parent.select(on).distinct().withColumn(flag_col, F.lit(True))
    return lookup(rows, parent_keys, on, sample=sample).fillna({flag_col: False})


def find_orphans(child: DataFrame, parent: DataFrame, on: str) -> DataFrame:
    """Return the rows of ``child`` whose key is null or missing from ``parent``."""
    return lookup(child, parent.select(on).distinct(), on, how="anti")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
