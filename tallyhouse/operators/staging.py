"""Helpers for materializing and partitioning intermediate results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import with_settings
from tallyhouse.sources import files

#: Target bytes per task and rows per shuffle partition for :func:`with_bounded_task_size`.
SMALL_TASK_BYTES = 16 << 20
SMALL_PARTITION_ROWS = 500_000

#: The scratch folder of each staged DataFrame that has not been released.
_scratch_folders: WeakKeyDictionary[DataFrame, files.ScratchFolder] = (
    WeakKeyDictionary()
)

#: The DataFrames staged in the innermost :func:`temporary_stages` block.
_temporary_stages: ContextVar[list[DataFrame]] = ContextVar("temporary stages")


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to Parquet and read the result back.

    Unlike a cache, the result survives executor loss and gives the planner accurate size
    statistics. It is retained until it is released or the application ends.
    """
    folder = files.ScratchFolder(rows.sparkSession)
    rows.write.parquet(f"{folder.path}/rows")
    staged = rows.sparkSession.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _scratch_folders[staged] = folder
    _temporary_stages.get([]).append(staged)
    return staged


def release(*dfs: DataFrame) -> None:
    """Delete the files of DataFrames returned by :func:`stage`. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _scratch_folders.pop(df, None):
            folder.remove()


@contextmanager
def temporary_stages() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release the block's staged DataFrames on exit. Yields a function to retain one of them."""
    outer_stages = _temporary_stages.get([])
    inner_stages = []

    def retain(staged: DataFrame) -> DataFrame:
        inner_stages.remove(staged)
        outer_stages.append(staged)
        return staged

    token = _temporary_stages.set(inner_stages)
    try:
        yield retain
    finally:
        _temporary_stages.reset(token)
        release(*inner_stages)


def stage_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Stage ``rows`` and compute the named aggregates over all rows in the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return stage(rows.observe(observation, *metric_exprs)), observation.get


def stage_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``rows`` and return the result with its row count."""
    staged, metrics = stage_with_metrics(rows, rows=F.count("*"))
    return staged, metrics["rows"]


def hash_repartition(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions ahead of compute-intensive work.

    The partition count is explicit because Spark would otherwise coalesce small partitions.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(num_partitions, *keys)


def with_bounded_task_size(rows: DataFrame) -> DataFrame:
    """Bind ``rows`` to a session where task count, rather than task size, grows with the data.

    Larger inputs then need no extra memory and do not spill. Shuffle files are deleted after each
    action; by default they accumulate until the driver runs garbage collection.
    Input splits are set by the session that opened the files, so use this one to get small splits.
    """
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    task_bytes = min(sql_conf.filesMaxPartitionBytes(), SMALL_TASK_BYTES)
    return with_settings(
        rows,
        {
            "spark.sql.files.maxPartitionBytes": task_bytes,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
            "spark.sql.shuffle.partitions": small_partitions(
                rows.sparkSession, rows.count()
            ),
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        },
    )


def small_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the session's shuffle partition count, increased if needed to limit partition size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        row_count // SMALL_PARTITION_ROWS,
    )


def with_pushdown_barrier(rows: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` through a single-row generator to block predicate pushdown.

    A pushed-down filter duplicates the expressions that define its columns. With several large
    ones, the generated method exceeds the JVM's JIT size limit and runs many times slower.
    """
    return rows.select(F.inline(F.array(F.struct(*columns))))
