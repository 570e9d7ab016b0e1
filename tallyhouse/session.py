"""Spark session setup and helpers for running actions concurrently."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI and tests. The library itself works with any session."""
    builder = (
        SparkSession.builder.appName("tallyhouse")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Recording the Python call site of each column costs more than building the column.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def with_settings(df: DataFrame, settings: Mapping[str, str | int]) -> DataFrame:
    """Bind ``df`` to a copy of its session, so that ``settings`` do not affect other queries."""
    session = df.sparkSession.newSession()
    for name, value in df.sparkSession.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    for name, value in settings.items():
        session.conf.set(name, value)
    return bind_to_session(df, session)


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Bind ``df`` to another session in the same application."""
    view_name = f"rows_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


@contextmanager
def started_together(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> Iterator[list[Future[T]]]:
    """Submit independent Spark actions concurrently so small jobs do not leave the cluster idle.

    Yields one future per action. Jobs still running when the context exits are cancelled.
    """
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex

    def run_tagged(action: Callable[[], T]) -> T:
        sc.addJobTag(job_tag)
        return action()

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_tagged), action
            )
            for action in actions
        ]
        try:
            yield futures
        finally:
            while not all(future.done() for future in futures):
                sc.cancelJobsWithTag(job_tag)
                wait(futures, timeout=0.2)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with started_together(spark, actions) as futures:
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
