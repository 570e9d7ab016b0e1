"""Partitioned writes that skip the sort by partition column."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tallyhouse.sources import files

#: Maximum concurrent partition writers per task. Beyond this, Spark sorts the remaining rows.
MAX_OPEN_FILES = 32


@contextmanager
def unsorted(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield ``rows`` in a session where each write task keeps one file open per partition.

    By default a task sorts its rows by partition, and spills them if they do not fit in memory.
    The setting is applied to a separate session so that concurrent writes are not affected.
    """
    spark = rows.sparkSession
    view = f"rows_{files.generate_unique_name()}"
    write_session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if write_session.conf.isModifiable(name):
            write_session.conf.set(name, value)
    write_session.conf.set("spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES)
    rows.createGlobalTempView(view)
    try:
        yield write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)
