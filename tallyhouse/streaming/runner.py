"""Helpers to read a landing folder as a stream and process all available input."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.staging import temporary_stages
from tallyhouse.sources.tables import Table

#: Micro-batch input limit per core. A backlog is split into separately committed batches.
BATCH_BYTES_PER_CORE = 256 * 2**20

#: Default state store settings, used unless the session overrides them.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

#: Serializes stream startup, which temporarily changes the session's settings.
_STREAM_START_LOCK = Lock()

#: Writes one micro-batch, given its data and batch ID. A batch may be replayed after a crash.
Sink = Callable[[DataFrame, int], None]


def get_landing_options(spark: SparkSession) -> dict[str, str]:
    """Return the file source options for streaming from a landing folder."""
    return {
        "recursiveFileLookup": "true",
        # By default Spark ignores a file that lands with a modification time over a week old.
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": str(
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        ),
    }


def stream_rows(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet files in a landing folder as a stream."""
    return (
        spark.readStream.schema(schema)
        .options(**get_landing_options(spark))
        .parquet(folder)
    )


def process_available(
    stream_df: DataFrame, sink: Sink, target: Table, output_mode: str
) -> None:
    """Process all input that has arrived since the last run for ``target``, then stop.

    Offsets and state are checkpointed in the target table's folder, so this can be called whenever
    the table needs refreshing. DataFrames staged by the sink are released after each batch.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages():
            sink(batch_df, batch_id)

    spark = stream_df.sparkSession
    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{target.folder}/_stream")
        .trigger(availableNow=True)
    )
    settings = {
        name: spark.conf.get(name, value) for name, value in _STATE_DEFAULTS.items()
    }
    # Every state partition is committed in every batch, and none are coalesced at runtime.
    settings["spark.sql.shuffle.partitions"] = str(
        spark.sparkContext.defaultParallelism
    )
    with _STREAM_START_LOCK, _override_settings(spark, settings):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregate(
    table: Table, aggregate_df: DataFrame, keys: Sequence[str]
) -> Table:
    """Upsert a streaming aggregate into a small table, such as a table of daily totals."""
    table.create(aggregate_df.schema)
    process_available(
        aggregate_df, lambda batch_df, _: table.upsert(batch_df, keys), table, "update"
    )
    return table


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A streaming query copies them when it starts."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
