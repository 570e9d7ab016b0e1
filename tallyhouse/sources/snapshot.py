"""Reader for a data folder: a Parquet snapshot of the six raw tables and archives of later files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.feeds import Feed


@dataclass(frozen=True)
class Snapshot:
    """Reads ``<table>.parquet`` from one folder, always with an explicit schema."""

    spark: SparkSession
    folder: str

    def raw(self, feed: Feed) -> DataFrame:
        """Read a feed's raw table."""
        return self._read(feed.table, feed.schema)

    def extract_archive(self) -> DataFrame:
        """Read the archived lines of a later extract of all feeds."""
        schema = "feed string, file_name string, line_no bigint, line_text string"
        return self._read("extract_lines", schema)

    def drop_archive(self) -> DataFrame:
        """Read the archived lines of the sales files delivered since the snapshot."""
        schema = "file_name string, arrived_at timestamp_ntz, line_no bigint, line_text string"
        return self._read("sales_drop_lines", schema)

    def path(self, table: str) -> str:
        """Return the path of a table, which is a Parquet file or a folder of Parquet files."""
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
