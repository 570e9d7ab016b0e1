"""Sandbox loads: a temporary warehouse with archived deliveries restored to a landing zone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import drops, ingest
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources import archive, csv_files
from tallyhouse.sources.feeds import FEEDS, Feed
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.warehouse import Warehouse


class SandboxRun:
    """A sandbox warehouse that uses a data directory as its read-only source."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.snapshot = Snapshot(spark, data_dir)
        self.warehouse = Warehouse.sandbox(spark)

    def start_from_snapshot(self, feeds: Sequence[Feed] = FEEDS) -> None:
        """Initialize the feeds' bronze tables from the snapshot."""
        for feed in feeds:
            table = ingest.get_bronze_table(self.warehouse, feed)
            table.borrow(self.snapshot.path(feed.table), feed.schema)

    def land_extract(self, feeds: Sequence[Feed] = FEEDS) -> str:
        """Restore the feeds' archived files to the landing zone and return the extract root."""
        root = f"{self.warehouse.root}/landing/extract"
        archive.restore_extract(self.snapshot.extract_archive(), root, feeds)
        return root

    def land_drops(self) -> str:
        """Restore the archived sales drop files to a landing folder and return its path."""
        folder = f"{self.warehouse.root}/landing/drops"
        archive.restore_files(self.snapshot.drop_archive(), folder)
        return folder

    def well_formed_rows(self, feed: Feed) -> DataFrame:
        """Land a feed and return its well-formed rows without enforcing a reject limit."""
        spark = self.warehouse.spark
        try:
            parsed = ingest.read_feed(spark, feed, self.land_extract([feed]))
        except ingest.FeedMissingError:
            return create_small_dataframe(spark, [], feed.schema)
        return csv_files.get_accepted_rows(parsed, feed)

    def validated_drops(self) -> drops.ValidatedDrops:
        """Land and validate the archived sales drop files, using their recorded arrival times."""
        arrival_times = archive.get_arrival_times(self.snapshot.drop_archive())
        return drops.validate_drops(self.warehouse, self.land_drops(), arrival_times)
