"""Ingestion of a single CSV feed into its bronze table.

A feed is read and written once, without a shuffle: a single pass stages the next table version and
separates out the malformed lines. Validation then determines whether that version is published.
"""

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse import rules
from tallyhouse.sources import csv_files
from tallyhouse.sources.feeds import Feed
from tallyhouse.sources.tables import StagedVersion, Table
from tallyhouse.sources.warehouse import Warehouse


class FeedError(Exception):
    """A feed cannot be loaded. ``condition`` and ``sql_state`` give the cause, as in Spark errors."""

    condition: str
    sql_state: str


class FeedMissingError(FeedError):
    """The extract has no file for the feed."""

    condition, sql_state = "FEED_NOT_FOUND", "42K03"


class TooManyRejectsError(FeedError):
    """One of the feed's files exceeds the limit on malformed lines."""

    condition, sql_state = "TOO_MANY_REJECTS", "22000"


class HiddenFileError(FeedError):
    """One of the feed's files has a name that Spark treats as hidden, so the feed is incomplete."""

    condition, sql_state = "FILE_HIDDEN", "58030"


#: Exceptions a load can raise. Some task failures reach Python as raw Java errors.
LOAD_ERRORS = (FeedError, PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class StagedFeed:
    """A validated but unpublished feed. ``fault`` holds any error that prevents publishing."""

    feed: Feed
    table: Table
    rows: StagedVersion | None = None
    rejects: StagedVersion | None = None
    fault: Exception | None = None

    @property
    def rows_offered(self) -> int:
        return self.rows.row_count if self.rows else 0

    @property
    def rows_rejected(self) -> int:
        return self.rejects.row_count if self.rejects else 0

    def quarantine(self) -> None:
        """Overwrite the feed's quarantine table with the malformed lines."""
        if self.rejects:
            self.rejects.publish()

    def replace_table(self) -> None:
        """Overwrite the table with the valid rows and quarantine the malformed lines.

        If ``fault`` is set, truncate the table and raise the error, so that no stale rows from
        an earlier extract remain.
        """
        self.quarantine()
        if self.fault:
            self.table.truncate(self.feed.schema)
            raise self.fault
        self.rows.publish()


def get_bronze_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the table that holds a feed's raw rows."""
    return warehouse.table("bronze", feed.table)


def get_quarantine_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the table that holds the malformed lines from a feed's latest load."""
    return warehouse.table("quarantine", feed.table)


def read_feed(spark: SparkSession, feed: Feed, extract_root: str) -> DataFrame:
    """Parse a feed's extract files into typed rows, with a ``reason`` for each malformed line."""
    paths = csv_files.find_feed_paths(spark, feed, extract_root)
    if hidden_files := csv_files.find_hidden_files(spark, paths):
        raise HiddenFileError(
            f"{hidden_files[0]} of feed {feed.name} cannot be read under that name."
        )
    if not paths or not len(
        (lines := csv_files.read_lines(spark, paths))._jdf.inputFiles()
    ):
        raise FeedMissingError(
            f"No file for feed {feed.name} at {extract_root}/{feed.path}."
        )
    return csv_files.parse_lines(lines, feed)


def stage_feed(
    warehouse: Warehouse,
    feed: Feed,
    extract_root: str,
    max_rejects: int = rules.MAX_REJECTS_PER_FILE,
) -> StagedFeed:
    """Read and validate a feed without modifying any table. ``max_rejects`` applies per file."""
    table = get_bronze_table(warehouse, feed)
    try:
        parsed = csv_files.clear_valid_line_text(
            read_feed(warehouse.spark, feed, extract_root)
        )
        valid_rows, malformed = table.sift(parsed, "reason IS NULL", list(feed.columns))
    except LOAD_ERRORS as error:
        return StagedFeed(feed, table, fault=error)

    rejects = get_quarantine_table(warehouse, feed).draft(
        csv_files.get_rejected_lines(malformed)
    )
    validation_error = None
    if rejects.row_count > max_rejects:
        reject_counts = rejects.read().groupBy("file_name").count()
        if (
            failed_file := reject_counts.filter(f"count > {max_rejects}")
            .orderBy("file_name")
            .first()
        ):
            file_name, count = failed_file
            validation_error = TooManyRejectsError(
                f"{file_name} has {count} malformed lines; the limit is {max_rejects}."
            )
    return StagedFeed(feed, table, valid_rows, rejects, validation_error)


def refresh(
    warehouse: Warehouse,
    feed: Feed,
    extract_root: str,
    max_rejects: int = rules.MAX_REJECTS_PER_FILE,
) -> StagedFeed:
    """Overwrite a bronze table. If the feed is missing or invalid, truncate the table and raise."""
    staged_feed = stage_feed(warehouse, feed, extract_root, max_rejects)
    staged_feed.replace_table()
    return staged_feed


def append(
    warehouse: Warehouse,
    feed: Feed,
    extract_root: str,
    max_rejects: int = rules.MAX_REJECTS_PER_FILE,
) -> StagedFeed:
    """Append a feed to its bronze table. If the feed is missing or invalid, raise without appending."""
    staged_feed = stage_feed(warehouse, feed, extract_root, max_rejects)
    staged_feed.quarantine()
    if staged_feed.fault:
        raise staged_feed.fault
    if staged_feed.table.exists():
        staged_feed.table.append(staged_feed.rows.read())
    else:
        staged_feed.rows.publish()
    return staged_feed


@dataclass(frozen=True)
class RefreshResult:
    """The outcome and row counts of :func:`refresh_if_valid`."""

    SCHEMA = """
        table_name string, outcome string, rows_before bigint,
        rows_offered bigint, rows_rejected bigint, rows_after bigint"""

    table_name: str
    outcome: str
    rows_before: int
    rows_offered: int
    rows_rejected: int
    rows_after: int


def refresh_if_valid(
    warehouse: Warehouse,
    feed: Feed,
    extract_root: str,
    max_rejects: int = rules.MAX_REJECTS_PER_FILE,
    min_row_ratio: float = 0.5,
) -> RefreshResult:
    """Overwrite a bronze table only if the feed passes validation; otherwise keep the existing rows.

    The outcome is the first that applies: ``missing``, ``too_many_rejects``, ``unreadable``,
    ``too_few_rows`` (below ``min_row_ratio`` of the stored rows, e.g. after a truncated transfer) or
    ``replaced``.
    """
    table = get_bronze_table(warehouse, feed)
    table.create(feed.schema)
    rows_before = table.read().count()
    staged_feed = stage_feed(warehouse, feed, extract_root, max_rejects)
    staged_feed.quarantine()
    if isinstance(staged_feed.fault, FeedMissingError):
        outcome = "missing"
    elif isinstance(staged_feed.fault, TooManyRejectsError):
        outcome = "too_many_rejects"
    elif staged_feed.fault:
        outcome = "unreadable"
    elif staged_feed.rows_offered < min_row_ratio * rows_before:
        outcome = "too_few_rows"
    else:
        outcome = "replaced"
        staged_feed.rows.publish()
    rows_after = table.read().count()
    return RefreshResult(
        feed.table,
        outcome,
        rows_before,
        staged_feed.rows_offered,
        staged_feed.rows_rejected,
        rows_after,
    )
