"""Line archives: source CSV files stored as a table of ``file_name``, ``line_no``, ``line_text``.

An archive can be queried directly, or restored to files to replay a load.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.staging import hash_repartition
from tallyhouse.sources import files
from tallyhouse.sources.feeds import FEEDS, Feed

#: Maximum lines per part file. Longer files are split so that no single task writes a huge file.
LINES_PER_PART = 500_000

#: Predicate for non-header, non-blank lines. Apply it after stripping carriage returns.
IS_DATA_LINE = "line_no > 1 AND trim(line_text) <> ''"


def strip_carriage_returns(archive: DataFrame) -> DataFrame:
    """Remove the trailing carriage return from ``line_text``, if present."""
    stripped_sql = r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    return archive.withColumn("line_text", F.expr(stripped_sql))


def filter_data_lines(archive: DataFrame) -> DataFrame:
    """Return the archived lines, excluding headers and blank lines."""
    return strip_carriage_returns(archive).filter(IS_DATA_LINE)


def get_arrival_times(archive: DataFrame) -> DataFrame:
    """Return the earliest ``arrived_at`` for each ``file_name``."""
    return archive.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))


def restore_files(
    archive: DataFrame,
    folder: str,
    by: Sequence[str] = (),
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write the archived files to a new folder, partitioned by the ``by`` columns."""
    # Readers skip each part's first line as a header, so prepend a blank line to later parts.
    is_part_start = f"line_no > 1 AND (line_no - 1) % {lines_per_part} = 0"
    padded_line_sql = f"if({is_part_start}, '\\n' || line_text, line_text)"
    partition_columns = [*by, "part", "file_name"]
    lines_with_part = archive.withColumn(
        "part", F.expr(f"(line_no - 1) div {lines_per_part}")
    )
    (
        hash_repartition(lines_with_part, *partition_columns)
        .sortWithinPartitions(*partition_columns, "line_no")
        .select(*partition_columns, F.expr(padded_line_sql).alias("line_text"))
        .write.partitionBy(*partition_columns)
        .text(folder)
    )


def restore_extract(
    archive: DataFrame, extract_root: str, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Restore feeds from an archive with a ``feed`` column to their CRM and ERP folders."""
    spark = archive.sparkSession
    staging_path = f"{extract_root}/_restoring-{files.generate_unique_name()}"
    feed_lines = archive.filter(F.col("feed").isin([feed.name for feed in feeds]))
    restore_files(feed_lines, staging_path, by=["feed"])
    for feed in feeds:
        for folder in files.glob_paths(spark, f"{staging_path}/feed={feed.name}"):
            files.move(spark, folder, f"{extract_root}/{feed.path}")
