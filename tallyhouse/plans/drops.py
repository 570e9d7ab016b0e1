"""Sales drops: folders of many small sales files, each validated independently."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.functions.dates import month_label_from_int
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.staging import stage
from tallyhouse.session import run_concurrently, create_small_dataframe
from tallyhouse.sources import csv_files
from tallyhouse.sources.feeds import SALES
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ValidatedDrops:
    """Validated sales files.

    ``files`` has one row per file: ``file_name``, ``arrived_at``, ``data_lines``,
    ``rejected_lines`` and ``is_accepted``. ``rows`` has the well-formed lines of the accepted
    files, with their ``file_name`` and ``arrived_at``.
    """

    files: DataFrame
    rows: DataFrame

    def traceable_rows(self) -> DataFrame:
        """Return the rows with their ``source_file``, ``arrived_at`` and ``order_month``."""
        renamed = self.rows.withColumnRenamed("file_name", "source_file")
        return renamed.withColumn("order_month", month_label_from_int("sls_order_dt"))


def quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of malformed lines from the most recently validated drops."""
    return warehouse.table("quarantine", "sales_drops")


def read_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Parse a folder of sales files into typed rows, with a ``reason`` for each malformed line."""
    return csv_files.parse_lines(csv_files.read_lines(spark, [folder]), SALES)


def validate_drops(
    warehouse: Warehouse,
    folder: str,
    arrival_times: DataFrame | None = None,
    max_rejects: int = rules.MAX_REJECTS_PER_FILE,
) -> ValidatedDrops:
    """Parse the sales files once, quarantine malformed lines and reject files over ``max_rejects``.

    ``arrival_times`` supplies each file's ``file_name`` and ``arrived_at`` when modification times
    are unreliable. Files whose names Spark treats as hidden are rejected without being read.
    """
    spark = warehouse.spark
    parsed = stage(csv_files.clear_valid_line_text(read_drops(spark, folder)))
    file_listing = (
        csv_files.list_files(spark, folder) if arrival_times is None else arrival_times
    )
    drops, _ = run_concurrently(
        spark,
        [
            lambda: apply_reject_threshold(parsed, file_listing, max_rejects),
            lambda: quarantine_table(warehouse).replace(
                csv_files.get_rejected_lines(parsed)
            ),
        ],
    )
    if hidden_files := csv_files.find_hidden_files(spark, [folder]):
        skipped_files = create_small_dataframe(
            spark,
            [(name, None, 0, 0, False) for name in hidden_files],
            drops.files.schema,
        )
        return ValidatedDrops(drops.files.union(skipped_files), drops.rows)
    return drops


def apply_reject_threshold(
    parsed: DataFrame, arrival_times: DataFrame, max_rejects: int
) -> ValidatedDrops:
    """Accept files with at most ``max_rejects`` malformed lines. ``parsed`` should be staged."""
    line_counts = parsed.groupBy("file_name").agg(
        F.expr("count(*) AS data_lines"), F.expr("count(reason) AS rejected_lines")
    )
    file_stats = arrival_times.join(line_counts, "file_name", "full").fillna(0)
    files = stage(
        file_stats.selectExpr("*", f"rejected_lines <= {max_rejects} AS is_accepted")
    )
    accepted_files = files.filter("is_accepted").select("file_name", "arrived_at")
    valid_rows = csv_files.get_accepted_rows(parsed, SALES, "file_name")
    return ValidatedDrops(
        files, lookup(valid_rows, accepted_files, "file_name", how="inner")
    )


def append(table: Table, drops: ValidatedDrops) -> DataFrame:
    """Append the accepted files' rows to a raw sales table as is, and return a per-file report."""
    table.create(SALES.schema)
    table.append(drops.traceable_rows())
    return drops.files.selectExpr(
        "file_name",
        "if(is_accepted, 'appended', 'refused') AS status",
        "data_lines",
        "rejected_lines",
        "if(is_accepted, data_lines - rejected_lines, 0) AS rows_appended",
        f"{table.read().count()}L AS table_rows",
    )
