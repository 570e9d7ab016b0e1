"""Load sales files with layout drift: a different delimiter, reordered columns or no header."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.staging import stage, temporary_stages
from tallyhouse.sources import csv_files
from tallyhouse.sources.feeds import SALES, Feed
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

#: Characters ignored when matching header fields to column names.
_NON_LETTER_PATTERN = "[^A-Za-z]"

_SPLIT_FIELDS_SQL = (
    "if(has_semicolons, split(line_text, ';', -1), split(line_text, ',', -1))"
)


def load_with_layout_detection(
    warehouse: Warehouse,
    folder: str,
    feed: Feed = SALES,
    max_rejects: int = rules.MAX_REJECTS_PER_FILE,
) -> Table:
    """Load a folder's well-formed lines, detecting each file's layout from its first line.

    Rows include ``file_name`` and ``is_recovered``, which is true if a positional load would have
    rejected or misread the file. Lines that are still malformed are quarantined, and a file with
    more than ``max_rejects`` of them is skipped entirely.
    """
    table_name = f"{feed.table}_recovered"
    lines = csv_files.select_all_lines(csv_files.scan_files(warehouse.spark, [folder]))
    reordered_sql = ", ".join(
        f"written[places[{index}]]" for index in range(len(feed.columns))
    )
    fields_sql = (
        f"if(size(written) = {len(feed.columns)}, array({reordered_sql}), written)"
    )
    with temporary_stages():
        data_lines = (
            lookup(lines, stage(detect_layouts(lines, feed)), "file_name")
            .filter("NOT (is_first AND has_header) AND trim(line_text) <> ''")
            .withColumn("written", F.expr(_SPLIT_FIELDS_SQL))
        )
        parsed = csv_files.clear_valid_line_text(
            csv_files.parse_lines(data_lines, feed, fields_sql)
        )
        parsed = stage(
            parsed.select(
                "file_name", "is_recovered", *feed.columns, "reason", "line_text"
            )
        )
        quarantine = warehouse.table("quarantine", table_name)
        quarantine.replace(csv_files.get_rejected_lines(parsed))
        rejected_files = (
            quarantine.read()
            .groupBy("file_name")
            .count()
            .filter(f"count > {max_rejects}")
        )
        accepted_rows = csv_files.get_accepted_rows(
            parsed, feed, "file_name", "is_recovered"
        )
        table = warehouse.table("bronze", table_name)
        table.replace(
            lookup(accepted_rows, stage(rejected_files), "file_name", how="anti")
        )
    return table


def detect_layouts(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return ``has_semicolons``, ``has_header`` and the column positions (``places``) per file.

    The first line is a header only if it contains exactly the feed's column names, ignoring order,
    case and non-letter characters.
    """
    names_sql = ", ".join(
        f"'{re.sub(_NON_LETTER_PATTERN, '', name).lower()}'" for name in feed.columns
    )
    default_positions = f"sequence(0, {len(feed.columns) - 1})"
    # Later splits of a file start with an empty line, so max() picks the file's actual first line.
    first_lines = (
        lines.filter("is_first")
        .groupBy("file_name")
        .agg(F.max("line_text").alias("line_text"))
    )
    return (
        first_lines.selectExpr(
            "file_name",
            "regexp_count(line_text, ';') > regexp_count(line_text, ',') AS has_semicolons",
            f"transform({_SPLIT_FIELDS_SQL}, f -> lower(regexp_replace(f, '{_NON_LETTER_PATTERN}', ''))) AS names",
        )
        .selectExpr(
            "file_name",
            "has_semicolons",
            f"sort_array(names) = sort_array(array({names_sql})) AS has_header",
            f"transform(array({names_sql}), name -> int(array_position(names, name)) - 1) AS named",
        )
        .selectExpr(
            "* EXCEPT (named)",
            f"if(has_header, named, {default_positions}) AS places",
            f"has_semicolons OR NOT has_header OR named <> {default_positions} AS is_recovered",
        )
    )
