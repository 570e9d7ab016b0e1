"""Pre-load checks on incoming data: row diffs, column drift and file audits."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyhouse.operators.joins import flag_key_exists, lookup
from tallyhouse.operators.staging import stage
from tallyhouse.sources.archive import IS_DATA_LINE, strip_carriage_returns
from tallyhouse.sources.feeds import PRODUCTS, SALES, Feed

#: Cross-column checks that most rows of a feed pass, but would fail if two columns were swapped.
CROSS_CHECKS = {
    SALES: {
        "amount_is_quantity_times_price": "sls_sales = bigint(sls_quantity) * sls_price",
        "ordered_before_shipped": "sls_order_dt <= sls_ship_dt",
        "ordered_before_due": "sls_order_dt <= sls_due_dt",
        "shipped_before_due": "sls_ship_dt <= sls_due_dt",
    },
    PRODUCTS: {"starts_before_it_ends": "prd_start_dt <= prd_end_dt"},
}

#: Characters to ignore when comparing a header with the expected column names.
_HEADER_STRIP_PATTERN = "[^A-Za-z,]"


def compare_rows(
    stored_df: DataFrame, incoming_df: DataFrame, period_col: str | None = None
) -> DataFrame:
    """Count the rows that replacing ``stored_df`` with ``incoming_df`` would keep, add and remove.

    Rows are compared on all columns, and each duplicate is counted. If the incoming data covers
    only a few values of one column, such as recent dates, pass that column as ``period_col``:
    stored rows with other values are then counted without being shuffled.
    """
    columns = stored_df.columns
    if period_col is None:
        old_df = stored_df.selectExpr("*", "true AS _can_match")
    else:
        period_hash = f"xxhash64({period_col}) AS _period"
        periods_df = stage(incoming_df.selectExpr(period_hash).distinct())
        old_df = flag_key_exists(
            stored_df.selectExpr("*", period_hash), periods_df, "_period", "_can_match"
        )
    masked_columns = [f"if(_can_match, {name}, NULL) AS {name}" for name in columns]
    old_df = old_df.selectExpr(*masked_columns, "_can_match", "false AS _is_new")
    new_df = incoming_df.selectExpr(*columns, "true AS _can_match", "true AS _is_new")
    counts_df = (
        old_df.union(new_df)
        .groupBy(*columns, "_can_match")
        .agg(
            F.expr("count_if(NOT _is_new) AS _old"), F.expr("count_if(_is_new) AS _new")
        )
    )
    return counts_df.selectExpr(
        "sum(_old) AS rows_stored",
        "sum(_new) AS rows_delivered",
        "sum(least(_old, _new)) AS rows_unchanged",
        "sum(greatest(_new - _old, 0)) AS rows_added",
        "sum(greatest(_old - _new, 0)) AS rows_removed",
    ).fillna(0)


def detect_column_drift(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    cross_checks: Mapping[str, str] | None = None,
    tolerance: float = 0.1,
) -> DataFrame:
    """Compare each column's null rate, mean string length and level in stored and incoming data.

    A source that stops populating a column, swaps two columns or changes a format still loads
    without an error. The level of a numeric column is its mean log magnitude. Each named condition
    in ``cross_checks`` also gets a row, with its pass rate as the level.

    ``has_drifted`` flags a change above ``tolerance``: absolute for null and pass rates, relative
    for length and magnitude. Every row is flagged if there is stored data but no incoming data.
    """
    cross_checks = cross_checks or {}

    def compute_profile(df: DataFrame, prefix: str) -> DataFrame:
        def build_metrics(name: str, value: str, width: str, level: str) -> str:
            return f"""struct('{name}' AS column_name,
                avg(int(({value}) IS NULL)) AS {prefix}_null_share,
                avg(double({width})) AS {prefix}_width, avg(double({level})) AS {prefix}_level)"""

        log_magnitudes = {
            field.name: f"log1p(abs(double({field.name})))"
            for field in df.schema
            if isinstance(field.dataType, NumericType)
        }
        metric_exprs = [
            build_metrics(
                name, name, f"length(string({name}))", log_magnitudes.get(name, "NULL")
            )
            for name in df.columns
        ]
        metric_exprs += [
            build_metrics(name, check, "NULL", check)
            for name, check in cross_checks.items()
        ]
        return df.selectExpr(f"inline(array({', '.join(metric_exprs)}))")

    def exceeds_tolerance(metric: str, scale: Column) -> Column:
        return (
            F.abs(F.col(f"delivered_{metric}") - F.col(f"stored_{metric}"))
            > tolerance * scale
        )

    is_check = F.col("column_name").isin(list(cross_checks))
    has_drifted = (
        F.expr("delivered_null_share IS NULL AND stored_null_share IS NOT NULL")
        | exceeds_tolerance("null_share", F.lit(1))
        | exceeds_tolerance("width", F.col("stored_width"))
        | exceeds_tolerance(
            "level", F.when(is_check, 1).otherwise(F.col("stored_level"))
        )
    )
    joined_df = compute_profile(stored_df, "stored").join(
        compute_profile(incoming_df, "delivered"), "column_name"
    )
    return joined_df.withColumn("has_drifted", F.coalesce(has_drifted, F.lit(False)))


def audit_files(archive_df: DataFrame, feed: Feed) -> DataFrame:
    """Validate each archived file's header and identify the file it duplicates, if any.

    Neither problem causes a load error, since fields are mapped by position and duplicate rows are
    allowed. Duplicate files have the same data lines in any order. They are matched on line count
    and two sums of 64-bit line hashes, which avoids sorting or shuffling the lines.
    """
    expected_header = re.sub(_HEADER_STRIP_PATTERN, "", ",".join(feed.columns)).lower()
    header_expr = f"lower(regexp_replace(line_text, '{_HEADER_STRIP_PATTERN}', ''))"
    hash_sums = [
        f"sum(CAST(xxhash64({seed}, line_text) AS decimal(38, 0))) FILTER (WHERE is_data)"
        for seed in (1, 2)
    ]
    fingerprint = " || ' ' || ".join(["count_if(is_data)", *hash_sums])
    files_df = stage(
        strip_carriage_returns(archive_df)
        .withColumn("is_data", F.expr(IS_DATA_LINE))
        .groupBy("file_name")
        .agg(
            F.expr("min(arrived_at) AS arrived_at"),
            F.expr("count_if(is_data) AS data_lines"),
            F.expr(
                f"bool_or(line_no = 1 AND {header_expr} = '{expected_header}') AS header_ok"
            ),
            F.expr(fingerprint).alias("fingerprint"),
        )
    )
    originals_df = files_df.groupBy("fingerprint").agg(
        F.expr("min(struct(arrived_at, file_name)).file_name AS original")
    )
    return lookup(files_df, originals_df, "fingerprint").selectExpr(
        "file_name",
        "arrived_at",
        "data_lines",
        "header_ok",
        "nullif(original, file_name) AS copy_of",
    )
