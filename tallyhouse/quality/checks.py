"""Standard data quality checks for the raw tables."""

from collections.abc import Mapping
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.functions.dates import parse_int_date
from tallyhouse.functions.text import is_padded
from tallyhouse.sources import feeds
from tallyhouse.sources.feeds import Feed


def count_failures(
    df: DataFrame, checks: Mapping[str, Column], unique_key: str | None = None
) -> DataFrame:
    """Return ``rows_checked`` and ``rows_failed`` for each check, computed in a single scan.

    A check is a condition that is true for a failing row. ``unique_key`` adds the check
    ``repeated_key``, which counts duplicate rows beyond the first for each non-null key.
    """
    failures = {name: F.count_if(condition) for name, condition in checks.items()}
    if unique_key is not None:
        failures["repeated_key"] = F.count(unique_key) - F.count_distinct(unique_key)
    counts = df.agg(
        F.count("*").alias("rows_checked"),
        *[count.alias(name) for name, count in failures.items()]
    )
    counts_by_check = counts.unpivot(
        "rows_checked", list(failures), "check_name", "rows_failed"
    )
    return counts_by_check.select("check_name", "rows_checked", "rows_failed")


def build_standard_checks(
    feed: Feed, as_of: date = rules.SNAPSHOT_DATE
) -> dict[str, Column]:
    """Build the row-level checks for a raw table, using its first column as the key."""
    checks = {
        "null_key": F.isnull(feed.key),
        "padding": reduce(or_, map(is_padded, feed.text_columns)),
    }
    if feed == feeds.SALES:
        date_columns = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
        checks["invalid_date"] = reduce(
            or_,
            (
                F.isnotnull(name) & F.isnull(parse_int_date(name))
                for name in date_columns
            ),
        )
        checks["amount_mismatch"] = F.expr(
            "sls_sales <> bigint(sls_quantity) * sls_price"
        )
    elif feed == feeds.PRODUCTS:
        checks["invalid_date"] = F.expr("prd_end_dt < prd_start_dt")
    elif feed == feeds.DEMOGRAPHICS:
        checks["invalid_date"] = ~F.col("bdate").between(
            rules.EARLIEST_BIRTH_DATE, as_of
        )
    return checks


def check_table(
    raw_df: DataFrame, feed: Feed, as_of: date = rules.SNAPSHOT_DATE
) -> DataFrame:
    """Count standard check failures for a raw table. Keys must be unique except in sales."""
    return count_failures(
        raw_df,
        build_standard_checks(feed, as_of),
        None if feed == feeds.SALES else feed.key,
    )
