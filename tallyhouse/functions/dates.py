"""Helpers for parsing, range-checking and comparing dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("month", "quarter", "year")

UNDATED = "undated"


def parse_int_date(col_name: str) -> Column:
    """Parse a yyyyMMdd integer column, returning null unless it is a valid eight-digit date.

    Arithmetic is several times faster than formatting and parsing, and avoids exception overhead
    on invalid values.
    """
    col = f"`{col_name}`"
    year = f"int({col} div 10000)"
    month = f"int({col} div 100 % 100)"
    day = f"{col} % 100"
    days_in_month = (
        f"get(array(0, 31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31), {month})"
    )
    is_leap_day = (
        f"{col} % 40000 = 229 AND ({col} % 1000000 <> 229 OR {col} % 4000000 = 229)"
    )
    return F.expr(f"""
        CASE WHEN {col} < 10000000 OR {col} > 99999999 OR {day} = 0 THEN NULL
             WHEN {day} <= {days_in_month} OR {is_leap_day} THEN make_date({year}, {month}, {day})
        END""")


def month_label_from_int(col_name: str) -> Column:
    """Format a yyyyMMdd integer column as ``yyyy-MM``, or ``undated`` if null or invalid."""
    return month_label_from_date(parse_int_date(col_name))


def month_label_from_date(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM``, or ``undated`` if null."""
    return F.coalesce(F.substring(date_col.cast("string"), 1, 7), F.lit(UNDATED))


def month_labels_between(start: date, end: date) -> list[str]:
    """Return a ``yyyy-MM`` label for each month from ``start`` to ``end``, inclusive."""
    month_indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [f"{index // 12}-{index % 12 + 1:02}" for index in month_indices]


def null_if_out_of_range(
    value: Column, earliest: Column, latest: Column | None = None
) -> Column:
    """Null out dates or timestamps outside the inclusive bounds. Null bounds are ignored."""
    # This form lets Spark evaluate an expensive value once instead of again for the result.
    clamped = F.greatest(value, earliest)
    if latest is not None:
        clamped = F.least(clamped, latest)
    return F.when(clamped == value, value)


def completed_years(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole years between two dates, negative if ``end`` is earlier.

    A year that starts on 29 February is completed on 1 March in non-leap years.
    """

    def to_int_date(col: Column | str) -> Column:
        return F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)

    return F.floor((to_int_date(end) - to_int_date(start)) / 10000).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the difference between two timestamps, each truncated to whole seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def period_starts(date_col: Column | str, grains: Sequence[str] = GRAINS) -> Column:
    """Return an array of (``grain``, ``period_start``) structs for the periods a date falls in."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), F.trunc(date_col, grain).alias("period_start")
        )
        for grain in grains
    ]
    return F.array(*periods)
