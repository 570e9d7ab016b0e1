"""Shipping lead time and order backlog reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.operators.calendar import fill_gaps
from tallyhouse.operators.staging import with_pushdown_barrier
from tallyhouse.plans import silver
from tallyhouse.plans.star import filter_dated_lines, join_dimensions


def compute_shipping_times(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute days to ship and the share of late lines per country and order month.

    Percentiles are exact. They are computed from a histogram of days to ship, which stays small
    regardless of the number of lines in a month.
    """
    group_keys = ["country", "order_month"]
    histogram = (
        join_dimensions(
            filter_dated_lines(lines), customers.select("customer_key", "country")
        )
        .withColumn("order_month", F.trunc("order_date", "month"))
        .groupBy(*group_keys, F.datediff("ship_date", "order_date").alias("days"))
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count(ship_date) AS shipped"),
            F.expr("count(ship_date > due_date) AS with_both_dates"),
            F.expr("count_if(ship_date > due_date) AS late"),
        )
        .withColumns(
            {
                "shipped_by_then": F.sum("shipped").over(
                    Window.partitionBy(group_keys).orderBy("days")
                ),
                "shipped_in_all": F.sum("shipped").over(Window.partitionBy(group_keys)),
            }
        )
    )

    def compute_percentile(percent: int) -> Column:
        return F.expr(
            f"min(days) FILTER (WHERE 100 * shipped_by_then >= {percent} * shipped_in_all)"
        )

    return histogram.groupBy(group_keys).agg(
        F.expr("sum(lines) AS line_count"),
        F.expr("sum(shipped) AS shipped_lines"),
        F.expr("try_divide(sum(days * shipped), sum(shipped)) AS mean_days"),
        compute_percentile(50).alias("median_days"),
        compute_percentile(90).alias("p90_days"),
        F.expr("sum(late) AS late_lines"),
        F.expr("try_divide(sum(late), sum(with_both_dates)) AS late_share"),
    )


def compute_daily_backlog(
    raw_sales: DataFrame, as_of: date = rules.SNAPSHOT_DATE
) -> DataFrame:
    """Compute the daily count and revenue of unshipped order lines, and the overdue count.

    Raw sales are required to distinguish unshipped lines from lines with an invalid ship date,
    which are excluded. Each line changes the backlog on at most three days, and the backlog is
    the running sum of those deltas.
    """
    cleansed = raw_sales.withColumns(silver.SALES.columns(as_of))
    lines = with_pushdown_barrier(
        cleansed, "sls_ship_dt", "order_date", "ship_date", "due_date", "amount"
    )
    totals_by_dates = (
        filter_dated_lines(lines)
        .filter("sls_ship_dt IS NULL OR ship_date IS NOT NULL")
        .groupBy("order_date", "ship_date", "due_date")
        .agg(F.expr("count(*) AS n"), F.expr("coalesce(sum(amount), 0) AS amount"))
        .selectExpr("*", "if(due_date IS NULL OR ship_date <= due_date, 0, n) AS late")
    )
    deltas = totals_by_dates.selectExpr("""
        stack(3, order_date,            n,  amount,  0L,
                 date_add(due_date, 1), 0L, 0L,      late,
                 ship_date,             -n, -amount, -late)
        AS (backlog_date, open_lines, open_revenue, overdue_lines)""")
    measures = ["open_lines", "open_revenue", "overdue_lines"]
    daily_deltas = deltas.groupBy("backlog_date").agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    return fill_gaps(daily_deltas, "backlog_date", "1 DAY", through=as_of).selectExpr(
        "backlog_date",
        *[f"sum({name}) OVER (ORDER BY backlog_date) AS {name}" for name in measures],
    )
