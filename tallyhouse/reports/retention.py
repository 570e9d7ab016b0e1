"""Customer retention and repeat purchase reports.

Each report first aggregates sales lines to one row per customer and day or month. This bounds every
per-customer window by the date range, even for a skewed account with a third of all lines.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.functions.money import total
from tallyhouse.plans.star import filter_purchases


def _aggregate_customer_months(lines: DataFrame) -> DataFrame:
    month = F.trunc("order_date", "month").alias("order_month")
    return (
        filter_purchases(lines)
        .groupBy("customer_id", month)
        .agg(total("amount").alias("revenue"))
    )


def _get_purchase_days(lines: DataFrame) -> DataFrame:
    """Return each customer's distinct order dates, with the ``gap`` in days to the next one."""
    purchase_days = (
        filter_purchases(lines).select("customer_id", "order_date").distinct()
    )
    next_order_date = F.lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    return purchase_days.withColumn("gap", F.datediff(next_order_date, "order_date"))


def compute_monthly_cohorts(lines: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    first_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    cohort_activity = (
        _aggregate_customer_months(lines)
        .withColumn("cohort_month", first_month)
        .groupBy(
            "cohort_month",
            F.expr("int(months_between(order_month, cohort_month)) AS months_since"),
        )
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return cohort_activity.withColumn(
        "cohort_size", F.first("active_customers").over(cohort_window)
    ).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        F.expr("active_customers / cohort_size AS retention"),
        "revenue",
        F.sum("revenue").over(cohort_window).alias("cumulative_revenue"),
    )


def compute_monthly_lifecycle(lines: DataFrame) -> DataFrame:
    """Count active (new, retained or reactivated) and lapsed customers per month."""
    previous_order_month = F.lag("order_month").over(
        Window.partitionBy("customer_id").orderBy("order_month")
    )
    monthly_counts = (
        _aggregate_customer_months(lines)
        .withColumn("previous", previous_order_month)
        .groupBy("order_month")
        .agg(
            F.expr("count(*) AS active"),
            F.expr("count_if(previous IS NULL) AS new"),
            F.expr("count_if(previous = add_months(order_month, -1)) AS retained"),
        )
    )
    # Carry each month's active count into the next month: lapsed = previously active - retained.
    return (
        monthly_counts.selectExpr("*", "explode(array(0, 1)) AS ahead")
        .groupBy(F.expr("add_months(order_month, ahead) AS order_month"))
        .agg(
            F.expr("sum(if(ahead = 0, active, 0)) AS active_customers"),
            F.expr("sum(if(ahead = 0, new, 0)) AS new_customers"),
            F.expr("sum(if(ahead = 0, retained, 0)) AS retained_customers"),
            F.expr(
                "sum(if(ahead = 0, active - new - retained, 0)) AS reactivated_customers"
            ),
            F.expr("sum(if(ahead = 0, -retained, active)) AS lapsed_customers"),
        )
    )


def compute_purchase_intervals(
    lines: DataFrame, as_of: date = rules.SNAPSHOT_DATE
) -> DataFrame:
    """Summarize the days between purchases for each repeat customer.

    A customer is overdue when the time since their last purchase exceeds their longest gap.
    """
    recency_days = F.datediff(F.lit(as_of), F.max("order_date"))
    gap_stats = (
        _get_purchase_days(lines)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchase_days"),
            F.min("gap").alias("min_gap"),
            F.max("gap").alias("max_gap"),
            F.avg("gap").alias("mean_gap"),
            F.median("gap").alias("median_gap"),
            (recency_days > F.max("gap")).alias("is_overdue"),
        )
    )
    return gap_stats.filter("purchase_days >= 2")


def count_rolling_customers(
    lines: DataFrame, spans: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute exact rolling distinct customer counts per sales day, for each span in days.

    A purchase keeps its customer active until the span ends or their next purchase supersedes it.
    Each count is therefore a running sum of purchases minus expirations, which avoids exploding
    purchases into one row per day.
    """
    max_span = max(spans)
    purchase_counts = (
        _get_purchase_days(lines)
        .groupBy("order_date", F.expr(f"least(gap, {max_span}) AS gap"))
        .count()
    )
    deltas = (
        purchase_counts.withColumn("span", F.explode(F.lit([0, *spans])))
        .groupBy(F.expr("date_add(order_date, least(gap, span)) AS order_date"))
        .agg(
            F.expr("sum(if(span = 0, count, 0)) AS started"),
            *[
                F.expr(f"sum(if(span = {span}, count, 0)) AS expired_{span}")
                for span in spans
            ],
        )
    )
    rolling_counts = deltas.selectExpr(
        "order_date",
        "started",
        *[
            f"sum(started - expired_{span}) OVER (ORDER BY order_date) AS customers_{span}d"
            for span in spans
        ],
    )
    stickiness = F.expr(f"customers_{min(spans)}d / customers_{max_span}d")
    return (
        rolling_counts.filter("started > 0")
        .drop("started")
        .withColumn("stickiness", stickiness)
    )
