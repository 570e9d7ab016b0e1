"""BI tables that supplement the star schema: a date dimension and an order-grain fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import total


def build_date_dimension(lines: DataFrame) -> DataFrame:
    """Return one row per day of every year in which a sales line was ordered, shipped or due."""
    years = lines.selectExpr(
        "year(order_date) AS a", "year(ship_date) AS b", "year(due_date) AS c"
    )
    return (
        years.selectExpr("explode(array(a, b, c)) AS year")
        .filter("year IS NOT NULL")
        .distinct()
        .selectExpr(
            "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS day"
        )
        .selectExpr(
            "year(day) * 10000 + month(day) * 100 + day(day) AS date_key",
            "day AS calendar_date",
            "year(day) AS year_no",
            "quarter(day) AS quarter_no",
            "month(day) AS month_no",
            "extract(YEAROFWEEK FROM day) AS iso_year_no",
            "weekofyear(day) AS iso_week_no",
            "weekday(day) + 1 AS weekday_no",
            "weekday(day) >= 5 AS is_weekend",
            "day = last_day(day) AS is_month_end",
        )
    )


def build_order_fact(lines: DataFrame) -> DataFrame:
    """Aggregate sales lines to one row per order with its totals and shipping status.

    ``customer_id`` is null if the order's lines have different customers. ``completed_date`` is
    null until every line has a ship date.
    """
    has_single_customer = "min(customer_id) = max(customer_id)"
    shipped_count = "count(ship_date)"
    all_shipped = "count(ship_date) = count(*)"
    return (
        lines.filter("order_number IS NOT NULL")
        .groupBy("order_number")
        .agg(
            F.expr(f"if({has_single_customer}, min(customer_id), NULL) AS customer_id"),
            F.expr("min(order_date) AS order_date"),
            F.expr("count(*) AS line_count"),
            total("quantity").alias("units"),
            total("amount").alias("revenue"),
            F.expr(
                f"if({all_shipped}, 'shipped', if({shipped_count} > 0, 'partial', 'open')) AS status"
            ),
            F.expr(f"if({all_shipped}, max(ship_date), NULL) AS completed_date"),
            F.expr("count_if(ship_date > due_date) AS late_lines"),
        )
    )
