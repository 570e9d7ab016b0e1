"""Product margin and year-over-year revenue bridge reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import total
from tallyhouse.functions.text import fill_unknown
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.star import filter_dated_lines


def compute_historical_margins(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute each product's yearly margin using the cost effective on each order date.

    ``versions`` has one row per ``product_number`` and ``valid_from``. To avoid a range join,
    sales and versions are each aggregated to one row per product and day and unioned, and the
    latest version is then forward-filled.
    """
    daily_sales = (
        filter_dated_lines(lines)
        .filter("product_number IS NOT NULL")
        .groupBy("product_number", F.col("order_date").alias("day"))
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("sum(amount) AS revenue"),
            F.expr("count(quantity) AS lines_with_units"),
            F.expr("sum(quantity) AS units"),
            F.expr(
                "sum(if(quantity IS NULL, 0, coalesce(amount, 0))) AS revenue_of_units"
            ),
        )
    )
    daily_versions = versions.groupBy(
        "product_number", F.to_date("valid_from").alias("day")
    ).agg(F.expr("max(struct(valid_from, cost)) AS version"))
    forward_fill_window = (
        Window.partitionBy("product_number")
        .orderBy("day", F.isnull("version"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_all([daily_sales, daily_versions])
        .withColumn(
            "cost",
            F.last("version", ignorenulls=True).over(forward_fill_window)["cost"],
        )
        .filter("lines IS NOT NULL")
        .groupBy("product_number", F.year("day").alias("order_year"))
        .agg(
            F.expr("sum(lines) AS line_count"),
            total("revenue").alias("revenue"),
            F.expr("sum(if(cost IS NULL, 0, lines_with_units)) AS costed_lines"),
            total(F.expr("units * cost")).alias("total_cost"),
            total(F.expr("revenue_of_units - units * cost")).alias("margin"),
        )
    )


def compute_revenue_bridge(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Split each category's yearly revenue change into gained, lost, volume and price effects."""
    yearly_sales = (
        filter_dated_lines(lines)
        .filter("quantity IS NOT NULL AND product_number IS NOT NULL")
        .groupBy("product_number", F.year("order_date").alias("year"))
        .agg(F.sum("quantity").alias("units"), total("amount").alias("revenue"))
    )
    # Emit each product-year twice: for its own year, and as the baseline for the next year.
    year_over_year = (
        yearly_sales.selectExpr("*", "explode(array(year, year + 1)) AS order_year")
        .groupBy("product_number", "order_year")
        .agg(
            F.expr("sum(if(year = order_year, units, 0)) AS units"),
            F.expr("sum(if(year = order_year, revenue, 0)) AS revenue"),
            F.expr("sum(if(year < order_year, units, 0)) AS previous_units"),
            F.expr("sum(if(year < order_year, revenue, 0)) AS previous_revenue"),
        )
    )
    volume_sql = "CAST(units - previous_units AS decimal(19, 0)) * previous_revenue div previous_units"
    effects = (
        year_over_year.join(
            products.select("product_number", "category"), "product_number", "left"
        )
        .groupBy(fill_unknown("category").alias("category"), "order_year")
        .agg(
            F.expr("sum(previous_revenue) AS previous_revenue"),
            F.expr("sum(revenue) AS revenue"),
            F.expr("sum(if(previous_units = 0, revenue, 0)) AS gained_effect"),
            F.expr("sum(if(units = 0, -previous_revenue, 0)) AS lost_effect"),
            F.expr(
                f"sum(if(units > 0 AND previous_units > 0, {volume_sql}, 0)) AS volume_effect"
            ),
            F.expr("sum(units) AS units"),
        )
    )
    price_sql = "revenue - previous_revenue - gained_effect - lost_effect - volume_effect AS price_effect"
    return (
        effects.selectExpr(
            "*", price_sql, "sum(units) OVER (PARTITION BY order_year) AS units_in_year"
        )
        .filter("units_in_year > 0")
        .drop("units", "units_in_year")
    )
