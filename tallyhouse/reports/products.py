"""Product performance reports: totals, rankings and ABC classification."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import total
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.running import cumulative_histogram, running_totals
from tallyhouse.operators.staging import stage
from tallyhouse.plans.star import filter_dated_lines


def summarize_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate orders, customers, units, revenue and margin at current cost per product."""
    product_sales = lines.groupBy("product_number").agg(
        F.count_distinct("order_number").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("quantity").alias("units"),
        F.sum("amount").alias("revenue"),
    )
    return (
        products.select("product_number", "product_name", "category", "cost")
        .join(product_sales, "product_number", "left")
        .fillna(0, ["order_count", "customer_count", "units", "revenue"])
        .selectExpr("*", "revenue - units * cost AS margin")
    )


def _with_revenue(products: DataFrame, lines: DataFrame) -> DataFrame:
    product_revenue = lines.groupBy("product_number").agg(
        F.sum("amount").alias("revenue")
    )
    return products.join(product_revenue, "product_number", "left").fillna(0, "revenue")


def get_top_products_per_category(
    lines: DataFrame, products: DataFrame, k: int = 5
) -> DataFrame:
    """Return each category's top ``k`` products by revenue, with their category revenue share."""
    product_revenue = _with_revenue(
        products.select("product_number", "product_name", "category"), lines
    )
    # Aggregate category totals separately so that each task shuffles only its local top k.
    category_totals = product_revenue.groupBy("category").agg(
        F.sum("revenue").alias("category_revenue")
    )
    rank_window = Window.partitionBy("category").orderBy(
        F.desc("revenue"), "product_number"
    )
    top_products = product_revenue.withColumn(
        "rank_no", F.row_number().over(rank_window)
    ).filter(f"rank_no <= {k}")
    return top_products.join(category_totals, "category").selectExpr(
        "category",
        "rank_no",
        "product_number",
        "product_name",
        "revenue",
        "try_divide(revenue, category_revenue) AS revenue_share",
    )


def assign_abc_classes(
    lines: DataFrame, products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by revenue and assign ABC classes by the share of higher-ranked products."""
    ranked = running_totals(
        _with_revenue(products.select("product_number"), lines),
        [F.desc("revenue"), "product_number"],
        products=F.lit(1),
        revenue=F.col("revenue"),
    )

    def is_preceding_share_below(percent: int) -> str:
        return f"100BD * (running_revenue - revenue) < {percent}BD * total_revenue"

    return ranked.selectExpr(
        "product_number",
        "revenue",
        "running_products AS rank_no",
        "try_divide(running_revenue, total_revenue) AS cumulative_share",
        f"""CASE WHEN {is_preceding_share_below(a_percent)} THEN 'A'
                 WHEN {is_preceding_share_below(b_percent)} THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )


def compute_yearly_performance(lines: DataFrame) -> DataFrame:
    """Compute each product's yearly revenue, year-over-year change, average and yearly rank."""
    product_window = Window.partitionBy("product_number")
    previous_year_window = product_window.orderBy("order_year").rangeBetween(-1, -1)
    previous_revenue = F.coalesce(F.sum("revenue").over(previous_year_window), F.lit(0))
    yearly_revenue = stage(
        filter_dated_lines(lines)
        .filter("product_number IS NOT NULL")
        .groupBy("product_number", F.year("order_date").alias("order_year"))
        .agg(total("amount").alias("revenue"))
        .withColumns(
            {
                "previous_revenue": previous_revenue,
                "average_revenue": F.avg("revenue").over(product_window),
            }
        )
    )
    histogram = cumulative_histogram(yearly_revenue, "revenue", within=["order_year"])
    return lookup(yearly_revenue, histogram, ["order_year", "revenue"]).selectExpr(
        "product_number",
        "order_year",
        "revenue",
        "previous_revenue",
        "revenue - previous_revenue AS revenue_change",
        "average_revenue",
        "rows_in_all - rows_up_to + 1 AS rank_in_year",
    )
