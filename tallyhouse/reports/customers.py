"""Customer reports: purchase summaries, demographics and RFM scores."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.functions.dates import completed_years
from tallyhouse.functions.money import total
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.running import cumulative_histogram
from tallyhouse.operators.staging import with_bounded_task_size, stage
from tallyhouse.plans.star import filter_dated_lines, join_dimensions, filter_purchases
from tallyhouse.session import bind_to_session


def summarize_customers(
    sales_df: DataFrame, customers_df: DataFrame, as_of: date = rules.SNAPSHOT_DATE
) -> DataFrame:
    """Summarize orders, products, units, revenue, order value and recency, including non-buyers.

    Each customer's orders and products are deduplicated separately. A single aggregation would hold
    every line three times, with keys and buffers wide enough for both distinct counts. Nearly every
    line is a distinct customer-product pair, so tasks must be small to limit memory use.
    """
    spark = sales_df.sparkSession
    sales_df = with_bounded_task_size(sales_df)
    orders_df = sales_df.groupBy("customer_id", "order_number").agg(
        F.sum("quantity").alias("units"),
        F.sum("amount").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    products_df = sales_df.select("customer_id", "product_number").distinct()
    metrics_df = (
        union_all([orders_df, products_df])
        .groupBy(F.col("customer_id").alias("customer_key"))
        .agg(
            F.count("order_number").alias("order_count"),
            F.count("product_number").alias("product_count"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
        )
    )
    metric_cols = ["order_count", "product_count", "units", "revenue"]
    keys_df = bind_to_session(
        customers_df.select("customer_key"), sales_df.sparkSession
    )
    summary_df = bind_to_session(
        stage(keys_df.join(metrics_df, "customer_key", "left")), spark
    ).fillna(0, metric_cols)
    return summary_df.select(
        "customer_key",
        *metric_cols,
        F.try_divide("revenue", "order_count").alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        F.datediff(F.lit(as_of), "last_order_date").alias("days_since_last"),
    )


def summarize_by_country_and_gender(
    sales_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Roll up customers, repeat buyers and revenue by country and gender, by country, and overall."""
    metrics_df = sales_df.groupBy(F.col("customer_id").alias("customer_key")).agg(
        F.count_distinct("order_number").alias("order_count"),
        F.sum("amount").alias("revenue"),
    )
    return (
        customers_df.join(metrics_df, "customer_key", "left")
        .rollup("country", "gender")
        .agg(
            F.bit_count(F.grouping_id()).alias("grouping_level"),
            F.expr("count(*) AS customer_count"),
            F.expr("count_if(order_count >= 2) AS repeat_buyers"),
            total("revenue").alias("revenue"),
        )
        .fillna(rules.ALL)
        .select(
            "grouping_level",
            "country",
            "gender",
            "customer_count",
            "repeat_buyers",
            "revenue",
        )
    )


def buyer_measures(sales_df: DataFrame, as_of: date = rules.SNAPSHOT_DATE) -> DataFrame:
    """Compute each buyer's ``recency_days``, ``order_count`` and ``revenue`` as of the given date."""
    purchases_df = filter_purchases(sales_df).filter(F.col("order_date") <= as_of)
    return purchases_df.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
        F.count_distinct("order_number").alias("order_count"),
        total("amount").alias("revenue"),
    )


#: The ranking expression for each RFM score; higher values are better.
_RFM_RANK_EXPRESSIONS = {
    "r_score": "-bigint(recency_days)",
    "f_score": "order_count",
    "m_score": "revenue",
}


def compute_rfm_scores(
    sales_df: DataFrame, as_of: date = rules.SNAPSHOT_DATE, levels: int = 5
) -> DataFrame:
    """Score buyers from 1 to ``levels`` by the exact fraction of buyers who rank strictly lower.

    To avoid sorting buyers, the few score thresholds are computed from a histogram of each metric,
    and each buyer's metrics are then compared with them.
    """
    rfm_df = stage(buyer_measures(sales_df, as_of))
    stack_args = ", ".join(
        f"'{score}', {rank_expr}" for score, rank_expr in _RFM_RANK_EXPRESSIONS.items()
    )
    unpivoted_df = rfm_df.selectExpr(
        f"stack({len(_RFM_RANK_EXPRESSIONS)}, {stack_args}) AS (score, merit)"
    )
    histogram_df = cumulative_histogram(unpivoted_df, "merit", within=["score"])
    next_level = f"{levels} * least(rows_up_to, rows_in_all - 1) div rows_in_all"
    current_level = f"{levels} * (rows_up_to - rows_at) div rows_in_all"
    thresholds_df = histogram_df.selectExpr(
        "score", "merit", f"{next_level} - {current_level} AS rise"
    )

    score_exprs = dict.fromkeys(_RFM_RANK_EXPRESSIONS, "1")
    for score, threshold, increment in thresholds_df.filter("rise > 0").collect():
        score_exprs[
            score
        ] += f" + if({_RFM_RANK_EXPRESSIONS[score]} > {threshold}L, {increment}, 0)"
    return rfm_df.selectExpr(
        "*", *[f"{expr} AS {score}" for score, expr in score_exprs.items()]
    )


def summarize_sales_by_age_band(
    sales_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    band_width: int = 10,
) -> DataFrame:
    """Summarize sales by category and age band on the order date; band -1 means unknown age."""
    enriched_df = join_dimensions(
        filter_dated_lines(sales_df),
        customers_df.select("customer_key", "birth_date"),
        products_df.select("product_number", "category"),
    )
    summary_df = (
        enriched_df.withColumn("age", completed_years("birth_date", "order_date"))
        .groupBy(
            F.expr(f"if(age >= 0, age - age % {band_width}, -1) AS age_band"),
            "category",
        )
        .agg(
            F.count_distinct("customer_id").alias("customer_count"),
            F.count("*").alias("line_count"),
            total("amount").alias("revenue"),
        )
    )
    band_revenue = F.sum("revenue").over(Window.partitionBy("age_band"))
    return summary_df.withColumn("band_share", F.try_divide("revenue", band_revenue))
