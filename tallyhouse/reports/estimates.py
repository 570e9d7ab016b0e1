"""Approximate reports built on fixed-size sketches with a small, known error."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import period_starts
from tallyhouse.functions.money import total
from tallyhouse.plans.star import filter_dated_lines, join_dimensions

#: HyperLogLog sketches have 2^14 registers: at most 16 KiB each, with a standard error of 0.8%.
SKETCH_BITS = 14

#: Frequent-item sketches are merged in this many groups before the final merge.
MERGE_GROUPS = 256


def build_monthly_sketches(sales_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Build line counts and HyperLogLog sketches of customers and orders per category and month."""
    return (
        join_dimensions(
            filter_dated_lines(sales_df),
            products=products_df.select("product_number", "category"),
        )
        .groupBy("category", F.trunc("order_date", "month").alias("order_month"))
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
            F.hll_sketch_agg("order_number", SKETCH_BITS).alias("orders"),
        )
    )


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate customers and orders per category and month, quarter or year."""
    return (
        sketches_df.select("*", F.inline(period_starts("order_month")))
        .groupBy("category", "grain", "period_start")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "customers_estimate"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("orders_estimate"),
        )
    )


def estimate_order_value_quantiles(
    sales_df: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate yearly order value percentiles, with a relative rank error of at most ``1 / accuracy``."""
    orders_df = (
        filter_dated_lines(sales_df)
        .filter("order_number IS NOT NULL")
        .groupBy("order_number")
        .agg(
            F.year(F.min("order_date")).alias("order_year"),
            total("amount").alias("value"),
        )
    )
    quantiles = F.percentile_approx(
        "value", [percent / 100 for percent in percentiles], accuracy
    )
    yearly_df = orders_df.groupBy("order_year").agg(
        F.count("*").alias("order_count"), quantiles.alias("values")
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "values")
    exploded_df = yearly_df.select(
        "*", F.explode(percentile_map).alias("percentile_no", "order_value")
    )
    return exploded_df.select(
        "order_year", "percentile_no", "order_count", "order_value"
    )


def find_heavy_hitters(
    sales_df: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find products and customers on at least ``min_share`` of the lines, with estimated counts.

    There are no false negatives, and any false positive is within ``tolerance`` of ``min_share``.
    Only one sketch per task and key type is shuffled, regardless of key cardinality.
    """
    # A sketch that tracks m keys is off by at most 3.5 / m of the lines: half the tolerance here.
    max_items_tracked = int(7 / tolerance)
    top_k = min(max_items_tracked, int(1 / (min_share - tolerance)) + 1)
    keys_df = sales_df.selectExpr(
        "stack(2, 'product', product_number, 'customer', string(customer_id)) AS (kind, key)"
    ).filter("key IS NOT NULL")
    partial_sketches_df = (
        keys_df.selectExpr("*", f"spark_partition_id() % {MERGE_GROUPS} AS merge_group")
        .groupBy("kind", "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(key, {max_items_tracked}) AS sketch"),
            F.expr("count(*) AS lines"),
        )
    )
    merged_sketches_df = partial_sketches_df.groupBy("kind").agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.expr("sum(lines) AS total_lines"),
    )
    return merged_sketches_df.selectExpr(
        "kind",
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (key_value, lines_estimate)",
        "total_lines",
    ).filter(f"lines_estimate >= {min_share - tolerance / 2}D * total_lines")
