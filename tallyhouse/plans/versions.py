"""Product version validity ranges, derived from start dates because end dates are unreliable."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import product_number
from tallyhouse.operators.latest import latest_per_key

_END_CHECK = """
    CASE WHEN date(recorded_end) < date(valid_from) THEN 'reversed'
         WHEN valid_to IS NULL THEN 'ok'
         WHEN recorded_end IS NULL THEN 'missing'
         WHEN date(recorded_end) >= date(valid_to) THEN 'overlap'
         WHEN datediff(date(valid_to), date(recorded_end)) > 1 THEN 'gap'
         ELSE 'ok' END AS end_check"""


def deduplicate_product_versions(raw_products: DataFrame) -> DataFrame:
    """Deduplicate by product and start time, keeping the highest id, then cost, then end time."""
    records = raw_products.withColumn(
        "product_number", product_number("prd_key")
    ).selectExpr(
        "product_number",
        "prd_start_dt AS valid_from",
        "prd_id AS product_id",
        "prd_cost AS cost",
        "prd_end_dt AS recorded_end",
    )
    key_columns = ["product_number", "valid_from"]
    return latest_per_key(records.dropna(subset=key_columns), key_columns)


def build_validity_ranges(versions: DataFrame) -> DataFrame:
    """Number each product's versions, set ``valid_to`` to the next start, and check recorded ends.

    To avoid skew, versions are windowed by product and start day, and the product-level window
    sorts only one row per day. This spreads a product with many versions across multiple tasks.
    """
    versions = versions.withColumn("start_day", F.to_date("valid_from"))
    day_keys = ["product_number", "start_day"]
    product_window = Window.partitionBy("product_number").orderBy("start_day")
    daily_summary = (
        versions.groupBy(day_keys)
        .agg(F.count("*").alias("versions"), F.min("valid_from").alias("first_start"))
        .select(
            *day_keys,
            (F.sum("versions").over(product_window) - F.col("versions")).alias(
                "earlier_versions"
            ),
            F.lead("first_start").over(product_window).alias("next_days_start"),
        )
    )
    day_window = Window.partitionBy(day_keys).orderBy("valid_from")
    ranges = versions.join(daily_summary, day_keys).withColumns(
        {
            "version_no": (
                F.col("earlier_versions") + F.row_number().over(day_window)
            ).cast("int"),
            "valid_to": F.coalesce(
                F.lead("valid_from").over(day_window), "next_days_start"
            ),
        }
    )
    return ranges.selectExpr(
        "product_number",
        "version_no",
        "product_id",
        "cost",
        "valid_from",
        "valid_to",
        _END_CHECK,
    )
