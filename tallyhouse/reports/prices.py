"""List prices and discounts inferred from transaction prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_int_date
from tallyhouse.functions.text import clean_code
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.staging import stage


def infer_list_prices(raw_sales: DataFrame) -> DataFrame:
    """Infer the list price, its year-over-year change and discounts per product and year.

    The list price is the mode by line count, with ties going to the highest price. Only lines where
    amount equals quantity times price are used, since repaired prices were never actually paid.
    Lines are pre-aggregated by price before any shuffle, so a best seller's shuffle size depends
    only on its number of distinct prices.
    """
    group_keys = ["product_number", "order_year"]
    price_counts = stage(
        raw_sales.filter("sls_quantity > 0 AND sls_price > 0")
        .filter("sls_sales = bigint(sls_quantity) * sls_price")
        .groupBy(
            clean_code("sls_prd_key").alias("product_number"),
            F.year(parse_int_date("sls_order_dt")).alias("order_year"),
            F.col("sls_price").alias("price"),
        )
        .agg(F.count("*").alias("lines"), F.sum("sls_quantity").alias("units"))
    ).dropna()
    modal_price = F.expr("max_by(price, struct(lines, price)) AS list_price")
    yearly_prices = (
        lookup(
            price_counts, price_counts.groupBy(group_keys).agg(modal_price), group_keys
        )
        .groupBy(*group_keys, "list_price")
        .agg(
            F.expr("sum(lines) AS line_count"),
            F.expr("sum(units * price) AS revenue"),
            F.expr("sum(if(price < list_price, lines, 0)) AS discounted_lines"),
            F.expr("sum(units * greatest(list_price - price, 0)) AS discount_amount"),
        )
    )
    previous_year_window = (
        Window.partitionBy("product_number").orderBy("order_year").rangeBetween(-1, -1)
    )
    price_change = F.col("list_price") - F.max("list_price").over(previous_year_window)
    measures = ["line_count", "revenue", "discounted_lines", "discount_amount"]
    return yearly_prices.select(
        *group_keys, "list_price", price_change.alias("list_price_change"), *measures
    )
