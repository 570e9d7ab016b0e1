"""Market basket analysis. An order's basket is its set of distinct products."""

import math

from pyspark.sql import DataFrame

from tallyhouse.operators.cooccurrence import Baskets


def _build_baskets(sales_df: DataFrame) -> Baskets:
    return Baskets(
        sales_df.selectExpr("order_number AS basket", "product_number AS item")
    )


def find_frequent_pairs(sales_df: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find product pairs that occur in at least ``min_orders`` baskets, with confidence and lift."""
    baskets = _build_baskets(sales_df)
    return baskets.frequent_pairs(min_orders).selectExpr(
        "a.item AS product_a",
        "b.item AS product_b",
        "baskets AS pair_orders",
        "a.baskets AS orders_a",
        "b.baskets AS orders_b",
        "baskets / a.baskets AS confidence_a",
        "baskets / b.baskets AS confidence_b",
        f"baskets * {baskets.count}D / (double(a.baskets) * b.baskets) AS lift",
    )


def find_frequent_itemsets(
    sales_df: DataFrame, min_orders: int = 10, support_divisor: int = 10_000
) -> DataFrame:
    """Find itemsets of any size in at least ``min_orders`` baskets, with support >= ``1 / support_divisor``."""
    baskets = _build_baskets(sales_df)
    return baskets.frequent_sets(
        max(min_orders, math.ceil(baskets.count / support_divisor))
    ).selectExpr(
        "array_join(sort_array(items), ',') AS products",
        "size(items) AS set_size",
        "baskets AS order_count",
        f"try_divide(baskets, {baskets.count}L) AS support",
    )
