"""Price elasticity of demand, estimated from order line quantities and unit prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import fill_unknown
from tallyhouse.plans import silver
from tallyhouse.plans.star import filter_dated_lines


def estimate_category_elasticities(
    raw_sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate each category's OLS slope of log quantity on log price, with product-year fixed effects.

    Only lines with consistent raw measures are used, since a repaired or mistyped price says
    nothing about demand. With an intercept per product and year, the slope is the ratio of two
    sums over those groups, so it takes two aggregations and no solver.
    """
    consistent_sales = raw_sales.filter(
        "sls_quantity > 0 AND sls_price > 0 AND sls_sales = bigint(sls_quantity) * sls_price"
    )
    product_year_stats = (
        filter_dated_lines(silver.SALES(consistent_sales))
        .filter("product_number IS NOT NULL")
        .selectExpr(
            "product_number",
            "year(order_date) AS order_year",
            "ln(price) AS x",
            "ln(quantity) AS y",
        )
        .groupBy("product_number", "order_year")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("min(x) < max(x) AS is_varied"),
            F.expr("regr_sxy(y, x) AS sxy"),
            F.expr("regr_sxx(y, x) AS sxx"),
        )
    )
    return (
        product_year_stats.join(
            products.select("product_number", "category"), "product_number", "left"
        )
        .groupBy(fill_unknown("category").alias("category"))
        .agg(
            F.expr("sum(lines) AS line_count"),
            F.expr("count_if(is_varied) AS varied_cells"),
            F.expr(
                "try_divide(sum(sxy), sum(sxx) FILTER (WHERE is_varied)) AS elasticity"
            ),
        )
    )
