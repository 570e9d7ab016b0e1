"""Data quality checks for sales lines and orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_int_date
from tallyhouse.functions.money import repair_amount, total
from tallyhouse.functions.text import clean_code
from tallyhouse.operators.joins import flag_key_exists, lookup, union_all
from tallyhouse.operators.running import cumulative_histogram, running_totals
from tallyhouse.operators.staging import stage
from tallyhouse.plans.gold import sample_sales_keys


def _with_clean_keys(raw_sales_df: DataFrame) -> DataFrame:
    """Normalize the order, product and customer keys as in silver, leaving other columns unchanged."""
    return raw_sales_df.select(
        clean_code("sls_ord_num").alias("order_number"),
        clean_code("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"),
        F.expr("* EXCEPT (sls_ord_num, sls_prd_key, sls_cust_id)"),
    )


def _with_dimension_match_flags(
    raw_sales_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    sales_df = _with_clean_keys(raw_sales_df)
    key_sample = sample_sales_keys(sales_df)
    flagged_df = flag_key_exists(
        sales_df, products_df, "product_number", "known_product", key_sample
    )
    customer_ids_df = customers_df.selectExpr("customer_key AS customer_id")
    return flag_key_exists(
        flagged_df, customer_ids_df, "customer_id", "known_customer", key_sample
    )


def find_orphan_lines(
    raw_sales_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Find sales lines with no matching customer or product dimension row, and flag which is missing."""
    flagged_df = _with_dimension_match_flags(raw_sales_df, customers_df, products_df)
    return flagged_df.filter("NOT (known_customer AND known_product)").selectExpr(
        "order_number",
        "product_number",
        "customer_id",
        "sls_order_dt",
        "sls_sales",
        "NOT known_customer AS missing_customer",
        "NOT known_product AS missing_product",
    )


def reconcile_revenue(
    raw_sales_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Compare raw amounts with revenue, grouped by each reason that report totals may differ."""
    treatment_expr = "CASE WHEN sls_sales > 0 THEN 'kept' WHEN amount > 0 THEN 'derived' ELSE 'lost' END"
    return (
        _with_dimension_match_flags(raw_sales_df, customers_df, products_df)
        .withColumn("amount", repair_amount("sls_sales", "sls_quantity", "sls_price"))
        .groupBy(
            F.expr(treatment_expr).alias("treatment"),
            F.isnotnull(parse_int_date("sls_order_dt")).alias("is_dated"),
            "known_customer",
            "known_product",
        )
        .agg(
            F.count("*").alias("line_count"),
            total("sls_sales").alias("raw_amount"),
            total("amount").alias("revenue"),
        )
    )


def find_conflicting_orders(raw_sales_df: DataFrame) -> DataFrame:
    """Find orders with multiple customers, multiple order dates or duplicate lines."""
    sales_df = _with_clean_keys(raw_sales_df).filter("order_number IS NOT NULL")
    all_columns = sales_df.columns
    by_customer = ["order_number", "customer_id"]
    by_date = ["order_number", "sls_order_dt"]
    # Count all three grouping sets in one pass. Unique lines (nearly all) skip the second shuffle.
    counts_df = (
        sales_df.groupingSets([all_columns, by_customer, by_date], *all_columns)
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("grouping(customer_id) = 1 AS by_date"),
            F.expr("grouping(sls_order_dt) = 1 AS by_customer"),
        )
        .filter("by_customer OR by_date OR lines > 1")
    )
    orders_df = counts_df.groupBy("order_number").agg(
        F.expr("sum(if(by_customer, lines, 0)) AS line_count"),
        F.expr("count_if(by_customer AND customer_id IS NOT NULL) AS customer_count"),
        F.count(F.when(F.col("by_date"), parse_int_date("sls_order_dt"))).alias(
            "date_count"
        ),
        F.expr("sum(if(by_customer OR by_date, 0, lines - 1)) AS surplus_lines"),
    )
    return orders_df.filter("customer_count > 1 OR date_count > 1 OR surplus_lines > 0")


def find_missing_order_numbers(sales_df: DataFrame) -> DataFrame:
    """Find ranges of missing serial numbers between the lowest and highest of each ``prefix``.

    The serial number is the trailing digits of the order number, and the prefix is the rest. Any
    significant digits before the last 37 belong to the prefix. Only range boundaries are sorted:
    each serial n emits +1 at n and -1 at n + 1, so everything but the boundaries cancels out.
    """
    extract_sql = r"regexp_extract(order_number, r'(?s)^(.*?)0*([0-9]{1,37})\z', %d)"
    boundaries_df = (
        sales_df.selectExpr(
            f"{extract_sql % 1} AS prefix",
            f"try_cast({extract_sql % 2} AS decimal(38, 0)) AS serial",
        )
        .distinct()
        .selectExpr("prefix", "stack(2, serial, 1, serial + 1, -1) AS (edge, change)")
        .groupBy("prefix", "edge")
        .agg(F.sum("change").alias("change"))
        .filter("change <> 0")
    )
    gaps_df = (
        running_totals(
            boundaries_df, ["edge"], ["prefix"], gaps=F.expr("int(change < 0)")
        )
        .filter("running_gaps > 0 AND running_gaps < total_gaps")
        .groupBy("prefix", "running_gaps")
        .agg(
            F.expr("min(edge) AS first_missing"),
            F.expr("max(edge) - 1 AS last_missing"),
        )
    )
    return gaps_df.selectExpr(
        "prefix",
        "first_missing",
        "last_missing",
        "last_missing - first_missing + 1 AS missing_count",
    )


def recover_order_dates(sales_df: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Impute a ``recovered_date`` for each undated line and record the method used in ``basis``.

    If other lines of the order have dates, use the most frequent, breaking ties by the earliest
    (``same_order``). Otherwise, since orders are numbered chronologically, use the midpoint of the
    previous and next dated orders if they are at most ``max_gap_days`` apart (``neighbours``).
    If neither applies, the basis is ``none``.
    """
    by_order_and_date = sales_df.filter("order_number IS NOT NULL").groupBy(
        "order_number", "order_date"
    )
    orders_df = (
        by_order_and_date.agg(F.count("order_date").alias("votes"))
        .groupBy("order_number")
        .agg(F.expr("min_by(order_date, struct(-votes, order_date)) AS own_date"))
    )
    running_counts_df = running_totals(
        orders_df, ["order_number"], dated=F.expr("int(isnotnull(own_date))")
    )
    orders_df = stage(running_counts_df.withColumnRenamed("running_dated", "gap"))
    undated_df = orders_df.filter("own_date IS NULL")
    # The nth dated order is the lower bound of gap n and the upper bound of gap n - 1.
    bounds_expr = (
        "stack(2, gap, own_date, NULL, gap - 1, NULL, own_date) AS (gap, before, after)"
    )
    midpoints_df = (
        orders_df.filter("own_date IS NOT NULL")
        .selectExpr(bounds_expr)
        .join(undated_df.select("gap").distinct(), "gap", "semi")
        .groupBy("gap")
        .agg(
            F.max("before").alias("before"),
            F.expr("datediff(max(after), max(before)) AS days"),
        )
        .filter(f"days BETWEEN 0 AND {max_gap_days}")
        .selectExpr("gap", "date_add(before, int(days div 2)) AS midway")
    )
    imputed_df = lookup(undated_df, stage(midpoints_df), "gap", how="inner")
    order_dates_df = union_all([orders_df.filter("own_date IS NOT NULL"), imputed_df])
    return lookup(
        sales_df.filter("order_date IS NULL"), order_dates_df, "order_number"
    ).selectExpr(
        "order_number",
        "product_number",
        "customer_id",
        "amount",
        "coalesce(own_date, midway) AS recovered_date",
        "nvl2(own_date, 'same_order', nvl2(midway, 'neighbours', 'none')) AS basis",
    )


def find_price_outliers(raw_sales_df: DataFrame, factor: int = 3) -> DataFrame:
    """Find lines priced more than ``factor`` times above or below the product's exact median price.

    Medians are computed from a price histogram per product, so the lines of a high-volume product
    are never sorted or held in a single task.
    """
    sales_df = (
        _with_clean_keys(raw_sales_df)
        .filter("product_number IS NOT NULL AND sls_price > 0")
        .selectExpr(
            "order_number", "product_number", "customer_id", "sls_price AS price"
        )
    )
    histogram_df = cumulative_histogram(sales_df, "price", within=["product_number"])
    lower_median = "min(price) FILTER (WHERE 2 * rows_up_to >= rows_in_all)"
    upper_median = "min(price) FILTER (WHERE 2 * rows_up_to > rows_in_all)"
    medians_df = histogram_df.groupBy("product_number").agg(
        F.expr(f"(double({lower_median}) + {upper_median}) / 2 AS median_price")
    )
    return (
        lookup(sales_df, stage(medians_df), "product_number", how="inner")
        .filter(f"price > {factor} * median_price OR {factor}D * price < median_price")
        .select(*sales_df.columns, "median_price")
    )
