"""The gold layer: CRM and ERP data combined into a star schema of customers, products and sales."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.functions.dates import UNDATED, month_label_from_date
from tallyhouse.functions.money import total
from tallyhouse.operators.joins import (
    HotKeySample,
    fits_broadcast,
    lookup,
    lookup_with_partial_broadcast,
    union_all,
)
from tallyhouse.operators.staging import (
    with_pushdown_barrier,
    with_bounded_task_size,
    stage,
    temporary_stages,
)
from tallyhouse.plans import silver
from tallyhouse.session import bind_to_session, run_concurrently
from tallyhouse.sources.tables import StagedVersion, Table
from tallyhouse.sources.warehouse import Warehouse

_DIMENSIONS = ("dim_customer", "dim_product")


class IntegrityError(Exception):
    """A newly built star schema failed an integrity check and was not published."""


def with_demographics(
    customers: DataFrame, demographics: DataFrame, sample: HotKeySample | None = None
) -> DataFrame:
    """Add the ERP ``birth_date`` to silver customers, and use the ERP gender if the CRM has none."""
    erp_demographics = demographics.withColumnRenamed("gender", "erp_gender")
    gender_sql = (
        f"coalesce(nullif(gender, '{rules.UNKNOWN}'), erp_gender, '{rules.UNKNOWN}')"
    )
    return (
        lookup(customers, erp_demographics, "customer_number", sample=sample)
        .withColumn("gender", F.expr(gender_sql))
        .drop("erp_gender")
    )


def with_country(
    customers: DataFrame, locations: DataFrame, sample: HotKeySample | None = None
) -> DataFrame:
    """Add the ERP ``country`` to silver customers."""
    enriched = lookup(customers, locations, "customer_number", sample=sample)
    return enriched.fillna(rules.UNKNOWN, "country")


def dim_customer(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return one row per CRM customer, including those with no ERP match."""
    sample = HotKeySample(customers, "customer_number")
    enriched = with_demographics(customers, demographics, sample)
    return with_country(enriched, locations, sample).selectExpr(
        "customer_id AS customer_key",
        "customer_number",
        "first_name",
        "last_name",
        "marital_status",
        "gender",
        "birth_date",
        "country",
        "create_date",
    )


def dim_product(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return one row per product, from its latest version, including those with no ERP category."""
    enriched = lookup(products, categories, "category_id")
    return enriched.fillna(rules.UNKNOWN, silver.CATEGORIES.unknown_if_null).selectExpr(
        "product_number",
        "product_id AS product_key",
        "product_name",
        "category_id",
        "category",
        "subcategory",
        "maintenance",
        "cost",
        "product_line",
        "start_at",
    )


def sample_sales_keys(sales: DataFrame) -> HotKeySample:
    """Sample the sales join keys once, for reuse in both dimension joins."""
    join_keys = [
        key for key in ("product_number", "customer_id") if key in sales.columns
    ]
    return HotKeySample(sales, *join_keys)


def fact_sales(
    sales: DataFrame,
    customer_keys: DataFrame,
    product_keys: DataFrame,
    ids_first: bool = False,
) -> DataFrame:
    """Return every silver sales line with its dimension keys, which are null where unmatched.

    ``customer_keys`` and ``product_keys`` are the two dimensions, or just their key columns.
    With ``ids_first``, if the customers are too large to broadcast, a staged anti join first finds
    the distinct unmatched customer ids. The full sales rows are then joined only to those ids.
    """
    customers = customer_keys.selectExpr("customer_key AS customer_id", "customer_key")
    products = product_keys.select("product_number", "product_key")
    sample = sample_sales_keys(sales)
    if ids_first and not fits_broadcast(customers):
        unmatched_ids = stage(
            sales.select("customer_id")
            .distinct()
            .join(customers, "customer_id", "anti")
        )
        unmatched_flags = unmatched_ids.withColumn("is_unknown", F.lit(True))
        flagged = lookup_with_partial_broadcast(
            sales, unmatched_flags, "customer_id", sample
        )
        with_customer = flagged.selectExpr(
            "*", "if(is_unknown, NULL, customer_id) AS customer_key"
        )
    else:
        with_customer = lookup(sales, customers, "customer_id", sample=sample)
    if ids_first:
        with_keys = lookup_with_partial_broadcast(
            with_customer, products, "product_number", sample
        )
    else:
        with_keys = lookup(with_customer, products, "product_number", sample=sample)
    return with_keys.select(
        "order_number",
        "product_number",
        "customer_id",
        "product_key",
        "customer_key",
        "order_date",
        "ship_date",
        "due_date",
        "amount",
        "quantity",
        "price",
    )


def get_fact_table(warehouse: Warehouse) -> Table:
    """Return the fact table, partitioned by ``order_year`` (0 for undated lines)."""
    return warehouse.table("gold", "fact_sales", partition_by="order_year")


def load_layer(
    warehouse: Warehouse, read_silver: Callable[[silver.Cleansing], DataFrame]
) -> int:
    """Rebuild the star schema and return its total row count.

    All three tables are written and validated before any is published.
    """

    def stage_customers() -> StagedVersion:
        inputs = map(
            read_silver, (silver.CUSTOMERS, silver.DEMOGRAPHICS, silver.LOCATIONS)
        )
        dimension = bind_to_session(dim_customer(*inputs), sales.sparkSession)
        return warehouse.table("gold", "dim_customer").draft(dimension)

    def stage_products() -> StagedVersion:
        inputs = map(read_silver, (silver.PRODUCTS, silver.CATEGORIES))
        return warehouse.table("gold", "dim_product").draft(dim_product(*inputs))

    def stage_fact() -> StagedVersion:
        with temporary_stages():
            fact_rows = fact_sales(
                sales, customers.read(), products.read(), ids_first=True
            )
            return get_fact_table(warehouse).draft(with_order_year(fact_rows))

    spark = warehouse.spark
    sales = with_bounded_task_size(read_silver(silver.SALES))
    customers, products, line_count = run_concurrently(
        spark, [stage_customers, stage_products, sales.count]
    )
    fact, *_ = run_concurrently(
        spark,
        [
            stage_fact,
            lambda: _require_unique(customers, "customer_key"),
            lambda: _require_unique(products, "product_number"),
        ],
    )
    if fact.row_count != line_count:
        raise IntegrityError(
            f"The fact has {fact.row_count} rows for {line_count} sales lines."
        )
    for version in (customers, products, fact):
        version.publish()
    return customers.row_count + products.row_count + fact.row_count


def restate_months(
    warehouse: Warehouse, sales: DataFrame, months: Sequence[str]
) -> None:
    """Replace the fact rows for the given months with the silver ``sales`` for those months.

    Only the affected year partitions are rewritten. Keys are looked up in the stored dimensions.
    """
    fact = get_fact_table(warehouse)
    dimensions = [warehouse.table("gold", name).read() for name in _DIMENSIONS]
    sales_in_months = with_pushdown_barrier(sales, *sales.columns).filter(
        is_ordered_in_months(months)
    )
    existing_rows = with_bounded_task_size(
        fact.read().filter(F.col("order_year").isin(get_partition_years(months)))
    )
    unchanged_rows = existing_rows.filter(~is_ordered_in_months(months))
    with temporary_stages():
        restated_rows = with_order_year(
            fact_sales(sales_in_months, *dimensions, ids_first=True)
        )
        fact.replace_partitions(
            unchanged_rows.unionByName(restated_rows), get_partition_years(months)
        )


def is_ordered_in_months(months: Sequence[str]) -> Column:
    """Check whether ``order_date`` is in one of ``months``, each ``yyyy-MM`` or ``undated``."""
    return month_label_from_date(F.col("order_date")).isin(list(months))


def get_partition_years(months: Sequence[str]) -> list[int]:
    """Return the ``order_year`` partitions that contain the given months."""
    return sorted({0 if month == UNDATED else int(month[:4]) for month in months})


def with_order_year(sales: DataFrame) -> DataFrame:
    """Add an ``order_year`` column, which is 0 for undated sales lines."""
    return sales.selectExpr("*", "coalesce(year(order_date), 0) AS order_year")


def _require_unique(dimension: StagedVersion, key: str) -> None:
    duplicates = dimension.read().groupBy(key).count().filter("count > 1").take(1)
    if duplicates:
        raise IntegrityError(
            f"{dimension.table.name} repeats {key} {duplicates[0][key]!r}."
        )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return dimension row counts, plus fact row counts, orphan counts and revenue per order year."""
    dimension_counts = [
        warehouse.table("gold", name)
        .read()
        .selectExpr(
            f"'{name}' AS table_name", "0 AS order_year", "count(*) AS row_count"
        )
        for name in _DIMENSIONS
    ]
    fact = get_fact_table(warehouse).read()
    yearly_totals = fact.groupBy(
        F.lit("fact_sales").alias("table_name"), "order_year"
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(customer_key IS NULL) AS without_customer"),
        F.expr("count_if(product_key IS NULL) AS without_product"),
        total("amount").alias("revenue"),
    )
    return union_all([*dimension_counts, yearly_totals]).fillna(0)
