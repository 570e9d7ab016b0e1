"""Job entry points that load or build tables from a data directory. Loads use a sandbox warehouse."""

from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_labels_between
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.staging import stage
from tallyhouse.plans import (
    bronze,
    drops,
    export,
    gold,
    ingest,
    layouts,
    marts,
    silver,
    versions,
)
from tallyhouse.plans.build import build_warehouse
from tallyhouse.plans.customer_updates import CurrentCustomers, CustomerTotals
from tallyhouse.plans.monthly_sales import MonthlySales
from tallyhouse.plans.rehearsal import SandboxRun
from tallyhouse.plans.standing import StandingWarehouse
from tallyhouse.plans.star import StarSchema, StoredStarSchema
from tallyhouse.reports import trends
from tallyhouse.session import run_concurrently, create_small_dataframe
from tallyhouse.sources import csv_files, feeds
from tallyhouse.sources.feeds import Feed
from tallyhouse.sources.warehouse import Warehouse

#: The order date range restated by an extract's sales feed.
RESTATED_PERIOD = (date(2024, 7, 1), date(2024, 12, 31))


def bronze_redefine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate a partial bronze layer twice and return the schemas of its six empty tables."""
    warehouse = Warehouse.sandbox(spark)
    bronze.import_tables(warehouse, StarSchema.at(spark, data_dir).raw, feeds.CRM_FEEDS)
    bronze.define_layer(warehouse)
    bronze.define_layer(warehouse)
    return bronze.describe_layer(warehouse)


def bronze_load_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six feeds and return status, row counts and duration per feed and for the batch."""
    sandbox = SandboxRun(spark, data_dir)
    return bronze.load_layer(sandbox.warehouse, sandbox.land_extract()).summary()


def _refresh_and_read(warehouse: Warehouse, feed: Feed, extract_root: str) -> DataFrame:
    """Refresh and read a bronze table. It is left empty if the feed is missing or invalid."""
    with suppress(ingest.FeedError):
        ingest.refresh(warehouse, feed, extract_root)
    return ingest.get_bronze_table(warehouse, feed).read()


def _reload_over_snapshot(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    sandbox = SandboxRun(spark, data_dir)
    sandbox.start_from_snapshot([feed])
    return _refresh_and_read(sandbox.warehouse, feed, sandbox.land_extract([feed]))


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw customer table after overwriting its snapshot rows with the extract."""
    return _reload_over_snapshot(spark, data_dir, feeds.CUSTOMERS)


def bronze_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw product table after overwriting its snapshot rows with the extract."""
    return _reload_over_snapshot(spark, data_dir, feeds.PRODUCTS)


def bronze_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sales table after overwriting its snapshot rows with the extract."""
    return _reload_over_snapshot(spark, data_dir, feeds.SALES)


def bronze_erp_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the three raw ERP tables independently and union their rows, tagged by table name."""
    sandbox = SandboxRun(spark, data_dir)
    extract_root = sandbox.land_extract(feeds.ERP_FEEDS)

    def reload_table(feed: Feed) -> DataFrame:
        df = _refresh_and_read(sandbox.warehouse, feed, extract_root)
        return df.select(F.lit(feed.table).alias("table_name"), "*")

    return union_all(
        run_concurrently(
            spark, [partial(reload_table, feed) for feed in feeds.ERP_FEEDS]
        )
    )


def guarded_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh snapshot tables whose feeds pass validation and report why the rest were skipped."""
    sandbox = SandboxRun(spark, data_dir)
    sandbox.start_from_snapshot()
    return bronze.refresh_sound_tables(sandbox.warehouse, sandbox.land_extract())


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return all malformed extract and drop file lines, with file and reason."""
    sandbox = SandboxRun(spark, data_dir)
    extract_root, drop_folder = run_concurrently(
        spark, [sandbox.land_extract, sandbox.land_drops]
    )
    parsed_by_feed = {"sales_drop": drops.read_drops(spark, drop_folder)}
    for feed in feeds.FEEDS:
        with suppress(ingest.FeedMissingError):
            parsed_by_feed[feed.name] = ingest.read_feed(spark, feed, extract_root)
    rejects = [
        csv_files.get_rejected_lines(lines).select(F.lit(name).alias("feed"), "*")
        for name, lines in parsed_by_feed.items()
    ]
    quarantine = sandbox.warehouse.table("quarantine", "all_feeds")
    quarantine.replace(union_all(rejects))
    return quarantine.read()


def bulk_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append drop files to the raw sales table and report each file's added rows or rejection."""
    sandbox = SandboxRun(spark, data_dir)
    table = ingest.get_bronze_table(sandbox.warehouse, feeds.SALES)
    initial_load = partial(table.replace, sandbox.snapshot.raw(feeds.SALES))
    _, validated_drops = run_concurrently(
        spark, [initial_load, sandbox.validated_drops]
    )
    return drops.append(table, validated_drops)


def drop_file_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the drop files' rows, detecting each file's delimiter and column order."""
    sandbox = SandboxRun(spark, data_dir)
    return layouts.load_with_layout_detection(
        sandbox.warehouse, sandbox.land_drops()
    ).read()


def customer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extract into the customer table and return each record with its merge action."""
    sandbox = SandboxRun(spark, data_dir)
    customers = CurrentCustomers(sandbox.warehouse)
    initial_load = partial(customers.initialize, sandbox.snapshot.raw(feeds.CUSTOMERS))
    _, extract = run_concurrently(
        spark, [initial_load, partial(sandbox.well_formed_rows, feeds.CUSTOMERS)]
    )
    return customers.merge(extract)


def sales_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert orders from the drop files, replacing re-sent ones, and return the stored lines."""
    sandbox = SandboxRun(spark, data_dir)
    sales = MonthlySales(sandbox.warehouse)
    initial_load = partial(sales.initialize, sandbox.snapshot.raw(feeds.SALES))
    _, validated_drops = run_concurrently(
        spark, [initial_load, sandbox.validated_drops]
    )
    sales.upsert_orders(validated_drops)
    return sales.table.read().select(*feeds.SALES.columns, "source_file")


def sales_window_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly line counts and revenue before and after reloading the restated months."""
    sandbox = SandboxRun(spark, data_dir)
    sales = MonthlySales(sandbox.warehouse)
    initial_load = partial(sales.initialize, sandbox.snapshot.raw(feeds.SALES))
    _, restated = run_concurrently(
        spark, [initial_load, partial(sandbox.well_formed_rows, feeds.SALES)]
    )
    before = stage(sales.totals().toDF("order_month", "lines_before", "revenue_before"))
    sales.reload_months(restated, *RESTATED_PERIOD)
    after = sales.totals().toDF("order_month", "lines_after", "revenue_after")
    monthly_totals = before.join(after, "order_month", "full").fillna(0)
    return monthly_totals.select(
        "order_month", "lines_before", "lines_after", "revenue_before", "revenue_after"
    )


def customer_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh and return sales totals per customer, using only the drop files."""
    sandbox = SandboxRun(spark, data_dir)
    totals = CustomerTotals(sandbox.warehouse)
    initial_load = partial(totals.initialize, sandbox.snapshot.raw(feeds.SALES))
    _, validated_drops = run_concurrently(
        spark, [initial_load, sandbox.validated_drops]
    )
    totals.refresh(validated_drops)
    return totals.table.read()


def silver_load_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver layer and return a row count reconciliation for each raw table."""
    return silver.load_layer(
        Warehouse.sandbox(spark), StarSchema.at(spark, data_dir).raw
    )


def gold_load_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and write the star schema, then return its control totals."""
    warehouse = Warehouse.sandbox(spark)
    gold.load_layer(warehouse, StarSchema.at(spark, data_dir).silver)
    return gold.compute_control_totals(warehouse)


def gold_window_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload restated months from the sales feed, if present, and return gold control totals."""
    sandbox = SandboxRun(spark, data_dir)
    initial_load = partial(
        gold.load_layer, sandbox.warehouse, StarSchema(sandbox.snapshot.raw).silver
    )
    _, extract_root = run_concurrently(
        spark, [initial_load, partial(sandbox.land_extract, [feeds.SALES])]
    )
    with suppress(ingest.FeedMissingError):
        parsed = ingest.read_feed(spark, feeds.SALES, extract_root)
        restated = silver.SALES(csv_files.get_accepted_rows(parsed, feeds.SALES))
        gold.restate_months(
            sandbox.warehouse, restated, month_labels_between(*RESTATED_PERIOD)
        )
    return gold.compute_control_totals(sandbox.warehouse)


def warehouse_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return star schema totals by year and market, before and after applying an extract."""
    sandbox = SandboxRun(spark, data_dir)
    layers = StandingWarehouse(sandbox.warehouse)
    initial_load = partial(layers.initialize, sandbox.snapshot.raw)
    _, extract_root = run_concurrently(spark, [initial_load, sandbox.land_extract])
    before = stage(layers.yearly_totals().selectExpr("'before' AS phase", "*"))
    layers.apply_extract(extract_root, *RESTATED_PERIOD)
    return before.union(layers.yearly_totals().selectExpr("'after' AS phase", "*"))


def warehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three layers from CSV files and return monthly sales by country and category."""
    sandbox = SandboxRun(spark, data_dir)
    warehouse = sandbox.warehouse
    if build_warehouse(warehouse, sandbox.land_extract()).error is not None:
        return create_small_dataframe(spark, [], trends.MONTHLY_MARKETS_SCHEMA)
    star = StoredStarSchema(warehouse)
    return trends.monthly_markets(star.lines(), star.dim_customer(), star.dim_product())


def sales_mart_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the denormalized sales mart as CSV partitioned by order year and read it back."""
    warehouse = Warehouse.sandbox(spark)
    export.write_mart(
        warehouse, export.build_sales_mart(StarSchema.at(spark, data_dir))
    )
    return export.read_mart(warehouse)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest CRM record, with trimmed names and standardized codes."""
    return StarSchema.at(spark, data_dir).silver(silver.CUSTOMERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest CRM version, with its key split into category and number."""
    return StarSchema.at(spark, data_dir).silver(silver.PRODUCTS)


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales lines with parsed dates and repaired amounts and prices."""
    return StarSchema.at(spark, data_dir).silver(silver.SALES)


def silver_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validated birth date and gender per ERP customer number."""
    return StarSchema.at(spark, data_dir).silver(silver.DEMOGRAPHICS)


def silver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one standardized country name per ERP customer number."""
    return StarSchema.at(spark, data_dir).silver(silver.LOCATIONS)


def silver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one category, subcategory and maintenance flag per ERP category id."""
    return StarSchema.at(spark, data_dir).silver(silver.CATEGORIES)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension: CRM customers with ERP birth date, gender and country."""
    return StarSchema.at(spark, data_dir).dim_customer()


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension: each product's latest version with its ERP category."""
    return StarSchema.at(spark, data_dir).dim_product()


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact table: all cleansed lines with their customer and product keys."""
    return StarSchema.at(spark, data_dir).fact_sales()


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its totals and shipping status (open, partial or shipped)."""
    return marts.build_order_fact(StarSchema.at(spark, data_dir).lines())


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension, covering every year referenced by a sales line."""
    return marts.build_date_dimension(StarSchema.at(spark, data_dir).lines())


def product_version_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build contiguous validity ranges for product versions and check each recorded end date."""
    raw_products = StarSchema.at(spark, data_dir).raw(feeds.PRODUCTS)
    return versions.build_validity_ranges(
        versions.deduplicate_product_versions(raw_products)
    )
