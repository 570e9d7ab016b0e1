"""Job entry points that run the data quality checks on a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_all
from tallyhouse.plans import silver
from tallyhouse.plans.star import StarSchema
from tallyhouse.quality import (
    checks,
    cleansing,
    deliveries,
    profiles,
    sales_lines,
    systems,
)
from tallyhouse.sources import archive, csv_files, feeds
from tallyhouse.sources.snapshot import Snapshot


def _union_table_reports(build_report: Callable[[feeds.Feed], DataFrame]) -> DataFrame:
    return union_all(
        [
            build_report(feed).selectExpr(f"'{feed.table}' AS table_name", "*")
            for feed in feeds.FEEDS
        ]
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table that fail the key, whitespace, date and amount checks."""
    read_raw = StarSchema.at(spark, data_dir).raw
    return _union_table_reports(lambda feed: checks.check_table(read_raw(feed), feed))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: null count, distinct count, range and most frequent value."""
    read_raw = StarSchema.at(spark, data_dir).raw
    return profiles.profile_columns(
        {feed.table: read_raw(feed) for feed in feeds.FEEDS}
    )


def code_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every code used by the sources with its standard value, to identify unmapped codes."""
    read_raw = StarSchema.at(spark, data_dir).raw
    return union_all(
        [
            profiles.count_codes(read_raw(feed), mappings)
            for feed, mappings in profiles.CODE_COLUMNS.items()
        ]
    )


def cleansing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each raw column that the silver layer changes, sets to null or fills."""
    read_raw = StarSchema.at(spark, data_dir).raw
    tables_by_feed = {table.feed: table for table in silver.TABLES}
    return _union_table_reports(
        lambda feed: cleansing.count_changes(read_raw(feed), tables_by_feed[feed])
    )


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales lines that reference an unknown customer or product."""
    star = StarSchema.at(spark, data_dir)
    return sales_lines.find_orphan_lines(
        star.raw(feeds.SALES), star.customer_keys(), star.product_numbers()
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw amounts with reported revenue, split by repairs, undated lines and orphans."""
    star = StarSchema.at(spark, data_dir)
    return sales_lines.reconcile_revenue(
        star.raw(feeds.SALES), star.customer_keys(), star.product_numbers()
    )


def order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with conflicting customers, conflicting dates or duplicate lines."""
    return sales_lines.find_conflicting_orders(
        StarSchema.at(spark, data_dir).raw(feeds.SALES)
    )


def order_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the order number sequence, which suggest missing files or orders."""
    return sales_lines.find_missing_order_numbers(
        StarSchema.at(spark, data_dir).lines()
    )


def order_date_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute dates for undated sales lines from the same order or from adjacent orders."""
    return sales_lines.recover_order_dates(StarSchema.at(spark, data_dir).lines())


def price_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales lines whose unit price is far from the product's median."""
    return sales_lines.find_price_outliers(
        StarSchema.at(spark, data_dir).raw(feeds.SALES)
    )


def crm_erp_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer records that are missing, duplicated or inconsistent across the CRM and ERP."""
    read_raw = StarSchema.at(spark, data_dir).raw
    return systems.reconcile_customers(
        read_raw(feeds.CUSTOMERS),
        read_raw(feeds.DEMOGRAPHICS),
        read_raw(feeds.LOCATIONS),
    )


def _read_stored_and_incoming(
    snapshot: Snapshot, feed: feeds.Feed
) -> tuple[DataFrame, DataFrame]:
    lines_df = archive.filter_data_lines(snapshot.extract_archive()).filter(
        F.col("feed") == feed.name
    )
    return snapshot.raw(feed), csv_files.get_accepted_rows(
        csv_files.parse_lines(lines_df, feed), feed
    )


def extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table that reloading the extract would keep, add and remove."""
    snapshot = Snapshot(spark, data_dir)

    def diff_feed(feed: feeds.Feed) -> DataFrame:
        period_col = "sls_order_dt" if feed == feeds.SALES else None
        return deliveries.compare_rows(
            *_read_stored_and_incoming(snapshot, feed), period_col
        )

    return _union_table_reports(diff_feed)


def extract_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift in columns and cross-column checks between the extract and the stored tables."""
    snapshot = Snapshot(spark, data_dir)

    def detect_feed_drift(feed: feeds.Feed) -> DataFrame:
        cross_checks = deliveries.CROSS_CHECKS.get(feed)
        return deliveries.detect_column_drift(
            *_read_stored_and_incoming(snapshot, feed), cross_checks
        )

    return _union_table_reports(detect_feed_drift)


def drop_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit drop files for problems that raise no load error: bad headers and duplicate files."""
    return deliveries.audit_files(Snapshot(spark, data_dir).drop_archive(), feeds.SALES)
