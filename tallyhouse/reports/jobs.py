"""Job entry points that run the reports on a data directory's snapshot."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.staging import with_bounded_task_size
from tallyhouse.plans.star import StarSchema
from tallyhouse.plans.versions import deduplicate_product_versions
from tallyhouse.reports import (
    baskets,
    customers,
    estimates,
    margins,
    prices,
    products,
    retention,
    sequences,
    shipping,
    trends,
)
from tallyhouse.session import bind_to_session
from tallyhouse.sources import feeds
from tallyhouse.sources.warehouse import Warehouse


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's orders, products, units, revenue, order value and recency."""
    star = StarSchema.at(
        with_bounded_task_size(StarSchema.at(spark, data_dir).lines()).sparkSession,
        data_dir,
    )
    return bind_to_session(
        customers.summarize_customers(star.lines(), star.customer_keys()), spark
    )


def customer_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customers, repeat buyers and revenue by country and gender, with subtotals."""
    star = StarSchema.at(spark, data_dir)
    return customers.summarize_by_country_and_gender(star.lines(), star.dim_customer())


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score buyers from 1 to 5 on recency, frequency and monetary value, for campaign targeting."""
    return customers.compute_rfm_scores(StarSchema.at(spark, data_dir).lines())


def age_band_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales by ten-year age band and category."""
    star = StarSchema.at(spark, data_dir)
    return customers.summarize_sales_by_age_band(
        star.lines(), star.people(), star.categories()
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for each monthly cohort of first-time buyers."""
    return retention.compute_monthly_cohorts(StarSchema.at(spark, data_dir).lines())


def customer_lifecycle_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed buyers per month."""
    return retention.compute_monthly_lifecycle(StarSchema.at(spark, data_dir).lines())


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repeat buyer's time between purchases and flag overdue buyers."""
    return retention.compute_purchase_intervals(StarSchema.at(spark, data_dir).lines())


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers over rolling 1-, 7- and 30-day windows for each sales day."""
    return retention.count_rolling_customers(StarSchema.at(spark, data_dir).lines())


def product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each product's orders, customers, units, revenue and margin."""
    star = StarSchema.at(spark, data_dir)
    return products.summarize_products(star.lines(), star.dim_product())


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products in each category, with their share of category revenue."""
    star = StarSchema.at(spark, data_dir)
    return products.get_top_products_per_category(star.lines(), star.dim_product())


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every product an ABC class by cumulative revenue share."""
    star = StarSchema.at(spark, data_dir)
    return products.assign_abc_classes(star.lines(), star.product_numbers())


def product_yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's yearly revenue with its prior year, its average and other products."""
    return products.compute_yearly_performance(StarSchema.at(spark, data_dir).lines())


def margin_at_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's yearly margin using the cost in effect on each order date."""
    star = StarSchema.at(spark, data_dir)
    return margins.compute_historical_margins(
        star.lines(), deduplicate_product_versions(star.raw(feeds.PRODUCTS))
    )


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's yearly revenue change into volume, price and new or lost products."""
    star = StarSchema.at(spark, data_dir)
    return margins.compute_revenue_bridge(star.lines(), star.categories())


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are bought together, with confidence and lift, for cross-selling."""
    return baskets.find_frequent_pairs(StarSchema.at(spark, data_dir).lines())


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size as candidates for product bundles."""
    return baskets.find_frequent_itemsets(StarSchema.at(spark, data_dir).lines())


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent product purchase sequences as leads for follow-up offers."""
    return sequences.find_frequent_sequences(StarSchema.at(spark, data_dir).lines())


def list_price_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each product's yearly list price, its change, and the revenue lost to discounts."""
    return prices.infer_list_prices(StarSchema.at(spark, data_dir).raw(feeds.SALES))


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue, units, orders and customers per month, quarter and year."""
    return trends.period_totals(StarSchema.at(spark, data_dir).lines())


def sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue and monthly and yearly growth, filling in months with no sales."""
    return trends.revenue_growth(StarSchema.at(spark, data_dir).lines())


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales for every combination of year, country and category, with all subtotals."""
    star = StarSchema.at(spark, data_dir)
    return trends.market_cube(star.lines(), star.countries(), star.categories())


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's daily revenue with its previous four weeks and flag anomalies."""
    star = StarSchema.at(spark, data_dir)
    return trends.daily_anomalies(star.lines(), star.countries())


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's seasonal revenue indexes by month of year and day of week."""
    star = StarSchema.at(spark, data_dir)
    return trends.seasonal_indexes(star.lines(), star.categories())


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days to ship and the share of late lines per country and order month."""
    star = StarSchema.at(spark, data_dir)
    return shipping.compute_shipping_times(star.lines(), star.countries())


def open_line_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog of unshipped lines, with its value and overdue count."""
    return shipping.compute_daily_backlog(
        StarSchema.at(spark, data_dir).raw(feeds.SALES)
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and orders per category and period from stored monthly sketches."""
    star = StarSchema.at(spark, data_dir)
    sketch_table = Warehouse.sandbox(spark).table("gold", "monthly_sketches")
    sketch_table.replace(
        estimates.build_monthly_sketches(star.lines(), star.categories())
    )
    return estimates.estimate_distinct_counts(sketch_table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of order value per year."""
    return estimates.estimate_order_value_quantiles(
        StarSchema.at(spark, data_dir).lines()
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products and customers that appear on at least 0.5% of all sales lines."""
    return estimates.find_heavy_hitters(StarSchema.at(spark, data_dir).lines())
