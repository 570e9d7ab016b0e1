"""Streaming sales aggregations. ``sales_df`` is a stream of silver sales lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import total
from tallyhouse.operators.staging import stage
from tallyhouse.plans.star import filter_dated_lines, filter_purchases
from tallyhouse.reports.trends import with_market
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import sinks
from tallyhouse.streaming.runner import process_available, upsert_streaming_aggregate

_WEEKLY_SCHEMA = f"""
    week_start date, country string, category string,
    line_count bigint, revenue bigint, {sinks.BATCH_ID} bigint"""

_SESSIONS_SCHEMA = """
    customer_id bigint, spell_start date, spell_end date, line_count bigint, revenue bigint"""


def update_daily_revenue(warehouse: Warehouse, sales_df: DataFrame) -> Table:
    """Update line count, units and revenue per order date. Late rows update their original date."""
    daily_df = (
        filter_dated_lines(sales_df)
        .groupBy("order_date")
        .agg(
            F.count("*").alias("line_count"),
            total("quantity").alias("units"),
            total("amount").alias("revenue"),
        )
    )
    return upsert_streaming_aggregate(
        warehouse.table("gold", "daily_revenue"), daily_df, ["order_date"]
    )


def update_weekly_markets(
    warehouse: Warehouse,
    sales_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
) -> Table:
    """Update line count and revenue per week, country and category.

    Pass materialized dimensions. They are joined per micro-batch, because only a batch can be
    sampled for the skewed keys that a join with a large dimension has to redistribute.
    """
    table = warehouse.table("gold", "weekly_markets")
    table.create(_WEEKLY_SCHEMA)
    keys = ["week_start", "country", "category"]

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> None:
        grouped = with_market(batch_df, customers_df, products_df).groupBy(keys)
        totals_df = grouped.agg(
            F.count("*").alias("line_count"), total("amount").alias("revenue")
        )
        sinks.add_batch(table, totals_df, keys, batch_id)

    input_df = filter_dated_lines(sales_df).selectExpr(
        "trunc(order_date, 'week') AS week_start",
        "customer_id",
        "product_number",
        "amount",
    )
    process_available(input_df, aggregate_batch, table, "append")
    return table


def update_purchase_sessions(
    warehouse: Warehouse, sales_df: DataFrame, max_gap_days: int = 30
) -> KeyedTable:
    """Update each customer's sessions: runs of order dates at most ``max_gap_days`` apart.

    A late row may extend a session or merge two, so no session is ever final, and a session window
    would have to emit all of them for every batch. Instead the table holds the state, and each
    batch is merged only with the sessions of the customers it contains.
    """
    table = KeyedTable(warehouse, "gold", "buying_spells", "customer_id")
    table.create(_SESSIONS_SCHEMA)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_sales = batch_df.groupBy(
            "customer_id", F.col("order_date").alias("spell_start")
        )
        daily_sales = stage(
            daily_sales.agg(
                F.count("*").alias("line_count"), total("amount").alias("revenue")
            )
        )
        existing_df = table.read(before=batch_id, keys_of=daily_sales)
        sessions_df = existing_df.unionByName(
            daily_sales.selectExpr("*", "spell_start AS spell_end")
        )
        table.update(_merge_sessions(sessions_df, max_gap_days), batch_id)

    input_df = filter_purchases(sales_df).select("customer_id", "order_date", "amount")
    process_available(input_df, merge_batch, table.versions, "append")
    return table


def _merge_sessions(sessions_df: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge each customer's sessions that overlap or are at most ``max_gap_days`` apart."""
    window = Window.partitionBy("customer_id").orderBy("spell_start", "spell_end")
    max_previous_end = F.max("spell_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn("quiet", F.datediff("spell_start", max_previous_end))
        .withColumn("spell", F.count_if(F.col("quiet") > max_gap_days).over(window))
        .groupBy("customer_id", "spell")
        .agg(
            F.expr("min(spell_start) AS spell_start"),
            F.expr("max(spell_end) AS spell_end"),
            F.expr("sum(line_count) AS line_count"),
            F.expr("sum(revenue) AS revenue"),
        )
        .drop("spell")
    )
