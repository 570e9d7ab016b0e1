"""Data access for reports: materialized or computed warehouse tables, and join helpers."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import rules
from tallyhouse.operators.joins import (
    HotKeySample,
    lookup,
    lookup_with_partial_broadcast,
)
from tallyhouse.plans import gold, ingest, silver
from tallyhouse.sources import feeds
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.warehouse import Warehouse


class StarSchema:
    """Silver and gold as views over raw tables. Each view reads only the raw tables it needs."""

    def __init__(
        self,
        read_raw: Callable[[feeds.Feed], DataFrame],
        as_of: date = rules.SNAPSHOT_DATE,
    ):
        self.raw = read_raw
        self.as_of = as_of

    @staticmethod
    def at(spark: SparkSession, folder: str) -> StarSchema:
        """Open the stored star schema, falling back to views over bronze, then over a snapshot."""
        warehouse = Warehouse(spark, folder)
        if gold.get_fact_table(warehouse).version():
            return StoredStarSchema(warehouse)
        if any(
            ingest.get_bronze_table(warehouse, feed).version() for feed in feeds.FEEDS
        ):
            return StarSchema(StoredStarSchema(warehouse).raw)
        return StarSchema(Snapshot(spark, folder).raw)

    def silver(self, cleansing: silver.Cleansing) -> DataFrame:
        return cleansing(self.raw(cleansing.feed), self.as_of)

    def lines(self) -> DataFrame:
        """Return the cleansed sales lines, the input to most reports."""
        return self.silver(silver.SALES)

    def dim_customer(self) -> DataFrame:
        inputs = map(
            self.silver, (silver.CUSTOMERS, silver.DEMOGRAPHICS, silver.LOCATIONS)
        )
        return gold.dim_customer(*inputs)

    def dim_product(self) -> DataFrame:
        return gold.dim_product(
            self.silver(silver.PRODUCTS), self.silver(silver.CATEGORIES)
        )

    def fact_sales(self) -> DataFrame:
        product_keys = self.silver(silver.PRODUCTS).withColumnRenamed(
            "product_id", "product_key"
        )
        return gold.fact_sales(self.lines(), self.customer_keys(), product_keys)

    def customer_keys(self) -> DataFrame:
        """Return the ``customer_key`` column of the customer dimension."""
        ids = self.raw(feeds.CUSTOMERS).selectExpr("cst_id AS customer_key")
        return ids.filter("customer_key IS NOT NULL").distinct()

    def product_numbers(self) -> DataFrame:
        """Return the ``product_number`` column of the product dimension."""
        numbers = silver.PRODUCTS.records(self.raw(feeds.PRODUCTS)).select(
            "product_number"
        )
        return numbers.filter("product_number IS NOT NULL").distinct()

    def countries(self) -> DataFrame:
        """Return the ``customer_key`` and ``country`` columns of the customer dimension."""
        enriched = gold.with_country(
            self.silver(silver.CUSTOMERS), self.silver(silver.LOCATIONS)
        )
        return enriched.selectExpr("customer_id AS customer_key", "country")

    def people(self) -> DataFrame:
        """Return the customer dimension without ``country``."""
        customers = self.silver(silver.CUSTOMERS)
        demographics = self.silver(silver.DEMOGRAPHICS)
        enriched = gold.with_demographics(customers, demographics)
        return enriched.withColumnRenamed("customer_id", "customer_key")

    def categories(self) -> DataFrame:
        """Return the ``product_number`` and ``category`` columns of the product dimension."""
        return self.dim_product().select("product_number", "category")


class StoredStarSchema(StarSchema):
    """A star schema that reads a warehouse's published tables to avoid repeating the cleansing."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(
            lambda feed: self._read("bronze", feed.table).selectExpr(*feed.columns)
        )
        self._warehouse = warehouse

    def silver(self, cleansing: silver.Cleansing) -> DataFrame:
        return self._read("silver", cleansing.name)

    def lines(self) -> DataFrame:
        return self.fact_sales().drop("product_key", "customer_key")

    def dim_customer(self) -> DataFrame:
        return self._read("gold", "dim_customer")

    def dim_product(self) -> DataFrame:
        return self._read("gold", "dim_product")

    def fact_sales(self) -> DataFrame:
        return self._read("gold", "fact_sales").drop("order_year")

    def customer_keys(self) -> DataFrame:
        return self.dim_customer().select("customer_key")

    def product_numbers(self) -> DataFrame:
        return self.dim_product().select("product_number")

    def countries(self) -> DataFrame:
        return self.dim_customer().select("customer_key", "country")

    def people(self) -> DataFrame:
        return self.dim_customer().drop("country")

    def _read(self, layer: str, table_name: str) -> DataFrame:
        published = self._warehouse.table(layer, table_name).published()
        if published is None:
            raise LookupError(
                f"The warehouse at {self._warehouse.root} has no {layer}.{table_name}."
            )
        return published.read()


def join_dimensions(
    lines: DataFrame,
    customers: DataFrame | None = None,
    products: DataFrame | None = None,
    sample: HotKeySample | None = None,
) -> DataFrame:
    """Join sales lines to the given dimensions, filling codes with Unknown for unmatched rows.

    If ``lines`` is aggregated, pass :func:`gold.sample_sales_keys` of the underlying lines as
    ``sample``.
    """
    enriched, sample = lines, sample or gold.sample_sales_keys(lines)
    if products is not None:
        enriched = lookup_with_partial_broadcast(
            enriched, products, "product_number", sample
        )
    if customers is not None:
        customers_by_id = customers.withColumnRenamed("customer_key", "customer_id")
        enriched = lookup(enriched, customers_by_id, "customer_id", sample=sample)
    code_columns = {
        name for cleansing in silver.TABLES for name in cleansing.unknown_if_null
    }
    return enriched.fillna(
        rules.UNKNOWN, [name for name in enriched.columns if name in code_columns]
    )


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    """Return the sales lines that have an order date."""
    return lines.filter("order_date IS NOT NULL")


def filter_purchases(lines: DataFrame) -> DataFrame:
    """Return sales lines with an order date and a customer id, even if the id is not in the CRM."""
    return lines.filter("order_date IS NOT NULL AND customer_id IS NOT NULL")
