"""The silver layer: raw tables cleansed, standardized and deduplicated by key.

Unmapped codes stay null during deduplication so that they rank last in tie-breaking, and are
filled with Unknown afterwards.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.functions import money
from tallyhouse.functions.dates import null_if_out_of_range, parse_int_date
from tallyhouse.functions.text import (
    clean_code,
    clean_text,
    normalize_customer_number,
    split_key,
    standardize,
)
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.session import run_concurrently, create_small_dataframe
from tallyhouse.sources import feeds
from tallyhouse.sources.feeds import Feed
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Cleansing:
    """Rules for transforming a raw table into a silver table.

    ``columns`` returns the cleansed columns for a snapshot date. If ``key`` is set, records are
    deduplicated on it, keeping the one with the highest ``recency`` values. Ties are broken by
    the remaining columns in descending order.
    """

    name: str
    feed: Feed
    columns: Callable[[date], dict[str, Column]]
    key: str | None = None
    recency: tuple[str, ...] = ()
    unknown_if_null: tuple[str, ...] = ()

    def records(
        self, raw_df: DataFrame, as_of: date = rules.SNAPSHOT_DATE
    ) -> DataFrame:
        """Cleanse all raw rows without deduplicating. Unmapped codes become null."""
        return raw_df.select(_alias_columns(self.columns, as_of))

    def __call__(
        self,
        raw_df: DataFrame,
        as_of: date = rules.SNAPSHOT_DATE,
        observation: Observation | None = None,
    ) -> DataFrame:
        """Build the silver table from a raw table.

        ``observation`` collects the raw row count metrics ``read`` and ``without_key``.
        """
        records = self.records(raw_df, as_of)
        if self.key is None:
            return _observe_metrics(
                records, observation, "count(*) AS read", "0 AS without_key"
            )
        # Observe after the shuffle: upstream rows would be double-counted if an executor is lost.
        deduplicated = _observe_metrics(
            latest_per_key(records, [self.key], self.recency, records=F.count("*")),
            observation,
            "coalesce(sum(records), 0) AS read",
            f"coalesce(sum(if({self.key} IS NULL, records, 0)), 0) AS without_key",
        )
        valid_records = deduplicated.filter(f"{self.key} IS NOT NULL").drop("records")
        return valid_records.fillna(rules.UNKNOWN, self.unknown_if_null)


def _observe_metrics(
    rows: DataFrame, observation: Observation | None, *metrics: str
) -> DataFrame:
    return (
        rows
        if observation is None
        else rows.observe(observation, *map(F.expr, metrics))
    )


@cache
def _alias_columns(
    columns: Callable[[date], dict[str, Column]], as_of: date
) -> list[Column]:
    return [column.alias(name) for name, column in columns(as_of).items()]


def _customer_columns(as_of: date) -> dict[str, Column]:
    return {
        "customer_id": F.col("cst_id"),
        "customer_number": normalize_customer_number("cst_key"),
        "first_name": clean_text("cst_firstname"),
        "last_name": clean_text("cst_lastname"),
        "marital_status": standardize("cst_marital_status", rules.MARITAL_STATUSES),
        "gender": standardize("cst_gndr", rules.GENDERS),
        "create_date": F.col("cst_create_date"),
    }


def _product_columns(as_of: date) -> dict[str, Column]:
    category_id, product_number = split_key("prd_key", rules.PRODUCT_KEY_SEPARATOR)
    start_at = F.col("prd_start_dt")
    return {
        "product_number": product_number,
        "product_id": F.col("prd_id"),
        "category_id": category_id,
        "product_name": clean_text("prd_nm"),
        "cost": F.col("prd_cost"),
        "product_line": standardize("prd_line", rules.PRODUCT_LINES),
        "start_at": start_at,
        "end_at": null_if_out_of_range(F.col("prd_end_dt"), earliest=start_at),
    }


def _sales_columns(as_of: date) -> dict[str, Column]:
    order_date = parse_int_date("sls_order_dt")
    measures = ("sls_sales", "sls_quantity", "sls_price")
    return {
        "order_number": clean_code("sls_ord_num"),
        "product_number": clean_code("sls_prd_key"),
        "customer_id": F.col("sls_cust_id"),
        "order_date": order_date,
        "ship_date": null_if_out_of_range(
            parse_int_date("sls_ship_dt"), earliest=order_date
        ),
        "due_date": null_if_out_of_range(
            parse_int_date("sls_due_dt"), earliest=order_date
        ),
        "amount": money.repair_amount(*measures),
        "quantity": money.positive_or_null("sls_quantity"),
        "price": money.repair_price(*measures),
    }


def _demographic_columns(as_of: date) -> dict[str, Column]:
    return {
        "customer_number": normalize_customer_number("cid"),
        "birth_date": null_if_out_of_range(
            F.col("bdate"), F.lit(rules.EARLIEST_BIRTH_DATE), F.lit(as_of)
        ),
        "gender": standardize("gen", rules.GENDERS),
    }


def _location_columns(as_of: date) -> dict[str, Column]:
    return {
        "customer_number": normalize_customer_number("cid"),
        "country": standardize("cntry", rules.COUNTRIES, keep_unmapped=True),
    }


def _category_columns(as_of: date) -> dict[str, Column]:
    return {
        "category_id": clean_code("id"),
        "category": clean_text("cat"),
        "subcategory": clean_text("subcat"),
        "maintenance": standardize("maintenance", rules.YES_OR_NO),
    }


CUSTOMERS = Cleansing(
    "customers",
    feeds.CUSTOMERS,
    _customer_columns,
    key="customer_id",
    recency=("create_date",),
    unknown_if_null=("marital_status", "gender"),
)
PRODUCTS = Cleansing(
    "products",
    feeds.PRODUCTS,
    _product_columns,
    key="product_number",
    recency=("start_at",),
    unknown_if_null=("product_line",),
)
SALES = Cleansing("sales", feeds.SALES, _sales_columns)
DEMOGRAPHICS = Cleansing(
    "demographics",
    feeds.DEMOGRAPHICS,
    _demographic_columns,
    key="customer_number",
    unknown_if_null=("gender",),
)
LOCATIONS = Cleansing(
    "locations",
    feeds.LOCATIONS,
    _location_columns,
    key="customer_number",
    unknown_if_null=("country",),
)
CATEGORIES = Cleansing(
    "categories",
    feeds.CATEGORIES,
    _category_columns,
    key="category_id",
    unknown_if_null=("category", "subcategory", "maintenance"),
)
TABLES = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)

_ROW_COUNTS_SCHEMA = """
    table_name string, rows_read bigint, rows_without_key bigint,
    rows_superseded bigint, rows_written bigint"""


def load_layer(
    warehouse: Warehouse,
    read_raw: Callable[[Feed], DataFrame],
    as_of: date = rules.SNAPSHOT_DATE,
) -> DataFrame:
    """Overwrite the silver tables and return read, null-key, superseded and written row counts."""

    def load_table(cleansing: Cleansing) -> tuple:
        table = warehouse.table("silver", cleansing.name)
        observation = Observation()
        table.replace(cleansing(read_raw(cleansing.feed), as_of, observation))
        written = table.read().count()
        read = observation.get["read"]
        without_key = observation.get["without_key"]
        return (
            cleansing.feed.table,
            read,
            without_key,
            read - without_key - written,
            written,
        )

    row_counts = run_concurrently(
        warehouse.spark, [partial(load_table, cleansing) for cleansing in TABLES]
    )
    return create_small_dataframe(warehouse.spark, row_counts, _ROW_COUNTS_SCHEMA)
