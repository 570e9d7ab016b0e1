"""Incremental updates to stored customer tables, without reprocessing the full history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.staging import release, stage
from tallyhouse.plans import silver
from tallyhouse.plans.drops import ValidatedDrops
from tallyhouse.sources.feeds import CUSTOMERS
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.warehouse import Warehouse

_ACTION = """
    CASE WHEN stored IS NULL THEN 'inserted'
         WHEN delivered IS NULL THEN 'deleted'
         WHEN stored = delivered THEN 'unchanged'
         ELSE 'updated' END AS action"""


def get_current_records(raw_customers: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest raw record per customer id, with any named aggregates over its records."""
    customers_with_id = raw_customers.filter("cst_id IS NOT NULL")
    return latest_per_key(
        customers_with_id, ["cst_id"], ["cst_create_date"], **aggregates
    )


class CurrentCustomers:
    """The current raw record of every customer, and the change log of the last merge."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("bronze", "current_customers")
        self.changes = warehouse.table("audit", "customer_changes")

    def initialize(self, raw_customers: DataFrame) -> None:
        """Overwrite the table with the latest record for each customer."""
        self.table.replace(get_current_records(raw_customers))

    def merge(self, extract: DataFrame) -> DataFrame:
        """Sync the table with a full extract, and return each id's record and ``action``."""
        record = F.struct(*[name for name in CUSTOMERS.columns if name != "cst_id"])
        stored = self.table.read().select("cst_id", record.alias("stored"))
        incoming = get_current_records(extract).select(
            "cst_id", record.alias("delivered")
        )
        diff = stored.join(incoming, "cst_id", "full")
        diff = diff.selectExpr(
            "cst_id", "coalesce(delivered, stored) AS record", _ACTION
        )
        self.changes.replace(diff.select("cst_id", "record.*", "action"))
        changes = self.changes.read()
        self.table.replace(changes.filter("action <> 'deleted'").drop("action"))
        return changes


class CustomerTotals:
    """Incremental sales totals per customer, with each file name applied exactly once.

    A ledger records the batch that first included each file. Entries are written before their batch
    and take effect only once it is committed, so an interrupted refresh neither skips nor
    double-counts files. Each batch contains only the customers it changed.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = KeyedTable(warehouse, "gold", "customer_totals", "customer_id")
        self.ledger = warehouse.table("audit", "customer_totals_files")

    def initialize(self, raw_sales: DataFrame) -> None:
        """Compute the totals from the sales history and clear the ledger of applied files."""
        self.table.replace(_merge_totals(_lines_to_totals(raw_sales, is_new=False)))
        self.ledger.truncate("file_name string, batch int")

    def refresh(self, drops: ValidatedDrops) -> None:
        """Add the accepted files that are not applied yet; their lines count as ``new_lines``."""
        batch = max(self.table.batches(), default=0) + 1
        applied_files = self.ledger.read().filter(f"batch < {batch}")
        new_files = drops.files.filter("is_accepted").join(
            applied_files, "file_name", "anti"
        )
        self.ledger.replace(
            applied_files.union(new_files.select("file_name", F.lit(batch)))
        )
        pending_files = (
            self.ledger.read().filter(f"batch = {batch}").select("file_name")
        )
        if not pending_files.isEmpty():
            new_rows = lookup(drops.rows, pending_files, "file_name", how="semi")
            increments = stage(_merge_totals(_lines_to_totals(new_rows, is_new=True)))
            previous_totals = self.table.read(before=batch, keys_of=increments)
            self.table.update(
                _merge_totals(previous_totals.unionByName(increments)), batch
            )
            release(increments)


def _lines_to_totals(raw_sales: DataFrame, is_new: bool) -> DataFrame:
    """Map each sales line that has a customer id to a row in the totals schema."""
    return (
        silver.SALES(raw_sales)
        .filter("customer_id IS NOT NULL")
        .selectExpr(
            "customer_id",
            "1L AS line_count",
            f"{int(is_new)}L AS new_lines",
            "coalesce(amount, 0) AS revenue",
            "order_date AS first_order_date",
            "order_date AS last_order_date",
        )
    )


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("customer_id").agg(
        *[F.sum(name).alias(name) for name in ("line_count", "new_lines", "revenue")],
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    )
