"""The sales mart: sales lines with customer and product attributes, exported as CSV for dashboards."""

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import FACTS_BROADCAST_BYTES, fits_broadcast
from tallyhouse.operators.staging import with_bounded_task_size, stage
from tallyhouse.plans.gold import sample_sales_keys, with_order_year
from tallyhouse.plans.star import StarSchema, join_dimensions
from tallyhouse.sources import partitioned
from tallyhouse.sources.warehouse import Warehouse

MART_COLUMNS = {
    "order_year": "int",
    "order_number": "string",
    "order_date": "date",
    "customer_id": "bigint",
    "last_name": "string",
    "gender": "string",
    "country": "string",
    "product_number": "string",
    "product_name": "string",
    "category": "string",
    "quantity": "int",
    "amount": "bigint",
}

#: Use RFC 4180 quoting, which spreadsheets expect, and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

#: Multiline CSV files are not splittable on read, so keep them small.
ROWS_PER_FILE = 2_000_000


def get_mart_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/exports/sales_mart"


def build_sales_mart(star: StarSchema) -> DataFrame:
    """Return one denormalized row per sales line, including lines with no dimension match."""
    customers = star.dim_customer().select(
        "customer_key", "last_name", "gender", "country"
    )
    products = stage(
        star.dim_product().select("product_number", "product_name", "category")
    )
    sales = with_bounded_task_size(star.lines())
    if fits_broadcast(products, allowance=FACTS_BROADCAST_BYTES):
        # Join products last to keep their string columns out of the customer join's shuffle.
        sample = sample_sales_keys(sales)
        denormalized = join_dimensions(
            join_dimensions(sales, customers, sample=sample),
            products=products,
            sample=sample,
        )
    else:
        denormalized = join_dimensions(sales, customers, products)
    return with_order_year(denormalized).select(*MART_COLUMNS)


def write_mart(warehouse: Warehouse, mart: DataFrame) -> None:
    """Overwrite the export, partitioned by order year."""
    with partitioned.unsorted(mart) as df:
        writer = df.write.options(
            **_CSV_OPTIONS,
            maxRecordsPerFile=ROWS_PER_FILE,
            partitionOverwriteMode="static",
        )
        writer.partitionBy("order_year").csv(get_mart_path(warehouse), mode="overwrite")


def read_mart(warehouse: Warehouse) -> DataFrame:
    """Read the exported CSV files with the mart schema."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in MART_COLUMNS.items()
    )
    reader = warehouse.spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(get_mart_path(warehouse)).select(*MART_COLUMNS)
