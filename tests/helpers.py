"""Helpers for building small test inputs and comparing results against reference SQL."""

import math
import os
from collections.abc import Iterable, Sequence
from itertools import zip_longest
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import silver
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources import feeds

TABLES = [*(feed.table for feed in feeds.FEEDS), "extract_lines", "sales_drop_lines"]

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def get_sample_data_dir(scale: str) -> str:
    """Return the data folder for a scale factor, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over a data folder and return its Spark-style dtypes and its rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{file_pattern}'")
        result = connection.sql(sql)
        types = [str(dtype).lower() for dtype in result.types]
        types = [_SPARK_TYPES.get(dtype, dtype) for dtype in types]
        return list(zip(result.columns, types)), result.fetchall()


def _sort_key(row: tuple) -> list:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return [repr(non_floats), [value for value in row if isinstance(value, float)]]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def assert_rows(actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order, with a tolerance of 1e-9 for floats."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows = sorted(map(tuple, rows), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip_longest(
        actual_rows, expected_rows, fillvalue=()
    ):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the same columns, types and rows as a DuckDB query."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert result_df.dtypes == expected_dtypes
    assert_rows(result_df, expected_rows)


def make_sale(
    order: str | None = "O1",
    product: str | None = "P1",
    customer: int | None = 1,
    ordered: int | None = 20240110,
    shipped: int | None = None,
    due: int | None = None,
    amount: int | None = 10,
    quantity: int | None = 1,
    price: int | None = 10,
) -> tuple:
    """Build a raw sales row, using typical defaults for unspecified fields."""
    return order, product, customer, ordered, shipped, due, amount, quantity, price


def make_raw_table(
    spark: SparkSession, feed: feeds.Feed, rows: Sequence[tuple]
) -> DataFrame:
    return create_small_dataframe(spark, rows, feed.schema)


def make_sales_lines(spark: SparkSession, sales: Sequence[tuple]) -> DataFrame:
    """Build a silver sales DataFrame from raw sales rows."""
    return silver.SALES(make_raw_table(spark, feeds.SALES, sales))


def format_csv_line(row: tuple) -> str:
    return ",".join("" if value is None else str(value) for value in row)


def write_csv(path: Path, lines: Iterable[str | tuple], header: str = "header") -> None:
    """Write a CSV file with a header. Each line is either a string or a tuple of values."""
    path.parent.mkdir(parents=True, exist_ok=True)
    csv_lines = [
        line if isinstance(line, str) else format_csv_line(line) for line in lines
    ]
    path.write_text(
        "".join(f"{text}\n" for text in [header, *csv_lines]), encoding="utf-8"
    )


def write_extract(
    root: Path, copies: int = 1, without: feeds.Feed | None = None
) -> str:
    """Write an extract with one synthetic customer, product and sale, each line ``copies`` times."""
    lines = {
        feeds.CUSTOMERS: "1,C1,Ana,Lund,M,F,2020-01-01",
        feeds.PRODUCTS: "7,A:P1,Lamp,4,B,2020-01-01,",
        feeds.SALES: format_csv_line(make_sale()),
        feeds.DEMOGRAPHICS: "ERPC1,1990-05-06,Female",
        feeds.LOCATIONS: "c_1,FR",
        feeds.CATEGORIES: "A,Lighting,Lamps,N",
    }
    for feed, line in lines.items():
        if feed != without:
            write_csv(root / f"{feed.path}.csv", [line] * copies)
    return str(root)


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance in code points."""
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[j - 1] + 1,
                    prev_row[j - 1] + (char_a != char_b),
                )
            )
    return row[-1]
