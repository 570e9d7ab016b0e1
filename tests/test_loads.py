"""Tests for loading extracts: refreshes, appends, failures, validation and exports. All data is synthetic."""

import time
from datetime import date
from pathlib import Path

import pytest

from tallyhouse.plans import export, gold, ingest, jobs, silver
from tallyhouse.plans.star import StarSchema
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources import feeds
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.specs import load_spec
from tests.helpers import assert_matches_sql, assert_rows, make_sale, write_csv


def read_bronze(warehouse: Warehouse, feed: feeds.Feed):
    return ingest.get_bronze_table(warehouse, feed).read()


def write_sales(root: Path, **files: list) -> str:
    for name, lines in files.items():
        write_csv(root / f"{feeds.SALES.path}_{name}.csv", lines)
    return str(root)


def test_refresh_overwrites_all_rows_and_is_idempotent(warehouse, tmp_path):
    ingest.refresh(
        warehouse,
        feeds.SALES,
        write_sales(tmp_path / "old", a=[make_sale("old")] * 3 + ["bad"]),
    )
    new_root = write_sales(
        tmp_path / "new", a=[make_sale(" new")], b=[make_sale(" new")], c=[]
    )
    for _ in range(2):
        ingest.refresh(warehouse, feeds.SALES, new_root)
        assert_rows(read_bronze(warehouse, feeds.SALES), [make_sale(" new")] * 2)
    assert ingest.get_quarantine_table(warehouse, feeds.SALES).read().isEmpty()


def test_append_keeps_existing_rows_and_duplicates(warehouse, tmp_path):
    root = write_sales(tmp_path / "good", a=[make_sale(), "bad"])
    for _ in range(2):
        ingest.append(warehouse, feeds.SALES, root)
    with pytest.raises(ingest.TooManyRejectsError):
        ingest.append(warehouse, feeds.SALES, root, max_rejects=0)
    assert_rows(read_bronze(warehouse, feeds.SALES), [make_sale()] * 2)


def test_reject_limit_applies_per_file(warehouse, tmp_path):
    at_limit_root = write_sales(
        tmp_path / "ten", a=[make_sale()] + ["bad"] * 10, b=["bad"] * 10
    )
    result = ingest.refresh(warehouse, feeds.SALES, at_limit_root)
    assert (result.rows_offered, result.rows_rejected) == (1, 20)

    with pytest.raises(ingest.TooManyRejectsError, match="sales_details_b.csv has 11"):
        ingest.refresh(
            warehouse,
            feeds.SALES,
            write_sales(tmp_path / "eleven", a=[make_sale()], b=["bad"] * 11),
        )
    assert read_bronze(warehouse, feeds.SALES).isEmpty()
    rejects_df = ingest.get_quarantine_table(warehouse, feeds.SALES).read()
    assert_rows(rejects_df, [("sales_details_b.csv", "field_count", "bad")] * 11)


def test_refresh_accepts_header_only_file_but_fails_on_empty_directory(
    warehouse, tmp_path
):
    assert (
        ingest.refresh(warehouse, feeds.SALES, write_sales(tmp_path, a=[])).rows_offered
        == 0
    )
    (tmp_path / feeds.PRODUCTS.path).mkdir()
    with pytest.raises(ingest.FeedMissingError):
        ingest.refresh(warehouse, feeds.PRODUCTS, str(tmp_path))
    assert (
        read_bronze(warehouse, feeds.SALES).isEmpty()
        and read_bronze(warehouse, feeds.PRODUCTS).isEmpty()
    )


def test_refresh_fails_on_tab_only_lines_and_hidden_files(warehouse, tmp_path):
    with pytest.raises(ingest.TooManyRejectsError, match="11 malformed"):
        ingest.refresh(
            warehouse, feeds.SALES, write_sales(tmp_path, a=[make_sale()] + ["\t"] * 11)
        )
    write_csv(tmp_path / feeds.SALES.path / "_b.csv", [make_sale()])
    with pytest.raises(ingest.HiddenFileError, match="_b.csv"):
        ingest.refresh(warehouse, feeds.SALES, str(tmp_path))


@pytest.mark.parametrize("data", ["odd", "empty"])
def test_bronze_load_accounts_for_every_input_line(spark, data_dirs, data):
    steps_df = jobs.bronze_load_all(spark, data_dirs[data])
    assert_matches_sql(
        steps_df.drop("duration_s"), load_spec("layer_load_outcomes"), data_dirs[data]
    )
    durations = [row.duration_s for row in steps_df.orderBy("step").collect()]
    assert 0 <= min(durations) and max(durations) == durations[-1]


@pytest.mark.parametrize(
    ("files", "outcome", "offered", "after"),
    [
        ({}, "missing", 0, 4),
        ({"a": [make_sale()] * 9 + ["bad"] * 11}, "too_many_rejects", 9, 4),
        ({"a": [make_sale()]}, "too_few_rows", 1, 4),
        ({"a": [make_sale()] * 2}, "replaced", 2, 2),
    ],
)
def test_refresh_if_valid_overwrites_only_when_checks_pass(
    warehouse, tmp_path, files, outcome, offered, after
):
    ingest.get_bronze_table(warehouse, feeds.SALES).replace(
        create_small_dataframe(
            warehouse.spark, [make_sale("old")] * 4, feeds.SALES.schema
        )
    )
    result = ingest.refresh_if_valid(
        warehouse, feeds.SALES, write_sales(tmp_path, **files)
    )
    assert (
        result.outcome,
        result.rows_before,
        result.rows_offered,
        result.rows_after,
    ) == (
        outcome,
        4,
        offered,
        after,
    )


def test_star_schema_with_duplicate_key_is_not_published(warehouse, data_dirs):
    star = StarSchema.at(warehouse.spark, data_dirs["odd"])

    def read_with_duplicate_products(table: silver.Cleansing):
        df = star.silver(table)
        return df.union(df) if table == silver.PRODUCTS else df

    with pytest.raises(gold.IntegrityError, match="dim_product repeats"):
        gold.load_layer(warehouse, read_with_duplicate_products)
    assert not any(
        warehouse.table("gold", name).exists()
        for name in ("dim_customer", "dim_product", "fact_sales")
    )


def test_mart_export_round_trips_and_overwrites_existing_years(warehouse):
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in export.MART_COLUMNS.items()
    )
    texts = [
        None,
        'say "hi", twice',
        '"',
        "a\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf",
        "\ttab ",
        "NULL",
        "#1",
        "東京𝒜",
    ]
    rows = [
        (
            2024,
            text,
            date(2024, 1, 2),
            2**40,
            text,
            "Male",
            text,
            text,
            text,
            text,
            None,
            7,
        )
        for text in texts
    ]
    rows.append((0, *[None] * 11))
    export.write_mart(
        warehouse,
        create_small_dataframe(warehouse.spark, [(1999, *rows[1][1:])], schema),
    )
    export.write_mart(warehouse, create_small_dataframe(warehouse.spark, rows, schema))
    assert_rows(export.read_mart(warehouse), rows)
