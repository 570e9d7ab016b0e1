"""Tests for incremental updates: scope, idempotency and crash recovery. All data is synthetic."""

import os
from datetime import date
from pathlib import Path

import pytest

from tallyhouse.plans import drops
from tallyhouse.plans.customer_updates import CurrentCustomers, CustomerTotals
from tallyhouse.sources import feeds
from tallyhouse.sources.tables import Table
from tests.helpers import assert_rows, make_raw_table, make_sale, write_csv


@pytest.fixture
def dropped(warehouse, tmp_path_factory):
    """Return a factory that writes and validates CSV drop files named by arrival hour."""

    def make_validated_drops(lines_by_hour: dict[int, list]) -> drops.ValidatedDrops:
        drop_dir: Path = tmp_path_factory.mktemp("drops")
        for hour, lines in lines_by_hour.items():
            write_csv(drop_dir / f"{hour}.csv", lines)
            os.utime(drop_dir / f"{hour}.csv", (hour * 3600, hour * 3600))
        return drops.validate_drops(warehouse, str(drop_dir))

    return make_validated_drops


def test_append_validates_each_file_independently(warehouse, dropped):
    table = warehouse.table("bronze", "sales")
    validated_drops = dropped(
        {1: [make_sale()] + ["bad"] * 10, 2: [make_sale()] + ["\t"] * 11, 3: []}
    )
    drops.append(table, validated_drops)
    expected = [
        ("1.csv", "appended", 11, 10, 1, 2),
        ("2.csv", "refused", 12, 11, 0, 2),
        ("3.csv", "appended", 0, 0, 0, 2),
    ]
    assert_rows(drops.append(table, validated_drops), expected)
    assert drops.quarantine_table(warehouse).read().count() == 21


def test_hidden_file_is_reported_as_rejected(warehouse, tmp_path):
    write_csv(tmp_path / "_a.csv", [make_sale()])
    report = drops.append(
        warehouse.table("bronze", "sales"),
        drops.validate_drops(warehouse, str(tmp_path)),
    )
    assert_rows(report, [("_a.csv", "refused", 0, 0, 0, 0)])


def test_customer_merge_is_idempotent(warehouse):
    def make_customer(
        customer_id: int | None, name: str | None, year: int = 2020
    ) -> tuple:
        return customer_id, None, name, None, None, None, date(year, 1, 1)

    customers = CurrentCustomers(warehouse)
    customers.initialize(
        make_raw_table(
            warehouse.spark,
            feeds.CUSTOMERS,
            [make_customer(1, None), make_customer(2, "a"), make_customer(3, "c")],
        )
    )
    current_records = [
        make_customer(1, None),
        make_customer(2, "A", 2019),
        make_customer(4, "d"),
    ]
    extract_df = make_raw_table(
        warehouse.spark,
        feeds.CUSTOMERS,
        [*current_records, make_customer(4, "z", 2018), make_customer(None, "x")],
    )
    actions_df = customers.merge(extract_df).select("cst_id", "action")
    assert_rows(
        actions_df, [(1, "unchanged"), (2, "updated"), (3, "deleted"), (4, "inserted")]
    )
    assert_rows(
        customers.merge(extract_df),
        [(*record, "unchanged") for record in current_records],
    )
    assert_rows(customers.table.read(), current_records)


def test_totals_process_each_file_exactly_once_after_crash(
    warehouse, dropped, monkeypatch
):
    totals = CustomerTotals(warehouse)
    totals.initialize(
        make_raw_table(
            warehouse.spark, feeds.SALES, [make_sale(), make_sale(customer=None)]
        )
    )
    first_batch = [make_sale(ordered=20250101, amount=5)]
    second_batch = [make_sale(customer=2, ordered=0, amount=None, price=None)]
    totals.refresh(dropped({1: first_batch}))

    def simulate_crash(*_) -> None:
        raise KeyboardInterrupt

    all_drops = dropped({1: first_batch, 2: second_batch})
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "replace_partitions", simulate_crash)
        totals.refresh(all_drops)
    for _ in range(2):
        totals.refresh(all_drops)
        expected = [
            (1, 2, 1, 15, date(2024, 1, 10), date(2025, 1, 1)),
            (2, 1, 1, 0, None, None),
        ]
        assert_rows(totals.table.read(), expected)
