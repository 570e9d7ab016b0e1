"""Tests for data quality reports on inputs with known results. All data is synthetic."""

from datetime import date, datetime

import pytest

from tallyhouse.plans import silver
from tallyhouse.quality.cleansing import count_changes
from tallyhouse.quality.deliveries import CROSS_CHECKS, audit_files, detect_column_drift
from tallyhouse.quality.sales_lines import (
    find_missing_order_numbers,
    recover_order_dates,
)
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources import feeds
from tallyhouse.sources.snapshot import Snapshot
from tests.helpers import (
    assert_rows,
    make_raw_table,
    make_sale,
    make_sales_lines,
    get_sample_data_dir,
)


def test_cleansing_changes_are_counted_per_column(spark):
    sales = [
        make_sale(),
        make_sale(" o1", " ", ordered=20240230, shipped=20240301),
        make_sale(shipped=20240109, due=20240110, amount=None),
        make_sale(amount=-3, quantity=0),
        make_sale(price=0),
        (None,) * 9,
    ]
    expected = {
        "sls_ord_num": (1, 0, 0),
        "sls_prd_key": (0, 1, 0),
        "sls_order_dt": (0, 1, 0),
        "sls_ship_dt": (0, 1, 0),
        "sls_due_dt": (0, 0, 0),
        "sls_sales": (0, 1, 1),
        "sls_quantity": (0, 1, 0),
        "sls_price": (1, 0, 0),
    }
    changes_df = count_changes(make_raw_table(spark, feeds.SALES, sales), silver.SALES)
    assert_rows(changes_df, [(name, 6, *counts) for name, counts in expected.items()])


def test_detects_drift_in_swapped_and_all_null_columns(spark):
    baseline_df = make_raw_table(
        spark,
        feeds.CATEGORIES,
        [("A.1", "Audio", "Speakers", "Y"), ("A.2", "Audio", "Cables", None)],
    )
    incoming_df = make_raw_table(
        spark, feeds.CATEGORIES, [("A.3", "Radios", "Audio", None)] * 3
    )
    expected = [
        ("id", 0.0, 3.0, 0.0, 3.0, False),
        ("cat", 0.0, 5.0, 0.0, 6.0, True),
        ("subcat", 0.0, 7.0, 0.0, 5.0, True),
        ("maintenance", 0.5, 1.0, 1.0, None, True),
    ]
    assert_rows(
        detect_column_drift(baseline_df, incoming_df).drop(
            "stored_level", "delivered_level"
        ),
        expected,
    )
    assert all(
        row.has_drifted
        for row in detect_column_drift(baseline_df, incoming_df.limit(0)).collect()
    )


@pytest.mark.parametrize(
    ("swapped", "flagged"),
    [
        ((), set()),
        (("sls_sales", "sls_price"), {"amount_is_quantity_times_price"}),
        (
            ("sls_order_dt", "sls_due_dt"),
            {"ordered_before_shipped", "ordered_before_due", "shipped_before_due"},
        ),
    ],
)
def test_cross_checks_detect_swapped_columns_with_similar_value_lengths(
    spark, swapped, flagged
):
    baseline_df = Snapshot(spark, get_sample_data_dir("sf0.01")).raw(feeds.SALES)
    incoming_df = baseline_df.filter("sls_order_dt > 20240700").withColumns(
        {
            target_col: baseline_df[source_col]
            for target_col, source_col in zip(swapped, reversed(swapped))
        }
    )
    drift_df = detect_column_drift(baseline_df, incoming_df, CROSS_CHECKS[feeds.SALES])
    assert {row.column_name for row in drift_df.collect() if row.has_drifted} == flagged


def test_finds_order_number_gaps_per_prefix_and_in_large_sequence_numbers(spark):
    order_numbers = [
        "A1",
        "a003 ",
        "A3",
        "A4",
        "A9",
        "B2",
        "NONE",
        None,
        f"L{10**20}",
        f"L{10**20 + 3}",
    ]
    gaps_df = find_missing_order_numbers(
        make_sales_lines(spark, [make_sale(number) for number in order_numbers])
    )
    assert_rows(
        [(prefix, *map(int, gap)) for prefix, *gap in gaps_df.collect()],
        [("A", 2, 2, 1), ("A", 5, 8, 4), ("L", 10**20 + 1, 10**20 + 2, 2)],
    )


def test_recovers_order_date_from_same_order_or_nearby_orders(spark):
    dated = [
        ("B", 20240101),
        ("B", 20240102),
        ("B", 20240102),
        ("E", 20240109),
        ("G", 20240117),
    ]
    undated = [(number, 0) for number in ("A", " b", "C", "D", "D", "F", "H", None)]
    lines_df = make_sales_lines(
        spark, [make_sale(number, ordered=day) for number, day in dated + undated]
    )
    expected = [
        ("B", date(2024, 1, 2), "same_order"),
        *((number, date(2024, 1, 5), "neighbours") for number in "CDD"),
        *((number, None, "none") for number in ("A", "F", "H", None)),
    ]
    assert_rows(
        recover_order_dates(lines_df).select("order_number", "recovered_date", "basis"),
        expected,
    )


def test_audit_files_detects_duplicate_files_regardless_of_line_order(spark):
    header = ",".join(feeds.SALES.columns)
    arrived_at = datetime(2025, 1, 1)
    contents = {
        "a": [header.upper(), "1", "2"],
        "b": ["other", "2\r", " ", "1"],
        "c": [header, "1", "1"],
    }
    lines = [
        (name, arrived_at, *line)
        for name in contents
        for line in enumerate(contents[name], start=1)
    ]
    schema = (
        "file_name string, arrived_at timestamp_ntz, line_no long, line_text string"
    )
    expected = [
        ("a", arrived_at, 2, True, None),
        ("b", arrived_at, 2, False, "a"),
        ("c", arrived_at, 2, True, None),
    ]
    assert_rows(
        audit_files(create_small_dataframe(spark, lines, schema), feeds.SALES), expected
    )
