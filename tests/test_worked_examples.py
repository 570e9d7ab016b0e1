"""Tests for reports and loads on small synthetic datasets with hand-calculated results."""

from datetime import date, datetime

from tallyhouse.plans import layouts, marts
from tallyhouse.reports import margins, prices, sequences
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources import feeds
from tests.helpers import (
    assert_rows,
    format_csv_line,
    make_raw_table,
    make_sale,
    make_sales_lines,
    write_csv,
)


def test_date_dimension_covers_full_years_with_iso_weeks(spark):
    dates_df = marts.build_date_dimension(
        make_sales_lines(
            spark, [make_sale(ordered=20201231, due=20210105), make_sale(ordered=0)]
        )
    )
    assert dates_df.count() == 366 + 365
    assert_rows(
        dates_df.filter("date_key IN (20200229, 20210103)"),
        [
            (20200229, date(2020, 2, 29), 2020, 1, 2, 2020, 9, 6, True, True),
            (20210103, date(2021, 1, 3), 2021, 1, 1, 2020, 53, 7, True, False),
        ],
    )


def test_margin_uses_cost_as_of_order_date(spark):
    versions = [("P1", datetime(2024, 2, 1), 3), ("P1", datetime(2024, 3, 1), 4)]
    versions = create_small_dataframe(
        spark, versions, "product_number string, valid_from timestamp_ntz, cost int"
    )
    lines_df = make_sales_lines(
        spark,
        [make_sale(ordered=day, quantity=2) for day in (20240131, 20240229, 20240301)],
    )
    assert_rows(
        margins.compute_historical_margins(lines_df, versions),
        [("P1", 2024, 3, 30, 2, 6 + 8, 20 - 14)],
    )


def test_revenue_bridge_decomposes_change_into_four_effects(spark):
    sales = [
        make_sale(product="KEPT", ordered=20230101, quantity=2, amount=20),
        make_sale(product="KEPT", ordered=20240101, quantity=3, amount=36),
        make_sale(product="LOST", ordered=20230101, amount=5),
        make_sale(product="GAINED", ordered=20240101, amount=7),
    ]
    products_df = create_small_dataframe(
        spark, [], "product_number string, category string"
    )
    assert_rows(
        margins.compute_revenue_bridge(make_sales_lines(spark, sales), products_df),
        [
            ("Unknown", 2023, 0, 25, 25, 0, 0, 0),
            ("Unknown", 2024, 25, 43, 7, -5, 10, 6),
        ],
    )


def test_list_price_is_mode_with_highest_price_as_tiebreaker(spark):
    purchases_by_year = {
        2021: [(10, 1), (10, 1), (8, 5), (8, 1), (12, 1)],
        2022: [(11, 1)],
        2024: [(9, 1)],
    }
    sales = [
        make_sale(
            ordered=year * 10000 + 101,
            price=price,
            quantity=units,
            amount=price * units,
        )
        for year in purchases_by_year
        for price, units in purchases_by_year[year]
    ]
    assert_rows(
        prices.infer_list_prices(
            make_raw_table(
                spark,
                feeds.SALES,
                [*sales, make_sale(amount=99), make_sale(product=" ")],
            )
        ),
        [
            ("P1", 2021, 10, None, 5, 80, 2, 12),
            ("P1", 2022, 11, 1, 1, 11, 0, 0),
            ("P1", 2024, 9, None, 1, 9, 0, 0),
        ],
    )


def test_sequences_require_strictly_increasing_dates_and_allow_repeated_products(spark):
    purchase_histories = {
        1: ["A", "B", "A"],
        2: ["A", "C", "B", "AB"],
        3: ["AB"],
        4: ["C"],
    }
    sales = [
        make_sale(product=product, customer=customer, ordered=20240101 + day_offset)
        for customer in purchase_histories
        for day_offset, products in enumerate(purchase_histories[customer])
        for product in products
    ]
    assert_rows(
        sequences.find_frequent_sequences(
            make_sales_lines(spark, sales), min_customers=2
        ),
        [
            *((pair, 2, 2, 0.5, 2 / 3) for pair in ("A,A", "A,B", "B,A")),
            ("A,B,A", 3, 2, 0.5, 1.0),
        ],
    )


def test_csv_layout_is_detected_per_file(warehouse, tmp_path):
    header = format_csv_line(tuple(feeds.SALES.columns))
    line = format_csv_line(make_sale())
    write_csv(tmp_path / "usual.csv", [line, "bad"], header.upper())
    write_csv(
        tmp_path / "reversed.csv",
        [make_sale()[::-1]],
        ",".join(reversed(feeds.SALES.columns)),
    )
    write_csv(
        tmp_path / "semicolons.csv",
        ["a," + line.replace(",", ";")],
        header.replace(",", " ; "),
    )
    write_csv(tmp_path / "headless.csv", [], "\ufeff" + line)
    write_csv(tmp_path / "broken.csv", [line] + ["bad"] * 10, "not the header")
    assert_rows(
        layouts.load_with_layout_detection(warehouse, str(tmp_path)).read(),
        [
            ("usual.csv", False, *make_sale()),
            ("reversed.csv", True, *make_sale()),
            ("semicolons.csv", True, *make_sale("a,O1")),
            ("headless.csv", True, *make_sale()),
        ],
    )
