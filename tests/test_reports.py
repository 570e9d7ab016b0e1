"""Tests for reports with non-default arguments, using synthetic data with known results."""

from datetime import date

from tallyhouse.reports import customers, products, retention, shipping
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources import feeds
from tests.helpers import assert_rows, make_raw_table, make_sale, make_sales_lines


def test_rfm_ties_share_a_score_and_leave_gaps(spark):
    amounts = [5, 5, 5, 5, 5, 5, 9000, 10**6]
    sales = [
        make_sale(customer=customer_id, amount=amount)
        for customer_id, amount in enumerate(amounts)
    ]
    scores_df = customers.compute_rfm_scores(
        make_sales_lines(spark, sales), as_of=date(2024, 1, 17), levels=4
    )
    actual_df = scores_df.select(
        "recency_days", "revenue", "r_score", "m_score"
    ).distinct()
    assert_rows(actual_df, [(7, 5, 1, 1), (7, 9000, 1, 4), (7, 10**6, 1, 4)])


def test_abc_class_ends_exactly_at_threshold(spark):
    revenues = {"P1": 50, "P2": 25, "P3": 25}
    lines_df = make_sales_lines(
        spark,
        [
            make_sale(product=product, amount=revenue)
            for product, revenue in revenues.items()
        ],
    )
    products_df = create_small_dataframe(
        spark, [(product,) for product in ("P0", *revenues)], "product_number string"
    )
    classes_df = products.assign_abc_classes(
        lines_df, products_df, a_percent=50, b_percent=75
    )
    expected = [("P1", 1, "A"), ("P2", 2, "B"), ("P3", 3, "C"), ("P0", 4, "C")]
    assert_rows(classes_df.select("product_number", "rank_no", "abc_class"), expected)


def test_customer_stays_active_until_rolling_window_ends(spark):
    orders = [(1, 20240101), (1, 20240102), (2, 20240104), (2, 20240105)]
    lines_df = make_sales_lines(
        spark, [make_sale(customer=customer, ordered=day) for customer, day in orders]
    )
    counts_df = retention.count_rolling_customers(lines_df, spans=(2, 3)).drop(
        "stickiness"
    )
    expected = [(1, 1, 1), (2, 1, 1), (4, 1, 2), (5, 1, 1)]
    assert_rows(
        counts_df,
        [(date(2024, 1, day), *active_counts) for day, *active_counts in expected],
    )


def test_backlog_excludes_invalid_ship_dates(spark):
    sales = [
        make_sale(ordered=20240101, shipped=None, due=20240102, amount=1),
        make_sale(ordered=20240102, shipped=20240104, due=20240102, amount=10),
        make_sale(ordered=20240101, shipped=20240101, amount=100),
        make_sale(ordered=20231201, shipped=0, amount=1000),
    ]
    backlog_df = shipping.compute_daily_backlog(
        make_raw_table(spark, feeds.SALES, sales), as_of=date(2024, 1, 4)
    )
    expected = [(1, 1, 1, 0), (2, 2, 11, 0), (3, 2, 11, 2), (4, 1, 1, 1)]
    assert_rows(
        backlog_df, [(date(2024, 1, day), *metrics) for day, *metrics in expected]
    )
