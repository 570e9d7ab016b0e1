"""Test that approximate aggregates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.reports import estimates, jobs
from tallyhouse.specs import load_spec
from tests.helpers import run_sql, get_sample_data_dir


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_dirs):
    return (
        get_sample_data_dir("sf0.01") if request.param == "sample" else data_dirs["odd"]
    )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = {
        row[:3]: row[3:]
        for row in run_sql(load_spec("category_period_counts"), data_dir)[1]
    }
    approx = {
        row[:3]: row[3:]
        for row in jobs.approx_distinct_customers(spark, data_dir).collect()
    }
    assert approx.keys() == exact.keys()
    for key, (line_count, *distinct_counts) in exact.items():
        assert approx[key][0] == line_count
        assert list(approx[key][1:]) == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_order_value_quantiles_are_within_rank_error_bound(spark, data_dir):
    values_by_year = dict(run_sql(load_spec("yearly_order_values"), data_dir)[1])
    quantile_rows = jobs.approx_order_value_quantiles(spark, data_dir).collect()
    assert len(quantile_rows) == 5 * len(values_by_year)
    for year, percentile, order_count, value in quantile_rows:
        min_rank = bisect_left(values_by_year[year], value) + 1
        max_rank = bisect_right(values_by_year[year], value)
        tolerance = 1 + 0.002 * order_count
        assert order_count == len(values_by_year[year]) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= order_count * percentile / 100
            <= max_rank + tolerance
        )


def assert_heavy_hitters(
    actual_df, exact_counts: dict[tuple, int], totals: dict[str, int]
) -> None:
    heavy_hitters = {
        (kind, key): (estimate, total)
        for kind, key, estimate, total in actual_df.collect()
    }
    assert heavy_hitters.keys() >= {
        (kind, key)
        for (kind, key), count in exact_counts.items()
        if count >= 0.005 * totals[kind]
    }
    for (kind, key), (estimate, total) in heavy_hitters.items():
        assert total == totals[kind] and exact_counts[kind, key] >= 0.004 * total
        assert abs(estimate - exact_counts[kind, key]) <= 0.001 * total


def test_heavy_hitters_include_all_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    rows = run_sql(load_spec("key_line_counts"), data_dir)[1]
    exact_counts = {(kind, key): n for kind, key, n, _ in rows}
    totals = {kind: total for kind, _, _, total in rows}
    assert_heavy_hitters(
        jobs.approx_heavy_hitters(spark, data_dir), exact_counts, totals
    )


def test_heavy_hitters_are_accurate_when_cardinality_exceeds_sketch_capacity(spark):
    customer_id_expr = (
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 256 = 1 THEN -2"
        " WHEN id < 100000 THEN -3 ELSE id END"
    )
    lines_df = spark.range(600_000, numPartitions=5).selectExpr(
        f"{customer_id_expr} AS customer_id", "string(NULL) AS product_number"
    )
    exact_counts = {
        ("customer", str(key)): n
        for key, n in lines_df.filter("customer_id < 0")
        .groupBy("customer_id")
        .count()
        .collect()
    }
    assert_heavy_hitters(
        estimates.find_heavy_hitters(lines_df), exact_counts, {"customer": 600_000}
    )
