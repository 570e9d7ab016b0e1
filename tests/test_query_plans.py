"""Tests for physical plan properties that determine whether a job scales."""

import re

import pytest

from tallyhouse.plans import ingest
from tallyhouse.plans import jobs as loads
from tallyhouse.quality import jobs as quality
from tallyhouse.reports import jobs as reports
from tallyhouse.sources import feeds
from tests.helpers import get_sample_data_dir, write_extract

#: Methods with more bytecode than this are interpreted by the JVM and never JIT-compiled.
JIT_LIMIT = 8000


@pytest.fixture
def explain(capsys):
    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data_dir(data_dirs):
    return data_dirs["sample"]


def get_sales_scan_columns(plan: str) -> list[list[str]]:
    """Return the columns read by each scan of the sales table."""
    return [
        re.findall(r"sls_\w+", scan)
        for scan in re.findall(r"ReadSchema: struct<sls_.*", plan)
    ]


def test_parsing_and_cleansing_sales_need_no_shuffle(
    spark, explain, data_dir, tmp_path
):
    assert "Exchange" not in explain(
        ingest.read_feed(spark, feeds.SALES, write_extract(tmp_path))
    )
    assert "Exchange" not in explain(loads.silver_sales(spark, data_dir))


def test_report_prunes_unused_columns(spark, explain, data_dir):
    plan = explain(reports.sales_growth(spark, data_dir))
    assert get_sales_scan_columns(plan) == [
        ["sls_order_dt", "sls_sales", "sls_quantity", "sls_price"]
    ]


def test_salted_joins_preserve_column_pruning(shuffling_spark, explain):
    plan = explain(
        reports.daily_revenue_anomalies(shuffling_spark, get_sample_data_dir("sf0.01"))
    )
    assert "_salt" in plan and "BroadcastExchange" not in plan
    assert [len(columns) for columns in get_sales_scan_columns(plan)] == [5]


@pytest.mark.parametrize(
    "job",
    [
        reports.sales_cube,
        reports.sales_trend,
        reports.rolling_active_customers,
        reports.open_line_backlog,
        reports.margin_at_order_date,
        quality.column_profile,
        quality.order_conflicts,
        quality.quality_report,
    ],
    ids=lambda job: job.__name__,
)
def test_sales_are_scanned_once(spark, explain, data_dir, job):
    assert len(get_sales_scan_columns(explain(job(spark, data_dir)))) == 1


@pytest.mark.parametrize(
    "job",
    [loads.fact_sales, reports.sales_cube, quality.orphan_sales],
    ids=lambda job: job.__name__,
)
def test_sales_are_sampled_once_and_scanned_once_without_broadcasts(
    shuffling_spark, data_dir, job
):
    status_store = shuffling_spark._jsparkSession.sharedState().statusStore()
    listener_bus = shuffling_spark.sparkContext._jsc.sc().listenerBus()
    description = f"scans of {job.__name__}"
    shuffling_spark.sparkContext.setJobDescription(description)
    job(shuffling_spark, data_dir).write.format("noop").mode("overwrite").save()
    shuffling_spark.sparkContext.setJobDescription(None)
    listener_bus.waitUntilEmpty()

    recent_runs = status_store.executionsList().takeRight(20)
    job_runs = [
        run
        for run in map(recent_runs.apply, range(recent_runs.size()))
        if run.description() == description
    ]
    assert (
        sum(
            len(get_sales_scan_columns(run.physicalPlanDescription()))
            for run in job_runs
        )
        == 2
    )


def test_top_products_uses_partial_window_group_limit(spark, explain, data_dir):
    assert "row_number(), 5, Partial" in explain(reports.top_products(spark, data_dir))


def test_largest_generated_method_is_below_jit_limit(
    spark, explain, data_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    parsed_df = ingest.read_feed(session, feeds.SALES, write_extract(tmp_path)).filter(
        "reason IS NULL"
    )
    for df in (parsed_df, loads.fact_sales(session, data_dir)):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert max(map(int, method_sizes)) < JIT_LIMIT
