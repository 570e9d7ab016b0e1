"""Tests for shuffle volume and parallelism of jobs over all sales lines. All data is synthetic."""

import uuid

import pytest
from pyspark.sql import functions as F

from tallyhouse.models.lateness import predict_late_orders
from tallyhouse.operators import joins, staging
from tallyhouse.plans import export, gold
from tallyhouse.plans.build import build_warehouse
from tallyhouse.plans.star import StoredStarSchema
from tallyhouse.quality.profiles import profile_columns
from tallyhouse.reports.customers import summarize_customers
from tallyhouse.reports.jobs import customer_report
from tallyhouse.sources import feeds
from tallyhouse.sources.warehouse import Warehouse
from tests.helpers import (
    assert_rows,
    make_raw_table,
    make_sale,
    make_sales_lines,
    write_csv,
    write_extract,
)

SALES = [make_sale(f"O{i // 50}", shipped=20240112, due=20240115) for i in range(1000)]


@pytest.fixture
def session(spark):
    """Return a session in which every dimension exceeds the auto-broadcast threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    return session


@pytest.fixture
def built(session, tmp_path):
    """Build a warehouse with one customer, one product and 1,001 sales lines."""
    warehouse = Warehouse.sandbox(session)
    write_csv(tmp_path / f"{feeds.SALES.path}_2.csv", SALES)
    build_warehouse(warehouse, write_extract(tmp_path))
    return warehouse


def collect_stages(spark, action) -> list:
    """Run the action and return the status store entry for each of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        id_
        for job_id in tracker.getJobIdsForGroup(job_group)
        for id_ in tracker.getJobInfo(job_id).stageIds
    }
    tracked_ids = [id_ for id_ in stage_ids if tracker.getStageInfo(id_)]
    return [sc._jsc.sc().statusStore().lastStageAttempt(id_) for id_ in tracked_ids]


def count_full_shuffles(spark, action) -> int:
    return sum(
        stage.shuffleWriteRecords() >= len(SALES)
        for stage in collect_stages(spark, action)
    )


def get_max_post_shuffle_tasks(spark, action) -> int:
    return max(
        stage.numTasks()
        for stage in collect_stages(spark, action)
        if stage.shuffleReadRecords()
    )


def test_partial_broadcast_shuffles_only_facts_with_rare_keys(session, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 20)
    key_expr = "CASE id % 10 WHEN 0 THEN id WHEN 1 THEN NULL ELSE id % 3 END AS key"
    fact_df = session.range(3000).selectExpr("id", key_expr)
    dim_df = staging.stage(session.range(500).selectExpr("id AS key", "-id AS value"))
    actual = []

    def run_join() -> None:
        actual.extend(
            joins.lookup_with_partial_broadcast(fact_df, dim_df, "key").collect()
        )

    assert (
        max(stage.shuffleWriteRecords() for stage in collect_stages(session, run_join))
        <= 600
    )
    assert_rows(actual, fact_df.join(dim_df, "key", "left").collect())


def test_export_shuffles_sales_lines_only_by_customer(built):
    def run_export() -> None:
        export.write_mart(built, export.build_sales_mart(StoredStarSchema(built)))

    assert count_full_shuffles(built.spark, run_export) == 1
    assert_rows(
        export.read_mart(built).groupBy("last_name", "product_name").count(),
        [("Lund", "Lamp", 1001)],
    )


def test_column_profile_scales_tasks_with_row_count_and_merges_partial_counts(
    session, monkeypatch
):
    monkeypatch.setattr(staging, "SMALL_PARTITION_ROWS", 50)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    df = session.range(1000, numPartitions=1).selectExpr(
        "id", "string(nullif(id % 3, 0)) AS code"
    )
    actual = []
    assert (
        get_max_post_shuffle_tasks(
            session, lambda: actual.extend(profile_columns({"t": df}).collect())
        )
        == 20
    )
    expected = [
        ("t", "id", 1000, 0, 1000, "0", "999", "0", 1),
        ("t", "code", 1000, 334, 2, "1", "2", "1", 333),
    ]
    assert_rows(actual, expected)


def test_lateness_prediction_preaggregates_orders_with_enough_parallelism(
    built, monkeypatch
):
    monkeypatch.setattr(staging, "SMALL_PARTITION_ROWS", 50)
    built.spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    star = StoredStarSchema(built)
    stages = collect_stages(
        built.spark,
        lambda: predict_late_orders(star.lines(), star.countries(), star.dim_product()),
    )
    assert max(stage.shuffleWriteRecords() for stage in stages) < 100
    assert max(stage.numTasks() for stage in stages) == 20


def test_fact_load_and_restatement_avoid_full_shuffle_when_products_exceed_broadcast_limit(
    built, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 20)
    products_table = built.table("silver", "products")
    star = StoredStarSchema(built)
    replicated_df = products_table.read().withColumn(
        "product_id", F.expr("explode(sequence(1L, 100L))")
    )
    products_table.replace(
        replicated_df.withColumn("product_number", F.expr("concat('P', product_id)"))
    )

    def load_and_restate() -> None:
        gold.load_layer(built, star.silver)
        gold.restate_months(built, built.table("silver", "sales").read(), ["2024-01"])

    assert count_full_shuffles(built.spark, load_and_restate) == 0
    assert_rows(
        star.fact_sales().groupBy("customer_key", "product_key").count(), [(1, 1, 1001)]
    )


def test_customer_summary_scales_tasks_with_row_count(session, monkeypatch):
    monkeypatch.setattr(staging, "SMALL_PARTITION_ROWS", 50)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines_df = make_sales_lines(session, SALES)
    customers_df = session.range(1, 3).toDF("customer_key")
    actual = []

    def collect_summaries() -> None:
        summaries_df = summarize_customers(lines_df, customers_df)
        assert summaries_df.sparkSession is session
        actual.extend(
            summaries_df.select(
                "customer_key", "order_count", "product_count", "revenue"
            ).collect()
        )

    assert get_max_post_shuffle_tasks(session, collect_summaries) >= 20
    assert_rows(actual, [(1, 20, 1, 10_000), (2, 0, 0, 0)])


def test_customer_report_uses_small_input_splits(session, monkeypatch, tmp_path):
    monkeypatch.setattr(staging, "SMALL_TASK_BYTES", 100)
    for feed, rows in {feeds.SALES: SALES, feeds.CUSTOMERS: [(1, *[None] * 6)]}.items():
        make_raw_table(session, feed, rows).coalesce(1).write.parquet(
            f"{tmp_path}/{feed.table}.parquet"
        )
    stages = collect_stages(
        session, lambda: customer_report(session, str(tmp_path)).collect()
    )
    assert (
        max(stage.numTasks() for stage in stages if stage.inputRecords() == len(SALES))
        > 20
    )
