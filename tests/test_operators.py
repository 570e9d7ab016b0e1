"""Tests comparing the generic operators with brute-force results on random data with skew, ties and nulls."""

import random
import time
from bisect import bisect_right
from collections import Counter, defaultdict
from datetime import date
from itertools import accumulate, combinations
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import cooccurrence, joins
from tallyhouse.operators.calendar import fill_gaps
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.cooccurrence import Baskets
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.running import cumulative_histogram, running_totals
from tallyhouse.operators.similarity import find_similar_texts
from tallyhouse.operators.staging import (
    with_bounded_task_size,
    release,
    hash_repartition,
    stage,
    temporary_stages,
)
from tallyhouse.operators.subtotals import subtotals
from tallyhouse.session import run_concurrently, create_small_dataframe
from tests.helpers import assert_rows, edit_distance


@pytest.fixture
def skewed(shuffling_spark):
    """Return a skewed fact table (one third key 7, one third null) and a dimension missing some keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key"
    fact_df = shuffling_spark.range(30_000, numPartitions=32).selectExpr("id", key_expr)
    return fact_df, shuffling_spark.range(900).selectExpr(
        "int(id) AS key", "id * 2 AS value"
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_matches_plain_join(skewed, how):
    fact_df, dim_df = skewed
    assert_rows(
        joins.lookup(fact_df, dim_df, "key", how),
        fact_df.join(dim_df, "key", how).collect(),
    )


def test_lookup_distributes_hot_and_null_keys_across_partitions(shuffling_spark):
    session = shuffling_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    fact_df = session.range(30_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 7, NULL) AS key"
    )
    joined_df = joins.lookup(fact_df, session.range(10).toDF("key"), "key")
    partition_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("key")
        .agg(F.count_distinct("task"))
    )
    assert all(count >= 4 for _, count in partition_counts_df.collect())


def test_fits_broadcast_requires_small_file_backed_dataframe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    assert joins.fits_broadcast(stage(session.range(10, numPartitions=1)))
    assert not joins.fits_broadcast(stage(session.range(100_000)))
    assert not joins.fits_broadcast(session.range(10))


def test_fits_broadcast_accounts_for_column_pruning(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    wide_df = stage(
        session.range(1000).selectExpr("id", "sha2(string(id), 512) AS filler")
    )
    assert joins.fits_broadcast(wide_df.select("id"))
    assert not joins.fits_broadcast(wide_df)
    assert joins.fits_broadcast(wide_df, wide_rows=True)


def test_hot_key_threshold_is_relative_to_partition_size(spark):
    df = spark.range(3_000_000).selectExpr(
        "id % 500 AS even", "if(id % 3 = 0, 7, id) AS skewed"
    )
    sample = joins.HotKeySample(df, "even", "skewed")
    assert [len(sample.frequent(key)) for key in ("even", "skewed")] == [0, 1]


def test_temporary_stages_are_released_unless_kept(spark):
    def get_staging_dir(staged_df) -> Path:
        return Path(urlparse(staged_df.inputFiles()[0]).path).parent

    outer_df = stage(spark.range(1))
    with temporary_stages() as keep:
        (temp_df,), retained_df = run_concurrently(
            spark, [lambda: stage(outer_df)]
        ), keep(stage(outer_df))
    release(outer_df.select("id"))
    assert [
        get_staging_dir(df).exists() for df in (outer_df, temp_df, retained_df)
    ] == [True, False, True]
    release(retained_df)
    assert not get_staging_dir(retained_df).exists()


def test_fits_broadcast_rejects_small_file_over_row_limit(spark):
    df = spark.range(joins.MAX_BROADCAST_ROWS + 1, numPartitions=1).selectExpr(
        "'same' AS key"
    )
    assert not joins.fits_broadcast(stage(df))


def test_null_keys_are_orphans_and_duplicate_parent_keys_do_not_fan_out(spark):
    child_df = create_small_dataframe(spark, [(1,), (1,), (2,), (None,)], "key int")
    parent_df = create_small_dataframe(spark, [(1,), (1,), (None,)], "key int")
    assert_rows(joins.find_orphans(child_df, parent_df, "key"), [(2,), (None,)])
    assert_rows(
        joins.flag_key_exists(child_df, parent_df, "key", "known"),
        [(1, True), (1, True), (2, False), (None, False)],
    )


def test_latest_per_key_keeps_one_whole_record(spark):
    rows = [
        (1, "z", 1),
        (1, None, 2),
        (1, "a", 2),
        (1, "a", 2),
        (2, None, None),
        (None, "x", 9),
    ]
    df = create_small_dataframe(
        spark, rows, "key int, name string, version int"
    ).repartition(3)
    latest_df = latest_per_key(df, ["key"], ["version"], records=F.count("*"))
    assert_rows(latest_df, [(1, "a", 2, 4), (2, None, None, 1), (None, "x", 9, 1)])


def test_running_totals_accumulate_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    rows = [
        (rng.choice("aaab"), number, rng.choice([0, 0, 0, 5, rng.randrange(99)]))
        for number in range(500)
    ]
    df = create_small_dataframe(session, rows, "part string, number int, value int")
    result_df = running_totals(
        df, [F.desc("value"), "number"], ["part"], rows=F.lit(1), value=F.col("value")
    )

    expected = []
    for part in "ab":
        sorted_rows = sorted(
            (row for row in rows if row[0] == part), key=lambda row: (-row[2], row[1])
        )
        running_sums = list(accumulate(row[2] for row in sorted_rows))
        expected += [
            (*row, index + 1, running_sums[index], len(sorted_rows), running_sums[-1])
            for index, row in enumerate(sorted_rows)
        ]
    assert_rows(result_df, expected)


def test_cumulative_histogram_accumulates_across_buckets(spark):
    values = [-(2**40), -4097, -4096, -1, 0, 0, 0, 4095, 4096, 4096, 10**6, 2**62]
    df = create_small_dataframe(
        spark,
        [("a", value) for value in values] + [("b", 0)],
        "part string, value bigint",
    )
    expected = [
        ("a", value, values.count(value), bisect_right(values, value), 12)
        for value in set(values)
    ]
    assert_rows(
        cumulative_histogram(df, "value", ["part"]), [*expected, ("b", 0, 1, 1, 1)]
    )


def test_subtotals_match_cube_with_distinct_counts(spark):
    rng = random.Random(2)
    rows = [
        tuple(rng.choice([None, *range(size)]) for size in (2, 3, 3, 20, 6, 9))
        for _ in range(600)
    ]
    df = create_small_dataframe(
        spark, rows, "a int, b int, c int, x int, y int, amount int"
    )
    grouping_sets = [
        subset for size in (3, 2, 1, 0) for subset in combinations("abc", size)
    ]
    result_df = subtotals(
        df, grouping_sets, {"total": "amount"}, {"xs": "x", "ys": "y"}
    )
    expected_df = df.cube("a", "b", "c").agg(
        F.grouping_id(),
        F.expr("coalesce(sum(amount), 0)"),
        F.count_distinct("x"),
        F.count_distinct("y"),
    )
    assert_rows(result_df, expected_df.collect())


def test_fill_gaps_stops_at_inclusive_end_date(spark):
    series_df = create_small_dataframe(
        spark, [(date(2024, 2, day), day) for day in (1, 3, 9)], "day date, value int"
    )
    filled_df = fill_gaps(series_df, "day", "1 DAY", through=date(2024, 2, 4))
    assert_rows(
        filled_df,
        [
            (date(2024, 2, day), value)
            for day, value in [(1, 1), (2, 0), (3, 3), (4, 0)]
        ],
    )


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain = range(150)
    star = range(1000, 1200)
    cycle = range(-5, 0)
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], leaf) for leaf in star),
        *zip(cycle, [*cycle[1:], cycle[0]]),
        *[(1, 0), (7777, 7777), (None, 3)],
    ]
    result_df = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert_rows(
        result_df,
        [
            (node, nodes[0], len(nodes))
            for nodes in (chain, star, cycle)
            for node in nodes
        ],
    )


@pytest.mark.parametrize("growth_per_segment", [1.1, 2.2, 3.2, 1000])
def test_find_similar_texts_matches_brute_force(spark, growth_per_segment):
    rng = random.Random(3)
    texts = {
        (
            rng.choice([1, 1, 1, 1, 1, 2]),
            "".join(rng.choices("ab é𝒜", k=rng.randrange(8))),
        )
        for _ in range(250)
    }
    result_df = find_similar_texts(
        create_small_dataframe(spark, list(texts), "block int, text string"),
        2,
        growth_per_segment,
    )
    pairs = [
        (block_a, a, b, edit_distance(a, b))
        for (block_a, a), (block_b, b) in combinations(sorted(texts), 2)
        if block_a == block_b
    ]
    assert_rows(result_df, [pair for pair in pairs if pair[3] <= 2])


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_find_similar_texts_handles_edits_at_any_position_in_long_texts(
    spark, max_distance
):
    rng = random.Random(5)
    texts = {"".join(rng.choices("abcdefgh", k=23))}
    while len(texts) < 60:
        text = rng.choice(sorted(texts))
        position = rng.randrange(len(text) + 1)
        texts.add(
            text[:position]
            + rng.choice(["", "x", "y"])
            + text[position + rng.choice([0, 1]) :]
        )
    df = create_small_dataframe(
        spark, [(1, text) for text in texts], "block int, text string"
    )
    pairs = [(1, a, b, edit_distance(a, b)) for a, b in combinations(sorted(texts), 2)]
    result_df = find_similar_texts(df, max_distance, growth_per_segment=2)
    assert_rows(result_df, [pair for pair in pairs if pair[3] <= max_distance])


@pytest.mark.parametrize("block_size", [4, 256])
def test_frequent_pairs_and_itemsets_match_brute_force(spark, block_size):
    rng = random.Random(4)
    rows = [
        (basket, item)
        for basket in range(30)
        for item in rng.choices("abcdefghijkl", k=rng.choice([1, 2, 3, 9]))
    ]
    rows += [(99, item) for item in "abcdefghijklm"] + [(None, "a"), (1, None)]
    items_by_basket = defaultdict(set)
    for basket, item in rows:
        if basket is not None and item is not None:
            items_by_basket[basket].add(item)
    itemset_groups = (
        combinations(sorted(items), size)
        for items in items_by_basket.values()
        for size in range(2, len(items) + 1)
    )
    frequent_itemsets = {
        items: count
        for items, count in Counter(
            itemset for group in itemset_groups for itemset in group
        ).items()
        if count >= 3
    }

    baskets = Baskets(
        create_small_dataframe(spark, rows, "basket int, item string"), block_size
    )
    assert baskets.count == len(items_by_basket)
    pairs_df = baskets.frequent_pairs(3).select("a.item", "b.item", "baskets")
    assert_rows(
        pairs_df,
        [
            (*items, count)
            for items, count in frequent_itemsets.items()
            if len(items) == 2
        ],
    )
    itemsets_df = baskets.frequent_sets(3).select(F.sort_array("items"), "baskets")
    assert_rows(
        itemsets_df,
        [(list(items), count) for items, count in frequent_itemsets.items()],
    )
    assert max(map(len, frequent_itemsets)) >= 4


def test_frequent_pairs_avoids_self_join_of_huge_baskets(spark):
    huge_df = spark.range(200_000).selectExpr("0L AS basket", "id AS item")
    small_df = create_small_dataframe(
        spark,
        [(basket, item) for basket in (1, 2) for item in (5, 6)],
        "basket bigint, item bigint",
    )
    pairs_df = Baskets(
        huge_df.union(huge_df.withColumn("basket", F.lit(9))).union(small_df)
    ).frequent_pairs(3)
    assert_rows(pairs_df.select("a.item", "b.item", "baskets"), [(5, 6, 4)])


def test_large_baskets_of_frequent_items_are_probed_only_for_pairs_they_contain(spark):
    large = [(basket, item) for basket in range(70) for item in range(12)]
    small = [
        (basket, item) for basket in range(100, 2100) for item in (basket % 12, basket)
    ]
    baskets = Baskets(
        create_small_dataframe(spark, large + small, "basket int, item int"),
        block_size=8,
    )
    with patch.object(
        cooccurrence, "_probes", wraps=cooccurrence._probes
    ) as probes_spy:
        pairs_df = baskets.frequent_pairs(68).select("a.item", "b.item", "baskets")
    assert_rows(pairs_df, [(a, b, 70) for a, b in combinations(range(12), 2)])
    # 66 pairs, two items per pair, and two bitmasks for the 67 baskets in which each item was skipped.
    assert cooccurrence._probes(*probes_spy.call_args.args).count() == 66 * 2 * 2


def test_infrequent_pairs_of_items_from_different_large_baskets_are_not_staged(spark):
    large = [
        (basket, basket // 2 * 12 + item) for basket in range(4) for item in range(12)
    ]
    small = [
        (100 + 24 * a + b, item)
        for a in range(12)
        for b in range(12, 24)
        for item in (a, b)
    ]
    baskets = Baskets(
        create_small_dataframe(
            spark, [*large, *small, (9, 0), (9, 1)], "basket int, item int"
        ),
        6,
    )
    with patch.object(cooccurrence, "stage", wraps=stage) as stage_spy:
        assert_rows(
            baskets.frequent_pairs(3).select("a.item", "b.item", "baskets"), [(0, 1, 3)]
        )
    staged_dfs = [call.args[0] for call in stage_spy.call_args_list]
    assert [df.count() for df in staged_dfs if "a" in df.columns] == [1]


def test_infrequent_pairs_are_pruned_before_joins_even_with_large_baskets(spark):
    large = [(basket, 1000 + item) for basket in range(2) for item in range(40)]
    small = [
        (10 + basket, 20 * basket + item) for basket in range(10) for item in range(20)
    ]
    rows = [*large, *small, (9, 1000), (9, 1001)]
    baskets = Baskets(create_small_dataframe(spark, rows, "basket int, item int"), 30)
    with patch.object(cooccurrence, "lookup", wraps=joins.lookup) as lookup_spy:
        assert_rows(
            baskets.frequent_pairs(3).select("a.item", "b.item", "baskets"),
            [(1000, 1001, 3)],
        )
    assert max(call.args[0].count() for call in lookup_spy.call_args_list) <= len(rows)


def test_bounded_task_size_scales_partition_count_and_cleans_up_shuffle_files(spark):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirs()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir.getPath()).rglob("shuffle_*.data")
        }

    df = with_bounded_task_size(spark.range(10_000_000))
    files_before = list_shuffle_files()
    staged_df = stage(hash_repartition(df.filter("id < 1000"), "id"))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= files_before
    assert len(staged_df.inputFiles()) == 20
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
