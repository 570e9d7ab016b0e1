"""Model tests on holdout months: observed values are exact and predictions beat simple baselines."""

import random
from collections import Counter, defaultdict
from functools import partial
from itertools import islice, pairwise, permutations, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.models import (
    elasticity,
    jobs,
    lateness,
    outlook,
    recommendations,
    revenue,
    segments,
)
from tallyhouse.operators.cooccurrence import Baskets
from tallyhouse.plans import silver
from tallyhouse.plans.star import StarSchema
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources import feeds
from tallyhouse.specs import load_spec
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    make_raw_table,
    run_sql,
    make_sale,
    make_sales_lines,
    get_sample_data_dir,
)


@pytest.fixture
def data_dir():
    return get_sample_data_dir("sf0.01")


def validate_and_collect(
    result_df, prediction_col: str, spec_name: str, data_dir: str
) -> pd.DataFrame:
    """Assert that all columns except the prediction match the SQL spec, then collect the result to pandas."""
    observed_df = result_df.drop(prediction_col)
    assert_matches_sql(
        observed_df,
        f"SELECT {', '.join(observed_df.columns)} FROM ({load_spec(spec_name)})",
        data_dir,
    )
    return result_df.toPandas()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def error_relative_to_constant(probabilities: pd.Series, labels: pd.Series) -> float:
    assert probabilities.between(0, 1).all()
    return ((probabilities - labels) ** 2).mean() / labels.var(ddof=0)


def test_segments_are_compact_and_ordered_by_revenue(spark, data_dir):
    buyers = validate_and_collect(
        jobs.customer_segments(spark, data_dir), "segment", "buyer_measures", data_dir
    )
    buyers = buyers.sort_values(["revenue", "customer_id"], ignore_index=True)
    log_rfm = np.log1p(buyers[["recency_days", "order_count", "revenue"]])
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2).sum().sum()
        )

    centroids = features.groupby(buyers.segment).mean()
    nearest_segment = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    ).argmin(axis=1) + 1
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert buyers.groupby("segment").revenue.mean().is_monotonic_increasing
    assert (nearest_segment == buyers.segment).mean() >= 0.98
    assert compute_inertia(buyers.segment) < compute_inertia(
        buyers.index * 5 // len(buyers)
    )


@pytest.mark.parametrize(
    "amounts", [[7, 7], [7, 7, 9], [1] * 40 + [1000, 1001, 1002, 10**9]]
)
def test_few_distinct_rfm_profiles_get_one_segment_each(spark, amounts):
    lines_df = make_sales_lines(
        spark,
        [
            make_sale(customer=customer_id, amount=amount)
            for customer_id, amount in enumerate(amounts)
        ],
    )
    result_df = (
        segments.segment_buyers(lines_df).select("segment", "revenue").distinct()
    )
    assert_rows(result_df, enumerate(sorted(set(amounts)), start=1))


def test_churn_prediction_beats_recency_baseline(spark, data_dir):
    buyers = validate_and_collect(
        jobs.churn_prediction(spark, data_dir),
        "churn_probability",
        "customer_outcomes",
        data_dir,
    )
    assert area_under_roc(buyers.churn_probability, buyers.churned) > area_under_roc(
        buyers.recency_days, buyers.churned
    )
    assert error_relative_to_constant(buyers.churn_probability, buyers.churned) < 0.8


def test_value_forecast_approximates_total_revenue_and_ranks_top_customers(
    spark, data_dir
):
    buyers = validate_and_collect(
        jobs.customer_value_forecast(spark, data_dir),
        "predicted_revenue",
        "customer_outcomes",
        data_dir,
    )

    def sum_top_quintile_revenue(sort_col: str) -> int:
        return (
            buyers.sort_values([sort_col, "customer_id"], ascending=[False, True])
            .actual_revenue[: len(buyers) // 5]
            .sum()
        )

    assert (buyers.predicted_revenue >= 0).all()
    assert buyers.predicted_revenue.sum() == pytest.approx(
        buyers.actual_revenue.sum(), rel=0.2
    )
    assert sum_top_quintile_revenue("predicted_revenue") >= sum_top_quintile_revenue(
        "recent_revenue"
    )


def test_revenue_forecast_beats_flat_baseline(spark, data_dir):
    forecast = validate_and_collect(
        jobs.revenue_forecast(spark, data_dir),
        "forecast_revenue",
        "category_outcomes",
        data_dir,
    )
    errors = (
        forecast[["forecast_revenue", "baseline_revenue"]]
        .sub(forecast.actual_revenue, axis=0)
        .abs()
        .sum()
    )
    assert (forecast.forecast_revenue >= 0).all()
    assert errors.forecast_revenue < 0.9 * errors.baseline_revenue


def test_revenue_forecast_extrapolates_noise_free_trend_and_seasonality(spark):
    def compute_amount(year: int, month: int) -> int:
        return int(
            1e6 * 1.01 ** ((year - 2021) * 12 + month) * (3 if month == 12 else 1)
        )

    months = [(year, month) for year in range(2021, 2025) for month in range(1, 13)]
    sales = [
        make_sale(
            ordered=year * 10000 + month * 100 + 1, amount=compute_amount(year, month)
        )
        for year, month in months
    ] * 30
    products_df = create_small_dataframe(
        spark, [("P1", "Audio")], "product_number string, category string"
    )
    forecast = revenue.forecast_categories(
        make_sales_lines(spark, [*sales, make_sale(ordered=20110701)]), products_df
    ).toPandas()
    assert list(forecast.forecast_revenue) == pytest.approx(
        list(forecast.actual_revenue), rel=1e-4
    )


def test_revenue_forecast_does_not_treat_outlier_order_as_seasonality(spark):
    days = [
        year * 10000 + month * 100 + 1
        for year in range(2021, 2025)
        for month in range(1, 13)
    ]
    sales = [make_sale(f"{day}-{i}", ordered=day) for day in days for i in range(20)]
    sales.append(make_sale("huge", ordered=20220801, amount=2000))
    products_df = create_small_dataframe(
        spark, [("P1", "Audio")], "product_number string, category string"
    )
    forecast = revenue.forecast_categories(
        make_sales_lines(spark, sales), products_df
    ).toPandas()
    assert list(forecast.forecast_revenue) == pytest.approx([200] * 6, rel=0.1)


@pytest.mark.parametrize(
    ("first_year", "dominant"), [(2024, None), (2021, 20220901), (2021, 20240601)]
)
def test_revenue_forecast_beats_baseline_with_short_history_or_outlier_month(
    spark, first_year, dominant
):
    days = [
        year * 10000 + month * 100 + 1
        for year in range(first_year, 2025)
        for month in range(1, 13)
    ]
    order_counts = {
        day: 9000 if day == dominant else int(50 * 1.03**index)
        for index, day in enumerate(days)
    }
    sales = [
        make_sale(f"{day}-{i}", ordered=day)
        for day in days
        for i in range(order_counts[day])
    ]
    products_df = create_small_dataframe(
        spark, [("P1", "Audio")], "product_number string, category string"
    )
    forecast = revenue.forecast_categories(
        make_sales_lines(spark, sales), products_df
    ).toPandas()
    errors = (
        forecast[["forecast_revenue", "baseline_revenue"]]
        .sub(forecast.actual_revenue, axis=0)
        .abs()
    )
    assert errors.forecast_revenue.sum() < 0.2 * errors.baseline_revenue.sum()


def test_late_shipment_prediction_beats_constant_baseline(spark, data_dir):
    orders = validate_and_collect(
        jobs.late_shipment_prediction(spark, data_dir),
        "late_probability",
        "order_outcomes",
        data_dir,
    )
    assert error_relative_to_constant(orders.late_probability, orders.is_late) < 0.85


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_recommendations_rank_unpurchased_products_and_beat_popularity(
    spark, data_dir, data_dirs, data
):
    input_dir = data_dir if data == "sample" else data_dirs[data]
    purchased, holdout = defaultdict(set), set()
    for customer, product, is_holdout in run_sql(
        load_spec("product_outcomes"), input_dir
    )[1]:
        if is_holdout:
            holdout.add((customer, product))
        else:
            purchased[customer].add(product)
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommended = defaultdict(list)
    for row in (
        jobs.product_recommendations(spark, input_dir)
        .orderBy(F.desc("score"), "product_number")
        .collect()
    ):
        recommended[row.customer_id].append(row.product_number)
        assert row.rank_no == len(recommended[row.customer_id])
        assert row.bought_later == ((row.customer_id, row.product_number) in holdout)

    hits = baseline_hits = 0
    for customer, products in purchased.items():
        baseline = list(
            islice((product for product in popular if product not in products), 5)
        )
        assert (
            len(recommended[customer])
            == len((set(recommended[customer]) - products) & buyer_counts.keys())
            == len(baseline)
        )
        hits += sum((customer, product) in holdout for product in recommended[customer])
        baseline_hits += sum((customer, product) in holdout for product in baseline)
    assert recommended.keys() == purchased.keys()
    assert data == "odd" or hits > baseline_hits


@pytest.mark.parametrize("block_size", [6, 256])
def test_recommendations_match_brute_force_scoring(spark, monkeypatch, block_size):
    monkeypatch.setattr(
        recommendations, "Baskets", partial(Baskets, block_size=block_size)
    )
    rng = random.Random(1)
    first_purchases = defaultdict(dict)
    for customer, day in product(range(150), (20240101, 20240102, 20240309)):
        group_start = rng.randrange(0, 60, 12)
        for number in rng.sample(
            range(group_start, group_start + 12), rng.choice([1, 2, 7])
        ):
            first_purchases[customer].setdefault(f"P{number}", day)
    buyer_counts, pairs = (
        Counter(item for history in first_purchases.values() for item in history),
        [],
    )
    for history in first_purchases.values():
        for days in pairwise([None, *sorted(set(history.values())), None]):
            pairs += permutations(
                [item for item in history if history[item] in days], 2
            )
    pair_counts = Counter(pairs)
    item_totals = Counter(a for a, _ in pairs)

    def score(history: dict, candidate: str) -> float:
        share = buyer_counts[candidate] / buyer_counts.total()
        prior = recommendations.PRIOR_OCCASIONS
        affinities = [
            (pair_counts[a, candidate] - 2 - item_totals[a] * share)
            / (item_totals[a] + prior)
            for a in history
        ]
        return share + sum(max(affinity, 0) for affinity in affinities) / len(history)

    sales, expected = [], []
    for customer, history in first_purchases.items():
        sales += [
            make_sale(product=item, customer=customer, ordered=day)
            for item, day in history.items()
        ]
        ranked = sorted(
            (-score(history, item), item)
            for item in buyer_counts
            if item not in history
        )
        expected += [
            (customer, rank, item, -neg_score)
            for rank, (neg_score, item) in enumerate(ranked[:5], 1)
        ]
    result_df = recommendations.recommend(make_sales_lines(spark, sales))
    assert_rows(result_df.drop("bought_later"), expected)


def test_recommends_remaining_products_when_customer_has_purchased_nearly_all(spark):
    sales = [make_sale(product=f"P{number:02}", customer=1) for number in range(50)]
    sales += [make_sale(product=f"P{number:02}", customer=2) for number in range(53)]
    result_df = recommendations.recommend(make_sales_lines(spark, sales))
    expected = [(1, 1, "P50"), (1, 2, "P51"), (1, 3, "P52")]
    assert_rows(result_df.select("customer_id", "rank_no", "product_number"), expected)


def test_elasticity_controls_for_product_fixed_effects(spark):
    base_price_and_quantity = {"P1": (10, 8), "P2": (1000, 80)}
    sales = [
        make_sale(
            product=product,
            price=price * factor,
            quantity=quantity // factor,
            amount=price * quantity,
        )
        for product, (price, quantity) in base_price_and_quantity.items()
        for factor in (1, 2, 4)
    ]
    products_df = create_small_dataframe(
        spark, [], "product_number string, category string"
    )
    result_df = elasticity.estimate_category_elasticities(
        make_raw_table(spark, feeds.SALES, [*sales, make_sale(price=999)]), products_df
    )
    assert_rows(result_df, [("Unknown", 6, 2, -1.0)])


PREDICTORS = {
    "value": lambda lines_df, star: outlook.predict_value(lines_df).select(
        "customer_id", "predicted_revenue"
    ),
    "products": lambda lines_df, star: recommendations.recommend(lines_df).drop(
        "bought_later"
    ),
    "revenue": lambda lines_df, star: revenue.forecast_categories(
        lines_df, star.categories()
    ).drop("actual_revenue"),
}


@pytest.mark.parametrize("model", PREDICTORS)
def test_sales_after_cutoff_do_not_leak_into_predictions(spark, data_dirs, model):
    star = StarSchema.at(spark, data_dirs["sample"])
    train_df = star.lines().where(F.col("order_date") <= rules.MODEL_CUTOFF)
    assert_rows(
        PREDICTORS[model](star.lines(), star),
        PREDICTORS[model](train_df, star).collect(),
    )


def test_ship_dates_after_cutoff_do_not_leak_into_late_probability(spark, data_dirs):
    star = StarSchema.at(spark, data_dirs["sample"])
    delay = F.when(F.col("ship_date") > rules.MODEL_CUTOFF, 30).otherwise(0)
    original_df, delayed_df = (
        lateness.predict_late_orders(
            lines_df, star.countries(), star.silver(silver.PRODUCTS)
        ).drop("is_late")
        for lines_df in (
            star.lines(),
            star.lines().withColumn("ship_date", F.date_add("ship_date", delay)),
        )
    )
    assert_rows(original_df, delayed_df.collect())


def test_candidates_are_pruned_when_only_rare_products_are_unpurchased(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "MAX_OWNED_IN_ONE_TASK", 1)
    history_df = create_small_dataframe(
        spark,
        [(1, 1, 1, None), (2, 2, 1, None), (2, 2, 500, None)],
        "customer_id bigint, owned bigint, place int, first_date date",
    )
    affinities_df = create_small_dataframe(
        spark,
        [
            (1, candidate, 1e-6, 0.1 if candidate in (498, 499) else 1e-4)
            for candidate in range(2, 501)
        ],
        "place int, offer int, share double, pull double",
    )
    popular_df = create_small_dataframe(
        spark,
        list(product((1, 2), (2, 3), [1e-6])),
        "customer_id bigint, offer int, share double",
    )
    assert_rows(
        recommendations._select_candidates(history_df, affinities_df, popular_df, 2),
        product((1, 2), (498, 499)),
    )
