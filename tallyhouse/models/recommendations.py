"""Item-based product recommendations from co-purchase history.

A product's score for a customer is its share of all purchases plus its mean affinity (``pull``)
from the products the customer owns. Affinity measures how much more often than chance two products
were first bought on the same or consecutive shopping days. All positive affinities are retained.

The exact top-k is computed without scoring every product. Each customer's most popular unowned
products and highest-affinity products define a score threshold, and only candidates whose upper
bound reaches that threshold are scored.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.operators.cooccurrence import Baskets
from tallyhouse.operators.joins import HotKeySample, lookup
from tallyhouse.operators.running import running_totals
from tallyhouse.operators.staging import (
    with_bounded_task_size,
    hash_repartition,
    stage,
    temporary_stages,
)
from tallyhouse.plans.star import filter_purchases
from tallyhouse.session import bind_to_session, run_concurrently

#: Smoothing prior: affinity is damped as if this many extra observations showed no preference.
PRIOR_OCCASIONS = 60

#: Score bounds for customers with more products than this are aggregated across multiple tasks.
MAX_OWNED_IN_ONE_TASK = 2000

_OFFER_KEY = ["customer_id", "offer"]


def recommend(
    lines: DataFrame, cutoff: date = rules.MODEL_CUTOFF, count: int = 5
) -> DataFrame:
    """Return each past buyer's top ``count`` unowned products, flagging those bought after ``cutoff``."""
    with temporary_stages() as retain:
        first_purchases = stage(
            filter_purchases(with_bounded_task_size(lines))
            .filter("product_number IS NOT NULL")
            .groupBy("customer_id", "product_number")
            .agg(F.min("order_date").alias("first_date"))
        )
        top_offers = _top_offers(
            first_purchases.filter(F.col("first_date") <= cutoff), count
        )
        holdout = first_purchases.filter(F.col("first_date") > cutoff)
        labeled = top_offers.join(
            holdout, ["customer_id", "product_number"], "left"
        ).selectExpr(
            "customer_id",
            "rank_no",
            "product_number",
            "score",
            "isnotnull(first_date) AS bought_later",
        )
        return bind_to_session(retain(stage(labeled)), lines.sparkSession)


def _run_staged_step(
    step: Callable[..., DataFrame], *inputs: DataFrame | int
) -> DataFrame:
    """Run ``step``, stage its result and immediately release its intermediate staged data."""
    with temporary_stages() as retain:
        return retain(stage(step(*inputs)))


def _top_offers(purchases: DataFrame, count: int) -> DataFrame:
    spark = purchases.sparkSession
    products, customers = run_concurrently(
        spark,
        [
            lambda: stage(_rank_by_popularity(purchases)),
            lambda: stage(
                purchases.groupBy("customer_id").agg(F.count("*").alias("owned"))
            ),
        ],
    )
    with_rank = lookup(purchases, products, "product_number")
    history = lookup(
        with_rank,
        customers,
        "customer_id",
        sample=HotKeySample(purchases, "customer_id"),
    )
    history = stage(history.select("customer_id", "owned", "place", "first_date"))
    pulls, popular = run_concurrently(
        spark,
        [
            lambda: _run_staged_step(_compute_affinities, history, products),
            lambda: stage(
                _popular_unowned_products(history, customers, products, count)
            ),
        ],
    )
    candidates = _run_staged_step(_select_candidates, history, pulls, popular, count)
    score_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_number"
    )
    scores = _score_offers(candidates, history, pulls, products)
    return scores.withColumn("rank_no", F.row_number().over(score_window)).filter(
        f"rank_no <= {count}"
    )


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Return each product's purchase ``share`` and popularity rank (``place``), also used as its ID."""
    counts = purchases.groupBy("product_number").agg(F.count("*").alias("buyers"))
    sort_order = [F.desc("buyers"), "product_number"]
    return running_totals(
        counts, sort_order, places=F.lit(1), buyers=F.col("buyers")
    ).selectExpr(
        "product_number",
        "buyers / total_buyers AS share",
        "int(running_places) AS place",
    )


def _compute_affinities(history: DataFrame, products: DataFrame) -> DataFrame:
    """Return each positive affinity (``pull``) from ``place`` to ``offer``, with the offer's ``share``.

    A basket spans two consecutive shopping days of a customer, so each day belongs to two baskets.
    A product's ``occasions`` counts the other products in its baskets. A single customer can
    contribute two co-occurrences to a pair, so two are discounted as noise.
    """
    day_key = ["customer_id", "first_date"]
    date_window = Window.partitionBy("customer_id").orderBy("first_date")
    days = stage(
        history.groupBy(day_key)
        .count()
        .withColumn("basket", F.monotonically_increasing_id())
    )
    # A basket uses the ID of its second day. The final basket has none, so it gets a negative ID.
    next_basket = F.coalesce(F.lead("basket").over(date_window), -1 - F.col("basket"))
    adjacent_count = F.lag("count", 1, 0).over(date_window) + F.lead(
        "count", 1, 0
    ).over(date_window)
    days = days.withColumns(
        {"following": next_basket, "others": 2 * (F.col("count") - 1) + adjacent_count}
    )
    with_baskets = stage(
        lookup(history, days, day_key).select("place", "basket", "following", "others")
    )
    occasions = stage(
        with_baskets.groupBy("place").agg(F.sum("others").alias("occasions"))
    )
    basket_items = with_baskets.selectExpr(
        "explode(array(basket, following)) AS basket", "place AS item"
    )
    both_directions = "stack(2, a.item, b.item, b.item, a.item) AS (place, offer)"
    pairs = (
        Baskets(basket_items, distinct=True)
        .frequent_pairs(3)
        .selectExpr(both_directions, "baskets AS times")
    )

    sample = HotKeySample(
        history.selectExpr("place", "place AS offer"), "place", "offer"
    )
    shares = products.selectExpr("place AS offer", "share")
    affinity = f"(times - 2 - occasions * share) / (occasions + {PRIOR_OCCASIONS})"
    return (
        lookup(
            lookup(pairs, occasions, "place", sample=sample),
            shares,
            "offer",
            sample=sample,
        )
        .selectExpr("place", "offer", "share", f"{affinity} AS pull")
        .filter("pull > 0")
    )


def _popular_unowned_products(
    history: DataFrame, customers: DataFrame, products: DataFrame, count: int
) -> DataFrame:
    """Return each customer's ``count`` most popular unowned products as ``offer`` and ``share``.

    These are the first gaps in the popularity ranks of the products the customer owns.
    """
    owned = history.filter(f"place < owned + {count}").select("customer_id", "place")
    rank_window = Window.partitionBy("customer_id").orderBy("place")
    # The rank that yields exactly `count` unowned products if the customer owns no later ones.
    max_rank = F.row_number().over(rank_window) + count - 1
    unowned = (
        owned.union(customers.select("customer_id", F.lit(0)))
        .withColumn("gap_end", F.least(F.lead("place").over(rank_window) - 1, max_rank))
        .filter("gap_end > place")
        .selectExpr("customer_id", "explode(sequence(place + 1, gap_end)) AS offer")
    )
    return lookup(
        unowned, products.selectExpr("place AS offer", "share"), "offer", how="inner"
    )


def _score_thresholds(
    history: DataFrame, pulls: DataFrame, popular: DataFrame, count: int
) -> DataFrame:
    """Return a threshold (``bar``) that each customer's top ``count`` scores are guaranteed to reach.

    Using only each owned product's strongest affinities gives lower bounds on the scores. Shares
    alone are also valid bounds, but they shrink as the catalog grows until nothing is pruned.
    """
    affinity_window = Window.partitionBy("place").orderBy(F.desc("pull"), "offer")
    top_affinities = pulls.withColumn("n", F.row_number().over(affinity_window)).filter(
        f"n <= {count}"
    )
    bounds = _score_bounds(
        history,
        top_affinities.selectExpr("place", "offer", "share AS base", "pull AS gain"),
        ["place"],
        popular.withColumnRenamed("share", "base"),
    )
    bound_window = Window.partitionBy("customer_id").orderBy(F.desc("bound"))
    top_bounds = bounds.withColumn("n", F.row_number().over(bound_window)).filter(
        f"n <= {count}"
    )
    # The margin allows for single-precision rounding of the lower and upper bounds.
    return top_bounds.groupBy("customer_id").agg(
        F.expr("0.999999D * min(bound) AS bar")
    )


def _select_candidates(
    history: DataFrame, pulls: DataFrame, popular: DataFrame, count: int
) -> DataFrame:
    """Return the popularity- or affinity-based offers that could reach the customer's threshold.

    A score is the mean of share plus affinity over the owned products. Clamping each term to a
    minimum of about half the threshold gives an upper bound that needs only the few larger terms.
    That minimum is quantized to a ``level``, so affinities are filtered per level, not per buyer.
    """
    thresholds = _score_thresholds(history, pulls, popular, count)
    thresholds = stage(
        thresholds.selectExpr("*", "int(round(2 * log2(bar / 2))) AS level")
    )
    levels = thresholds.select("customer_id", "level")
    owned = stage(
        lookup(history.drop("first_date"), levels, "customer_id", how="inner")
    )

    half_threshold = "pow(2, level / 2)"
    base = f"greatest(share, {half_threshold})"
    gains = (
        lookup(pulls, owned.select("place", "level").distinct(), "place", how="inner")
        .filter(f"share + pull > {half_threshold}")
        .selectExpr(
            "place",
            "level",
            "offer",
            f"{base} AS base",
            f"share + pull - {base} AS gain",
        )
    )
    popular_offers = popular.join(levels, "customer_id").selectExpr(
        *_OFFER_KEY, f"{base} AS base"
    )
    bounds = _score_bounds(
        owned, gains, ["place", "level"], popular_offers, thresholds.drop("level")
    )
    return bounds.select(_OFFER_KEY)


def _score_bounds(
    owned: DataFrame,
    gains: DataFrame,
    on: list[str],
    popular: DataFrame,
    thresholds: DataFrame | None = None,
) -> DataFrame:
    """Compute each unowned offer's ``bound`` as its ``base`` plus its mean ``gain`` over owned products.

    Offers come from ``gains`` and ``popular``, and are filtered by ``thresholds`` if provided.
    Gains are shuffled as one array per product and exploded only after the shuffle.
    """
    entry = "struct(offer, float(base) AS base, float(gain) AS gain)"
    gain_arrays = gains.groupBy(on).agg(F.expr(f"collect_list({entry}) AS entries"))
    gain_arrays = stage(
        gain_arrays.select(*on, "entries.offer", "entries.base", "entries.gain")
    )
    sample = HotKeySample(owned, on)
    is_large = f"owned > {MAX_OWNED_IN_ONE_TASK}"
    large_customers = stage(owned.filter(is_large).select("customer_id").distinct())

    def build_arrays(purchases: DataFrame, popular_offers: DataFrame) -> DataFrame:
        # Append each owned product to its own array; its null base later excludes it as an offer.
        affinity_offers = lookup(purchases, gain_arrays, on, sample=sample).selectExpr(
            "customer_id",
            "owned",
            "array_append(coalesce(offer, array()), place) AS offer",
            "coalesce(base, array()) AS base",
            "coalesce(gain, array()) AS gain",
        )
        singleton_arrays = ["array(offer)", "array(float(base))", "array(0F)"]
        return affinity_offers.union(
            popular_offers.selectExpr("customer_id", "1L", *singleton_arrays)
        )

    def aggregate_bounds(offer_arrays: DataFrame) -> DataFrame:
        bounds = (
            offer_arrays.selectExpr(
                "customer_id", "owned", "inline_outer(arrays_zip(offer, base, gain))"
            )
            .groupBy(_OFFER_KEY)
            .agg(
                F.expr(
                    "if(every(isnotnull(base)), max(base) + sum(gain / owned), NULL) AS bound"
                )
            )
            .filter("bound IS NOT NULL")
        )
        if thresholds is None:
            return bounds
        return bounds.join(thresholds.hint("shuffle_hash"), "customer_id").filter(
            "bound >= bar"
        )

    small_df = build_arrays(
        owned.filter(f"NOT {is_large}"),
        lookup(popular, large_customers, "customer_id", "anti"),
    )
    large_df = build_arrays(
        owned.filter(is_large), lookup(popular, large_customers, "customer_id", "semi")
    )
    return aggregate_bounds(hash_repartition(small_df, "customer_id")).union(
        aggregate_bounds(large_df)
    )


def _score_offers(
    offers: DataFrame, history: DataFrame, pulls: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the ``product_number`` and exact ``score`` of each offer."""
    pairs = lookup(
        hash_repartition(history, "customer_id", "first_date"),
        offers,
        "customer_id",
        how="inner",
    )
    mean_affinities = (
        lookup(pairs, pulls.drop("share"), ["place", "offer"], how="inner")
        .groupBy(_OFFER_KEY)
        .agg(F.expr("sum(pull / owned) AS pull"))
    )
    enriched_offers = lookup(
        offers, products.withColumnRenamed("place", "offer"), "offer"
    )
    return enriched_offers.join(mean_affinities, _OFFER_KEY, "left").selectExpr(
        "customer_id", "product_number", "share + coalesce(pull, 0) AS score"
    )
