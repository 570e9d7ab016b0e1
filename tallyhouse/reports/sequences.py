"""Sequential pattern mining over purchases on strictly increasing dates, with no maximum gap.

Each pass extends the sequences by one product. As in PrefixSpan, only the earliest completion date
is kept per customer and sequence. A candidate is evaluated only if both its prefix (all but the
last product) and its suffix (all but the first) are frequent. No step self-joins a customer's
purchases or collects them in one task, so a walk-in account that has bought every product does not
cause skew.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.cooccurrence import Baskets
from tallyhouse.operators.joins import HotKeySample, lookup, union_all
from tallyhouse.operators.staging import (
    release,
    hash_repartition,
    stage,
    stage_with_count,
    temporary_stages,
)
from tallyhouse.plans.star import filter_purchases


def find_frequent_sequences(
    lines: DataFrame, min_customers: int = 10, support_divisor: int = 1000
) -> DataFrame:
    """Find frequent purchase sequences of two or more products.

    A sequence needs at least ``min_customers`` customers and a support of at least
    ``1 / support_divisor``.
    """
    with temporary_stages() as keep:
        purchases = filter_purchases(lines).filter("product_number IS NOT NULL")
        purchases = purchases.groupBy("customer_id", "product_number")
        purchases = stage(purchases.agg(F.collect_set("order_date").alias("days")))
        baskets = Baskets(
            purchases.selectExpr("customer_id AS basket", "product_number AS item")
        )
        min_support_count = max(
            min_customers, math.ceil(baskets.count / support_divisor)
        )

        frequent_products = baskets.items.filter(f"baskets >= {min_support_count}")
        product_ids = frequent_products.selectExpr(
            "item AS product_number", "id AS next"
        )
        purchase_days = lookup(
            purchases, product_ids, "product_number", how="inner"
        ).drop("product_number")
        purchase_days = stage(purchase_days.withColumn("last_day", F.array_max("days")))
        prefix_matches = purchase_days.selectExpr(
            "customer_id", "next AS id", "array_min(days) AS day"
        )
        candidates = stage(
            _numbered(
                _generate_initial_candidates(
                    baskets.frequent_pairs(min_support_count), frequent_products
                )
            )
        )

        frequent_by_length, num_candidates = [], True
        while num_candidates:
            matches = stage(
                _match_candidates(prefix_matches, candidates, purchase_days)
            )
            support_counts = matches.groupBy("id").agg(F.count("*").alias("customers"))
            frequent_by_length.append(
                stage(
                    support_counts.filter(f"customers >= {min_support_count}").join(
                        candidates, "id"
                    )
                )
            )
            release(prefix_matches, candidates)
            prefix_matches = matches
            candidates, num_candidates = stage_with_count(
                _numbered(_extend_candidates(frequent_by_length[-1]))
            )

        sequence_metrics = union_all(frequent_by_length).selectExpr(
            "array_join(chain, ',') AS products",
            "size(chain) AS sequence_length",
            "customers AS customer_count",
            f"try_divide(customers, {baskets.count}L) AS support",
            "customers / starters AS confidence",
        )
        return keep(stage(sequence_metrics))


def _numbered(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("id", F.monotonically_increasing_id())


def _generate_initial_candidates(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Generate length-2 candidates: both orderings of each frequent pair, plus self-pairs.

    Each candidate has its product sequence (``chain``), the ids of its prefix (``start``), suffix
    (``tail``) and last product (``next``), and the support count of its prefix (``starters``).
    """
    self_pairs = products.selectExpr("struct(item, baskets, id) AS a", "a AS b")
    return (
        pairs.selectExpr("stack(2, a, b, b, a) AS (a, b)")
        .union(self_pairs)
        .selectExpr(
            "array(a.item, b.item) AS chain",
            "a.id AS start",
            "b.id AS tail",
            "b.id AS next",
            "a.baskets AS starters",
        )
    )


def _extend_candidates(frequent_sequences: DataFrame) -> DataFrame:
    """Generate the next candidates by self-joining frequent sequences on suffix = prefix."""
    extensions = frequent_sequences.selectExpr(
        "start AS tail", "id AS ending", "next", "element_at(chain, -1) AS last"
    )
    return lookup(
        frequent_sequences.drop("next"), extensions, "tail", how="inner"
    ).selectExpr(
        "array_append(chain, last) AS chain",
        "id AS start",
        "ending AS tail",
        "next",
        "customers AS starters",
    )


def _match_candidates(
    prefix_matches: DataFrame, candidates: DataFrame, purchase_days: DataFrame
) -> DataFrame:
    """Return the customers matching each candidate ``id``, with the earliest completion ``day``."""
    prefixes = prefix_matches.withColumnRenamed("id", "start")
    extensions = candidates.select("start", "id", "next")
    hot_key_sample = HotKeySample(prefixes, "start")
    return (
        lookup(
            hash_repartition(prefixes, "customer_id", "start"),
            extensions,
            "start",
            "inner",
            hot_key_sample,
        )
        .join(purchase_days, ["customer_id", "next"])
        .filter("last_day > day")
        .selectExpr(
            "customer_id", "id", "array_min(filter(days, later -> later > day)) AS day"
        )
    )
