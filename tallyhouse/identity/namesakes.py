"""Fuzzy name matching for accounts with the same birth date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.similarity import find_similar_texts
from tallyhouse.operators.staging import stage

#: Maximum edit distance between matching names, to allow for typos.
MAX_NAME_DISTANCE = 2

#: Approximate shard size for pairing accounts with an identical name and birth date.
SHARD_SIZE = 500

#: SQL expression for the normalized full name; null if either part is missing.
FULL_NAME = "lower(concat(first_name, ' ', last_name))"


def match_names(names: DataFrame, max_distance: int = MAX_NAME_DISTANCE) -> DataFrame:
    """Return exact and fuzzy matches as ``birth_date``, ``name_a``, ``name_b``, ``name_distance``.

    ``names`` must be staged and unique on ``birth_date`` and ``name``.
    """
    fuzzy_matches = find_similar_texts(
        names.selectExpr("birth_date AS block", "name AS text"), max_distance
    )
    exact_matches = names.selectExpr(
        "birth_date", "name AS name_a", "name AS name_b", "0 AS name_distance"
    )
    return exact_matches.union(fuzzy_matches)


def find_duplicate_pairs(
    customers: DataFrame,
    max_distance: int = MAX_NAME_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Find all customer pairs with the same birth date and full names within ``max_distance``.

    Distinct names are matched once, then joined back to their accounts by shard. This avoids
    generating non-matching pairs and spreads skewed names across tasks.
    """
    accounts = stage(
        customers.selectExpr(
            "customer_key", "birth_date", f"{FULL_NAME} AS name"
        ).dropna()
    )
    match_keys = ["birth_date", "name"]
    names = stage(
        accounts.groupBy(match_keys).agg(
            F.expr(f"count(*) div {shard_size} + 1 AS shards")
        )
    )
    sharded = lookup(accounts, names, match_keys).selectExpr(
        *match_keys, "pmod(xxhash64(customer_key), shards) AS shard", "customer_key"
    )

    pairs = match_names(names, max_distance)
    for side in ("a", "b"):
        name_keys = ["birth_date", f"name_{side}"]
        pairs = pairs.join(names.toDF(*name_keys, f"shards_{side}"), name_keys)
    for side in ("a", "b"):
        shard_keys = ["birth_date", f"name_{side}", f"shard_{side}"]
        pairs = pairs.selectExpr(
            "*", f"explode(sequence(0L, shards_{side} - 1)) AS shard_{side}"
        )
        pairs = pairs.join(
            sharded.toDF(*shard_keys, f"key_{side}").hint("merge"), shard_keys
        )
    return pairs.filter("name_distance > 0 OR key_a < key_b").selectExpr(
        "least(key_a, key_b) AS customer_a",
        "greatest(key_a, key_b) AS customer_b",
        "birth_date",
        "name_distance",
    )
