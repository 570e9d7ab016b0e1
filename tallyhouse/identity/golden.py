"""Build one master record per person from their CRM accounts and ERP attributes.

Candidate pairs share a customer number, or have the same birth date and a similar name. Each pair
is scored with Fellegi-Sunter-style field weights, and accounts that reach the match threshold are
merged transitively.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.identity import numbers
from tallyhouse.identity.namesakes import FULL_NAME, MAX_NAME_DISTANCE, match_names
from tallyhouse.operators.joins import HotKeySample, lookup, union_all
from tallyhouse.operators.similarity import find_similar_texts
from tallyhouse.operators.staging import stage

#: Columns used to compare two accounts.
_MATCH_COLUMNS = "birth_date, name, country, first_name, last_name, customer_number"


@dataclass(frozen=True)
class MatchWeights:
    """Weights for scoring a candidate pair. A field missing from either account contributes 0.

    With the defaults, accounts that share a number match if the birth date or full name agrees, or
    if the first or last name agrees and the birth dates do not conflict. Accounts with the same
    birth date and a fuzzy name match are merged unless their countries differ.
    """

    shared_number: int = 10
    same_name: int = 5
    near_name: int = 3
    half_name: int = -2
    other_name: int = -6
    same_birth_date: int = 4
    other_birth_date: int = -4
    same_country: int = 1
    other_country: int = -2
    threshold: int = 6


def prepare_accounts(dim_customer: DataFrame) -> DataFrame:
    """Stage the customer dimension with a normalized ``name`` and placeholders set to null."""
    cleaned_cols = {
        col_name: F.nullif(col_name, F.lit(rules.UNKNOWN))
        for col_name in ("marital_status", "gender", "country")
    }
    cleaned_cols["birth_date"] = F.nullif(
        "birth_date", F.lit(rules.EARLIEST_BIRTH_DATE)
    )
    accounts = dim_customer.withColumns(cleaned_cols).withColumn(
        "name", F.expr(FULL_NAME)
    )
    return stage(accounts.withColumnRenamed("customer_key", "customer_id"))


def build_crosswalk(
    records: DataFrame, accounts: DataFrame, weights: MatchWeights = MatchWeights()
) -> DataFrame:
    """Map each ``customer_id`` to a ``master_id`` (the person's smallest id) and ``account_count``.

    ``records`` contains cleansed CRM records, including superseded versions.
    """
    number_links = find_number_candidates(records, accounts).union(
        _find_similar_name_links(records, accounts)
    )
    number_links = number_links.withColumn("shared_number", F.lit(True))
    candidates = stage(union_all([number_links, _find_birth_date_name_links(accounts)]))
    pairs = candidates
    sample = HotKeySample(candidates, "a", "b")
    for side in ("a", "b"):
        attributes = accounts.selectExpr(
            f"customer_id AS {side}", f"struct({_MATCH_COLUMNS}) AS of_{side}"
        )
        pairs = lookup(pairs, attributes, side, sample=sample)
    matches = pairs.filter(_match_score(weights) >= weights.threshold).select("a", "b")
    clusters = numbers.assign_clusters(accounts.select("customer_id"), matches)
    return clusters.toDF("customer_id", "master_id", "account_count")


def find_number_candidates(records: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find candidate links (``a``, ``b``) between accounts sharing a number, a few per account.

    Accounts are blocked by number alone, and again by number plus each field that could decide a
    match. Each account links to its block's representative, which is chosen by attribute values
    (nulls first) rather than by id, so reassigning ids does not change the matches.
    """
    blocking_fields = (
        "array('', string(birth_date), name, lower(first_name), lower(last_name))"
    )
    members = stage(
        _accounts_with_shared_numbers(records, accounts)
        .selectExpr(
            "number",
            f"struct({_MATCH_COLUMNS}, customer_id) AS account",
            f"posexplode({blocking_fields}) AS (field, value)",
        )
        .filter("value IS NOT NULL")
    )
    block_keys = ["number", "field", "value"]
    representatives = stage(
        members.groupBy(block_keys).agg(F.expr("min(account).customer_id AS b"))
    )
    links = lookup(members, representatives, block_keys).selectExpr(
        "account.customer_id AS a", "b"
    )
    return links.filter("a <> b").distinct()


def _accounts_with_shared_numbers(records: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join each ``number`` used by multiple customer ids to the accounts that have used it."""
    number_ids = records.select("customer_number", "customer_id").dropna().distinct()
    shared_numbers = stage(
        number_ids.groupBy("customer_number").count().filter("count > 1")
    )
    matched_ids = lookup(
        number_ids, shared_numbers, "customer_number", how="semi"
    ).toDF("number", "customer_id")
    return matched_ids.join(accounts, "customer_id")


def _find_similar_name_links(records: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one candidate link per pair of similar names among accounts sharing a number.

    Each link connects the representatives that :func:`find_number_candidates` uses for those names.
    """
    named_accounts = _accounts_with_shared_numbers(records, accounts).filter(
        "name IS NOT NULL"
    )
    representative_expr = (
        f"min(struct({_MATCH_COLUMNS}, customer_id)).customer_id AS hub"
    )
    representatives = stage(
        named_accounts.groupBy("number", "name").agg(F.expr(representative_expr))
    )
    links = stage(
        find_similar_texts(
            representatives.selectExpr("number AS block", "name AS text"),
            MAX_NAME_DISTANCE,
        )
    )
    for side in ("a", "b"):
        links = lookup(
            links,
            representatives.toDF("block", f"text_{side}", side),
            ["block", f"text_{side}"],
        )
    return links.select("a", "b")


def _find_birth_date_name_links(accounts: DataFrame) -> DataFrame:
    """Find candidate links by birth date and name.

    Accounts with the same birth date, name and country link to one representative, and only that
    account is paired further. Identical names match across countries, so one account represents a
    name in all of them. Similar names match only if the countries agree or one is missing.
    """
    eligible = accounts.filter("birth_date IS NOT NULL AND name IS NOT NULL").fillna(
        "", "country"
    )
    name_keys = ["birth_date", "name"]
    country_keys = ["birth_date", "name", "country"]
    first_id_expr = "min(struct(customer_number, customer_id)).customer_id AS first_id"
    country_reps = stage(eligible.groupBy(country_keys).agg(F.expr(first_id_expr)))
    name_reps = stage(
        country_reps.groupBy(name_keys).agg(F.expr("min_by(first_id, country) AS hub"))
    )
    name_pairs = stage(match_names(name_reps.select(name_keys)))

    def join_country_reps(side: str, other_side: str) -> DataFrame:
        directed_pairs = name_pairs.selectExpr(
            "birth_date", f"name_{side} AS name", f"name_{other_side} AS other"
        )
        joined = lookup(country_reps, directed_pairs, name_keys, how="inner")
        return joined.selectExpr(
            "birth_date", "other AS name", "country", "first_id AS a"
        )

    forward = join_country_reps("a", "b")
    links = [
        lookup(eligible, country_reps, country_keys).selectExpr(
            "customer_id AS a", "first_id AS b"
        ),
        forward.join(country_reps, country_keys).selectExpr("a", "first_id AS b"),
        lookup(
            forward.union(join_country_reps("b", "a")), name_reps, name_keys
        ).selectExpr("a", "hub AS b"),
    ]
    return union_all(links).filter("a <> b")


def _match_score(weights: MatchWeights) -> Column:
    def score_field(field: str, match_weight: int, mismatch_weight: int) -> str:
        is_equal = f"of_a.{field} = of_b.{field}"
        return f"CASE {is_equal} WHEN true THEN {match_weight} WHEN false THEN {mismatch_weight} ELSE 0 END"

    partial_matches = [
        f"lower(of_a.{part}) = lower(of_b.{part})"
        for part in ("first_name", "last_name")
    ]
    name_score = f"""
        CASE WHEN of_a.name IS NULL OR of_b.name IS NULL THEN 0
             WHEN of_a.name = of_b.name THEN {weights.same_name}
             WHEN levenshtein(of_a.name, of_b.name) <= {MAX_NAME_DISTANCE} THEN {weights.near_name}
             WHEN {" OR ".join(partial_matches)} THEN {weights.half_name}
             ELSE {weights.other_name} END"""
    birth_date_score = score_field(
        "birth_date", weights.same_birth_date, weights.other_birth_date
    )
    country_score = score_field("country", weights.same_country, weights.other_country)
    # Accounts with the same current number get their birth date and country from the same ERP row,
    # so agreement on those fields is not evidence of a match.
    erp_score = f"if(of_a.customer_number = of_b.customer_number, 0, {birth_date_score} + {country_score})"
    return F.expr(
        f"if(shared_number, {weights.shared_number}, 0) + {name_score} + {erp_score}"
    )


def build_master_records(accounts: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Build one row per person, taking each attribute from the latest account where it is set."""
    attributes = [
        "customer_number",
        "first_name",
        "last_name",
        "marital_status",
        "gender",
        "birth_date",
        "country",
    ]

    def get_latest_non_null(col_name: str) -> Column:
        return F.expr(
            f"max_by({col_name}, struct(create_date, customer_id)) FILTER (WHERE {col_name} IS NOT NULL)"
        )

    master_records = (
        accounts.join(crosswalk, "customer_id")
        .groupBy("master_id")
        .agg(
            F.count("*").alias("account_count"),
            get_latest_non_null("customer_id").alias("current_customer_id"),
            *[get_latest_non_null(col_name).alias(col_name) for col_name in attributes],
            F.min("create_date").alias("first_create_date"),
            F.max("create_date").alias("last_create_date"),
        )
    )
    return master_records.fillna(rules.UNKNOWN, ["marital_status", "gender", "country"])
