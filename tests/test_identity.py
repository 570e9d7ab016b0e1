"""Tests for customer identity resolution. All names are fictional."""

from collections import defaultdict
from datetime import date
from itertools import combinations, permutations

import pytest

from tallyhouse.identity import golden, jobs, namesakes
from tallyhouse.plans import silver
from tallyhouse.plans.star import StarSchema
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources import feeds
from tallyhouse.specs import load_spec
from tests.helpers import assert_rows, edit_distance, make_raw_table, run_sql

BIRTH_DATE = date(1980, 5, 6)


def brute_force_name_matches(customers: list[tuple]) -> list[tuple]:
    """Return pairs with the same birth date and names within edit distance 2.

    Each customer is a (key, first name, last name, birth date) tuple.
    """
    by_birth_date = defaultdict(list)
    for key, first, last, birth_date in sorted(
        customer for customer in customers if None not in customer
    ):
        by_birth_date[birth_date].append((key, f"{first} {last}".lower()))
    pairs = [
        (key_a, key_b, birth_date, edit_distance(name_a, name_b))
        for birth_date, block in by_birth_date.items()
        for (key_a, name_a), (key_b, name_b) in combinations(block, 2)
    ]
    return [pair for pair in pairs if pair[3] <= 2]


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_duplicate_pairs_match_brute_force(spark, data_dirs, data):
    query = f"SELECT customer_key, first_name, last_name, birth_date FROM ({load_spec('dim_customer')})"
    assert_rows(
        jobs.duplicate_customer_pairs(spark, data_dirs[data]),
        brute_force_name_matches(run_sql(query, data_dirs[data])[1]),
    )


def test_many_identical_names_are_paired_across_shards(spark):
    names = (
        [("Ana", "Lund")] * 20
        + [("ANA", "lunt")] * 7
        + [
            ("An", "aLund"),
            ("Bo", "Lund"),
            (None, "Lund"),
        ]
    )
    rows = [(key * 7 % 31, *name, BIRTH_DATE) for key, name in enumerate(names)] + [
        (99, "Ana", "Lund", None)
    ]
    customers_df = create_small_dataframe(
        spark,
        rows,
        "customer_key bigint, first_name string, last_name string, birth_date date",
    )
    assert_rows(
        namesakes.find_duplicate_pairs(customers_df, shard_size=3),
        brute_force_name_matches(rows),
    )


def test_master_records_combine_all_match_signals(spark):
    accounts = {
        # A misspelled name, then a new surname linked only by the previous account's customer number.
        1: ("Ana", "Lund", BIRTH_DATE, "FR"),
        2: ("Anna", "Lund", BIRTH_DATE, "France"),
        3: ("Anna", "Okafor", None, None),
        # A similar name, but in a different country.
        4: ("Ana", "Lind", BIRTH_DATE, "Peru"),
        # The same name, but the shared birth date is only a placeholder.
        5: ("Bo", "Berg", date(1900, 1, 1), "Peru"),
        6: ("Bo", "Berg", date(1900, 1, 1), "Peru"),
        # A customer number reused by mistake: the names and birth dates differ.
        7: ("Cy", "Dahl", date(1970, 1, 1), "Peru"),
        8: ("Eve", "Moss", date(1999, 9, 9), "Peru"),
    }
    records = [
        (n, f"C{n}", first, last, None, None, date(2020, 1, n))
        for n, (first, last, *_) in accounts.items()
    ]
    records += [
        (n, f"c{n - 1}", None, None, None, None, date(2019, 1, 1)) for n in (3, 8)
    ]
    rows_by_feed = {
        feeds.CUSTOMERS: records,
        feeds.DEMOGRAPHICS: [
            (f"ERPC{n}", birth_date, "F")
            for n, (_, _, birth_date, _) in accounts.items()
        ],
        feeds.LOCATIONS: [(f"c_{n}", country) for n, (*_, country) in accounts.items()],
    }
    star = StarSchema(lambda feed: make_raw_table(spark, feed, rows_by_feed[feed]))
    accounts_df = golden.prepare_accounts(star.dim_customer())
    crosswalk_df = golden.build_crosswalk(
        silver.CUSTOMERS.records(star.raw(feeds.CUSTOMERS)), accounts_df
    )
    assert_rows(
        crosswalk_df,
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), *((n, n, 1) for n in range(4, 9))],
    )

    masters_df = golden.build_master_records(accounts_df, crosswalk_df)
    expected_master = (
        1,
        3,
        3,
        "C3",
        "Anna",
        "Okafor",
        "Unknown",
        "Female",
        BIRTH_DATE,
        "France",
        date(2020, 1, 1),
        date(2020, 1, 3),
    )
    assert_rows(masters_df.filter("master_id = 1"), [expected_master])
    assert masters_df.count() == 6


def make_numbered_accounts(spark, rows: list[tuple]):
    """Build accounts in Peru from (key, current customer number, first name, last name, birth date) rows."""
    schema = "customer_key long, customer_number string, first_name string, last_name string, birth_date date"
    defaults = [
        "'Peru' AS country",
        "'Unknown' AS gender",
        "'Unknown' AS marital_status",
    ]
    return golden.prepare_accounts(
        create_small_dataframe(spark, rows, schema).selectExpr("*", *defaults)
    )


def test_matches_are_independent_of_id_order(spark):
    customers, number_rows, expected = [], [], []
    for case, offsets in enumerate(permutations(range(3))):
        lund, okafor, dahl = (10 * case + offset for offset in offsets)
        birth_date = date(1980 + case, 1, 1)
        customers += [
            (lund, f"L{case}", "Ana", "Lund", birth_date),
            (okafor, f"O{case}", "Ana", "Okafor", birth_date),
        ]
        customers.append((dahl, f"S{case}", "Cy", "Dahl", date(1950 + case, 1, 1)))
        number_rows += [
            (f"L{case}", customer_id) for customer_id in (lund, okafor, dahl)
        ]
        expected += [
            (lund, min(lund, okafor), 2),
            (okafor, min(lund, okafor), 2),
            (dahl, dahl, 1),
        ]
    # These two accounts get their birth date and country from the same ERP row.
    customers += [
        (98, "SAME", "Bo", "Berg", BIRTH_DATE),
        (99, "SAME", "Eve", "Moss", BIRTH_DATE),
    ]
    number_rows += [("SAME", 98), ("SAME", 99)]
    records_df = create_small_dataframe(
        spark, number_rows, "customer_number string, customer_id long"
    )
    crosswalk_df = golden.build_crosswalk(
        records_df, make_numbered_accounts(spark, customers)
    )
    assert_rows(crosswalk_df, [*expected, (98, 98, 1), (99, 99, 1)])


@pytest.mark.parametrize("born", [BIRTH_DATE, None])
def test_similar_names_match_when_unrelated_account_shares_customer_number(spark, born):
    # These names are fictional.
    names = [("Jon", "Smith"), ("John", "Smyth"), ("Ana", "Lund"), ("John", "Smyth")]
    accounts_df = make_numbered_accounts(
        spark, [(key, "SAME", *name, born) for key, name in enumerate(names)]
    )
    assert_rows(
        golden.build_crosswalk(accounts_df, accounts_df),
        [(0, 0, 3), (1, 0, 3), (2, 2, 1), (3, 0, 3)],
    )


def test_candidate_count_is_bounded_for_widely_shared_customer_number(spark):
    customers = [
        (key, "SAME", f"F{key % 7}", f"L{key % 50}", BIRTH_DATE) for key in range(3000)
    ]
    accounts_df = make_numbered_accounts(spark, customers)
    assert golden.find_number_candidates(accounts_df, accounts_df).count() <= 5 * len(
        customers
    )
