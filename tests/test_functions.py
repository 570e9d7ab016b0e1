"""Edge case tests for column expressions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.functions import dates, money, text
from tallyhouse.session import create_small_dataframe


@pytest.fixture
def check(spark):
    """Assert that an expression maps each input row to its expected value."""

    def check(expression, schema: str, cases: dict) -> None:
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        actual = [
            row[0]
            for row in create_small_dataframe(spark, rows, schema)
            .select(expression)
            .collect()
        ]
        assert dict(zip(cases, actual)) == cases

    return check


def test_clean_text_trims_only_spaces(check):
    check(
        text.clean_text("v"),
        "v string",
        {" a b ": "a b", "  ": None, "": None, None: None, "\ta": "\ta"},
    )


def test_standardize_ignores_case_and_padding(check):
    cases = {" f": "Female", "Male ": "Male", "x": None, " ": None, None: None}
    check(text.standardize("v", rules.GENDERS), "v string", cases)


def test_standardize_can_keep_unmapped_codes(check):
    cases = {"fr": "France", " Türkiye ": "Türkiye", " ": None}
    check(text.standardize("v", rules.COUNTRIES, keep_unmapped=True), "v string", cases)


def test_normalize_customer_number_strips_prefix_before_removing_underscores(check):
    cases = {
        " erp_c_1 ": "C1",
        "ERPERP1": "ERP1",
        "E_RP1": "ERP1",
        "CERP": "CERP",
        "ERP_": None,
        None: None,
    }
    check(text.normalize_customer_number("v"), "v string", cases)


def test_split_key_splits_at_the_first_separator(check):
    cases = {
        "a : p1 ": ["A", "P1"],
        "A:B:C": ["A", "B:C"],
        ":p": [None, "P"],
        "A:": ["A", None],
        "A": ["A", None],
    }
    check(F.array(*text.split_key("v", ":")), "v string", cases)


@pytest.mark.parametrize("year", [999, 1000, 1900, 2000, 2023, 2024, 2100, 9999, 10000])
def test_parse_int_date_accepts_only_valid_dates_with_four_digit_years(spark, year):
    int_dates_df = spark.range(year * 10000, (year + 1) * 10000).selectExpr(
        "int(id) AS n"
    )
    actual = dict(
        int_dates_df.select("n", dates.parse_int_date("n")).dropna().collect()
    )
    valid_dates = []
    if 1000 <= year <= 9999:
        valid_dates = map(
            date.fromordinal,
            range(date(year, 1, 1).toordinal(), date(year, 12, 31).toordinal() + 1),
        )
    assert actual == {int(day.strftime("%Y%m%d")): day for day in valid_dates}


def test_parse_int_date_returns_null_for_null_and_out_of_range_input(check):
    check(
        dates.parse_int_date("v"),
        "v int",
        dict.fromkeys([None, 0, -20240101, -(2**31), 2**31 - 1]),
    )


def test_null_if_out_of_range_is_inclusive_and_ignores_null_bounds(check):
    cases = {
        (1, 1, 1): 1,
        (0, 1, 2): None,
        (3, 1, 2): None,
        (0, None, 2): 0,
        (3, None, 2): None,
        (5, None, None): 5,
    }
    check(
        dates.null_if_out_of_range(F.col("v"), F.col("low"), F.col("high")),
        "v int, low int, high int",
        cases,
    )


def test_completed_years_treats_leap_day_birthday_as_march_first_in_non_leap_years(
    check,
):
    birth_date = date(2000, 2, 29)
    cases = {
        date(2001, 2, 28): 0,
        date(2001, 3, 1): 1,
        date(2004, 2, 29): 4,
        birth_date: 0,
        date(2000, 2, 28): -1,
    }
    check(dates.completed_years(F.lit(birth_date), "v"), "v date", cases)


def test_seconds_between_counts_second_boundaries_crossed(check):
    def make_timestamp(seconds: float) -> datetime:
        return datetime(2024, 1, 1, 0, 0, int(seconds), int(seconds % 1 * 1e6))

    cases = {
        (make_timestamp(0.9), make_timestamp(1.1)): 1,
        (make_timestamp(0.1), make_timestamp(0.9)): 0,
        (make_timestamp(1), make_timestamp(59.5)): 58,
    }
    check(dates.seconds_between("a", "b"), "a timestamp, b timestamp", cases)


def test_repair_amount_returns_original_derived_or_null(check):
    cases = {
        (5, 2, 9): 5,
        (0, 2, 9): 18,
        (None, 99_999, 99_999): 9_999_800_001,
        (-1, -2, -9): None,
        (None, 2, 0): None,
    }
    check(money.repair_amount("a", "q", "p"), "a int, q int, p int", cases)


def test_repair_price_rounds_half_up(check):
    cases = {
        (5, 2, 9): Decimal("9.00"),
        (1, 8, None): Decimal("0.13"),
        (10, 3, -1): Decimal("3.33"),
        (1, 200, 0): Decimal("0.01"),
        (1, 201, 0): Decimal("0.00"),
        (2**31 - 1, 1, 0): Decimal(2**31 - 1),
        (5, 0, 0): None,
    }
    check(money.repair_price("a", "q", "p"), "a int, q int, p int", cases)
