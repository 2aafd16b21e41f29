"""Unit tests for column expressions. All tax ids and phone numbers are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, struct

from cardmill.functions import columns, dates, identifiers, money
from tests.support import make_df

RUN_DATE = date(2023, 6, 15)


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, data_type, cases):
        df = make_df(spark, enumerate(cases), f"n int, value {data_type}")
        result_col = column_fn("value")
        result_col = (
            struct(*result_col) if isinstance(result_col, tuple) else result_col
        )
        assert [row[0] for row in df.orderBy("n").select(result_col).collect()] == list(
            cases.values()
        )

    return assert_cases


def test_parse_date_accepts_only_complete_valid_dates(check):
    valid = {
        "1980-01-05": date(1980, 1, 5),
        "1980-1-5": date(1980, 1, 5),
        "2000-02-29": date(2000, 2, 29),
    }
    invalid = [
        "1900-02-29",
        "0000-01-01",
        "80-1-5",
        "1980",
        "1980-01",
        " 1980-01-05",
        "1980-01-05\n",
        "1980-01-05T",
        "",
    ]
    check(
        dates.parse_date,
        "string",
        {**valid, **dict.fromkeys([*invalid, "١٩٨٠-01-05", None])},
    )


def test_parse_day_of_time_reads_the_first_ten_characters(check):
    day = date(2023, 6, 1)
    cases = {
        "2023-06-01 25:00": day,
        "2023-06-01T10:00:00.5": day,
        "2023-6-1": day,
        "2023-6-1 10:00": None,
    }
    check(
        dates.parse_day_of_time,
        "string",
        {**cases, "01/06/2023": None, "2023-06-31 09:00:00": None},
    )


def test_guess_date_parses_day_first_and_ignores_time(check):
    valid = dict.fromkeys(
        ["5/1/1980", "05/01/1980 10:00", " 1980-01-05", "1980-1-5T10:00"],
        date(1980, 1, 5),
    )
    check(
        dates.guess_date,
        "string",
        {**valid, **dict.fromkeys(["01/13/1980", "5/1/80", "1980-02-30", "", None])},
    )


def test_in_month_includes_future_days_and_excludes_other_years(check):
    cases = {
        datetime(2023, 5, 31, 23, 59, 59): False,
        datetime(2023, 6, 1): True,
        datetime(2023, 6, 30, 23, 59, 59): True,
        datetime(2023, 7, 1): False,
        datetime(2022, 6, 15): False,
        None: None,
    }
    check(lambda column: dates.in_month(column, RUN_DATE), "timestamp_ntz", cases)


def test_lookback_has_no_upper_bound(check):
    cases = {date(2023, 6, 12): False, date(2023, 6, 13): True, date(2024, 1, 1): True}
    check(lambda column: dates.within_lookback(column, RUN_DATE, 2), "date", cases)


def test_year_month_key_is_unpadded(check):
    check(
        dates.year_month_key,
        "date",
        {date(2023, 1, 9): "20231", date(2022, 11, 1): "202211", None: None},
    )


def test_first_of_month_crosses_year_boundaries():
    assert dates.first_of_month(date(2022, 12, 31), 1) == date(2023, 1, 1)
    assert dates.first_of_month(date(2023, 1, 31), -1) == date(2022, 12, 1)


def test_split_tax_id(check):
    cases = {"00012345601": (123456, 1), "7": (None, 7), "9" * 20: (10**18 - 1, 99)}
    invalid = dict.fromkeys(
        ["", "000.123.456-01", "9" * 21, "123 ", "+123", None], (None, None)
    )
    check(identifiers.split_tax_id, "string", {**cases, **invalid})


def test_unpunctuated_tax_id_requires_all_digits(check):
    cases = {"000.123.456-01": "00012345601", "00.000.000/0001-91 ": "00000000000191"}
    check(
        identifiers.unpunctuated_tax_id,
        "string",
        {**cases, **dict.fromkeys(["123.456-01", "x00012345601", None])},
    )


def test_dialable_mobile_distinguishes_country_code_from_area_code(check):
    cases = {
        "(11) 90000-0001": "11900000001",
        "+55 11 900000001": "11900000001",
        "55900000001": "55900000001",
    }
    check(
        identifiers.dialable_mobile,
        "string",
        {**cases, **dict.fromkeys(["01900000001", "1130000001", "", None])},
    )


def test_split_phone_counts_code_points(check):
    cases = {
        "11900000001": ("11", "900000001"),
        "5511900000001": ("55", "11900000001"),
        "😀1900000001": ("😀1", "900000001"),
        "😀190000001": ("", ""),
        None: ("", ""),
    }
    check(identifiers.split_phone, "string", cases)


def test_identifier_normalization(check):
    check(
        identifiers.plain_tax_id,
        "string",
        {"000.120.456-00": "12045600", "000": None, "x": None},
    )
    check(
        identifiers.plain_email,
        "string",
        {" A@Example.com ": "a@example.com", "nobody": None},
    )
    check(
        identifiers.plain_name, "string", {"  ZÉ   da Luz ": "zé da luz", "   ": None}
    )
    check(
        identifiers.postal_number,
        "string",
        {"01000-500": 1000500, "123456789": None, "-": None, " 1": None},
    )


def test_pseudonym_hashes_empty_string_but_not_null(check):
    check(
        identifiers.pseudonym,
        "string",
        {"": "D41D8CD98F00B204E9800998ECF8427E", None: None},
    )


def test_flags_are_never_null(check):
    check(
        lambda column: columns.flag_equals(column, "S"),
        "string",
        {"S": 1, "s": 0, "S ": 0, None: 0},
    )
    check(columns.flag_not_null, "string", {"": 1, None: 0})


def test_round_money_rounds_half_to_even(check):
    cases = {"0.005": "0.00", "0.015": "0.02", "-0.025": "-0.02", "0.0251": "0.03"}
    check(
        money.round_money,
        "decimal(18,4)",
        {Decimal(amount): Decimal(expected) for amount, expected in cases.items()},
    )


def test_fill_treats_null_and_nan_as_missing_but_not_zero(check):
    check(
        lambda column: money.fill_missing(column, lit(8)),
        "double",
        {None: 8, float("nan"): 8, 0.0: 0},
    )
    check(money.fill_zero, "double", {None: 0, -1.5: -1.5})


def test_parse_money(check):
    cases = {"12": Decimal(12), " 12,5 ": Decimal("12.5"), "9.90": Decimal("9.9")}
    check(
        money.parse_money,
        "string",
        {**cases, **dict.fromkeys(["isento", "", "1.234,50", "1e3", "9" * 30])},
    )


def test_has_multiple_values_counts_null_as_a_value(spark):
    df = make_df(
        spark,
        [(1, 5), (1, 5), (2, 5), (2, None), (3, None), (3, None), (4, 5), (4, 6)],
        "k int, v int",
    )
    actual = dict(df.groupBy("k").agg(columns.has_multiple_values("v")).collect())
    assert actual == {1: False, 2: True, 3: False, 4: True}
