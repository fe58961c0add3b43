"""Edge case tests for column expressions and parameter parsing."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from ledgerloom.functions.dates import iso_timestamp, timestamp_literal
from ledgerloom.functions.numbers import multiply_and_round_money, round_money
from ledgerloom.functions.text import clean_text, join_non_blank
from ledgerloom.parameters import ParameterError, parse_integer, parse_timestamp
from tests.sample_data import settings


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_round_money_rounds_binary_value_half_toward_positive_infinity(spark):
    values = [0.125, -0.125, 1.005, 1e20]
    assert evaluate(spark, *[round_money(lit(value)) for value in values]) == [
        0.13,
        -0.12,
        1.0,
        1e20,
    ]


def test_multiply_and_round_money_avoids_double_rounding(spark):
    def multiply(amount, rate):
        return multiply_and_round_money(
            lit(amount).cast("decimal(23,4)"), lit(rate).cast("decimal(19,9)")
        )

    products = (
        multiply("0.0001", "49.999999999"),
        multiply("-0.01", "0.5"),
        multiply("900000000000000", "1.5"),
    )
    assert evaluate(spark, *products) == [0, Decimal("-0.01"), 1350000000000000]
    assert evaluate(spark, multiply("-100000000000000.0001", "49.999999999")) == [
        -4999999999900000
    ]


def test_text_cleaning(spark):
    texts = ["", " \t", "\N{NO-BREAK SPACE}a  b\N{IDEOGRAPHIC SPACE}\n"]
    assert evaluate(spark, *[clean_text(lit(text)) for text in texts]) == [
        None,
        "",
        "a  b",
    ]
    joined_cols = join_non_blank(lit(" a "), lit(" "), lit("b ")), join_non_blank(
        lit(" "), lit("")
    )
    assert evaluate(spark, *joined_cols) == ["a  b", None]


def test_timestamps_are_independent_of_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "America/Toronto"}):
        timestamps = [
            "2024-03-10T02:30:00",
            "2024-03-15T09:30:00.12",
            "2024-03-15T09:30:00.123999+02:00",
        ]
        assert evaluate(
            spark,
            *[iso_timestamp(timestamp_literal(timestamp)) for timestamp in timestamps]
        ) == [
            "2024-03-10T02:30:00.000Z",
            "2024-03-15T09:30:00.120Z",
            "2024-03-15T07:30:00.123Z",
        ]


def test_parameter_parsing():
    assert (
        parse_timestamp("2024-06-28")
        == parse_timestamp(date(2024, 6, 28))
        == datetime(2024, 6, 28)
    )
    assert parse_integer(" 12 ", "year") == 12
    for value in ("28/06/2024", "2024-02-30", "", 5):
        with pytest.raises(ParameterError):
            parse_timestamp(value)
    for value in ("12.5", "twelve", 12.5, True):
        with pytest.raises(ParameterError):
            parse_integer(value, "year")
