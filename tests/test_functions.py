"""Unit tests for scalar column expressions."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from quotemill.functions import dates, display, numbers
from quotemill.functions.strict_json import is_json_object, parse_json_members
from tests.helpers import parse_utc, collect_column, make_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(request, spark, configure):
    """Return a helper that evaluates an expression per value, with ANSI mode on and off, in a time zone with DST."""
    configure(
        {
            "spark.sql.ansi.enabled": request.param,
            "spark.sql.session.timeZone": "America/New_York",
        }
    )

    def apply_expression(expression, data_type: str, values) -> dict:
        df = make_df(spark, f"number int, value {data_type}", list(enumerate(values)))
        return dict(
            zip(
                values,
                collect_column(
                    df.withColumn("value", expression(F.col("value"))),
                    "value",
                    "number",
                ),
            )
        )

    return apply_expression


def test_non_finite_values_become_null(evaluate):
    expected = {
        1.5: 1.5,
        1e308: 1e308,
        math.nan: None,
        math.inf: None,
        -math.inf: None,
        None: None,
    }
    assert evaluate(numbers.finite, "double", expected) == expected


def test_prices_are_scaled_before_half_even_rounding(evaluate):
    expected = {
        0.125: 0.12,
        1.015: 1.01,
        0.545: 0.55,
        47.919998168945312: 47.92,
        None: None,
    }
    assert evaluate(numbers.round_scaled, "double", expected) == expected


def test_parse_double_accepts_only_finite_decimal_strings(evaluate):
    expected = {"1.0E-4": 0.0001, " -.5": -0.5} | dict.fromkeys(
        ["", "-", "12d", "0x1p3", "NaN", "1e999", "1 2"]
    )
    assert evaluate(numbers.parse_double, "string", expected) == expected


def test_parse_long_truncates_fractions_and_preserves_integer_precision(evaluate):
    expected = {
        "12.9": 12,
        "-12.9": -12,
        "1e3": 1000,
        "9007199254740993": 2**53 + 1,
        "1e30": None,
        "9" * 30: None,
    }
    assert evaluate(numbers.parse_long, "string", expected) == expected


def test_local_date_uses_exchange_time_zone(evaluate):
    expected = {
        parse_utc("2024-03-02 02:59:59.999999"): date(2024, 3, 1),
        parse_utc("1969-12-31 12:00"): date(1969, 12, 31),
    }
    assert (
        evaluate(
            lambda ts: dates.local_date(ts, F.lit("America/Sao_Paulo")),
            "timestamp",
            expected,
        )
        == expected
    )


def test_parse_date_accepts_only_valid_iso_dates(evaluate):
    invalid = [
        "2023-02-29",
        "2024-2-3",
        "2024-02-29 00:00",
        "2024-02-29\n",
        "0000-01-01",
        "2024",
    ]
    expected = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid)
    assert evaluate(dates.parse_date, "string", expected) == expected


def test_parse_instant_requires_utc_offset(evaluate):
    equivalent = [
        "2024-02-15T16:10:00Z",
        "2024-02-15T16:10Z",
        "2024-02-15T13:10-03:00",
        "2024-02-15T17:10:00.000+0100",
    ]
    expected = dict.fromkeys(equivalent, parse_utc("2024-02-15 16:10")) | dict.fromkeys(
        ["2024-02-15T16:10:00", "2024", "now"]
    )
    assert evaluate(dates.parse_instant, "string", expected) == expected


def test_timestamp_in_session_dst_gap_is_formatted_without_shift(evaluate):
    expected = {
        "2024-03-10 02:30:00": "10/03/2024 02:30:00",
        "2024-03-10 24:30:00": None,
    }
    assert (
        evaluate(
            lambda text: display.format_day_first(dates.parse_timestamp_ntz(text)),
            "string",
            expected,
        )
        == expected
    )


def test_neutral_sentiment_thresholds_are_inclusive(evaluate):
    expected = {
        0.15: "Neutro",
        0.1501: "Positivo",
        -0.15: "Neutro",
        -0.1501: "Negativo",
        None: "Neutro",
    }
    assert evaluate(display.sentiment_label, "double", expected) == expected


def test_price_text_omits_thousands_separators_and_negative_zero(evaluate):
    expected = {
        12345678.9: "R$ 12345678.90",
        -0.004: "R$ 0.00",
        -2.5: "R$ -2.50",
        None: None,
    }
    assert evaluate(display.price_text, "double", expected) == expected


def test_is_json_object_requires_single_well_formed_object(evaluate):
    # These malformed documents are synthetic test data.
    malformed = [
        None,
        "",
        "null",
        "1",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        "{'a': 1}",
        '{"a": tru}',
        '{"a": [{}',
    ]
    expected = dict.fromkeys(
        ["{}", ' {"a": NaN, "unused": [1]}\n'], True
    ) | dict.fromkeys(malformed, False)
    assert evaluate(is_json_object, "string", expected) == expected


def test_parse_json_members_preserves_key_order(evaluate):
    expected = {'{"z": 1, "a": null, "m": {}}': ["z", "a", "m"], '{"z": 1': None}
    assert (
        evaluate(lambda text: F.map_keys(parse_json_members(text)), "string", expected)
        == expected
    )
