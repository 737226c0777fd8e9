"""Tests for timestamp, JSON payload and numeric column expressions. The malformed inputs are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from caseflow.functions import numbers, payloads, times
from caseflow.schema import BIGINT, FEATURE_TABLE, STRING, TIMESTAMP, build_schema
from caseflow.sources.tables import from_records
from tests.support import at, settings


def evaluate(spark, expression, values, data_type=STRING):
    df = from_records(
        spark, ({"value": value} for value in values), build_schema(value=data_type)
    )
    return [row[0] for row in df.select(expression).collect()]


TIMESTAMP_PARSE_CASES = {
    "02/10/2025 12:05:00 AM": "2025-02-10 00:05",
    "02/10/2025 12:05:00 PM": "2025-02-10 12:05",
    "02/10/2025 01:05:09 pm": "2025-02-10 13:05:09",
    "02/29/2024 11:59:59 PM": "2024-02-29 23:59:59",
    "03/10/2024 02:30:00 AM": "2024-03-10 02:30",
    "10/10/1582 02:30:00 AM": "1582-10-10 02:30",
    "2024-03-10T02:30:00.125": "2024-03-10 02:30:00.125",
    **dict.fromkeys(
        [
            None,
            "",
            "02/29/2025 01:00:00 AM",
            "02/10/2025 00:05:00 AM",
            "02/10/0000 01:05:00 AM",
            "2/10/2025 01:05:00 AM",
            "02/10/2025 01:05:00 AM ",
            "2025/02/10 01:05:00 AM",
            "2025-02-10T24:00:00.000",
            "2025-02-10T01:00:00.5",
            "2025-02-10",
        ]
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_time_accepts_only_complete_valid_timestamps(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate(
            spark,
            times.parse_time(F.col("value"), times.MONTH_FIRST),
            TIMESTAMP_PARSE_CASES,
        )
    assert dict(zip(TIMESTAMP_PARSE_CASES, actual)) == {
        text: expected and at(expected)
        for text, expected in TIMESTAMP_PARSE_CASES.items()
    }


def test_hours_to_close_drops_fractional_seconds_and_ignores_dst(spark):
    intervals = [
        ("2024-03-09 12:00", "2024-03-10 12:00"),
        ("2024-01-01 00:00:00.900", "2024-01-01 00:00:01.100"),
        ("1969-12-31 23:59:59.500", "1970-01-01 00:00:00.400"),
        ("2024-01-01 00:00:00.100", "2024-01-01 00:00:00.900"),
    ]
    records = (
        {"opened": at(opened), "closed": at(closed)} for opened, closed in intervals
    )
    cases_df = from_records(
        spark, records, build_schema(opened=TIMESTAMP, closed=TIMESTAMP)
    )
    assert [row[0] for row in cases_df.select(times.hours_to_close()).collect()] == [
        24,
        1 / 3600,
        1 / 3600,
        0,
    ]


def test_payload_must_be_single_valid_json_object(spark):
    invalid_payloads = [
        None,
        "",
        "null",
        "[]",
        '[{"a":1}]',
        '{"a":1} x',
        '{"a":1}{}',
        '{"a":1},{}',
    ]
    invalid_payloads += ['{"a":1}]', '{"a":1,}', '{"a"']
    actual = evaluate(
        spark,
        payloads.object_fields(F.col("value")),
        [' {"a":"\\u00e9","b":null}\n', "{}", *invalid_payloads],
    )
    assert actual == [{"a": "é", "b": None}, {}, *[None] * len(invalid_payloads)]


def test_exponent_is_allowed_only_in_unquoted_json_numbers(spark):
    expected_by_literal = {
        "1e3": 1000,
        "1e-9": 1e-9,
        "12345678.5": 12345678.5,
        '"-4.50"': -4.5,
    }
    expected_by_literal |= dict.fromkeys(
        ['"1e3"', '"1.0E-9"', '"+4"', '" 4"', '"4."', '"NaN"', "true", "[4]", "null"]
    )
    payload_col = F.col("value")
    number_col = payloads.parse_number_field(
        payload_col, payloads.object_fields(payload_col), "n"
    )
    assert evaluate(
        spark, number_col, [f'{{"n":{literal}}}' for literal in expected_by_literal]
    ) == list(expected_by_literal.values())


def test_rounded_mean_rounds_half_away_from_zero(spark):
    mean_col = numbers.rounded_mean(F.col("value"), F.lit(20))
    assert evaluate(spark, mean_col, [1, 23, -23, 0], BIGINT) == [0.1, 1.2, -1.2, 0]
    assert evaluate(
        spark, numbers.rounded_mean(F.col("value"), F.lit(0)), [0], BIGINT
    ) == [None]


def test_all_finite_rejects_null_nan_and_infinity(spark):
    arrays = [
        [1.0, 0.0],
        [],
        None,
        [1.0, None],
        [math.nan],
        [math.inf, 1.0],
        [-math.inf],
        [None, math.nan],
    ]
    actual = evaluate(
        spark,
        numbers.all_finite(F.col("value")),
        arrays,
        FEATURE_TABLE["features"].dataType,
    )
    assert actual == [True, True, *[False] * 6]
