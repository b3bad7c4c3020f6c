"""Tests for log field parsing. The malformed lines are synthetic."""

import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faultline.functions.clock import utc_day, utc_month
from faultline.functions.fields import (
    SENSOR,
    TEMPERATURE,
    TIMESTAMP,
    TOLERANT_FIELDS,
    VIBRATION,
    Field,
)
from faultline.operators.parse import parse_timestamped_readings, parse_lines
from tests import helpers
from tests.comparison import assert_rows, collect_rows
from tests.helpers import get_executed_plan, make_df, upload, utc

CASES = {
    TIMESTAMP: {
        "2024-1-2 3:4:5": utc(2024, 1, 2, 3, 4, 5),
        "2024-01-02 03:04:05.678+02:00": utc(2024, 1, 2, 3, 4, 5),
        "2024-03-10 02:30:00": utc(2024, 3, 10, 2, 30),
        "12024-01-02 03:04:059": utc(2024, 1, 2, 3, 4, 5),
        "0001-01-01 00:00:00": utc(1, 1, 1),
        "9999-12-31 23:59:59": utc(9999, 12, 31, 23, 59, 59),
        "2024-01-02T03:04:05": None,
        "2024/01/02 03:04:05": None,
        "2024-02-30 00:00:00 2024-02-28 00:00:00": None,
        "24-1-2 3:4:5": None,
        "0000-01-01 00:00:00": None,
        "2024-01-02 24:00:00": None,
        "2024-01-02 23:59:60": None,
    },
    SENSOR: {
        "sensor[4] sensor[9]": 4,
        "sensor[007]": 7,
        "sensor[9223372036854775807]": 2**63 - 1,
        "sensor[9223372036854775808] sensor[1]": None,
        "Sensor[4]": None,
        "sensor[-4]": None,
        "sensor[４]": None,
        "": None,
    },
    TEMPERATURE: {
        "max_temperature 1.5": 1.5,
        "temperature 1.5e3": 1.5,
        "temperature 123": 123.0,
        "temperature 1e5": 100000.0,
        "temperature 1e999": math.inf,
        "temperature 12": None,
        "temperature 1,5 temperature 2.5": None,
        "temperature 12 34": None,
        "temperature 1f5": None,
        "temperature 1\N{LINE SEPARATOR}5 temperature 2.5": None,
        "temperature err": None,
    },
    VIBRATION: {
        "vibration\t-0.25": -0.25,
        "vibration  0.25": None,
        "vibration +0.25": None,
        "vibration .25": None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("field", CASES, ids=lambda field: field.name)
def test_standard_fields(spark, field, ansi):
    with helpers.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_rows(
            parse_lines(upload(spark, list(CASES[field])), [field], keep=["line"]),
            CASES[field].items(),
        )


def test_tolerant_fields_parse_nonstandard_formats(spark):
    lines = ["2024/1/2T3:4:5 warn Sensor[4] Temperature  +1,5 vibration 1.5e3"]
    lines += ["ERRORS max_temperature 9.0 évibration 7"]
    assert_rows(
        parse_lines(upload(spark, lines), TOLERANT_FIELDS),
        [
            ("WARN", utc(2024, 1, 2, 3, 4, 5), 4, 1.5, 1500.0),
            (None, None, None, None, 7.0),
        ],
    )


def test_parses_custom_fields(spark):
    fields = [
        Field("retries", r"retry (\d+)", "int"),
        Field("at", r"\d{4}-\S+ [\d:.]+", "timestamp", group=0),
    ]
    lines_df = upload(spark, ["retry 3 at 1969-12-31 23:59:59.25", "retry 99999999999"])
    assert_rows(
        parse_lines(lines_df, fields),
        [(3, utc(1969, 12, 31, 23, 59, 59, 250_000)), (None, None)],
    )


times = st.datetimes(datetime(1000, 1, 1)).map(
    lambda ts: ts.replace(microsecond=0, fold=0)
)
measurements = st.integers(-99_999, 99_999).map(lambda hundredths: hundredths / 100)


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(times, st.integers(0, 2**63 - 1), measurements, measurements),
        min_size=20,
    ),
    st.randoms(),
)
def test_readings_round_trip_in_any_field_order(spark, readings, rng):
    lines = [
        " | ".join(
            rng.sample(
                [
                    str(ts),
                    f"sensor[{sensor}]",
                    f"temperature {temperature}",
                    f"vibration\t{vibration}",
                ],
                4,
            )
        )
        for ts, sensor, temperature, vibration in readings
    ]
    assert_rows(parse_lines(upload(spark, lines)), readings)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text("0123456789-:.,e []") | st.text(), min_size=20))
def test_parsing_arbitrary_text_does_not_raise(spark, texts):
    lines = [
        f"{text} sensor[{text} temperature {text} vibration {text}" for text in texts
    ]
    assert len(collect_rows(parse_lines(upload(spark, lines)))) == len(lines)


def test_each_regex_is_evaluated_once_per_line_even_with_filter(spark):
    lines_df = spark.range(1).select(F.col("id").cast("string").alias("line"))
    assert (
        get_executed_plan(parse_timestamped_readings(lines_df)).count("regexp_extract")
        == 4
    )


def test_day_and_month_are_computed_in_utc(spark):
    timestamps = [
        utc(2024, 1, 31, 23, 59, 59, 999_999),
        utc(2024, 2, 1),
        utc(1969, 12, 31, 23),
        None,
    ]
    assert_rows(
        make_df(spark, "time timestamp", [(ts,) for ts in timestamps]).select(
            utc_day("time"), utc_month("time")
        ),
        [
            (date(2024, 1, 31), "2024-01"),
            (date(2024, 2, 1), "2024-02"),
            (date(1969, 12, 31), "1969-12"),
            (None, None),
        ],
    )
