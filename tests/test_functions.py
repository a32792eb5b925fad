"""Test column expressions for parsing, rounding, AQI categories and time arithmetic."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, lit, sqrt

from hazeline.functions import times
from hazeline.functions.aqi import aqi_category
from hazeline.functions.delimited import split_csv_fields, split_lines
from hazeline.functions.geo import chord_km, to_cartesian, squared_distance
from hazeline.functions.numbers import parse_decimal, round_half_up
from tests import awkward
from tests.builders import make_df, settings, utc


def evaluate_expression(spark, sql_type, inputs, expression) -> dict:
    df = make_df(spark, f"value {sql_type}", [(value,) for value in inputs]).select(
        expression
    )
    return dict(zip(inputs, (row[0] for row in df.collect())))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_decimal_accepts_only_finite_decimals(spark, ansi):
    expected = dict(
        zip(awkward.NUMERIC_STRINGS, [12, 1.5, -999, 3, 100, 0.25, 0.5, 5, 7, 0])
    )
    expected |= dict.fromkeys(
        [*awkward.NON_NUMERIC_STRINGS, "", None, "1e999", "12\n", "\t12"]
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            evaluate_expression(spark, "string", expected, parse_decimal(col("value")))
            == expected
        )


def test_parse_archive_date_requires_two_digit_fields_and_valid_date(spark):
    expected = {
        "15-08-22": date(2022, 8, 15),
        "29-02-24": date(2024, 2, 29),
        "31-12-98": date(2098, 12, 31),
        **dict.fromkeys(
            [None, "1-8-22", "15-08-2022", "31-02-22", "15/08/22", "bad", "15-08-22\n"]
        ),
    }
    assert (
        evaluate_expression(
            spark, "string", expected, times.parse_archive_date(col("value"))
        )
        == expected
    )


def test_strict_and_lenient_local_timestamp_matching(spark):
    texts = [
        "2024-02-29T23:45",
        *awkward.LOOSE_WALL_TIMES,
        *awkward.BAD_WALL_TIMES,
        None,
    ]
    strict = evaluate_expression(
        spark, "string", texts, times.LOCAL_TIMESTAMP.matches("value")
    )
    lenient = evaluate_expression(
        spark, "string", texts, times.LENIENT_LOCAL_TIMESTAMP.matches("value")
    )
    assert strict == {text: text == texts[0] for text in texts}
    assert lenient == {
        text: text in [texts[0], *awkward.LOOSE_WALL_TIMES] for text in texts
    }


def parse_iso_strict(
    text: str, time_format: times.TimeFormat
) -> date | datetime | None:
    if re.sub("[0-9]", "0", text) not in time_format.layouts or text[11:13] == "24":
        return None
    try:
        return (date if time_format is times.ISO_DATE else datetime).fromisoformat(text)
    except ValueError:
        return None


@pytest.mark.parametrize(
    "time_format",
    [times.ISO_DATE, times.LOCAL_TIMESTAMP, times.LENIENT_LOCAL_TIMESTAMP],
)
def test_time_formats_match_strict_parser_on_fuzzed_input(spark, time_format):
    # Fuzz timestamps with random edits, using all the kinds of character that a cast tolerates.
    rng, texts = Random(6), set()
    for _ in range(40_000):
        text = "2024-02-29T23:10:05"[: len(rng.choice(time_format.layouts))]
        for _ in range(rng.randrange(1, 4)):
            delete_at = rng.randrange(len(text))
            text = text[:delete_at] + text[delete_at + 1 :]
            insert_at = rng.choice(
                [delete_at, delete_at, 0, len(text), rng.randrange(len(text))]
            )
            text = (
                text[:insert_at] + rng.choice("0139 \t\n\x7f+-:.TZé") + text[insert_at:]
            )
        texts.add(text)
    df = make_df(spark, "value string", [(text,) for text in texts])
    parsed = df.withColumn("time", time_format.parse("value")).toArrow().to_pydict()
    assert parsed["time"] == [
        parse_iso_strict(text, time_format) for text in parsed["value"]
    ]


@pytest.mark.parametrize(
    "zone", ["UTC", "Asia/Kathmandu", "America/New_York", "Pacific/Apia"]
)
def test_epoch_hours_ignore_session_time_zone(spark, zone):
    local_times = [
        "2025-03-09T02:30",
        "2011-12-30T00:30",
        "2026-04-08T00:30",
        "1969-12-31T23:59",
    ]
    instants = [
        utc(text)
        for text in ("2024-11-03T05:30", "2024-11-03T06:30", "1969-12-31T23:59:59.5")
    ]
    local_hour = times.from_epoch_hour(
        times.hour_number(times.LOCAL_TIMESTAMP.parse("value"))
    )
    utc_hour = times.from_epoch_hour(times.utc_hour_number(col("value")))
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        actual_local = evaluate_expression(spark, "string", local_times, local_hour)
        actual_utc = evaluate_expression(spark, "timestamp", instants, utc_hour)
    assert actual_local == {
        text: datetime.fromisoformat(text[:13]) for text in local_times
    }
    assert actual_utc == {
        time: datetime.fromisoformat(time.isoformat()[:13]) for time in instants
    }


def test_ties_round_away_from_zero_despite_floating_point_error(spark):
    expected = {
        50.04: 50.0,
        50.05: 50.1,
        50.049999999999: 50.1,
        50.049999: 50.0,
        -0.25: -0.3,
        1e300: 1e300,
    }
    assert (
        evaluate_expression(spark, "double", expected, round_half_up(col("value"), 1))
        == expected
    )


@pytest.mark.parametrize("decimals", [1, 2, 6])
def test_rounding_matches_decimal_arithmetic(spark, decimals):
    def round_with_decimal(value: float) -> float:
        pre_rounded = Decimal(repr(value)).quantize(Decimal("1e-6"), ROUND_HALF_UP)
        return float(pre_rounded.quantize(Decimal(10) ** -decimals, ROUND_HALF_UP))

    rng = Random(7)
    fractions = [
        "05",
        "45",
        "005",
        "125",
        "0499995",
        "0499994",
        "9949995",
        "0000005",
        "3333333333",
    ]
    integers = [rng.randrange(10 ** rng.randrange(9)) for _ in range(500)]
    values = {
        float(f"{sign}{n}.{frac}")
        for sign in "+-"
        for n in integers
        for frac in fractions
    }
    expected = {value: round_with_decimal(value) for value in values}
    assert (
        evaluate_expression(
            spark, "double", expected, round_half_up(col("value"), decimals)
        )
        == expected
    )


def test_category_bounds_are_inclusive(spark):
    expected = {
        None: "Unknown",
        **dict.fromkeys([-1.0, 0.0, 50.0], "Good"),
        **dict.fromkeys([50.1, 100.0], "Moderate"),
        **dict.fromkeys([100.1, 150.0], "Unhealthy for Sensitive Groups"),
        **dict.fromkeys([150.1, 200.0], "Unhealthy"),
        **dict.fromkeys([200.1, 300.0], "Very Unhealthy"),
        **dict.fromkeys([300.1, 501.0], "Hazardous"),
    }
    assert (
        evaluate_expression(spark, "double", expected, aqi_category(col("value")))
        == expected
    )


def test_splits_csv_lines_and_fields(spark):
    file_cases = {"\ufeffa\r\n\r\nb\n \n c ": ["a", "b", " c "], "": []}
    line_cases = {
        "a, b ,": ["a", " b ", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '5"6,"open,x': ['5"6', '"open', "x"],
        '""""': ['"'],
    }
    assert (
        evaluate_expression(spark, "string", file_cases, split_lines(col("value")))
        == file_cases
    )
    assert (
        evaluate_expression(spark, "string", line_cases, split_csv_fields(col("value")))
        == line_cases
    )


def test_one_degree_across_antimeridian_is_111_km(spark):
    east, west = (
        to_cartesian(lit(0.0), lit(longitude)) for longitude in (179.5, -179.5)
    )
    distance = spark.range(1).select(sqrt(squared_distance(east, west))).first()[0]
    assert distance == pytest.approx(chord_km(111.194927), abs=1e-5)
