"""Test boundary conditions of the data quality and source freshness checks."""

from datetime import date, timedelta

import pytest

from hazeline.plans.quality import bronze_audits, data_tests, freshness, sensors
from hazeline.schemas import POLLUTANTS, columns_ddl
from tests.builders import make_df, reading, collect_sorted_rows, make_upload, utc

SCHEMA = (
    "city_id bigint, observed_at date, us_aqi double, aqi_category string, "
    f"{columns_ddl(POLLUTANTS, 'double')}"
)
DATED_ROW = {"city_id": 1, "observed_at": date(2025, 3, 1)}
UNDATED_ROW = {"city_id": 1}

# Data test name -> (passing rows, additional failing rows, expected failure count).
CASES = {
    "observed_at_not_null": ([DATED_ROW], [UNDATED_ROW, UNDATED_ROW], 2),
    "us_aqi_not_null": ([{"us_aqi": 0}], [DATED_ROW], 1),
    "observed_at_unique": (
        [DATED_ROW, DATED_ROW | {"city_id": 2}, UNDATED_ROW, UNDATED_ROW],
        [DATED_ROW, DATED_ROW],
        1,
    ),
    "aqi_range": (
        [{"us_aqi": 0}, {"us_aqi": 500}, DATED_ROW],
        [{"us_aqi": -0.1}, {"us_aqi": 500.1}],
        2,
    ),
    "category_accepted": (
        [{"aqi_category": label} for label in ("Good", "Hazardous", None)],
        [{"aqi_category": label} for label in ("Unknown", "Unknown", "good", "Good ")],
        3,
    ),
    "non_negative": ([{"pm10": 0}, DATED_ROW], [{name: -1} for name in POLLUTANTS], 6),
}


def test_ten_distinct_data_tests_are_defined():
    assert len({test.node for test in data_tests.DATA_TESTS}) == 10


@pytest.mark.parametrize("test", data_tests.DATA_TESTS, ids=lambda test: test.node)
def test_each_data_test_can_pass_and_fail(spark, test):
    passing, failing, failure_count = CASES[test.name]
    for rows, expected in ((passing, 0), (passing + failing, failure_count)):
        counts = data_tests.count_rows_and_failures(
            {test.model: make_df(spark, SCHEMA, rows)}, (test,)
        )
        assert counts == {test.model: len(rows), test.node: expected}


def test_freshness_warns_after_two_hours_and_errors_after_six(spark):
    df = make_df(
        spark,
        "raw_hourly",
        [reading(None, "2025-03-09T05:00"), reading("x", "2025-03-01")],
    )
    ages = [
        timedelta(hours=hours, microseconds=offset)
        for hours in (-1, 2, 6)
        for offset in (0, 1)
    ]
    checks = freshness.check_source_freshness(
        df, [utc("2025-03-09T05:00") + age for age in ages]
    )
    statuses = ["pass", "pass", "pass", "warn", "warn", "error"]
    expected = [(age.total_seconds(), status) for age, status in zip(ages, statuses)]
    assert collect_sorted_rows(checks, "age_seconds", "status") == expected


def test_freshness_check_defaults_to_current_time(spark):
    fresh_df = spark.sql("SELECT current_timestamp() AS ingested_at")
    assert collect_sorted_rows(
        freshness.check_source_freshness(fresh_df), "status"
    ) == [("pass",)]
    assert collect_sorted_rows(
        freshness.check_source_freshness(fresh_df.limit(0)), "status"
    ) == [("error",)]


def test_level_shifts_report_doubling_date_and_exclude_unchanged_city(
    spark, awkward_dir
):
    shifts = sensors.station_level_shifts(spark, awkward_dir).filter("station_id >= 23")
    [(*shift_details, factor, explained)] = collect_sorted_rows(shifts)
    assert shift_details == [20, 23, date(2025, 3, 7), 6, 6]
    assert (factor, explained) == pytest.approx((2, 1))


def test_json_number_type_depends_on_notation_not_magnitude(spark):
    integers = ["-0", str(2**63), str(10**25), str(-(10**60))]
    decimals = ["12.0", "1e2", f"{10**25}.0", f"{10**60}.5"]
    body = "{" + ", ".join(f'"{text}": {text}' for text in integers + decimals) + "}"
    uploads = make_df(spark, "bronze_hourly", [make_upload(1, "2025-03-17T05", body)])
    actual = dict(
        collect_sorted_rows(
            bronze_audits.profile_field_types(uploads), "field", "json_type"
        )
    )
    assert actual == dict.fromkeys(integers, "integer") | dict.fromkeys(
        decimals, "decimal"
    )
