"""Test the main reports against hand-computed results, covering ties, boundaries and leap days."""

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hazeline.plans.insights import (
    aqi_history,
    daily_pollutants,
    dashboard,
    hourly_patterns,
    maps,
)
from hazeline.plans.quality import coverage
from hazeline.plans.warehouse import marts
from tests.builders import (
    archive_day,
    make_df,
    reading,
    collect_sorted_rows,
    make_staged_days,
    make_staged_readings,
)


def make_aqi_mart(spark, *cities: dict[str, float | None]) -> DataFrame:
    """Build the daily AQI mart with one reading per given day, assigning city IDs from 1."""
    readings = [
        reading(f"{day}T12:00", us_aqi=value, city_id=city_id)
        for city_id, aqi_by_day in enumerate(cities, start=1)
        for day, value in aqi_by_day.items()
    ]
    return marts.daily_aqi(
        make_staged_days(spark, []), make_staged_readings(spark, readings)
    )


def test_category_days_uses_inclusive_upper_bounds_and_counts_unknown_days(spark):
    values = [50, 50.04, 50.05, 100, 150, 300, 300.1, None]
    mart = make_aqi_mart(
        spark, {f"2024-03-0{n}": value for n, value in enumerate(values, start=1)}
    )
    assert collect_sorted_rows(
        aqi_history.category_days(mart), "aqi_category", "days", "share"
    ) == [
        ("Good", 2, 0.25),
        ("Hazardous", 1, 0.125),
        ("Moderate", 2, 0.25),
        ("Unhealthy for Sensitive Groups", 1, 0.125),
        ("Unknown", 1, 0.125),
        ("Very Unhealthy", 1, 0.125),
    ]


def test_year_over_year_leaves_leap_day_unmatched_and_requires_strict_improvement(
    spark,
):
    aqi_by_day = {
        "2023-02-28": 40,
        "2023-03-01": 60,
        "2024-02-28": 30,
        "2024-02-29": 200,
    }
    aqi_by_day |= {"2024-03-01": 70, "2025-02-28": None, "2025-03-01": 69}
    assert collect_sorted_rows(
        aqi_history.year_over_year(make_aqi_mart(spark, aqi_by_day))
    ) == [
        (1, 2023, 2, 50, 0, None, None, None),
        (1, 2024, 3, 100, 2, 50, 50, False),
        (1, 2025, 1, 69, 1, 69, 70, True),
    ]


def test_worst_months_aggregates_across_years_and_ranks_ties_equally(spark):
    aqi_by_day = {
        "2023-02-28": 99,
        "2024-02-29": 101,
        "2024-03-01": 100,
        "2024-04-01": 5,
    }
    assert collect_sorted_rows(
        aqi_history.worst_months(
            make_aqi_mart(spark, aqi_by_day | {"2024-05-01": None})
        )
    ) == [
        (1, 2, 2, 100, 1, 1),
        (1, 3, 1, 100, 0, 1),
        (1, 4, 1, 5, 0, 3),
    ]


def test_pollutant_ranking_ties_at_six_decimals_and_includes_negative_values(spark):
    daily_rows = [
        archive_day("2024-02-29", pm10=30, pm2_5=10.0000004, ozone=9.999999),
        archive_day("2024-02-29", pm10=-10),
    ]
    assert collect_sorted_rows(
        daily_pollutants.rank_pollutants(make_staged_days(spark, daily_rows))
    ) == [
        (1, "ozone", 1, 9.999999, 9.999999, 3),
        (1, "pm10", 2, 10, 30, 1),
        (1, "pm2_5", 1, 10.0000004, 10.0000004, 1),
    ]


def test_exceedances_count_distinct_days_strictly_above_limit(spark):
    daily_rows = [
        archive_day("2024-02-29", pm2_5=40, pm10=45.0000004),
        archive_day("2024-02-29", pm2_5=-10),
        archive_day("2024-12-31", pm2_5=16),
        archive_day("2025-01-01", pm10=45.000001),
    ]
    assert collect_sorted_rows(
        daily_pollutants.exceedances(make_staged_days(spark, daily_rows))
    ) == [
        (1, 2024, "pm10", 45, 1, 0, 0, 45.0000004),
        (1, 2024, "pm2_5", 15, 2, 1, 0.5, 15.5),
        (1, 2025, "pm10", 45, 1, 1, 1, 45.000001),
    ]


def test_episode_ends_on_missing_leap_day_null_or_aqi_of_100(spark):
    aqi_by_day = {
        "2023-02-28": 120,
        "2023-03-01": 120,
        "2023-03-02": 100,
        "2023-03-03": 300,
    }
    aqi_by_day |= {"2024-02-28": 150, "2024-03-01": 150, "2024-03-02": None}
    aqi_by_day |= {"2024-03-03": 100.5, "2024-03-04": 109.5}
    assert collect_sorted_rows(
        aqi_history.episodes(make_aqi_mart(spark, aqi_by_day))
    ) == [
        (1, date(2023, 2, 28), date(2023, 3, 1), 2, 120, 120, date(2023, 2, 28)),
        (1, date(2024, 3, 3), date(2024, 3, 4), 2, 105, 109.5, date(2024, 3, 4)),
    ]


def test_tied_cities_share_rank_and_previous_rank_is_null_after_missing_month(spark):
    first_city = {"2024-01-31": 10, "2024-02-29": 80, "2024-04-01": 5}
    mart = make_aqi_mart(
        spark, first_city, {"2024-01-01": 20, "2024-02-01": 80}, {"2024-02-02": 79}
    )
    cities = make_df(spark, "cities", [{"city_id": 1, "country": "A"}, {"city_id": 2}])
    assert collect_sorted_rows(dashboard.rank_cities_by_month(mart, cities)) == [
        (1, date(2024, 1, 1), "A", 1, 10, 2, 1, None),
        (1, date(2024, 2, 1), "A", 1, 80, 1, 1, 2),
        (1, date(2024, 4, 1), "A", 1, 5, 1, 1, None),
        (2, date(2024, 1, 1), "unknown", 1, 20, 1, 1, None),
        (2, date(2024, 2, 1), "unknown", 1, 80, 1, 1, 1),
        (3, date(2024, 2, 1), "unknown", 1, 79, 3, 2, None),
    ]


def test_resampling_interpolates_gaps_of_at_most_six_hours(spark):
    values = {
        "28T20:00": 0,
        "28T20:30": 20,
        "28T22:00": -1,
        "29T03:45": 80,
        "29T11:00": 5,
    }
    readings = [
        reading(f"2024-02-{time}", pm2_5=value) for time, value in values.items()
    ]
    resampled = collect_sorted_rows(
        coverage.resample_hourly_pm2_5(make_staged_readings(spark, readings))
    )
    assert (resampled[0][1], resampled[-1][1]) == (
        datetime(2024, 2, 28, 20),
        datetime(2024, 2, 29, 11),
    )
    assert [row[2:] for row in resampled] == [
        (10, "observed"),
        *((pytest.approx(value), "interpolated") for value in range(20, 80, 10)),
        (80, "observed"),
        *[(None, "missing")] * 7,
        (5, "observed"),
    ]


def test_rolling_window_excludes_readings_exactly_24_hours_old(spark):
    readings = [
        reading("2024-02-28T10:00", pm2_5=100),
        reading("2024-02-28T10:30", pm2_5=60, station_id=2),
        *(reading("2024-02-29T10:00", pm2_5=value) for value in (0, 30, -999)),
        reading("2024-03-01T09:45", pm2_5=6),
    ]
    assert collect_sorted_rows(
        hourly_patterns.compute_rolling_pm2_5(make_staged_readings(spark, readings))
    ) == [
        (1, 1, datetime(2024, 2, 28, 10), 1, 100, 1, 100),
        (1, 1, datetime(2024, 2, 29, 10), 2, 15, 3, 30),
        (1, 1, datetime(2024, 3, 1, 9, 45), 3, 12, 3, 12),
        (1, 2, datetime(2024, 2, 28, 10, 30), 1, 60, 2, 80),
    ]


def test_grid_wraps_around_antimeridian_and_pole(spark):
    locations = [(1, 0.05, 179.95), (2, 0.05, -179.95), (3, 90, 0), (4, 91, 0)]
    stations = make_df(
        spark, "station_id bigint, latitude double, longitude double", locations
    )
    values = {"pm2_5": col("station_id") * 10.0, "date": lit(date(2024, 2, 29))}
    grid = maps.interpolate_daily_grid(
        stations.withColumns(values), stations, reach_km=11.2
    )
    cells = {row[1:3]: row[3:] for row in collect_sorted_rows(grid)}

    # Adjacent cell centres on the equator are 11.1195 km apart.
    assert cells[900, 3599] == (
        2,
        pytest.approx((10 + 20 / 11.1195**2) / (1 + 1 / 11.1195**2)),
    )
    assert cells[900, 1] == cells[899, 0] == (1, pytest.approx(20))
    assert sorted(column for row, column in cells if row == 1799) == list(range(3600))
    assert len(cells) == 3600 + 8
