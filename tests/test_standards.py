"""Test index scales and regulatory air quality metrics against hand-computed results."""

from datetime import date, datetime

from hazeline.operators.index_scale import with_sub_index
from hazeline.plans.insights import local_sources, standards
from tests.builders import make_df, reading, collect_sorted_rows, make_staged_readings

BANDS = [(1, "pm2_5", 0, 10, 0, 50), (2, "pm2_5", 10, 50, 60, 140)]


def at(hour: int, ingested_at: str = "2025-03-02", **values) -> dict:
    return reading(
        f"2025-03-{1 + hour // 24:02}T{hour % 24:02}:30", ingested_at, **values
    )


def test_sub_index_is_interpolated_within_band_and_clamped_above_last_band(spark):
    expected = [
        (None, None),
        (-1, None),
        (0, 0),
        (4, 20),
        (10, 60),
        (30, 100),
        (1e9, 140),
    ]
    df = make_df(spark, "pm2_5 double", [(value,) for value, _ in expected])
    bands = make_df(spark, "index_bands", BANDS)
    assert collect_sorted_rows(with_sub_index(df, bands, "pm2_5", "index")) == expected
    assert (
        with_sub_index(df, bands, "ozone", "index", column="pm2_5").dropna().isEmpty()
    )


def test_index_scale_supports_thousands_of_bands(spark):
    bands = [(n, "pm10", n, n + 1, 3 * n, 3 * n + 2) for n in range(5000)]
    expected = [(0, 0), (600.5, 1801), (4999, 14997), (float("inf"), 14999)]
    df = make_df(spark, "pm10 double", [(value,) for value, _ in expected])
    indexed = with_sub_index(df, make_df(spark, "index_bands", bands), "pm10", "index")
    assert collect_sorted_rows(indexed) == expected


def test_screening_excludes_duplicates_invalid_values_and_incomplete_days(spark):
    rows = [
        *(at(hour, station_id=1, pm10=10) for hour in range(18) for _ in range(5)),
        *(at(hour, station_id=2, pm10=30) for hour in range(24)),
        at(3, "2025-03-01", station_id=2, pm10=900),
        *(
            at(hour, station_id=3, pm10=500 if hour < 17 else -999)
            for hour in range(24)
        ),
    ]
    means = standards.compute_screened_means(make_staged_readings(spark, rows)).filter(
        "pollutant = 'pm10'"
    )
    assert collect_sorted_rows(means) == [(1, date(2025, 3, 1), "pm10", 2, 1, 20, 30)]


def test_ozone_window_requires_six_hours_and_is_assigned_to_its_end_date(spark):
    rows = [
        *(at(hour, station_id=1, ozone=101) for hour in range(18, 24)),
        *(at(hour, station_id=2, ozone=100) for hour in range(24)),
        *(at(hour, station_id=3, ozone=400) for hour in range(5)),
    ]
    assert collect_sorted_rows(
        standards.compute_ozone_peaks(make_staged_readings(spark, rows))
    ) == [
        (1, date(2025, 3, 1), 1, 101, True),
        (1, date(2025, 3, 2), 2, 101, True),
        (2, date(2025, 3, 1), 19, 100, False),
        (2, date(2025, 3, 2), 2, 100, None),
    ]


def test_nowcast_weights_hours_by_age_and_requires_recent_reading(spark):
    rows = [
        at(hour, pm2_5=value) for hour, value in {0: 999, 10: 5, 12: 40, 15: 7}.items()
    ]
    nowcast = (40 + 5 * 0.5**2) / (1 + 0.5**2)
    bands = make_df(spark, "index_bands", BANDS)
    assert collect_sorted_rows(
        standards.compute_nowcasts(make_staged_readings(spark, rows), bands)
    ) == [
        (
            1,
            datetime(2025, 3, 1, 12),
            40,
            nowcast,
            106,
            "Unhealthy for Sensitive Groups",
        )
    ]


def test_excess_over_background_uses_only_overlapping_hours(spark):
    stations = [(1, 1, 0, 0, "Background", None), (2, 1, 0, 0, " ROADSIDE", None)]
    rows = [
        at(0, pm2_5=10),
        at(0, station_id=2, pm2_5=14),
        at(1, station_id=2, pm2_5=90),
    ]
    actual = local_sources.compute_excess_over_background(
        make_staged_readings(spark, rows), make_df(spark, "stations", stations)
    )
    assert collect_sorted_rows(actual) == [(1, "roadside", "pm2_5", 1, 10, 4)]
