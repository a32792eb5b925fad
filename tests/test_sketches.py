"""Test the approximate queries against exact counts and ranks."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from hazeline.plans.insights import sketches
from hazeline.plans.warehouse.staging import read_readings
from hazeline.schemas import MEASURES, POLLUTANTS
from hazeline.sources.dataset import read_table


@pytest.fixture(params=["sample_dir", "awkward_dir", "one hot city"])
def inputs(request, spark, awkward_dir):
    """Return (readings, cities). The hot-key case has enough rows to make every sketch compact."""
    if request.param != "one hot city":
        data_dir = request.getfixturevalue(request.param)
        return read_readings(spark, data_dir), read_table(spark, data_dir, "cities")
    readings = spark.range(0, 200_000, 1, 4).selectExpr(
        "1L AS city_id",
        "id % 20011 AS station_id",
        "TIMESTAMP_NTZ '2025-03-08' + make_dt_interval(0, int(id % 72)) AS observed_at",
        *(f"exp(3 + randn({seed})) AS {name}" for seed, name in enumerate(MEASURES)),
    )
    return readings, read_table(spark, awkward_dir, "cities")


def assert_quantile(
    values: pd.Series, estimate: float, quantile: float, tolerance: float
) -> None:
    assert values.min() <= estimate <= values.max()
    assert np.sum(values < estimate) <= (quantile + tolerance) * len(values) + 1
    assert np.sum(values <= estimate) >= (quantile - tolerance) * len(values) - 1


def get_week_start(timestamps: pd.Series) -> pd.Series:
    return timestamps.dt.to_period("W").dt.start_time.dt.date


def test_country_quantile_rank_error_is_within_half_a_percent(inputs):
    readings, cities = (df.toPandas() for df in inputs)
    joined = readings.merge(cities, how="left", on="city_id").fillna(
        {"country": "unknown"}
    )
    values = joined.melt("country", list(POLLUTANTS), "pollutant").query("value >= 0")
    groups = values.groupby(["country", "pollutant"])["value"]

    estimates = sketches.estimate_country_quantiles(*inputs).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        group = groups.get_group((row.country, row.pollutant))
        assert row.value_count == len(group)
        assert row.p50 <= row.p90 <= row.p99
        for percent in (50, 90, 99):
            assert_quantile(group, row[f"p{percent}"], percent / 100, 0.005)


def test_weekly_quantiles_from_compact_daily_sketches_are_within_tolerance(inputs):
    readings = inputs[0].toPandas().query("0 <= us_aqi <= 500")
    groups = readings.groupby(["city_id", get_week_start(readings.observed_at)])[
        "us_aqi"
    ]

    daily_sketches = sketches.build_daily_aqi_sketches(inputs[0])
    assert daily_sketches.agg(F.max(length("sketch"))).first()[0] < 26_000
    estimates = sketches.estimate_weekly_quantiles(daily_sketches).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        group = groups.get_group((row.city_id, row.week_start))
        assert (row.value_count, row.max_us_aqi) == (len(group), group.max())
        assert_quantile(group, row.p50, 0.5, 0.02)
        assert_quantile(group, row.p95, 0.95, 0.02)


def test_distinct_counts_are_within_five_percent(inputs):
    readings = inputs[0].toPandas()
    periods = {
        **{
            ("day", start): rows
            for start, rows in readings.groupby(readings.observed_at.dt.date)
        },
        **{
            ("week", start): rows
            for start, rows in readings.groupby(get_week_start(readings.observed_at))
        },
        ("all", None): readings,
    }
    estimates = sketches.estimate_distinct_counts(inputs[0]).collect()
    assert len(estimates) == len(periods)
    for row in estimates:
        group = periods[row.grain, row.period_start]
        distinct_count = len(group.drop_duplicates(["station_id", "observed_at"]))
        assert row.row_count == len(group)
        assert row.station_count == pytest.approx(
            group.station_id.nunique(), rel=0.05, abs=2
        )
        assert row.distinct_readings == pytest.approx(distinct_count, rel=0.05, abs=2)
