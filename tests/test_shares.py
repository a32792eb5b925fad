"""Test that per-reading operations scale by adding partitions rather than enlarging them."""

import re

import pytest
from pyspark.sql import DataFrame

from hazeline import queries
from hazeline.operators import skew
from hazeline.plans.ingest.hourly_upkeep import get_latest_readings
from hazeline.sources.dataset import read_table
from tests.builders import reading, collect_sorted_rows, write_dataset
from tests.comparison import assert_same_rows, run_reference_sql


@pytest.fixture(autouse=True)
def small_shares(monkeypatch) -> None:
    monkeypatch.setattr(skew, "ROWS_PER_SHARE", 50, raising=False)


def make_uniform_readings() -> list[dict]:
    """Return 10 hourly readings for each of 60 stations, enough for 12 partitions of 50 rows."""
    return [
        reading(
            f"2025-03-01T0{hour}:00",
            city_id=station % 3,
            station_id=station,
            pm2_5=station,
        )
        for station in range(60)
        for hour in range(10)
    ]


@pytest.fixture(scope="module")
def even_dir(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("even"), raw_hourly=make_uniform_readings()
    )


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory) -> str:
    duplicates = [reading("2025-03-01T08:00", pm2_5=i % 7) for i in range(300)]
    return write_dataset(
        tmp_path_factory.mktemp("hot"), raw_hourly=make_uniform_readings() + duplicates
    )


def get_shuffle_partition_counts(df: DataFrame) -> set[int]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return set(map(int, re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)))


def test_stuck_runs_scale_partitions_with_row_count(spark, even_dir):
    runs = queries.stuck_station_runs(spark, even_dir)
    assert get_shuffle_partition_counts(runs) == {12}
    assert collect_sorted_rows(runs, "station_id", "hours") == [
        (station, 10) for station in range(60)
    ]


@pytest.mark.parametrize("name", ["stuck_station_runs", "station_peer_outliers"])
def test_hourly_peak_queries_match_reference_with_skewed_station(spark, hot_dir, name):
    assert_same_rows(
        getattr(queries, name)(spark, hot_dir), run_reference_sql(name, hot_dir)
    )


def test_rolling_means_scale_partitions_with_row_count_in_every_shuffle(
    spark, even_dir
):
    means = queries.particulate_rolling_24h(spark, even_dir)
    assert get_shuffle_partition_counts(means) == {12}
    assert_same_rows(means, run_reference_sql("particulate_rolling_24h", even_dir))


def test_rolling_means_match_reference_with_skewed_station(spark, hot_dir):
    means = queries.particulate_rolling_24h(spark, hot_dir)
    assert_same_rows(means, run_reference_sql("particulate_rolling_24h", hot_dir))


def test_deduplication_scales_partitions_with_row_count(spark, even_dir):
    latest = get_latest_readings(read_table(spark, even_dir, "raw_hourly"))
    assert get_shuffle_partition_counts(latest) == {12}
    assert collect_sorted_rows(latest, "copies") == [(1,)] * 600


@pytest.mark.parametrize("name", ["hourly_silver_dedup", "screened_daily_means"])
def test_deduplication_matches_reference_with_skewed_station(spark, hot_dir, name):
    assert_same_rows(
        getattr(queries, name)(spark, hot_dir), run_reference_sql(name, hot_dir)
    )
