"""Freshness checks and ingestion lag metrics for the hourly silver table."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    explode,
    floor,
    lit,
    unix_seconds,
    when,
)

from hazeline.functions.times import SECONDS_PER_HOUR, to_epoch_minute, seconds_between
from hazeline.operators.order_statistics import nearest_rank, values_at_ranks
from hazeline.plans.warehouse.staging import read_readings
from hazeline.sources.dataset import read_table

WARN_AFTER_HOURS = 2
ERROR_AFTER_HOURS = 6
CHECK_TIMES = (
    datetime.fromisoformat("2025-03-17T00:00+00:00"),
    datetime.fromisoformat("2025-03-17T02:00+00:00"),
    datetime.fromisoformat("2025-03-17T06:00+00:00"),
)


@dataclass(frozen=True)
class FreshnessLimits:
    """Warning and error thresholds, in hours since a source's latest load."""

    warn_after: float = WARN_AFTER_HOURS
    error_after: float = ERROR_AFTER_HOURS


DEFAULT_LIMITS = FreshnessLimits()


def freshness_status(
    age_seconds: Column, limits: FreshnessLimits = DEFAULT_LIMITS
) -> Column:
    """Classify an age as ``pass``, ``warn`` or ``error``. A null age (never loaded) is an error."""
    return (
        when(age_seconds.isNull(), "error")
        .when(age_seconds > limits.error_after * SECONDS_PER_HOUR, "error")
        .when(age_seconds > limits.warn_after * SECONDS_PER_HOUR, "warn")
        .otherwise("pass")
    )


def check_source_freshness(
    silver_df: DataFrame,
    check_times: Sequence[datetime] = (),
    limits: FreshnessLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the age and status of the table's latest load at each check time (default: now)."""
    check_time_cols = [lit(ts) for ts in check_times] or [current_timestamp()]
    latest_load = silver_df.agg(F.max("ingested_at").alias("max_loaded_at"))
    checks = latest_load.select(
        explode(array(*check_time_cols)).alias("checked_at"), "max_loaded_at"
    )
    return _with_status(checks, col("checked_at"), limits)


def check_station_freshness(
    stations: DataFrame,
    silver_df: DataFrame,
    checked_at: datetime | None = None,
    limits: FreshnessLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the age and status of each registered station's latest load, by default as of now."""
    latest_loads = silver_df.groupBy("station_id").agg(
        F.max("ingested_at").alias("max_loaded_at")
    )
    checks = stations.select("station_id", "city_id").join(
        latest_loads, "station_id", "left"
    )
    check_time_col = current_timestamp() if checked_at is None else lit(checked_at)
    return _with_status(checks, check_time_col, limits)


def compute_ingest_lags(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute ingestion lag statistics, in whole minutes, for each city with a known UTC offset.

    Readings are pre-aggregated by the difference between ingestion time and local observation
    time, so the offset is joined to a few rows per city rather than to every reading.
    """
    load_minute = floor(unix_seconds("ingested_at") / 60)
    raw_lag = (load_minute - to_epoch_minute(col("observed_at"))).alias("difference")
    raw_lag_counts = readings.groupBy("city_id", raw_lag).agg(
        count("*").alias("copies")
    )
    offsets = cities.select("city_id", "utc_offset_minutes").dropna()
    lag = col("lag")
    lags = raw_lag_counts.join(offsets, "city_id").select(
        "city_id",
        (col("difference") + col("utc_offset_minutes")).alias("lag"),
        "copies",
    )
    late_counts = lags.groupBy("city_id").agg(
        F.sum(when(lag > WARN_AFTER_HOURS * 60, col("copies")).otherwise(0)).alias(
            "over_2h"
        ),
        F.sum(when(lag > ERROR_AFTER_HOURS * 60, col("copies")).otherwise(0)).alias(
            "over_6h"
        ),
    )
    ranks = {
        "p50_minutes": nearest_rank(50),
        "p99_minutes": nearest_rank(99),
        "max_minutes": nearest_rank(100),
    }
    report = late_counts.join(
        values_at_ranks(lags, ["city_id"], "lag", ranks), "city_id"
    )
    readings_count = col("value_count").alias("readings")
    return report.select("city_id", readings_count, "over_2h", "over_6h", *ranks)


def _with_status(
    checks: DataFrame, checked_at: Column, limits: FreshnessLimits
) -> DataFrame:
    checks_with_age = checks.withColumn(
        "age_seconds", seconds_between(col("max_loaded_at"), checked_at)
    )
    return checks_with_age.withColumn(
        "status", freshness_status(col("age_seconds"), limits)
    )


def source_freshness(
    spark: SparkSession, data_dir: str, check_times: Sequence[datetime] = CHECK_TIMES
) -> DataFrame:
    """Report the freshness of the hourly silver table at each check time."""
    return check_source_freshness(
        read_table(spark, data_dir, "raw_hourly"), check_times
    )


def station_freshness(
    spark: SparkSession, data_dir: str, checked_at: datetime = CHECK_TIMES[0]
) -> DataFrame:
    """Report freshness per station to catch stale stations that a table-level check misses."""
    stations = read_table(spark, data_dir, "stations")
    return check_station_freshness(
        stations, read_table(spark, data_dir, "raw_hourly"), checked_at
    )


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's lag between observation and ingestion into silver."""
    return compute_ingest_lags(
        read_readings(spark, data_dir), read_table(spark, data_dir, "cities")
    )
