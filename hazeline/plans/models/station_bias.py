"""Estimate each station's PM2.5 bias relative to its city.

The log of a station's hourly mean is decomposed into a city-hour level and a station bias: a
two-way fixed effects model, fitted by alternating least squares. Unlike plain station means, this
controls for stations that happened to report during cleaner or more polluted hours.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, exp, lit, log

from hazeline.functions.times import hour_number
from hazeline.operators.skew import transform_by_group_size
from hazeline.plans.warehouse.staging import read_readings
from hazeline.storage import checkpoint_rows

NUM_ITERATIONS = 10
# A task holds at most 28 bytes per reading, so this is about the size of one input split.
READINGS_PER_TASK = 4_000_000

_STATION_KEY = ["city_id", "station_id"]
_CITY_HOUR_KEY = ["city_id", "hour"]
_ITERATIONS_PER_PLAN = 5


def fit_station_bias(
    readings: DataFrame,
    iterations: int = NUM_ITERATIONS,
    readings_per_task: int = READINGS_PER_TASK,
) -> DataFrame:
    """Fit each station's ``bias_factor`` on the ``hours`` it shares with another station in its city.

    Cities are fitted independently. A city with at most `readings_per_task` readings is fitted in
    a single task; larger cities use distributed joins and aggregations.
    """
    return transform_by_group_size(
        readings.filter(col("pm2_5") > 0),
        "city_id",
        within_task=lambda small_groups: _fit_with_arrow(
            _aggregate_station_hours(small_groups), iterations
        ),
        across_tasks=lambda large_groups: _fit_with_joins(
            _aggregate_station_hours(large_groups), iterations
        ),
        limit=readings_per_task,
    )


def _aggregate_station_hours(readings: DataFrame) -> DataFrame:
    """Compute the log of mean PM2.5 (``y``) per station and epoch hour."""
    hour = hour_number(col("observed_at")).alias("hour")
    return readings.groupBy(*_STATION_KEY, hour).agg(log(avg("pm2_5")).alias("y"))


def _fit_with_arrow(station_hours: DataFrame, iterations: int) -> DataFrame:
    # A nested function is pickled by value, so executors do not need this package installed.
    def fit_city(key: tuple, city_table: pa.Table) -> pa.Table:
        _, hour_idx, station_counts = np.unique(
            city_table["hour"], return_inverse=True, return_counts=True
        )
        is_shared_hour = station_counts[hour_idx] >= 2
        hour_idx = hour_idx[is_shared_hour]
        y = city_table["y"].to_numpy()[is_shared_hour]
        station_ids = city_table["station_id"].to_numpy()[is_shared_hour]
        stations, station_idx, hour_counts = np.unique(
            station_ids, return_inverse=True, return_counts=True
        )
        bias = np.zeros(len(stations))
        for _ in range(iterations):
            level = (
                np.bincount(hour_idx, y - bias[station_idx], len(station_counts))
                / station_counts
            )
            bias = np.bincount(station_idx, y - level[hour_idx]) / hour_counts
        columns = [
            pa.repeat(key[0], len(stations)),
            stations,
            hour_counts,
            np.exp(bias),
        ]
        return pa.table(
            columns, names=["city_id", "station_id", "hours", "bias_factor"]
        )

    schema = "city_id bigint, station_id bigint, hours bigint, bias_factor double"
    return station_hours.groupBy("city_id").applyInArrow(fit_city, schema)


def _fit_with_joins(station_hours: DataFrame, iterations: int) -> DataFrame:
    """Fit station biases with distributed joins and aggregations.

    Several iterations share one query plan, in which the input is shuffled once per key and reused.
    """
    shared_hours = (
        station_hours.groupBy(*_CITY_HOUR_KEY).count().filter(col("count") >= 2)
    )
    station_hours = checkpoint_rows(
        station_hours.join(shared_hours, _CITY_HOUR_KEY, "left_semi")
    )
    y = col("y")
    hours_with_bias = station_hours.withColumn("bias", lit(0.0))
    for iteration in range(1, iterations + 1):
        levels = hours_with_bias.groupBy(*_CITY_HOUR_KEY).agg(
            avg(y - col("bias")).alias("level")
        )
        biases = (
            station_hours.join(levels, _CITY_HOUR_KEY)
            .groupBy(*_STATION_KEY)
            .agg(count("*").alias("hours"), avg(y - col("level")).alias("bias"))
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            biases = checkpoint_rows(biases)
        hours_with_bias = station_hours.join(biases, _STATION_KEY)
    return biases.select(*_STATION_KEY, "hours", exp("bias").alias("bias_factor"))


def station_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's multiplicative PM2.5 bias relative to its city."""
    return fit_station_bias(read_readings(spark, data_dir))
