"""PM2.5 sensor fault detection: stuck values, outliers within a city and level shifts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    log,
    median,
    row_number,
    stddev_pop,
    try_divide,
)

from hazeline.functions.numbers import settled
from hazeline.functions.times import hour_number, from_epoch_hour
from hazeline.operators.keyed import null_safe_join
from hazeline.operators.order_statistics import median_per_key
from hazeline.operators.series import with_run_id
from hazeline.operators.skew import (
    ROWS_PER_TASK,
    GroupPartitioning,
    transform_by_group_size,
)
from hazeline.plans.warehouse.staging import read_readings

_CITY_HOUR_KEY = ("city_id", "hour")
_STATION_KEY = ("city_id", "station_id")


def detect_stuck_runs(readings: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of at least `min_hours` consecutive clock hours with a constant station value."""
    hour = col("hour")
    hourly_max = _compute_hourly_max(readings, "station_id")
    hourly_with_run_id = with_run_id(
        hourly_max, ["station_id"], hour, "run", alike=["pm2_5"]
    )
    runs = hourly_with_run_id.groupBy("station_id", "pm2_5", "run").agg(
        from_epoch_hour(F.min(hour)).alias("first_hour"),
        from_epoch_hour(F.max(hour)).alias("last_hour"),
        count("*").cast("int").alias("hours"),
    )
    long_runs = runs.filter(col("hours") >= min_hours)
    return long_runs.select("station_id", "first_hour", "last_hour", "hours", "pm2_5")


def detect_peer_outliers(
    readings: DataFrame,
    factor: float = 2.0,
    min_stations: int = 3,
    stations_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Find station-hours whose ratio to the city median is outside [1 / `factor`, `factor`].

    Each city-hour group has one value per station, so the city's station count bounds its size.
    """
    hourly_with_median = transform_by_group_size(
        _compute_hourly_max(readings, "city_id", "station_id"),
        "city_id",
        within_task=_with_median_by_window,
        across_tasks=lambda skewed_df: null_safe_join(
            skewed_df,
            median_per_key(skewed_df, _CITY_HOUR_KEY, "pm2_5"),
            _CITY_HOUR_KEY,
        ),
        limit=stations_per_task,
        members=readings.select("city_id", "station_id").distinct(),
    )
    eligible_df = hourly_with_median.filter(
        (col("value_count") >= min_stations) & (col("median") > 0)
    )
    ratio = settled(try_divide("pm2_5", "median"))
    outliers = eligible_df.filter(~ratio.between(1 / factor, factor))
    return outliers.select(
        "city_id",
        "station_id",
        from_epoch_hour(col("hour")).alias("hour_start"),
        "pm2_5",
        col("median").alias("city_median"),
        col("value_count").alias("station_count"),
    )


def detect_level_shifts(
    readings: DataFrame, min_days: int = 5, min_peers: int = 2
) -> DataFrame:
    """Find the most likely change point in each station's daily level relative to its city.

    Evaluates every split with at least `min_days` on each side. ``shift_factor`` is the ratio of
    the level after the split to the level before it, and ``explained`` is the fraction of the
    station's variance explained by the shift. A fraction near one suggests a moved, replaced or
    recalibrated sensor.
    """
    station_window = Window.partitionBy(*_STATION_KEY).orderBy("day")
    preceding_window = station_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = station_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    splits = _compute_daily_peer_deviations(readings, min_peers).withColumns(
        {
            "days_before": count("*").over(preceding_window),
            "mean_before": avg("departure").over(preceding_window),
            "days": count("*").over(full_window),
            "mean": avg("departure").over(full_window),
            "spread": stddev_pop("departure").over(full_window),
        }
    )
    total_days = col("days")
    days_before = col("days_before")
    log_shift = (
        (col("mean") - col("mean_before")) * total_days / (total_days - days_before)
    )
    r_squared = (
        F.pow(try_divide(log_shift, "spread") / total_days, 2)
        * days_before
        * (total_days - days_before)
    )
    is_eligible = days_before.between(min_days, total_days - min_days) & (
        settled(col("spread")) > 0
    )
    candidates = splits.filter(is_eligible).select(
        *_STATION_KEY,
        col("day").alias("shifted_on"),
        "days_before",
        (total_days - days_before).alias("days_after"),
        exp(log_shift).alias("shift_factor"),
        r_squared.alias("explained"),
    )
    ranking_window = station_window.orderBy(
        settled(col("explained")).desc(), "shifted_on"
    )
    ranked_df = candidates.withColumn("place", row_number().over(ranking_window))
    return ranked_df.filter(col("place") == 1).drop("place")


def _compute_daily_peer_deviations(readings: DataFrame, min_peers: int) -> DataFrame:
    """Compute each station's daily mean log PM2.5 minus the mean of its city's other stations."""
    station_days = (
        readings.filter(col("pm2_5") > 0)
        .groupBy(*_STATION_KEY, col("observed_at").cast("date").alias("day"))
        .agg(avg(log("pm2_5")).alias("level"))
    )
    city_days = station_days.groupBy("city_id", "day").agg(
        F.sum("level").alias("total"), (count("*") - 1).alias("peers")
    )
    joined_df = null_safe_join(
        station_days, city_days.filter(col("peers") >= min_peers), ["city_id", "day"]
    )
    peer_mean = (col("total") - col("level")) / col("peers")
    return joined_df.select(
        *_STATION_KEY, "day", (col("level") - peer_mean).alias("departure")
    )


def _with_median_by_window(hourly_max: DataFrame) -> DataFrame:
    peer_window = Window.partitionBy(*_CITY_HOUR_KEY)
    return hourly_max.withColumns(
        {
            "value_count": count("*").over(peer_window),
            "median": median("pm2_5").over(peer_window),
        }
    )


def _compute_hourly_max(readings: DataFrame, *key_cols: str) -> DataFrame:
    """Compute the maximum PM2.5 per key and epoch hour. Duplicates do not affect the result."""
    hour = hour_number(col("observed_at")).alias("hour")
    non_null_df = readings.filter(col("pm2_5").isNotNull()).select(
        *key_cols, hour, "pm2_5"
    )
    return GroupPartitioning(non_null_df, "station_id").reduced(
        lambda df: df.groupBy(*key_cols, "hour").agg(F.max("pm2_5").alias("pm2_5"))
    )


def stuck_station_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs of six or more consecutive hours in which a station's PM2.5 did not change."""
    return detect_stuck_runs(read_readings(spark, data_dir))


def station_peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report station-hours whose PM2.5 is far from the median for the same city and hour."""
    return detect_peer_outliers(read_readings(spark, data_dir))


def station_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date and size of each station's most likely PM2.5 shift relative to its city."""
    return detect_level_shifts(read_readings(spark, data_dir))
