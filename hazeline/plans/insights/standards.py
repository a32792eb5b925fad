"""Metrics computed as defined by air quality standards.

The marts average all available readings. Metrics used for compliance checks or public reporting
must instead use a fixed averaging period and meet a data completeness threshold.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from hazeline.functions.aqi import OZONE_8H_LIMIT, aqi_category
from hazeline.functions.numbers import non_negative, round_half_up, settled
from hazeline.functions.times import count_distinct_hours, from_epoch_hour
from hazeline.operators.index_scale import with_sub_index
from hazeline.operators.keyed import pick_per_key
from hazeline.operators.skew import GroupPartitioning
from hazeline.plans.quality.coverage import aggregate_station_hours
from hazeline.plans.warehouse.staging import read_readings
from hazeline.schemas import POLLUTANTS
from hazeline.sources.dataset import read_table

# A mean is valid if at least 75% of its hours have data.
MIN_HOURS_PER_DAY = 18
OZONE_WINDOW_HOURS, HOURS_FOR_A_WINDOW = 8, 6

# The published constants of the US NowCast for particulate matter.
NOWCAST_HOURS = 12
NOWCAST_MIN_WEIGHT = 0.5
NOWCAST_RECENT_HOURS = 3
NOWCAST_DECIMALS = 1


def compute_screened_means(
    readings: DataFrame, min_hours: int = MIN_HOURS_PER_DAY
) -> DataFrame:
    """Compute the mean per city, day and pollutant over stations with at least `min_hours` of data.

    Readings are deduplicated to the latest ingested version, negative values are ignored, and
    stations are weighted equally. ``short_stations`` counts the stations below `min_hours`.
    """
    key_columns = ("city_id", "station_id", "observed_at")
    order_columns = ("ingested_at", *POLLUTANTS)
    day = col("observed_at").cast("date").alias("observed_on")
    station_days = (
        GroupPartitioning(readings.select(*key_columns, *order_columns), "station_id")
        .reduced(lambda df: pick_per_key(df, key_columns, order_columns))
        .groupBy("city_id", "station_id", day)
        .agg(array(*map(_station_day_stats, POLLUTANTS)).alias("pollutants"))
        .select("city_id", "observed_on", inline("pollutants"))
    )
    valid_mean = when(col("hours") >= min_hours, col("mean"))
    return station_days.groupBy("city_id", "observed_on", "pollutant").agg(
        count(valid_mean).alias("stations"),
        count_if(valid_mean.isNull()).alias("short_stations"),
        avg(valid_mean).alias("mean_value"),
        F.max(valid_mean).alias("worst_station_value"),
    )


def compute_ozone_peaks(
    readings: DataFrame, limit: float = OZONE_8H_LIMIT
) -> DataFrame:
    """Compute each station's daily maximum eight-hour mean ozone over windows ending that day.

    ``over_limit`` is true if any valid window exceeds the limit. Otherwise it is false, or null
    if the day has too few valid windows to establish compliance.
    """
    hour, ozone = col("hour"), col("ozone")
    station_window = Window.partitionBy("station_id").orderBy("hour")
    # A window may also end on a missing hour, provided it can still meet the minimum hour count.
    last_end = least(
        hour + (OZONE_WINDOW_HOURS - HOURS_FOR_A_WINDOW),
        lead(hour).over(station_window) - 1,
    )
    window_ends = (
        aggregate_station_hours(readings, "ozone")
        .withColumn("last_end", last_end)
        .withColumn("end", explode(sequence(hour, "last_end")))
        .withColumn("ozone", when(col("end") == hour, ozone))
        .select("station_id", col("end").alias("hour"), "ozone")
    )
    rolling_window = station_window.rangeBetween(1 - OZONE_WINDOW_HOURS, 0)
    rolling_means = window_ends.withColumns(
        {
            "hours": count(ozone).over(rolling_window),
            "mean": avg(ozone).over(rolling_window),
        }
    )
    daily_peaks = (
        rolling_means.filter(col("hours") >= HOURS_FOR_A_WINDOW)
        .groupBy("station_id", from_epoch_hour(hour).cast("date").alias("observed_on"))
        .agg(
            count("*").cast("int").alias("windows"), F.max("mean").alias("max_8h_mean")
        )
    )
    exceeds_limit = settled(col("max_8h_mean")) > limit
    is_conclusive = exceeds_limit | (col("windows") >= MIN_HOURS_PER_DAY)
    return daily_peaks.withColumn("over_limit", when(is_conclusive, exceeds_limit))


def compute_nowcasts(readings: DataFrame, bands: DataFrame) -> DataFrame:
    """Compute the PM2.5 NowCast, with its sub-index and category, per station and hour.

    The NowCast is an exponentially weighted 12-hour mean whose decay factor is the min/max ratio,
    floored at `NOWCAST_MIN_WEIGHT`. This smooths stable periods and responds quickly to changes.
    An hour is dropped unless at least one of the two preceding hours also has a value.
    """
    station_window = Window.partitionBy("station_id").orderBy("hour")
    lags = range(NOWCAST_HOURS)
    lagged = (
        aggregate_station_hours(readings, "pm2_5")
        .withColumn("taken", struct("hour", "pm2_5"))
        .withColumns({f"back_{n}": lag("taken", n).over(station_window) for n in lags})
    )
    ages = [col("hour") - col(f"back_{n}.hour") for n in lags]
    values = [when(ages[n] < NOWCAST_HOURS, col(f"back_{n}.pm2_5")) for n in lags]
    min_max_ratio = try_divide(least(*values), greatest(*values))
    weights = [
        when(age < NOWCAST_HOURS, F.pow("fading", age)).otherwise(0) for age in ages
    ]
    weighted_sum = sum(
        weight * zeroifnull(value) for weight, value in zip(weights, values)
    )
    nowcasts = (
        lagged.filter(ages[1] < NOWCAST_RECENT_HOURS)
        .withColumn("fading", greatest(min_max_ratio, lit(NOWCAST_MIN_WEIGHT)))
        .withColumn("mean", weighted_sum / sum(weights))
        .withColumn("nowcast", round_half_up(col("mean"), NOWCAST_DECIMALS))
    )
    return with_sub_index(
        nowcasts, bands, "pm2_5", "sub_index", column="nowcast"
    ).select(
        "station_id",
        from_epoch_hour(col("hour")).alias("hour_start"),
        "pm2_5",
        "nowcast",
        "sub_index",
        aqi_category(settled(col("sub_index"))).alias("aqi_category"),
    )


def _station_day_stats(pollutant: str) -> Column:
    value = non_negative(col(pollutant))
    return struct(
        lit(pollutant).alias("pollutant"),
        count_distinct_hours("observed_at", value.isNotNull()).alias("hours"),
        avg(value).alias("mean"),
    )


def screened_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily city means from deduplicated readings, excluding incomplete station days."""
    return compute_screened_means(read_readings(spark, data_dir))


def ozone_8h_daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily maximum 8-hour mean ozone, checked against the health limit."""
    return compute_ozone_peaks(read_readings(spark, data_dir))


def particulate_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's hourly PM2.5 NowCast, for public reporting ahead of the daily mean."""
    bands = read_table(spark, data_dir, "index_bands")
    return compute_nowcasts(read_readings(spark, data_dir), bands)
