"""Data coverage: detect missing hours and days, and interpolate short gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    lead,
    lit,
    unix_date,
    when,
)

from hazeline.functions.times import (
    HOURS_PER_DAY,
    count_distinct_hours,
    hour_number,
    from_epoch_hour,
)
from hazeline.operators.series import expand_range
from hazeline.plans.warehouse.marts import read_daily_aqi
from hazeline.plans.warehouse.staging import read_readings

MAX_INTERPOLATED_HOURS = 6


def aggregate_station_hours(readings: DataFrame, measure: str) -> DataFrame:
    """Average the non-negative values of `measure` per station and epoch ``hour``.

    This bounds each station's series to one row per hour, regardless of its input row count.
    """
    hour = hour_number(col("observed_at")).alias("hour")
    valid_readings = readings.filter(col(measure) >= 0)
    return valid_readings.groupBy("station_id", hour).agg(avg(measure).alias(measure))


def compute_daily_completeness(readings: DataFrame) -> DataFrame:
    """Count each station's hours with data for every day from its first reading to its last."""
    epoch_day = unix_date(col("observed_at").cast("date")).alias("day")
    daily_counts = readings.groupBy("station_id", epoch_day).agg(
        count("*").alias("readings"),
        count_distinct_hours("observed_at").alias("hours_present"),
        count_distinct_hours("observed_at", col("us_aqi").isNotNull()).alias(
            "hours_with_aqi"
        ),
    )

    day = col("day")
    next_day = lead(day).over(Window.partitionBy("station_id").orderBy(day))
    day_ranges = daily_counts.withColumn("last_silent", coalesce(next_day - 1, day))
    calendar = expand_range(day_ranges, day, col("last_silent"), "shown").select(
        "station_id",
        date_from_unix_date("shown").alias("observed_on"),
        *(
            when(col("shown") == day, col(name)).otherwise(0).alias(name)
            for name in ("readings", "hours_present", "hours_with_aqi")
        ),
    )
    return calendar.withColumn("completeness", col("hours_with_aqi") / HOURS_PER_DAY)


def gaps_between_days(daily_aqi: DataFrame) -> DataFrame:
    """Find each city's date ranges with no AQI, excluding leading and trailing gaps."""
    city_window = Window.partitionBy("city_id").orderBy("observed_at")
    next_day = lead("observed_at").over(city_window)
    gaps = daily_aqi.filter(col("us_aqi").isNotNull()).select(
        "city_id",
        date_add("observed_at", 1).alias("gap_start"),
        date_sub(next_day, 1).alias("gap_end"),
        (datediff(next_day, "observed_at") - 1).alias("missing_days"),
        col("us_aqi").alias("us_aqi_before"),
        lead("us_aqi").over(city_window).alias("us_aqi_after"),
    )
    return gaps.filter(col("missing_days") > 0)


def resample_hourly_pm2_5(
    readings: DataFrame, max_gap_hours: int = MAX_INTERPOLATED_HOURS
) -> DataFrame:
    """Resample each station's PM2.5 hourly, linearly interpolating gaps of up to `max_gap_hours`."""
    hour, value = col("hour"), col("pm2_5")
    station_window = Window.partitionBy("station_id").orderBy(hour)
    intervals = aggregate_station_hours(readings, "pm2_5").withColumns(
        {
            "span": coalesce(lead(hour).over(station_window) - hour, lit(1)),
            "change": lead(value).over(station_window) - value,
        }
    )
    step, span = col("step"), col("span")
    is_short_gap = span - 1 <= max_gap_hours
    interpolated = value + col("change") * step / span
    origin = (
        when(step == 0, "observed")
        .when(is_short_gap, "interpolated")
        .otherwise("missing")
    )
    return expand_range(intervals, lit(0), span - 1, "step").select(
        "station_id",
        from_epoch_hour(hour + step).alias("hour_start"),
        when(step == 0, value).when(is_short_gap, interpolated).alias("pm2_5"),
        origin.alias("origin"),
    )


def hourly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many hours each station covered per day, including days with no readings."""
    return compute_daily_completeness(read_readings(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in each city's daily AQI, such as the one between the archive and the live feed."""
    return gaps_between_days(read_daily_aqi(spark, data_dir))


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's PM2.5 resampled to a regular hourly grid."""
    return resample_hourly_pm2_5(read_readings(spark, data_dir))
