"""Traffic, industrial and residential increments over a city's background pollution.

Background stations measure the city-wide baseline. Any excess measured at other stations in the
same hour is attributed to local sources (Lenschow et al., "Some ideas about the sources
of PM10", 2001).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    lower,
    struct,
    trim,
    when,
)

from hazeline.functions.numbers import non_negative
from hazeline.functions.times import hour_number
from hazeline.plans.warehouse.staging import read_readings
from hazeline.sources.dataset import read_table

BACKGROUND = "background"
EXPOSED_SETTINGS = ("roadside", "industrial", "residential")
LOCAL_POLLUTANTS = ("pm2_5", "nitrogen_dioxide")


def compute_excess_over_background(
    readings: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute the mean excess over background per city, setting and pollutant, on matched hours.

    Readings are aggregated by station and hour before the join with `stations`, so duplicate loads
    do not increase a station's weight. Settings are pivoted into one row per city and hour, which
    avoids a self-join between stations.
    """
    hour = hour_number(col("observed_at")).alias("hour")
    station_hours = readings.groupBy("city_id", "station_id", hour).agg(
        *(avg(non_negative(col(name))).alias(name) for name in LOCAL_POLLUTANTS)
    )
    station_settings = stations.select(
        "station_id", lower(trim("setting")).alias("setting")
    )
    comparisons = (
        struct(
            lit(setting).alias("setting"),
            lit(name).alias("pollutant"),
            _mean_for_setting(setting, name).alias("exposed"),
            _mean_for_setting(BACKGROUND, name).alias("background"),
        )
        for setting in EXPOSED_SETTINGS
        for name in LOCAL_POLLUTANTS
    )
    shared_hours = (
        station_hours.join(station_settings, "station_id")
        .groupBy("city_id", "hour")
        .agg(array(*comparisons).alias("comparisons"))
        .select("city_id", inline("comparisons"))
        .dropna(subset=["exposed", "background"])
    )
    return shared_hours.groupBy("city_id", "setting", "pollutant").agg(
        count("*").alias("shared_hours"),
        avg("background").alias("background_mean"),
        avg(col("exposed") - col("background")).alias("increment"),
    )


def _mean_for_setting(setting: str, pollutant: str) -> Column:
    return avg(when(col("setting") == setting, col(pollutant)))


def local_source_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's roadside, industrial and residential increments of PM2.5 and NO2."""
    return compute_excess_over_background(
        read_readings(spark, data_dir), read_table(spark, data_dir, "stations")
    )
