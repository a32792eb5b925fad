"""Approximate quantiles and distinct counts from mergeable sketches of bounded size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    xxhash64,
)

from hazeline.functions.aqi import is_valid_aqi
from hazeline.functions.numbers import non_negative
from hazeline.functions.times import week_start
from hazeline.plans.insights.dashboard import with_country
from hazeline.plans.warehouse.marts import with_local_date
from hazeline.plans.warehouse.staging import read_readings
from hazeline.schemas import CITY_DAY_KEY, POLLUTANTS
from hazeline.sources.dataset import read_table
from hazeline.storage import new_scratch_path

# KLL sketch sizes. At 99% confidence, the rank error is at most about 0.07% and 0.28% respectively.
_COUNTRY_SKETCH_SIZE = 4096
_DAILY_SKETCH_SIZE = 1024
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def estimate_country_quantiles(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Estimate concentration quantiles per country and pollutant.

    The country is joined before aggregating, so each task shuffles one sketch per country and
    pollutant. Per-city sketches would be about as large as the readings they summarise.
    """
    cleaned_columns = {name: non_negative(col(name)) for name in POLLUTANTS}
    sketches = (
        struct(
            lit(name).alias("pollutant"),
            count(value).alias("value_count"),
            kll_sketch_agg_double(value, _COUNTRY_SKETCH_SIZE).alias("sketch"),
        )
        for name, value in cleaned_columns.items()
    )
    country_sketches = (
        with_country(readings, cities)
        .groupBy("country")
        .agg(array(*sketches).alias("sketches"))
        .select("country", inline("sketches"))
        .filter(col("value_count") > 0)
    )
    return country_sketches.withColumns(_percentile_columns(50, 90, 99)).drop("sketch")


def build_daily_aqi_sketches(readings: DataFrame) -> DataFrame:
    """Aggregate valid AQI readings into a count, maximum and quantile sketch per city and day."""
    valid_readings = with_local_date(readings).filter(is_valid_aqi(col("us_aqi")))
    return valid_readings.groupBy(*CITY_DAY_KEY).agg(
        count("*").alias("value_count"),
        F.max("us_aqi").alias("max_us_aqi"),
        kll_sketch_agg_double("us_aqi", _DAILY_SKETCH_SIZE).alias("sketch"),
    )


def estimate_weekly_quantiles(daily_sketches: DataFrame) -> DataFrame:
    """Estimate reading-level quantiles per city and week from `build_daily_aqi_sketches` output."""
    weekly_sketches = daily_sketches.groupBy(
        "city_id", week_start(col("observed_at")).alias("week_start")
    ).agg(
        F.sum("value_count").alias("value_count"),
        F.max("max_us_aqi").alias("max_us_aqi"),
        kll_merge_agg_double("sketch", _DAILY_SKETCH_SIZE).alias("sketch"),
    )
    return weekly_sketches.withColumns(_percentile_columns(50, 95)).drop("sketch")


def estimate_distinct_counts(readings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct stations and readings per day, per week and overall."""
    distinct_keys = {
        "station_count": col("station_id"),
        "distinct_readings": xxhash64("station_id", "observed_at"),
    }
    daily_sketches = readings.groupBy(col("observed_at").cast("date").alias("day")).agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_agg(distinct_keys[name], _DISTINCT_SKETCH_BITS).alias(name)
            for name in distinct_keys
        ),
    )
    period_starts = {
        "day": col("day"),
        "week": week_start(col("day")),
        "all": lit(None),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.cast("date").alias("period_start"))
        for grain, start in period_starts.items()
    )
    return (
        daily_sketches.select(inline(array(*periods)), "row_count", *distinct_keys)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_keys
            ),
        )
    )


def _percentile_columns(*percentiles: int) -> dict[str, Column]:
    return {
        f"p{percentile}": kll_sketch_get_quantile_double(
            "sketch", lit(percentile / 100)
        )
        for percentile in percentiles
    }


def approx_pollutant_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentiles per country and pollutant."""
    return estimate_country_quantiles(
        read_readings(spark, data_dir), read_table(spark, data_dir, "cities")
    )


def approx_weekly_aqi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily AQI sketches and estimate weekly quantiles from the stored table."""
    path = new_scratch_path(spark, "daily-aqi-summaries")
    daily_sketches = build_daily_aqi_sketches(read_readings(spark, data_dir))
    daily_sketches.write.parquet(path)
    return estimate_weekly_quantiles(
        spark.read.schema(daily_sketches.schema).parquet(path)
    )


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of reporting stations and readings."""
    return estimate_distinct_counts(read_readings(spark, data_dir))
