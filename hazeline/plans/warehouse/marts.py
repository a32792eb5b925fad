"""Daily marts that combine daily archive records with daily means from the live feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide, zeroifnull

from hazeline.functions.aqi import aqi_category
from hazeline.functions.numbers import round_half_up
from hazeline.plans.warehouse.staging import read_archive_days, read_readings
from hazeline.schemas import CITY_DAY_KEY, INDEXES, POLLUTANTS
from hazeline.sources.catalog import Warehouse

ROLLING_ROWS = 7
AQI_DECIMALS = 1
POLLUTANT_DECIMALS = 2

AQI_VALUES = (*INDEXES, "us_aqi_7d_avg", "aqi_category")
_SERIES = tuple(f"{feed}_{index}" for feed in ("archive", "live") for index in INDEXES)
AQI_SUMS = tuple(f"{series}_sum" for series in _SERIES)
AQI_COUNTS = (*(f"{series}_count" for series in _SERIES), "live_rows")
AQI_TOTALS = (*AQI_SUMS, *AQI_COUNTS)


def with_local_date(readings: DataFrame) -> DataFrame:
    """Cast ``observed_at`` to its local date to match the archive's daily grain."""
    return readings.withColumn("observed_at", col("observed_at").cast("date"))


def compute_aqi_totals(
    archive_days: DataFrame, readings: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each feed's AQI sums and counts, and the live ``last_load``, by city and day.

    Each feed has its own columns so both are aggregated in a single shuffle. Sums and counts are
    additive, which allows incremental updates.
    """
    group_cols = (*CITY_DAY_KEY, *also_by)
    archive = archive_days.filter(col("us_aqi").isNotNull()).select(
        *group_cols, *(col(index).alias(f"archive_{index}") for index in INDEXES)
    )
    live = with_local_date(readings).select(
        *group_cols,
        "ingested_at",
        *(col(index).alias(f"live_{index}") for index in INDEXES),
    )
    combined = archive.unionByName(live, allowMissingColumns=True)
    return combined.groupBy(*group_cols).agg(
        *(F.sum(series).alias(f"{series}_sum") for series in _SERIES),
        *(count(series).alias(f"{series}_count") for series in _SERIES),
        count("ingested_at").alias("live_rows"),
        F.max("ingested_at").alias("last_load"),
    )


def with_aqi_values(totals: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Add the daily indexes, rolling mean and category to the output of `compute_aqi_totals`.

    The rolling window covers the current row and the six preceding rows, regardless of date gaps.
    """
    city_window = Window.partitionBy("city_id", *also_by).orderBy("observed_at")
    rolling_mean = avg("us_aqi").over(city_window.rowsBetween(1 - ROLLING_ROWS, 0))
    daily_means = totals.withColumns(
        {
            index: round_half_up(_weighted_daily_mean(index), AQI_DECIMALS)
            for index in INDEXES
        }
    )
    return daily_means.withColumn("us_aqi_7d_avg", rolling_mean).withColumns(
        {
            "us_aqi_7d_avg": round_half_up(col("us_aqi_7d_avg"), AQI_DECIMALS),
            "aqi_category": aqi_category(col("us_aqi")),
        }
    )


def daily_aqi(archive_days: DataFrame, readings: DataFrame) -> DataFrame:
    """Return both indexes, the seven-row rolling mean and the category for each city and day."""
    return with_aqi_values(compute_aqi_totals(archive_days, readings)).select(
        *CITY_DAY_KEY, *AQI_VALUES
    )


def daily_pollutants(archive_days: DataFrame, readings: DataFrame) -> DataFrame:
    """Union archive rows with the live feed's daily means. A day in both feeds has two rows."""
    live = with_local_date(readings).groupBy(*CITY_DAY_KEY).agg(*_pollutant_means())
    return archive_days.select(*CITY_DAY_KEY, *POLLUTANTS).unionByName(live)


def merge_pollutant_rows(pollutant_rows: DataFrame) -> DataFrame:
    """Average `daily_pollutants` to one row per city and day, weighting source rows equally."""
    source_row_count = count("*").alias("source_rows")
    return pollutant_rows.groupBy(*CITY_DAY_KEY).agg(
        *_pollutant_means(), source_row_count
    )


def write_mart(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Replace a daily mart, sorting each file by date so date filters can skip row groups."""
    return warehouse.replace_mart(
        name, df.sortWithinPartitions("observed_at", "city_id")
    )


def _weighted_daily_mean(index: str) -> Column:
    """Compute the daily mean, giving equal weight to each archive row and the live daily mean."""
    live_mean = try_divide(f"live_{index}_sum", f"live_{index}_count")
    total = zeroifnull(f"archive_{index}_sum") + zeroifnull(live_mean)
    return try_divide(
        total, col(f"archive_{index}_count") + live_mean.isNotNull().cast("int")
    )


def _pollutant_means() -> list[Column]:
    return [
        round_half_up(avg(name), POLLUTANT_DECIMALS).alias(name) for name in POLLUTANTS
    ]


def read_daily_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's AQI mart unmaterialized, so Spark can prune unused columns."""
    return daily_aqi(read_archive_days(spark, data_dir), read_readings(spark, data_dir))


def read_daily_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset's pollutant mart unmaterialized, so Spark can prune unused columns."""
    return daily_pollutants(
        read_archive_days(spark, data_dir), read_readings(spark, data_dir)
    )


def mart_daily_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the daily AQI mart and return it sorted by date."""
    df = read_daily_aqi(spark, data_dir)
    mart = write_mart(Warehouse.scratch(spark), "mart_daily_aqi", df)
    return mart.orderBy("observed_at", "city_id")


def mart_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the daily pollutant mart and return it sorted by date."""
    df = read_daily_pollutants(spark, data_dir)
    mart = write_mart(Warehouse.scratch(spark), "mart_pollutants", df)
    return mart.orderBy("observed_at", "city_id")


def mart_pollutants_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the pollutant mart with one row per city and day."""
    df = merge_pollutant_rows(read_daily_pollutants(spark, data_dir))
    return write_mart(Warehouse.scratch(spark), "mart_pollutants_merged", df)
