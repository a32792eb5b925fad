"""Silver table audits: column profiles, invalid timestamps, duplicates and feed reconciliation."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from hazeline.functions.numbers import finite_or_null
from hazeline.plans.warehouse import staging
from hazeline.plans.warehouse.marts import with_local_date
from hazeline.schemas import ARCHIVE_MEASURES, CITY_DAY_KEY, MEASURES
from hazeline.sources.dataset import read_table
from hazeline.storage import checkpoint_rows

log = logging.getLogger(__name__)


def profile_measures(df: DataFrame, source: str, measures: Sequence[str]) -> DataFrame:
    """Compute counts, range and mean for each measure in a single scan, and log the schema."""
    log.info("columns of %s:\n%s", source, df.schema.treeString())
    profiles = df.agg(array(*map(_profile_column, measures)).alias("profiles"))
    return profiles.select(lit(source).alias("source"), inline("profiles"))


def find_rejected_timestamps(
    model: staging.StagingModel, silver_df: DataFrame
) -> DataFrame:
    """Count the rows a staging model rejects, grouped by city and raw timestamp string."""
    raw_timestamp = col(model.time_column)
    rejected_df = silver_df.filter(~model.has_valid_time())
    return rejected_df.groupBy(
        lit(model.source).alias("source"),
        "city_id",
        raw_timestamp.alias("raw_text"),
        when(raw_timestamp.isNull(), "missing").otherwise("malformed").alias("reason"),
    ).agg(count("*").alias("row_count"), F.max("ingested_at").alias("last_ingested_at"))


def measure_duplicate_bias(readings: DataFrame) -> DataFrame:
    """For city-days with duplicates, compare mean AQI over all versions and the latest only."""
    version_stats = readings.groupBy("city_id", "station_id", "observed_at").agg(
        count("*").alias("versions"),
        F.sum("us_aqi").alias("aqi_sum"),
        count("us_aqi").alias("aqi_count"),
        F.max(struct("ingested_at", "us_aqi"))["us_aqi"].alias("latest_aqi"),
    )
    daily_stats = version_stats.groupBy(
        "city_id", col("observed_at").cast("date").alias("observed_on")
    ).agg(
        F.sum("versions").alias("row_count"),
        count("*").alias("distinct_readings"),
        try_divide(F.sum("aqi_sum"), F.sum("aqi_count")).alias("mean_as_loaded"),
        avg("latest_aqi").alias("mean_latest"),
    )
    return daily_stats.filter(col("row_count") > col("distinct_readings"))


def compare_feeds(archive_days: DataFrame, readings: DataFrame) -> DataFrame:
    """Compare archive and live daily means per city and measure on the days both feeds cover.

    The archive spans years more than the live feed, so it is filtered to the live date range first.
    """
    live_means = checkpoint_rows(
        _compute_daily_means(with_local_date(readings), "live")
    )
    start_date, end_date = (
        live_means.agg(agg_fn("observed_at")).scalar() for agg_fn in (F.min, F.max)
    )
    archive_in_range = archive_days.filter(
        col("observed_at").between(start_date, end_date)
    )
    measure_pairs = (
        struct(
            lit(name).alias("measure"),
            col("archive")[name].alias("archive"),
            col("live")[name].alias("live"),
        )
        for name in MEASURES
    )
    matched_df = (
        live_means.join(
            _compute_daily_means(archive_in_range, "archive"), list(CITY_DAY_KEY)
        )
        .select("city_id", inline(array(*measure_pairs)))
        .dropna(subset=["archive", "live"])
    )
    return matched_df.groupBy("city_id", "measure").agg(
        count("*").alias("shared_days"),
        avg("archive").alias("archive_mean"),
        avg("live").alias("live_mean"),
        avg(F.abs(col("archive") - col("live"))).alias("mean_abs_diff"),
    )


def _compute_daily_means(df: DataFrame, alias: str) -> DataFrame:
    means = struct(*(avg(name).alias(name) for name in MEASURES))
    return df.groupBy(*CITY_DAY_KEY).agg(means.alias(alias))


def _profile_column(name: str) -> Column:
    finite_value = finite_or_null(col(name))
    return struct(
        lit(name).alias("column_name"),
        count("*").alias("row_count"),
        (count("*") - count(name)).alias("null_count"),
        (count(name) - count(finite_value)).alias("non_finite_count"),
        count_if(finite_value < 0).alias("negative_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        avg(finite_value).alias("mean_value"),
    )


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, non-finite and negative counts, range and mean for every silver measure."""
    hourly, historical = (
        profile_measures(read_table(spark, data_dir, source), source, measures)
        for source, measures in (
            ("raw_hourly", MEASURES),
            ("raw_historical", ARCHIVE_MEASURES),
        )
    )
    return hourly.unionByName(historical)


def staging_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and malformed timestamp strings in both silver tables."""
    hourly, historical = (
        find_rejected_timestamps(model, read_table(spark, data_dir, model.source))
        for model in (staging.HOURLY, staging.HISTORICAL)
    )
    return hourly.unionByName(historical)


def repeated_hour_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how duplicates from retries and corrections bias each city's daily mean AQI."""
    return measure_duplicate_bias(staging.read_readings(spark, data_dir))


def source_overlap_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how closely the archive and the live feed agree on overlapping days."""
    archive_days = staging.read_archive_days(spark, data_dir)
    return compare_feeds(archive_days, staging.read_readings(spark, data_dir))
