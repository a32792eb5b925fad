"""Pollutant rankings, dominant pollutants and particulate limit exceedances."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    rank,
    struct,
    when,
    year,
)

from hazeline.functions.aqi import PARTICULATE_LIMITS
from hazeline.functions.numbers import non_negative, settled
from hazeline.operators.index_scale import with_sub_index
from hazeline.plans.warehouse.marts import read_daily_pollutants
from hazeline.schemas import CITY_DAY_KEY, POLLUTANTS
from hazeline.sources.dataset import read_table


def rank_pollutants(daily_pollutants: DataFrame) -> DataFrame:
    """Rank each city's pollutants by mean concentration, highest first."""
    summaries = (
        struct(
            lit(name).alias("pollutant"),
            count(name).alias("value_count"),
            avg(name).alias("mean_value"),
            F.max(name).alias("max_value"),
        )
        for name in POLLUTANTS
    )
    pollutant_stats = (
        daily_pollutants.groupBy("city_id")
        .agg(array(*summaries).alias("summaries"))
        .select("city_id", inline("summaries"))
        .filter(col("value_count") > 0)
    )
    rank_window = Window.partitionBy("city_id").orderBy(
        settled(col("mean_value")).desc()
    )
    return pollutant_stats.withColumn("pollutant_rank", rank().over(rank_window))


def exceedances(
    daily_pollutants: DataFrame, limits: Mapping[str, float] = PARTICULATE_LIMITS
) -> DataFrame:
    """Count distinct days with a mean above the limit, per city, year and pollutant in `limits`."""
    mean_structs = (
        struct(
            lit(name).alias("pollutant"),
            lit(float(limit)).alias("threshold"),
            avg(name).alias("value"),
        )
        for name, limit in limits.items()
    )
    daily_means = (
        daily_pollutants.groupBy(*CITY_DAY_KEY)
        .agg(array(*mean_structs).alias("values"))
        .select("city_id", year("observed_at").alias("year"), inline("values"))
        .filter(col("value").isNotNull())
    )
    days_over = count_if(settled(col("value")) > col("threshold"))
    return daily_means.groupBy("city_id", "year", "pollutant", "threshold").agg(
        count("*").alias("days"),
        days_over.alias("days_over"),
        (days_over / count("*")).alias("share_over"),
        avg("value").alias("annual_mean"),
    )


def find_dominant_pollutants(
    daily_pollutants: DataFrame, bands: DataFrame
) -> DataFrame:
    """Return the pollutant with the highest sub-index per city and day, breaking ties by name."""
    mean_exprs = (avg(non_negative(col(name))).alias(name) for name in POLLUTANTS)
    daily_means = daily_pollutants.groupBy(*CITY_DAY_KEY).agg(*mean_exprs)
    for name in POLLUTANTS:
        daily_means = with_sub_index(daily_means, bands, name, f"{name}_index")
    dominant = daily_means.select(
        *CITY_DAY_KEY, inline(array(least(*map(_pollutant_candidate, POLLUTANTS))))
    )
    return dominant.filter(col("pollutant").isNotNull()).drop("order")


def _pollutant_candidate(pollutant: str) -> Column:
    sub_index = col(f"{pollutant}_index")
    candidate = struct(
        (-settled(sub_index)).alias("order"),
        lit(pollutant).alias("pollutant"),
        col(pollutant).alias("concentration"),
        sub_index.alias("sub_index"),
    )
    return when(sub_index.isNotNull(), candidate)


def pollutant_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's six pollutants ranked by mean concentration."""
    return rank_pollutants(read_daily_pollutants(spark, data_dir))


def particulate_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often PM2.5 and PM10 exceed their safe limits, per city and year."""
    return exceedances(read_daily_pollutants(spark, data_dir))


def dominant_pollutant_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dominant pollutant for each city and day."""
    bands = read_table(spark, data_dir, "index_bands")
    return find_dominant_pollutants(read_daily_pollutants(spark, data_dir), bands)
