"""Tables for dashboards that compare cities and countries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    make_date,
    when,
)

from hazeline.functions.aqi import POLLUTED_THRESHOLD
from hazeline.functions.numbers import settled
from hazeline.operators.order_statistics import with_descending_rank
from hazeline.plans.insights.aqi_history import filter_days_with_aqi
from hazeline.plans.warehouse.marts import (
    read_daily_aqi,
    read_daily_pollutants,
    write_mart,
)
from hazeline.schemas import CITY_DAY_KEY
from hazeline.sources.catalog import Warehouse
from hazeline.sources.dataset import read_table
from hazeline.storage import checkpoint_rows


def with_country(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add each city's country from `cities`, defaulting to ``unknown``."""
    joined = df.join(cities.select("city_id", "country"), "city_id", "left")
    return joined.fillna("unknown", "country")


def build_daily_extract(
    daily_aqi: DataFrame, daily_pollutants: DataFrame, cities: DataFrame
) -> DataFrame:
    """Build one wide row per city and day in either mart, for AQI and particulate trend charts."""
    particulates = daily_pollutants.groupBy(*CITY_DAY_KEY).agg(
        avg("pm2_5").alias("pm2_5"), avg("pm10").alias("pm10")
    )
    joined = daily_aqi.join(particulates, list(CITY_DAY_KEY), "full").join(
        cities, "city_id", "left"
    )
    value_columns = "us_aqi", "us_aqi_7d_avg", "aqi_category", "pm2_5", "pm10"
    return joined.select(*CITY_DAY_KEY, "city_name", "country", *value_columns)


def build_country_rollup(daily_aqi: DataFrame, cities: DataFrame) -> DataFrame:
    """Roll up daily AQI by country, year and month, with subtotals and a grand total."""
    monthly_stats = with_country(_aggregate_city_months(daily_aqi), cities)
    totals = monthly_stats.rollup("country", "year", "month").agg(
        count_distinct("city_id").alias("city_count"),
        F.sum("days").alias("city_days"),
        F.sum("days_over_100").alias("days_over_100"),
        (F.sum("aqi_sum") / F.sum("days")).alias("mean_us_aqi"),
        F.max("max_us_aqi").alias("max_us_aqi"),
    )
    grain = (
        when(col("month").isNotNull(), "month")
        .when(col("year").isNotNull(), "year")
        .when(col("country").isNotNull(), "country")
        .otherwise("all")
    )
    return totals.select(grain.alias("grain"), "*")


def rank_cities_by_month(daily_aqi: DataFrame, cities: DataFrame) -> DataFrame:
    """Rank cities by descending monthly mean AQI, with overall, country and previous-month ranks.

    Ranking avoids a window partitioned by month, which would put every city in one partition.
    """
    monthly_means = with_country(_aggregate_city_months(daily_aqi), cities).select(
        "city_id",
        make_date("year", "month", lit(1)).alias("month_start"),
        "country",
        "days",
        (col("aqi_sum") / col("days")).alias("mean_us_aqi"),
    )
    score = settled(col("mean_us_aqi"))
    ranked = with_descending_rank(
        checkpoint_rows(monthly_means), ["month_start"], score, "overall_rank"
    )
    ranked = with_descending_rank(
        ranked, ["month_start", "country"], score, "country_rank"
    )

    city_window = Window.partitionBy("city_id").orderBy("month_start")
    is_consecutive = lag("month_start").over(city_window) == add_months(
        "month_start", -1
    )
    return ranked.withColumn(
        "previous_rank", when(is_consecutive, lag("overall_rank").over(city_window))
    )


def _aggregate_city_months(daily_aqi: DataFrame) -> DataFrame:
    return (
        filter_days_with_aqi(daily_aqi)
        .groupBy("city_id", "year", "month")
        .agg(
            count("*").alias("days"),
            count_if(col("us_aqi") > POLLUTED_THRESHOLD).alias("days_over_100"),
            F.sum("us_aqi").alias("aqi_sum"),
            F.max("us_aqi").alias("max_us_aqi"),
        )
    )


def dashboard_daily_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide daily table for the trend charts and return the stored table."""
    marts = read_daily_aqi(spark, data_dir), read_daily_pollutants(spark, data_dir)
    extract = build_daily_extract(*marts, read_table(spark, data_dir, "cities"))
    return write_mart(Warehouse.scratch(spark), "dashboard_daily_extract", extract)


def country_aqi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily AQI rolled up by country, year and month, with subtotals for drill-down."""
    return build_country_rollup(
        read_daily_aqi(spark, data_dir), read_table(spark, data_dir, "cities")
    )


def city_ranking_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly ranking of cities by mean AQI."""
    return rank_cities_by_month(
        read_daily_aqi(spark, data_dir), read_table(spark, data_dir, "cities")
    )
