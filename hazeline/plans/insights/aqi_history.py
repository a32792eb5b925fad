"""Daily AQI analysis per city: pollution episodes, seasonality and yearly trends.

The input has one row per city and day, so per-city window partitions are bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_if,
    datediff,
    dayofmonth,
    desc,
    explode,
    lead,
    median,
    min_by,
    month,
    rank,
    row_number,
    stddev_samp,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
    year,
)

from hazeline.functions.aqi import POLLUTED_THRESHOLD
from hazeline.functions.numbers import round_half_up, settled
from hazeline.operators.series import with_run_id
from hazeline.plans.warehouse.marts import AQI_DECIMALS, read_daily_aqi
from hazeline.schemas import CITY_DAY_KEY


def filter_days_with_aqi(daily_aqi: DataFrame) -> DataFrame:
    """Keep the days with a non-null AQI and add ``year`` and ``month`` columns."""
    date_parts = {"year": year("observed_at"), "month": month("observed_at")}
    return daily_aqi.filter(col("us_aqi").isNotNull()).withColumns(date_parts)


def category_days(daily_aqi: DataFrame) -> DataFrame:
    """Count the days per city and AQI category, with their share of the city's total."""
    counts = daily_aqi.groupBy("city_id", "aqi_category").agg(
        F.count("*").alias("days")
    )
    total_days = F.sum("days").over(Window.partitionBy("city_id"))
    return counts.withColumn("share", col("days") / total_days)


def category_transitions(daily_aqi: DataFrame) -> DataFrame:
    """Compute the count and share of day-to-day AQI category transitions per city."""
    city_window = Window.partitionBy("city_id").orderBy("observed_at")
    transitions = filter_days_with_aqi(daily_aqi).select(
        "city_id",
        col("aqi_category").alias("from_category"),
        lead("aqi_category").over(city_window).alias("to_category"),
        datediff(lead("observed_at").over(city_window), "observed_at").alias(
            "days_later"
        ),
    )
    counts = (
        transitions.filter(col("days_later") == 1)
        .groupBy("city_id", "from_category", "to_category")
        .agg(F.count("*").alias("days"))
    )
    from_category_total = F.sum("days").over(
        Window.partitionBy("city_id", "from_category")
    )
    return counts.withColumn("share", col("days") / from_category_total)


def year_over_year(daily_aqi: DataFrame) -> DataFrame:
    """Compare each city's mean AQI with the previous year's, on calendar days present in both."""
    same_day_window = Window.partitionBy(
        "city_id", "month", dayofmonth("observed_at")
    ).orderBy("year")
    previous_year_aqi = F.max("us_aqi").over(same_day_window.rangeBetween(-1, -1))
    days = filter_days_with_aqi(daily_aqi).withColumn("year_before", previous_year_aqi)
    yearly_stats = days.groupBy("city_id", "year").agg(
        F.count("*").alias("days"),
        avg("us_aqi").alias("mean_us_aqi"),
        F.count("year_before").alias("matched_days"),
        avg(when(col("year_before").isNotNull(), col("us_aqi"))).alias("matched_mean"),
        avg("year_before").alias("previous_matched_mean"),
    )
    improved = settled(col("matched_mean")) < settled(col("previous_matched_mean"))
    return yearly_stats.withColumn("improved", improved)


def worst_months(daily_aqi: DataFrame) -> DataFrame:
    """Rank each city's calendar months by mean AQI across all years, highest first."""
    monthly_stats = (
        filter_days_with_aqi(daily_aqi)
        .groupBy("city_id", "month")
        .agg(
            F.count("*").alias("days"),
            avg("us_aqi").alias("mean_us_aqi"),
            count_if(col("us_aqi") > POLLUTED_THRESHOLD).alias("days_over_100"),
        )
    )
    rank_window = Window.partitionBy("city_id").orderBy(
        settled(col("mean_us_aqi")).desc()
    )
    return monthly_stats.withColumn("month_rank", rank().over(rank_window))


def worst_days(daily_aqi: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` days by AQI per city and year, breaking ties by earliest date."""
    rank_window = Window.partitionBy("city_id", "year").orderBy(
        desc("us_aqi"), "observed_at"
    )
    ranked = filter_days_with_aqi(daily_aqi).withColumn(
        "place", row_number().over(rank_window)
    )
    return ranked.filter(col("place") <= count).select(
        "city_id", "year", "place", "observed_at", "us_aqi", "aqi_category"
    )


def compare_rolling_means(daily_aqi: DataFrame) -> DataFrame:
    """Return the rolling mean over seven calendar days alongside the mart's seven-row mean."""
    week_window = (
        Window.partitionBy("city_id")
        .orderBy(unix_date("observed_at"))
        .rangeBetween(-6, 0)
    )
    means = daily_aqi.select(
        *CITY_DAY_KEY,
        "us_aqi",
        "us_aqi_7d_avg",
        avg("us_aqi").over(week_window).alias("us_aqi_calendar_avg"),
        F.count("us_aqi").over(week_window).cast("int").alias("days_in_window"),
    )
    return means.withColumn(
        "us_aqi_calendar_avg", round_half_up(means.us_aqi_calendar_avg, AQI_DECIMALS)
    )


def episodes(
    daily_aqi: DataFrame, threshold: float = POLLUTED_THRESHOLD, min_days: int = 2
) -> DataFrame:
    """Find each city's runs of consecutive polluted days, with their mean AQI and earliest peak."""
    polluted_days = daily_aqi.filter(col("us_aqi") > threshold)
    days_with_run_id = with_run_id(
        polluted_days, ["city_id"], unix_date("observed_at"), "run"
    )
    runs = days_with_run_id.groupBy("city_id", "run").agg(
        F.min("observed_at").alias("first_day"),
        F.max("observed_at").alias("last_day"),
        F.count("*").cast("int").alias("days"),
        avg("us_aqi").alias("mean_us_aqi"),
        F.max("us_aqi").alias("peak_us_aqi"),
        min_by("observed_at", struct(-col("us_aqi"), "observed_at")).alias("peak_day"),
    )
    return runs.filter(col("days") >= min_days).drop("run")


def anomalous_days(
    daily_aqi: DataFrame, z_threshold: float = 3.0, min_days: int = 20
) -> DataFrame:
    """Find AQI outliers by z-score against the baseline for each city and calendar month."""
    baseline_window = Window.partitionBy("city_id", "month")
    has_baseline = (F.count("*").over(baseline_window) >= min_days) & (
        F.min("us_aqi").over(baseline_window) < F.max("us_aqi").over(baseline_window)
    )
    days = filter_days_with_aqi(daily_aqi).select(
        *CITY_DAY_KEY,
        "us_aqi",
        avg("us_aqi").over(baseline_window).alias("norm_mean"),
        when(has_baseline, stddev_samp("us_aqi").over(baseline_window)).alias(
            "norm_stddev"
        ),
    )
    z_score = try_divide(col("us_aqi") - col("norm_mean"), "norm_stddev")
    return days.withColumn("z_score", z_score).filter(
        F.abs(settled(z_score)) > z_threshold
    )


def compute_seasonal_trend(daily_aqi: DataFrame, min_days: int = 10) -> DataFrame:
    """Compute the seasonal Sen slope: the median yearly change over all same-month pairs.

    Each window partition has one mean per year, so its size is bounded by the number of years.
    """
    monthly_means = (
        filter_days_with_aqi(daily_aqi)
        .groupBy("city_id", "month", "year")
        .agg(
            F.count("*").alias("days"),
            round_half_up(avg("us_aqi"), AQI_DECIMALS).alias("mean"),
        )
        .filter(col("days") >= min_days)
    )
    same_month_window = Window.partitionBy("city_id", "month").orderBy("year")
    earlier_years = collect_list(struct("year", "mean")).over(
        same_month_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    slopes = monthly_means.withColumn("earlier", earlier_years).select(
        "city_id", explode(transform("earlier", _slope_since)).alias("slope")
    )
    return slopes.groupBy("city_id").agg(
        F.count("*").alias("pairs"),
        count_if(col("slope") > 0).alias("rising"),
        count_if(col("slope") < 0).alias("falling"),
        settled(median("slope")).alias("slope_per_year"),
    )


def _slope_since(earlier: Column) -> Column:
    return (col("mean") - earlier["mean"]) / (col("year") - earlier["year"])


def aqi_category_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each city's days across AQI categories."""
    return category_days(read_daily_aqi(spark, data_dir))


def aqi_category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's day-to-day AQI category transition probabilities."""
    return category_transitions(read_daily_aqi(spark, data_dir))


def aqi_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each city's mean AQI improved year over year."""
    return year_over_year(read_daily_aqi(spark, data_dir))


def aqi_worst_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's calendar months ranked by mean AQI, highest first."""
    return worst_months(read_daily_aqi(spark, data_dir))


def worst_days_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten days with the highest AQI per city and year."""
    return worst_days(read_daily_aqi(spark, data_dir))


def aqi_calendar_7d_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling mean AQI over seven calendar days; gaps do not extend the window."""
    return compare_rolling_means(read_daily_aqi(spark, data_dir))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's episodes of two or more consecutive days with an AQI above 100."""
    return episodes(read_daily_aqi(spark, data_dir))


def seasonal_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days whose AQI is an outlier for their city and calendar month."""
    return anomalous_days(read_daily_aqi(spark, data_dir))


def aqi_seasonal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's multi-year AQI trend, robust to seasonality and outliers."""
    return compute_seasonal_trend(read_daily_aqi(spark, data_dir))
