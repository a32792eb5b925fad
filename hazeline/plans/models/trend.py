"""Seasonally adjusted long-term AQI trend for each city."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, cos, datediff, hypot, lit, sin

from hazeline.functions.aqi import is_valid_aqi
from hazeline.operators.least_squares import fit_linear_per_group
from hazeline.plans.warehouse.marts import read_daily_aqi
from hazeline.schemas import CITY_DAY_KEY

ORIGIN_DATE = date(2024, 1, 1)
_DAYS_PER_YEAR = 365.25


def filter_valid_days(daily_aqi: DataFrame) -> DataFrame:
    """Keep the city days whose AQI is in the valid range, for use as training data."""
    return daily_aqi.filter(is_valid_aqi(col("us_aqi"))).select(*CITY_DAY_KEY, "us_aqi")


def calendar_features() -> dict[str, Column]:
    """Return the ``years`` from `ORIGIN_DATE` to ``observed_at`` and the annual harmonic terms."""
    years = datediff("observed_at", lit(ORIGIN_DATE)) / _DAYS_PER_YEAR
    return {
        "years": years,
        "sine": sin(math.tau * years),
        "cosine": cos(math.tau * years),
    }


def fit_trends(daily_aqi: DataFrame, min_days: int = 365) -> DataFrame:
    """Fit an intercept at `ORIGIN_DATE`, a linear trend and an annual harmonic for each city.

    Cities with fewer than `min_days` valid days are excluded.
    """
    features = calendar_features()
    train_df = filter_valid_days(daily_aqi).withColumns(features)
    fits = fit_linear_per_group(train_df, ["city_id"], list(features), "us_aqi")
    return fits.filter(col("rows") >= min_days).select(
        "city_id",
        col("rows").alias("days"),
        col("intercept").alias("level"),
        col("years").alias("trend_per_year"),
        hypot("sine", "cosine").alias("seasonal_amplitude"),
        "rmse",
    )


def aqi_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level, trend and seasonal amplitude of each city with at least 365 valid days."""
    return fit_trends(read_daily_aqi(spark, data_dir))
