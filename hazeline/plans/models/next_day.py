"""Next-day AQI forecast and the probability that the AQI exceeds 100.

A single autoregressive model is shared by all cities. Its only features are each city's own recent
and long-run means, so it also applies to cities outside the training set. Every feature window ends
on the day before the forecast date.
"""

import logging
import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, lit, unix_date

from hazeline.functions.aqi import AQI_MAX, AQI_MIN, POLLUTED_THRESHOLD, log_aqi
from hazeline.functions.numbers import clamp
from hazeline.operators.least_squares import LinearFit, fit_ridge_with_prior
from hazeline.plans.models.trend import filter_valid_days
from hazeline.plans.warehouse.marts import read_daily_aqi
from hazeline.schemas import CITY_DAY_KEY
from hazeline.storage import checkpoint_rows

log = logging.getLogger(__name__)

TEST_START_DATE = date(2024, 12, 1)

# Start of each trailing mean window, in calendar days relative to the forecast date.
_MEAN_WINDOW_STARTS = {
    "yesterday": -1,
    "two_days": -2,
    "four_weeks": -28,
    "ever": Window.unboundedPreceding,
}
# Prior for the ridge fit: a persistence forecast with an RMSE of 0.2 on the log scale.
_PERSISTENCE_BASELINE = LinearFit(intercept=0.0, weights={"yesterday": 1.0}, rmse=0.2)
_MIN_STDDEV = 0.01


def forecast_aqi(daily_aqi: DataFrame, test_from: date = TEST_START_DATE) -> DataFrame:
    """Train on days before `test_from` and forecast each test day that follows a valid day."""
    model, test_df = _train_and_hold_out(daily_aqi, col("us_aqi"), test_from)
    predicted = clamp(model.prediction(), AQI_MIN, AQI_MAX).alias("predicted_us_aqi")
    return test_df.select(*CITY_DAY_KEY, "us_aqi", "previous_us_aqi", predicted)


def warn_of_polluted_days(
    daily_aqi: DataFrame, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Predict the probability of an AQI above 100 for the same days as `forecast_aqi`.

    On the log scale, forecast errors are similar for clean and polluted cities. They are assumed
    to follow a logistic distribution whose standard deviation is the training RMSE.
    """
    model, test_df = _train_and_hold_out(daily_aqi, log_aqi(col("us_aqi")), test_from)
    scale = max(model.rmse, _MIN_STDDEV) * math.sqrt(3) / math.pi
    scaled_margin = (log_aqi(lit(POLLUTED_THRESHOLD)) - model.prediction()) / scale
    return test_df.select(
        *CITY_DAY_KEY,
        (col("us_aqi") > POLLUTED_THRESHOLD).alias("over_100"),
        (col("previous_us_aqi") > POLLUTED_THRESHOLD).alias("previous_over_100"),
        (1 / (1 + exp(scaled_margin))).alias("probability"),
    )


def _train_and_hold_out(
    daily_aqi: DataFrame, target: Column, test_from: date
) -> tuple[LinearFit, DataFrame]:
    valid_days = checkpoint_rows(filter_valid_days(daily_aqi)).withColumn(
        "target", target
    )
    is_training = col("observed_at") < test_from
    train_df = _with_lag_features(valid_days.filter(is_training))
    model, n_days = fit_ridge_with_prior(
        train_df, list(_MEAN_WINDOW_STARTS), "target", _PERSISTENCE_BASELINE
    )
    if not n_days:
        log.warning(
            "nothing to learn from before %s; forecasts repeat the day before",
            test_from,
        )
    return model, _with_lag_features(valid_days).filter(~is_training)


def _with_lag_features(days: DataFrame) -> DataFrame:
    city_window = Window.partitionBy("city_id").orderBy("day_number")
    windows = {
        name: city_window.rangeBetween(start, -1)
        for name, start in _MEAN_WINDOW_STARTS.items()
    }
    lag_features = {
        "previous_us_aqi": F.max("us_aqi").over(windows["yesterday"]),
        **{name: avg("target").over(window) for name, window in windows.items()},
    }
    numbered_days = days.withColumn("day_number", unix_date("observed_at"))
    return numbered_days.withColumns(lag_features).filter(
        col("previous_us_aqi").isNotNull()
    )


def aqi_next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-day AQI forecasts and actual values for the holdout period."""
    return forecast_aqi(read_daily_aqi(spark, data_dir))


def unhealthy_day_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of an AQI above 100 and the actual outcome for the holdout period."""
    return warn_of_polluted_days(read_daily_aqi(spark, data_dir))
