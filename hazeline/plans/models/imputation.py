"""Imputation of missing AQI values from the six pollutant concentrations.

The AQI is the maximum of the per-pollutant sub-indices, which an additive model cannot represent.
The model therefore first approximates each sub-index as the lower envelope of the observed AQI
against that pollutant's concentration. A linear regression then corrects their maximum.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, floor, greatest, posexplode, sqrt

from hazeline.functions.aqi import AQI_MAX, AQI_MIN, CATEGORY_BOUNDS, is_valid_aqi
from hazeline.functions.numbers import clamp
from hazeline.operators.least_squares import LinearFit, fit_linear
from hazeline.plans.warehouse.staging import read_readings
from hazeline.schemas import POLLUTANTS

log = logging.getLogger(__name__)

TEST_START_DATE = date(2025, 3, 10)

# Sub-indices grow sublinearly with concentration, roughly as a power law with this exponent.
_CONCENTRATION_EXPONENT = 0.7
# Use a low quantile as the lower bound, because the minimum comes from faulty sensors.
_LOWER_BOUND_QUANTILE = 0.02
_BINS_PER_LOG_UNIT = 100
_FALLBACK_FIT = LinearFit(
    intercept=float(CATEGORY_BOUNDS["Good"]), weights={}, rmse=float("nan")
)


def fit_aqi_model(train_df: DataFrame) -> tuple[dict[str, Column], LinearFit]:
    """Regress ``us_aqi`` on features of the six concentrations; return the features and the fit."""
    lower_bounds = _estimate_ratio_lower_bounds(train_df)
    max_sub_index = greatest(
        *(
            F.pow(name, _CONCENTRATION_EXPONENT) * lower_bounds.get(name, 0.0)
            for name in POLLUTANTS
        )
    )
    features = {
        "highest": max_sub_index,
        "root_highest": sqrt(max_sub_index),
        **{f"root_{name}": sqrt(name) for name in POLLUTANTS},
    }
    fit = fit_linear(train_df.withColumns(features), list(features), "us_aqi")
    if fit is None:
        log.warning(
            "no reading can be learnt from; every estimate is %g",
            _FALLBACK_FIT.intercept,
        )
    return features, fit or _FALLBACK_FIT


def impute_aqi(
    readings: DataFrame, test_start_date: date = TEST_START_DATE
) -> DataFrame:
    """Predict the AQI of complete readings that have a null AQI or are in the holdout set."""
    complete_readings = readings.filter(
        " AND ".join(f"{name} >= 0" for name in POLLUTANTS)
    )
    is_holdout = col("observed_at").cast("date") >= test_start_date
    features, fit = fit_aqi_model(
        complete_readings.filter(~is_holdout & is_valid_aqi(col("us_aqi")))
    )
    estimate = clamp(fit.prediction(), AQI_MIN, AQI_MAX).alias("estimated_us_aqi")
    scoring_df = complete_readings.filter(
        is_holdout | col("us_aqi").isNull()
    ).withColumns(features)
    return scoring_df.select("city_id", "station_id", "observed_at", "us_aqi", estimate)


def _estimate_ratio_lower_bounds(train_df: DataFrame) -> dict[str, float]:
    """Estimate a low quantile of the ratio of AQI to power-transformed concentration per pollutant.

    Uses a histogram rather than a sketch so that the result does not depend on row order.
    """
    log_ratios = (
        F.log("us_aqi") - _CONCENTRATION_EXPONENT * F.log(name) for name in POLLUTANTS
    )
    bins = array(*(floor(ratio * _BINS_PER_LOG_UNIT) for ratio in log_ratios))
    long_form = train_df.select(posexplode(bins).alias("place", "step")).dropna()
    pollutant_window = Window.partitionBy("place")
    cdf = F.sum("count").over(pollutant_window.orderBy("step")) / F.sum("count").over(
        pollutant_window
    )
    histogram = long_form.groupBy("place", "step").count().withColumn("share", cdf)
    candidate_bins = histogram.filter(col("share") >= _LOWER_BOUND_QUANTILE).groupBy(
        "place"
    )
    lower_bounds = candidate_bins.agg(exp(F.min("step") / _BINS_PER_LOG_UNIT)).collect()
    return {POLLUTANTS[index]: bound for index, bound in lower_bounds}


def aqi_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AQI estimates for readings without one, and for the holdout period as validation."""
    return impute_aqi(read_readings(spark, data_dir))
