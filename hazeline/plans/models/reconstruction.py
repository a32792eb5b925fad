"""Impute missing daily AQI values for each city, with prediction intervals.

A city's daily log AQI is modelled as the sum of three components:

* seasonal: the city's level and annual harmonic. Short series shrink toward the country's harmonic;
* regional: shared weather, estimated from the mean seasonal anomaly of nearby cities that day;
* residual: an AR(1) term that decays daily, so it is informative only near the endpoints of a gap.

The neighbour weight and the residual autocorrelation are fitted on the observed days of all cities.
"""

from itertools import product
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    last,
    least,
    lit,
    regr_slope,
    regr_sxy,
    sqrt,
    stddev,
    struct,
    when,
    zeroifnull,
)

from hazeline.functions.aqi import AQI_MAX, AQI_MIN, aqi_from_log, log_aqi
from hazeline.functions.geo import AXES, grid_cell
from hazeline.functions.numbers import clamp
from hazeline.operators.series import expand_range
from hazeline.plans.insights.dashboard import with_country
from hazeline.plans.insights.regions import get_city_points
from hazeline.plans.models.trend import calendar_features, filter_valid_days
from hazeline.plans.warehouse.marts import daily_aqi
from hazeline.plans.warehouse.staging import read_archive_days, read_readings
from hazeline.schemas import CITY_DAY_KEY
from hazeline.sources.dataset import read_table
from hazeline.storage import checkpoint_rows

# Side length of a grid cube. Cities in the same or adjacent cubes are neighbours.
_NEIGHBOURHOOD_KM = 75.0
# Weight of the country's seasonal prior, in equivalent days of city data spread over the year.
_COUNTRY_PRIOR_DAYS = 60.0
_MIN_STDDEV = 0.05
_MAX_AUTOCORRELATION = 0.95


def estimate_missing_days(
    observed_days: DataFrame,
    missing_days: DataFrame,
    cities: DataFrame,
    coverage: float = 0.9,
) -> DataFrame:
    """Estimate the AQI on `missing_days` for the cities present in `observed_days`.

    The two inputs must not share any city days. ``estimated_us_aqi`` is the predictive median, and
    ``lower_us_aqi`` and ``upper_us_aqi`` bound a prediction interval with the given `coverage`.
    ``seasonal_us_aqi`` is the seasonal component alone, and ``neighbours`` counts the nearby cities
    observed that day.
    """
    observed = observed_days.select(*CITY_DAY_KEY, log_aqi(col("us_aqi")).alias("y"))
    calendar = checkpoint_rows(
        observed.unionByName(
            missing_days.select(*CITY_DAY_KEY), allowMissingColumns=True
        )
    )
    calendar = checkpoint_rows(
        _with_neighbours(_with_seasonality(calendar, cities), cities)
    )
    anomaly = col("departure")
    neighbour_anomaly = col("nearby")
    neighbour_weight = (
        calendar.agg(regr_slope(anomaly, neighbour_anomaly)).first()[0] or 0.0
    )
    regional_effect = min(max(neighbour_weight, 0.0), 1.0) * neighbour_anomaly

    residuals = _with_gap_endpoints(
        calendar.withColumn("rest", anomaly - regional_effect)
    )
    lagged_residual = when(
        datediff("observed_at", "before.observed_at") == 1, col("before.rest")
    )
    autocorr, residual_stddev = residuals.agg(
        regr_slope("rest", lagged_residual), stddev("rest")
    ).first()
    autocorr = min(max(autocorr or 0.0, 0.0), _MAX_AUTOCORRELATION)
    residual_mean, residual_var_ratio = _ar1_bridge_moments(autocorr)

    # A level fitted on few days is uncertain, and autocorrelation reduces the effective sample size.
    level_var_ratio = least(
        lit(1.0), (1 + autocorr) / (1 - autocorr) / col("known_days")
    )
    prediction_stddev = max(residual_stddev or 0.0, _MIN_STDDEV) * sqrt(
        residual_var_ratio + level_var_ratio
    )
    margin = NormalDist().inv_cdf((1 + coverage) / 2) * prediction_stddev
    log_estimate = col("season") + regional_effect + residual_mean
    estimates = {
        "estimated_us_aqi": log_estimate,
        "lower_us_aqi": log_estimate - margin,
        "upper_us_aqi": log_estimate + margin,
        "seasonal_us_aqi": col("season"),
    }
    return residuals.filter(col("rest").isNull()).select(
        *CITY_DAY_KEY,
        *(
            clamp(aqi_from_log(y), AQI_MIN, AQI_MAX).alias(name)
            for name, y in estimates.items()
        ),
        "neighbours",
    )


def find_feed_gap_days(archive_days: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the days after each city's last valid archive day and before its first live reading."""
    archive_ends = (
        filter_valid_days(archive_days)
        .groupBy("city_id")
        .agg(F.max("observed_at").alias("end"))
    )
    feed_starts = readings.groupBy("city_id").agg(
        F.min("observed_at").cast("date").alias("start")
    )
    gap_length = datediff("start", "end") - 1
    gap_days = expand_range(
        archive_ends.join(feed_starts, "city_id").filter(gap_length > 0),
        lit(1),
        gap_length,
        "step",
    )
    return gap_days.select("city_id", date_add("end", "step").alias("observed_at"))


def _with_seasonality(calendar: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the seasonal component (``season``) and, for observed days, the anomaly (``departure``)."""
    features = calendar_features()
    seasonal = (
        col("level")
        + col("sine") * features["sine"]
        + col("cosine") * features["cosine"]
    )
    return calendar.join(
        _fit_seasonality(calendar.dropna(subset="y"), cities), "city_id"
    ).select(
        *CITY_DAY_KEY,
        "known_days",
        seasonal.alias("season"),
        (col("y") - seasonal).alias("departure"),
    )


def _fit_seasonality(observed: DataFrame, cities: DataFrame) -> DataFrame:
    """Fit each city's intercept (``level``) and its ``sine`` and ``cosine`` coefficients."""
    columns = {"s": "sine", "c": "cosine", "y": "y"}
    cross_products = ("ss", "sc", "cc", "sy", "cy")
    moments = (
        observed.withColumns(calendar_features())
        .groupBy("city_id")
        .agg(
            count("*").alias("known_days"),
            *(avg(name).alias(f"mean_{name}") for name in columns.values()),
            *(regr_sxy(columns[a], columns[b]).alias(a + b) for a, b in cross_products),
        )
    )
    moments = with_country(moments, cities)
    country_moments = moments.groupBy("country").agg(
        *(F.sum(name).alias(name) for name in cross_products)
    )
    country_priors = country_moments.select(
        "country", *_fit_harmonic_ridge(lit(0.0), lit(0.0))
    )
    sine, cosine = _fit_harmonic_ridge(col("sine"), col("cosine"))
    level = col("mean_y") - sine * col("mean_sine") - cosine * col("mean_cosine")
    return moments.join(country_priors, "country").select(
        "city_id", "known_days", level.alias("level"), sine, cosine
    )


def _fit_harmonic_ridge(
    prior_sine: Column, prior_cosine: Column
) -> tuple[Column, Column]:
    """Fit the sine and cosine terms by ridge regression, using their centred sums of products."""
    penalty = _COUNTRY_PRIOR_DAYS / 2
    ss = col("ss") + penalty
    sc = col("sc")
    cc = col("cc") + penalty
    sy = col("sy") + penalty * prior_sine
    cy = col("cy") + penalty * prior_cosine
    determinant = ss * cc - sc * sc
    sine = (sy * cc - cy * sc) / determinant
    cosine = (cy * ss - sy * sc) / determinant
    return sine.alias("sine"), cosine.alias("cosine")


def _with_neighbours(calendar: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the count of observed ``neighbours`` and their mean anomaly (``nearby``).

    The mean shrinks toward zero when there are few neighbours. Anomalies are aggregated per grid
    cube and day to avoid a pairwise join between cities.
    """
    cube = grid_cell(col("point"), _NEIGHBOURHOOD_KM).alias("cube")
    city_cubes = get_city_points(cities).select("city_id", cube)
    gridded_days = calendar.join(city_cubes, "city_id", "left")
    neighbourhood_totals = (
        gridded_days.dropna(subset=["departure", "cube"])
        .groupBy("observed_at", col("cube").alias("neighbour"))
        .agg(F.sum("departure").alias("total"), count("*").alias("count"))
        .join(_find_adjacent_cubes(city_cubes), "neighbour")
        .groupBy("observed_at", "cube")
        .agg(F.sum("total").alias("total"), F.sum("count").alias("count"))
    )
    n_neighbours = zeroifnull(col("count") - col("departure").isNotNull().cast("int"))
    neighbour_sum = zeroifnull(col("total") - zeroifnull("departure"))
    return gridded_days.join(
        neighbourhood_totals, ["observed_at", "cube"], "left"
    ).select(
        *calendar.columns,
        n_neighbours.alias("neighbours"),
        (neighbour_sum / (n_neighbours + 1)).alias("nearby"),
    )


def _find_adjacent_cubes(city_cubes: DataFrame) -> DataFrame:
    """Pair each occupied ``cube`` with itself and every adjacent cube, as ``neighbour``."""
    offsets = explode(
        lit([list(offset) for offset in product((-1, 0, 1), repeat=len(AXES))])
    )
    neighbour_coords = (
        (col("cube")[axis] + col("move")[i]).alias(axis) for i, axis in enumerate(AXES)
    )
    occupied = city_cubes.select("cube").distinct()
    return occupied.withColumn("move", offsets).select(
        "cube", struct(*neighbour_coords).alias("neighbour")
    )


def _with_gap_endpoints(residuals: DataFrame) -> DataFrame:
    """Add the date and residual of the nearest observed day ``before`` and ``after`` each row."""
    observation = when(col("rest").isNotNull(), struct("observed_at", "rest"))
    window = Window.partitionBy("city_id").rowsBetween(Window.unboundedPreceding, -1)
    orderings = {"before": asc("observed_at"), "after": desc("observed_at")}
    nearest = last(observation, ignorenulls=True)
    return residuals.withColumns(
        {name: nearest.over(window.orderBy(order)) for name, order in orderings.items()}
    )


def _ar1_bridge_moments(autocorr: float) -> tuple[Column, Column]:
    """Return the mean and relative variance of an AR(1) process given a gap's observed endpoints."""
    p = zeroifnull(F.pow(lit(autocorr), datediff("observed_at", "before.observed_at")))
    q = zeroifnull(F.pow(lit(autocorr), datediff("after.observed_at", "observed_at")))
    prev_residual = zeroifnull("before.rest")
    next_residual = zeroifnull("after.rest")
    denominator = 1 - p * p * q * q
    mean = (
        p * (1 - q * q) * prev_residual + q * (1 - p * p) * next_residual
    ) / denominator
    return mean, (1 - p * p) * (1 - q * q) / denominator


def coverage_gap_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily AQI with a 90% interval for the gap between each city's archive and live feed."""
    staging_dfs = read_archive_days(spark, data_dir), read_readings(spark, data_dir)
    cities = read_table(spark, data_dir, "cities")
    return estimate_missing_days(
        filter_valid_days(daily_aqi(*staging_dfs)),
        find_feed_gap_days(*staging_dfs),
        cities,
    )
