"""Test models against a reference computation where available, otherwise by held-out accuracy."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, lit, pmod, sqrt, when, xxhash64

from hazeline import queries
from hazeline.operators.kmeans import fit_centroids
from hazeline.plans.models import (
    imputation,
    next_day,
    reconstruction,
    station_bias,
    trend,
)
from hazeline.plans.models.station_profiles import (
    cluster_profiles,
    build_daily_profiles,
)
from hazeline.plans.warehouse.marts import read_daily_aqi
from hazeline.plans.warehouse.staging import read_readings
from hazeline.schemas import POLLUTANTS
from hazeline.sources.dataset import read_table
from hazeline.storage import checkpoint_rows
from tests.builders import reading, collect_sorted_rows, make_staged_readings
from tests.comparison import assert_same_rows, run_reference_sql

KEY = ["city_id", "observed_at"]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def mart(spark, sample_dir) -> DataFrame:
    return checkpoint_rows(read_daily_aqi(spark, sample_dir))


def load_valid_daily_aqi(data_dir: str) -> pd.DataFrame:
    return (
        run_reference_sql("mart_daily_aqi", data_dir)
        .to_pandas()
        .query("0 <= us_aqi <= 500")
    )


def root_mean_square(errors: pd.Series) -> float:
    return np.sqrt(np.mean(errors**2))


def test_constant_series_has_zero_trend_and_short_series_is_skipped(spark):
    daily_df = spark.range(729).selectExpr(
        "id DIV 365 AS city_id",
        "date_add('2022-05-01', int(id)) AS observed_at",
        "70.1D AS us_aqi",
    )
    assert collect_sorted_rows(trend.fit_trends(daily_df)) == [
        pytest.approx((0, 365, 70.1, 0, 0, 0), abs=1e-9)
    ]


def test_warnings_beat_persistence_baseline_and_are_calibrated(spark, sample_dir):
    result = queries.unhealthy_day_warning(spark, sample_dir).toPandas()
    assert result.probability.between(0, 1).all()
    baseline_brier_score = np.mean(result.over_100 != result.previous_over_100)
    assert (
        np.mean((result.probability - result.over_100) ** 2)
        < 0.8 * baseline_brier_score
    )
    assert result.probability.mean() == pytest.approx(result.over_100.mean(), abs=0.03)


@pytest.mark.parametrize(
    "model", [next_day.forecast_aqi, next_day.warn_of_polluted_days]
)
def test_predictions_have_no_same_day_or_future_data_leakage(mart, model):
    day = col("observed_at")
    us_aqi = col("us_aqi")
    perturbed_df = mart.withColumn(
        "us_aqi", when(day >= date(2024, 12, 1), 500 - us_aqi).otherwise(us_aqi)
    )
    results = [model(df).where(day == date(2024, 12, 1)) for df in (mart, perturbed_df)]
    assert not results[0].isEmpty()
    assert_same_rows(*(result.select(*KEY, result.columns[-1]) for result in results))


def test_forecast_falls_back_to_persistence_without_training_data(mart, caplog):
    result = next_day.forecast_aqi(mart, test_from=date(1900, 1, 1)).toPandas()
    assert (result.predicted_us_aqi == result.previous_us_aqi).all()
    warnings = next_day.warn_of_polluted_days(
        mart, test_from=date(1900, 1, 1)
    ).toPandas()
    assert warnings.probability.between(0, 1).all()
    assert "forecasts repeat the day before" in caplog.text


@pytest.mark.parametrize("training_rows", [10, 99, 100])
def test_forecast_rmse_decreases_with_training_set_size(spark, training_rows):
    daily_df = spark.range(-training_rows - 1, 1200).selectExpr(
        "1L AS city_id",
        "date_add('2024-12-01', int(id)) AS observed_at",
        "40D + 80 * (id & 1) AS us_aqi",
    )
    result = next_day.forecast_aqi(daily_df).toPandas()
    rmse = root_mean_square(result.us_aqi - result.predicted_us_aqi)
    assert rmse < 5 / training_rows * root_mean_square(
        result.us_aqi - result.previous_us_aqi
    )


def test_imputation_logs_fallback_without_training_data(spark, caplog):
    imputation.fit_aqi_model(make_staged_readings(spark, []))
    assert "every estimate is 50" in caplog.text


def test_kmeans_logs_non_convergence(spark, caplog):
    points_df = spark.range(20).select(array(sqrt("id")).alias("point"))
    assert len(fit_centroids(points_df, "point", 2, starts=1, max_passes=1)) == 2
    assert "did not converge in 1 passes" in caplog.text


def test_imputation_covers_complete_readings_held_out_or_missing_aqi(spark, data_dir):
    readings = run_reference_sql("stg_hourly", data_dir).to_pandas()
    complete = readings[(readings[list(POLLUTANTS)] >= 0).all(axis=1)]
    result = queries.aqi_imputation_model(spark, data_dir).toPandas()
    assert len(result) == np.sum(
        complete.us_aqi.isna() | (complete.observed_at >= "2025-03-10")
    )
    assert result.estimated_us_aqi.between(0, 500).all()


def test_imputation_beats_mean_baseline(spark, sample_dir):
    estimates = queries.aqi_imputation_model(spark, sample_dir).toPandas()
    held_out = estimates.query("0 <= us_aqi <= 500")
    mae = np.mean(np.abs(held_out.us_aqi - held_out.estimated_us_aqi))
    assert mae < 0.3 * np.mean(np.abs(held_out.us_aqi - held_out.us_aqi.mean()))


@pytest.mark.parametrize("known", [[], [30.0]])
def test_imputation_handles_zero_or_one_training_row(spark, known):
    zero_levels = dict.fromkeys(POLLUTANTS, 0.0)
    rows = [
        reading("2025-03-01T00:00", us_aqi=us_aqi, **zero_levels)
        for us_aqi in [*known, None]
    ]
    estimates_df = imputation.impute_aqi(make_staged_readings(spark, rows))
    assert collect_sorted_rows(estimates_df, "estimated_us_aqi") == [
        (known[0] if known else 50,)
    ]


def test_station_bias_matches_reference_for_cities_exceeding_task_limit(
    spark, awkward_dir
):
    bias_df = station_bias.fit_station_bias(
        read_readings(spark, awkward_dir), readings_per_task=200
    )
    assert_same_rows(bias_df, run_reference_sql("station_bias_fit", awkward_dir))


def test_stations_are_assigned_to_nearest_centroid(spark, data_dir):
    readings = run_reference_sql("stg_hourly", data_dir).to_pandas().query("pm2_5 > 0")
    means = readings.groupby(["station_id", readings.observed_at.dt.hour]).pm2_5.mean()
    means = means.unstack().dropna()
    profiles = means.div(means.mean(axis=1), axis=0)

    result = (
        queries.station_profile_clusters(spark, data_dir)
        .orderBy("station_id")
        .toPandas()
    )
    assert result.station_id.tolist() == profiles.index.tolist()
    assert result.peak_hour.tolist() == profiles.round(6).idxmax(axis=1).tolist()
    centroids = profiles.groupby(result.cluster.values).mean().values
    distances = np.linalg.norm(profiles.values[:, None] - centroids, axis=2)
    np.testing.assert_allclose(result.distance, distances.min(axis=1), atol=1e-9)
    if len(result) >= 50:
        assert set(result.cluster) == {0, 1, 2, 3}
        assert np.sum(result.distance**2) < 0.1 * np.sum(
            (profiles - profiles.mean()).values ** 2
        )


def test_identical_profiles_form_one_cluster(spark):
    rows = [
        reading(f"2025-03-01T{hour:02}:00", station_id=station, pm2_5=station)
        for station in (1, 2, 4)
        for hour in range(24)
    ]
    clustered_df = cluster_profiles(
        build_daily_profiles(make_staged_readings(spark, rows[:-1]))
    )
    assert collect_sorted_rows(clustered_df) == [(1, 0, 0, 0), (2, 0, 0, 0)]


def test_held_out_weeks_are_reconstructed_with_calibrated_intervals(
    spark, sample_dir, mart
):
    daily_df = trend.filter_valid_days(mart)
    cities_df = read_table(spark, sample_dir, "cities")
    in_gap = col("observed_at").between(date(2024, 11, 25), date(2024, 12, 29))
    folds = []
    for fold in (0, 1):
        is_held_out = in_gap & (pmod(xxhash64("city_id"), lit(2)) == fold)
        train_df = daily_df.where(~is_held_out)
        test_df = daily_df.where(is_held_out)
        city_means_df = train_df.groupBy("city_id").agg(
            avg("us_aqi").alias("city_mean")
        )
        estimates_df = reconstruction.estimate_missing_days(
            train_df, test_df, cities_df
        )
        folds.append(
            estimates_df.join(test_df, KEY).join(city_means_df, "city_id").toPandas()
        )
    result = pd.concat(folds, ignore_index=True)

    errors = result[["estimated_us_aqi", "seasonal_us_aqi", "city_mean"]].sub(
        result.us_aqi, axis=0
    )
    assert len(result) > 200
    assert errors.abs().mean().is_monotonic_increasing
    assert (
        0.82
        < result.us_aqi.between(result.lower_us_aqi, result.upper_us_aqi).mean()
        < 0.97
    )


def test_every_day_between_archive_and_feed_is_reconstructed(spark, data_dir):
    archive = (
        run_reference_sql("stg_historical", data_dir)
        .to_pandas()
        .query("0 <= us_aqi <= 500")
    )
    feed = run_reference_sql("stg_hourly", data_dir).to_pandas()
    archive_ends = archive.groupby("city_id").observed_at.max()
    feed_starts = feed.groupby("city_id").observed_at.min()
    expected = [
        (city, day.date())
        for city in sorted(archive_ends.index.intersection(feed_starts.index))
        for day in pd.date_range(archive_ends[city], feed_starts[city].date())[1:-1]
    ]
    result = queries.coverage_gap_reconstruction(spark, data_dir)
    assert expected and collect_sorted_rows(result, *KEY) == expected
    in_bounds = (
        "0 <= lower_us_aqi AND estimated_us_aqi BETWEEN lower_us_aqi AND upper_us_aqi"
    )
    assert result.where(f"{in_bounds} AND upper_us_aqi <= 500").count() == len(expected)
