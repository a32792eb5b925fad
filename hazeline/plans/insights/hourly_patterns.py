"""Patterns in the hourly readings: weekly cycles, percentiles, correlations and rolling means."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    hour,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from hazeline.functions.numbers import non_negative
from hazeline.functions.times import to_epoch_minute
from hazeline.operators.order_statistics import column_quantiles, nearest_rank
from hazeline.operators.skew import GroupPartitioning
from hazeline.plans.warehouse.staging import read_readings
from hazeline.schemas import POLLUTANTS

CYCLE_MEASURES = ("us_aqi", "pm2_5", "nitrogen_dioxide", "ozone")


def compute_weekly_cycle(readings: DataFrame) -> DataFrame:
    """Compute mean values per city, weekday (1 is Monday) and local hour."""
    weekday = (F.weekday(col("observed_at").cast("date")) + 1).alias("weekday")
    return readings.groupBy("city_id", weekday, hour("observed_at").alias("hour")).agg(
        count("*").alias("readings"),
        *(
            avg(non_negative(col(name))).alias(f"mean_{name}")
            for name in CYCLE_MEASURES
        ),
    )


def compute_exact_percentiles(
    readings: DataFrame, percentiles: Sequence[int] = (50, 90, 98)
) -> DataFrame:
    """Compute exact nearest-rank percentiles (no interpolation) per city and pollutant."""
    cleaned = readings.select(
        "city_id", *(non_negative(col(n)).alias(n) for n in POLLUTANTS)
    )
    ranks = {f"p{percentile}": nearest_rank(percentile) for percentile in percentiles}
    quantiles = column_quantiles(
        cleaned, "city_id", {**ranks, "max_value": nearest_rank(100)}
    )
    return quantiles.withColumnRenamed("column_name", "pollutant")


def compute_correlations(readings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per city and pollutant pair on pairwise-complete readings."""
    pairs = list(combinations(sorted(POLLUTANTS), 2))
    pair_structs = (
        struct(lit(pair_index).alias("pair"), col(a).alias("a"), col(b).alias("b"))
        for pair_index, (a, b) in enumerate(pairs)
    )
    both_valid = (col("a") >= 0) & (col("b") >= 0)
    pair_values = readings.select("city_id", inline(array(*pair_structs))).withColumns(
        {side: when(both_valid, col(side)) for side in "ab"}
    )
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlations = pair_values.groupBy("city_id", "pair").agg(
        count("a").alias("pair_count"),
        when(
            both_vary,
            try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b")),
        ).alias("correlation"),
    )
    pair_names = lit([list(pair) for pair in pairs])[col("pair")]
    return correlations.select(
        "city_id",
        pair_names[0].alias("pollutant_a"),
        pair_names[1].alias("pollutant_b"),
        "pair_count",
        "correlation",
    )


def compute_rolling_pm2_5(readings: DataFrame, window_hours: int = 24) -> DataFrame:
    """Compute the station and city rolling mean PM2.5 for each station and reading time.

    Both windows run over per-minute aggregates, so a city's window is no larger than a station's.
    """
    city_time_key = ["city_id", "observed_at"]
    partitioning = GroupPartitioning(readings.filter(col("pm2_5") >= 0), "station_id")
    station_totals = partitioning.reduced(
        lambda df: df.groupBy("city_id", "station_id", "observed_at").agg(
            count("*").alias("count"), F.sum("pm2_5").alias("total")
        )
    )
    city_totals = (
        station_totals.repartition(partitioning.tasks, *city_time_key)
        .groupBy(*city_time_key)
        .agg(F.sum("count").alias("count"), F.sum("total").alias("total"))
        .repartition(partitioning.tasks, "city_id")
    )
    station_means = _compute_rolling_mean(
        station_totals, ["city_id", "station_id"], window_hours, "station"
    )
    city_means = _compute_rolling_mean(city_totals, ["city_id"], window_hours, "city")
    station_means, city_means = (
        df.repartition(partitioning.tasks, *city_time_key)
        for df in (station_means, city_means)
    )
    joined = station_means.join(city_means, city_time_key)
    return joined.select(*station_means.columns, "city_count", "city_mean")


def _compute_rolling_mean(
    totals: DataFrame, key_columns: Sequence[str], window_hours: int, prefix: str
) -> DataFrame:
    minute = to_epoch_minute(col("observed_at"))
    rolling_window = (
        Window.partitionBy(*key_columns)
        .orderBy("minute")
        .rangeBetween(1 - window_hours * 60, 0)
    )
    rolling_sums = {
        name: F.sum(name).over(rolling_window) for name in ("count", "total")
    }
    return (
        totals.withColumn("minute", minute)
        .withColumns(rolling_sums)
        .select(
            *key_columns,
            "observed_at",
            col("count").alias(f"{prefix}_count"),
            (col("total") / col("count")).alias(f"{prefix}_mean"),
        )
    )


def weekly_cycle_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's air quality profile by weekday and hour."""
    return compute_weekly_cycle(read_readings(spark, data_dir))


def pollutant_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of the hourly concentrations per city and pollutant."""
    return compute_exact_percentiles(read_readings(spark, data_dir))


def pollutant_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise pollutant correlations for each city."""
    return compute_correlations(read_readings(spark, data_dir))


def particulate_rolling_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station and city 24-hour rolling mean PM2.5 at each reading time."""
    return compute_rolling_pm2_5(read_readings(spark, data_dir))
