"""Streaming aggregates. Each row stores sums and counts so means can be updated incrementally."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, window
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.aqi import PARTICULATE_LIMITS, aqi_category
from hazeline.functions.numbers import non_negative, round_half_up, settled
from hazeline.operators.keyed import pick_per_key
from hazeline.plans.warehouse import staging
from hazeline.plans.warehouse.marts import AQI_DECIMALS, with_local_date
from hazeline.schemas import CITY_DAY_KEY, INDEXES
from hazeline.sources.parquet_table import ParquetTable
from hazeline.streaming.runner import (
    REPLAY_SLICES,
    Target,
    make_merge_writer,
    replay_silver,
)


def daily_aqi_table(spark: SparkSession, path: str) -> ParquetTable:
    schema = (
        "city_id bigint, observed_at date, readings bigint, us_aqi double, european_aqi double, "
        f"aqi_category string, {_totals_schema(INDEXES)}"
    )
    return ParquetTable(spark, path, schema, partition_by="observed_at")


def start_daily_aqi(silver_df: DataFrame, target: Target) -> StreamingQuery:
    """Start a stream that maintains each city's daily mean AQI values and category."""

    def aggregate(partials: DataFrame) -> DataFrame:
        daily = partials.groupBy(*CITY_DAY_KEY).agg(*_sum_totals(INDEXES))
        daily = daily.withColumns(
            {index: round_half_up(_mean(index), AQI_DECIMALS) for index in INDEXES}
        )
        return daily.withColumn("aqi_category", aqi_category(col("us_aqi")))

    readings = with_local_date(staging.HOURLY.apply(silver_df))
    partials = readings.withColumns(
        _single_reading_totals({index: col(index) for index in INDEXES})
    )
    table = daily_aqi_table(silver_df.sparkSession, target.table_path)
    return target.start(
        partials.select(*CITY_DAY_KEY, *_total_column_names(INDEXES)),
        make_merge_writer(table, aggregate),
    )


def particulates_table(spark: SparkSession, path: str) -> ParquetTable:
    schema = (
        "city_id bigint, window_start timestamp_ntz, readings bigint, mean_pm2_5 double, "
        f"mean_pm10 double, over_threshold boolean, {_totals_schema(PARTICULATE_LIMITS)}, day date"
    )
    return ParquetTable(spark, path, schema, partition_by="day")


def start_particulates(silver_df: DataFrame, target: Target) -> StreamingQuery:
    """Start a stream that maintains each city's particulate means and flags limit exceedances.

    Means are computed over a 24-hour window that slides every six hours.
    """
    limits = PARTICULATE_LIMITS

    def aggregate(partials: DataFrame) -> DataFrame:
        exceedances = (settled(_mean(name)) > limit for name, limit in limits.items())
        return (
            partials.groupBy("city_id", "window_start")
            .agg(*_sum_totals(limits))
            .withColumns({f"mean_{name}": _mean(name) for name in limits})
            .withColumn(
                "over_threshold", coalesce(reduce(or_, exceedances), lit(False))
            )
            .withColumn("day", col("window_start").cast("date"))
        )

    window_start = window("observed_at", "24 hours", "6 hours")["start"].alias(
        "window_start"
    )
    readings = staging.HOURLY.apply(silver_df)
    partials = readings.withColumns(
        _single_reading_totals({name: non_negative(col(name)) for name in limits})
    )
    table = particulates_table(silver_df.sparkSession, target.table_path)
    windowed = partials.select("city_id", window_start, *_total_column_names(limits))
    return target.start(windowed, make_merge_writer(table, aggregate))


def conditions_table(spark: SparkSession, path: str) -> ParquetTable:
    schema = (
        "station_id bigint, observed_at timestamp_ntz, ingested_at timestamp, us_aqi double, "
        "pm2_5 double, aqi_category string"
    )
    return ParquetTable(spark, path, schema)


def start_conditions(silver_df: DataFrame, target: Target) -> StreamingQuery:
    """Start a stream that maintains each station's latest reading with a non-null AQI.

    A late-arriving older reading never overwrites a newer one. The table is no larger than one
    hour of readings, and an hourly batch updates nearly every row. It is therefore unpartitioned
    and rewritten once per batch, with write parallelism determined by its size.
    """
    order_by = ("observed_at", "ingested_at", "us_aqi", "pm2_5")
    table = conditions_table(silver_df.sparkSession, target.table_path)

    def upsert(batch: DataFrame, _: int) -> None:
        candidates = table.read_for_update().select(*batch.columns).unionByName(batch)
        latest = pick_per_key(candidates, ["station_id"], order_by)
        table.rewrite(latest.withColumn("aqi_category", aqi_category(col("us_aqi"))))

    readings = staging.HOURLY.apply(silver_df).filter(col("us_aqi").isNotNull())
    return target.start(readings.select("station_id", *order_by), upsert)


def _total_column_names(measures: Iterable[str]) -> list[str]:
    return [
        "readings",
        *(f"{name}_{suffix}" for name in measures for suffix in ("sum", "count")),
    ]


def _totals_schema(measures: Iterable[str]) -> str:
    return ", ".join(f"{name}_sum double, {name}_count bigint" for name in measures)


def _single_reading_totals(values: dict[str, Column]) -> dict[str, Column]:
    """Build the partial aggregate columns (sums and counts) for a single reading."""
    return {
        "readings": lit(1),
        **{f"{name}_sum": value for name, value in values.items()},
        **{
            f"{name}_count": value.isNotNull().cast("int")
            for name, value in values.items()
        },
    }


def _sum_totals(measures: Iterable[str]) -> list[Column]:
    return [F.sum(column).alias(column) for column in _total_column_names(measures)]


def _mean(measure: str) -> Column:
    return try_divide(f"{measure}_sum", f"{measure}_count")


def stream_daily_aqi(
    spark: SparkSession, data_dir: str, slices: int = REPLAY_SLICES
) -> DataFrame:
    """Replay all readings as a stream and return the resulting daily AQI per city."""
    columns = ("city_id", "timestamp", *INDEXES)
    table = daily_aqi_table(
        spark, replay_silver(spark, data_dir, columns, start_daily_aqi, slices)
    )
    return table.read().select(*CITY_DAY_KEY, "readings", *INDEXES, "aqi_category")


def stream_sliding_particulates(
    spark: SparkSession, data_dir: str, slices: int = REPLAY_SLICES
) -> DataFrame:
    """Replay all readings as a stream and return the sliding-window particulate means."""
    columns = ("city_id", "timestamp", *PARTICULATE_LIMITS)
    path = replay_silver(spark, data_dir, columns, start_particulates, slices)
    output_columns = (
        "city_id",
        "window_start",
        "readings",
        "mean_pm2_5",
        "mean_pm10",
        "over_threshold",
    )
    return particulates_table(spark, path).read().select(*output_columns)


def stream_latest_conditions(
    spark: SparkSession, data_dir: str, slices: int = REPLAY_SLICES
) -> DataFrame:
    """Replay all readings as a stream and return the latest conditions per station."""
    columns = ("station_id", "timestamp", "ingested_at", "us_aqi", "pm2_5")
    path = replay_silver(spark, data_dir, columns, start_conditions, slices)
    return conditions_table(spark, path).read()
