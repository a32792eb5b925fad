"""Streaming monitors for unhealthy AQI alerts, feed outages and seasonal norm exceedances.

State is stored in the output tables. Spark's session windows require a watermark, which would drop
late readings; here an arbitrarily late reading can still extend a session or merge two sessions.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lead, month
from pyspark.sql.streaming import StreamingQuery

from hazeline.frames import cached
from hazeline.functions.aqi import UNHEALTHY_THRESHOLD
from hazeline.functions.times import (
    HOURS_PER_DAY,
    hour_number,
    seconds_between,
    utc_hour_number,
)
from hazeline.operators.keyed import null_safe_join
from hazeline.operators.order_statistics import (
    nearest_rank,
    value_counts,
    values_at_ranks,
)
from hazeline.operators.spells import build_partial_spells, merge_spells, spell_deadline
from hazeline.plans.quality.freshness import WARN_AFTER_HOURS, freshness_status
from hazeline.plans.warehouse import staging
from hazeline.sources.parquet_table import ParquetTable
from hazeline.storage import checkpoint_rows
from hazeline.streaming.runner import (
    REPLAY_SLICES,
    Target,
    is_batch_applied,
    make_merge_writer,
    replay_silver,
)

ALERT_GAP_HOURS = 2
NORM_PERCENTILE = 90


def start_alerts(silver_df: DataFrame, target: Target) -> StreamingQuery:
    """Maintain one alert per city and session of unhealthy readings at most two hours apart."""
    unhealthy_df = staging.HOURLY.apply(silver_df).filter(
        col("us_aqi") > UNHEALTHY_THRESHOLD
    )
    events = unhealthy_df.selectExpr("city_id", "observed_at AS at", "us_aqi AS value")
    table = _alert_session_table(
        silver_df.sparkSession, target.table_path, "timestamp_ntz"
    )
    return target.start(events, partial(_merge_alert_sessions, table, ALERT_GAP_HOURS))


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Return all alerts, including open ones, as of the latest `start_alerts` micro-batch."""
    sessions = _alert_session_table(spark, path, "timestamp_ntz").read()
    return sessions.selectExpr(
        "city_id",
        "first_at AS started_at",
        "last_at AS last_seen_at",
        "events AS readings",
        "peak AS peak_us_aqi",
    )


def start_feed_monitor(silver_df: DataFrame, target: Target) -> StreamingQuery:
    """Record the sessions in which each city's feed was fresh. Every row counts as an ingestion."""
    events = silver_df.selectExpr(
        "city_id", "ingested_at AS at", "double(NULL) AS value"
    )
    table = _alert_session_table(silver_df.sparkSession, target.table_path, "timestamp")
    return target.start(events, partial(_merge_alert_sessions, table, WARN_AFTER_HOURS))


def read_silences(spark: SparkSession, path: str) -> DataFrame:
    """Return the feed outages between the sessions recorded by `start_feed_monitor`.

    An ongoing outage is measured up to the latest ingestion across all cities, not wall-clock time.
    """
    sessions = _alert_session_table(spark, path, "timestamp").read()
    resumed_at = lead("first_at").over(
        Window.partitionBy("city_id").orderBy("first_at")
    )
    gaps = sessions.select(
        "city_id", col("last_at").alias("silent_from"), resumed_at.alias("resumed_at")
    )
    gap_end = coalesce("resumed_at", sessions.agg(F.max("last_at")).scalar())
    duration_df = gaps.withColumn(
        "silent_seconds", seconds_between(col("silent_from"), gap_end)
    )
    status_df = duration_df.withColumn(
        "status", freshness_status(col("silent_seconds"))
    )
    return status_df.filter(col("status") != "pass")


def compute_monthly_norms(
    archive_df: DataFrame, percentile: int = NORM_PERCENTILE
) -> DataFrame:
    """Compute an exact percentile of archived PM2.5 for each city and month of the year."""
    keys = ("city_id", "month")
    daily_df = archive_df.filter(col("pm2_5") >= 0).withColumn(
        "month", month("observed_at")
    )
    ranks = {"norm_pm2_5": nearest_rank(percentile)}
    counts = value_counts(daily_df, keys, "pm2_5")
    return values_at_ranks(counts, keys, "pm2_5", ranks).drop("value_count")


def start_excess(
    silver_df: DataFrame, target: Target, norms: DataFrame
) -> StreamingQuery:
    """Count PM2.5 readings per city and day that exceed the norm from `compute_monthly_norms`.

    The norms are joined in each micro-batch, after pre-aggregating equal readings. A stream-static
    join would send all of a hot city's readings to one task once the norms are too big to broadcast.
    """
    table = _exceedance_table(silver_df.sparkSession, target.table_path)
    keys = ("city_id", "observed_on")
    readings = staging.HOURLY.apply(silver_df).filter(col("pm2_5") >= 0)
    pm25_df = readings.select(
        "city_id", col("observed_at").cast("date").alias(keys[1]), "pm2_5"
    )
    merge_batch = make_merge_writer(table, _sum_exceedance_totals)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = value_counts(batch_df, keys, "pm2_5").withColumn(
            "month", month("observed_on")
        )
        exceeds_norm = (col("pm2_5") > col("norm_pm2_5")).cast("int")
        exceedance_df = counts.join(norms, ["city_id", "month"], "left").withColumns(
            {"readings": col("copies"), "readings_over": col("copies") * exceeds_norm}
        )
        merge_batch(exceedance_df, batch_id)

    return target.start(pm25_df, write_batch)


def read_excess(spark: SparkSession, path: str) -> DataFrame:
    """Return the daily exceedance counts as of the latest `start_excess` micro-batch."""
    return _exceedance_table(spark, path).read()


def _alert_session_table(
    spark: SparkSession, path: str, time_type: str
) -> ParquetTable:
    schema = (
        f"city_id bigint, first_at {time_type}, last_at {time_type}, events bigint, peak double, "
        "last_week int"
    )
    return ParquetTable(spark, path, schema, partition_by="last_week")


def _merge_alert_sessions(
    table: ParquetTable, gap_hours: int, events: DataFrame, batch_id: int
) -> None:
    """Merge a micro-batch's events into the stored sessions within `gap_hours` of them.

    Sessions are partitioned by the week in which they end, so older partitions are pruned.
    """
    if is_batch_applied(table, batch_id):
        return
    to_hour = (
        utc_hour_number if dict(events.dtypes)["at"] == "timestamp" else hour_number
    )

    def to_week(hour: Column) -> Column:
        return floor(hour / (7 * HOURS_PER_DAY)).cast("int")

    with cached(build_partial_spells(events, "city_id", gap_hours)) as new_sessions:
        first_week = new_sessions.agg(
            to_week(to_hour(F.min("first_at")) - gap_hours)
        ).first()[0]
        if first_week is None:
            return
        weeks = [week for week in table.partitions() if int(week) >= first_week]
        recent_sessions = table.read_partitions(weeks)
        batch_bounds = new_sessions.groupBy("city_id").agg(
            F.min("first_at").alias("earliest"), F.max("last_at").alias("latest")
        )
        ends_in_range = spell_deadline(col("last_at"), gap_hours) >= col("earliest")
        starts_in_range = spell_deadline(col("latest"), gap_hours) >= col("first_at")
        candidates = null_safe_join(recent_sessions, batch_bounds, ["city_id"]).filter(
            ends_in_range & starts_in_range
        )
        with cached(candidates) as existing_sessions:
            partial_sessions = existing_sessions.select(
                *new_sessions.columns
            ).unionByName(new_sessions)
            merged_df = merge_spells(partial_sessions, "city_id", gap_hours)
            with cached(
                merged_df.withColumn("last_week", to_week(to_hour(col("last_at"))))
            ) as sessions:
                table.upsert(
                    sessions,
                    ("city_id", "first_at"),
                    existing_sessions,
                    {"batch_id": batch_id},
                )


def _exceedance_table(spark: SparkSession, path: str) -> ParquetTable:
    schema = "city_id bigint, observed_on date, readings bigint, norm_pm2_5 double, readings_over bigint"
    return ParquetTable(spark, path, schema, partition_by="observed_on")


def _sum_exceedance_totals(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy("city_id", "observed_on").agg(
        F.sum("readings").alias("readings"),
        F.max("norm_pm2_5").alias("norm_pm2_5"),
        F.sum("readings_over").alias("readings_over"),
    )


def stream_aqi_alerts(
    spark: SparkSession, data_dir: str, num_slices: int = REPLAY_SLICES
) -> DataFrame:
    """Replay all readings and return the alerts for an AQI above 150."""
    path = replay_silver(
        spark, data_dir, ("city_id", "timestamp", "us_aqi"), start_alerts, num_slices
    )
    return read_alerts(spark, path)


def stream_feed_silences(
    spark: SparkSession, data_dir: str, num_slices: int = REPLAY_SLICES
) -> DataFrame:
    """Replay all readings and return each city's feed outages longer than two hours."""
    path = replay_silver(
        spark, data_dir, ("city_id", "ingested_at"), start_feed_monitor, num_slices
    )
    return read_silences(spark, path)


def stream_seasonal_excess(
    spark: SparkSession, data_dir: str, num_slices: int = REPLAY_SLICES
) -> DataFrame:
    """Return the number of PM2.5 readings above the archive's monthly norm per city and day."""
    norms = checkpoint_rows(
        compute_monthly_norms(staging.read_archive_days(spark, data_dir))
    )
    start_query = partial(start_excess, norms=norms)
    path = replay_silver(
        spark, data_dir, ("city_id", "timestamp", "pm2_5"), start_query, num_slices
    )
    return read_excess(spark, path)
