"""Hourly silver maintenance: backfill after an outage, upsert corrections and compact."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, hour, lit

from hazeline import storage
from hazeline.frames import cached
from hazeline.functions.times import LOCAL_TIMESTAMP
from hazeline.operators.keyed import null_safe_join, semi_join, anti_join, pick_per_key
from hazeline.operators.skew import GroupPartitioning
from hazeline.plans.ingest.hourly import FolderReport, validate_readings
from hazeline.schemas import HOURLY_SILVER, MEASURES
from hazeline.sources import bronze
from hazeline.sources.dataset import read_path, read_table, table_path
from hazeline.sources.parquet_table import ParquetTable
from hazeline.sources.silver import (
    ORIGIN_COLUMNS,
    READING_COLUMNS,
    RECORD_KEY,
    HourlySilver,
    collect_reading_days,
    hourly_silver,
    with_ingested_at,
)

READING_KEY = ("station_id", "timestamp")


def catch_up(
    silver: HourlySilver, records_df: DataFrame, loaded_at: datetime | None = None
) -> list[FolderReport]:
    """Append the earliest version of each reading missing from silver. Existing rows never change."""
    with cached(records_df):
        readings_df, reports = validate_readings(records_df)
        with cached(_deduplicate_readings(readings_df, earliest=True)) as pending_df:
            existing_keys_df = (
                _find_stored_versions(silver, pending_df)
                .select(*READING_KEY)
                .distinct()
            )
            silver.append(
                with_ingested_at(
                    anti_join(pending_df, existing_keys_df, READING_KEY), loaded_at
                )
            )
    return reports


def merge_readings(
    silver: HourlySilver, records_df: DataFrame, loaded_at: datetime | None = None
) -> list[FolderReport]:
    """Upsert the latest delivered version of each reading, replacing all its stored versions.

    Only date partitions that gain or lose a row are rewritten. New rows have an ``action`` of
    ``replaced`` or ``inserted``. Superseded records are added to the merge log first, so that a
    later load cannot reinsert them.
    """
    with cached(records_df):
        readings_df, reports = validate_readings(records_df)
        with (
            cached(_deduplicate_readings(readings_df, earliest=False)) as updates_df,
            cached(
                _find_stored_versions(silver, updates_df).distinct()
            ) as superseded_df,
        ):
            replaced_df = superseded_df.select(
                *READING_KEY, lit("replaced").alias("action")
            ).distinct()
            changes_df = null_safe_join(
                updates_df, replaced_df, READING_KEY, "left"
            ).fillna("inserted", "action")
            incoming_keys_df = readings_df.filter(
                LOCAL_TIMESTAMP.matches("timestamp")
            ).select(*RECORD_KEY)
            existing_keys_df = superseded_df.dropna(subset="run_date").select(
                *RECORD_KEY
            )
            silver.merged_records().append_missing(
                incoming_keys_df.union(existing_keys_df), RECORD_KEY
            )
            silver.revise(
                with_ingested_at(changes_df, loaded_at), READING_KEY, superseded_df
            )
    return reports


def get_latest_readings(
    silver_df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the latest loaded version of each reading, with its version count as ``copies``.

    Ties on load time are broken by the measures, in table order. A caller that needs only the
    first few can therefore pass them as `measures` and avoid shuffling the rest.
    """
    key_cols = ("city_id", *READING_KEY)
    order_cols = ("ingested_at", *measures)
    versions_df = silver_df.filter(LOCAL_TIMESTAMP.matches("timestamp")).select(
        *key_cols, *order_cols
    )
    local_time = expr(LOCAL_TIMESTAMP.cast_sql("timestamp"))
    return (
        GroupPartitioning(versions_df, "station_id")
        .reduced(lambda df: pick_per_key(df, key_cols, order_cols, count_as="copies"))
        .withColumns({"hour": hour(local_time), "date": local_time.cast("date")})
        .select(*key_cols, *measures, "hour", "date", "ingested_at", "copies")
    )


def compact(spark: SparkSession, silver_path: str, output_dir: str) -> DataFrame:
    """Overwrite ``<output_dir>/readings`` with the latest readings, partitioned by date; return it.

    Rows without a valid timestamp cannot be deduplicated, and all go to ``<output_dir>/untimed``.
    """
    readings_path = f"{output_dir}/readings"
    untimed_path = f"{output_dir}/untimed"
    for path in (readings_path, untimed_path):
        if storage.paths_overlap(spark, path, silver_path):
            raise ValueError(f"replacing {path} would damage its source {silver_path}")
    silver_df = read_path(spark, silver_path, "raw_hourly")
    compacted = ParquetTable(
        spark, readings_path, f"{HOURLY_SILVER}, copies bigint", "date"
    )
    compacted.rewrite(get_latest_readings(silver_df))
    silver_df.filter(~LOCAL_TIMESTAMP.matches("timestamp")).write.mode(
        "overwrite"
    ).parquet(untimed_path)
    return compacted.read().select(*READING_COLUMNS, "ingested_at", "copies")


def _deduplicate_readings(readings_df: DataFrame, *, earliest: bool) -> DataFrame:
    valid_df = readings_df.filter(LOCAL_TIMESTAMP.matches("timestamp"))
    valid_df = valid_df.select(*READING_COLUMNS, *ORIGIN_COLUMNS, "landed_at")
    deduplicated_df = pick_per_key(
        valid_df, READING_KEY, ["landed_at", "file_id"], least=earliest
    )
    return deduplicated_df.drop("landed_at")


def _find_stored_versions(silver: HourlySilver, readings_df: DataFrame) -> DataFrame:
    """Return the record key and date of every stored version of the given readings."""
    silver.recover()
    silver.check_filing()
    existing_df = silver.rows_of_days(collect_reading_days(readings_df))
    return semi_join(existing_df.select(*RECORD_KEY, "date"), readings_df, READING_KEY)


def create_scratch_silver(spark: SparkSession, data_dir: str) -> HourlySilver:
    """Copy a dataset's hourly silver rows into a scratch table partitioned by date."""
    silver = hourly_silver(spark, storage.new_scratch_path(spark, "hourly-silver"))
    silver.append(read_table(spark, data_dir, "raw_hourly"))
    return silver


def hourly_silver_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of silver from the pending uploads and return the appended readings."""
    silver = create_scratch_silver(spark, data_dir)
    catch_up(silver, bronze.parse_uploads(read_table(spark, data_dir, "bronze_hourly")))
    return (
        silver.read()
        .filter(col("file_id").isNotNull())
        .select(*READING_COLUMNS, "file_id")
    )


def hourly_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending uploads into a copy of silver and return it with each row's action."""
    silver = create_scratch_silver(spark, data_dir)
    merge_readings(
        silver, bronze.parse_uploads(read_table(spark, data_dir, "bronze_hourly"))
    )
    return silver.read().select(*READING_COLUMNS, "action").fillna("kept", "action")


def hourly_silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate hourly silver to one row per reading and return the resulting table."""
    output_dir = storage.new_scratch_path(spark, "hourly-compacted")
    return compact(spark, table_path(data_dir, "raw_hourly"), output_dir)
