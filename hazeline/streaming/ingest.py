"""Append-only streams for bronze-to-silver ingestion and deduplication of silver readings.

Both are stateless and deduplicate against their target table, so batch retries are idempotent.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from hazeline.frames import cached
from hazeline.plans.ingest.hourly import to_readings, load_readings
from hazeline.plans.warehouse import staging
from hazeline.schemas import MEASURES, RUN_KEY, columns_ddl
from hazeline.sources import arrivals, bronze
from hazeline.sources.dataset import read_table
from hazeline.sources.parquet_table import ParquetTable
from hazeline.sources.silver import READING_COLUMNS, hourly_silver
from hazeline.storage import new_scratch_path
from hazeline.streaming.runner import (
    REPLAY_SLICES,
    Target,
    split_by_arrival_time,
    replay_silver,
)

log = logging.getLogger(__name__)

_REJECTION_COLUMNS = ("file", "file_id", "station_id", *RUN_KEY, "reason")
_DEDUP_COLUMNS = ("city_id", "station_id", "observed_at", *MEASURES)


def start_ingest(
    spark: SparkSession,
    queue_path: str,
    target: Target,
    rejected_path: str,
    default_ids: dict[str, int] | None = None,
) -> StreamingQuery:
    """Start a stream that appends records from enqueued bronze files to silver exactly once.

    Uploads that are unreadable or have a null AQI are recorded under `rejected_path` instead.
    """
    silver = hourly_silver(spark, target.table_path)
    reason = when(~col("readable"), "unreadable").when(
        col("us_aqi").isNull(), "aqi_null"
    )

    def write_batch(enqueued_files: DataFrame, batch_id: int) -> None:
        # Safe to collect: the queue limits each batch to 10,000 file names.
        files = {file for (file,) in enqueued_files.collect()}
        records = bronze.read_records(
            spark, set(map(bronze.run_folder_of, files)), only=files
        )
        with cached(
            records.fillna(default_ids or {}).withColumn("reason", reason)
        ) as batch:
            reason_counts = dict(batch.groupBy("reason").count().collect())
            if reason_counts.pop(None, 0) or (reason_counts and silver.exists()):
                load_readings(
                    silver, to_readings(batch.filter(col("reason").isNull())), batch
                )
            if reason_counts:
                log.warning("uploads refused in batch %d: %s", batch_id, reason_counts)
                rejected = batch.dropna(subset="reason").select(*_REJECTION_COLUMNS)
                rejected.write.mode("overwrite").parquet(
                    f"{rejected_path}/batch_id={batch_id}"
                )

    return target.start(arrivals.stream_enqueued_files(spark, queue_path), write_batch)


def run_continuous_ingest(
    spark: SparkSession,
    bronze_root: str,
    target: Target,
    rejected_path: str,
    default_ids: dict[str, int] | None = None,
    poll_seconds: float = 60,
) -> None:
    """Run `start_ingest` with a dedicated queue, polling for new files until the stream stops."""
    queue_path = f"{target.checkpoint}/feed"
    arrivals.enqueue_new_files(spark, bronze_root, queue_path)
    query = start_ingest(spark, queue_path, target, rejected_path, default_ids)
    try:
        while not query.awaitTermination(poll_seconds):
            arrivals.enqueue_new_files(spark, bronze_root, queue_path)
    finally:
        query.stop()


def distinct_readings_table(spark: SparkSession, path: str) -> ParquetTable:
    schema = (
        "city_id bigint, station_id bigint, observed_at timestamp_ntz, "
        f"{columns_ddl(MEASURES, 'double')}, date date"
    )
    return ParquetTable(spark, path, schema, partition_by="date")


def start_dedup(silver_df: DataFrame, target: Target) -> StreamingQuery:
    """Start a stream that deduplicates readings, no matter how late the duplicates arrive.

    A correction counts as a new reading. ``dropDuplicates`` would copy the full history into the
    state store and shuffle every duplicate of a hot key to one task. Instead, each batch is
    deduplicated first, then checked against only the date partitions it touches.
    """
    table = distinct_readings_table(silver_df.sparkSession, target.table_path)
    partition_date = col("observed_at").cast("date").alias("date")
    readings = staging.HOURLY.apply(silver_df).select(*_DEDUP_COLUMNS, partition_date)
    return target.start(
        readings,
        lambda batch, _: table.append_missing(batch.distinct(), _DEDUP_COLUMNS),
    )


def stream_hourly_ingest(
    spark: SparkSession, data_dir: str, slices: int = REPLAY_SLICES
) -> DataFrame:
    """Replay uploads in arrival order, restarting ingest for each slice, and return silver rows."""
    root = new_scratch_path(spark, "stream")
    target = Target.inside(root)
    bronze_root = f"{root}/bronze"
    uploads = read_table(spark, data_dir, "bronze_hourly")
    for upload_slice in split_by_arrival_time(uploads, "landed_at", slices):
        bronze.write_uploads(upload_slice, bronze_root)
        run_continuous_ingest(spark, bronze_root, target, f"{root}/refused")
    return (
        hourly_silver(spark, target.table_path)
        .read()
        .select("file_id", *READING_COLUMNS)
    )


def stream_reading_dedup(
    spark: SparkSession, data_dir: str, slices: int = REPLAY_SLICES
) -> DataFrame:
    """Replay all readings as a stream, dropping duplicates from retries but keeping corrections."""
    columns = ("city_id", "station_id", "timestamp", *MEASURES)
    path = replay_silver(spark, data_dir, columns, start_dedup, slices)
    return distinct_readings_table(spark, path).read().drop("date")
