"""Helpers for streaming into a table and replaying a stored table as a stream."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    raise_error,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from hazeline import storage
from hazeline.errors import SourceRewrittenError
from hazeline.frames import cached
from hazeline.plans.warehouse import staging
from hazeline.schemas import HOURLY_SILVER
from hazeline.sources.dataset import read_table
from hazeline.sources.parquet_table import ParquetTable
from hazeline.sources.silver import hourly_silver

FILES_PER_BATCH = 10_000
REPLAY_SLICES = 3
# By default Spark silently skips files modified over a week before the newest one, which can drop
# restored files. Silver has a small number of large files, so tracking every file name is cheap.
_MAX_FILE_AGE = "36500d"

BatchWriter = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Target:
    """A stream's output table and checkpoint location, which must be managed as a pair.

    If `every` is a trigger interval such as ``"5 minutes"``, the query keeps running. Otherwise it
    processes the available data and stops, and the next run resumes from the checkpoint.
    """

    table_path: str
    checkpoint: str
    every: str | None = None

    @classmethod
    def inside(cls, base_dir: str, every: str | None = None) -> "Target":
        return cls(f"{base_dir}/table", f"{base_dir}/checkpoint", every)

    def start(self, stream_df: DataFrame, write_batch: BatchWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream_df.writeStream.trigger(**trigger).foreachBatch(write_batch)
        return writer.option("checkpointLocation", self.checkpoint).start()


def is_batch_applied(table: ParquetTable, batch_id: int) -> bool:
    """Return whether this batch was already applied to a table whose writes record ``batch_id``.

    Spark replays the last micro-batch if the query stopped before committing it. Writers that
    update running totals must detect this to stay idempotent.
    """
    table.recover()
    return table.notes().get("batch_id") == batch_id


def make_merge_writer(
    table: ParquetTable, aggregate: Callable[[DataFrame], DataFrame]
) -> BatchWriter:
    """Return a writer that aggregates each micro-batch and merges it into the affected partitions.

    The table is the stream's only state. A batch reads no other partitions, so its cost does not
    grow with history, and readings can arrive arbitrarily late.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(table, batch_id):
            return
        with cached(aggregate(batch_df)) as updates:
            partitions = table.partitions_of(updates)
            combined_df = (
                table.read_partitions(partitions)
                .select(*updates.columns)
                .unionByName(updates)
            )
            table.replace_partitions(
                aggregate(combined_df), partitions, {"batch_id": batch_id}
            )

    return write_batch


def stream_silver(
    spark: SparkSession,
    path: str,
    target: Target,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read hourly silver as a stream, in file arrival order, for the query writing to `target`.

    A stream cannot retract rows it has already aggregated. If silver is revised after the first
    run, the query fails and must be restarted with a new target.
    """
    revision = hourly_silver(spark, path).revisions().latest
    error_msg = f"{path} was revised after the stream into {target.table_path} began; start it anew"
    metadata_path = f"{target.checkpoint}/silver.json"
    initial_metadata = storage.read_json(spark, metadata_path)
    if initial_metadata is None:
        storage.write_json(spark, metadata_path, {"revision": revision})
    elif initial_metadata["revision"] != revision:
        raise SourceRewrittenError(error_msg)
    reader = spark.readStream.schema(f"{HOURLY_SILVER}, revision bigint")
    df = reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    ).parquet(path)
    revision_check = when(col("revision") > revision, raise_error(error_msg)).otherwise(
        True
    )
    return df.filter(revision_check).drop("revision")


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, num_slices: int = REPLAY_SLICES
) -> Iterator[DataFrame]:
    """Split the rows into equal-width arrival time intervals and yield them earliest first."""
    first, last = df.agg(
        unix_micros(F.min(arrival_col)), unix_micros(F.max(arrival_col))
    ).first()
    if first is None:
        return
    interval = (last - first) // num_slices + 1
    for start in range(first, last + 1, interval):
        bounds = (
            timestamp_micros(lit(micros)) for micros in (start, start + interval - 1)
        )
        yield df.filter(col(arrival_col).between(*bounds))


def replay_silver(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    start_query: Callable[[DataFrame, Target], StreamingQuery],
    num_slices: int = REPLAY_SLICES,
) -> str:
    """Replay a dataset's hourly silver in ingestion order and return the output table path.

    The query stops after each slice and resumes from its checkpoint for the next. Only the
    `columns` that it reads are copied.
    """
    root = storage.new_scratch_path(spark, "stream")
    target = Target.inside(root)
    input_dir = f"{root}/inbox"
    silver_df = read_table(spark, data_dir, staging.HOURLY.source)
    for slice_df in split_by_arrival_time(silver_df, "ingested_at", num_slices):
        slice_df.select(*columns).write.mode("append").parquet(input_dir)
        start_query(stream_silver(spark, input_dir, target), target).awaitTermination()
    return target.table_path
