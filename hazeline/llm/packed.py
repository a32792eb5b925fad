"""Shuffle compressed NumPy arrays between partitions for token-level processing of a corpus.

Shuffling a token costs about twenty bytes as a Spark row, but only a few in a compressed array.
Each row therefore batches all the data from one ``sender`` to one destination partition, ``part``.
A job is a sequence of steps, each reading a partition's rows and emitting rows for other partitions.
"""

import marshal
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from hazeline.storage import ManagedFolder, get_shared_folder

SCHEMA = (
    "part long, sender long, kind string, arrays binary, totals map<string, double>"
)
_ARROW_SCHEMA = pa.schema(
    {
        "part": pa.int64(),
        "sender": pa.int64(),
        "kind": pa.string(),
        "arrays": pa.binary(),
        "totals": pa.map_(pa.string(), pa.float64()),
    }
)
# Each row holds megabytes of already compressed data, so flush row groups every few rows.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
    "parquet.enable.dictionary": "false",
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Arrays = dict[str, np.ndarray]
# The arrays a partition received from one table, keyed and ordered by sender.
Inbox = dict[int, Arrays]


class Message(NamedTuple):
    """Arrays sent to a partition. `totals` are counters that Spark can sum without unpacking."""

    part: int
    kind: str
    arrays: Arrays
    totals: Mapping[str, float] | None = None


def pack(arrays: Arrays) -> bytes:
    """Compress each byte plane separately, since most barely vary for small or sorted values."""
    codec, packed = pa.Codec("zstd", 3), {}
    for name, values in arrays.items():
        planes = (
            np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
        )
        if values.dtype.kind in "iu" and len(values) and values.min() >= 0:
            planes = planes[: (int(values.max()).bit_length() + 7) // 8]
        frames = [
            codec.compress(plane.tobytes(), asbytes=True)
            for plane in map(np.copy, planes)
        ]
        packed[name] = values.dtype.str, len(values), frames
    return marshal.dumps(packed)


def unpack(packed: bytes) -> Arrays:
    codec, arrays = pa.Codec("zstd"), {}
    for name, (dtype, length, frames) in marshal.loads(packed).items():
        values = arrays[name] = np.zeros(length, dtype)
        planes = values.view(np.uint8).reshape(-1, values.itemsize).T
        for plane, frame in zip(planes, frames):
            plane[:] = np.frombuffer(codec.decompress(frame, length), np.uint8)
    return arrays


def to_record_batch(messages: Iterable[Message], sender: int) -> pa.RecordBatch:
    rows = [
        {**msg._asdict(), "sender": sender, "arrays": pack(msg.arrays)}
        for msg in messages
    ]
    return pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)


def split_by_partition(
    keys: np.ndarray, n_partitions: int
) -> Iterator[tuple[int, slice]]:
    """Yield each non-empty partition's slice of sorted 64-bit hashes, using equal hash ranges."""
    partition_ids = (keys >> np.uint64(32)) * np.uint64(n_partitions) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(partition_ids.view(np.int64), prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(keys)]):
        yield int(partition_ids[start]), slice(start, end)


def concat_from_inbox(inbox: Inbox, name: str) -> np.ndarray:
    """Pop and concatenate the named array in sender order, so responses align with sorted keys."""
    return np.concatenate([arrays.pop(name) for arrays in inbox.values()])


def map_rows(df: DataFrame, step: Callable[[Arrays], Iterable[Message]]) -> DataFrame:
    """Apply `step` to every row without a shuffle."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition_id, packed in zip(
                batch["part"], batch["arrays"], strict=True
            ):
                yield to_record_batch(
                    step(unpack(packed.as_py())), partition_id.as_py()
                )

    return df.select("part", "arrays").mapInArrow(process_batches, SCHEMA)


def map_partitions(
    tables: list[DataFrame], step: Callable, schema: str | None = None
) -> DataFrame:
    """Call ``step(partition_id, *inboxes)`` on every partition, with one `Inbox` per table.

    The step yields messages or, if `schema` is given, returns an Arrow table with that schema.
    """

    def process_partition(key: tuple, rows: pa.Table) -> pa.Table:
        inboxes: list[Inbox] = [{} for _ in range(n_tables)]
        row_keys = zip(
            rows["table"].to_pylist(), rows["sender"].to_pylist(), range(len(rows))
        )
        for table_idx, sender, row_idx in sorted(row_keys):
            inboxes[table_idx][sender] = unpack(rows["arrays"][row_idx].as_py())
        result = step(partition_id := key[0].as_py(), *inboxes)
        return result if schema else pa.table(to_record_batch(result, partition_id))

    n_tables = len(tables)
    tagged_dfs = (
        table.select("part", "sender", "arrays", lit(table_idx).alias("table"))
        for table_idx, table in enumerate(tables)
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("part")
        .applyInArrow(process_partition, schema or SCHEMA)
    )


def filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    return df.filter(col("kind") == kind)


def totals(df: DataFrame) -> Counter:
    """Sum the `totals` counters across all rows, by name."""
    sums = df.select(explode("totals")).groupBy("key").agg(F.sum("value"))
    return Counter(dict(sums.collect()))


class Workspace(AbstractContextManager):
    """Stores a job's intermediate tables in the shared folder and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame, ManagedFolder] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame and read it back to truncate its lineage."""
        folder = ManagedFolder(self._spark, f"{get_shared_folder(self._spark)}/steps")
        with _shuffle_cleanup(self._spark):
            df.write.options(**_LARGE_ROW_WRITE_OPTIONS).mode("append").parquet(
                folder.path
            )
        table = self._spark.read.schema(df.schema).parquet(folder.path)
        self._folders[table] = folder
        return table

    def run(self, step: Callable, *tables: DataFrame) -> DataFrame:
        return self.store(map_partitions(list(tables), step))

    def discard(self, *tables: DataFrame) -> None:
        for table in tables:
            self._folders.pop(table).remove()

    def __exit__(self, *_: object) -> None:
        self.discard(*self._folders)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable eager cleanup of shuffle files, which otherwise stay on disk until garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
