"""Split a corpus into shards of nearly equal byte size using sample-based range partitioning.

Records are ordered by text hash and then id hash, which randomises the corpus and keeps duplicate
texts adjacent. The key space is split into ranges much smaller than a shard, at the quantiles of a
size-weighted sample. Oversized ranges are resampled and split again. Each shard consists of
consecutive ranges, so no task has to hold an entire shard or duplicate group.
"""

import math
from collections import defaultdict
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    format_string,
    greatest,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from hazeline.llm.columns import PassthroughColumns
from hazeline.llm.text import text_or_empty
from hazeline.storage import checkpoint_rows

RECORD_OVERHEAD = 8
# Limits the split keys, samples and range statistics collected to the driver.
MAX_RANGES = 2**18
_RANGE_BYTES = 256 * 2**20
_SAMPLES_PER_RANGE = 8
_OVERSIZE_FACTOR = 2


class _Range(NamedTuple):
    number: int
    n_bytes: int
    n_records: int
    last_key: str
    is_divisible: bool


def assign_shards(
    docs: DataFrame, n_shards: int, ranges_per_shard: int = 256
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 8), ``shard`` and ``slot`` (consecutive from 0 per shard).

    A shard deviates from the mean size by at most one range: twice the mean divided by
    `ranges_per_shard`, or one record if that is larger. The result depends only on the input rows.

    Null texts are treated as empty, and null ids as ordinary ids. Rows with the same id and text
    get consecutive slots in the same shard. Shards may be empty if records are few or very large.
    Other columns pass through, and empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    passthrough = PassthroughColumns(docs, ["doc_id", "text"])
    key = format_string("%016x%016x", xxhash64(text_or_empty()), xxhash64("doc_id"))
    size = octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD
    df = passthrough.rows.withColumns({"key": key, "size": size})
    split_keys, ranges = _compute_range_bounds(
        checkpoint_rows(df.select("key", "size")), n_shards * ranges_per_shard
    )

    assignments = docs.sparkSession.createDataFrame(
        _assign_ranges_to_shards(ranges, n_shards)
    )
    df = df.withColumn("range", _range_index(df, split_keys))
    df = df.join(broadcast(assignments), "range", "left")
    row_number = F.row_number().over(Window.partitionBy("range").orderBy("key"))
    df = df.withColumn("slot", col("first_slot") + row_number - 1)
    return passthrough.restored(df, "size", "shard", "slot")


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write Parquet to a new folder, partitioned by ``shard``, with each file sorted by ``slot``."""
    sharded_df = assign_shards(docs, n_shards).sortWithinPartitions("shard", "slot")
    sharded_df.write.partitionBy("shard").parquet(path)


def _compute_range_bounds(
    keys: DataFrame, n_ranges: int
) -> tuple[list[str], list[_Range]]:
    """Split until no splittable range is oversized, and return the split keys and ranges."""
    split_keys: list[str] = []
    ranged_df = keys.withColumn("range", lit(0))
    ranges = _collect_range_stats(ranged_df)
    total_bytes = sum(r.n_bytes for r in ranges)
    target_bytes = max(
        min(total_bytes / n_ranges, _RANGE_BYTES), total_bytes / MAX_RANGES
    )
    for attempt in count():
        oversized = [
            r
            for r in ranges
            if r.is_divisible and r.n_bytes > _OVERSIZE_FACTOR * target_bytes
        ]
        if not oversized:
            break
        samples = _sample_keys(
            ranged_df, oversized, target_bytes / _SAMPLES_PER_RANGE, seed=attempt
        )
        new_keys = (
            key
            for r in oversized
            for key in _pick_split_keys(r, samples[r.number], target_bytes)
        )
        split_keys = sorted({*split_keys, *new_keys})
        ranged_df = keys.withColumn("range", _range_index(keys, split_keys))
        ranges = _collect_range_stats(ranged_df)
    return split_keys, ranges


def _collect_range_stats(ranged_df: DataFrame) -> list[_Range]:
    aggregates = F.sum("size"), F.count("*"), F.max("key"), F.min("key") < F.max("key")
    return sorted(
        _Range(*row) for row in ranged_df.groupBy("range").agg(*aggregates).collect()
    )


def _sample_keys(
    ranged_df: DataFrame, ranges: list[_Range], bytes_per_sample: float, seed: int
) -> dict[int, list[tuple[str, float]]]:
    """Sample keys with probability proportional to size. Return (key, byte weight) pairs by range."""
    range_ids = pa.table({"range": [r.number for r in ranges]})
    range_ids_df = broadcast(ranged_df.sparkSession.createDataFrame(range_ids))
    uniform = shiftrightunsigned(xxhash64("key", lit(seed)), 11) / 2**53
    sampled_df = ranged_df.filter(uniform * bytes_per_sample < col("size")).join(
        range_ids_df, "range", "semi"
    )
    weight = F.sum(greatest("size", lit(math.ceil(bytes_per_sample))))
    samples = defaultdict(list)
    for range_id, key, n_bytes in sorted(
        sampled_df.groupBy("range", "key").agg(weight).collect()
    ):
        samples[range_id].append((key, n_bytes))
    return samples


def _pick_split_keys(
    key_range: _Range, sample: list[tuple[str, float]], target_bytes: float
) -> list[str]:
    """Pick a sampled key every `target_bytes`, plus the range's last key to guarantee a split."""
    bucket_ids = np.cumsum([n_bytes for _, n_bytes in sample]) // target_bytes
    split_indices = np.flatnonzero(np.diff(bucket_ids, prepend=0))
    keys = [sample[i][0] for i in split_indices]
    # Isolate a record that fills a range by also splitting after it: key + "+" sorts just after key.
    upper_bounds = [f"{key}+" for key, n_bytes in sample if n_bytes > target_bytes]
    return [*keys, *upper_bounds, key_range.last_key]


def _range_index(keys: DataFrame, split_keys: list[str]) -> Column:
    broadcast_bounds = keys.sparkSession.sparkContext.broadcast(
        np.array(split_keys, dtype="S33")
    )

    @arrow_udf("long")
    def range_number(key: pa.Array) -> pa.Array:
        key_bytes = key.to_numpy(zero_copy_only=False).astype("S33")
        return pa.array(
            np.searchsorted(broadcast_bounds.value, key_bytes, side="right")
        )

    return range_number("key")


def _assign_ranges_to_shards(ranges: list[_Range], n_shards: int) -> pa.Table:
    """Assign each range to the shard that contains its midpoint byte offset."""
    total_bytes = sum(r.n_bytes for r in ranges)
    assignments = []
    offset = 0
    next_slot = defaultdict(int)
    for key_range in ranges:
        shard = (2 * offset + key_range.n_bytes) * n_shards // (2 * total_bytes)
        assignments.append(
            {"range": key_range.number, "shard": shard, "first_slot": next_slot[shard]}
        )
        offset += key_range.n_bytes
        next_slot[shard] += key_range.n_records
    schema = pa.schema(
        {"range": pa.int64(), "shard": pa.int32(), "first_slot": pa.int64()}
    )
    return pa.Table.from_pylist(assignments, schema)
