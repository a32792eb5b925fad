"""Link 64-bit fingerprints within a Hamming distance threshold, using pivot distance tables.

Each table row holds one fingerprint's Hamming distances to a fixed set of pivot fingerprints. By
the triangle inequality, the largest coordinate difference between two rows is a lower bound on the
distance between their fingerprints. Candidate pairs are pruned by this bound, then verified.

A single table over all fingerprints would still take quadratic time and not fit in one task, so
fingerprints are first assigned to small buckets such that every close pair shares at least one.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    count,
    explode,
    getbit,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from hazeline.llm.joins import skew_join
from hazeline.storage import checkpoint_rows, materialize

_BUCKETS_PER_TABLE = 2048


def find_spanning_edges(
    fingerprints: DataFrame, max_bits: int, n_pivots: int = 32, bucket_size: int = 256
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within `max_bits`.

    `fingerprints` must be unique on ``fingerprint``. A bucket emits fewer edges than it has
    members, so a dense cluster of near-duplicates produces no more rows than a chain.
    """
    if not 0 <= max_bits < 64 or bucket_size < 2:
        raise ValueError("max_bits must be 0 to 63, and a bucket must hold a pair")
    pivots = np.random.default_rng(0).integers(2**64, size=n_pivots, dtype=np.uint64)
    link_buckets = partial(_link_buckets, pivots=pivots, max_bits=max_bits)
    buckets_df = _build_buckets(fingerprints, max_bits, bucket_size)
    return buckets_df.mapInArrow(link_buckets, "a long, b long").distinct()


def find_close_pairs(
    values: np.ndarray, bucket_ids: np.ndarray, pivots: np.ndarray, max_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for all `values` in the same bucket and within `max_bits`.

    Rows are sorted by distance to the first pivot, and each is compared only with the following
    rows that this distance does not rule out.
    """
    distances = np.stack(
        [np.bitwise_count(values ^ pivot) for pivot in pivots], axis=1
    ).view(np.int8)
    # Distances are at most 64, so a stride of 256 separates buckets by more than any `max_bits`.
    sort_keys = bucket_ids.astype(np.int64) * 256 + distances[:, 0]
    order = np.argsort(sort_keys)
    window_ends = np.searchsorted(
        sort_keys[order], sort_keys[order] + max_bits, side="right"
    )
    rows, offset = np.arange(len(order)), 1
    while len(rows := rows[rows + offset < window_ends[rows]]):
        a, b = order[rows], order[rows + offset]
        is_candidate = np.abs(distances[a] - distances[b]).max(axis=1) <= max_bits
        a, b = a[is_candidate], b[is_candidate]
        is_close = np.bitwise_count(values[a] ^ values[b]) <= max_bits
        yield a[is_close], b[is_close]
        offset += 1


def _link_buckets(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, max_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _BUCKETS_PER_TABLE):
            members = batch["members"].slice(start, _BUCKETS_PER_TABLE)
            values = members.flatten().to_numpy()
            bucket_ids = np.repeat(np.arange(len(members)), members.value_lengths())
            root = np.arange(len(values))
            for a, b in find_close_pairs(
                values.view(np.uint64), bucket_ids, pivots, max_bits
            ):
                root = _union_components(root, a, b)
            is_linked = values != values[root]
            yield pa.record_batch(
                {"a": values[is_linked], "b": values[root[is_linked]]}
            )


def _union_components(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _build_buckets(
    fingerprints: DataFrame, max_bits: int, bucket_size: int
) -> DataFrame:
    """Build buckets of 2 to `bucket_size` ``members`` such that every close pair ends up connected.

    A bucket holds the fingerprints that match under a bit mask, initially empty. If its varying
    bits are split into ``max_bits + 1`` bands, every close pair matches on at least one band, so
    oversized buckets are split by band until none remain. If at most `max_bits` bits vary, all
    members are close, and each is simply paired with the minimum fingerprint.
    """
    fingerprint = col("fingerprint")
    mask = col("mask")
    bucket = struct(mask, fingerprint.bitwiseAND(mask).alias("bits")).alias("bucket")
    varying_bits = bit_or(fingerprint).bitwiseXOR(bit_and(fingerprint))

    def assign_buckets(df: DataFrame) -> DataFrame:
        return df.withColumn("mask", explode("masks")).select(bucket, fingerprint)

    all_bits = lit(-1).cast("long")
    initial_masks = (
        fingerprints.sparkSession.range(1)
        .select(_band_masks(all_bits, max_bits))
        .first()[0]
    )
    members_df = assign_buckets(
        fingerprints.withColumn("masks", lit(initial_masks).cast("array<long>"))
    )
    finalized_dfs = []
    while True:
        stats_df = members_df.groupBy("bucket").agg(
            count("*").alias("size"),
            varying_bits.alias("varying"),
            F.min(fingerprint).alias("least"),
        )
        oversized_df = stats_df.filter(col("size") > bucket_size)
        oversized_df = checkpoint_rows(
            oversized_df.withColumn("masks", _band_masks(col("varying"), max_bits))
        )
        if oversized_df.isEmpty():
            return reduce(
                DataFrame.union, [*finalized_dfs, _collect_bucket_members(members_df)]
            )
        joined_df = skew_join(
            members_df,
            oversized_df,
            "bucket",
            uses="size",
            spread=fingerprint,
            how="left",
        )
        all_close = bit_count("varying") <= max_bits
        finalized_dfs.append(
            _collect_bucket_members(joined_df.filter(col("size").isNull()))
        )
        finalized_dfs.append(
            joined_df.filter(all_close).select(
                array("least", fingerprint).alias("members")
            )
        )
        members_df = materialize(
            assign_buckets(joined_df.filter(~all_close)).distinct()
        )


def _band_masks(varying_bits: Column, max_bits: int) -> Column:
    """Return one mask per band of the varying bits, covering that band and all constant bits."""
    positions = F.filter(
        sequence(lit(0), lit(63)), lambda pos: getbit(varying_bits, pos) == 1
    )

    def set_bit(mask: Column, pos: Column) -> Column:
        return mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), pos))

    def build_mask(band: int) -> Column:
        band_positions = F.filter(
            positions, lambda _, idx: idx % (max_bits + 1) == band
        )
        return aggregate(band_positions, bitwise_not(varying_bits), set_bit)

    return array(*map(build_mask, range(max_bits + 1)))


def _collect_bucket_members(members_df: DataFrame) -> DataFrame:
    buckets_df = members_df.groupBy("bucket").agg(
        collect_list("fingerprint").alias("members")
    )
    return buckets_df.filter(size("members") > 1).select(
        sort_array("members").alias("members")
    )
