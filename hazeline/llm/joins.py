"""Join a DataFrame to a lookup table on a join key that may be heavily skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from hazeline.storage import checkpoint_rows

BROADCAST_ROWS = 20_000
BROADCAST_BYTES = 8 * 2**20
ROWS_PER_SALT = 64
# Only the most frequent keys are salted. Keys past the limit each hold under 1 / limit of the rows.
MAX_SALTED_KEYS = 50_000


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *,
    uses: str,
    spread: Column,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join that spreads hot keys across tasks, regardless of session config.

    `uses` names the column of `lookup_df` that holds each key's row count. The lookup table is
    broadcast if its measured size is small. Otherwise, rows with a hot key are salted by hashing
    `spread`, and the matching lookup rows are replicated once per salt. Wrap the key in a struct
    for a null-safe join.
    """
    lookup_df = checkpoint_rows(lookup_df)
    if _fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, how)

    salt_counts_df = broadcast(_salt_counts(lookup_df, key, uses))
    n_salts = coalesce("_salts", lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.join(
            salt_counts_df, xxhash64(key) == col("_key_hash"), "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_key_hash", "_salts")

    salted_df = add_salt(df, pmod(xxhash64(spread), n_salts))
    replicated_df = add_salt(
        lookup_df, explode(sequence(lit(0).cast("long"), n_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def _fits_broadcast(lookup_df: DataFrame) -> bool:
    row_size = octet_length(to_json(struct("*"))).alias("size")
    sizes_df = lookup_df.select(row_size).limit(BROADCAST_ROWS + 1)
    n_rows, n_bytes = sizes_df.agg(count("*"), F.sum("size")).first()
    return n_rows <= BROADCAST_ROWS and (n_bytes or 0) <= BROADCAST_BYTES


def _salt_counts(lookup_df: DataFrame, key: str, uses: str) -> DataFrame:
    """Return the key hash and salt count for up to `MAX_SALTED_KEYS` of the most frequent keys."""
    n_partitions = int(lookup_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys_df = lookup_df.filter(col(uses) > ROWS_PER_SALT)
    counts_df = hot_keys_df.groupBy(xxhash64(key).alias("_key_hash")).agg(
        F.max(uses).alias("uses")
    )
    n_salts = least(ceil(col("uses") / ROWS_PER_SALT), lit(4 * n_partitions))
    top_keys_df = counts_df.orderBy(desc("uses"), "_key_hash").limit(MAX_SALTED_KEYS)
    return top_keys_df.select("_key_hash", n_salts.alias("_salts"))
