"""Key-based deduplication and null-safe joins."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, xxhash64


def pick_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *,
    least: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest (or least) `order_cols`, nulls lowest.

    This uses an aggregate instead of a ranking window, so with partial aggregation a key with
    millions of duplicates shuffles only one row per task. The other columns break ties, which
    keeps the result deterministic across task retries. `count_as` adds the row count per key.
    """
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    selected_row = (F.min if least else F.max)(struct(*order_cols, *other_cols)).alias(
        "_winner"
    )
    count_cols = [count_as] if count_as else []
    deduped = df.groupBy(*key_cols).agg(
        selected_row, *(count("*").alias(c) for c in count_cols)
    )
    return deduped.select(*key_cols, "_winner.*", *count_cols).select(
        *df.columns, *count_cols
    )


def isin_null_safe(column: Column, values: Collection) -> Column:
    """Like ``isin``, but `None` matches null. Scans can use the predicate for file skipping."""
    is_listed = column.isin([value for value in values if value is not None])
    return (
        is_listed | column.isNull()
        if any(value is None for value in values)
        else is_listed
    )


def semi_join(left: DataFrame, right: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key is in `right`, using null-safe equality."""
    return null_safe_join(left, right.select(*key_cols), key_cols, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key is not in `right`, using null-safe equality."""
    return null_safe_join(left, right.select(*key_cols), key_cols, "left_anti")


def approx_semi_join(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return all `semi_join` rows, plus rare false positives from key hash collisions.

    Hashes stay small enough to broadcast at row counts where wide keys do not. The key columns
    must have the same types on both sides.
    """
    hashes = right.select(xxhash64(*key_cols).alias("_key_hash"))
    return left.join(hashes, xxhash64(*key_cols) == col("_key_hash"), "left_semi")


def null_safe_join(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join, keeping the key columns of `left`.

    Adaptive query execution splits skewed keys on the left only, so `right` should be unique by key.
    """
    aliases = {name: f"_other_{name}" for name in key_cols}
    condition = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
