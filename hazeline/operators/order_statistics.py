"""Exact quantiles and ranks, including for groups too large to sort in a single task.

Large groups are split into order-preserving log-scale buckets, each about three percent wide.
Cumulative counts give each bucket's rank offset, so buckets can be sorted independently. Duplicate
values are pre-aggregated, and the range of a double bounds the number of buckets per group.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    log1p,
    map_from_arrays,
    signum,
    sort_array,
    struct,
    when,
)

from hazeline.operators.keyed import null_safe_join
from hazeline.operators.skew import ROWS_PER_TASK, transform_by_group_size

_BUCKETS_PER_LOG_UNIT = 32
# collect_list buffers cannot spill to disk, and a task aggregates up to 128 groups at a time.
_ROWS_PER_LIST = 100_000


def nearest_rank(percentile: int) -> Column:
    """Return the 1-based rank of `percentile` (in percent) using the nearest-rank method."""
    return expr(f"(value_count * {percentile:d} + 99) DIV 100")


def value_counts(df: DataFrame, key_cols: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences of each non-null value per key, as ``copies``."""
    non_null_df = df.filter(col(value_col).isNotNull())
    return non_null_df.groupBy(*key_cols, value_col).agg(count("*").alias("copies"))


def values_at_ranks(
    counts_df: DataFrame,
    key_cols: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Column],
) -> DataFrame:
    """Return ``value_count`` and the value at each named rank per key, from `value_counts` output.

    Ranks are 1-based, ascending, and given as expressions over ``value_count``. Groups can be of
    any size, and only the buckets that contain a requested rank are sorted.
    """
    counts_df = counts_df.withColumn("_bucket", _bucket(col(value_col)))
    offset, size = col("_before"), col("_size")
    has_rank = reduce(
        or_, (rank.between(offset + 1, offset + size) for rank in ranks.values())
    )
    ranked_df = _rank_within_buckets(
        counts_df,
        _bucket_offsets(counts_df, key_cols).filter(has_rank),
        key_cols,
        value_col,
    )
    return ranked_df.groupBy(*key_cols).agg(
        F.max("value_count").alias("value_count"),
        *(
            F.min(when(col("_last_rank") >= rank, col(value_col))).alias(name)
            for name, rank in ranks.items()
        ),
    )


def column_quantiles(
    df: DataFrame,
    key_col: str,
    ranks: Mapping[str, Column],
    rows_per_task: int = _ROWS_PER_LIST,
) -> DataFrame:
    """Compute `values_at_ranks` per key for each non-key column, identified by ``column_name``."""
    columns = [name for name in df.columns if name != key_col]

    def compute_by_sorting(small_groups_df: DataFrame) -> DataFrame:
        sorted_columns = (
            struct(
                lit(name).alias("column_name"),
                sort_array(collect_list(name)).alias("values"),
            )
            for name in columns
        )
        return (
            small_groups_df.groupBy(key_col)
            .agg(array(*sorted_columns).alias("columns"))
            .select(key_col, inline("columns"))
            .withColumn("value_count", F.size("values").cast("bigint"))
            .filter(col("value_count") > 0)
            .withColumns(
                {name: col("values")[rank - 1] for name, rank in ranks.items()}
            )
            .drop("values")
        )

    def compute_by_bucketing(skewed_df: DataFrame) -> DataFrame:
        series_key = (key_col, "column_name")
        values_df = skewed_df.select(
            key_col, explode(map_from_arrays(lit(columns), array(*columns)))
        )
        counts_df = value_counts(
            values_df.toDF(*series_key, "value"), series_key, "value"
        )
        return values_at_ranks(counts_df, series_key, "value", ranks)

    return transform_by_group_size(
        df,
        key_col,
        within_task=compute_by_sorting,
        across_tasks=compute_by_bucketing,
        limit=rows_per_task,
    )


def median_per_key(df: DataFrame, key_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return ``value_count`` and the exact, interpolated ``median`` per key, for any group size."""
    middle_ranks = {
        "_low": expr("(value_count + 1) DIV 2"),
        "_high": expr("value_count DIV 2 + 1"),
    }
    middle_df = values_at_ranks(
        value_counts(df, key_cols, value_col), key_cols, value_col, middle_ranks
    )
    return middle_df.select(
        *key_cols, "value_count", ((col("_low") + col("_high")) / 2).alias("median")
    )


def with_descending_rank(
    df: DataFrame,
    key_cols: Sequence[str],
    score: Column,
    output_col: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add each row's rank by descending score within its key. Ties share a rank, as in SQL RANK."""

    def rank_by_sorting(small_groups_df: DataFrame) -> DataFrame:
        rank = F.rank().over(Window.partitionBy(*key_cols).orderBy(score.desc()))
        return small_groups_df.withColumn(output_col, when(score.isNotNull(), rank))

    def rank_by_bucketing(skewed_df: DataFrame) -> DataFrame:
        scored_df = skewed_df.withColumn("_order", -score)
        counts_df = value_counts(scored_df, key_cols, "_order").withColumn(
            "_bucket", _bucket(col("_order"))
        )
        rank = (col("_last_rank") - col("copies") + 1).cast("int").alias(output_col)
        ranks_df = _rank_within_buckets(
            counts_df, _bucket_offsets(counts_df, key_cols), key_cols, "_order"
        ).select(*key_cols, "_order", rank)
        return null_safe_join(scored_df, ranks_df, [*key_cols, "_order"], "left").drop(
            "_order"
        )

    return transform_by_group_size(
        df,
        key_cols[0],
        within_task=rank_by_sorting,
        across_tasks=rank_by_bucketing,
        limit=rows_per_task,
    )


def _bucket(value: Column) -> Column:
    return floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)


def _bucket_offsets(counts_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    running_window = Window.partitionBy(*key_cols).orderBy("_bucket")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sizes_df = counts_df.groupBy(*key_cols, "_bucket").agg(
        F.sum("copies").alias("_size")
    )
    return sizes_df.withColumns(
        {
            "_before": F.sum("_size").over(running_window) - col("_size"),
            "value_count": F.sum("_size").over(full_window),
        }
    )


def _rank_within_buckets(
    counts_df: DataFrame, buckets_df: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the value counts in the given buckets with the rank of each value's last occurrence."""
    running_count = F.sum("copies").over(
        Window.partitionBy(*key_cols, "_bucket").orderBy(value_col)
    )
    joined_df = null_safe_join(counts_df, buckets_df, [*key_cols, "_bucket"])
    return joined_df.withColumn("_last_rank", col("_before") + running_count)
