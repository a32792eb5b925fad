"""Data skew handling: process a table's few oversized groups separately.

Sorting or fitting a group in a single task is by far the fastest option, but is only safe when the
group size is known. Groups are therefore counted first, and skewed ones use an implementation that
distributes each group across the cluster. Both paths produce the same rows.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hazeline.operators.keyed import isin_null_safe

ROWS_PER_TASK = 1_000_000
ROWS_PER_SHARE = 500_000
_MOST_NAMED_GROUPS = 1000

Transformation = Callable[[DataFrame], DataFrame]


def transform_by_group_size(
    df: DataFrame,
    key: str,
    *,
    within_task: Transformation,
    across_tasks: Transformation,
    limit: int = ROWS_PER_TASK,
    members: DataFrame | None = None,
) -> DataFrame:
    """Apply `within_task` to groups of up to `limit` rows, and `across_tasks` to larger ones.

    Group sizes come from `df`; pass `members` if another DataFrame bounds what a task would hold.
    Skewed keys are listed in a filter, which is pushed down to the scan and needs no shuffle. If
    there are too many to list, all groups use `across_tasks`.
    """
    sizes_df = (df if members is None else members).groupBy(key).count()
    skewed_keys = [
        row[key]
        for row in sizes_df.filter(col("count") > limit).take(_MOST_NAMED_GROUPS + 1)
    ]
    if not skewed_keys:
        return within_task(df)
    if len(skewed_keys) > _MOST_NAMED_GROUPS:
        return across_tasks(df)
    is_skewed = isin_null_safe(col(key), skewed_keys)
    small_groups_df = df.filter(~is_skewed.eqNullSafe(True))
    return within_task(small_groups_df).unionByName(across_tasks(df.filter(is_skewed)))


class GroupPartitioning:
    """Partitions a table by key into `tasks` partitions of about `ROWS_PER_SHARE` rows each.

    Spark sizes partitions by compressed bytes, up to a fixed partition count. An aggregation that
    retains most of its rows needs many times that much memory, so row counts are used instead.
    """

    def __init__(self, df: DataFrame, key: str) -> None:
        self._rows, self._key = df, key
        total_rows, max_group_size = (
            df.groupBy(key).count().agg(F.sum("count"), F.max("count")).first()
        )
        self._has_huge_group = (max_group_size or 0) > ROWS_PER_SHARE
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        self.tasks = max(parallelism, math.ceil((total_rows or 0) / ROWS_PER_SHARE))

    def reduced(self, aggregate: Transformation) -> DataFrame:
        """Apply an `aggregate` that groups by the key and other columns, partitioned by the key.

        Downstream windows and aggregations on the key then need no shuffle. Groups larger than
        `ROWS_PER_SHARE` are aggregated before repartitioning, so no one task gets all their rows.
        """

        def repartition_and_aggregate(df: DataFrame) -> DataFrame:
            return aggregate(df.repartition(self.tasks, self._key))

        if not self._has_huge_group:
            return repartition_and_aggregate(self._rows)
        return transform_by_group_size(
            self._rows,
            self._key,
            within_task=repartition_and_aggregate,
            across_tasks=aggregate,
            limit=ROWS_PER_SHARE,
        ).repartition(self.tasks, self._key)
