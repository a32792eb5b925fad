"""Operators for series with integer positions, such as day or hour numbers.

Inputs must have one row per key and position. Window size is then bounded by the time range of the
series, regardless of how many raw rows the key had.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence

_BLOCK_SIZE = 10_000


def expand_range(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from `start` to `end`, inclusive.

    The range is split into blocks first, so that a mistyped year does not build one huge array.
    """
    blocks_df = df.withColumn("_block", explode(sequence(start, end, lit(_BLOCK_SIZE))))
    positions = sequence("_block", least(col("_block") + (_BLOCK_SIZE - 1), end))
    return blocks_df.withColumn(output_col, explode(positions)).drop("_block")


def with_run_id(
    df: DataFrame,
    key_cols: Sequence[str],
    position: Column,
    output_col: str,
    alike: Sequence[str] = (),
) -> DataFrame:
    """Add an ID for each run of consecutive positions within a key (gaps and islands).

    With `alike`, the ID identifies a run only among rows with equal values in those columns.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(*alike, position)
    )
    return df.withColumn(output_col, position - row_number)
