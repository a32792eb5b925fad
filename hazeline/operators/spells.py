"""Sessionization: group each key's events into spells, with a maximum gap between events.

A spell is summarized by ``first_at``, ``last_at``, ``events`` and ``peak``. Summaries can be merged
without the original events, so events can be processed incrementally and in any order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, make_interval


def build_partial_spells(
    events_df: DataFrame, key_col: str, gap_hours: int
) -> DataFrame:
    """Aggregate events, each with a timestamp ``at`` and a ``value``, into partial spells.

    Events in the same tumbling window of `gap_hours` always belong to one spell, so each key
    produces at most one row per window, regardless of its event count.
    """
    windowed_df = events_df.groupBy(key_col, F.window("at", f"{gap_hours} hours")).agg(
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
        count("*").alias("events"),
        F.max("value").alias("peak"),
    )
    return windowed_df.drop("window")


def merge_spells(partials_df: DataFrame, key_col: str, gap_hours: int) -> DataFrame:
    """Merge partial spells that overlap or are at most `gap_hours` apart."""
    window = Window.partitionBy(key_col).orderBy("first_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = partials_df.withColumn(
        "opens", col("first_at") > spell_deadline(previous_end, gap_hours)
    )
    numbered_df = flagged_df.withColumn("spell", count_if("opens").over(window))
    merged_df = numbered_df.groupBy(key_col, "spell").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("events").alias("events"),
        F.max("peak").alias("peak"),
    )
    return merged_df.drop("spell")


def spell_deadline(last_at: Column, gap_hours: int) -> Column:
    """Return the latest time at which an event still extends a spell."""
    return last_at + make_interval(hours=lit(gap_hours))
