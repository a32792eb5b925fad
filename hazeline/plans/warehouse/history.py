"""SCD Type 2 history of the daily AQI mart, tracking how later loads revised each row."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    explode,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
)

from hazeline.frames import with_column_evaluated_once
from hazeline.functions.times import from_epoch_hour, utc_hour_number
from hazeline.operators.keyed import null_safe_join
from hazeline.plans.warehouse import marts, staging
from hazeline.schemas import CITY_DAY_KEY
from hazeline.sources.catalog import Warehouse
from hazeline.sources.dataset import read_table
from hazeline.storage import checkpoint_rows


def build_revision_history(historical_df: DataFrame, hourly_df: DataFrame) -> DataFrame:
    """Return every version of each city-day's AQI row, with its validity range in UTC load dates.

    The mart is not rebuilt per date. For each city and load date, only the date range affected by
    the load is evaluated, plus the six rows on either side linked to it by the rolling mean.
    """
    load_date = from_epoch_hour(utc_hour_number(col("ingested_at"))).cast("date")
    staging_dfs = staging.HISTORICAL_WITH_INGESTED_AT.apply(
        historical_df
    ), staging.HOURLY.apply(hourly_df)
    dfs_with_load_date = (df.withColumn("valid_from", load_date) for df in staging_dfs)
    load_totals = checkpoint_rows(
        marts.compute_aqi_totals(*dfs_with_load_date, also_by=["valid_from"])
    )

    version_window = Window.partitionBy(*CITY_DAY_KEY).orderBy("valid_from")
    deltas = null_safe_join(
        _get_days_to_evaluate(load_totals),
        load_totals,
        [*CITY_DAY_KEY, "valid_from"],
        "left",
    )
    running_totals = deltas.withColumns(
        {name: F.sum(name).over(version_window) for name in marts.AQI_TOTALS}
    )
    snapshots = marts.with_aqi_values(running_totals, also_by=["valid_from"]).filter(
        "may_have_changed"
    )

    values = struct(*marts.AQI_VALUES)
    has_changed = ~values.eqNullSafe(lag(values).over(version_window))
    return (
        snapshots.withColumn("is_news", has_changed)
        .filter("is_news")
        .select(
            *CITY_DAY_KEY,
            row_number().over(version_window).alias("version"),
            "valid_from",
            lead("valid_from").over(version_window).alias("valid_to"),
            *marts.AQI_VALUES,
        )
    )


def write_history(
    warehouse: Warehouse, historical_df: DataFrame, hourly_df: DataFrame
) -> DataFrame:
    """Overwrite the history mart. It is derived entirely from silver, so this is idempotent."""
    history = build_revision_history(historical_df, hourly_df)
    return marts.write_mart(warehouse, "aqi_revision_history", history)


def _get_days_to_evaluate(load_totals: DataFrame) -> DataFrame:
    """Return the city-days to evaluate for each load date.

    Each city's collected array has one entry per date, so its size is bounded regardless of the
    number of readings.
    """
    first_loads = load_totals.groupBy(*CITY_DAY_KEY).agg(
        F.min("valid_from").alias("since")
    )
    calendar = sort_array(collect_list(struct("observed_at", "since"))).alias(
        "calendar"
    )
    date_ranges = load_totals.groupBy("city_id", "valid_from").agg(
        F.min("observed_at").alias("first"), F.max("observed_at").alias("last")
    )
    date_ranges = null_safe_join(
        date_ranges, first_loads.groupBy("city_id").agg(calendar), ["city_id"]
    )
    loaded_dates = F.filter("calendar", lambda day: day.since <= col("valid_from"))[
        "observed_at"
    ]

    padding_rows = marts.ROLLING_ROWS - 1
    start = greatest(array_position("days", col("first")) - padding_rows, lit(1))
    length = array_position("days", col("last")) + padding_rows - start + 1
    day = explode(F.slice("days", start.cast("int"), length.cast("int")))
    city_days = with_column_evaluated_once(
        date_ranges, "days", loaded_dates
    ).withColumn("observed_at", day)
    may_have_changed = (col("observed_at") >= col("first")).alias("may_have_changed")
    return city_days.select(*CITY_DAY_KEY, "valid_from", may_have_changed)


def aqi_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each daily AQI row."""
    source_dfs = (
        read_table(spark, data_dir, name) for name in ("raw_historical", "raw_hourly")
    )
    return write_history(Warehouse.scratch(spark), *source_dfs)
