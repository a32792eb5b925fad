"""Incremental refresh of the daily AQI mart from the two silver tables.

Each row stores the sums and counts behind its means, so a late-arriving reading can be added
without rereading the rest of its day. Watermarks are committed in the same write as these totals,
so an interrupted refresh can neither lose nor double-count a reading.

Individual readings cannot be retracted from a total. A day revised in hourly silver is therefore
recomputed for all cities, and a city-day redelivered by the archive is re-aggregated. Only
city-days whose totals changed are written, along with the rows whose rolling means they affect.
"""

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    expr,
    greatest,
    isnull,
    lit,
    nvl,
    struct,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

from hazeline.frames import cached, with_column_evaluated_once
from hazeline.functions.numbers import settled
from hazeline.functions.times import is_on_dates
from hazeline.operators.keyed import null_safe_join, semi_join, anti_join
from hazeline.plans.ingest.historical import merge_history
from hazeline.plans.warehouse import marts
from hazeline.plans.warehouse.marts import AQI_TOTALS
from hazeline.plans.warehouse.staging import HOURLY, HISTORICAL_WITH_INGESTED_AT
from hazeline.schemas import CITY_DAY_KEY, columns_ddl
from hazeline.sources.dataset import read_table, table_path
from hazeline.sources.parquet_table import ParquetTable
from hazeline.sources.silver import HourlySilver, historical_silver, hourly_silver
from hazeline.storage import checkpoint_rows, new_scratch_path

_CITY_KEY = ("city_id",)
_SCHEMA = (
    "city_id bigint, observed_at date, us_aqi double, european_aqi double, us_aqi_7d_avg double, "
    f"aqi_category string, {columns_ddl(marts.AQI_SUMS, 'double')}, "
    f"{columns_ddl(marts.AQI_COUNTS, 'bigint')}, refresh int, month date"
)
# Epoch microseconds; earlier than any load.
_INITIAL_WATERMARK = -(2**55)
REFRESH_TIMES = (
    datetime.fromisoformat("2025-03-10T00:00+00:00"),
    datetime.fromisoformat("2025-03-14T00:00+00:00"),
    None,
)


class _RefreshState(NamedTuple):
    """The refresh count, per-source watermarks in microseconds, and hourly silver's revision."""

    refresh: int = 0
    hourly_load: int = _INITIAL_WATERMARK
    archive_load: int = _INITIAL_WATERMARK
    revision: int = 0
    # Hourly partition versions as of the last time they were fully processed.
    folders: dict[str, str] | None = None


def incremental_aqi_table(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(spark, path, _SCHEMA, partition_by="month")


def refresh_daily_aqi(
    table: ParquetTable,
    archive: ParquetTable,
    hourly: HourlySilver,
    until: datetime | None = None,
) -> None:
    """Apply all archive changes, and hourly silver changes before `until` (default: all).

    The first refresh builds the table. The ``refresh`` column records which refresh last changed
    each row. While loads are running, choose `until` so that every load with an earlier timestamp
    has finished.
    """
    table.recover()
    prev_state = _RefreshState(**table.notes())
    revisions = hourly.revisions()
    revised_days = [
        day
        for day, revision in revisions.days.items()
        if revision > prev_state.revision
    ]
    partition_versions = prev_state.folders if until else hourly.versions()
    readings = _read_incremental_readings(hourly, prev_state, revised_days, until)
    archive_days = HISTORICAL_WITH_INGESTED_AT.apply(archive.read(required=True))
    is_new = _loaded_after(prev_state.archive_load)
    archive_batch = archive_days.filter(is_new)
    # If no previously processed rows remain, the batch is a full load of the archive.
    is_full_load = (
        prev_state.archive_load == _INITIAL_WATERMARK
        or archive_days.filter(~is_new).isEmpty()
    )

    with cached(
        marts.compute_aqi_totals(archive_batch.limit(0), readings)
    ) as live_totals:
        months, hourly_watermark, archive_watermark = _get_refresh_bounds(
            live_totals, archive_batch
        )
        next_state = _RefreshState(
            prev_state.refresh + 1,
            max(prev_state.hourly_load, hourly_watermark),
            (
                archive_watermark
                if is_full_load
                else max(prev_state.archive_load, archive_watermark)
            ),
            revisions.latest,
            partition_versions,
        )
        if (
            next_state._replace(refresh=prev_state.refresh, folders=prev_state.folders)
            == prev_state
        ):
            return
        updates = live_totals.withColumn("redelivered", lit(False))
        if archive_watermark != _INITIAL_WATERMARK:
            updates = updates.unionByName(
                _compute_archive_totals(
                    archive_days, archive_batch, readings, is_full_load
                )
            )
        if not prev_state.refresh:
            table.rewrite(
                _with_refresh_metadata(
                    marts.with_aqi_values(_sum_totals(updates)), next_state
                ),
                next_state._asdict(),
            )
            return

        is_archive_replaced = (
            is_full_load and prev_state.archive_load != _INITIAL_WATERMARK
        )
        months += (
            table.partitions()
            if is_archive_replaced
            else [f"{day[:7]}-01" for day in revised_days]
        )
        changed_df = _find_changed_days(
            table.read_partitions(months), updates, revised_days, is_archive_replaced
        )
        _merge_changes(table, checkpoint_rows(changed_df), months, next_state)


def _loaded_after(watermark_micros: int) -> Column:
    return col("ingested_at") > timestamp_micros(lit(watermark_micros))


def _get_refresh_bounds(
    live_totals: DataFrame, archive_batch: DataFrame
) -> tuple[list[str], int, int]:
    """Return the months with new data and the latest hourly and archive load times."""
    loads = live_totals.selectExpr("observed_at", "last_load AS hourly").unionByName(
        archive_batch.selectExpr("observed_at", "ingested_at AS archive"),
        allowMissingColumns=True,
    )
    months = collect_set(trunc("observed_at", "month").cast("string"))
    latest_loads = (unix_micros(F.max(feed)) for feed in ("hourly", "archive"))
    return loads.agg(
        months, *(nvl(load, lit(_INITIAL_WATERMARK)) for load in latest_loads)
    ).first()


def _has_source_rows() -> Column:
    return col("live_rows") + col("archive_us_aqi_count") > 0


def _read_incremental_readings(
    hourly: HourlySilver,
    prev_state: _RefreshState,
    revised_days: list[str],
    until: datetime | None,
) -> DataFrame:
    """Return the readings loaded since the last refresh, plus all readings for revised days."""
    is_new = _loaded_after(prev_state.hourly_load)
    df = hourly.changed_since(prev_state.folders or {}).filter(is_new)
    if revised_days:
        df = df.filter(~is_on_dates("timestamp", revised_days)).union(
            hourly.rows_of_days(revised_days)
        )
    return HOURLY.apply(
        df.filter(~is_new | (col("ingested_at") < until)) if until else df
    )


def _compute_archive_totals(
    archive_days: DataFrame,
    archive_batch: DataFrame,
    readings: DataFrame,
    is_full_load: bool,
) -> DataFrame:
    """Recompute the totals of each city-day in the batch from all of its archive rows.

    Every such city-day is flagged as ``redelivered``. In a partial load, this includes those that
    yield no totals.
    """
    if is_full_load:
        totals = marts.compute_aqi_totals(archive_batch, readings.limit(0))
    else:
        totals = marts.compute_aqi_totals(
            semi_join(archive_days, archive_batch, CITY_DAY_KEY), readings.limit(0)
        )
        totals = totals.unionByName(
            archive_batch.select(*CITY_DAY_KEY), allowMissingColumns=True
        )
    return totals.withColumn("redelivered", lit(True))


def _sum_totals(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy(*CITY_DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in AQI_TOTALS)
    )


def _find_changed_days(
    existing_df: DataFrame,
    updates: DataFrame,
    revised_days: list[str],
    is_archive_replaced: bool,
) -> DataFrame:
    """Return the new totals of changed city-days, including those with no source rows left."""
    old_totals = existing_df.select(
        *CITY_DAY_KEY, *(col(name).alias(f"old_{name}") for name in AQI_TOTALS)
    )
    total_cols = [*AQI_TOTALS, *(f"old_{name}" for name in AQI_TOTALS)]
    daily_totals = (
        old_totals.unionByName(updates, allowMissingColumns=True)
        .groupBy(*CITY_DAY_KEY)
        .agg(
            *(expr(f"nvl(sum({name}), 0) AS {name}") for name in total_cols),
            bool_or("redelivered").alias("redelivered"),
        )
    )
    reset_conditions = {
        "live": col("observed_at").isin(
            [date.fromisoformat(day) for day in revised_days]
        ),
        "archive": col("redelivered") | is_archive_replaced,
    }

    def compute_new_total(name: str) -> Column:
        base_total = when(reset_conditions[name.partition("_")[0]], 0).otherwise(
            col(f"old_{name}")
        )
        return base_total + col(name)

    max_abs_diff = greatest(*(expr(f"abs({name} - old_{name})") for name in AQI_TOTALS))
    daily_totals = daily_totals.withColumns(
        {name: compute_new_total(name) for name in AQI_TOTALS}
    )
    changed_df = with_column_evaluated_once(daily_totals, "move", max_abs_diff).filter(
        settled(col("move")) > 0
    )
    return changed_df.select(*CITY_DAY_KEY, *AQI_TOTALS)


def _merge_changes(
    table: ParquetTable, changed_df: DataFrame, months: list[str], state: _RefreshState
) -> None:
    """Upsert or delete the changed days, and upsert later rows whose rolling mean changed."""
    unchanged_df = anti_join(
        _read_surrounding_days(table, changed_df, months), changed_df, CITY_DAY_KEY
    )
    combined_df = unchanged_df.select(
        *CITY_DAY_KEY,
        *AQI_TOTALS,
        "first_change",
        col("us_aqi_7d_avg").alias("old_mean"),
    ).unionByName(changed_df.filter(_has_source_rows()), allowMissingColumns=True)
    # Rows before a city's first change are lookback only; their own windows may be incomplete.
    has_mean_changed = ~col("us_aqi_7d_avg").eqNullSafe(col("old_mean"))
    is_affected = isnull("first_change") | has_mean_changed & expr(
        "observed_at > first_change"
    )
    affected_df = checkpoint_rows(
        _with_refresh_metadata(
            marts.with_aqi_values(combined_df).filter(is_affected), state
        )
    )
    keys = affected_df.select(*CITY_DAY_KEY).union(changed_df.select(*CITY_DAY_KEY))
    stale_keys = keys.withColumn("month", trunc("observed_at", "month"))
    table.upsert(affected_df, CITY_DAY_KEY, stale_keys, state._asdict())


def _read_surrounding_days(
    table: ParquetTable, changed_df: DataFrame, months: list[str]
) -> DataFrame:
    """Read the changed cities' existing rows, extending at least six rows either side of changes.

    For most cities these rows are in the changed or adjacent month partitions. More distant
    partitions are read only if a city is new or has a long gap, and are filtered to those cities.
    """

    def to_month_index(month: str) -> int:
        return int(month[:4]) * 12 + int(month[5:7])

    month_indices = sorted(map(to_month_index, months)) or [0]
    partitions = table.partitions()
    distant_months_by_predicate = {
        "observed_at < first_change": {
            month
            for month in partitions
            if to_month_index(month) < month_indices[0] - 1
        },
        "observed_at > last_change": {
            month
            for month in partitions
            if to_month_index(month) > month_indices[-1] + 1
        },
    }
    change_ranges = changed_df.groupBy(*_CITY_KEY).agg(
        F.min("observed_at").alias("first_change"),
        F.max("observed_at").alias("last_change"),
    )
    nearby_months = partitions.difference(*distant_months_by_predicate.values())
    result_df = nearby_df = null_safe_join(
        table.read_partitions(nearby_months), change_ranges, _CITY_KEY
    )
    for predicate, distant_months in distant_months_by_predicate.items():
        row_counts = nearby_df.filter(predicate).groupBy(*_CITY_KEY).count()
        complete_cities = row_counts.filter(col("count") >= marts.ROLLING_ROWS - 1)
        incomplete_cities = anti_join(change_ranges, complete_cities, _CITY_KEY)
        if (
            distant_months
            and not (incomplete_cities := checkpoint_rows(incomplete_cities)).isEmpty()
        ):
            result_df = result_df.unionByName(
                null_safe_join(
                    table.read_partitions(distant_months), incomplete_cities, _CITY_KEY
                )
            )
    return result_df


def _with_refresh_metadata(daily_df: DataFrame, state: _RefreshState) -> DataFrame:
    metadata_cols = lit(state.refresh).alias("refresh"), trunc(
        "observed_at", "month"
    ).alias("month")
    return daily_df.select(
        *CITY_DAY_KEY, *marts.AQI_VALUES, *AQI_TOTALS, *metadata_cols
    )


def diff_snapshots(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two mart snapshots and return the new values, the ``action`` and the previous AQI."""
    old = col("old")
    new = col("new")
    values = struct(*marts.AQI_VALUES)
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    joined_df = before_df.select(*CITY_DAY_KEY, values.alias("old")).join(
        after_df.select(*CITY_DAY_KEY, values.alias("new")), list(CITY_DAY_KEY), "full"
    )
    return joined_df.select(
        *CITY_DAY_KEY,
        "new.*",
        action.alias("action"),
        old.us_aqi.alias("previous_us_aqi"),
    )


def mart_daily_aqi_incremental(
    spark: SparkSession,
    data_dir: str,
    refresh_times: tuple[datetime | None, ...] = REFRESH_TIMES,
) -> DataFrame:
    """Build the mart at the first refresh time, refresh it at the rest and return the diff."""
    table = incremental_aqi_table(spark, new_scratch_path(spark, "daily-aqi"))
    archive = historical_silver(spark, table_path(data_dir, "raw_historical"))
    hourly = hourly_silver(spark, table_path(data_dir, "raw_hourly"))
    refresh_daily_aqi(table, archive, hourly, refresh_times[0])
    initial_snapshot = checkpoint_rows(
        table.read().select(*CITY_DAY_KEY, *marts.AQI_VALUES)
    )
    for until in refresh_times[1:]:
        refresh_daily_aqi(table, archive, hourly, until)
    return diff_snapshots(initial_snapshot, table.read()).drop("previous_us_aqi")


def mart_daily_aqi_revised(
    spark: SparkSession, data_dir: str, initial_cutoff: datetime = REFRESH_TIMES[0]
) -> DataFrame:
    """Build the mart, refresh it after an archive merge and new readings, and return the diff."""
    root = new_scratch_path(spark, "daily-aqi")
    table = incremental_aqi_table(spark, f"{root}/mart")
    archive = historical_silver(spark, f"{root}/silver")
    hourly = hourly_silver(spark, table_path(data_dir, "raw_hourly"))
    archive.append(read_table(spark, data_dir, "raw_historical"))
    refresh_daily_aqi(table, archive, hourly, initial_cutoff)
    initial_snapshot = checkpoint_rows(
        table.read().select(*CITY_DAY_KEY, *marts.AQI_VALUES)
    )
    merge_history(archive, read_table(spark, data_dir, "archive_rows"))
    for until in (initial_cutoff, None):
        refresh_daily_aqi(table, archive, hourly, until)
    return diff_snapshots(initial_snapshot, table.read())
