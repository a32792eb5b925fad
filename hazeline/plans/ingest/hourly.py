"""Hourly load: validate each bronze run folder and append its readings to hourly silver."""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    when,
)

from hazeline.errors import RejectedInputError
from hazeline.frames import cached
from hazeline.functions.times import LENIENT_LOCAL_TIMESTAMP
from hazeline.operators.keyed import semi_join, anti_join
from hazeline.schemas import RUN_KEY
from hazeline.sources import bronze
from hazeline.sources.bronze import RunHour
from hazeline.sources.dataset import read_table
from hazeline.sources.silver import (
    ORIGIN_COLUMNS,
    READING_COLUMNS,
    RECORD_KEY,
    HourlySilver,
    hourly_silver,
    with_ingested_at,
)
from hazeline.storage import new_scratch_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FolderReport:
    """Validation result for one run folder, which is loaded only if the verdict is ``pass``."""

    run: RunHour
    verdict: str = "empty"
    files: int = 0
    row_count: int = 0
    null_aqi_count: int = 0

    @property
    def refused(self) -> bool:
        return self.verdict != "pass"


def to_readings(records_df: DataFrame) -> DataFrame:
    """Map bronze records to silver columns. An unparseable timestamp gives a null date and hour."""
    local_time = LENIENT_LOCAL_TIMESTAMP.parse("timestamp")
    renamed_df = records_df.withColumnRenamed("observed_at", "timestamp")
    return renamed_df.withColumns(
        {"hour": F.hour(local_time), "date": local_time.cast("date")}
    )


def folder_counts(records_df: DataFrame) -> DataFrame:
    """Count the uploads, readable records and records with a null AQI in each run folder."""
    return records_df.groupBy(*RUN_KEY).agg(
        count("*").alias("files"),
        count_if("readable").alias("row_count"),
        count_if(col("readable") & col("us_aqi").isNull()).alias("null_aqi_count"),
    )


def folder_verdict() -> Column:
    """Return the validation verdict for a row of `folder_counts`."""
    return (
        when(col("row_count") == 0, "empty")
        .when(col("null_aqi_count") == col("row_count"), "all_aqi_null")
        .otherwise("pass")
    )


def validate_readings(records_df: DataFrame) -> tuple[DataFrame, list[FolderReport]]:
    """Validate every run folder; return the readings of those that pass, and one report per run."""
    verdicts = (
        folder_counts(records_df).withColumn("verdict", folder_verdict()).collect()
    )
    reports = [
        FolderReport(RunHour(day, hour), verdict, file_count, row_count, null_aqi_count)
        for day, hour, file_count, row_count, null_aqi_count, verdict in sorted(
            verdicts
        )
    ]
    rejected = [report for report in reports if report.refused]
    for report in rejected:
        log.warning("run folder %s is refused: %s", report.run, report.verdict)
    is_rejected = concat_ws("T", *RUN_KEY).isin(
        [str(report.run) for report in rejected]
    )
    return to_readings(records_df.filter(col("readable") & ~is_rejected)), reports


def load_readings(
    silver: HourlySilver,
    readings_df: DataFrame,
    records_df: DataFrame,
    loaded_at: datetime | None = None,
) -> None:
    """Append `readings_df`, the valid readings from bronze `records_df`, with a load timestamp.

    Records already loaded or processed by a merge are skipped. Rows from landed records that a
    later fetch has superseded are deleted first. Each step is idempotent.
    """
    silver.recover()
    if silver.exists():
        _delete_superseded(silver, readings_df, records_df)
    merge_log = silver.merged_records()
    if merge_log.exists():
        processed_df = merge_log.read_partitions(merge_log.partitions_of(readings_df))
        readings_df = anti_join(readings_df, processed_df, RECORD_KEY)
    output_df = with_ingested_at(
        readings_df.select(*READING_COLUMNS, *ORIGIN_COLUMNS), loaded_at
    )
    silver.append_missing(output_df, RECORD_KEY, narrow_by=RUN_KEY)


def _delete_superseded(
    silver: HourlySilver, readings_df: DataFrame, records_df: DataFrame
) -> None:
    """In runs where a landed record was superseded, keep only each station's accepted record.

    A station may be left with none if the new record caused its whole folder to fail validation.
    """
    revised_runs_df = records_df.filter(col("replaces").isNotNull()).select(*RUN_KEY)
    if revised_runs_df.isEmpty():
        return
    landed_df = semi_join(
        records_df.filter(col("fetch_id").isNotNull()),
        revised_runs_df.distinct(),
        RUN_KEY,
    )
    record_time = array("observed_at")
    all_times = explode(coalesce(concat(record_time, "replaces"), record_time)).alias(
        "observed_at"
    )
    if dates := silver.partitions_of(to_readings(landed_df.select(all_times))):
        existing_df = silver.read_partitions(dates).filter(col("fetch_id").isNotNull())
        candidates_df = semi_join(
            existing_df.select(*RECORD_KEY, "date"), landed_df, (*RUN_KEY, "station_id")
        )
        with cached(anti_join(candidates_df, readings_df, RECORD_KEY)) as superseded_df:
            silver.revise(superseded_df.limit(0), RECORD_KEY, superseded=superseded_df)


def load_runs(
    spark: SparkSession,
    bronze_root: str,
    silver_path: str,
    first: RunHour | None = None,
    last: RunHour | None = None,
    *,
    default_ids: dict[str, int] | None = None,
    loaded_at: datetime | None = None,
) -> list[FolderReport]:
    """Load the run folders from `first` to `last` (all by default) in a single write.

    A rejected folder does not block the others, and reloading a folder is idempotent. `default_ids`
    supplies ``city_id`` and ``station_id`` for files from a single-location collector.
    """
    silver = hourly_silver(spark, silver_path)
    folders = bronze.find_run_folders(spark, bronze_root, first, last)
    with cached(
        bronze.read_records(spark, folders).fillna(default_ids or {})
    ) as records_df:
        readings_df, reports = validate_readings(records_df)
        if silver.exists() or not all(report.refused for report in reports):
            load_readings(silver, readings_df, records_df, loaded_at)
    for run in set(folders.values()) - {report.run for report in reports}:
        log.warning("run folder %s is refused: it holds nothing", run)
        reports.append(FolderReport(run))
    return sorted(reports, key=lambda report: report.run)


def load_run(
    spark: SparkSession,
    bronze_root: str,
    silver_path: str,
    day: date | str,
    hour: int | str,
    *,
    default_ids: dict[str, int] | None = None,
    loaded_at: datetime | None = None,
) -> FolderReport:
    """Load one run folder, raising `RejectedInputError` if it is missing or fails validation."""
    run = RunHour.of(day, hour)
    reports = load_runs(
        spark,
        bronze_root,
        silver_path,
        run,
        run,
        default_ids=default_ids,
        loaded_at=loaded_at,
    )
    report = reports[0] if reports else FolderReport(run)
    if report.refused:
        raise RejectedInputError(f"run folder {run} is refused: {report.verdict}")
    return report


def hourly_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pending uploads to run folders, load them all and return the new silver table."""
    root = new_scratch_path(spark, "hourly-load")
    bronze.write_uploads(read_table(spark, data_dir, "bronze_hourly"), f"{root}/bronze")
    load_runs(spark, f"{root}/bronze", f"{root}/silver")
    return hourly_silver(spark, f"{root}/silver").read().select(*READING_COLUMNS)
