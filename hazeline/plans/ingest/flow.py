"""Hourly ingestion flow: land API responses in bronze, then load them into silver."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazeline.plans.ingest.hourly import FolderReport, load_runs
from hazeline.plans.ingest.landing import LandingReport, land_payloads
from hazeline.sources.bronze import RunHour
from hazeline.sources.dataset import read_table
from hazeline.sources.silver import READING_COLUMNS, hourly_silver
from hazeline.storage import new_scratch_path


@dataclass(frozen=True)
class FlowReport:
    fetches: LandingReport
    folders: list[FolderReport]


def run_hourly_flow(
    payloads: DataFrame,
    bronze_root: str,
    silver_path: str,
    first: RunHour | None = None,
    last: RunHour | None = None,
) -> FlowReport:
    """Land and load the run hours from `first` to `last` (all by default).

    The flow is stateless and idempotent: landing replaces records, and loading syncs silver with
    them. After an interruption or a new fetch, simply rerun it.
    """
    run_started_at = col("run_started_at")
    if first:
        payloads = payloads.filter(run_started_at >= first.start)
    if last:
        payloads = payloads.filter(run_started_at < last.start + timedelta(hours=1))
    landing_report = land_payloads(payloads, bronze_root)
    folder_reports = load_runs(
        payloads.sparkSession, bronze_root, silver_path, first, last
    )
    return FlowReport(landing_report, folder_reports)


def hourly_ingest_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all fetches through bronze into an empty silver table and return that table."""
    root = new_scratch_path(spark, "hourly-flow")
    run_hourly_flow(
        read_table(spark, data_dir, "api_payloads"), f"{root}/bronze", f"{root}/silver"
    )
    return hourly_silver(spark, f"{root}/silver").read().select(*READING_COLUMNS)
