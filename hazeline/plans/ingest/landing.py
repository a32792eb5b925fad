"""Landing: flatten API responses into bronze records, one per station and run hour."""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_union, coalesce, col, lit, struct, when

from hazeline.frames import cached
from hazeline.functions.numbers import parse_decimal
from hazeline.functions.times import utc_hour_number
from hazeline.operators.documents import with_json_object
from hazeline.schemas import MEASURES, COORDINATES, RUN_KEY, columns_ddl
from hazeline.sources import answers, bronze
from hazeline.sources.bronze import RunHour
from hazeline.sources.dataset import read_table
from hazeline.sources.folder_swap import FolderSwap
from hazeline.storage import new_scratch_path

log = logging.getLogger(__name__)

OUTCOMES = ("unreadable", "no_current", "succeeded")
SECOND_DELIVERY_FROM = datetime.fromisoformat("2025-03-18T03:05+00:00")
_SUBFOLDERS_PER_DELIVERY = 256
_RECORD_KEY = ("station_id", *RUN_KEY)
_CONTENT_COLUMNS = ("observed_at", *COORDINATES, *MEASURES)
_RECORD_COLUMNS = (*_RECORD_KEY, "city_id", "ingested_at", *_CONTENT_COLUMNS)


@dataclass(frozen=True)
class LandingReport:
    """Fetch counts by outcome."""

    succeeded: int = 0
    unreadable: int = 0
    no_current: int = 0

    @property
    def failed(self) -> int:
        return self.unreadable + self.no_current


def parse_fetches(
    payloads_df: DataFrame,
    top_level: Sequence[str] = COORDINATES,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Parse each fetch, adding its run key, outcome, observation time and given numeric fields."""
    current_ddl = f"current struct<{columns_ddl(('time', *measures), 'string')}>"
    schema = ", ".join([*(f"{name} string" for name in top_level), current_ddl])
    parsed_df = with_json_object(payloads_df, "body", schema, "answer")
    outcome = (
        when(col("answer").isNull(), "unreadable")
        .when(col("answer.current").isNull(), "no_current")
        .otherwise("succeeded")
    )
    fields = {
        **bronze.run_columns(utc_hour_number(col("run_started_at"))),
        "outcome": outcome,
        "observed_at": col("answer.current.time"),
        **{name: parse_decimal(col(f"answer.{name}")) for name in top_level},
        **{name: parse_decimal(col(f"answer.current.{name}")) for name in measures},
    }
    return parsed_df.withColumns(fields).drop("body", "answer")


def records_to_land(fetches_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Return the latest successful fetch, new or landed, per station and run hour as a flat record.

    A record that supersedes one in `landed_df` inherits its ``replaces`` and adds its ``observed_at``.
    """
    succeeded_df = fetches_df.filter(col("outcome") == "succeeded")
    new_df = succeeded_df.withColumnRenamed("fetched_at", "ingested_at").select(
        *_RECORD_COLUMNS, "fetch_id"
    )
    combined_df = new_df.unionByName(
        landed_df.withColumn("is_landed", lit(True)), allowMissingColumns=True
    )
    record = struct("ingested_at", "fetch_id", "city_id", *_CONTENT_COLUMNS).alias(
        "record"
    )
    latest_df = combined_df.groupBy(*_RECORD_KEY).agg(
        F.max(record).alias("last"),
        F.max(when(col("is_landed"), struct(record, "replaces"))).alias("old"),
    )
    existing = col("old")
    inherited_times = coalesce(existing.replaces, array().cast("array<string>"))
    superseded_times = array_union(inherited_times, array(existing.record.observed_at))
    replaces = when(col("last") != existing.record, superseded_times).otherwise(
        existing.replaces
    )
    return latest_df.select(*_RECORD_KEY, "last.*", replaces.alias("replaces"))


def land_payloads(payloads_df: DataFrame, bronze_root: str) -> LandingReport:
    """Land fetches in their run folders and report any failures.

    A record replaces the existing one for its station and run, unless that one was fetched later.
    Reruns are therefore idempotent, and a run can be landed in several batches, in any order.
    Files that other writers have added to a run folder are left untouched.
    """
    spark = payloads_df.sparkSession
    FolderSwap(spark, bronze_root).recover()
    with cached(parse_fetches(payloads_df)) as fetches_df:
        outcome_counts, runs = Counter(), set()
        for day, hour, outcome, count in (
            fetches_df.groupBy(*RUN_KEY, "outcome").count().collect()
        ):
            outcome_counts[outcome] += count
            if outcome == "succeeded":
                runs.add(RunHour(day, hour))
        if runs:
            landed_df = bronze.read_landed_lines(spark, bronze_root, runs)
            bronze.replace_landed(
                records_to_land(fetches_df, landed_df), bronze_root, runs
            )
    report = LandingReport(**outcome_counts)
    if report.failed:
        log.warning("%d fetches landed nothing: %s", report.failed, report)
    return report


def land_files(
    spark: SparkSession, responses_dir: str, bronze_root: str
) -> LandingReport:
    """Run `land_payloads` on the response files under a folder, without modifying them."""
    return land_payloads(answers.read_responses(spark, responses_dir), bronze_root)


def classify_fetch_outcomes(payloads_df: DataFrame, bronze_root: str) -> DataFrame:
    """Return each fetch's outcome after landing, with its stored record if it was ``landed``.

    The other outcomes are ``unreadable``, ``no_current`` and ``superseded`` (by a later fetch).
    """
    landed_df = _read_all_landed_lines(payloads_df.sparkSession, bronze_root).select(
        *_RECORD_KEY,
        "fetch_id",
        col("ingested_at").alias("fetched_at"),
        struct(*_CONTENT_COLUMNS).alias("record"),
    )
    fetches_df = parse_fetches(payloads_df, top_level=(), measures=())
    joined_df = fetches_df.join(
        landed_df, [*_RECORD_KEY, "fetch_id", "fetched_at"], "left"
    )
    outcome = (
        when(col("outcome") != "succeeded", col("outcome"))
        .when(col("record").isNull(), "superseded")
        .otherwise("landed")
    )
    id_cols = "fetch_id", "city_id", "station_id"
    return joined_df.select(*id_cols, *RUN_KEY, outcome.alias("outcome"), "record.*")


def read_landed_records(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Read all landed records, one per station and run hour."""
    return _read_all_landed_lines(spark, bronze_root).select(*_RECORD_COLUMNS)


def _read_all_landed_lines(spark: SparkSession, bronze_root: str) -> DataFrame:
    runs = set(bronze.find_run_folders(spark, bronze_root).values())
    return bronze.read_landed_lines(spark, bronze_root, runs)


def land_api_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all fetches and return the records as read back from bronze."""
    bronze_root = new_scratch_path(spark, "bronze")
    land_payloads(read_table(spark, data_dir, "api_payloads"), bronze_root)
    return read_landed_records(spark, bronze_root)


def land_saved_answers(
    spark: SparkSession,
    data_dir: str,
    second_delivery_from: datetime = SECOND_DELIVERY_FROM,
) -> DataFrame:
    """Save the fetches as files, land them in two deliveries and return each file's outcome."""
    root = new_scratch_path(spark, "answers")
    payloads_df = read_table(spark, data_dir, "api_payloads")
    is_first_delivery = col("fetched_at") < second_delivery_from
    for delivery, condition in (
        ("first", is_first_delivery),
        ("second", ~is_first_delivery),
    ):
        folder = f"{root}/saved/{delivery}"
        answers.write_responses(
            payloads_df.filter(condition), folder, _SUBFOLDERS_PER_DELIVERY
        )
        land_files(spark, folder, f"{root}/bronze")
    return classify_fetch_outcomes(
        answers.read_responses(spark, f"{root}/saved"), f"{root}/bronze"
    )
