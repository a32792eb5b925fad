"""Archive load: overwrite or upsert historical silver from a CSV delivery."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from hazeline.errors import RejectedInputError
from hazeline.frames import cached
from hazeline.functions.numbers import parse_decimal, finite_or_null
from hazeline.functions.times import parse_archive_date
from hazeline.operators.keyed import anti_join, pick_per_key
from hazeline.schemas import ARCHIVE_MEASURES, HISTORICAL_SILVER
from hazeline.sources import archive
from hazeline.sources.dataset import read_table
from hazeline.sources.parquet_table import ParquetTable
from hazeline.sources.silver import historical_silver, with_ingested_at
from hazeline.storage import new_scratch_path

log = logging.getLogger(__name__)

DAY_KEY = ("city_id", "date")


@dataclass(frozen=True)
class DeliveryReport:
    """Row counts for a delivery: total, with all measures null, and with measures but no date."""

    row_count: int
    all_null_count: int
    undated_count: int


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse archive dates to ISO strings and measures to numbers. Invalid values become null."""
    measures = {name: parse_decimal(col(name)) for name in ARCHIVE_MEASURES}
    return lines.withColumns(
        {"date": parse_archive_date(col("date")).cast("string"), **measures}
    )


def has_measure() -> Column:
    return coalesce(*ARCHIVE_MEASURES).isNotNull()


def delivery_count_aggregates(is_valid: Column) -> list[Column]:
    """Return the aggregate expressions that compute a `DeliveryReport` from parsed lines."""
    return [
        count("*").alias("row_count"),
        count_if(~is_valid).alias("all_null_count"),
        count_if(is_valid & col("date").isNull()).alias("undated_count"),
    ]


def replace_history(
    silver: ParquetTable,
    lines: DataFrame,
    *,
    require_measures: bool = False,
    loaded_at: datetime | None = None,
) -> DeliveryReport:
    """Overwrite historical silver with the lines that have a measure, preserving unknown columns.

    An empty delivery is rejected before anything is written; with `require_measures`, so is one
    that would leave silver empty. That check needs only one row, so the counts can be collected
    during the write and the delivery is scanned only once.
    """
    parsed_df = parse_lines(lines)
    if (parsed_df.filter(has_measure()) if require_measures else lines).isEmpty():
        raise RejectedInputError("the archive delivery has no usable line")
    observation = Observation()
    valid_df = parsed_df.observe(
        observation, *delivery_count_aggregates(has_measure())
    ).filter(has_measure())
    silver.rewrite(with_ingested_at(valid_df, loaded_at))
    report = DeliveryReport(**observation.get)
    log.info("historical silver is replaced: %s", report)
    return report


def load_archive(
    spark: SparkSession,
    csv_path: str,
    silver_path: str,
    *,
    city_id: int | None = None,
    multi_line: bool = False,
    require_measures: bool = False,
) -> DeliveryReport:
    """Read a CSV delivery with `archive.read_delivery` and pass it to `replace_history`."""
    lines = archive.read_delivery(
        spark, csv_path, city_id=city_id, multi_line=multi_line
    )
    silver = historical_silver(spark, silver_path)
    return replace_history(silver, lines, require_measures=require_measures)


def upsert_history(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert one row per city and day, replacing all its existing rows, and add ``action``.

    Only existing rows within the delivery's date range are shuffled.
    """
    in_date_range = col("date").between(
        *updates_df.agg(F.min("date"), F.max("date")).first()
    )
    existing_df = existing_df.withColumns(
        {name: finite_or_null(col(name)) for name in ARCHIVE_MEASURES}
    )
    measures = struct(*ARCHIVE_MEASURES)
    # All of a day's rows equal the update if and only if their min and max both do.
    daily_bounds_df = existing_df.groupBy(*DAY_KEY).agg(
        F.min(measures).alias("least"), F.max(measures).alias("greatest")
    )
    action = (
        when(col("least").isNull(), "inserted")
        .when((measures == col("least")) & (measures == col("greatest")), "unchanged")
        .otherwise("revised")
    )
    joined_df = updates_df.join(
        daily_bounds_df.filter(in_date_range), list(DAY_KEY), "left"
    )
    changes_df = joined_df.withColumn("action", action).drop("least", "greatest")
    retained_df = anti_join(
        existing_df.filter(in_date_range), updates_df, DAY_KEY
    ).unionByName(existing_df.filter(~in_date_range.eqNullSafe(True)))
    return retained_df.withColumn("action", lit("kept")).unionByName(
        changes_df, allowMissingColumns=True
    )


def merge_history(
    silver: ParquetTable, lines: DataFrame, loaded_at: datetime | None = None
) -> DeliveryReport:
    """Upsert a delivery into historical silver, preserving days that are not in the delivery.

    Lines are deduplicated per city and day, keeping the highest ``line_id``.
    """
    with cached(parse_lines(lines)) as parsed_df:
        report = DeliveryReport(
            *parsed_df.agg(*delivery_count_aggregates(has_measure())).first()
        )
        if report.row_count == 0:
            raise RejectedInputError("the archive delivery has no line")
        if report.all_null_count or report.undated_count:
            log.warning("lines without a measure or a date are not merged: %s", report)
        valid_df = parsed_df.filter(has_measure() & col("date").isNotNull())
        with cached(
            pick_per_key(valid_df, DAY_KEY, ["line_id"]).drop("line_id")
        ) as updates_df:
            existing_df = silver.read_for_update(all_columns=True)
            silver.rewrite(
                upsert_history(existing_df, with_ingested_at(updates_df, loaded_at))
            )
    return report


def merge_archive(
    spark: SparkSession,
    csv_path: str,
    silver_path: str,
    *,
    city_id: int | None = None,
    multi_line: bool = False,
) -> DeliveryReport:
    """Read a CSV delivery with `archive.read_delivery` and pass it to `merge_history`."""
    lines = archive.read_delivery(
        spark, csv_path, city_id=city_id, multi_line=multi_line, ordered=True
    )
    return merge_history(historical_silver(spark, silver_path), lines)


def write_delivery_csv(spark: SparkSession, data_dir: str) -> str:
    """Write a dataset's archive lines as bronze CSV to a scratch folder and return its path."""
    path = new_scratch_path(spark, "archive-csv")
    archive.write_delivery(
        read_table(spark, data_dir, "archive_rows").drop("line_id"), path
    )
    return path


def historical_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive delivery from CSV and return the resulting silver table."""
    silver_path = new_scratch_path(spark, "historical-silver")
    load_archive(
        spark, write_delivery_csv(spark, data_dir), silver_path, multi_line=True
    )
    return historical_silver(spark, silver_path).read().drop("ingested_at")


def historical_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive delivery into a copy of silver and return it with each row's action."""
    silver = historical_silver(spark, new_scratch_path(spark, "historical-silver"))
    silver.append(read_table(spark, data_dir, "raw_historical"))
    merge_history(silver, read_table(spark, data_dir, "archive_rows"))
    merged_table = ParquetTable(
        spark, silver.path, f"{HISTORICAL_SILVER}, action string"
    )
    return merged_table.read().drop("ingested_at")


def archive_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the older archive uploads as strings, mapping columns by each file's own header."""
    return archive.parse_csv_files(read_table(spark, data_dir, "archive_files"))
