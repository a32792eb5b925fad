"""Exploratory queries on hourly silver: date range summaries and a preview of the latest rows."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc

from hazeline.plans.ingest.hourly_upkeep import create_scratch_silver
from hazeline.schemas import HOURLY_SILVER
from hazeline.sources.catalog import Warehouse
from hazeline.sources.dataset import read_table

log = logging.getLogger(__name__)


def summarise_dates(
    warehouse: Warehouse, silver_path: str, start_date: date, end_date: date
) -> DataFrame:
    """Compute row count, null AQI count, mean AQI and maximum PM2.5 per city and partition date.

    The date range is inclusive. Partitions are pruned through the catalog, so directories outside
    the range are neither read nor listed.
    """
    silver_df = warehouse.register_source(
        "hourly_by_date", silver_path, HOURLY_SILVER, "date"
    )
    in_range_df = silver_df.filter(col("date").between(start_date, end_date))
    return in_range_df.groupBy("city_id", "date").agg(
        count("*").alias("row_count"),
        count_if(col("us_aqi").isNull()).alias("null_aqi_count"),
        avg("us_aqi").alias("mean_us_aqi"),
        F.max("pm2_5").alias("max_pm2_5"),
    )


def get_latest_loaded_rows(silver_df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the most recently ingested rows, breaking ties on the other columns. Logs the schema.

    The cutoff is computed from ``ingested_at`` alone, so full rows are read only from the latest
    loads.
    """
    log.info("columns of the previewed table:\n%s", silver_df.schema.treeString())
    other_cols = [name for name in silver_df.columns if name != "ingested_at"]
    latest_loads = (
        silver_df.select("ingested_at").orderBy(desc("ingested_at")).limit(num_rows)
    )
    is_recent = col("ingested_at") >= latest_loads.agg(F.min("ingested_at")).scalar()
    sorted_df = silver_df.filter(is_recent).orderBy(desc("ingested_at"), *other_cols)
    return sorted_df.select(*other_cols, "ingested_at").limit(num_rows)


def silver_date_range_scan(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 3, 3),
    end_date: date = date(2025, 3, 9),
) -> DataFrame:
    """Write hourly silver partitioned by date and summarise a range from the external table."""
    silver = create_scratch_silver(spark, data_dir)
    return summarise_dates(Warehouse.scratch(spark), silver.path, start_date, end_date)


def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently ingested rows of hourly silver."""
    return get_latest_loaded_rows(read_table(spark, data_dir, "raw_hourly"))
