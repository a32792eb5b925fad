"""Consistency checks for well-formed rows.

Rows are checked against the station register, other layers, their own values and their fetch time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    struct,
    unix_seconds,
    when,
)

from hazeline.functions.aqi import is_valid_aqi
from hazeline.functions.numbers import settled
from hazeline.functions.times import (
    LENIENT_LOCAL_TIMESTAMP,
    SECONDS_PER_HOUR,
    LOCAL_TIMESTAMP,
    is_on_dates,
    to_epoch_minute,
    week_start,
)
from hazeline.operators.index_scale import with_sub_index
from hazeline.operators.keyed import null_safe_join, pick_per_key, approx_semi_join
from hazeline.plans.ingest.hourly import to_readings
from hazeline.plans.ingest.hourly_upkeep import READING_KEY
from hazeline.plans.ingest.landing import parse_fetches
from hazeline.plans.quality.freshness import WARN_AFTER_HOURS
from hazeline.plans.warehouse.staging import read_readings
from hazeline.schemas import MEASURES, POLLUTANTS, RUN_KEY
from hazeline.sources import bronze
from hazeline.sources.dataset import read_table
from hazeline.sources.silver import collect_reading_days
from hazeline.storage import checkpoint_rows

# The width of the narrowest AQI category.
INDEX_TOLERANCE = 50.0


def compare_with_register(silver_rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Compare loaded station-city pairs with the register and report a ``finding`` for each.

    The marts use each row's own city, so a station loaded under the wrong city distorts that
    city's means.
    """
    loaded_stations = silver_rows.groupBy(
        "station_id", col("city_id").alias("loaded_city_id")
    ).agg(count("*").alias("row_count"), F.max("ingested_at").alias("max_loaded_at"))
    register = stations.select("station_id", col("city_id").alias("registered_city_id"))
    finding = (
        when(col("row_count") == 0, "never_loaded")
        .when(col("registered_city_id").isNull(), "unregistered")
        .when(col("registered_city_id") == col("loaded_city_id"), "ok")
        .otherwise("other_city")
    )
    comparison = register.join(loaded_stations, "station_id", "full").fillna(
        0, "row_count"
    )
    return comparison.withColumn("finding", finding)


def compare_with_silver(bronze_records: DataFrame, silver_rows: DataFrame) -> DataFrame:
    """Count the timestamped records per run folder that are missing, equal or different in silver.

    Each record is compared with the latest loaded version of its reading. ``missing`` records need
    a backfill and ``differing`` records need a merge. Silver is read only for the records' dates,
    and unrelated readings are filtered out before deduplication.
    """
    measures = struct(*MEASURES)
    valid_records = bronze_records.filter(
        col("readable") & LOCAL_TIMESTAMP.matches("observed_at")
    )
    incoming = checkpoint_rows(
        to_readings(valid_records).select(
            *RUN_KEY, *READING_KEY, measures.alias("delivered")
        )
    )
    pruned_silver = silver_rows.filter(
        is_on_dates("timestamp", collect_reading_days(incoming))
    )
    versions = approx_semi_join(pruned_silver, incoming, READING_KEY).withColumn(
        "stored", measures
    )
    latest = pick_per_key(
        versions.select(*READING_KEY, "ingested_at", "stored"),
        READING_KEY,
        ["ingested_at"],
    )
    return (
        null_safe_join(incoming, latest, READING_KEY, "left")
        .groupBy(*RUN_KEY)
        .agg(
            count("*").alias("records"),
            count_if(col("stored").isNull()).alias("missing"),
            count_if(col("stored") == col("delivered")).alias("alike"),
            count_if(col("stored") != col("delivered")).alias("differing"),
        )
    )


def compare_with_scale(
    readings: DataFrame, bands: DataFrame, tolerance: float = INDEX_TOLERANCE
) -> DataFrame:
    """Summarise reported AQI minus the AQI computed from concentrations, per station and week.

    Only readings with all six concentrations and a valid AQI are compared. ``far_off`` counts those
    that differ by more than `tolerance`, which suggests a sensor spike or a stale index.
    """
    complete_readings = readings.filter(
        " AND ".join(f"{name} >= 0" for name in POLLUTANTS)
    )
    for name in POLLUTANTS:
        complete_readings = with_sub_index(
            complete_readings, bands, name, f"{name}_index"
        )
    computed_aqi = greatest(*(f"{name}_index" for name in POLLUTANTS))
    differences = complete_readings.filter(is_valid_aqi(col("us_aqi"))).select(
        "station_id",
        week_start(col("observed_at").cast("date")).alias("week_start"),
        (col("us_aqi") - computed_aqi).alias("difference"),
    )
    abs_difference = F.abs("difference")
    return differences.groupBy("station_id", "week_start").agg(
        count("difference").alias("readings"),
        avg("difference").alias("mean_difference"),
        avg(abs_difference).alias("mean_abs_difference"),
        count_if(settled(abs_difference) > tolerance).alias("far_off"),
    )


def compute_response_staleness(payloads: DataFrame) -> DataFrame:
    """Summarise the age of API readings at fetch time, per station and run date.

    A stale response loads normally and passes the freshness checks, but contains no new data.
    A response counts as ``untimed`` if its timestamp or UTC offset cannot be parsed.
    """
    fetches = parse_fetches(payloads, top_level=["utc_offset_seconds"], measures=())
    local_seconds = to_epoch_minute(LENIENT_LOCAL_TIMESTAMP.parse("observed_at")) * 60
    age_seconds = unix_seconds("fetched_at") - local_seconds + col("utc_offset_seconds")
    responses = fetches.filter(col("outcome") == "succeeded").select(
        "station_id", col("run_date").cast("date"), age_seconds.alias("age")
    )
    return responses.groupBy("station_id", "run_date").agg(
        count("*").alias("answers"),
        count_if(col("age").isNull()).alias("untimed"),
        count_if(col("age") > WARN_AFTER_HOURS * SECONDS_PER_HOUR).alias("stale"),
        F.max("age").alias("max_age_seconds"),
    )


def station_register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each station in hourly silver is registered, and under the same city."""
    silver_rows = read_table(spark, data_dir, "raw_hourly")
    return compare_with_register(silver_rows, read_table(spark, data_dir, "stations"))


def bronze_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which run folders contain readings that are missing or different in silver."""
    bronze_records = bronze.parse_uploads(
        read_table(spark, data_dir, "bronze_hourly"), MEASURES
    )
    return compare_with_silver(
        bronze_records, read_table(spark, data_dir, "raw_hourly")
    )


def aqi_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's reported AQI with the AQI computed from its concentrations, by week."""
    bands = read_table(spark, data_dir, "index_bands")
    return compare_with_scale(read_readings(spark, data_dir), bands)


def stale_answer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the API returned a reading over two hours old for each station."""
    return compute_response_staleness(read_table(spark, data_dir, "api_payloads"))
