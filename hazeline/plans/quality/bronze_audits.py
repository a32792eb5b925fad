"""Audits of incoming data: API fetches, hourly uploads and archive deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    from_json,
    lower,
    schema_of_variant,
    struct,
    try_parse_json,
    unix_date,
    when,
    zeroifnull,
)

from hazeline.frames import literal_frame
from hazeline.functions.numbers import parse_decimal
from hazeline.functions.times import HOURS_PER_DAY, parse_archive_date
from hazeline.operators.documents import with_json_object
from hazeline.operators.series import expand_range
from hazeline.plans.ingest.historical import (
    has_measure,
    delivery_count_aggregates,
    parse_lines,
)
from hazeline.plans.ingest.hourly import folder_counts, folder_verdict
from hazeline.plans.ingest.landing import OUTCOMES, parse_fetches
from hazeline.schemas import RUN_KEY
from hazeline.sources import bronze
from hazeline.sources.archive import ARCHIVE_COLUMNS
from hazeline.sources.dataset import read_table
from hazeline.storage import checkpoint_rows


def summarise_fetches(payloads: DataFrame) -> DataFrame:
    """Count fetches by outcome, retried runs and failed runs per city and UTC run date."""
    group_keys = ("city_id", "run_date")
    runs = (
        parse_fetches(payloads, top_level=(), measures=())
        .withColumn("run_date", col("run_date").cast("date"))
        .groupBy(*group_keys, "station_id", "run_started_at")
        .agg(
            count("*").alias("fetches"),
            *(
                count_if(col("outcome") == outcome).alias(outcome)
                for outcome in OUTCOMES
            ),
        )
    )
    return runs.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in ("fetches", *OUTCOMES)),
        count("*").alias("runs"),
        count_if(col("fetches") > 1).alias("retried_runs"),
        count_if(col("succeeded") == 0).alias("lost_runs"),
    )


def audit_run_hours(uploads: DataFrame) -> DataFrame:
    """Run pre-load validation for each hour from the first to the last run folder, including gaps."""
    run_date = col("run_date").cast("date")
    run_hour = col("run_hour").cast("int")
    epoch_hour = unix_date(run_date) * HOURS_PER_DAY + run_hour
    bounds = uploads.agg(
        F.min(epoch_hour).alias("first"), F.max(epoch_hour).alias("last")
    )
    hours = expand_range(bounds, col("first"), col("last"), "number")
    expected_runs = hours.withColumns(bronze.run_columns(col("number"))).select(
        *RUN_KEY
    )
    records = bronze.parse_uploads(uploads, numbers=["us_aqi"])
    run_counts = expected_runs.join(folder_counts(records), list(RUN_KEY), "left")
    return run_counts.fillna(0).withColumn("verdict", folder_verdict())


def profile_field_types(uploads: DataFrame) -> DataFrame:
    """Profile the top-level keys of valid uploads and their JSON types per run date."""
    parsed_uploads = with_json_object(uploads, "body", "observed_at string", "record")
    valid_uploads = parsed_uploads.filter(col("record").isNotNull())
    document = try_parse_json(col("body").outer())
    fields = valid_uploads.lateralJoin(
        uploads.sparkSession.tvf.variant_explode_outer(document)
    )
    fields = fields.withColumn("kind", schema_of_variant("value"))
    json_type = _json_type(col("key"), col("kind")).alias("json_type")
    # Count each file once, using its first field or the single null row from an empty object.
    counts = checkpoint_rows(
        fields.groupBy("run_date", col("key").alias("field"), json_type).agg(
            count("*").alias("files"), count_if(zeroifnull("pos") == 0).alias("firsts")
        )
    )
    totals = counts.groupBy("run_date").agg(F.sum("firsts").alias("valid_files"))
    share = (col("files") / col("valid_files")).alias("share")
    field_counts = counts.filter(col("field").isNotNull()).join(totals, "run_date")
    return field_counts.select("run_date", "field", "json_type", "files", share)


def audit_delivery(lines: DataFrame, cities: DataFrame) -> DataFrame:
    """Count received, dropped and undated archive lines per city; mark cities with no lines empty."""
    # As a separate column, the check short-circuits parsing at a line's first numeric value.
    flagged_lines = parse_lines(lines).select(
        "city_id", "date", has_measure().alias("has_measure")
    )
    counts = flagged_lines.groupBy("city_id").agg(
        *delivery_count_aggregates(col("has_measure"))
    )
    return (
        counts.join(cities.select("city_id"), "city_id", "full")
        .fillna(0)
        .select(
            "city_id",
            "row_count",
            "all_null_count",
            (col("row_count") - col("all_null_count")).alias("kept_count"),
            "undated_count",
            when(col("row_count") == 0, "empty").otherwise("pass").alias("verdict"),
        )
    )


def summarise_parse_failures(lines: DataFrame) -> DataFrame:
    """Count null, parsed and unparseable values per archive column, with the most common failure."""
    fields = lines.unpivot([], list(ARCHIVE_COLUMNS), "column_name", "text")
    value_counts = fields.groupBy("column_name", "text").agg(count("*").alias("copies"))
    text, frequency = col("text"), col("copies")
    is_parseable = when(
        col("column_name") == "date", parse_archive_date(text).isNotNull()
    ).otherwise(parse_decimal(text).isNotNull())
    is_parse_failure = text.isNotNull() & ~is_parseable
    top_failure = F.min(
        when(is_parse_failure, struct((-frequency).alias("rarity"), text))
    )
    audit = value_counts.groupBy("column_name").agg(
        F.sum(when(text.isNull(), frequency)).alias("null_count"),
        F.sum(when(is_parseable, frequency)).alias("parsed_count"),
        F.sum(when(is_parse_failure, frequency)).alias("lost_count"),
        top_failure["text"].alias("top_lost_text"),
        (-top_failure["rarity"]).alias("top_lost_count"),
    )
    column_names = [[name] for name in ARCHIVE_COLUMNS]
    expected_columns = literal_frame(
        lines.sparkSession, column_names, "column_name string"
    )
    return expected_columns.join(audit, "column_name", "left").fillna(0)


def _json_type(key: Column, variant_type: Column) -> Column:
    """Map the variant type of a field in ``body`` to its JSON type.

    Variants store integers beyond 64 bits as decimals or doubles, so those types are resolved from
    the raw JSON text.
    """
    is_wide_numeric = variant_type.isin(
        "DOUBLE", *(f"DECIMAL({digits},0)" for digits in range(19, 39))
    )
    raw_value = from_json("body", "map<string, string>")[key]
    return (
        when(variant_type == "BIGINT", "integer")
        .when(variant_type == "VOID", "null")
        .when(variant_type.isin("STRING", "BOOLEAN"), lower(variant_type))
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(is_wide_numeric & raw_value.rlike(r"^-?\d+\z"), "integer")
        .otherwise("decimal")
    )


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report API fetch outcomes per city and day."""
    return summarise_fetches(read_table(spark, data_dir, "api_payloads"))


def hourly_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run folder would pass pre-load validation."""
    return audit_run_hours(read_table(spark, data_dir, "bronze_hourly"))


def bronze_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and value types of hourly uploads to reveal schema drift between files."""
    return profile_field_types(read_table(spark, data_dir, "bronze_hourly"))


def archive_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation results for each city in the archive delivery."""
    lines = read_table(spark, data_dir, "archive_rows")
    return audit_delivery(lines, read_table(spark, data_dir, "cities"))


def archive_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many values in each archive column would fail to parse and load as null."""
    return summarise_parse_failures(read_table(spark, data_dir, "archive_rows"))
