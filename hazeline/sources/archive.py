"""Archive bronze: daily means per city as CSV with a header. All fields are read as strings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    col,
    concat,
    explode,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    size,
    struct,
    transform,
    when,
)

from hazeline.errors import RejectedInputError
from hazeline.functions.delimited import split_csv_fields, split_lines
from hazeline.schemas import ARCHIVE_MEASURES

ARCHIVE_COLUMNS = ("date", *ARCHIVE_MEASURES)

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_delivery(df: DataFrame, path: str) -> None:
    """Write archive rows to a new folder as CSV, preserving field values exactly."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_delivery(
    spark: SparkSession,
    path: str,
    *,
    city_id: int | None = None,
    multi_line: bool = False,
    ordered: bool = False,
) -> DataFrame:
    """Read the CSV files of one delivery by column name, including unknown columns.

    Mismatched headers fail the read instead of being mapped by position; use `parse_csv_files`
    for such files. `city_id` supplies the city when the delivery has no such column. `multi_line`
    allows newlines in quoted fields but makes files non-splittable. `ordered` adds a ``line_id``,
    if missing, that sorts by file name and then by position in the file.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, enforceSchema=False, multiLine=multi_line
    )
    df = reader.csv(path)
    if not df.columns:
        raise RejectedInputError(f"the delivery {path} is empty")
    df = df.toDF(*(_canonical_name(name) for name in df.columns))
    id_cols = [name for name in ("line_id", "city_id") if name in df.columns]
    if ordered and "line_id" not in df.columns:
        sort_key = (
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id(),
        )
        df = df.withColumn("line_id", struct(*sort_key))
    if city_id is not None and "city_id" not in df.columns:
        df = df.withColumn("city_id", lit(city_id).cast("bigint"))
    missing_cols = [
        name for name in ("city_id", *ARCHIVE_COLUMNS) if name not in df.columns
    ]
    if missing_cols:
        raise RejectedInputError(
            f"the delivery {path} lacks the columns {', '.join(missing_cols)}"
        )
    return df.withColumns({name: col(name).cast("bigint") for name in id_cols})


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each small CSV file as one row of ``file`` and ``content`` for `parse_csv_files`."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.selectExpr("_metadata.file_path AS file", "value AS content")


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Parse CSV ``content`` into one row per data line, using each file's own header.

    Other input columns are passed through. Fields with unknown names are collected in ``extra``.
    """
    id_cols = [name for name in files.columns if name != "content"]
    with_lines = files.select(*id_cols, split_lines(col("content")).alias("lines"))
    with_header = with_lines.withColumn(
        "header", split_csv_fields(lower(get("lines", 0)))
    )
    indices = struct(*(_header_index(name).alias(name) for name in ARCHIVE_COLUMNS))
    extra_names = array_except("header", array(*map(lit, ARCHIVE_COLUMNS)))
    extra_indices = transform(extra_names, _header_index)
    with_indices = with_header.withColumns(
        {"places": indices, "extra_places": extra_indices}
    )
    data_lines = with_indices.withColumn(
        "line", explode(F.slice("lines", 2, size("lines")))
    )
    parsed = data_lines.withColumn("fields", split_csv_fields(col("line")))

    extras = transform(
        "extra_places",
        lambda index: concat(get("header", index), lit("="), _field_at(index)),
    )
    known_cols = (
        _field_at(col("places")[name]).alias(name) for name in ARCHIVE_COLUMNS
    )
    return parsed.select(
        *id_cols, *known_cols, nullif(array_join(extras, ";"), lit("")).alias("extra")
    )


def _header_index(name: Column | str) -> Column:
    """Return the first zero-based index of `name` in the header, or -1 (no field) if absent."""
    return (array_position("header", name) - 1).cast("int")


def _field_at(index: Column) -> Column:
    value = get("fields", index)
    return when(value != "", value)


def _canonical_name(name: str) -> str:
    return (
        name.lower()
        if name.lower() in ("line_id", "city_id", *ARCHIVE_COLUMNS)
        else name
    )
