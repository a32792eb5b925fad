"""Hourly bronze: JSON files partitioned by UTC run hour.

A run folder is ``run_date=<date>/run_hour=<HH>`` or simply ``<date>/<HH>``. Collectors write one
file per record, which is valid only if it contains exactly one JSON object. One file per station
and hour makes listing expensive, so Spark packs its own output into JSON Lines in dedicated
subfolders: ``packed=landed`` has one flat record per line, and ``packed=uploads-<id>`` has one
unvalidated body per line. Spark never modifies anything else in a run folder.
"""

import re
import uuid
from collections.abc import Collection, Sequence
from datetime import date, datetime, time, timezone
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    xxhash64,
)

from hazeline import storage
from hazeline.frames import literal_frame
from hazeline.functions.numbers import parse_decimal
from hazeline.functions.times import from_epoch_hour
from hazeline.operators.documents import with_json_object
from hazeline.schemas import MEASURES, COORDINATES, RUN_KEY, columns_ddl
from hazeline.sources.folder_swap import FolderSwap
from hazeline.sources.whole_files import WholeFiles, file_uri

RECORDS_PER_FILE = 200_000

_ID_COLUMNS = ("file_id", "city_id", "station_id")
_NUMERIC_COLUMNS = (*COORDINATES, *MEASURES)
_UPLOAD_SCHEMA = (
    f"{columns_ddl(_ID_COLUMNS, 'bigint')}, landed_at timestamp, body string"
)
# ``replaces`` lists the times of the station's earlier records in the run, so a load can find them.
_LANDED_SCHEMA = (
    "fetch_id bigint, city_id bigint, station_id bigint, ingested_at timestamp, "
    f"observed_at string, {columns_ddl(_NUMERIC_COLUMNS, 'double')}, replaces array<string>"
)
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}
_DATE_FOLDER_PATTERN = r"(?:run_date=)?(\d{4}-\d\d-\d\d)"
_HOUR_FOLDER_PATTERN = r"(?:run_hour=)?(\d\d)"
_RUN_FOLDER_PATTERN = f"(.*/{_DATE_FOLDER_PATTERN}/{_HOUR_FOLDER_PATTERN})/"
_LANDED_FOLDER = "packed=landed"
_UPLOADS_FOLDER = "packed=uploads-"


class RunHour(NamedTuple):
    """The UTC hour in which a run started, formatted as its partition values."""

    run_date: str
    run_hour: str

    @classmethod
    def of(cls, day: date | str, hour: int | str) -> "RunHour":
        """Validate and normalize a date and hour, zero-padding the hour (5 becomes 05)."""
        return cls(date.fromisoformat(str(day)).isoformat(), f"{time(int(hour)):%H}")

    @property
    def start(self) -> datetime:
        return datetime.fromisoformat(str(self)).replace(tzinfo=timezone.utc)

    @property
    def landing_folder(self) -> str:
        """The path of the run's landed records, relative to the bronze root."""
        return f"run_date={self.run_date}/run_hour={self.run_hour}/{_LANDED_FOLDER}"

    def __str__(self) -> str:
        return f"{self.run_date}T{self.run_hour}"


def run_columns(epoch_hour: Column) -> dict[str, Column]:
    """Derive the ``run_date`` and ``run_hour`` columns from a UTC epoch hour."""
    start = from_epoch_hour(epoch_hour)
    return {
        "run_date": start.cast("date").cast("string"),
        "run_hour": lpad(F.hour(start).cast("string"), 2, "0"),
    }


def find_run_folders(
    spark: SparkSession,
    root: str,
    first: RunHour | None = None,
    last: RunHour | None = None,
) -> dict[str, RunHour]:
    """Map folder paths to runs from `first` to `last` inclusive, without listing other days."""
    runs_by_path = {}
    for day_path, day in _list_matching_folders(spark, root, _DATE_FOLDER_PATTERN):
        if (first and day < first.run_date) or (last and day > last.run_date):
            continue
        for path, hour in _list_matching_folders(spark, day_path, _HOUR_FOLDER_PATTERN):
            run = RunHour(day, hour)
            if (first or run) <= run <= (last or run):
                runs_by_path[path] = run
    return runs_by_path


def get_run_folder_versions(spark: SparkSession, root: str) -> dict[str, str]:
    """Return `storage.get_folder_versions` by run folder path, without listing their contents."""
    return {
        f"{day_path}/{name}": version
        for day_path, _ in _list_matching_folders(spark, root, _DATE_FOLDER_PATTERN)
        for name, version in storage.get_folder_versions(spark, day_path).items()
        if re.fullmatch(_HOUR_FOLDER_PATTERN, name)
    }


def run_folder_of(uri: str) -> str:
    """Return the path of the run folder that contains a file."""
    return unquote(re.match(_RUN_FOLDER_PATTERN, uri)[1])


def parse_run_date(uri: str) -> str:
    return re.match(_RUN_FOLDER_PATTERN, uri)[2]


def with_run_columns(files: DataFrame) -> DataFrame:
    """Add ``run_date`` and ``run_hour``, parsed from the ``file`` path."""
    run_cols = (regexp_extract("file", _RUN_FOLDER_PATTERN, group) for group in (2, 3))
    return files.withColumns(dict(zip(RUN_KEY, run_cols)))


def read_records(
    spark: SparkSession, folders: Collection[str], only: Collection[str] | None = None
) -> DataFrame:
    """Read one typed row per upload or landed record in the given run folders.

    `only` restricts the result to the given files. Each row includes its source ``file``.
    ``readable`` is false for an upload that is not exactly one JSON object.
    """
    dfs = []
    if folders:
        files = WholeFiles(spark, folders)
        parent_dirs = {
            unquote(uri.rpartition("/")[0])
            for uri in files.uris
            if not only or uri in only
        }
        landed_dirs = {
            path for path in parent_dirs if path.endswith(f"/{_LANDED_FOLDER}")
        }
        upload_dirs = {path for path in parent_dirs if f"/{_UPLOADS_FOLDER}" in path}
        if landed_dirs:
            dfs.append(
                _parse_landed_records(_read_lines(spark, landed_dirs, _LANDED_SCHEMA))
            )
        if upload_dirs:
            dfs.append(
                _parse_packed_uploads(_read_lines(spark, upload_dirs, _UPLOAD_SCHEMA))
            )
        if parent_dirs - landed_dirs - upload_dirs:
            is_packed = col("file").rlike(f"/({_LANDED_FOLDER}/|{_UPLOADS_FOLDER})")
            dfs.append(_parse_collector_uploads(files.read().filter(~is_packed)))
    if not dfs:
        return _parse_packed_uploads(
            literal_frame(spark, [], f"{_UPLOAD_SCHEMA}, file string")
        )
    records = reduce(DataFrame.unionByName, dfs)
    return records.filter(col("file").isin(*only)) if only else records


def parse_uploads(
    uploads: DataFrame, numbers: Sequence[str] = _NUMERIC_COLUMNS
) -> DataFrame:
    """Parse the ``body`` of each uploaded file into the row format of `read_records`.

    Spark cannot prune the parsed fields here, so pass only the needed numeric columns as `numbers`.
    """
    return _parse_json_bodies(uploads, ["observed_at"], numbers)


def read_landed_lines(
    spark: SparkSession, root: str, runs: Collection[RunHour]
) -> DataFrame:
    """Read the given runs' landed records exactly as they were passed to `replace_landed`."""
    folders = [f"{root}/{run.landing_folder}" for run in runs]
    if existing_folders := [
        folder for folder in folders if storage.exists(spark, folder)
    ]:
        return with_run_columns(
            _read_lines(spark, existing_folders, _LANDED_SCHEMA)
        ).drop("file")
    return literal_frame(
        spark, [], f"{_LANDED_SCHEMA}, {columns_ddl(RUN_KEY, 'string')}"
    )


def replace_landed(records: DataFrame, root: str, runs: Collection[RunHour]) -> None:
    """Atomically replace the landed records of `runs` with the given flat records."""

    def write_partitions(staging_dir: str) -> list[str]:
        _write_lines(records, staging_dir, _LANDED_FOLDER)
        return [run.landing_folder for run in runs]

    FolderSwap(records.sparkSession, root).replace(write_partitions)


def write_uploads(uploads: DataFrame, root: str) -> None:
    """Append raw upload bodies and their ids to their run folders, without validation."""
    _write_lines(uploads, root, f"{_UPLOADS_FOLDER}{uuid.uuid4().hex}")


def _write_lines(df: DataFrame, root: str, subfolder: str) -> None:
    """Append JSON Lines, rebalancing so small runs get one file and skewed runs span many tasks."""
    column, value = subfolder.split("=")
    writer = (
        df.hint("rebalance", *RUN_KEY)
        .withColumn(column, lit(value))
        .write.mode("append")
    )
    writer = writer.options(maxRecordsPerFile=RECORDS_PER_FILE, **_WRITE_OPTIONS)
    writer.partitionBy(*RUN_KEY, column).json(root)


def _read_lines(
    spark: SparkSession, folders: Collection[str], schema: str
) -> DataFrame:
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.json(sorted(folders)).withColumn("file", file_uri())


def _parse_landed_records(df: DataFrame) -> DataFrame:
    """Add record metadata. ``file_id`` is a content hash, so a replacement record gets a new id."""
    metadata = {
        "file_id": xxhash64("fetch_id", "ingested_at", "city_id", *MEASURES),
        "readable": col("fetch_id").isNotNull(),
    }
    return (
        with_run_columns(df)
        .withColumns(metadata)
        .withColumnRenamed("ingested_at", "landed_at")
    )


def _parse_packed_uploads(df: DataFrame) -> DataFrame:
    return parse_uploads(with_run_columns(df))


def _parse_collector_uploads(files: DataFrame) -> DataFrame:
    """Parse collector files, in which the ids and upload time are optional.

    ``file_id`` defaults to a hash of the run and file name, ``landed_at`` to the modification time.
    """
    records = _parse_json_bodies(
        with_run_columns(files),
        [*_ID_COLUMNS, "ingested_at", "observed_at"],
        _NUMERIC_COLUMNS,
    )
    metadata = {name: col(name).try_cast("bigint") for name in _ID_COLUMNS}
    path_hash = xxhash64(*RUN_KEY, regexp_replace("file", _RUN_FOLDER_PATTERN, ""))
    metadata["file_id"] = coalesce(metadata["file_id"], path_hash)
    metadata["landed_at"] = coalesce(
        col("ingested_at").try_cast("timestamp"), "modified_at"
    )
    return records.withColumns(metadata).drop("ingested_at", "modified_at")


def _parse_json_bodies(
    uploads: DataFrame, string_cols: Sequence[str], numbers: Sequence[str]
) -> DataFrame:
    """Parse JSON bodies. Numbers are read as strings first: one may be 12, 12.5, "12" or "n/a"."""
    record = col("record")
    fields = {
        "readable": record.isNotNull(),
        **{name: record[name] for name in string_cols},
        **{name: parse_decimal(record[name]) for name in numbers},
        "fetch_id": lit(None).cast("bigint"),
        "replaces": lit(None).cast("array<string>"),
    }
    parsed = with_json_object(
        uploads, "body", columns_ddl([*string_cols, *numbers], "string"), "record"
    )
    return parsed.withColumns(fields).drop("body", "record")


def _list_matching_folders(
    spark: SparkSession, parent: str, pattern: str
) -> list[tuple[str, str]]:
    matches = (
        re.fullmatch(pattern, name) for name in storage.list_subfolders(spark, parent)
    )
    return [(f"{parent}/{match[0]}", match[1]) for match in matches if match]
