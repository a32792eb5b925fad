"""Builders for small input tables. All test rows, locations and documents are synthetic."""

import csv
import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from hazeline.plans.warehouse import staging
from hazeline.schemas import TABLE_SCHEMAS
from hazeline.sources.dataset import table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def reading(timestamp: str | None, loaded: str = "2025-03-01", **values) -> dict:
    """Build an hourly silver row."""
    defaults = {"city_id": 1, "station_id": 1}
    return {**defaults, "timestamp": timestamp, "ingested_at": utc(loaded), **values}


def archive_day(day: str | None, **values) -> dict:
    """Build a historical silver row."""
    return {"city_id": 1, "date": day, "ingested_at": utc("2025-01-01"), **values}


def make_upload(file_id: int, run: str, body: dict | str | None, **values) -> dict:
    """A row of the table of uploaded bronze files; `run` is written as ``2025-03-17T05``."""
    run_date, run_hour = run.split("T")
    return {
        "file_id": file_id,
        "city_id": 1,
        "station_id": 1,
        "run_date": run_date,
        "run_hour": run_hour,
        "landed_at": utc(run),
        "body": json.dumps(body, indent=2) if isinstance(body, dict) else body,
        **values,
    }


def make_fetch(
    fetch_id: int, started_at: str, body: dict | str | None, **values
) -> dict:
    """Build a row for a fetched API response."""
    return {
        "fetch_id": fetch_id,
        "city_id": 1,
        "station_id": 1,
        "run_started_at": utc(started_at),
        "fetched_at": utc(started_at),
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **values,
    }


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts (missing columns are null) or tuples in schema order."""
    types = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(", "))
    }
    records = [
        row if isinstance(row, dict) else dict(zip(types, row, strict=True))
        for row in rows
    ]
    assert all(row.keys() <= types.keys() for row in records)
    return pa.Table.from_pylist(records, pa.schema(types))


def make_df(spark: SparkSession, table_or_schema: str, rows: list) -> DataFrame:
    schema = TABLE_SCHEMAS.get(table_or_schema, table_or_schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_staged_readings(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return staging.HOURLY.apply(make_df(spark, "raw_hourly", rows))


def make_staged_days(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return staging.HISTORICAL.apply(make_df(spark, "raw_historical", rows))


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables, leaving any unspecified table empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def write_bronze_file(root: str | Path, path: str, content: dict | str) -> Path:
    """Write a bronze file in the collector's format: a single indented JSON record."""
    file = Path(root, path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text(
        json.dumps(content, indent=2) if isinstance(content, dict) else content
    )
    return file


def one_good_and_five_broken_bodies() -> list[str]:
    valid_body = json.dumps({"observed_at": "2025-03-17T12:00", "us_aqi": 40})
    return [
        valid_body,
        f"{valid_body} junk",
        f"[{valid_body}]",
        valid_body * 2,
        "",
        "[]",
    ]


@contextmanager
def unreadable(directory: Path) -> Iterator[None]:
    """Temporarily corrupt a directory's Parquet files so that any job reading them fails."""
    original_contents = {
        file: file.read_bytes() for file in directory.glob("*.parquet")
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


def write_csv(path: Path, header: Sequence[str], rows: list[dict]) -> str:
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(file, header)
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as tuples, sorted by those columns with nulls first."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def count_size_estimate_digits(df: DataFrame) -> int:
    """Count the digits in Spark's sizeInBytes estimate; return 0 if it fits a unit such as PiB."""
    plan_stats = df._jdf.queryExecution().optimizedPlan().stats().simpleString()
    exponent_match = re.search(r"sizeInBytes=[\d.]+E\+(\d+)", plan_stats)
    return int(exponent_match[1]) + 1 if exponent_match else 0


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(
    target: object, attribute: str, *, after: bool = False
) -> Iterator[None]:
    """Patch a function to crash when called, or just `after` it runs, and assert the job fails."""
    original = getattr(target, attribute)

    def crash(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped for the test")

    with patch.object(target, attribute, crash), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
