"""Saved API responses: one file per fetch, containing the unmodified response body.

Fetch metadata is encoded in the file name, with both timestamps in UTC::

    <run start>_<fetch time>_city<id>_station<id>_fetch<id>.json
    20250318T030000Z_20250318T030002.000125Z_city7_station12_fetch90210.json
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    when,
    xxhash64,
)

from hazeline import storage
from hazeline.sources.file_tree import resolve_arrow_path, read_tree

_FILE_NAME_PATTERN = (
    r"/([^/_]+)_([^/_]+)_city(-?\d+)_station(-?\d+)_fetch(-?\d+)\.json\z"
)
_COMPACT_TIME_PATTERN = r"^(\d{4})(\d\d)(\d\dT\d\d)(\d\d)(.+Z)$"
_TIMESTAMP_COLUMNS = ("run_started_at", "fetched_at")


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under a folder as ``api_payloads`` rows, each with its source ``file``.

    A file whose name cannot be parsed gets a null body, so it is reported as unreadable.
    """

    def extract_group(group: int) -> Column:
        return regexp_extract("file", _FILE_NAME_PATTERN, group)

    def extract_time(group: int) -> Column:
        iso = regexp_replace(
            extract_group(group), _COMPACT_TIME_PATTERN, "$1-$2-$3:$4:$5"
        )
        return iso.try_cast("timestamp")

    id_cols = ("city_id", "station_id", "fetch_id")
    metadata = {
        name: extract_time(i) for i, name in enumerate(_TIMESTAMP_COLUMNS, start=1)
    }
    metadata |= {
        name: extract_group(i).try_cast("bigint")
        for i, name in enumerate(id_cols, start=3)
    }
    has_metadata = expr(" AND ".join(f"{name} IS NOT NULL" for name in metadata))
    files = read_tree(spark, folder).withColumns(metadata)
    return files.withColumn("body", when(has_metadata, col("body")))


def write_responses(payloads: DataFrame, folder: str, subfolders: int = 0) -> None:
    """Export ``api_payloads`` rows as response files to a folder that PyArrow can write to.

    Spark's built-in writers would append a newline to each body. Task retries are idempotent.
    Set `subfolders` to hash-partition the files into that many folders for parallel listing.
    """
    storage.make_folder(payloads.sparkSession, folder)
    fs, root = resolve_arrow_path(payloads.sparkSession, folder)
    bucket_cols = [pmod(xxhash64("fetch_id"), lit(subfolders))] if subfolders else []
    with_path = payloads.withColumn("path", concat_ws("/", lit(root), *bucket_cols))

    # Nested functions are pickled by value, so executors do not need this package installed.
    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].unique().to_pylist():
                fs.create_dir(path)
            timestamps = (
                batch[name].cast(pa.timestamp("us")) for name in _TIMESTAMP_COLUMNS
            )
            timestamp_strings = [pc.strftime(ts, "%Y%m%dT%H%M%SZ") for ts in timestamps]
            columns = batch.select(
                ["city_id", "station_id", "fetch_id", "body"]
            ).columns
            rows = zip(batch["path"], *timestamp_strings, *columns, strict=True)
            for path, run_ts, fetch_ts, city_id, station_id, fetch_id, body in rows:
                name = f"{run_ts}_{fetch_ts}_city{city_id}_station{station_id}_fetch{fetch_id}.json"
                with fs.open_output_stream(f"{path}/{name}") as file:
                    file.write(body.as_buffer() or b"")
        yield from ()

    with_path.mapInArrow(write_batches, "nothing int").write.format("noop").mode(
        "append"
    ).save()
