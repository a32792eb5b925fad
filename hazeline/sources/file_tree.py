"""Distributed reader for millions of small files, whose listing is too large for the driver.

Spark's readers hold the full file listing on the driver. Here the listing is a DataFrame: tasks
list the folders level by level, a shuffle distributes the paths, and tasks read the files.
"""

import logging
import os
import re
from collections.abc import Iterator
from contextlib import suppress
from functools import reduce
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazeline import storage
from hazeline.frames import literal_frame
from hazeline.sources.whole_files import WholeFiles

log = logging.getLogger(__name__)

FILES_PER_TASK = 50_000
_FILES_PER_BATCH = 2000
# Names that Spark's readers also skip: marker files, checksums and incomplete copies.
_HIDDEN_NAME_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
_URI_SAFE_CHARS = "/:@!$&'()*+,;="


def resolve_arrow_path(spark: SparkSession, folder: str) -> tuple[FileSystem, str]:
    """Resolve a path or URI to a PyArrow file system and a path within it."""
    return FileSystem.from_uri(
        re.sub("^file:/+", "/", storage.qualify_path(spark, folder))
    )


def read_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively into ``file`` and ``body`` columns. Empty files have a null body.

    Falls back to Spark's reader for paths that PyArrow cannot open as a folder, such as globs or
    Hadoop-only mounts.
    """
    location = _open_folder(spark, folder)
    if location is None:
        log.warning(
            "tasks cannot list %s, so this process holds all its file names", folder
        )
        return WholeFiles(spark, [folder]).read().drop("modified_at")
    fs, root = location
    root_uri = storage.qualify_path(spark, folder)

    # Nested functions are serialized by value, so executors do not need this package.
    def read_body(path: str) -> bytes | None:
        with fs.open_input_file(root + path) as file:
            return file.read() or None

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_paths = (
            path for batch in batches for path in batch["path"].to_pylist()
        )
        while paths := list(islice(pending_paths, _FILES_PER_BATCH)):
            uris = [quote(root_uri + path, _URI_SAFE_CHARS) for path in paths]
            bodies = pa.array(map(read_body, paths), pa.binary())
            yield pa.record_batch({"file": uris, "body": bodies})

    listing = _list_files_recursively(spark, fs, root)
    num_tasks = max(
        spark.sparkContext.defaultParallelism, listing.count() // FILES_PER_TASK + 1
    )
    contents = listing.repartition(num_tasks, "path").mapInArrow(
        read_files, "file string, body binary"
    )
    return contents.withColumn("body", col("body").cast("string"))


def _open_folder(spark: SparkSession, folder: str) -> tuple[FileSystem, str] | None:
    with suppress(OSError, pa.ArrowException):
        fs, root = resolve_arrow_path(spark, folder)
        if fs.get_file_info(root).type == FileType.Directory:
            return fs, root
    return None


def _list_files_recursively(
    spark: SparkSession, fs: FileSystem, root: str
) -> DataFrame:
    """Return the ``path`` of every file relative to `root`, with a leading slash."""

    def iter_entries(folder: str) -> Iterator[tuple[str, bool]]:
        if isinstance(fs, LocalFileSystem):
            # Unlike PyArrow, os.scandir never loads a folder's full listing into memory.
            with os.scandir(folder) as entries:
                valid_entries = (
                    entry for entry in entries if entry.is_file() or entry.is_dir()
                )
                yield from ((entry.name, entry.is_file()) for entry in valid_entries)
        else:
            entries = fs.get_file_info(FileSelector(folder))
            yield from ((entry.base_name, entry.is_file) for entry in entries)

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        children = (
            {"path": f"{folder}/{name}", "is_file": is_file}
            for batch in batches
            for folder in batch["path"].to_pylist()
            for name, is_file in iter_entries(root + folder)
            if not _HIDDEN_NAME_PATTERN.fullmatch(name)
        )
        while rows := list(islice(children, _FILES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows)

    folders = literal_frame(spark, [("",)], "path string")
    levels = []
    while not folders.isEmpty():
        repartitioned = folders.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        level = repartitioned.mapInArrow(list_children, "path string, is_file boolean")
        levels.append(storage.materialize(level))
        folders = levels[-1].filter(~col("is_file"))
    return reduce(DataFrame.union, levels).filter("is_file").select("path")
