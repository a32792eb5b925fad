"""Folder listings, marker files and scratch space on the cluster's shared file system."""

import json
import re
import tempfile
import uuid
from contextlib import closing, suppress

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a path's absolute URI. A catalog resolves relative paths against its own location."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def paths_overlap(spark: SparkSession, path: str, other: str) -> bool:
    """Return whether two paths are equal or one contains the other."""
    shorter, longer = sorted(
        (f"{qualify_path(spark, p)}/" for p in (path, other)), key=len
    )
    return longer.startswith(shorter)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subfolders, or an empty list if `path` is missing."""
    return sorted(
        status.getPath().getName() for status in _list_folder_statuses(spark, path)
    )


def get_folder_versions(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each subfolder to a version string that changes when a file is added or removed."""
    fs, _ = _resolve_hadoop_path(spark, path)

    def get_version(status: JavaObject) -> str:
        # Object stores do not track modification times for folders.
        return str(
            status.getModificationTime() or fs.getContentSummary(status.getPath())
        )

    return {
        status.getPath().getName(): get_version(status)
        for status in _list_folder_statuses(spark, path)
    }


def read_json(spark: SparkSession, path: str) -> dict | list | None:
    """Parse a small JSON file. Return None if it is missing or malformed, e.g. partially written."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream, suppress(json.JSONDecodeError):
        return json.loads(stream.readAllBytes())
    return None


def write_json(spark: SparkSession, path: str, value: dict | list) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(value).encode())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder if it exists. Resumes partial moves, as object store renames are not atomic."""
    fs, src = _resolve_hadoop_path(spark, source)
    if not fs.exists(src):
        return
    _, dst = _resolve_hadoop_path(spark, target)
    if fs.isDirectory(dst):
        for name in [status.getPath().getName() for status in fs.listStatus(src)]:
            move(spark, f"{source}/{name}", f"{target}/{name}")
    elif not fs.exists(dst) and not (
        fs.mkdirs(dst.getParent()) and fs.rename(src, dst)
    ):
        raise OSError(f"cannot move {source} to {target}")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create the folder {path}")


class ManagedFolder:
    """A new, randomly named folder. Only these are ever deleted, and only by their creator."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self.path = f"{parent}/{uuid.uuid4().hex}"
        make_folder(spark, self.path)

    def remove(self, *, first: str | None = None) -> None:
        """Delete the folder. This is not atomic, so `first` can name an entry to delete first."""
        for path in (f"{self.path}/{first}", self.path) if first else (self.path,):
            fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
            if not fs.delete(hadoop_path, True):
                raise OSError(f"cannot remove {path}")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which is shared by all executors and survives executor loss.

    It must be configured on a cluster. Only local mode falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {_SHARED_FOLDER_SETTING} to a folder on shared storage"
            )
        folder = tempfile.mkdtemp(prefix="hazeline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, so Spark estimates its size from the files.

    `checkpoint_rows` also truncates lineage, but inherits the plan's size estimate, which for a
    join is the product of both sides' sizes. In iterative joins the number of digits in that
    estimate multiplies with each iteration, until it exhausts the heap.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _list_folder_statuses(spark: SparkSession, path: str) -> list[JavaObject]:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return [status for status in statuses if status.isDirectory()]


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
