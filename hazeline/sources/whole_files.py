"""Read small files as one row each, so every file can be validated separately, even if empty."""

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace


def file_uri() -> Column:
    """Return a row's source file URI, normalized as in `WholeFiles`. Filters on it prune files."""
    return replace(col("_metadata.file_path"), lit(":///"), lit(":/"))


class WholeFiles:
    """A whole-file reader backed by a single recursive listing of the given folders."""

    def __init__(self, spark: SparkSession, folders: Collection[str]) -> None:
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        self._scan = reader.load(list(folders))
        self.uris = [uri.replace(":///", ":/") for uri in self._scan.inputFiles()]

    def read(self) -> DataFrame:
        """Return each ``file`` with its ``body`` and ``modified_at``, both null for empty files.

        Spark's scans silently skip empty files, so those are added back from the listing.
        """
        non_empty = self._scan.select(
            file_uri().alias("file"),
            col("content").cast("string").alias("body"),
            col("modificationTime").alias("modified_at"),
        )
        uris = pa.table({"file": pa.array(self.uris, pa.string())})
        empty = non_empty.sparkSession.createDataFrame(uris).join(
            non_empty, "file", "anti"
        )
        return non_empty.unionByName(empty, allowMissingColumns=True)
