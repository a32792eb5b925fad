"""A plain Parquet table with write operations for restartable jobs."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from hazeline import storage
from hazeline.frames import cached, literal_frame
from hazeline.operators.keyed import isin_null_safe, anti_join, approx_semi_join
from hazeline.sources.folder_swap import FolderSwap

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Parquet readers skip names that start with an underscore.
_METADATA_FOLDER = "_notes"
_METADATA_FILE = f"{_METADATA_FOLDER}/notes.json"

# A partition value as a string, or None for the null partition.
Partition = str | None


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table with a declared schema, optionally partitioned by one date or integer column.

    Overwrites go through a `FolderSwap` and can include metadata (`notes`), such as a job's read
    progress, which is committed together with the data. Assumes a single writer.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None

    def read(self, *, required: bool = False) -> DataFrame:
        """Read the table. If it is missing, return an empty DataFrame, or raise if `required`."""
        if not required and not self.exists():
            return literal_frame(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self._fields.names)
        )

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions without listing or opening files in any others."""
        existing = self.partitions() & set(partitions)
        if not existing:
            return literal_frame(self.spark, [], self.schema)
        folders = [f"{self.path}/{self.folder(partition)}" for partition in existing]
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        return df.filter(self._is_among(self.partition_by, existing)).select(
            *self._fields.names
        )

    def read_for_update(self, *, all_columns: bool = False) -> DataFrame:
        """Recover any interrupted write, then read the table for a job that will modify it.

        `all_columns` includes columns outside the declared schema, so a rewrite preserves them.
        """
        self.recover()
        existing = self.read()
        if all_columns and not existing.isEmpty():
            return self.spark.read.option("mergeSchema", True).parquet(self.path)
        return existing

    def exists(self) -> bool:
        return storage.exists(self.spark, self.path)

    def partitions(self) -> set[Partition]:
        split_names = (
            name.partition("=")
            for name in storage.list_subfolders(self.spark, self.path)
        )
        values = (
            value for column, _, value in split_names if column == self.partition_by
        )
        return {None if value == _NULL_PARTITION else value for value in values}

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        return _collect_distinct_strings(df, [self.partition_by])[self.partition_by]

    def folder(self, partition: Partition) -> str:
        return f"{self.partition_by}={partition or _NULL_PARTITION}"

    def notes(self) -> dict:
        """Return the last metadata written. Writers must call `recover` before relying on it."""
        return storage.read_json(self.spark, f"{self.path}/{_METADATA_FILE}") or {}

    def recover(self) -> None:
        """Complete any write that an earlier run committed but did not publish."""
        self._swap.recover()

    def append(self, df: DataFrame) -> None:
        self.recover()
        self._writer(df).mode("append").parquet(self.path)

    def rewrite(self, df: DataFrame, notes: dict | None = None) -> None:
        """Overwrite the table. Existing data is untouched until all new rows are written."""

        def write_staged(staging_path: str) -> list[str]:
            self._stage(staging_path, df, notes)
            return [""]

        self._swap.replace(write_staged)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[Partition],
        notes: dict | None = None,
    ) -> None:
        """Overwrite the given partitions with `df`. Every row must belong to one of them."""

        def write_staged(staging_path: str) -> list[str]:
            self._stage(staging_path, df if partitions else None, notes)
            return [
                *map(self.folder, partitions),
                *([_METADATA_FOLDER] if notes else []),
            ]

        if partitions or notes:
            self._swap.replace(write_staged)

    def append_missing(
        self, df: DataFrame, key: Sequence[str], narrow_by: Sequence[str] = ()
    ) -> None:
        """Append only rows whose key is not already in the table, so retries are idempotent.

        The key must determine the partition. The lookup scans only the partitions present in `df`,
        filtered to its values of `narrow_by`, which should be low-cardinality key columns.
        """
        self.recover()
        if not self.exists():
            self.append(df)
            return
        key_casts = {name: col(name).cast(self._fields[name].dataType) for name in key}
        with cached(df.withColumns(key_casts)) as df:
            distinct_values = _collect_distinct_strings(
                df, [self.partition_by, *narrow_by]
            )
            existing = self.read_partitions(distinct_values.pop(self.partition_by))
            for column, values in distinct_values.items():
                existing = existing.filter(self._is_among(column, values))
            # Usually few keys match. Once Spark knows that, it can avoid shuffling the new rows.
            with cached(
                approx_semi_join(existing.select(*key), df, key)
            ) as existing_keys:
                self.append(
                    anti_join(df, existing_keys, key) if existing_keys.count() else df
                )

    def upsert(
        self,
        changes: DataFrame,
        key: Sequence[str],
        superseded: DataFrame | None = None,
        notes: dict | None = None,
    ) -> None:
        """Upsert `changes`, replacing all rows with matching keys in the affected partitions only.

        By default the key must determine the partition. If it does not, or if rows are deleted
        without a replacement under the same key, pass all existing rows to remove as `superseded`.
        Both inputs are evaluated twice, so cache them if they are expensive to compute.
        """
        self.recover()
        to_remove = changes if superseded is None else superseded
        partition_values = changes.select(self.partition_by).union(
            to_remove.select(self.partition_by)
        )
        affected = self.partitions_of(partition_values)
        unchanged = anti_join(
            self.read_partitions(affected), to_remove.select(*key).distinct(), key
        )
        self.replace_partitions(
            unchanged.unionByName(changes, allowMissingColumns=True), affected, notes
        )

    def _stage(self, folder: str, df: DataFrame | None, notes: dict | None) -> None:
        if df is not None:
            self._writer(df).parquet(folder)
        if notes:
            storage.write_json(self.spark, f"{folder}/{_METADATA_FILE}", notes)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Build a writer, rebalancing so small partitions get one file and skewed ones are split."""
        if self.partition_by is None:
            return df.write
        return df.hint("rebalance", self.partition_by).write.partitionBy(
            self.partition_by
        )

    def _is_among(self, column: str, values: Collection[str | None]) -> Column:
        column_type = self._fields[column].dataType.simpleString()
        literals = [
            None if value is None else lit(value).cast(column_type) for value in values
        ]
        return isin_null_safe(col(column), literals)

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def _swap(self) -> FolderSwap:
        return FolderSwap(self.spark, self.path)


def _collect_distinct_strings(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, set[str | None]]:
    """Collect the distinct values of each column as strings.

    Intended for calendar columns, whose cardinality does not grow with the row count.
    """
    distinct_df = df.select(*columns).distinct()
    rows = distinct_df.select(*(col(name).cast("string") for name in columns)).collect()
    return {name: {row[name] for row in rows} for name in columns}
