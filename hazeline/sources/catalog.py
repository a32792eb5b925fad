"""The warehouse's tables and views in the Spark catalog."""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazeline import storage
from hazeline.descriptions import describe
from hazeline.sources.parquet_table import ParquetTable


@dataclass(frozen=True)
class Warehouse:
    """Manages the ``<name>_raw``, ``<name>_staging`` and ``<name>_marts`` namespaces under `root`.

    Relations and columns are published with their comments from `descriptions`.
    """

    spark: SparkSession
    root: str
    name: str = "air"

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", self.name):
            raise ValueError(f"{self.name!r} is not a plain identifier")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an isolated warehouse with a unique name and scratch folder."""
        return cls(
            spark,
            storage.new_scratch_path(spark, "warehouse"),
            f"air_{uuid.uuid4().hex}",
        )

    def full_name(self, layer: str, table: str) -> str:
        return f"{self.name}_{layer}.{table}"

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.full_name(layer, table))

    def register_source(
        self, table: str, path: str, schema: str, partition_by: str | None = None
    ) -> DataFrame:
        """Register Parquet files as an external table in the raw layer without copying data.

        By default, partitions are discovered automatically, including new ones. With `partition_by`
        the existing partitions are recorded in the catalog, so queries list only those they need.
        """
        if not storage.exists(self.spark, path):
            raise FileNotFoundError(f"the source of {table} does not exist: {path}")
        name = self._register(
            "raw", table, path, StructType.fromDDL(schema), partition_by
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(name)
        return self.spark.table(name)

    def refresh_source(self, table: str) -> None:
        """Invalidate the session's cached file listing so newly loaded files become visible."""
        self.spark.catalog.refreshTable(self.full_name("raw", table))

    def publish_view(self, view: str, query: str) -> DataFrame:
        """Create or replace a view in the staging layer."""
        name = self._in_namespace("staging", view)
        columns = (
            f"`{c}` {_comment_clause(view, c)}" for c in self.spark.sql(query).columns
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} ({', '.join(columns)}) {_comment_clause(view)} AS {query}"
        )
        return self.spark.table(name)

    def replace_mart(self, table: str, df: DataFrame) -> DataFrame:
        """Create or replace a table in the marts layer and return the stored table.

        The published table is unchanged until the new one is fully written.
        """
        path = self._mart_path(table)
        ParquetTable(self.spark, path, df.schema.toDDL()).rewrite(df)
        name = self.full_name("marts", table)
        if (
            self.spark.catalog.tableExists(name)
            and self.spark.table(name).dtypes == df.dtypes
        ):
            self._require_external(name)
            self.spark.sql(f"ALTER TABLE {name} SET {self._location(path)}")
        else:
            self._register("marts", table, path, df.schema)
        return self.spark.table(name)

    def read_mart(self, table: str) -> DataFrame:
        """Read a mart directly from its files, which works without a persistent catalog."""
        return self.spark.read.parquet(self._mart_path(table))

    def _register(
        self,
        layer: str,
        table: str,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ) -> str:
        name = self._in_namespace(layer, table)
        columns = (
            f"`{column.name}` {column.dataType.simpleString()} {_comment_clause(table, column.name)}"
            for column in schema
        )
        partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
        if self.spark.catalog.tableExists(name):
            self._require_external(name)
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(
            f"CREATE TABLE {name} ({', '.join(columns)}) USING parquet {partition_clause} "
            f"{_comment_clause(table)} {self._location(path)}"
        )
        # Columns inferred by partition discovery lose their comments, so restore them.
        for column in self.spark.table(name).schema:
            if "comment" not in column.metadata and (
                comment := _comment_clause(table, column.name)
            ):
                self.spark.sql(
                    f"ALTER TABLE {name} ALTER COLUMN `{column.name}` {comment}"
                )
        return name

    def _require_external(self, name: str) -> None:
        """Raise unless the table is external, since dropping a managed table deletes its files."""
        if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")

    def _mart_path(self, table: str) -> str:
        return storage.qualify_path(self.spark, f"{self.root}/marts/{table}")

    def _in_namespace(self, layer: str, table: str) -> str:
        location = self._location(f"{self.root}/{layer}")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name}_{layer} {location}")
        return self.full_name(layer, table)

    def _location(self, path: str) -> str:
        return f"LOCATION {_quote_literal(storage.qualify_path(self.spark, path))}"


def _comment_clause(relation: str, column: str | None = None) -> str:
    description = describe(relation, column)
    return f"COMMENT {_quote_literal(description)}" if description else ""


def _quote_literal(text: str) -> str:
    escaped = re.sub(r"(['\\])", r"\\\1", text)
    return f"'{escaped}'"
