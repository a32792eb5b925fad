"""Data dictionary with the catalog metadata and data tests of every published column."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.plans.quality.data_tests import (
    DATA_TESTS,
    DataTest,
    count_rows_and_failures,
)
from hazeline.plans.warehouse import staging
from hazeline.plans.warehouse.build import MARTS, build_warehouse
from hazeline.sources.catalog import Warehouse
from hazeline.sources.dataset import table_path

_MODELS = (staging.HOURLY, staging.HISTORICAL)
_LAYERS = {
    **{model.source: "raw" for model in _MODELS},
    **{model.name: "staging" for model in _MODELS},
    **dict.fromkeys(MARTS, "marts"),
}
_SCHEMA = (
    "relation string, column_name string, layer string, kind string, data_type string, "
    "tests string, row_count bigint, relation_description string, column_description string"
)


def build_data_dictionary(
    warehouse: Warehouse, tests: tuple[DataTest, ...] = DATA_TESTS
) -> DataFrame:
    """Return catalog metadata for each column of a built warehouse's sources, views and marts."""
    relations = {name: warehouse.table(layer, name) for name, layer in _LAYERS.items()}
    row_counts = count_rows_and_failures(relations, tests=())
    entries = []
    for name, layer in _LAYERS.items():
        table_info = warehouse.spark.catalog.getTable(warehouse.full_name(layer, name))
        relation_type = "view" if table_info.tableType == "VIEW" else "table"
        for column in warehouse.spark.catalog.listColumns(
            warehouse.full_name(layer, name)
        ):
            test_names = (
                t.name for t in tests if t.model == name and column.name in t.columns
            )
            metadata = (
                layer,
                relation_type,
                column.dataType,
                ",".join(sorted(test_names)) or None,
            )
            descriptions = table_info.description, column.description
            entries.append(
                (
                    table_info.name,
                    column.name,
                    *metadata,
                    row_counts[name],
                    *descriptions,
                )
            )
    return warehouse.spark.createDataFrame(entries, _SCHEMA)


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse with its descriptions and return its data dictionary."""
    warehouse = Warehouse.scratch(spark)
    source_paths = table_path(data_dir, "raw_historical"), table_path(
        data_dir, "raw_hourly"
    )
    build_warehouse(warehouse, *source_paths, tests=()).raise_for_failures()
    return build_data_dictionary(warehouse)
