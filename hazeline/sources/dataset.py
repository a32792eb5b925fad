"""Input table readers. A dataset is a folder that stores each table as ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from a dataset."""
    return read_path(spark, table_path(data_dir, table), table)


def read_path(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet with the table's declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)
