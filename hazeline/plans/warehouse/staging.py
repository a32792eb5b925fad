"""Typed staging views over the two silver tables, filtered to rows with a valid time."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from hazeline.errors import MalformedTimestampError
from hazeline.functions.times import ISO_DATE, LOCAL_TIMESTAMP, TimeFormat
from hazeline.schemas import MEASURES, TABLE_SCHEMAS
from hazeline.sources.catalog import Warehouse
from hazeline.sources.dataset import read_table, table_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagingModel:
    """A filter and projection, defined in SQL so the view and the DataFrame share the logic."""

    name: str
    source: str
    time_column: str
    time_format: TimeFormat
    ids: tuple[str, ...]
    values: tuple[str, ...]

    def apply(self, silver_df: DataFrame) -> DataFrame:
        """Apply the filter and projection to a batch or streaming silver DataFrame."""
        return silver_df.filter(self.has_valid_time()).selectExpr(*self._columns())

    def has_valid_time(self) -> Column:
        return self.time_format.matches(self.time_column)

    def publish(
        self, warehouse: Warehouse, silver_path: str, *, strict: bool = False
    ) -> DataFrame:
        """Register silver as a source table and publish the staging view over it.

        Null times are expected. Malformed times log a warning, or raise if `strict` is set.
        """
        source = warehouse.register_source(
            self.source, silver_path, TABLE_SCHEMAS[self.source]
        )
        is_malformed = col(self.time_column).isNotNull() & ~self.has_valid_time()
        malformed_count = source.filter(is_malformed).count()
        if malformed_count:
            message = f"{malformed_count} rows of {self.source} have a malformed {self.time_column}"
            if strict:
                raise MalformedTimestampError(message)
            log.warning("%s and are left out of %s", message, self.name)
        query = (
            f"SELECT {', '.join(self._columns())} FROM {warehouse.full_name('raw', self.source)} "
            f"WHERE {self.time_format.matches_sql(self.time_column)}"
        )
        return warehouse.publish_view(self.name, query)

    def _columns(self) -> list[str]:
        observed_at = f"{self.time_format.cast_sql(self.time_column)} AS observed_at"
        return [*self.ids, observed_at, *self.values]


HOURLY = StagingModel(
    name="stg_hourly",
    source="raw_hourly",
    time_column="timestamp",
    time_format=LOCAL_TIMESTAMP,
    ids=("city_id", "station_id"),
    values=(*MEASURES, "date", "hour", "ingested_at"),
)
# Null out NaN and infinite values from earlier archive loads, as they would propagate into means.
HISTORICAL = StagingModel(
    name="stg_historical",
    source="raw_historical",
    time_column="date",
    time_format=ISO_DATE,
    ids=("city_id",),
    values=tuple(
        f"IF(abs({name}) < double('inf'), {name}, NULL) AS {name}" for name in MEASURES
    ),
)
HISTORICAL_WITH_INGESTED_AT = replace(
    HISTORICAL, values=(*HISTORICAL.values, "ingested_at")
)


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's staged hourly readings, bypassing the catalog."""
    return HOURLY.apply(read_table(spark, data_dir, HOURLY.source))


def read_archive_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's staged daily archive records, bypassing the catalog."""
    return HISTORICAL.apply(read_table(spark, data_dir, HISTORICAL.source))


def stg_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the hourly staging view, with timestamps parsed as local wall-clock time."""
    return HOURLY.publish(Warehouse.scratch(spark), table_path(data_dir, HOURLY.source))


def stg_historical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the historical staging view, with a typed date and the eight shared measures."""
    return HISTORICAL.publish(
        Warehouse.scratch(spark), table_path(data_dir, HISTORICAL.source)
    )
