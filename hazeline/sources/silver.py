"""The hourly and historical silver tables."""

from collections.abc import Collection, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, when

from hazeline import storage
from hazeline.errors import IncompleteWriteError
from hazeline.functions.times import LOCAL_TIMESTAMP, date_prefix, is_on_dates
from hazeline.schemas import HISTORICAL_SILVER, HOURLY_SILVER, MEASURES, RUN_KEY
from hazeline.sources.parquet_table import ParquetTable, Partition

READING_COLUMNS = ("city_id", "station_id", "timestamp", *MEASURES, "hour", "date")
# Lineage back to the source bronze record. Only landed records have a ``fetch_id``.
ORIGIN_COLUMNS = (*RUN_KEY, "file_id", "fetch_id")
# Uniquely identifies a bronze record in silver.
RECORD_KEY = (*RUN_KEY, "file_id", "station_id", "timestamp")

# A row's origin, its merge action, and the revision that last wrote it. Files written by other
# loaders lack these columns, so they are read as null.
_LINEAGE_SCHEMA = (
    "run_date string, run_hour string, file_id bigint, fetch_id bigint, action string, "
    "revision bigint"
)
_MERGED_KEYS_SCHEMA = "run_date string, run_hour string, file_id bigint, station_id bigint, timestamp string"
_PARTITION_INDEX_FILE = "_filing.json"


class Revisions(NamedTuple):
    """The table's latest revision number, and the last revision that changed each local day."""

    latest: int
    days: dict[str, int]


class HourlySilver(ParquetTable):
    """The hourly silver table, with revision tracking and an index of each day's partitions."""

    def revisions(self) -> Revisions:
        if self._swap.unfinished():
            raise IncompleteWriteError(
                f"a write to {self.path} is unfinished; run its job again"
            )
        metadata = self.notes()
        return Revisions(metadata.get("latest", 0), metadata.get("days", {}))

    def revise(
        self, changes: DataFrame, key: Sequence[str], superseded: DataFrame
    ) -> None:
        """Replace the `superseded` rows with `changes` and record a new revision."""
        timestamps = changes.select("timestamp").union(superseded.select("timestamp"))
        days = [day for (day,) in timestamps.select(_valid_day()).distinct().collect()]
        if days:
            previous = self.revisions()
            revision = previous.latest + 1
            day_revisions = previous.days | {day: revision for day in days if day}
            self.upsert(
                changes, key, superseded, Revisions(revision, day_revisions)._asdict()
            )

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[Partition],
        notes: dict | None = None,
    ) -> None:
        """Overwrite partitions, setting ``revision`` so streams do not treat the rows as new."""
        revision = lit(notes["latest"] if notes else None).cast("bigint")
        super().replace_partitions(
            df.withColumn("revision", revision), partitions, notes
        )

    def merged_records(self) -> ParquetTable:
        """Return the table of merged bronze record keys, including those no longer in silver."""
        return ParquetTable(
            self.spark,
            f"{self.path.rstrip('/')}.merged",
            _MERGED_KEYS_SCHEMA,
            "run_date",
        )

    def versions(self) -> dict[str, str]:
        return storage.get_folder_versions(self.spark, self.path)

    def changed_since(self, versions: dict[str, str]) -> DataFrame:
        """Read partitions changed since the `versions` snapshot, or all of them if it is empty."""
        if not versions:
            return self.read(required=True)
        changed = dict(self.versions().items() - versions.items())
        return self.read_partitions(
            [p for p in self.partitions() if self.folder(p) in changed]
        )

    def rows_of_days(self, days: Collection[str]) -> DataFrame:
        """Read rows whose timestamp starts with one of the given ISO dates, from any partition.

        Other loaders may have written a row to the wrong date partition or to the null partition.
        A partition is therefore pruned only if `check_filing` indexed its current version and found
        no such rows.
        """
        partitions = self.partitions()
        target_days = set(days)
        if not partitions:
            return self.read().filter(is_on_dates("timestamp", target_days))
        misplaced_days = {folder: days for folder, (_, days) in self._checked().items()}
        candidates = [
            p
            for p in partitions
            if target_days & {p, *misplaced_days.get(self.folder(p), target_days)}
        ]
        return self.read_partitions(candidates).filter(
            is_on_dates("timestamp", target_days)
        )

    def check_filing(self) -> None:
        """Index the dates of misplaced rows in each partition that changed since the last check."""
        versions, index = self.versions(), self._checked()
        changed = [p for p in self.partitions() if self.folder(p) not in index]
        if not changed:
            return
        index |= {
            folder: (versions[folder], []) for folder in map(self.folder, changed)
        }
        partition_date = col("date").cast("string")
        misplaced = self.read_partitions(changed).filter(
            ~partition_date.eqNullSafe(date_prefix("timestamp"))
        )
        misplaced_days = (
            misplaced.select(partition_date, _valid_day())
            .dropna(subset="day")
            .distinct()
        )
        for partition, day in misplaced_days.collect():
            index[self.folder(partition)][1].append(day)
        storage.write_json(self.spark, f"{self.path}/{_PARTITION_INDEX_FILE}", index)

    def _checked(self) -> dict[str, tuple[str, list[str]]]:
        """Return the version and misplaced dates of each folder unchanged since it was indexed."""
        index = (
            storage.read_json(self.spark, f"{self.path}/{_PARTITION_INDEX_FILE}") or {}
        )
        versions = self.versions()
        return {
            folder: entry
            for folder, entry in index.items()
            if versions.get(folder) == entry[0]
        }


def hourly_silver(spark: SparkSession, path: str) -> HourlySilver:
    return HourlySilver(
        spark, path, f"{HOURLY_SILVER}, {_LINEAGE_SCHEMA}", partition_by="date"
    )


def historical_silver(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(spark, path, HISTORICAL_SILVER)


def with_ingested_at(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Set ``ingested_at`` to `loaded_at`, defaulting to the current timestamp at write time."""
    ingested_at = current_timestamp() if loaded_at is None else lit(loaded_at)
    return df.withColumn("ingested_at", ingested_at)


def collect_reading_days(readings: DataFrame) -> list[str]:
    """Collect the distinct ISO dates of `readings`, which must have valid timestamps.

    The result size is bounded by the number of calendar days, not the row count.
    """
    return [
        day for (day,) in readings.select(date_prefix("timestamp")).distinct().collect()
    ]


def _valid_day() -> Column:
    return when(LOCAL_TIMESTAMP.matches("timestamp"), date_prefix("timestamp")).alias(
        "day"
    )
