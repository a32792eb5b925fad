"""Build the staging views and then the marts, testing each layer before building the next."""

import logging
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from hazeline.errors import DataTestError, MartWriteError
from hazeline.frames import literal_frame, run_concurrently
from hazeline.plans.ingest.historical import (
    DeliveryReport,
    write_delivery_csv,
    load_archive,
)
from hazeline.plans.quality.data_tests import (
    DATA_TESTS,
    DataTest,
    count_rows_and_failures,
)
from hazeline.plans.quality.freshness import (
    DEFAULT_LIMITS,
    FreshnessLimits,
    check_source_freshness,
)
from hazeline.plans.warehouse import marts, staging
from hazeline.sources.catalog import Warehouse
from hazeline.sources.dataset import table_path

log = logging.getLogger(__name__)

MARTS = {"mart_daily_aqi": marts.daily_aqi, "mart_pollutants": marts.daily_pollutants}


class NodeResult(NamedTuple):
    """The status of a model or test, with the model's row count or the test's failure count."""

    node: str
    status: str
    row_count: int | None = None


@dataclass(frozen=True)
class BuildReport:
    """The outcome of every model and test, and hourly silver's freshness status."""

    outcomes: list[NodeResult]
    freshness: str

    @property
    def failed_tests(self) -> list[str]:
        return [outcome.node for outcome in self.outcomes if outcome.status == "fail"]

    def raise_for_failures(self) -> None:
        if failed_marts := [
            outcome.node for outcome in self.outcomes if outcome.status == "error"
        ]:
            raise MartWriteError(
                f"marts could not be written: {', '.join(failed_marts)}"
            )
        if self.failed_tests:
            raise DataTestError(f"data tests failed: {', '.join(self.failed_tests)}")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return literal_frame(
            spark, self.outcomes, "node string, status string, row_count bigint"
        )


def build_warehouse(
    warehouse: Warehouse,
    historical_path: str,
    hourly_path: str,
    *,
    strict: bool = False,
    tests: tuple[DataTest, ...] = DATA_TESTS,
    limits: FreshnessLimits = DEFAULT_LIMITS,
) -> BuildReport:
    """Publish both staging views, overwrite both marts and run the data tests.

    Hourly silver's freshness is reported first and never blocks the build. A failed staging test
    leaves the marts unchanged. A failed write leaves that mart unchanged, with status ``error``.
    A failed mart test leaves the new mart in place so its rows can be inspected.
    """
    views = _publish_views(warehouse, historical_path, hourly_path, strict)
    freshness = check_source_freshness(
        warehouse.table("raw", staging.HOURLY.source), limits=limits
    ).first()
    level = logging.INFO if freshness.status == "pass" else logging.WARNING
    log.log(
        level,
        "freshness: %s (last load %s seconds ago)",
        freshness.status,
        freshness.age_seconds,
    )

    outcomes, written_marts = _run_data_tests(views, tests), {}
    is_blocked = any(outcome.status == "fail" for outcome in outcomes)
    if not is_blocked and (written_marts := _replace_marts(warehouse, views)):
        outcomes += _run_data_tests(written_marts, tests)
    for model in (model for model in MARTS if model not in written_marts):
        outcomes.append(NodeResult(model, "skipped" if is_blocked else "error"))
        outcomes += [
            NodeResult(test.node, "skipped") for test in tests if test.model == model
        ]

    for outcome in outcomes:
        level = (
            logging.INFO if outcome.status in ("success", "pass") else logging.WARNING
        )
        log.log(level, "%s: %s (%s rows)", *outcome)
    return BuildReport(outcomes, freshness.status)


def backfill(
    warehouse: Warehouse,
    csv_path: str,
    historical_path: str,
    hourly_path: str,
    *,
    city_id: int | None = None,
    multi_line: bool = False,
    strict: bool = False,
) -> tuple[DeliveryReport, BuildReport]:
    """Overwrite historical silver with a new delivery and rebuild the warehouse from it.

    An empty delivery aborts the run before any write. Every stage overwrites its entire output,
    so an interrupted backfill is safe to rerun.
    """
    delivery_report = load_archive(
        warehouse.spark,
        csv_path,
        historical_path,
        city_id=city_id,
        multi_line=multi_line,
    )
    return delivery_report, build_warehouse(
        warehouse, historical_path, hourly_path, strict=strict
    )


def _publish_views(
    warehouse: Warehouse, historical_path: str, hourly_path: str, strict: bool
) -> dict[str, DataFrame]:
    source_paths = {staging.HISTORICAL: historical_path, staging.HOURLY: hourly_path}
    jobs = {
        model.name: partial(model.publish, warehouse, path, strict=strict)
        for model, path in source_paths.items()
    }
    return run_concurrently(warehouse.spark, jobs)


def _replace_marts(
    warehouse: Warehouse, views: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite the marts concurrently and return the tables that were written successfully."""
    staging_dfs = views[staging.HISTORICAL.name], views[staging.HOURLY.name]

    def try_write_mart(name: str) -> DataFrame | None:
        mart_df = MARTS[name](*staging_dfs)
        try:
            return marts.write_mart(warehouse, name, mart_df)
        except (PySparkException, Py4JJavaError) as error:
            log.error("%s could not be written: %s", name, error)
            return None

    results = run_concurrently(
        warehouse.spark, {name: partial(try_write_mart, name) for name in MARTS}
    )
    return {name: df for name, df in results.items() if df is not None}


def _run_data_tests(
    models: dict[str, DataFrame], tests: tuple[DataTest, ...]
) -> list[NodeResult]:
    counts = count_rows_and_failures(models, tests)
    outcomes = []
    for model in models:
        outcomes.append(NodeResult(model, "success", counts[model]))
        for node in (test.node for test in tests if test.model == model):
            outcomes.append(
                NodeResult(node, "fail" if counts[node] else "pass", counts[node])
            )
    return outcomes


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and return the outcome of its four models and ten tests."""
    source_paths = table_path(data_dir, "raw_historical"), table_path(
        data_dir, "raw_hourly"
    )
    return build_warehouse(Warehouse.scratch(spark), *source_paths).to_frame(spark)


def backfill_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the marts from the archive CSV delivery and return the new daily AQI table."""
    warehouse = Warehouse.scratch(spark)
    silver_paths = f"{warehouse.root}/historical-silver", table_path(
        data_dir, "raw_hourly"
    )
    backfill(
        warehouse, write_delivery_csv(spark, data_dir), *silver_paths, multi_line=True
    )
    return warehouse.table("marts", "mart_daily_aqi")
