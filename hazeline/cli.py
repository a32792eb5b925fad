"""Command-line interface with one subcommand per job, for use from a scheduler or a shell.

The exit code is 0 on success, 1 if the data was rejected, stale or failed a test, and 2 if the
arguments were invalid.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from hazeline import queries, storage
from hazeline.errors import DataError, RejectedInputError, StaleSourceError
from hazeline.plans.ingest import flow, historical, hourly, hourly_upkeep, landing
from hazeline.plans.insights import aqi_history, daily_pollutants
from hazeline.plans.models import trend
from hazeline.plans.quality import coverage, freshness
from hazeline.plans.warehouse import (
    browse,
    build,
    dictionary,
    history,
    incremental,
    staging,
)
from hazeline.session import start_session
from hazeline.sources import archive, bronze
from hazeline.sources.catalog import Warehouse
from hazeline.sources.dataset import read_path
from hazeline.sources.silver import historical_silver, hourly_silver
from hazeline.streaming import aggregates, ingest, monitors
from hazeline.streaming.runner import Target, stream_silver

log = logging.getLogger(__name__)

Args = argparse.Namespace

_SILVER_STREAMS = {
    "dedup": ingest.start_dedup,
    "daily-aqi": aggregates.start_daily_aqi,
    "particulates": aggregates.start_particulates,
    "conditions": aggregates.start_conditions,
    "alerts": monitors.start_alerts,
    "silences": monitors.start_feed_monitor,
}
_MART_REPORTS = {
    "category-days": ("mart_daily_aqi", aqi_history.category_days),
    "transitions": ("mart_daily_aqi", aqi_history.category_transitions),
    "year-over-year": ("mart_daily_aqi", aqi_history.year_over_year),
    "worst-months": ("mart_daily_aqi", aqi_history.worst_months),
    "worst-days": ("mart_daily_aqi", aqi_history.worst_days),
    "episodes": ("mart_daily_aqi", aqi_history.episodes),
    "anomalies": ("mart_daily_aqi", aqi_history.anomalous_days),
    "gaps": ("mart_daily_aqi", coverage.gaps_between_days),
    "trends": ("mart_daily_aqi", trend.fit_trends),
    "pollutant-ranking": ("mart_pollutants", daily_pollutants.rank_pollutants),
    "exceedances": ("mart_pollutants", daily_pollutants.exceedances),
}


def _parse_run_hour(text: str) -> bronze.RunHour:
    day, _, hour = text.partition("T")
    return bronze.RunHour.of(day, hour)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


# An option is required unless it is a boolean flag or has a default.
_OPTIONS = {
    "payloads": {"help": "Parquet table of fetched API answers"},
    "answers": {"help": "folder of saved API answer files"},
    "bronze": {"help": "root of the hourly run folders"},
    "csv": {"help": "file or folder of an archive delivery"},
    "hourly": {"help": "folder of hourly silver"},
    "historical": {"help": "folder of historical silver"},
    "warehouse": {"help": "folder of the warehouse"},
    "output": {"help": "folder to write to"},
    "data": {"help": "folder of input tables"},
    "date": {"type": date.fromisoformat, "help": "UTC date of the run"},
    "hour": {
        "type": int,
        "choices": range(24),
        "metavar": "HOUR",
        "help": "UTC hour of the run",
    },
    "first": {
        "type": _parse_run_hour,
        "default": None,
        "help": "first run hour, as 2025-03-17T05",
    },
    "last": {
        "type": _parse_run_hour,
        "default": None,
        "help": "last run hour, included",
    },
    "from-date": {"type": date.fromisoformat, "help": "first date"},
    "to-date": {"type": date.fromisoformat, "help": "last date, included"},
    "at": {
        "type": _parse_timestamp,
        "default": None,
        "help": "time of the check, UTC; by default now",
    },
    "until": {
        "type": _parse_timestamp,
        "default": None,
        "help": "take in loads before this time, UTC",
    },
    "warn-after": {
        "type": float,
        "default": freshness.WARN_AFTER_HOURS,
        "help": "hours",
    },
    "error-after": {
        "type": float,
        "default": freshness.ERROR_AFTER_HOURS,
        "help": "hours",
    },
    "city-id": {"type": int, "default": None, "help": "city of input that names none"},
    "station-id": {
        "type": int,
        "default": None,
        "help": "station of input that names none",
    },
    "namespace": {"default": "air", "help": "prefix of the catalog namespaces"},
    "every": {"default": None, "help": "keep running at this interval, as '5 minutes'"},
    "save": {
        "default": None,
        "help": "new folder for the result; by default some rows are shown",
    },
    "job": {"choices": list(_SILVER_STREAMS), "help": "which stream to run"},
    "topic": {"choices": list(_MART_REPORTS), "help": "which report to run"},
    "name": {
        "choices": queries.__all__,
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on bad input instead of only reporting it",
    },
    "multi-line": {
        "action": "store_true",
        "help": "allow line breaks inside quoted fields",
    },
    "require-measures": {
        "action": "store_true",
        "help": "refuse a delivery without any number",
    },
}


def _land(spark: SparkSession, args: Args) -> None:
    """Land fetched API responses in bronze run folders."""
    payloads_df = read_path(spark, args.payloads, "api_payloads")
    _report_load(args, fetches=landing.land_payloads(payloads_df, args.bronze))


def _land_files(spark: SparkSession, args: Args) -> None:
    """Land saved API response files in bronze run folders."""
    _report_load(args, fetches=landing.land_files(spark, args.answers, args.bronze))


def _load_hour(spark: SparkSession, args: Args) -> None:
    """Load one run folder into hourly silver; fail if it is rejected."""
    run_hour = args.date, args.hour
    print(
        hourly.load_run(
            spark, args.bronze, args.hourly, *run_hour, default_ids=_default_ids(args)
        )
    )


def _load_hours(spark: SparkSession, args: Args) -> None:
    """Load multiple run folders into hourly silver and report any that are rejected."""
    paths = _require_bronze_root(spark, args), args.hourly
    reports = hourly.load_runs(
        spark, *paths, args.first, args.last, default_ids=_default_ids(args)
    )
    _report_load(args, reports)


def _run_flow(spark: SparkSession, args: Args) -> None:
    """Land and load a range of run hours."""
    payloads_df = read_path(spark, args.payloads, "api_payloads")
    report = flow.run_hourly_flow(
        payloads_df, args.bronze, args.hourly, args.first, args.last
    )
    _report_load(args, report.folders, report.fetches)


def _catch_up(spark: SparkSession, args: Args) -> None:
    """Append bronze readings that are missing from hourly silver."""
    silver_table = hourly_silver(spark, args.hourly)
    _report_load(
        args, hourly_upkeep.catch_up(silver_table, _read_bronze_records(spark, args))
    )


def _merge_hours(spark: SparkSession, args: Args) -> None:
    """Upsert bronze readings into hourly silver, replacing older versions."""
    silver_table = hourly_silver(spark, args.hourly)
    _report_load(
        args,
        hourly_upkeep.merge_readings(silver_table, _read_bronze_records(spark, args)),
    )


def _compact(spark: SparkSession, args: Args) -> None:
    """Write a deduplicated copy of hourly silver with one row per reading."""
    hourly_upkeep.compact(spark, args.hourly, args.output)


def _load_archive(spark: SparkSession, args: Args) -> None:
    """Overwrite historical silver with an archive delivery."""
    options = {**_csv_options(args), "require_measures": args.require_measures}
    print(historical.load_archive(spark, args.csv, args.historical, **options))


def _merge_archive(spark: SparkSession, args: Args) -> None:
    """Merge an archive delivery into historical silver."""
    print(
        historical.merge_archive(spark, args.csv, args.historical, **_csv_options(args))
    )


def _scan_archive(spark: SparkSession, args: Args) -> None:
    """Read archive files with differing headers into one table of string values."""
    _save_or_show(
        archive.parse_csv_files(archive.read_csv_files(spark, args.csv)), args
    )


def _build(spark: SparkSession, args: Args) -> None:
    """Build the staging views and marts, print the report, then fail if any data test failed."""
    warehouse = Warehouse(spark, args.warehouse, args.namespace)
    silver_paths = args.historical, args.hourly
    report = build.build_warehouse(
        warehouse, *silver_paths, strict=args.strict, limits=_freshness_limits(args)
    )
    report.to_frame(spark).show(len(report.outcomes), truncate=False)
    report.raise_for_failures()


def _backfill(spark: SparkSession, args: Args) -> None:
    """Load an archive delivery and build the warehouse from it."""
    warehouse = Warehouse(spark, args.warehouse, args.namespace)
    paths = args.csv, args.historical, args.hourly
    load_report, build_report = build.backfill(
        warehouse, *paths, strict=args.strict, **_csv_options(args)
    )
    print(load_report)
    build_report.to_frame(spark).show(len(build_report.outcomes), truncate=False)
    build_report.raise_for_failures()


def _build_data_dictionary(spark: SparkSession, args: Args) -> None:
    """Build the warehouse without data tests, and list every column with its description."""
    warehouse = Warehouse(spark, args.warehouse, args.namespace)
    build.build_warehouse(
        warehouse, args.historical, args.hourly, tests=()
    ).raise_for_failures()
    _save_or_show(dictionary.build_data_dictionary(warehouse), args)


def _write_aqi_history(spark: SparkSession, args: Args) -> None:
    """Write the version history of each daily AQI row to the marts layer."""
    historical_df = read_path(spark, args.historical, "raw_historical")
    warehouse = Warehouse(spark, args.warehouse, args.namespace)
    history.write_history(warehouse, historical_df, _read_hourly(spark, args))


def _run_report(spark: SparkSession, args: Args) -> None:
    """Run a report on the stored marts, without reading silver."""
    mart_name, report_fn = _MART_REPORTS[args.topic]
    _save_or_show(
        report_fn(Warehouse(spark, args.warehouse).read_mart(mart_name)), args
    )


def _refresh_aqi(spark: SparkSession, args: Args) -> None:
    """Refresh the incremental daily AQI table."""
    aqi_table = incremental.incremental_aqi_table(spark, args.output)
    silver_tables = historical_silver(spark, args.historical), hourly_silver(
        spark, args.hourly
    )
    incremental.refresh_daily_aqi(aqi_table, *silver_tables, args.until)


def _check_freshness(spark: SparkSession, args: Args) -> None:
    """Check when hourly silver was last loaded; fail if it is stale."""
    hourly_df = _read_hourly(spark, args)
    result = freshness.check_source_freshness(
        hourly_df, [args.at] if args.at else [], _freshness_limits(args)
    ).first()
    print(f"{result.status}: age of the last load in seconds: {result.age_seconds}")
    if result.status == "error":
        raise StaleSourceError(f"{args.hourly} is stale")


def _preview(spark: SparkSession, args: Args) -> None:
    """Show the columns and most recently loaded rows of hourly silver."""
    browse.get_latest_loaded_rows(_read_hourly(spark, args)).show(truncate=False)


def _summarize_dates(spark: SparkSession, args: Args) -> None:
    """Summarise hourly silver over a date range."""
    warehouse = Warehouse(spark, args.warehouse, args.namespace)
    _save_or_show(
        browse.summarise_dates(warehouse, args.hourly, args.from_date, args.to_date),
        args,
    )


def _stream_bronze(spark: SparkSession, args: Args) -> None:
    """Stream new bronze files into hourly silver; store the checkpoint and rejects in --output."""
    target = Target(args.hourly, f"{args.output}/checkpoint", args.every)
    bronze_root = _require_bronze_root(spark, args)
    rejects_path = f"{args.output}/refused"
    ingest.run_continuous_ingest(
        spark, bronze_root, target, rejects_path, _default_ids(args)
    )


def _stream(spark: SparkSession, args: Args) -> None:
    """Run a streaming job that updates a table from hourly silver."""
    target = Target.inside(args.output, args.every)
    _SILVER_STREAMS[args.job](
        stream_silver(spark, args.hourly, target), target
    ).awaitTermination()


def _stream_exceedances(spark: SparkSession, args: Args) -> None:
    """Count streaming PM2.5 readings that exceed the archive's monthly norms."""
    norms_df = storage.checkpoint_rows(
        monitors.compute_monthly_norms(_read_staged_historical(spark, args))
    )
    target = Target.inside(args.output, args.every)
    stream_df = stream_silver(spark, args.hourly, target)
    monitors.start_excess(stream_df, target, norms_df).awaitTermination()


def _run_query(spark: SparkSession, args: Args) -> None:
    """Run a dataset query over a folder of input tables."""
    _save_or_show(getattr(queries, args.name)(spark, args.data), args)


COMMANDS: dict[str, tuple[Callable[[SparkSession, Args], None], str]] = {
    "land": (_land, "payloads bronze strict"),
    "land-files": (_land_files, "answers bronze strict"),
    "load-hour": (_load_hour, "bronze hourly date hour city-id station-id"),
    "load-hours": (_load_hours, "bronze hourly first last city-id station-id strict"),
    "flow": (_run_flow, "payloads bronze hourly first last strict"),
    "catch-up": (_catch_up, "bronze hourly first last city-id station-id strict"),
    "merge-hours": (_merge_hours, "bronze hourly first last city-id station-id strict"),
    "compact": (_compact, "hourly output"),
    "load-archive": (
        _load_archive,
        "csv historical city-id multi-line require-measures",
    ),
    "merge-archive": (_merge_archive, "csv historical city-id multi-line"),
    "scan-archive": (_scan_archive, "csv save"),
    "build": (
        _build,
        "historical hourly warehouse namespace strict warn-after error-after",
    ),
    "backfill": (
        _backfill,
        "csv historical hourly warehouse namespace city-id multi-line strict",
    ),
    "dictionary": (
        _build_data_dictionary,
        "historical hourly warehouse namespace save",
    ),
    "aqi-history": (_write_aqi_history, "historical hourly warehouse namespace"),
    "report": (_run_report, "topic warehouse save"),
    "refresh-aqi": (_refresh_aqi, "historical hourly output until"),
    "freshness": (_check_freshness, "hourly at warn-after error-after"),
    "preview": (_preview, "hourly"),
    "dates": (_summarize_dates, "hourly warehouse namespace from-date to-date save"),
    "stream-bronze": (_stream_bronze, "bronze hourly output every city-id station-id"),
    "stream": (_stream, "job hourly output every"),
    "stream-excess": (_stream_exceedances, "historical hourly output every"),
    "query": (_run_query, "name data save"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hazeline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            spec = _OPTIONS[option]
            is_required = "default" not in spec and "action" not in spec
            subparser.add_argument(f"--{option}", required=is_required, **spec)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("hazeline").setLevel(logging.INFO)
    try:
        args.run(start_session(f"hazeline {args.command}"), args)
    except DataError as error:
        log.error("%s", error)
        return 1
    return 0


def _read_hourly(spark: SparkSession, args: Args) -> DataFrame:
    return read_path(spark, args.hourly, "raw_hourly")


def _read_staged_historical(spark: SparkSession, args: Args) -> DataFrame:
    return staging.HISTORICAL.apply(read_path(spark, args.historical, "raw_historical"))


def _freshness_limits(args: Args) -> freshness.FreshnessLimits:
    return freshness.FreshnessLimits(args.warn_after, args.error_after)


def _csv_options(args: Args) -> dict:
    return {"city_id": args.city_id, "multi_line": args.multi_line}


def _require_bronze_root(spark: SparkSession, args: Args) -> str:
    """Return the bronze root; raise if it is missing, so a typo is not mistaken for empty input."""
    if not storage.exists(spark, args.bronze):
        raise RejectedInputError(f"{args.bronze} does not exist")
    return args.bronze


def _read_bronze_records(spark: SparkSession, args: Args) -> DataFrame:
    folders = bronze.find_run_folders(
        spark, _require_bronze_root(spark, args), args.first, args.last
    )
    return bronze.read_records(spark, folders).fillna(_default_ids(args))


def _default_ids(args: Args) -> dict[str, int]:
    ids = {"city_id": args.city_id, "station_id": args.station_id}
    return {name: value for name, value in ids.items() if value is not None}


def _report_load(
    args: Args,
    folders: Sequence[hourly.FolderReport] = (),
    fetches: landing.LandingReport | None = None,
) -> None:
    """Print the load reports. In strict mode, raise on bad input; valid data stays loaded."""
    print(*filter(None, [fetches, *folders]), sep="\n")
    errors = [
        f"run folder {report.run} is refused" for report in folders if report.refused
    ]
    if fetches and fetches.failed:
        errors.append(f"{fetches.failed} fetches failed")
    if args.strict and errors:
        raise RejectedInputError("; ".join(errors))


def _save_or_show(df: DataFrame, args: Args) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(truncate=False)
