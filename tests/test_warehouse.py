"""Tests for staging views, marts, builds with data tests, backfills and incremental refreshes."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from hazeline import queries
from hazeline.errors import (
    DataTestError,
    MartWriteError,
    MalformedTimestampError,
    RejectedInputError,
)
from hazeline.plans.ingest.historical import merge_history, replace_history
from hazeline.plans.ingest.hourly_upkeep import merge_readings
from hazeline.plans.quality import data_tests
from hazeline.plans.quality.freshness import FreshnessLimits
from hazeline.plans.warehouse import (
    browse,
    build,
    dictionary,
    incremental,
    marts,
    staging,
)
from hazeline.plans.warehouse.history import build_revision_history
from hazeline.schemas import POLLUTANTS
from hazeline.sources.archive import ARCHIVE_COLUMNS
from hazeline.sources.bronze import parse_uploads
from hazeline.sources.catalog import Warehouse
from hazeline.sources.folder_swap import FolderSwap
from hazeline.sources.parquet_table import ParquetTable
from hazeline.sources.silver import historical_silver, hourly_silver
from tests.builders import (
    archive_day,
    make_df,
    reading,
    collect_sorted_rows,
    make_staged_days,
    make_staged_readings,
    stopped_at,
    unreadable,
    make_upload,
    utc,
    write_csv,
)
from tests.comparison import assert_same_rows


def load(silver: ParquetTable, timestamp: str, **values) -> None:
    row = reading(timestamp, date=date.fromisoformat(timestamp[:10]), **values)
    silver.append(make_df(silver.spark, "raw_hourly", [row]))


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def hourly(spark, tmp_path) -> ParquetTable:
    silver = hourly_silver(spark, str(tmp_path / "it's hourly"))
    load(silver, "2025-03-01T10:00", us_aqi=40, pm10=4)
    return silver


@pytest.fixture
def history(spark, tmp_path) -> ParquetTable:
    silver = historical_silver(spark, str(tmp_path / "historical"))
    silver.append(
        make_df(spark, "raw_historical", [archive_day("2025-01-01", us_aqi=60, pm10=6)])
    )
    return silver


def test_staging_view_includes_new_partitions_after_source_refresh(
    spark, warehouse, hourly
):
    assert staging.HOURLY.publish(warehouse, hourly.path).count() == 1
    load(hourly, "2025-03-02T10:00")
    warehouse.refresh_source("raw_hourly")

    dates = collect_sorted_rows(warehouse.table("staging", "stg_hourly"), "date")
    assert dates == [(date(2025, 3, 1),), (date(2025, 3, 2),)]
    table_names = warehouse.full_name("raw", "raw_hourly"), warehouse.full_name(
        "staging", "stg_hourly"
    )
    assert [spark.catalog.getTable(name).tableType for name in table_names] == [
        "EXTERNAL",
        "VIEW",
    ]


@pytest.mark.parametrize(
    "model", [staging.HOURLY, staging.HISTORICAL], ids=lambda model: model.name
)
def test_malformed_timestamps_are_logged_or_raise_in_strict_mode(
    spark, warehouse, hourly, history, caplog, model
):
    silver, make_row = (
        (hourly, reading) if model is staging.HOURLY else (history, archive_day)
    )
    silver.append(make_df(spark, model.source, [make_row(None)]))
    assert model.publish(warehouse, silver.path, strict=True).count() == 1

    silver.append(
        make_df(spark, model.source, [make_row("2025-03-01 10:00"), make_row("")])
    )
    assert model.publish(warehouse, silver.path).count() == 1
    assert f"2 rows of {model.source} have a malformed" in caplog.text
    with pytest.raises(MalformedTimestampError):
        model.publish(warehouse, silver.path, strict=True)


def test_publish_raises_on_missing_source_path(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        staging.HOURLY.publish(warehouse, str(tmp_path / "absent"))


def test_publish_does_not_drop_managed_table_with_conflicting_name(
    spark, warehouse, hourly, history
):
    staging.HISTORICAL.publish(warehouse, history.path)
    spark.range(3).write.saveAsTable(warehouse.full_name("raw", "raw_hourly"))
    with pytest.raises(ValueError, match="not an external table"):
        staging.HOURLY.publish(warehouse, hourly.path)
    assert warehouse.table("raw", "raw_hourly").count() == 3


def test_daily_mean_of_hourly_readings_has_same_weight_as_one_archive_row(spark):
    archive_rows = [
        archive_day("2025-03-01", us_aqi=us_aqi, pm10=1.234)
        for us_aqi in (10, 20, None)
    ]
    hourly_rows = [
        reading(f"2025-03-01T0{n}:00", us_aqi=60 * n, pm10=n / 3) for n in (0, 1, 1, 2)
    ]
    staged_dfs = make_staged_days(spark, archive_rows), make_staged_readings(
        spark, [*hourly_rows, reading("2025-03-02T00:00")]
    )

    assert collect_sorted_rows(
        marts.daily_aqi(*staged_dfs), "us_aqi", "aqi_category"
    ) == [
        (None, "Unknown"),
        (30, "Good"),
    ]
    assert collect_sorted_rows(marts.daily_pollutants(*staged_dfs), "pm10") == [
        (None,),
        (0.33,),
        *[(1.234,)] * 3,
    ]


def test_rolling_mean_uses_row_based_window_including_null_days(spark):
    aqi_by_day = {1: 700, 2: 10, 3: None, 10: 20, 11: 30, 12: 40, 25: 50, 26: 60}
    hourly_rows = [
        reading(f"2025-03-{day:02}T00:00", us_aqi=aqi)
        for day, aqi in aqi_by_day.items()
    ]
    mart_df = marts.daily_aqi(
        make_staged_days(spark, []), make_staged_readings(spark, hourly_rows)
    )
    means = [
        mean for _, mean in collect_sorted_rows(mart_df, "observed_at", "us_aqi_7d_avg")
    ]
    assert means == [700, 355, 355, 243.3, 190, 160, 141.7, 35]


@pytest.mark.parametrize("mart", [queries.mart_daily_aqi, queries.mart_pollutants])
def test_marts_are_sorted_by_date(spark, awkward_dir, mart):
    dates = [row.observed_at for row in mart(spark, awkward_dir).collect()]
    assert dates == sorted(dates)


def test_clean_data_passes_and_rebuild_replaces_marts_despite_failed_mart_tests(
    warehouse, history, hourly
):
    report = build.build_warehouse(warehouse, history.path, hourly.path)
    assert (
        sorted(outcome.status for outcome in report.outcomes)
        == ["pass"] * 10 + ["success"] * 4
    )
    report.raise_for_failures()

    load(hourly, "2025-01-01T10:00", us_aqi=1000, pm10=-1)
    load(hourly, "2025-03-02T10:00")
    report = build.build_warehouse(warehouse, history.path, hourly.path)
    assert report.failed_tests == [
        "mart_daily_aqi.us_aqi_not_null",
        "mart_daily_aqi.aqi_range",
        "mart_daily_aqi.category_accepted",
        "mart_pollutants.observed_at_unique",
        "mart_pollutants.non_negative",
    ]
    assert collect_sorted_rows(
        warehouse.table("marts", "mart_daily_aqi"), "us_aqi"
    ) == [(None,), (40,), (530,)]
    with pytest.raises(DataTestError, match="aqi_range"):
        report.raise_for_failures()


def test_failed_write_preserves_existing_mart_and_reports_error(
    warehouse, history, hourly, monkeypatch
):
    def build_failing_mart(*staged_dfs):
        return marts.daily_aqi(*staged_dfs).withColumn(
            "us_aqi", expr("1 / (us_aqi - 60)")
        )

    lenient_limits = FreshnessLimits(warn_after=1, error_after=10**7)
    report = build.build_warehouse(
        warehouse, history.path, hourly.path, limits=lenient_limits
    )
    assert report.freshness == "warn"
    load(hourly, "2025-03-02T10:00", us_aqi=7)
    monkeypatch.setitem(build.MARTS, "mart_daily_aqi", build_failing_mart)
    report = build.build_warehouse(warehouse, history.path, hourly.path)

    assert report.freshness == "error"
    assert collect_sorted_rows(
        warehouse.table("marts", "mart_daily_aqi"), "us_aqi"
    ) == [(40,), (60,)]
    assert warehouse.table("marts", "mart_pollutants").count() == 3
    with pytest.raises(MartWriteError, match="written: mart_daily_aqi$"):
        report.raise_for_failures()


def test_all_columns_have_catalog_descriptions_after_rebuild(
    warehouse, history, hourly
):
    for _ in range(2):
        build.build_warehouse(warehouse, history.path, hourly.path, tests=())
    entries = {
        row[:2]: row for row in dictionary.build_data_dictionary(warehouse).collect()
    }

    assert (
        len({(e.relation, e.column_description.strip()) for e in entries.values()})
        == 66
    )
    assert all(entry.relation_description for entry in entries.values())
    assert all(
        "µg/m³" in entries["stg_hourly", name].column_description for name in POLLUTANTS
    )
    expected = {
        ("raw_hourly", "date"): ("raw", "table", "date", None, 1),
        ("stg_historical", "observed_at"): (
            "staging",
            "view",
            "date",
            "observed_at_not_null",
            1,
        ),
        ("mart_daily_aqi", "us_aqi"): (
            "marts",
            "table",
            "double",
            "aqi_range,us_aqi_not_null",
            2,
        ),
        ("mart_pollutants", "ozone"): ("marts", "table", "double", "non_negative", 2),
        ("mart_pollutants", "city_id"): ("marts", "table", "bigint", None, 2),
    }
    assert {key: entries[key][2:7] for key in expected} == expected


def test_revision_history_adds_version_only_when_value_changes(spark):
    aqi_by_load_time = {"03-01T23:59": 10, "03-02": 10, "03-03": 40, "03-04": -20}
    hourly_rows = [
        reading("2025-03-01T10:00", f"2025-{load_time}", us_aqi=aqi)
        for load_time, aqi in aqi_by_load_time.items()
    ]
    archive_rows = [archive_day("2024-02-29", us_aqi=30, ingested_at=utc("2025-03-06"))]
    silver_dfs = make_df(spark, "raw_historical", archive_rows), make_df(
        spark, "raw_hourly", hourly_rows
    )
    history_df = build_revision_history(*silver_dfs)
    versions_df = history_df.selectExpr(
        "day(observed_at) AS day",
        "version",
        "day(valid_from) AS since",
        "day(valid_to) AS until",
        "us_aqi",
        "us_aqi_7d_avg",
    )
    assert collect_sorted_rows(versions_df) == [
        (1, 1, 1, 3, 10, 10),
        (1, 2, 3, 4, 20, 20),
        (1, 3, 4, 6, 10, 10),
        (1, 4, 6, None, 10, 20),
        (29, 1, 6, None, 30, 30),
    ]


def test_build_treats_silver_without_location_ids_as_single_city(
    spark, tmp_path, warehouse
):
    history_path = str(tmp_path / "days")
    hourly_path = str(tmp_path / "hours")
    archive_df = make_df(
        spark, "raw_historical", [archive_day("2025-03-01", us_aqi=10)]
    )
    hourly_df = make_df(spark, "raw_hourly", [reading("2025-03-01T10:00", us_aqi=20)])
    archive_df.drop("city_id").write.parquet(history_path)
    hourly_df.drop("city_id", "station_id").write.partitionBy("date").parquet(
        hourly_path
    )

    report = build.build_warehouse(warehouse, history_path, hourly_path)
    assert collect_sorted_rows(
        warehouse.read_mart("mart_daily_aqi"), "city_id", "us_aqi"
    ) == [(None, 15)]
    assert report.failed_tests == ["mart_pollutants.observed_at_unique"]


def test_build_skips_marts_when_staging_test_fails(spark, warehouse, history, hourly):
    tests = (*data_tests.DATA_TESTS, data_tests.not_null("stg_hourly", "ozone"))
    report = build.build_warehouse(warehouse, history.path, hourly.path, tests=tests)

    assert report.failed_tests == ["stg_hourly.ozone_not_null"]
    mart_outcomes_df = report.to_frame(spark).filter("node LIKE 'mart%'")
    assert (
        collect_sorted_rows(mart_outcomes_df, "status", "row_count")
        == [("skipped", None)] * 10
    )
    assert not spark.catalog.tableExists(warehouse.full_name("marts", "mart_daily_aqi"))


def test_interrupted_backfill_can_be_rerun(tmp_path, warehouse, history, hourly):
    csv_path = write_csv(
        tmp_path / "new.csv", ARCHIVE_COLUMNS, [{"date": "05-01-25", "us_aqi": "80"}]
    )
    with stopped_at(Warehouse, "replace_mart", after=True):
        build.backfill(warehouse, csv_path, history.path, hourly.path, city_id=1)
    _, report = build.backfill(
        warehouse, csv_path, history.path, hourly.path, city_id=1
    )

    assert not report.failed_tests
    mart_df = warehouse.table("marts", "mart_daily_aqi")
    assert collect_sorted_rows(mart_df, "us_aqi", "us_aqi_7d_avg") == [
        (40, 60),
        (80, 80),
    ]
    assert warehouse.table("marts", "mart_pollutants").count() == 2


def test_backfill_rejects_empty_csv_before_writing(
    tmp_path, warehouse, history, hourly
):
    csv_path = write_csv(tmp_path / "new.csv", ARCHIVE_COLUMNS, [])
    with pytest.raises(RejectedInputError):
        build.backfill(warehouse, csv_path, history.path, hourly.path, city_id=1)
    assert history.read().count() == 1
    assert not warehouse.spark.catalog.databaseExists(f"{warehouse.name}_raw")


def test_date_range_query_prunes_partitions(warehouse, hourly):
    load(hourly, "2025-03-02T10:00", us_aqi=7)
    # Add a corrupt file so the query fails if it scans this partition.
    Path(hourly.path, "date=2025-03-01", "damaged.parquet").write_text("not Parquet")
    summary_df = browse.summarise_dates(
        warehouse, hourly.path, date(2025, 3, 2), date(2025, 3, 9)
    )
    assert collect_sorted_rows(summary_df) == [(1, date(2025, 3, 2), 1, 0, 7, None)]


@pytest.fixture
def feeds(spark, tmp_path):
    """Create silver tables with 40 weekly archive rows and three loads of hourly readings.

    The second load includes a reading that arrives months late.
    """
    weekly_dates = [date(2024, 6, 1) + timedelta(weeks=offset) for offset in range(40)]
    hourly_rows = [
        reading("2025-03-05T10:00", "2025-03-05", us_aqi=10),
        reading("2024-10-05T10:00", "2025-03-06", us_aqi=300),
        reading("2025-03-05T10:00", "2025-03-06", us_aqi=20),
        reading("2025-03-05T11:00", "2025-03-07", us_aqi=90),
        reading("2025-03-07T11:00", "2025-03-07", us_aqi=5, city_id=2),
    ]
    archive_rows = [archive_day(str(day), us_aqi=day.day) for day in weekly_dates]
    archive = historical_silver(spark, str(tmp_path / "archive"))
    silver = hourly_silver(spark, str(tmp_path / "silver"))
    archive.append(make_df(spark, "raw_historical", archive_rows))
    silver.append(make_df(spark, "raw_hourly", hourly_rows))
    return archive, silver


def assert_matches_full_rebuild(table: ParquetTable, archive, silver) -> None:
    rebuilt_df = marts.daily_aqi(
        staging.HISTORICAL.apply(archive.read()), staging.HOURLY.apply(silver.read())
    )
    assert_same_rows(table.read().select(*rebuilt_df.columns), rebuilt_df)


@pytest.fixture
def aqi_table(spark, tmp_path, feeds) -> ParquetTable:
    table = incremental.incremental_aqi_table(spark, str(tmp_path / "daily-aqi"))
    incremental.refresh_daily_aqi(table, *feeds, until=utc("2025-03-06"))
    return table


def test_refresh_writes_only_changed_days_and_six_following_rows(aqi_table, feeds):
    files_before = set(Path(aqi_table.path).rglob("*.parquet"))
    incremental.refresh_daily_aqi(aqi_table, *feeds, until=utc("2025-03-07"))
    files_after = set(Path(aqi_table.path).rglob("*.parquet"))

    upserted_df = aqi_table.read().filter("refresh = 2")
    expected_dates = [
        date(2024, 10, 5) + timedelta(weeks=offset) for offset in range(7)
    ]
    assert collect_sorted_rows(upserted_df, "observed_at") == [
        (day,) for day in [*expected_dates, date(2025, 3, 5)]
    ]
    rewritten_months = {file.parent.name[6:13] for file in files_before - files_after}
    assert rewritten_months == {"2024-10", "2024-11", "2025-03"}

    incremental.refresh_daily_aqi(aqi_table, *feeds, until=utc("2025-03-07"))
    assert set(Path(aqi_table.path).rglob("*.parquet")) == files_after


@pytest.mark.parametrize("step", ["_commit", "_publish"])
def test_interrupted_refresh_recovers_without_data_loss_or_duplicates(
    aqi_table, feeds, step
):
    with stopped_at(FolderSwap, step):
        incremental.refresh_daily_aqi(aqi_table, *feeds, until=utc("2025-03-07"))
    incremental.refresh_daily_aqi(aqi_table, *feeds)
    assert_matches_full_rebuild(aqi_table, *feeds)


def test_refresh_excludes_readings_replaced_by_merge(spark, aqi_table, feeds):
    silver = feeds[1]
    incremental.refresh_daily_aqi(aqi_table, *feeds)

    # The second upload replaces city 2's only reading and reassigns it to city 1.
    uploads = [
        make_upload(
            1, "2025-03-08T00", {"observed_at": "2025-03-05T10:00", "us_aqi": 400}
        ),
        make_upload(2, "2025-03-08T00", {"observed_at": "2025-03-07T11:00"}, city_id=1),
        make_upload(
            3, "2025-03-08T00", {"observed_at": "2024-10-05T11:00", "us_aqi": 1}
        ),
    ]
    merge_readings(
        silver,
        parse_uploads(make_df(spark, "bronze_hourly", uploads)),
        utc("2025-03-08"),
    )
    incremental.refresh_daily_aqi(aqi_table, *feeds)
    assert_matches_full_rebuild(aqi_table, *feeds)


def test_single_correction_upserts_seven_rows_and_prunes_distant_partitions(
    spark, tmp_path, feeds
):
    archive, silver = feeds
    dates = [str(date(2024, 6, 1) + timedelta(offset)) for offset in range(200)]
    archive_rows = [
        archive_day(day, us_aqi=9, city_id=city_id)
        for day in dates
        for city_id in (1, 2)
    ]
    archive.append(make_df(spark, "raw_historical", archive_rows))
    table = incremental.incremental_aqi_table(spark, str(tmp_path / "daily-aqi"))
    incremental.refresh_daily_aqi(table, *feeds)

    uploads = [
        make_upload(
            1, "2025-03-08T00", {"observed_at": "2024-10-05T10:00", "us_aqi": 400}
        )
    ]
    merge_readings(silver, parse_uploads(make_df(spark, "bronze_hourly", uploads)))
    august_partition, december_partition = (
        Path(table.path, f"month=2024-{month}-01") for month in ("08", "12")
    )
    with unreadable(august_partition), unreadable(december_partition):
        incremental.refresh_daily_aqi(table, *feeds)
    upserted_rows = collect_sorted_rows(
        table.read().filter("refresh = 2"), "city_id", "observed_at"
    )
    assert upserted_rows == [(1, date(2024, 10, day)) for day in range(5, 12)]
    assert_matches_full_rebuild(table, *feeds)


def test_refresh_skips_unchanged_silver_partitions(spark, tmp_path, history, hourly):
    table = incremental.incremental_aqi_table(spark, str(tmp_path / "daily-aqi"))
    incremental.refresh_daily_aqi(table, history, hourly)
    load(hourly, "2025-03-02T10:00", us_aqi=7, loaded="2025-03-02")
    with unreadable(Path(hourly.path, "date=2025-03-01")):
        incremental.refresh_daily_aqi(table, history, hourly)
    assert_matches_full_rebuild(table, history, hourly)


@pytest.mark.parametrize("deliver", [merge_history, replace_history])
def test_refresh_applies_archive_updates_inserts_and_nulled_values(
    spark, aqi_table, feeds, deliver
):
    aqi_by_day = {"08-06-24": "77", "09-06-24": "5", "06-07-24": None, "05-10-24": None}
    common_fields = {"line_id": 1, "city_id": 1, "dust": "1"}
    archive_rows = [
        {"date": day, "us_aqi": aqi, **common_fields} for day, aqi in aqi_by_day.items()
    ]
    deliver(feeds[0], make_df(spark, "archive_rows", archive_rows))
    incremental.refresh_daily_aqi(aqi_table, *feeds)
    assert_matches_full_rebuild(aqi_table, *feeds)
