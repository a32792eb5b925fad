"""Test loading and merging archive deliveries into the silver table."""

from pathlib import Path

import pytest

from hazeline.errors import RejectedInputError
from hazeline.plans.ingest import historical
from hazeline.sources.archive import ARCHIVE_COLUMNS, parse_csv_files
from hazeline.sources.folder_swap import FolderSwap
from hazeline.sources.parquet_table import ParquetTable
from hazeline.sources.silver import historical_silver
from tests.builders import (
    archive_day,
    make_df,
    collect_sorted_rows,
    settings,
    stopped_at,
    write_csv,
)


@pytest.fixture
def silver(spark, tmp_path) -> ParquetTable:
    table = historical_silver(spark, str(tmp_path / "silver"))
    rows = [
        archive_day(f"2024-01-0{day}", us_aqi=day, dust=float("nan"))
        for day in (1, 2, 3)
    ]
    table.append(make_df(spark, "raw_historical", rows))
    return table


def test_load_maps_columns_by_name_and_overwrites_silver(spark, tmp_path, silver):
    rows = [
        {"date": "15-08-22", "pm10": " 1.5 ", "site.note": 'mast moved, see "log"'},
        {"date": "31-02-22", "dust": "-2"},
        {"date": "16-08-22", "pm10": "NaN", "ozone": "NA"},
    ]
    csv_path = write_csv(
        tmp_path / "delivery.csv", ["site.note", *reversed(ARCHIVE_COLUMNS)], rows
    )
    for _ in range(2):
        report = historical.load_archive(spark, csv_path, silver.path, city_id=9)

    assert report == historical.DeliveryReport(
        row_count=3, all_null_count=1, undated_count=1
    )
    silver_df = spark.read.parquet(silver.path)
    assert collect_sorted_rows(
        silver_df, "city_id", "date", "pm10", "dust", "`site.note`"
    ) == [
        (9, None, None, -2, None),
        (9, "2022-08-15", 1.5, None, 'mast moved, see "log"'),
    ]
    assert silver_df.filter("ingested_at IS NULL").isEmpty()


@pytest.mark.parametrize(
    "content",
    ["", ",".join(("city_id", *ARCHIVE_COLUMNS)) + "\n", "city_id,date\n1,01-01-24\n"],
)
def test_empty_or_incomplete_delivery_leaves_silver_unchanged(
    spark, tmp_path, silver, content
):
    (tmp_path / "delivery.csv").write_text(content)
    with pytest.raises(RejectedInputError):
        historical.load_archive(spark, str(tmp_path / "delivery.csv"), silver.path)
    assert silver.read().count() == 3


def test_mid_load_failure_leaves_silver_unchanged(spark, tmp_path, silver):
    rows = [
        {"city_id": city_id, "us_aqi": "5"} for city_id in ("1", "2", "not a number")
    ]
    csv_path = write_csv(tmp_path / "delivery.csv", ["city_id", *ARCHIVE_COLUMNS], rows)
    with pytest.raises(Exception, match="not a number"):
        historical.load_archive(spark, csv_path, silver.path)
    assert silver.read().count() == 3


def test_all_null_delivery_truncates_silver_unless_measures_are_required(spark, silver):
    delivery_df = make_df(
        spark, "archive_rows", [{"city_id": 1, "date": "01-01-24", "pm10": "NA"}]
    )
    with pytest.raises(RejectedInputError):
        historical.replace_history(silver, delivery_df, require_measures=True)
    assert silver.read().count() == 3
    assert historical.replace_history(silver, delivery_df) == historical.DeliveryReport(
        1, 1, 0
    )
    assert silver.read().isEmpty()


@pytest.fixture
def delivery(spark):
    readings = [
        ("02-01-24", "2"),
        ("03-01-24", "99"),
        ("03-01-24", "30"),
        ("04-01-24", "4"),
        ("x", "5"),
    ]
    rows = [
        {"line_id": line_id, "city_id": 1, "date": date, "us_aqi": us_aqi}
        for line_id, (date, us_aqi) in enumerate([*readings, ("01-01-24", "NA")])
    ]
    return make_df(spark, "archive_rows", rows)


def test_merge_records_action_for_each_date(spark, silver, delivery):
    assert historical.merge_history(silver, delivery) == historical.DeliveryReport(
        6, 1, 1
    )
    assert collect_sorted_rows(
        spark.read.parquet(silver.path), "date", "us_aqi", "action"
    ) == [
        ("2024-01-01", 1, "kept"),
        ("2024-01-02", 2, "unchanged"),
        ("2024-01-03", 30, "revised"),
        ("2024-01-04", 4, "inserted"),
    ]


def test_merge_uses_last_row_per_date_regardless_of_partitioning(
    spark, tmp_path, silver
):
    rows = [{"date": "03-01-24", "us_aqi": us_aqi} for us_aqi in range(400, 6, -1)]
    csv_path = write_csv(tmp_path / "delivery.csv", ARCHIVE_COLUMNS, rows)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        historical.merge_archive(spark, csv_path, silver.path, city_id=1)
    assert collect_sorted_rows(silver.read(), "us_aqi") == [(1,), (2,), (7,)]


def test_merge_preserves_extra_columns_from_earlier_deliveries(spark, silver, delivery):
    silver.rewrite(silver.read().selectExpr("*", "'checked' AS remark"))
    historical.merge_history(silver, delivery)
    retained_df = spark.read.parquet(silver.path).filter("action = 'kept'")
    assert collect_sorted_rows(retained_df, "date", "remark") == [
        ("2024-01-01", "checked")
    ]


def test_merge_recovers_from_interrupted_swap_without_data_loss(silver, delivery):
    with stopped_at(FolderSwap, "_publish"):
        historical.merge_history(silver, delivery)
    for file in Path(silver.path).glob("*.parquet"):
        file.unlink()
    historical.merge_history(silver, delivery)
    assert collect_sorted_rows(silver.read(), "us_aqi") == [(1,), (2,), (4,), (30,)]


def test_parses_each_archive_file_using_its_own_header(spark):
    files = [
        (1, 5, "date,pm10\n01-01-24,7"),
        (2, 5, 'PM10,Site,DATE,pm10\n8,"a,b",02-01-24,9\n 6'),
    ]
    parsed_df = parse_csv_files(make_df(spark, "archive_files", files))
    assert collect_sorted_rows(
        parsed_df, "file_id", "date", "pm10", "dust", "extra"
    ) == [
        (1, "01-01-24", "7", None, None),
        (2, None, " 6", None, None),
        (2, "02-01-24", "8", None, "site=a,b"),
    ]


def test_duplicate_extra_columns_use_first_occurrence(spark):
    files_df = make_df(
        spark, "archive_files", [(1, 1, "note,date,NOTE,site\na,01-01-24,b,c")]
    )
    assert collect_sorted_rows(parse_csv_files(files_df), "extra") == [
        ("note=a;site=c",)
    ]
