"""Tests for streaming queries with late data, replayed batches and restarts."""

import json
import os
from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hazeline.errors import SourceRewrittenError
from hazeline.plans.ingest.hourly import load_runs
from hazeline.plans.ingest.hourly_upkeep import merge_readings
from hazeline.plans.warehouse.staging import read_archive_days
from hazeline.sources import arrivals, bronze
from hazeline.sources.dataset import read_table
from hazeline.sources.folder_swap import FolderSwap
from hazeline.sources.parquet_table import ParquetTable
from hazeline.sources.silver import hourly_silver
from hazeline.streaming import aggregates, ingest, monitors
from hazeline.streaming.runner import Target, stream_silver
from tests.builders import (
    write_bronze_file,
    make_df,
    one_good_and_five_broken_bodies,
    reading,
    collect_sorted_rows,
    stopped_at,
    unreadable,
    make_upload,
)
from tests.comparison import assert_same_rows, run_reference_sql


def make_table_reader(table_factory: Callable) -> Callable:
    return lambda spark, path: table_factory(spark, path).read()


STREAMS = {
    "stream_reading_dedup": (
        ingest.start_dedup,
        make_table_reader(ingest.distinct_readings_table),
    ),
    "stream_daily_aqi": (
        aggregates.start_daily_aqi,
        make_table_reader(aggregates.daily_aqi_table),
    ),
    "stream_sliding_particulates": (
        aggregates.start_particulates,
        make_table_reader(aggregates.particulates_table),
    ),
    "stream_latest_conditions": (
        aggregates.start_conditions,
        make_table_reader(aggregates.conditions_table),
    ),
    "stream_aqi_alerts": (monitors.start_alerts, monitors.read_alerts),
    "stream_feed_silences": (monitors.start_feed_monitor, monitors.read_silences),
    "stream_seasonal_excess": (monitors.start_excess, monitors.read_excess),
}


@pytest.fixture
def silver(spark, tmp_path) -> ParquetTable:
    return hourly_silver(spark, str(tmp_path / "silver"))


@pytest.fixture
def target(tmp_path) -> Target:
    return Target.inside(str(tmp_path / "stream"))


def load_and_run_stream(
    start_stream: Callable, silver: ParquetTable, target: Target, df: DataFrame
) -> None:
    """Append rows to silver and run the stream until all available data is processed."""
    silver.append(df)
    start_stream(
        stream_silver(silver.spark, silver.path, target), target
    ).awaitTermination()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_reference_with_out_of_order_rows_and_replayed_batch(
    spark, awkward_dir, silver, target, name
):
    start_stream, read_output = STREAMS[name]
    if start_stream is monitors.start_excess:
        start_stream = partial(
            start_stream,
            norms=monitors.compute_monthly_norms(read_archive_days(spark, awkward_dir)),
        )
    hourly_df = read_table(spark, awkward_dir, "raw_hourly")
    first_batch, second_batch, third_batch = hourly_df.randomSplit(
        [1.0, 1.0, 1.0], seed=1
    )

    load_and_run_stream(start_stream, silver, target, first_batch)
    is_append_only = name == "stream_reading_dedup"
    last_write = (
        (ParquetTable, "append") if is_append_only else (FolderSwap, "_publish")
    )
    with stopped_at(*last_write, after=True):
        load_and_run_stream(start_stream, silver, target, second_batch)
    load_and_run_stream(start_stream, silver, target, third_batch)

    expected = run_reference_sql(name, awkward_dir)
    assert_same_rows(
        read_output(spark, target.table_path).select(*expected.column_names), expected
    )


def test_late_reading_merges_alerts_across_month_boundary(spark, silver, target):
    def load_and_collect_alerts(*readings: dict) -> list[tuple]:
        load_and_run_stream(
            monitors.start_alerts,
            silver,
            target,
            make_df(spark, "raw_hourly", list(readings)),
        )
        return collect_sorted_rows(
            monitors.read_alerts(spark, target.table_path).drop("city_id")
        )

    evening = datetime(2025, 2, 28, 22)
    night = datetime(2025, 3, 1, 2)
    initial_readings = reading("2025-02-28T22:00", us_aqi=151), reading(
        "2025-03-01T02:00", us_aqi=170
    )
    assert load_and_collect_alerts(*initial_readings) == [
        (evening, evening, 1, 151),
        (night, night, 1, 170),
    ]
    assert len(load_and_collect_alerts(reading("2025-03-01T00:00", us_aqi=150))) == 2
    assert load_and_collect_alerts(reading("2025-03-01T00:00", us_aqi=160)) == [
        (evening, night, 3, 170)
    ]


def test_ingest_loads_bronze_files_exactly_once_and_records_rejections(
    spark, tmp_path, silver
):
    bronze_root = str(tmp_path / "bronze")
    rejected_path = str(tmp_path / "refused")
    target = Target(silver.path, str(tmp_path / "checkpoint"))

    def run_ingest(*uploads: dict) -> None:
        if uploads:
            bronze.write_uploads(
                make_df(spark, "bronze_hourly", list(uploads)), bronze_root
            )
        ingest.run_continuous_ingest(spark, bronze_root, target, rejected_path)

    record = {"observed_at": "2025-03-17T12:00", "us_aqi": 40}
    run_ingest(
        make_upload(1, "2025-03-17T05", record), make_upload(2, "2025-03-17T05", "[]")
    )
    with stopped_at(ParquetTable, "append", after=True):
        run_ingest(
            make_upload(3, "2025-03-17T05", record),
            make_upload(4, "2025-03-17T06", {"us_aqi": "n/a"}),
        )
    run_ingest()
    assert collect_sorted_rows(silver.read(), "file_id") == [(1,), (3,)]
    assert silver.read().filter(col("ingested_at").isNull()).isEmpty()
    reasons = collect_sorted_rows(
        spark.read.parquet(rejected_path), "file_id", "reason"
    )
    assert reasons == [(2, "unreadable"), (4, "aqi_null")]

    files_before = set(Path(silver.path).rglob("*.parquet"))
    run_ingest()
    load_runs(spark, bronze_root, silver.path)
    assert set(Path(silver.path).rglob("*.parquet")) == files_before


def test_running_stream_processes_new_data_without_restart(spark, tmp_path, silver):
    target = Target.inside(str(tmp_path / "running"), every="100 milliseconds")
    silver.append(
        make_df(spark, "raw_hourly", [reading("2025-03-01T10:00", us_aqi=10)])
    )
    query = aggregates.start_conditions(
        stream_silver(spark, silver.path, target), target
    )
    try:
        query.processAllAvailable()
        silver.append(
            make_df(spark, "raw_hourly", [reading("2025-03-01T11:00", us_aqi=60)])
        )
        query.processAllAvailable()
    finally:
        query.stop()
    conditions_df = aggregates.conditions_table(spark, target.table_path).read()
    assert collect_sorted_rows(conditions_df, "us_aqi", "aqi_category") == [
        (60, "Moderate")
    ]


def test_ingest_loads_file_with_old_modification_time(spark, tmp_path, silver):
    run_dir = tmp_path / "bronze" / "2025-03-17" / "05"
    run_dir.mkdir(parents=True)
    target = Target(silver.path, str(tmp_path / "checkpoint"))
    for us_aqi, days_old in ((1, 0), (2, 30)):
        file = run_dir / f"{us_aqi}.json"
        file.write_text(json.dumps({"us_aqi": us_aqi}))
        mtime = (datetime.now() - timedelta(days=days_old)).timestamp()
        os.utime(file, (mtime, mtime))
        ingest.run_continuous_ingest(
            spark, str(tmp_path / "bronze"), target, str(tmp_path / "refused")
        )
    assert collect_sorted_rows(silver.read(), "us_aqi") == [(1,), (2,)]


def test_ingest_records_malformed_and_empty_files_as_rejected(spark, tmp_path, silver):
    bronze_root = str(tmp_path / "the bronze")
    rejected_path = str(tmp_path / "refused")
    for index, body in enumerate(one_good_and_five_broken_bodies()):
        write_bronze_file(bronze_root, f"2025-03-17/05/{index}.json", body)
    ingest.run_continuous_ingest(
        spark,
        bronze_root,
        Target(silver.path, str(tmp_path / "checkpoint")),
        rejected_path,
    )
    assert silver.read().count() == 1
    assert (
        collect_sorted_rows(spark.read.parquet(rejected_path), "reason")
        == [("unreadable",)] * 5
    )


def test_file_discovery_skips_unchanged_run_directories(spark, tmp_path):
    bronze_root = str(tmp_path / "bronze")
    feed_path = str(tmp_path / "feed")
    with patch.object(arrivals, "WholeFiles", wraps=arrivals.WholeFiles) as listing_spy:
        for path in ("05/a.json", "06/b.json", "06/c.json"):
            write_bronze_file(bronze_root, f"2025-03-17/{path}", {})
            arrivals.enqueue_new_files(spark, bronze_root, feed_path)
    listing_spy.assert_called_with(spark, [f"{bronze_root}/2025-03-17/06"])
    assert spark.read.json(f"{feed_path}/files", recursiveFileLookup=True).count() == 3


@pytest.mark.parametrize(
    "name", ["stream_daily_aqi", "stream_sliding_particulates", "stream_aqi_alerts"]
)
def test_micro_batch_reads_only_affected_partitions_without_state_store(
    spark, silver, target, name
):
    start_stream, read_output = STREAMS[name]

    def process_reading(day: str) -> None:
        df = make_df(spark, "raw_hourly", [reading(f"{day}T23:00", us_aqi=200)])
        load_and_run_stream(start_stream, silver, target, df)

    process_reading("2025-01-01")
    [old_partition] = Path(target.table_path).glob("*=*")
    with unreadable(old_partition):
        process_reading("2025-03-01")
    process_reading("2025-01-01")
    assert set(
        collect_sorted_rows(read_output(spark, target.table_path), "readings")
    ) == {(1,), (2,)}
    assert not Path(target.checkpoint, "state").exists()


def test_source_merge_fails_existing_stream_and_new_stream_reads_corrections(
    spark, tmp_path, silver, target
):
    rows = [
        reading(f"2025-03-01T1{n}:00", us_aqi=10, date=date(2025, 3, 1)) for n in (0, 1)
    ]
    load_and_run_stream(
        aggregates.start_daily_aqi, silver, target, make_df(spark, "raw_hourly", rows)
    )
    pre_merge_stream = stream_silver(spark, silver.path, target)
    correction = make_upload(
        1, "2025-03-02T00", {"observed_at": "2025-03-01T11:00", "us_aqi": 90}
    )
    merge_readings(
        silver, bronze.parse_uploads(make_df(spark, "bronze_hourly", [correction]))
    )

    with pytest.raises(SourceRewrittenError):
        stream_silver(spark, silver.path, target)
    with pytest.raises(StreamingQueryException, match="was revised"):
        aggregates.start_daily_aqi(pre_merge_stream, target).awaitTermination()
    new_target = Target.inside(str(tmp_path / "anew"))
    aggregates.start_daily_aqi(
        stream_silver(spark, silver.path, new_target), new_target
    ).awaitTermination()
    daily_df = aggregates.daily_aqi_table(spark, new_target.table_path).read()
    assert collect_sorted_rows(daily_df, "readings", "us_aqi") == [(2, 50)]
