"""Test bronze landing, hourly loads, the end-to-end flow and hourly silver table maintenance."""

import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hazeline.errors import RejectedInputError
from hazeline.plans.ingest import flow, hourly, hourly_upkeep, landing
from hazeline.schemas import MEASURES
from hazeline.sources import answers, bronze
from hazeline.sources.bronze import RunHour
from hazeline.sources.folder_swap import FolderSwap
from hazeline.sources.parquet_table import ParquetTable
from hazeline.sources.silver import hourly_silver
from tests.builders import (
    write_bronze_file,
    make_fetch,
    make_df,
    one_good_and_five_broken_bodies,
    reading,
    collect_sorted_rows,
    stopped_at,
    unreadable,
    make_upload,
    utc,
)


@pytest.fixture
def bronze_root(tmp_path) -> str:
    return str(tmp_path / "bronze")


@pytest.fixture
def silver(spark, tmp_path) -> ParquetTable:
    return hourly_silver(spark, str(tmp_path / "silver"))


def make_api_response(time: str, us_aqi: object) -> dict:
    return {"latitude": 1.5, "current": {"time": time, "us_aqi": us_aqi}}


def landed_records(root: str, folder: str = "*/*") -> list[dict]:
    files = Path(root).glob(f"{folder}/packed=*/part-*")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_landing_writes_flat_json_partitioned_by_utc_run_hour(
    spark, bronze_root, caplog
):
    fetched_at = utc("2025-03-18T03:00:02.000125")
    fetches = [
        make_fetch(
            1,
            "2025-03-18T02:59",
            make_api_response("2025-03-18T09:00", "41"),
            fetched_at=fetched_at,
        ),
        make_fetch(2, "2025-03-18T02:59", {"error": True}, station_id=2),
        make_fetch(3, "2025-03-18T02:59", None, station_id=3),
    ]
    report = landing.land_payloads(make_df(spark, "api_payloads", fetches), bronze_root)

    assert report == landing.LandingReport(succeeded=1, unreadable=1, no_current=1)
    assert "2 fetches landed nothing" in caplog.text
    [record] = landed_records(bronze_root, "run_date=2025-03-18/run_hour=02")
    assert record["ingested_at"] == "2025-03-18T03:00:02.000125+00:00"
    assert (record["observed_at"], record["us_aqi"], record["pm10"]) == (
        "2025-03-18T09:00",
        41,
        None,
    )


def test_landing_rerun_overwrites_only_affected_run_hours(spark, bronze_root):
    initial_batch = [
        make_fetch(1, "2025-03-18T01:00", make_api_response("a", 1)),
        make_fetch(2, "2025-03-18T02:00", make_api_response("b", 2)),
    ]
    rerun_batch = [
        initial_batch[1],
        make_fetch(3, "2025-03-18T02:30", make_api_response("c", 3)),
    ]
    for fetches in (initial_batch, rerun_batch, rerun_batch):
        landing.land_payloads(make_df(spark, "api_payloads", fetches), bronze_root)
    assert sorted(record["observed_at"] for record in landed_records(bronze_root)) == [
        "a",
        "c",
    ]


def test_landing_in_batches_keeps_latest_fetch_per_station(spark, bronze_root):
    batches = [
        [make_fetch(2, "2025-03-18T01:30", make_api_response("newer", 1))],
        [
            make_fetch(1, "2025-03-18T01:00", make_api_response("older", 2)),
            make_fetch(
                3, "2025-03-18T01:00", make_api_response("other", 3), station_id=2
            ),
        ],
        [make_fetch(4, "2025-03-18T01:40", None)],
    ]
    for fetches in batches:
        landing.land_payloads(make_df(spark, "api_payloads", fetches), bronze_root)
    landed_df = landing.read_landed_records(spark, bronze_root)
    assert collect_sorted_rows(landed_df, "station_id", "observed_at") == [
        (1, "newer"),
        (2, "other"),
    ]


def test_landing_preserves_files_from_other_writers(spark, bronze_root):
    bodies = [{"us_aqi": 1}, {"us_aqi": 2}, {"us_aqi": 3, "station_id": 1}, "{"]
    folder = "run_date=2025-03-18/run_hour=01"
    files = [
        write_bronze_file(bronze_root, f"{folder}/{n}.json", body)
        for n, body in enumerate(bodies)
    ]
    original_bytes = [file.read_bytes() for file in files]
    for fetch_id in (4, 5):
        fetches = [
            make_fetch(fetch_id, "2025-03-18T01:00", make_api_response("a", fetch_id))
        ]
        landing.land_payloads(make_df(spark, "api_payloads", fetches), bronze_root)

    assert [file.read_bytes() for file in files] == original_bytes
    records_df = bronze.read_records(spark, bronze.find_run_folders(spark, bronze_root))
    assert collect_sorted_rows(records_df, "us_aqi") == [
        (None,),
        (1,),
        (2,),
        (3,),
        (5,),
    ]


def test_responses_are_saved_verbatim_and_classified_by_outcome(
    spark, tmp_path, bronze_root
):
    valid_body = json.dumps(make_api_response("é", 1), ensure_ascii=False)
    bodies = [
        valid_body,
        valid_body,
        f"{valid_body} junk",
        f"[{valid_body}]",
        None,
        "{}",
    ]
    fetches = [
        make_fetch(n, "2025-03-18T01:00:00.000125", body)
        for n, body in enumerate(bodies)
    ]
    responses_dir = tmp_path / "saved answers"
    answers.write_responses(make_df(spark, "api_payloads", fetches), str(responses_dir))
    contents = [file.read_text("utf-8") for file in sorted(responses_dir.iterdir())]
    assert contents == [body or "" for body in bodies]
    write_bronze_file(responses_dir, "nameless.json", valid_body)

    report = landing.land_files(spark, str(responses_dir), bronze_root)
    assert report == landing.LandingReport(succeeded=2, unreadable=4, no_current=1)
    outcomes_df = landing.classify_fetch_outcomes(
        answers.read_responses(spark, str(responses_dir)), bronze_root
    )
    readable_df = outcomes_df.filter("outcome != 'unreadable'")
    assert collect_sorted_rows(readable_df, "fetch_id", "outcome", "observed_at") == [
        (0, "superseded", None),
        (1, "landed", "é"),
        (5, "no_current", None),
    ]


def test_saved_responses_are_listed_and_read_on_executors(spark, tmp_path):
    name_template = "20250317T050000Z_20250317T050002Z_city7_station1_fetch{}.json"
    visible_bodies = {"": "{}", "a b/[c]/": " {} ", "_day=1/": ""}
    for fetch_id, (prefix, body) in enumerate(visible_bodies.items()):
        write_bronze_file(tmp_path, prefix + name_template.format(fetch_id), body)
    for hidden in (
        "_SUCCESS",
        ".a.crc",
        "a._COPYING_",
        f"_temporary/{name_template.format(9)}",
    ):
        write_bronze_file(tmp_path, hidden, "{}")

    responses_df = answers.read_responses(spark, tmp_path.as_uri())
    assert collect_sorted_rows(responses_df, "fetch_id", "body") == [
        (0, "{}"),
        (1, " {} "),
        (2, None),
    ]
    assert not [uri for uri in responses_df.inputFiles() if uri.endswith(".json")]


@pytest.mark.parametrize("pattern", ["", "/*"])
def test_sharded_responses_round_trip_without_duplicates(spark, tmp_path, pattern):
    expected = [(fetch_id, "{}" if fetch_id % 2 else None) for fetch_id in range(30)]
    fetches = [
        make_fetch(fetch_id, "2025-03-18T01:00", body) for fetch_id, body in expected
    ]
    for batch in (fetches[:20], fetches[10:]):
        answers.write_responses(
            make_df(spark, "api_payloads", batch), str(tmp_path), subfolders=3
        )
    assert sorted(folder.name for folder in tmp_path.iterdir()) == ["0", "1", "2"]
    responses_df = answers.read_responses(spark, f"{tmp_path}{pattern}")
    assert collect_sorted_rows(responses_df, "fetch_id", "body") == expected


@pytest.mark.parametrize("packed", [False, True])
def test_file_loads_only_if_it_is_exactly_one_json_object(
    spark, bronze_root, silver, packed
):
    bodies = one_good_and_five_broken_bodies()
    uploads = [
        make_upload(file_id, "2025-03-17T05", body)
        for file_id, body in enumerate(bodies)
    ]
    if packed:
        bronze.write_uploads(make_df(spark, "bronze_hourly", uploads), bronze_root)
    else:
        for upload in uploads:
            write_bronze_file(
                bronze_root,
                f"2025-03-17/05/no. {upload['file_id']}.json",
                upload["body"],
            )
    report = hourly.load_run(spark, bronze_root, silver.path, "2025-03-17", 5)
    assert (report.files, report.row_count, silver.read().count()) == (6, 1, 1)


def test_large_run_is_split_into_multiple_files(spark, bronze_root, monkeypatch):
    monkeypatch.setattr(bronze, "RECORDS_PER_FILE", 50)
    fetches = [
        make_fetch(n, "2025-03-18T01:00", make_api_response("a", n), station_id=n)
        for n in range(200)
    ]
    landing.land_payloads(make_df(spark, "api_payloads", fetches), bronze_root)
    assert len(list(Path(bronze_root).glob("*/*/*/part-*"))) == 4
    assert collect_sorted_rows(
        landing.read_landed_records(spark, bronze_root), "us_aqi"
    ) == [(n,) for n in range(200)]


def test_load_run_reads_one_collector_folder_and_casts_measures_to_double(
    spark, bronze_root, silver
):
    for name, pm10 in {"a": 12, "b": 12.5, "c": "13", "d": None, "e": "n/a"}.items():
        record = {"observed_at": "2025-03-17T12:00", "pm10": pm10, "us_aqi": 40}
        write_bronze_file(bronze_root, f"2025-03-17/05/{name}.json", record)
    write_bronze_file(bronze_root, "2025-03-17/05/untimed.json", {"us_aqi": None})
    write_bronze_file(
        bronze_root, "2025-03-17/05/cut.json", '{"observed_at": "2025-03-17T12:00", "us'
    )
    write_bronze_file(bronze_root, "2025-03-17/06/next.json", {"us_aqi": 1})

    ids = {"city_id": 7, "station_id": 8}
    loaded_at = utc("2025-03-17T05:10")
    report = hourly.load_run(
        spark,
        bronze_root,
        silver.path,
        "2025-03-17",
        5,
        default_ids=ids,
        loaded_at=loaded_at,
    )

    assert report == hourly.FolderReport(RunHour("2025-03-17", "05"), "pass", 7, 6, 1)
    day = date(2025, 3, 17)
    expected = [
        (None, None, None),
        *((day, 12, pm10) for pm10 in (None, None, 12, 12.5, 13)),
    ]
    assert collect_sorted_rows(silver.read(), "date", "hour", "pm10") == expected
    assert set(collect_sorted_rows(silver.read(), "city_id", "station_id")) == {(7, 8)}
    assert set(silver.read().toArrow()["ingested_at"].to_pylist()) == {loaded_at}
    schemas = [
        pq.read_schema(file) for file in Path(silver.path).glob("date=*/*.parquet")
    ]
    assert {schema.field(name).type for schema in schemas for name in MEASURES} == {
        pa.float64()
    }


@pytest.mark.parametrize(
    ("content", "verdict"),
    [
        (None, "empty"),
        ("", "empty"),
        ("[]", "empty"),
        ("{", "empty"),
        ({"pm10": 1}, "all_aqi_null"),
    ],
)
def test_rejected_folder_raises_and_writes_nothing(
    spark, bronze_root, silver, content, verdict
):
    if content is not None:
        write_bronze_file(bronze_root, "2025-03-17/05/reading.json", content)
    with pytest.raises(
        RejectedInputError, match=f"2025-03-17T05 is refused: {verdict}"
    ):
        hourly.load_run(spark, bronze_root, silver.path, date(2025, 3, 17), "05")
    assert not Path(silver.path).exists()


@pytest.mark.parametrize(
    ("day", "hour"), [("2025-02-30", 5), ("2025-03-17", 24), ("2025-03-17", "x")]
)
def test_run_hour_rejects_invalid_date_or_hour(day, hour):
    with pytest.raises(ValueError):
        RunHour.of(day, hour)


def test_late_arriving_file_is_loaded_once_even_with_duplicate_reading(
    spark, bronze_root, silver
):
    for name in ("first", "late"):
        write_bronze_file(bronze_root, f"2025-03-17/05/{name}.json", {"us_aqi": 40})
        hourly.load_run(spark, bronze_root, silver.path, "2025-03-17", 5)
    assert collect_sorted_rows(silver.read(), "run_hour", "us_aqi") == [("05", 40)] * 2


def test_rejected_folders_do_not_block_valid_folders(spark, bronze_root, silver):
    for hour, content in {
        "01": "[]",
        "02": {"us_aqi": 2},
        "03": {"us_aqi": None},
    }.items():
        write_bronze_file(bronze_root, f"2025-03-17/{hour}/reading.json", content)
    reports = hourly.load_runs(spark, bronze_root, silver.path)
    assert [report.verdict for report in reports] == ["empty", "pass", "all_aqi_null"]
    assert collect_sorted_rows(silver.read(), "run_hour", "us_aqi") == [("02", 2)]


@pytest.fixture
def payloads(spark):
    fetches = [
        make_fetch(1, "2025-03-17T23:00", make_api_response("2025-03-18T06:00", 1)),
        make_fetch(2, "2025-03-18T00:00", make_api_response("2025-03-18T06:00", 1)),
        make_fetch(3, "2025-03-18T00:59:59", make_api_response("n/a", 3), station_id=2),
        make_fetch(4, "2025-03-18T01:00", make_api_response("2025-03-18T08:00", None)),
        make_fetch(5, "2025-03-18T02:00", "<html>"),
    ]
    return make_df(spark, "api_payloads", fetches)


FLOW_RESULT = [("2025-03-18T06:00", 1), ("2025-03-18T06:00", 1), ("n/a", 3)]


def test_flow_respects_range_and_overlapping_runs_add_no_duplicates(
    payloads, bronze_root, silver
):
    midnight = RunHour.of("2025-03-18", 0)
    flow.run_hourly_flow(payloads, bronze_root, silver.path, midnight, midnight)
    assert collect_sorted_rows(silver.read(), "timestamp", "us_aqi") == FLOW_RESULT[1:]

    report = flow.run_hourly_flow(payloads, bronze_root, silver.path)
    assert collect_sorted_rows(silver.read(), "timestamp", "us_aqi") == FLOW_RESULT
    assert report.fetches.failed == 1
    assert [str(folder.run) for folder in report.folders if folder.refused] == [
        "2025-03-18T01"
    ]


@pytest.mark.parametrize("after_loading", [False, True])
def test_flow_rerun_recovers_from_interruption(
    payloads, bronze_root, silver, after_loading
):
    with stopped_at(flow, "load_runs", after=after_loading):
        flow.run_hourly_flow(payloads, bronze_root, silver.path)
    flow.run_hourly_flow(payloads, bronze_root, silver.path)
    assert collect_sorted_rows(silver.read(), "timestamp", "us_aqi") == FLOW_RESULT


def test_incremental_flow_matches_full_load(spark, bronze_root, silver):
    early_batch = [
        make_fetch(1, "2025-03-18T01:00", make_api_response("2025-03-18T08:00", 10)),
        make_fetch(
            2,
            "2025-03-18T01:00",
            make_api_response("2025-03-11T07:00", 20),
            station_id=2,
        ),
        make_fetch(3, "2025-03-18T01:00", make_api_response(None, 30), station_id=3),
        make_fetch(4, "2025-03-18T02:00", make_api_response("2025-03-18T09:00", 40)),
        make_fetch(
            5,
            "2025-03-18T02:00",
            make_api_response("2025-03-17T09:00", None),
            station_id=2,
        ),
    ]
    # The last fetch leaves its run with only null AQI values, so the whole folder is now rejected.
    late_batch = [
        make_fetch(6, "2025-03-18T01:30", make_api_response("2025-03-18T08:00", 99)),
        make_fetch(
            7,
            "2025-03-18T01:30",
            make_api_response("2025-03-18T08:00", 88),
            station_id=2,
        ),
        make_fetch(8, "2025-03-18T02:30", make_api_response("2025-03-18T09:00", None)),
    ]
    for fetches in (early_batch, early_batch + late_batch, early_batch + late_batch):
        flow.run_hourly_flow(
            make_df(spark, "api_payloads", fetches), bronze_root, silver.path
        )
    assert collect_sorted_rows(silver.read(), "station_id", "us_aqi") == [
        (1, 99),
        (2, 88),
        (3, 30),
    ]
    assert silver.revisions() == (
        1,
        {"2025-03-11": 1, "2025-03-17": 1, "2025-03-18": 1},
    )


def test_load_after_merge_does_not_restore_superseded_rows(spark, bronze_root, silver):
    def write_reading(hour: int, us_aqi: int) -> None:
        record = {"station_id": 1, "observed_at": "2025-03-17T12:00", "us_aqi": us_aqi}
        metadata = {"ingested_at": f"2025-03-17T0{hour}:00:00Z"}
        write_bronze_file(
            bronze_root, f"2025-03-17/0{hour}/reading.json", record | metadata
        )

    write_reading(5, 10)
    hourly.load_runs(spark, bronze_root, silver.path)
    write_reading(6, 50)
    write_reading(7, 90)
    new_folders = bronze.find_run_folders(
        spark, bronze_root, RunHour.of("2025-03-17", 6)
    )
    hourly_upkeep.merge_readings(silver, bronze.read_records(spark, new_folders))
    hourly.load_runs(spark, bronze_root, silver.path)
    assert collect_sorted_rows(silver.read(), "us_aqi") == [(90,)]


@pytest.fixture
def stored(spark, silver) -> ParquetTable:
    rows = [
        reading("2025-03-01T10:00", us_aqi=1, date=date(2025, 3, 1)),
        reading("2025-03-02T09:00", us_aqi=2, date=date(2025, 3, 2)),
        reading("2025-03-02T10:00", us_aqi=3, date=date(2025, 3, 2)),
        reading("2025-03-02T10:00", us_aqi=4, date=None),
    ]
    silver.append(make_df(spark, "raw_hourly", rows))
    return silver


@pytest.fixture
def waiting(spark):
    uploads = [
        make_upload(
            1, "2025-03-02T03", {"observed_at": "2025-03-02T10:00", "us_aqi": 30}
        ),
        make_upload(
            2, "2025-03-02T04", {"observed_at": "2025-03-02T11:00", "us_aqi": 50}
        ),
        make_upload(
            3, "2025-03-02T05", {"observed_at": "2025-03-02T11:00", "us_aqi": 60}
        ),
    ]
    return bronze.parse_uploads(make_df(spark, "bronze_hourly", uploads))


def test_catch_up_appends_earliest_upload_idempotently(stored, waiting):
    original_files = set(Path(stored.path).rglob("*.parquet"))
    with stopped_at(ParquetTable, "append", after=True):
        hourly_upkeep.catch_up(stored, waiting)
    hourly_upkeep.catch_up(stored, waiting)
    assert collect_sorted_rows(stored.read(), "us_aqi") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (50,),
    ]
    assert original_files < set(Path(stored.path).rglob("*.parquet"))


def test_merge_recovers_from_interruption_and_preserves_other_partitions(
    stored, waiting
):
    unaffected_files = set(Path(stored.path).glob("date=2025-03-01/*.parquet"))
    with stopped_at(FolderSwap, "_publish"):
        hourly_upkeep.merge_readings(stored, waiting)
    for file in Path(stored.path).glob("date=2025-03-02/*.parquet"):
        file.unlink()

    hourly_upkeep.merge_readings(stored, waiting)
    assert collect_sorted_rows(stored.read(), "us_aqi") == [(1,), (2,), (30,), (60,)]
    assert set(Path(stored.path).glob("date=2025-03-01/*.parquet")) == unaffected_files


def test_merge_scans_only_affected_partitions_and_those_with_misplaced_rows(
    spark, stored, waiting
):
    misplaced_row = reading("2025-03-02T11:00", us_aqi=5, date=date(2024, 1, 1))
    stored.append(make_df(spark, "raw_hourly", [misplaced_row]))
    stored.check_filing()
    plan = (
        stored.rows_of_days(["2025-03-02"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan

    late_upload = make_upload(
        9, "2025-03-02T03", {"observed_at": "2020-01-01T00:00", "us_aqi": 70}
    )
    records_df = waiting.union(
        bronze.parse_uploads(make_df(spark, "bronze_hourly", [late_upload]))
    )
    with unreadable(Path(stored.path, "date=2025-03-01")):
        hourly_upkeep.merge_readings(stored, records_df)
    assert collect_sorted_rows(stored.read(), "us_aqi") == [
        (1,),
        (2,),
        (30,),
        (60,),
        (70,),
    ]

    stored.append(
        make_df(spark, "raw_hourly", [misplaced_row | {"date": date(2025, 3, 1)}])
    )
    assert (5,) in collect_sorted_rows(stored.rows_of_days(["2025-03-02"]), "us_aqi")


def test_compaction_writes_one_file_per_small_partition_and_keeps_invalid_timestamps(
    spark, silver, tmp_path
):
    valid_rows = [
        reading(f"2025-03-0{day}T10:00", station_id=n % 20)
        for day in (1, 2)
        for n in range(60)
    ]
    df = make_df(
        spark,
        "raw_hourly",
        [*valid_rows, reading(None), reading("n/a"), reading("n/a")],
    )
    silver.append(df)
    compacted_df = hourly_upkeep.compact(spark, silver.path, str(tmp_path))

    assert collect_sorted_rows(compacted_df, "copies") == [(3,)] * 40
    assert len(list(tmp_path.glob("readings/date=*/*.parquet"))) == 2
    invalid_timestamps_df = spark.read.parquet(str(tmp_path / "untimed"))
    assert collect_sorted_rows(invalid_timestamps_df, "timestamp") == [
        (None,),
        ("n/a",),
        ("n/a",),
    ]


def test_compaction_rejects_source_path_as_output(spark, stored):
    with pytest.raises(ValueError, match="would damage its source"):
        hourly_upkeep.compact(spark, stored.path, stored.path)
    assert stored.read().count() == 4
