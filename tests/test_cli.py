"""Test the CLI end to end, from raw files to reports, including its exit codes."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hazeline import cli
from hazeline.sources.archive import ARCHIVE_COLUMNS
from hazeline.sources.dataset import table_path
from tests.builders import (
    archive_day,
    write_bronze_file,
    make_fetch,
    make_df,
    reading,
    collect_sorted_rows,
    write_csv,
    write_dataset,
)


@pytest.fixture
def run(spark, monkeypatch):
    """Run a CLI command in the test Spark session, passing keyword arguments as options."""
    monkeypatch.setattr(cli, "start_session", lambda app_name: spark)

    def run_command(command: str, /, *flags: str, **options: object) -> int:
        args = (
            f"--{option.replace('_', '-')}={value}" for option, value in options.items()
        )
        return cli.main([command, *flags, *args])

    return run_command


def collect(bronze: Path, folder: str, **record: object) -> None:
    """Write one record to bronze, simulating a single-location collector."""
    (bronze / folder).mkdir(parents=True)
    (bronze / folder / "reading.json").write_text(json.dumps(record, indent=2))


def read_column_values(path: Path, column: str) -> list:
    files = path.rglob("part-*.parquet")
    return sorted(
        value for file in files for value in pq.read_table(file)[column].to_pylist()
    )


def test_single_location_pipeline_runs_end_to_end(spark, run, tmp_path):
    bronze = tmp_path / "bronze"
    warehouse = tmp_path / "warehouse"
    silver = {"historical": tmp_path / "historical", "hourly": tmp_path / "hourly"}
    collect(
        bronze, "2025-03-17/05", observed_at="2025-03-17T12:00", us_aqi=120, pm10=50
    )
    csv = write_csv(
        tmp_path / "a.csv", ARCHIVE_COLUMNS, [{"date": "16-03-25", "us_aqi": "40"}]
    )

    options = {"hourly": silver["hourly"], "city_id": 7, "station_id": 1}
    assert run("load-hour", bronze=bronze, date="2025-03-17", hour=5, **options) == 0
    assert run("load-hour", bronze=bronze, date="2025-03-17", hour=6, **options) == 1
    assert run("load-archive", csv=csv, historical=silver["historical"], city_id=7) == 0
    assert run("build", warehouse=warehouse, namespace="one_place", **silver) == 0
    assert collect_sorted_rows(spark.table("one_place_marts.mart_daily_aqi")) == [
        (7, date(2025, 3, 16), 40, None, 40, "Good"),
        (7, date(2025, 3, 17), 120, None, 80, "Unhealthy for Sensitive Groups"),
    ]
    assert (
        run(
            "report",
            topic="worst-months",
            warehouse=warehouse,
            save=tmp_path / "report",
        )
        == 0
    )
    assert read_column_values(tmp_path / "report", "mean_us_aqi") == [80]


def test_saved_responses_load_into_marts_with_uri_paths(spark, run, tmp_path):
    filename = "20250317T050000Z_20250317T050002Z_city7_station1_fetch1.json"
    write_bronze_file(
        tmp_path / "answers",
        filename,
        {"current": {"time": "2025-03-17T12:00", "us_aqi": 10}},
    )
    write_csv(tmp_path / "csv", ARCHIVE_COLUMNS, [{"date": "16-03-25", "us_aqi": "40"}])

    def make_uris(*names: str) -> dict[str, str]:
        return {name: (tmp_path / name).as_uri() for name in names}

    options = {**make_uris("historical", "hourly", "warehouse"), "namespace": "by_uri"}
    assert run("land-files", "--strict", **make_uris("answers", "bronze")) == 0
    assert run("load-hours", "--strict", **make_uris("bronze", "hourly")) == 0
    assert run("load-archive", city_id=7, **make_uris("csv", "historical")) == 0
    assert [
        run(name, **options) for name in ("build", "aqi-history", "dictionary")
    ] == [0, 0, 0]
    for table in ("mart_daily_aqi", "aqi_revision_history"):
        assert collect_sorted_rows(
            spark.table(f"by_uri_marts.{table}"), "us_aqi_7d_avg"
        ) == [(25,), (40,)]


def test_failed_data_test_is_reported_and_fails_build(run, tmp_path, capsys):
    rows = [archive_day("2025-01-01", us_aqi=501), archive_day("1 May")]
    data_dir = write_dataset(tmp_path, raw_historical=rows)
    silver = {
        feed: table_path(data_dir, f"raw_{feed}") for feed in ("historical", "hourly")
    }
    options = {"warehouse": tmp_path / "warehouse", "namespace": "failing", **silver}

    assert run("build", "--strict", **options) == 1
    assert not (tmp_path / "warehouse" / "marts").exists()
    assert run("build", **options) == 1
    assert "|mart_daily_aqi.aqi_range|fail|1|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_silver_catch_up_merge_and_compaction(run, tmp_path):
    response = {"current": {"time": "2025-03-17T12:00", "us_aqi": 10}}
    data_dir = write_dataset(
        tmp_path, api_payloads=[make_fetch(1, "2025-03-17T05:00", response)]
    )
    layers = {"bronze": tmp_path / "bronze", "hourly": tmp_path / "hourly"}
    assert run("flow", payloads=table_path(data_dir, "api_payloads"), **layers) == 0

    collect(
        layers["bronze"], "2025-03-17/06", observed_at="2025-03-17T12:00", us_aqi=11
    )
    collect(
        layers["bronze"], "2025-03-17/07", observed_at="2025-03-17T14:00", us_aqi=30
    )
    incremental_options = {
        "first": "2025-03-17T06",
        "city_id": 1,
        "station_id": 1,
        **layers,
    }
    assert run("catch-up", **incremental_options) == 0
    assert read_column_values(layers["hourly"], "us_aqi") == [10, 30]
    assert run("merge-hours", **incremental_options) == 0
    assert run("compact", hourly=layers["hourly"], output=tmp_path / "compacted") == 0
    assert read_column_values(tmp_path / "compacted" / "readings", "us_aqi") == [11, 30]


def test_landing_and_loading_as_separate_steps(run, tmp_path):
    response = {"current": {"time": "2025-03-17T12:00", "us_aqi": 10}}
    data_dir = write_dataset(
        tmp_path, api_payloads=[make_fetch(1, "2025-03-17T05:00", response)]
    )
    bronze = tmp_path / "bronze"
    hourly = tmp_path / "hourly"
    assert run("load-hours", bronze=bronze, hourly=hourly) == 1
    assert (
        run("land", payloads=table_path(data_dir, "api_payloads"), bronze=bronze) == 0
    )
    assert run("load-hours", "--strict", bronze=bronze, hourly=hourly) == 0

    options = {
        "from_date": "2025-03-17",
        "to_date": "2025-03-17",
        "save": tmp_path / "summary",
    }
    assert (
        run("dates", hourly=hourly, warehouse=tmp_path, namespace="dates", **options)
        == 0
    )
    assert read_column_values(tmp_path / "summary", "mean_us_aqi") == [10]


def test_live_tables_reflect_archive_backfill_and_revision(spark, run, tmp_path):
    historical = tmp_path / "historical"
    hourly = tmp_path / "hourly"
    silver = {"historical": historical, "hourly": hourly}
    hourly_df = make_df(
        spark, "raw_hourly", [reading("2025-03-02T10:00", us_aqi=9, pm2_5=5)]
    )
    hourly_df.write.parquet(str(hourly))

    def prepare_archive(value: int) -> dict:
        rows = [{"date": "01-03-25", "us_aqi": value, "pm2_5": value}]
        return {
            "csv": write_csv(tmp_path / f"{value}.csv", ARCHIVE_COLUMNS, rows),
            "city_id": 1,
        }

    assert (
        run(
            "backfill",
            warehouse=tmp_path,
            namespace="backfilled",
            **silver,
            **prepare_archive(8),
        )
        == 0
    )
    assert run("merge-archive", historical=historical, **prepare_archive(4)) == 0
    assert run("refresh-aqi", output=tmp_path / "aqi", **silver) == 0
    assert run("stream-excess", output=tmp_path / "excess", **silver) == 0
    assert read_column_values(tmp_path / "aqi", "us_aqi") == [4, 9]
    assert read_column_values(tmp_path / "excess" / "table", "readings_over") == [1]


def test_query_saves_result(run, tmp_path, awkward_dir):
    assert (
        run(
            "query", name="source_freshness", data=awkward_dir, save=tmp_path / "result"
        )
        == 0
    )
    assert len(read_column_values(tmp_path / "result", "status")) == 3


def test_failed_fetch_fails_flow_only_in_strict_mode(run, tmp_path):
    data_dir = write_dataset(
        tmp_path, api_payloads=[make_fetch(1, "2025-03-17T05:00", {"error": True})]
    )
    layers = {"bronze": tmp_path / "bronze", "hourly": tmp_path / "hourly"}
    payloads = table_path(data_dir, "api_payloads")
    assert run("flow", payloads=payloads, **layers) == 0
    assert run("flow", "--strict", payloads=payloads, **layers) == 1


def test_bronze_stream_feeds_daily_aqi_stream(run, tmp_path):
    bronze = tmp_path / "bronze"
    hourly = tmp_path / "hourly"
    collect(bronze, "2025-03-17/05", observed_at="2025-03-17T12:00", us_aqi=10)
    collect(bronze, "2025-03-17/06", observed_at="2025-03-17T13:00", us_aqi=21)
    collect(bronze, "2025-03-17/07", observed_at="2025-03-17T14:00")
    options = {
        "bronze": bronze,
        "output": tmp_path / "ingest",
        "city_id": 1,
        "station_id": 1,
    }
    assert run("stream-bronze", hourly=hourly, **options) == 0
    [rejected_file] = read_column_values(tmp_path / "ingest" / "refused", "file")
    assert rejected_file.endswith("2025-03-17/07/reading.json")
    assert run("stream", job="daily-aqi", hourly=hourly, output=tmp_path / "live") == 0
    assert read_column_values(tmp_path / "live" / "table", "us_aqi") == [15.5]


@pytest.mark.parametrize(
    ("at", "status", "code"), [("03:00", "warn", 0), ("06:01", "error", 1)]
)
def test_freshness_check_fails_only_on_error_status(
    run, tmp_path, capsys, at, status, code
):
    data_dir = write_dataset(tmp_path, raw_hourly=[reading(None, "2025-03-01T00:00")])
    hourly = table_path(data_dir, "raw_hourly")
    assert run("freshness", hourly=hourly, at=f"2025-03-01T{at}") == code
    assert capsys.readouterr().out.startswith(status)
    assert (
        run(
            "freshness",
            hourly=hourly,
            at=f"2025-03-01T{at}",
            warn_after=7,
            error_after=8,
        )
        == 0
    )
    assert capsys.readouterr().out.startswith("pass")


def test_preview_shows_schema_and_rows(run, tmp_path, capsys, caplog):
    data_dir = write_dataset(tmp_path, raw_hourly=[reading("2025-03-01T10:00")])
    assert run("preview", hourly=table_path(data_dir, "raw_hourly")) == 0
    assert "pm2_5: double" in caplog.text
    assert "2025-03-01T10:00" in capsys.readouterr().out


def test_scan_archive_combines_files_with_different_headers(run, tmp_path):
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "a.csv").write_text("date,pm10\n01-01-24,7\n")
    (tmp_path / "old" / "b.csv").write_text("PM10,date\r\n8,02-01-24\r\n")
    assert run("scan-archive", csv=tmp_path / "old", save=tmp_path / "lines") == 0
    assert read_column_values(tmp_path / "lines", "pm10") == ["7", "8"]


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "load-hour --bronze b --hourly h --date 2025-03-17",
        "load-hour --bronze b --hourly h --date 2025-02-30 --hour 5",
        "load-hours --bronze b --hourly h --first 2025-03-17T24",
        "query --name unheard_of --data d",
    ],
)
def test_invalid_arguments_exit_with_code_2(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments.split())
