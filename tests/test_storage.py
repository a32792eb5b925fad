"""Test Parquet table writes under failures and retries, and shared folder resolution."""

from datetime import date
from pathlib import Path
from unittest.mock import DEFAULT, Mock, patch

import pytest
from pyspark.sql.functions import col, when

from hazeline import storage
from hazeline.frames import run_concurrently
from hazeline.sources.folder_swap import FolderSwap
from hazeline.sources.parquet_table import ParquetTable
from tests.builders import make_df, collect_sorted_rows, settings, stopped_at

SCHEMA = "key int, value string, day date"
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
EXISTING_ROWS = [(1, "a", MONDAY), (2, "b", MONDAY), (3, "c", TUESDAY), (4, "d", None)]


@pytest.fixture
def table(spark, tmp_path) -> ParquetTable:
    table = ParquetTable(spark, str(tmp_path / "table"), SCHEMA, "day")
    table.append(make_df(spark, SCHEMA, EXISTING_ROWS))
    return table


def files(table: ParquetTable, day: date) -> set[Path]:
    return set(Path(table.path).glob(f"day={day}/*.parquet"))


def test_missing_table_reads_as_empty(spark, tmp_path):
    df = ParquetTable(spark, str(tmp_path / "absent"), SCHEMA, "day").read()
    assert df.dtypes == [("key", "int"), ("value", "string"), ("day", "date")]
    assert df.isEmpty()


def test_upsert_rewrites_only_affected_partitions_and_clears_staging_dir(spark, table):
    original_files = files(table, TUESDAY)
    table.upsert(make_df(spark, SCHEMA, [(1, "new", MONDAY), (5, "e", None)]), ["key"])
    assert collect_sorted_rows(table.read()) == [
        (1, "new", MONDAY),
        *EXISTING_ROWS[1:],
        (5, "e", None),
    ]
    assert files(table, TUESDAY) == original_files
    assert not list(Path(f"{table.path}.staged").iterdir())


def test_upsert_clears_partition_when_all_its_rows_move(spark, table):
    moved = [(3, "moved", MONDAY), (4, "moved", MONDAY)]
    table.upsert(
        make_df(spark, SCHEMA, moved),
        ["key"],
        superseded=table.read().filter("key > 2"),
    )
    assert collect_sorted_rows(table.read()) == [*EXISTING_ROWS[:2], *moved]


def test_failure_before_commit_leaves_table_unchanged(spark, table):
    with stopped_at(FolderSwap, "_commit"):
        table.upsert(make_df(spark, SCHEMA, [(1, "new", MONDAY)]), ["key"])
    assert collect_sorted_rows(table.read_for_update()) == EXISTING_ROWS


def test_next_writer_completes_interrupted_publish_exactly_once(spark, table):
    with stopped_at(FolderSwap, "_publish"):
        table.upsert(make_df(spark, SCHEMA, [(1, "new", MONDAY)]), ["key"])
    # Simulate the worst case: the old files are deleted but the new ones are not yet published.
    for file in files(table, MONDAY):
        file.unlink()

    table.append(make_df(spark, SCHEMA, [(6, "later", MONDAY)]))
    expected = [(1, "new", MONDAY), *EXISTING_ROWS[1:], (6, "later", MONDAY)]
    assert collect_sorted_rows(table.read()) == expected
    assert collect_sorted_rows(table.read_for_update()) == expected


@pytest.mark.parametrize("moves_done", range(1, 6))
def test_rows_and_metadata_commit_atomically_when_a_move_fails(
    spark, table, moves_done
):
    updates = [(1, "new", MONDAY), (3, "new", TUESDAY)]
    side_effects = [DEFAULT] * moves_done + [OSError("stopped")]
    with patch.object(
        storage, "move", Mock(wraps=storage.move, side_effect=side_effects)
    ):
        with pytest.raises(OSError, match="stopped"):
            table.upsert(make_df(spark, SCHEMA, updates), ["key"], notes={"batch": 1})
    assert collect_sorted_rows(table.read_for_update()) == [
        updates[0],
        EXISTING_ROWS[1],
        updates[1],
        EXISTING_ROWS[3],
    ]
    assert table.notes() == {"batch": 1}


def test_partial_move_completes_on_retry(spark, tmp_path):
    for file in ("old/a", "old/b", "new/a"):
        (tmp_path / file).parent.mkdir(exist_ok=True)
        (tmp_path / file).touch()
    storage.move(spark, str(tmp_path / "old"), str(tmp_path / "new"))
    assert {file.name for file in (tmp_path / "new").iterdir()} == {"a", "b"}


def test_append_missing_completes_partial_append_idempotently(spark, table):
    rows = [
        (1, "a", MONDAY),
        (4, "d", None),
        (7, "new", None),
        (None, "keyless", TUESDAY),
    ]
    for _ in range(2):
        table.append_missing(make_df(spark, SCHEMA, rows), ["key", "day"])
    assert collect_sorted_rows(table.read()) == [rows[3], *EXISTING_ROWS, rows[2]]


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    day = when(col("id") % 1000 == 0, TUESDAY).otherwise(MONDAY).alias("day")
    df = spark.range(0, 40_000, 1, 8).select(col("id").cast("int").alias("key"), day)
    table = ParquetTable(spark, str(tmp_path / "hot"), SCHEMA, "day")
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}):
        table.append(df)
    assert len(files(table, MONDAY)) > 3
    assert table.read().count() == 40_000


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///shared")
    assert storage.new_scratch_path(session, "job").startswith("hdfs:///shared/job-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(make_mock_session(master, None))


def test_shared_folder_falls_back_to_local_dir_in_local_mode():
    assert Path(storage.get_shared_folder(make_mock_session("local[2]", None))).is_dir()


def test_run_concurrently_waits_for_all_jobs_before_raising(spark, table):
    jobs = {
        "failing": Mock(side_effect=OSError("full")),
        "appending": lambda: table.append(make_df(spark, SCHEMA, EXISTING_ROWS)),
    }
    with pytest.raises(OSError, match="full"):
        run_concurrently(spark, jobs)
    assert table.read().count() == 2 * len(EXISTING_ROWS)
