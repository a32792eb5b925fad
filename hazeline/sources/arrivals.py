"""A file-based queue of newly arrived bronze files for streaming queries to consume.

Streaming directly from bronze would list the whole tree on every trigger. The stream would also
have to track every file indefinitely, or else skip files that arrive with an old modification time.
The queue's manifest files are few and always newly written, which avoids both problems.
"""

import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from hazeline import storage
from hazeline.sources import bronze
from hazeline.sources.whole_files import WholeFiles

_NAMES_PER_FEED_FILE = 1000
_FEED_FILES_PER_BATCH = 10


def enqueue_new_files(spark: SparkSession, bronze_root: str, queue_dir: str) -> None:
    """Enqueue bronze files that are not yet queued, listing only recently changed run folders.

    A folder is skipped only after two consecutive calls see the same version, since a file may
    arrive within the same file system clock tick as the previous one.
    """
    state = storage.read_json(spark, f"{queue_dir}/folders.json") or {}
    versions = bronze.get_run_folder_versions(spark, bronze_root)
    if active_folders := [
        path for path, version in versions.items() if state.get(path) != [version, True]
    ]:
        _enqueue_files(spark, queue_dir, WholeFiles(spark, active_folders).uris)
    new_state = {
        path: [version, version in state.get(path, ())]
        for path, version in versions.items()
    }
    storage.write_json(spark, f"{queue_dir}/folders.json", new_state)


def stream_enqueued_files(spark: SparkSession, queue_dir: str) -> DataFrame:
    """Stream each enqueued ``file`` at least once. An interrupted enqueue may cause duplicates."""
    storage.make_folder(spark, f"{queue_dir}/files")
    reader = spark.readStream.schema("file string").option("recursiveFileLookup", True)
    return reader.option("maxFilesPerTrigger", _FEED_FILES_PER_BATCH).json(
        f"{queue_dir}/files"
    )


def _enqueue_files(spark: SparkSession, queue_dir: str, uris: list[str]) -> None:
    """Enqueue new URIs. Enqueued URIs are logged per run date, so only relevant logs are read."""
    uris_by_log = defaultdict(set)
    for uri in uris:
        uris_by_log[f"{queue_dir}/announced/{bronze.parse_run_date(uri)}.json"].add(uri)
    enqueued = {
        log_path: set(storage.read_json(spark, log_path) or ())
        for log_path in uris_by_log
    }
    entries = [
        {"file": uri}
        for log_path in uris_by_log
        for uri in sorted(uris_by_log[log_path] - enqueued[log_path])
    ]
    if not entries:
        return
    batch_id = uuid.uuid4().hex
    for start in range(0, len(entries), _NAMES_PER_FEED_FILE):
        chunk = entries[start : start + _NAMES_PER_FEED_FILE]
        storage.write_json(spark, f"{queue_dir}/pending/{batch_id}/{start}.json", chunk)
    storage.move(
        spark, f"{queue_dir}/pending/{batch_id}", f"{queue_dir}/files/{batch_id}"
    )
    for log_path in uris_by_log:
        storage.write_json(
            spark, log_path, sorted(enqueued[log_path] | uris_by_log[log_path])
        )
