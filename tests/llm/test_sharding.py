"""Test that shards are complete, balanced and contiguously indexed regardless of the input."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from hazeline.llm import sharding
from tests.llm.corpus import make_documents, make_edge_case_rows, collect_records


def collect_shards(docs, n_shards: int, **options) -> dict[int, list[dict]]:
    shards = defaultdict(list)
    for row in collect_records(
        sharding.assign_shards(docs, n_shards, **options), "size", "slot"
    ):
        assert row["size"] == len((row["text"] or "").encode()) + 8
        shards[row["shard"]].append(row)
    for rows in shards.values():
        rows.sort(key=lambda row: row["slot"])
        assert [row["slot"] for row in rows] == list(range(len(rows)))
    assert shards.keys() <= set(range(n_shards))
    return shards


def test_shards_are_balanced_with_one_third_duplicate_texts(spark):
    rows = [(n, "copy " * 40 if n % 3 == 0 else str(n) * (n % 50)) for n in range(6000)]
    shards = collect_shards(make_documents(spark, rows), 6, ranges_per_shard=32)
    sizes = [sum(row["size"] for row in shards[shard]) for shard in range(6)]
    assert sizes == pytest.approx([sum(sizes) / 6] * 6, rel=2 / 32)
    assert shards == collect_shards(
        make_documents(spark, rows[::-1]).repartition(3), 6, ranges_per_shard=32
    )


def test_oversized_ranges_are_split_despite_sparse_sample(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_SAMPLES_PER_RANGE", 1)
    keys_df = spark.range(4000).selectExpr("md5(string(id)) AS key", "10L AS size")
    _, ranges = sharding._compute_range_bounds(keys_df, 20)
    assert max(key_range.n_bytes for key_range in ranges) <= 2 * 40_000 / 20
    assert sum(key_range.n_records for key_range in ranges) == 4000


def test_writes_all_edge_case_rows_in_slot_order(spark, tmp_path):
    sharding.write_shards(
        make_documents(spark, make_edge_case_rows()), str(tmp_path / "shards"), 3
    )
    written_rows = Counter()
    for shard_dir in tmp_path.glob("shards/shard=*"):
        files = [
            pq.ParquetFile(file).read().to_pydict()
            for file in shard_dir.glob("*.parquet")
        ]
        assert all(file["slot"] == sorted(file["slot"]) for file in files)
        slots = sorted(slot for file in files for slot in file["slot"])
        assert slots == list(range(len(slots)))
        written_rows.update(
            row for file in files for row in zip(file["doc_id"], file["text"])
        )
    assert written_rows == Counter(make_edge_case_rows())
