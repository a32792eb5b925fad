"""Test chunk-based exact deduplication against grouping by the full text."""

from collections import Counter, defaultdict

import pytest

from hazeline.llm.exact_dedup import group_exact_duplicates, with_chunks
from tests.llm.corpus import (
    make_documents,
    null_first,
    make_edge_case_rows,
    generate_text,
    collect_records,
    count_by_columns,
)


@pytest.mark.parametrize("digest_bits", [64, 2])
def test_duplicate_groups_are_exact_despite_hash_collisions(spark, salted, digest_bits):
    variants = [
        "a. b.",
        "b. a.",
        "a. b. ",
        "A. b.",
        "a. b.",
        "a. b. b.",
        generate_text(0, 20_000) + "!",
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(variants + ["hot"] * 20 + [generate_text(0, 20_000)], start=200),
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = Counter()
    for ids in ids_by_text.values():
        ids.sort(key=null_first, reverse=True)
        expected.update(
            (doc_id, ids[0], len(ids), i == 0) for i, doc_id in enumerate(ids)
        )

    actual = collect_records(
        group_exact_duplicates(make_documents(spark, rows), 2, digest_bits), "kept"
    )
    assert (
        count_by_columns(actual, "doc_id", "keep_id", "group_size", "kept") == expected
    )


def test_chunks_are_lossless_bounded_and_stable_after_insertion(spark):
    text = generate_text(5, 8000)
    rows = [
        *make_edge_case_rows(),
        (200, text),
        (201, "Something new. " + text),
        (202, "y" * 300_000),
    ]
    actual = collect_records(with_chunks(make_documents(spark, rows)), "chunks")
    assert all("".join(row["chunks"]) == (row["text"] or "") for row in actual)
    assert max(len(chunk) for row in actual for chunk in row["chunks"]) <= 128 * 512
    chunks_by_id = {row["doc_id"]: row["chunks"] for row in actual}
    assert len(chunks_by_id[200]) > 20 and set(chunks_by_id[200][2:]) <= set(
        chunks_by_id[201]
    )
