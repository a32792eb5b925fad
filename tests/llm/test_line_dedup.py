"""Test line deduplication against a pure-Python reference implementation."""

from collections import Counter, defaultdict

from hazeline.llm.line_dedup import drop_duplicate_lines
from tests.llm.corpus import (
    make_documents,
    null_first,
    make_edge_case_rows,
    collect_records,
)

NOTICE = "All rights reserved."


def reference_line_dedup(rows: list[tuple]) -> Counter:
    def normalise(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_key[normalise(line)].add(doc_id)
    duplicate_keys = (
        key for key, ids in doc_ids_by_key.items() if len(key) >= 20 and len(ids) >= 3
    )
    canonical_ids = {
        key: max(doc_ids_by_key[key], key=null_first) for key in duplicate_keys
    }
    results = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalise(line), doc_id) == doc_id
        ]
        results[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


def run_line_dedup(spark, rows: list[tuple]) -> Counter:
    records = collect_records(drop_duplicate_lines(make_documents(spark, rows)))
    return Counter(
        (r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in records
    )


def test_twenty_char_line_in_three_documents_is_retained_only_in_highest_doc_id(spark):
    short = NOTICE[:19]
    rare = "a long line that only two hold"
    accented = "É" * 20
    rows = [
        (1, f"{short}\n \t{NOTICE.upper()}\r\n{rare}\n{rare}\n{accented}"),
        (2, NOTICE),
        (3, f"{short}\n{accented.lower()}\n"),
        (4, f"{NOTICE}\n{short}\n{rare}\n{NOTICE}\n{accented}"),
    ]
    assert sorted(run_line_dedup(spark, rows)) == [
        (1, f"{short}\n{rare}\n{rare}\n{accented}", 5, 1),
        (2, "", 1, 1),
        (3, rows[2][1], 3, 0),
        (4, rows[3][1], 5, 0),
    ]


def test_matches_reference_on_edge_cases_and_skewed_lines(spark, salted):
    skewed_rows = [
        (n, f"own line of document {n}\n{NOTICE}")
        for n in (None, 100, *range(200, 230))
    ]
    rows = [
        *make_edge_case_rows(),
        *skewed_rows,
        skewed_rows[3],
        (150, f"{NOTICE}\n" * 30_000),
    ]
    assert run_line_dedup(spark, rows) == reference_line_dedup(rows)
