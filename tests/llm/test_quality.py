"""Test text statistics against a reference and likelihood-ratio filtering on unseen texts."""

import math
from collections import Counter

import pytest

from hazeline.llm.quality import STATISTICS, fit_log_ratios, evaluate_quality
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    collect_records,
)


def reference_statistics(text: str) -> tuple[int, ...]:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_and_base_rules_on_edge_cases(spark):
    def make_unique_words(n: int) -> str:
        return " ".join(f"u{i}" for i in range(n))

    boundary_texts = [
        make_unique_words(9),
        make_unique_words(10),
        *(f"{make_unique_words(n)} {make_unique_words(5)}" for n in (44, 45)),
    ]
    texts = [
        *boundary_texts,
        "a a a a a",
        "a a a a a a",
        "#*$ %&|<>\nl\n \nl\n \nl \n",
        generate_text(4, 900, 5),
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, start=200)]
    evaluated_df = evaluate_quality(make_documents(spark, rows), [0.0])
    actual = collect_records(evaluated_df, "kept")

    assert "Exchange" not in get_executed_plan(evaluated_df) and len(actual) == len(
        rows
    )
    for row in actual:
        assert tuple(row[name] for name in STATISTICS) == reference_statistics(
            row["text"] or ""
        )
        assert row["kept"] != row["base_failed"]
    passed_by_id = {row["doc_id"]: row["kept"] for row in actual}
    assert [passed_by_id[n] for n in (0, 1, 200, 201, 202, 203)] == [
        False,
        False,
        False,
        True,
        False,
        True,
    ]


def test_accepts_unseen_prose_and_rejects_boilerplate_regardless_of_length(spark):
    clean_rows = [(n, generate_text(n, 30 if n % 2 else 600)) for n in range(60)]
    # Synthetic boilerplate: a navigation menu with no repeated 5-grams.
    boilerplate_rows = [
        (n, " | ".join(f"w{i}" for i in range(n % 7 * 50 + 20))) for n in range(60, 66)
    ]
    docs = make_documents(spark, clean_rows + boilerplate_rows)
    evaluated_df = evaluate_quality(
        docs, fit_log_ratios(docs.filter("doc_id < 20"), docs, bucket_bits=12)
    )
    actual = collect_records(evaluated_df, "kept")
    assert not any(row["base_failed"] for row in actual)
    assert sorted(row["doc_id"] for row in actual if row["kept"]) == list(range(60))


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    raw_df = make_documents(spark, [(1, "a b"), (2, "a c"), (3, None)])
    ratios = fit_log_ratios(
        raw_df.filter("doc_id = 1"), raw_df, bucket_bits=10, pseudo_count=1
    )
    scores = dict(
        evaluate_quality(raw_df, ratios).select("doc_id", "log_ratio").collect()
    )
    expected = {1: 2 / 3 * math.log(2 / 1.5), 2: 2 / 3 * math.log(1 / 1.5), 3: 0}
    assert scores == pytest.approx(expected, abs=1e-4)
    assert not any(fit_log_ratios(raw_df.limit(0), raw_df, bucket_bits=10))
