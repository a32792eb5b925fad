"""Test that the sampling exponent meets its targets and the mixture matches the source weights."""

from collections import Counter

import numpy as np
import pytest

from hazeline.llm.mixing import choose_exponent, mix_sources
from tests.llm.corpus import make_documents, make_edge_case_rows, collect_records

SUPPLIES = np.array([9000, 900, 50, 50])


def weights(exponent: float, token_counts: np.ndarray = SUPPLIES) -> np.ndarray:
    return token_counts**exponent / (token_counts**exponent).sum()


def test_exponent_meets_entropy_target_unless_limited_by_max_epochs():
    size_histogram = Counter(SUPPLIES.tolist())
    balanced_weights = weights(
        choose_exponent(size_histogram, 0.9, max_epochs=100, budget_share=1)
    )
    assert -(balanced_weights * np.log(balanced_weights)).sum() == pytest.approx(
        0.9 * np.log(4)
    )
    capped_weights = weights(
        choose_exponent(size_histogram, 0.9, max_epochs=3, budget_share=0.5)
    )
    assert (capped_weights * 5000 / SUPPLIES).max() == pytest.approx(3)
    assert (
        choose_exponent(size_histogram, 0.1, 4, 1)
        == choose_exponent({7: 1}, 1, 4, 1)
        == 1
    )
    with pytest.raises(ValueError):
        choose_exponent(size_histogram, 0.9, max_epochs=2, budget_share=3)


def test_each_source_meets_token_quota_within_one_document(spark, salted):
    sources = ["hot"] * 900 + ["mild"] * 120 + [None] * 40
    rows = [(n, "word " * (1 + n % 9), source) for n, source in enumerate(sources)]
    token_counts = Counter()
    for _, text, source in rows:
        token_counts[source] += len(text.split())
    exponent = choose_exponent(Counter(token_counts.values()), 0.9, 8, 1)
    quotas = (
        weights(exponent, np.array([*token_counts.values()])) * token_counts.total()
    )

    mixture_df = mix_sources(
        make_documents(spark, rows), evenness=0.9, max_epochs=8, block_documents=8
    )
    actual = collect_records(mixture_df, "epoch")
    assert len({(row["doc_id"], row["epoch"]) for row in actual}) == len(actual)
    for source, quota in zip(token_counts, quotas):
        source_rows = [row for row in actual if row["source"] == source]
        assert 0 <= quota - sum(len(row["text"].split()) for row in source_rows) < 9
        repeat_counts = Counter(row["doc_id"] for row in source_rows).values()
        assert (
            max(repeat_counts)
            == np.ceil(quota / token_counts[source])
            <= min(repeat_counts) + 1
        )
        assert np.mean([row["progress"] for row in source_rows]) == pytest.approx(
            0.5, abs=0.15
        )


def test_proportional_weights_with_full_budget_sample_each_edge_case_row_once(spark):
    rows = [
        (*row, None if i % 2 else "a") for i, row in enumerate(make_edge_case_rows())
    ]
    mixture_df = mix_sources(
        make_documents(spark, [*rows, (300, None, "wordless")]), evenness=0
    )
    actual = collect_records(mixture_df, "epoch")
    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in actual
    ) == Counter(rows)
