"""Test the Gibbs steps against exact posteriors and the scores against direct computation."""

import math
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hazeline import storage
from hazeline.llm import language_model, packed, seating, slabs
from hazeline.llm.language_model import PitmanYor, score_documents
from tests.llm.corpus import make_documents, make_edge_case_rows

FAST_PITMAN_YOR = PitmanYor(burn_in=0, samples=2)


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def log_stirling(customers: int, discount: float) -> np.ndarray:
    """Return log generalised Stirling numbers (total seating weights), indexed by table count."""
    row = np.array([-np.inf, 0.0])
    for n_seated in range(1, customers):
        log_existing = np.append(
            row + np.log(n_seated - discount * np.arange(n_seated + 1)), -np.inf
        )
        row = np.logaddexp(log_existing, np.append(-np.inf, row))
    return row


@pytest.mark.parametrize("customers", [1, 2, 9, 256, 257, 3000])
@pytest.mark.parametrize("rate", [0.01, 2.0, 300.0, 1e5])
def test_sampled_table_counts_match_conditional_distribution(customers, rate):
    table_counts = np.arange(customers + 1)
    log_weights = log_stirling(customers, 0.8) + table_counts * math.log(rate)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ table_counts
    std = math.sqrt(probs @ (table_counts - mean) ** 2)

    rng = np.random.default_rng(0)
    samples = seating.sample_table_counts(
        rng, np.full(4000, customers), np.full(4000, rate), 0.8
    )
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(mean, abs=0.1 * std + 0.01)
    assert samples.std() == pytest.approx(std, rel=0.1, abs=0.03)


def test_gibbs_chain_converges_to_hierarchical_posterior():
    model = PitmanYor(discount=0.6, strength=1.5)
    counts = {(0, 0): 6, (0, 1): 3, (1, 0): 3, (1, 1): 1}

    def seating_weight(customers: list[int], tables: tuple[int, ...]) -> float:
        new_table_weight = math.prod(
            model.strength + model.discount * n for n in range(sum(tables))
        )
        stirling_numbers = (
            math.exp(log_stirling(c, model.discount)[t])
            for c, t in zip(customers, tables)
        )
        return (
            new_table_weight
            * math.prod(stirling_numbers)
            / math.gamma(model.strength + sum(customers))
        )

    posterior = Counter()
    for t in product(*(range(1, count + 1) for count in counts.values())):
        parent_customers = [t[0] + t[2], t[1] + t[3]]
        for parent in product(*(range(1, count + 1) for count in parent_customers)):
            parent_weight = seating_weight(parent_customers, parent) / 2 ** sum(parent)
            posterior[t] += (
                seating_weight([6, 3], t[:2])
                * seating_weight([3, 1], t[2:])
                * parent_weight
            )
    expected = (
        sum(np.array(t) * weight for t, weight in posterior.items()) / posterior.total()
    )

    words, (contexts, word_indices) = (
        np.array([1, 2], np.uint64),
        np.array(list(counts)).T,
    )
    bigrams = dict(
        words=words,
        contexts=contexts,
        dishes=word_indices,
        counts=np.array([6, 3, 3, 1]),
    )
    vocabulary = {0: {"words": words, "counts": np.array([9, 4])}}
    [joiner_counts] = language_model._send_joiner_counts(bigrams, np.zeros(4), 1)
    rng = np.random.default_rng(0)
    parent_tables = 2
    chain = []
    for sweep in range(1500):
        rate = seating.sample_new_table_rates(
            rng, parent_tables, model.discount, model.strength
        )
        parent, rates = language_model._resample_parent(
            model, sweep, rate, 1 / 2, 0, vocabulary, {0: joiner_counts.arrays}
        )
        parent_tables = parent.totals["tables"]
        mass = parent.totals["mass"]
        sample, joiner_counts = language_model._resample_contexts(
            model, sweep, mass, 1, 0, {0: bigrams}, {0: rates.arrays}
        )
        chain.append(bigrams["counts"] - sample.arrays["tables"])
    assert np.mean(chain[50:], axis=0) == pytest.approx(expected, rel=0.05)


def test_score_is_exact_when_no_training_word_repeats(spark):
    docs = make_documents(spark, [(1, "a b"), (2, "A c")])
    scored_df = score_documents(docs, col("doc_id") == 1, FAST_PITMAN_YOR)
    scores = dict(scored_df.select("doc_id", "score").collect())
    d = FAST_PITMAN_YOR.discount
    s = FAST_PITMAN_YOR.strength
    p_unknown = (s + 3 * d) / 4 / (s + 3)
    p_unigram = (1 - d) / (s + 3) + p_unknown
    p_bigram = (1 - d + (s + d) * p_unigram) / (s + 1)
    expected = {
        1: p_bigram**3,
        2: p_bigram * ((s + d) * p_unknown / (s + 1)) * p_unigram,
    }
    assert scores == pytest.approx(
        {doc_id: math.log10(p) for doc_id, p in expected.items()}
    )


@pytest.fixture
def many_parts(monkeypatch) -> None:
    monkeypatch.setattr(slabs, "SLAB_BYTES", 200)
    monkeypatch.setattr(language_model, "ENTRIES_PER_PART", 400)


def test_partitioned_scoring_counts_edge_cases_exactly_and_removes_temp_files(
    spark, many_parts
):
    rows = [
        *make_edge_case_rows(),
        (13, "again and again and"),
        (23, "and and again again"),
    ]
    is_training = {
        doc_id: doc_id is not None and abs(doc_id) % 10 != 3 for doc_id, _ in rows
    }
    counts = Counter(
        token for doc_id, text in rows if is_training[doc_id] for token in tokens(text)
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    expected = Counter()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens(text)]
        base_score = sum(math.log10((count + 0.1) / total) for count in token_counts)
        stats = (
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
            round(base_score, 4),
        )
        expected[doc_id, not is_training[doc_id], *stats] += 1

    actual = score_documents(
        make_documents(spark, rows), F.abs("doc_id") % 10 != 3, FAST_PITMAN_YOR
    ).collect()
    assert Counter((*row[:5], round(row.base_score, 4)) for row in actual) == expected
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in actual
    )
    fluent, scrambled = (
        {row.doc_id: row for row in actual}[doc_id] for doc_id in (13, 23)
    )
    assert fluent.score > scrambled.score + 3
    assert not list(Path(storage.get_shared_folder(spark)).glob("steps/*"))


def test_scores_are_zero_without_training_rows(spark):
    model = PitmanYor(burn_in=0, samples=1)
    scored_df = score_documents(make_documents(spark, [(1, "a a")]), lit(False), model)
    assert scored_df.first()[1:] == pytest.approx((True, 3, 0, 0, 0, 0, 1))


def test_packed_arrays_round_trip():
    arrays = {
        "hashes": np.array([0, 2**64 - 1], np.uint64),
        "signed": np.array([-1, 300, 7])[::2],
        "zeros": np.zeros(5, np.int32),
        "flags": np.array([True, False]),
        "rates": np.array([0.5, 3.0], np.float32),
        "none": np.zeros(0, np.int64),
    }
    for name, values in packed.unpack(packed.pack(arrays)).items():
        np.testing.assert_array_equal(values, arrays[name], strict=True)
