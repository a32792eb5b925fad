"""Score documents with a hierarchical Pitman-Yor bigram model, fitted by Gibbs sampling.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
tokens that follow it. Each of its tables contributes one customer to a parent restaurant shared by
all contexts. The parent draws its dishes (words) uniformly from the training vocabulary plus one
unknown word (Teh, "A Hierarchical Bayesian Language Model based on Pitman-Yor Processes", 2006).

Nothing is pruned or broadcast. Words and (context, next word) pairs are hash-partitioned
separately, after pre-aggregating each slab (a batch of documents) to avoid skew from frequent keys.
A Gibbs sweep has two steps: pair partitions resample all contexts, then word partitions resample
the parent.
"""

import logging
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from hazeline.llm import packed, seating, slabs
from hazeline.llm.packed import (
    Arrays,
    Inbox,
    Message,
    Workspace,
    split_by_partition,
    concat_from_inbox,
    filter_by_kind,
)
from hazeline.llm.text import text_or_empty
from hazeline.storage import checkpoint_rows

log = logging.getLogger(__name__)

ENTRIES_PER_PART = 1_500_000
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double, perplexity double"
)
_BASE_PSEUDO_COUNT = 0.1
# Sampled fields per pair and per word. A word has its table count as a context, and its customer
# ("guests") and table counts in the parent. Each is stored as count minus value, usually zero.
_PAIR_SAMPLE_FIELDS = ("tables",)
_WORD_SAMPLE_FIELDS = ("context_tables", "guests", "tables")


@dataclass(frozen=True)
class PitmanYor:
    """Prior hyperparameters for all restaurants, and the number of burn-in and averaged sweeps."""

    discount: float = 0.8
    strength: float = 10.0
    burn_in: int = 3
    samples: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.discount < 1
            and self.strength > 0
            and self.burn_in >= 0 < self.samples
        ):
            raise ValueError(
                "need 0 < discount < 1, a positive strength and at least one sample"
            )


class _Samples(NamedTuple):
    """Posterior samples, with one entry in each list per sweep after burn-in."""

    of_pairs: list[DataFrame]
    of_words: list[DataFrame]
    parent_totals: list[Counter]


def score_documents(
    docs: DataFrame, is_training: Column, model: PitmanYor = PitmanYor()
) -> DataFrame:
    """Fit the model on the rows where `is_training` is true, and score every row's full ``text``.

    Output columns: ``doc_id`` (an integer), ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``score`` (log10 of the product of the tokens' predictive
    probabilities, each averaged over the samples), ``perplexity``, and ``base_score`` (a unigram
    baseline with add-0.1 smoothing). Scores are deterministic for the same files and seed.

    Null or empty text consists of only the end token. A row is held out if `is_training` is null,
    null ids are preserved, and duplicate rows are each counted and scored. With no training rows,
    the unknown word has probability 1 and all scores are zero. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    training = coalesce(is_training, lit(False)).alias("training")
    df = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), training
    )
    with Workspace(docs.sparkSession) as workspace:
        return checkpoint_rows(_fit_and_score(df, model, workspace))


def _fit_and_score(df: DataFrame, model: PitmanYor, workspace: Workspace) -> DataFrame:
    to_slabs = partial(slabs.to_slabs, slab_bytes=slabs.SLAB_BYTES)
    corpus = workspace.store(df.mapInArrow(to_slabs, packed.SCHEMA))
    sizes = packed.totals(corpus)
    n_word_parts, n_pair_parts = (
        math.ceil(sizes[n] / ENTRIES_PER_PART) for n in ("words", "tokens")
    )

    partial_word_counts = packed.map_rows(
        corpus, partial(_send_word_counts, n_word_parts)
    )
    vocabulary = workspace.run(_sum_word_counts, partial_word_counts)
    train_totals = packed.totals(vocabulary)
    partial_pair_counts = packed.map_rows(
        corpus, partial(_send_pair_counts, n_pair_parts)
    )
    pair_counts = workspace.run(
        partial(_sum_pair_counts, n_word_parts), partial_pair_counts
    )
    samples = _sample_seatings(
        model, workspace, vocabulary, pair_counts, train_totals["words"], n_word_parts
    )

    requests = packed.map_rows(corpus, partial(_request_pair_stats, n_pair_parts))
    pairs = filter_by_kind(pair_counts, "pairs")
    pair_stats = workspace.run(
        partial(_serve_lookup_requests, _PAIR_SAMPLE_FIELDS),
        requests,
        pairs,
        *samples.of_pairs,
    )
    workspace.discard(pair_counts, *samples.of_pairs)
    requests = packed.map_rows(corpus, partial(_request_word_stats, n_word_parts))
    word_stats = workspace.run(
        partial(_serve_lookup_requests, _WORD_SAMPLE_FIELDS),
        requests,
        vocabulary,
        *samples.of_words,
    )
    workspace.discard(vocabulary, *samples.of_words)
    step = partial(_score_partition, model, train_totals, samples.parent_totals)
    return packed.map_partitions([corpus, word_stats, pair_stats], step, _SCORE_SCHEMA)


def _sample_seatings(
    model: PitmanYor,
    workspace: Workspace,
    vocabulary: DataFrame,
    counted: DataFrame,
    n_words: float,
    n_word_parts: int,
) -> _Samples:
    """Run the Gibbs sampler from the initial state stored with the pair counts in `counted`."""

    def update_parent(
        sweep: int, n_tables: float, context_state: DataFrame
    ) -> tuple[DataFrame, Counter]:
        rng = np.random.default_rng([model.seed, sweep])
        rate = seating.sample_new_table_rates(
            rng, n_tables, model.discount, model.strength
        )
        step = partial(_resample_parent, model, sweep, rate, 1 / (n_words + 1))
        parent_state = workspace.run(
            step, vocabulary, filter_by_kind(context_state, "joiners")
        )
        return parent_state, packed.totals(parent_state)

    samples = _Samples([], [], [])
    parent_state, totals = update_parent(0, n_words, counted)
    for sweep in range(1, model.burn_in + model.samples + 1):
        step = partial(_resample_contexts, model, sweep, totals["mass"], n_word_parts)
        context_state = workspace.run(
            step,
            filter_by_kind(counted, "pairs"),
            filter_by_kind(parent_state, "rates"),
        )
        workspace.discard(parent_state)
        parent_state, totals = update_parent(sweep, totals["tables"], context_state)
        log.info("sweep %d: %d tables in all contexts", sweep, totals["guests"])
        if sweep > model.burn_in:
            samples.of_pairs.append(
                workspace.store(filter_by_kind(context_state, "sample"))
            )
            samples.of_words.append(
                workspace.store(filter_by_kind(parent_state, "sample"))
            )
            samples.parent_totals.append(totals)
        workspace.discard(context_state)
    workspace.discard(parent_state)
    return samples


def _send_word_counts(n_parts: int, slab: Arrays) -> Iterator[Message]:
    counts = np.bincount(
        slab["codes"][slabs.training_token_mask(slab)], minlength=len(slab["words"])
    )
    order = np.argsort(slab["words"])
    order = order[counts[order] > 0]
    words = slab["words"][order]
    counts = counts[order]
    for part, rows in split_by_partition(words, n_parts):
        yield Message(part, "counts", {"keys": words[rows], "counts": counts[rows]})


def _sum_word_counts(part: int, counted: Inbox) -> Iterator[Message]:
    words, inverse = np.unique(concat_from_inbox(counted, "keys"), return_inverse=True)
    counts = _sum_by_group(inverse, concat_from_inbox(counted, "counts"), len(words))
    sizes = {"words": len(words), "tokens": int(counts.sum())}
    yield Message(part, "words", {"words": words, "counts": counts}, sizes)


def _send_pair_counts(n_parts: int, slab: Arrays) -> Iterator[Message]:
    pairs = slabs.extract_pairs(slab)
    is_training = slabs.training_token_mask(slab)
    counts = np.bincount(pairs.of_token[is_training], minlength=len(pairs.keys)).astype(
        np.int32
    )
    held_out = np.bincount(pairs.of_token[~is_training], minlength=len(pairs.keys)) > 0
    # The pair key and either word determine the other word. Send the one with the lower code,
    # which is more frequent and compresses better.
    word_hashes = slab["words"][np.minimum(pairs.contexts, pairs.dishes)]
    is_next_word = pairs.dishes < pairs.contexts
    columns = {
        "keys": pairs.keys,
        "counts": counts,
        "held_out": held_out,
        "is_dish": is_next_word,
    }
    for part, rows in split_by_partition(pairs.keys, n_parts):
        arrays = {name: values[rows] for name, values in columns.items()}
        # Repeated hashes only compress if the bytes of each hash stay contiguous.
        yield Message(
            part, "counts", {**arrays, "named": word_hashes[rows].view(np.uint8)}
        )


def _sum_pair_counts(n_word_parts: int, part: int, counted: Inbox) -> Iterator[Message]:
    """Aggregate a partition's pair counts and initialize the sampler with one table per customer.

    Most pairs occur once and so have only one possible seating. They are stored only if a held-out
    document looks them up: their table counts follow from the word counts, and the training
    document that contains them can infer their count locally.
    """
    keys, inverse = np.unique(concat_from_inbox(counted, "keys"), return_inverse=True)
    counts, n_held_out = (
        _sum_by_group(inverse, concat_from_inbox(counted, name), len(keys))
        for name in ("counts", "held_out")
    )
    source_idx = np.empty(len(keys), np.intp)
    source_idx[inverse] = np.arange(len(inverse))
    is_needed = (counts > 1) | ((counts == 1) & (n_held_out > 0))
    if is_needed.any():
        word_hashes = concat_from_inbox(counted, "named").view(np.uint64)
        is_next_word = concat_from_inbox(counted, "is_dish")
        pair_words = slabs.decode_pair_keys(
            keys[is_needed],
            word_hashes[source_idx[is_needed]],
            is_next_word[source_idx[is_needed]],
        )
        words, codes = np.unique(pair_words, return_inverse=True)
        contexts, next_words = codes.astype(np.int32).reshape(2, -1)
        pairs = {
            "words": words,
            "contexts": contexts,
            "dishes": next_words,
            "counts": counts[is_needed],
        }
        yield Message(part, "pairs", pairs)
        yield from _send_joiner_counts(pairs, np.zeros(len(next_words)), n_word_parts)


def _send_joiner_counts(
    pairs: Arrays, joiners: np.ndarray, n_word_parts: int
) -> Iterator[Message]:
    """Emit the number of customers that joined an existing table, by context and by next word."""
    words = pairs["words"]
    arrays = {
        role: _sum_by_group(pairs[role], joiners, len(words))
        for role in ("contexts", "dishes")
    }
    for part, rows in split_by_partition(words, n_word_parts):
        yield Message(
            part,
            "joiners",
            {"keys": words[rows]} | {k: v[rows] for k, v in arrays.items()},
        )


def _resample_parent(
    model: PitmanYor,
    sweep: int,
    rate: float,
    base_prob: float,
    part: int,
    vocabulary: Inbox,
    joiners: Inbox,
) -> Iterator[Message]:
    """Resample the parent's table counts, then draw its word distribution and each context's rate."""
    words = vocabulary[part]["words"]
    counts = vocabulary[part]["counts"]
    indices_by_sender = {
        sender: np.searchsorted(words, payload["keys"])
        for sender, payload in joiners.items()
    }
    # A word has the same count as context and as next word, since the boundary token fills each
    # role once per document.
    context_tables = counts.copy()
    parent_customers = counts.copy()
    for sender, idx in indices_by_sender.items():
        context_tables[idx] -= joiners[sender]["contexts"]
        parent_customers[idx] -= joiners[sender]["dishes"]

    rng = np.random.default_rng([model.seed, sweep, 1, part])
    tables = seating.sample_table_counts(
        rng, parent_customers, np.full(len(words), rate * base_prob), model.discount
    )
    # Allocate the mass of unoccupied tables to the words at its expected value.
    mass = (
        rng.standard_gamma(parent_customers - model.discount * tables)
        + rate * base_prob
    )
    rates = seating.sample_new_table_rates(
        rng, context_tables, model.discount, model.strength
    )

    sample = dict(
        zip(
            _WORD_SAMPLE_FIELDS,
            counts - (context_tables, parent_customers, tables),
            strict=True,
        )
    )
    totals = {
        "guests": int(parent_customers.sum()),
        "tables": int(tables.sum()),
        "mass": mass.sum(),
    }
    yield Message(part, "sample", sample, totals)
    for sender, idx in indices_by_sender.items():
        draws = {"mass": mass[idx], "rates": rates[idx]}
        yield Message(
            sender, "rates", {k: v.astype(np.float32) for k, v in draws.items()}
        )


def _resample_contexts(
    model: PitmanYor,
    sweep: int,
    mass: float,
    n_word_parts: int,
    part: int,
    pair_counts: Inbox,
    draws: Inbox,
) -> Iterator[Message]:
    pairs = pair_counts[part]
    rng = np.random.default_rng([model.seed, sweep, 2, part])
    parent_probs = (
        concat_from_inbox(draws, "mass").astype(float)[pairs["dishes"]] / mass
    )
    rates = concat_from_inbox(draws, "rates")[pairs["contexts"]] * parent_probs
    joiners = pairs["counts"] - seating.sample_table_counts(
        rng, pairs["counts"], rates, model.discount
    )
    yield Message(part, "sample", {"tables": joiners})
    yield from _send_joiner_counts(pairs, joiners, n_word_parts)


def _request_word_stats(n_parts: int, slab: Arrays) -> Iterator[Message]:
    return _build_lookup_requests(np.sort(slab["words"]), n_parts)


def _request_pair_stats(n_parts: int, slab: Arrays) -> Iterator[Message]:
    return _build_lookup_requests(slabs.extract_pairs(slab).keys, n_parts)


def _build_lookup_requests(keys: np.ndarray, n_parts: int) -> Iterator[Message]:
    return (
        Message(part, "question", {"keys": keys[rows]})
        for part, rows in split_by_partition(keys, n_parts)
    )


def _serve_lookup_requests(
    sample_fields: tuple[str, ...],
    part: int,
    requests: Inbox,
    entries: Inbox,
    *samples: Inbox,
) -> Iterator[Message]:
    """Send each slab the counts and samples for its requested keys, or zeros for missing keys."""
    keys = _partition_keys(entries[part]) if entries else np.zeros(1, np.uint64)
    sources = {"counts": (entries, "counts")}
    for sample_idx, sample in enumerate(samples):
        sources |= {f"{name} {sample_idx}": (sample, name) for name in sample_fields}
    stats = {
        label: inbox[part][name] if inbox else np.zeros(1, np.int64)
        for label, (inbox, name) in sources.items()
    }
    for sender, request in requests.items():
        idx = np.searchsorted(keys, request["keys"]).clip(max=len(keys) - 1)
        is_found = keys[idx] == request["keys"]
        yield Message(
            sender, "answer", {label: stats[label][idx] * is_found for label in stats}
        )


def _partition_keys(entries: Arrays) -> np.ndarray:
    """Return the sorted keys of a word or pair partition."""
    words = entries["words"]
    if "dishes" not in entries:
        return words
    return slabs.pair_keys(words[entries["contexts"]], words[entries["dishes"]])


def _score_partition(
    model: PitmanYor,
    known: dict[str, float],
    parents: list[dict[str, float]],
    part: int,
    corpus: Inbox,
    word_stats: Inbox,
    pair_stats: Inbox,
) -> pa.Table:
    slab = corpus[part]
    discount = model.discount
    strength = model.strength
    pairs = slabs.extract_pairs(slab)
    rank = np.argsort(np.argsort(slab["words"]))
    counts = concat_from_inbox(word_stats, "counts")[rank]
    pair_counts = concat_from_inbox(pair_stats, "counts")
    training_pairs = pairs.of_token[slabs.training_token_mask(slab)]
    pair_counts[training_pairs] = np.maximum(pair_counts[training_pairs], 1)

    predictive_probs = np.zeros(len(pair_counts))
    for sample_idx, parent in enumerate(parents):
        context_tables, parent_customers, tables = (
            counts - concat_from_inbox(word_stats, f"{name} {sample_idx}")[rank]
            for name in _WORD_SAMPLE_FIELDS
        )
        new_table_mass = (strength + discount * parent["tables"]) / (known["words"] + 1)
        parent_probs = (parent_customers - discount * tables + new_table_mass) / (
            strength + parent["guests"]
        )
        pair_tables = pair_counts - concat_from_inbox(
            pair_stats, f"tables {sample_idx}"
        )
        backoff = (strength + discount * context_tables)[pairs.contexts] * parent_probs[
            pairs.dishes
        ]
        predictive_probs += pair_counts - discount * pair_tables + backoff
    predictive_probs /= len(parents) * (strength + counts[pairs.contexts])

    def sum_by_document(token_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            token_values, np.cumsum(slab["lengths"]) - slab["lengths"]
        )

    smoothed_total = known["tokens"] + _BASE_PSEUDO_COUNT * (known["words"] + 1)
    unigram_log_probs = np.log10((counts + _BASE_PSEUDO_COUNT) / smoothed_total)
    score = sum_by_document(np.log10(predictive_probs)[pairs.of_token])
    return pa.table(
        {
            "doc_id": pa.array(slab["doc_id"], mask=slab["lacks_id"]),
            "held_out": ~slab["training"],
            "n_tokens": slab["lengths"].astype(np.int64),
            "n_known": sum_by_document(np.minimum(counts, 1)[slab["codes"]]),
            "train_tokens": np.full(len(score), int(known["tokens"])),
            "base_score": sum_by_document(unigram_log_probs[slab["codes"]]),
            "score": score,
            "perplexity": 10 ** (-score / slab["lengths"]),
        }
    )


def _sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    return np.bincount(groups, values, n_groups).astype(np.int64)
