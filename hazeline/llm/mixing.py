"""Temperature-based sampling to rebalance the sources of a corpus within a token budget.

A source's weight is its token share raised to an exponent, then normalised. An exponent of 1
preserves the original proportions and 0 weights all sources equally.
"""

from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from hazeline.llm.columns import PassthroughColumns
from hazeline.llm.joins import skew_join
from hazeline.llm.text import word_count
from hazeline.storage import checkpoint_rows

# A single task sorts each source's blocks, so cap the block count. Past the cap, blocks get larger.
MAX_BLOCKS = 2**20
_BISECTION_STEPS = 50


def mix_sources(
    docs: DataFrame,
    *,
    evenness: float = 0.98,
    max_epochs: float = 4.0,
    budget_share: float = 1.0,
    tokens: Column | None = None,
    block_documents: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return the training mixture: one row per sampled document and ``epoch``, with ``progress``.

    The budget is `budget_share` of the corpus's `tokens` (word counts by default), and the exponent
    comes from `choose_exponent`. Each source's documents are hashed into blocks, which are permuted
    every epoch. The last epoch stops at the last document within the source's quota, so the
    shortfall is less than one document. ``progress`` is the relative position of the document's
    block in the run, from 0 to about 1. Sort by it to interleave the sources evenly. The text is
    only shuffled if there are too many sources to broadcast.

    A null source is treated as its own source. Null texts and token counts count as zero tokens,
    and sources with no tokens are dropped. Rows with the same id and text are included or excluded
    together. Other columns pass through, and empty input produces empty output.
    """
    # Wrap the source in a struct to make the join key null-safe.
    keys = {"origin": struct("source"), "lot": xxhash64("doc_id", "text", lit(seed))}
    token_count = coalesce(word_count() if tokens is None else tokens, lit(0)).alias(
        "tokens"
    )
    doc_sizes = checkpoint_rows(
        docs.select(token_count, *(key.alias(name) for name, key in keys.items()))
    )
    totals = doc_sizes.groupBy("origin").agg(
        F.sum("tokens").alias("supply"), count("*").alias("n")
    )
    totals = checkpoint_rows(totals.filter(col("supply") > 0))

    sources = totals.withColumn(
        "quota", _token_quota(totals, evenness, max_epochs, budget_share)
    )
    n_blocks = least(ceil(col("n") / block_documents), lit(MAX_BLOCKS))
    sources = sources.withColumns(
        {"n_blocks": n_blocks, "last_epoch": expr("quota div supply")}
    )
    sources = sources.join(
        _last_epoch_cutoffs(_with_blocks(doc_sizes, sources)), "origin", "left"
    )

    passthrough = PassthroughColumns(docs, ["doc_id", "text", "source"])
    df = _with_blocks(passthrough.rows.withColumns(keys), sources)
    df = df.withColumn("epoch", explode(sequence(lit(0).cast("long"), "last_epoch")))
    df = df.withColumn("turn", _block_sort_key("epoch"))
    is_sampled = (col("epoch") < col("last_epoch")) | (
        struct("turn", "lot") <= col("end")
    )
    epochs_done = col("epoch") + col("turn") / 2.0**64 + 0.5
    progress = try_divide(epochs_done * col("supply"), col("quota"))
    df = df.filter(is_sampled).withColumn("progress", progress)
    return passthrough.restored(df, "epoch", "progress")


def choose_exponent(
    source_counts: Mapping[int, int],
    evenness: float,
    max_epochs: float,
    budget_share: float,
) -> float:
    """Return the largest exponent up to 1 whose weights reach `evenness` times the maximum entropy.

    `max_epochs` takes precedence: if the smallest source would exceed it, the exponent is raised
    until the limit is met. `source_counts` maps each token total to its number of sources.
    """
    if not 0 <= evenness <= 1:
        raise ValueError("evenness must lie between 0 and 1")
    if not 0 <= budget_share <= max_epochs:
        raise ValueError(
            "the budget must lie between nothing and max_epochs times the corpus"
        )
    token_totals, counts = np.array(sorted(source_counts.items()), dtype=float).T
    shares = token_totals / (counts @ token_totals)

    def weights(exponent: float) -> np.ndarray:
        return shares**exponent / (counts @ shares**exponent)

    def is_below_target_entropy(exponent: float) -> bool:
        entropy = -counts @ (weights(exponent) * np.log(weights(exponent)))
        return entropy < evenness * np.log(counts.sum())

    def is_within_max_epochs(exponent: float) -> bool:
        return budget_share * (weights(exponent) / shares).max() <= max_epochs

    return max(
        _find_min_exponent(is_below_target_entropy),
        _find_min_exponent(is_within_max_epochs),
    )


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest exponent satisfying a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _token_quota(
    totals: DataFrame, evenness: float, max_epochs: float, budget_share: float
) -> Column:
    # Safe to collect for any number of sources: n tokens give at most sqrt(2 n) distinct totals.
    source_counts = dict(sorted(totals.groupBy("supply").count().collect()))
    if not source_counts:
        return lit(0)
    exponent = choose_exponent(source_counts, evenness, max_epochs, budget_share)
    budget = budget_share * sum(n_tokens * n for n_tokens, n in source_counts.items())
    norm = sum(n_tokens**exponent * n for n_tokens, n in source_counts.items())
    return floor(F.round(F.pow("supply", exponent) * (budget / norm), 3))


def _with_blocks(df: DataFrame, sources: DataFrame) -> DataFrame:
    df = skew_join(df, sources, "origin", uses="n", spread=col("lot"))
    return df.withColumn("block", pmod("lot", "n_blocks"))


def _block_sort_key(epoch_col: str) -> Column:
    """Return the sort key of a block in an epoch's permutation."""
    return xxhash64("origin", epoch_col, "block")


def _last_epoch_cutoffs(doc_sizes: DataFrame) -> DataFrame:
    """Return each source's partial-epoch cutoff as ``end``: (block sort key, document hash)."""
    remainder = col("quota") % col("supply")
    doc_sizes = doc_sizes.withColumns(
        {"turn": _block_sort_key("last_epoch"), "rest": remainder}
    )
    doc_sizes = doc_sizes.withColumn("place", struct("origin", "turn"))
    blocks = doc_sizes.groupBy("place", "rest").agg(
        F.sum("tokens").alias("held"), count("*").alias("n_documents")
    )
    block_cumsum = F.sum("held").over(
        Window.partitionBy("place.origin").orderBy("place.turn")
    )
    blocks = blocks.withColumn("room", col("rest") - block_cumsum + col("held"))
    last_blocks = blocks.filter(col("room").between(1, col("held"))).drop(
        "rest", "held"
    )

    last_block_docs = skew_join(
        doc_sizes, last_blocks, "place", uses="n_documents", spread=col("lot")
    )
    doc_cumsum = F.sum("tokens").over(Window.partitionBy("origin").orderBy("lot"))
    # If even the block's first document does not fit, cut off at the minimum possible hash.
    cutoff_hash = when(doc_cumsum <= col("room"), col("lot")).otherwise(-(2**63))
    cutoffs = last_block_docs.select(
        "origin", struct("turn", cutoff_hash.alias("lot")).alias("end")
    )
    return cutoffs.groupBy("origin").agg(F.max("end").alias("end"))
