"""Score document quality using text heuristics and similarity to trusted documents.

Similarity is the importance weight from Xie et al., "Data Selection for Language Models via
Importance Resampling" (2023), normalised by length and compared with a fixed threshold.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    col,
    concat,
    concat_ws,
    count_if,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from hazeline.frames import with_column_evaluated_once
from hazeline.llm.columns import PassthroughColumns
from hazeline.llm.text import text_or_empty

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 5
# Log ratios use fixed-point integers (ten-thousandths) so that per-document sums are exact.
_UNITS_PER_NAT = 10_000
_LOW_32_BITS_MASK = 2**32 - 1


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, bucket_bits: int = 16, pseudo_count: float = 16.0
) -> list[float]:
    """Return log(target probability / raw probability) per hash bucket of unigrams and bigrams.

    Counts cover every ``text`` in the trusted `target` and the `raw` corpus, and each task emits at
    most ``2 ** bucket_bits`` rows. Both multinomials use additive smoothing: `pseudo_count` per
    bucket for the target, scaled by relative size for the raw corpus. Rare buckets therefore have
    log ratios near zero. If either input has no words, all log ratios are zero.
    """
    df = target.select("text", lit(True).alias("trusted"))
    df = df.union(raw.select("text", lit(False)))
    df = with_column_evaluated_once(
        df, "words", array_remove(split(text_or_empty(), r"\s"), "")
    )
    words = df.select("trusted", "words", posexplode("words").alias("at", "word"))
    next_word = get("words", col("at") + 1)
    bigram_hash = when(next_word.isNotNull(), xxhash64("word", next_word))
    ngrams = words.select(
        "trusted", stack(lit(2), xxhash64("word"), bigram_hash).alias("gram")
    )
    buckets = ngrams.filter(col("gram").isNotNull()).groupBy(
        _bucket(col("gram"), 2**bucket_bits)
    )
    counts = buckets.agg(count_if("trusted"), count_if(~col("trusted"))).collect()

    log_ratios = [0.0] * 2**bucket_bits
    target_total, raw_total = (sum(row[i] for row in counts) for i in (1, 2))
    if target_total and raw_total:
        for bucket, target_count, raw_count in counts:
            expected = raw_count * target_total / raw_total
            log_ratios[bucket] = math.log(
                (target_count + pseudo_count) / (expected + pseudo_count)
            )
    return log_ratios


def evaluate_quality(
    docs: DataFrame,
    log_ratios: Sequence[float],
    min_log_ratio: float = -0.1,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add the `STATISTICS`, ``base_failed``, ``kept`` and ``log_ratio`` columns without a shuffle.

    ``n_repeat_words`` counts the words covered by 5-grams that occur more than once in the text.
    ``base_failed`` flags texts with too few words or too much repetition. ``log_ratio`` is the mean
    of the fitted `log_ratios` over the text's unigrams and bigrams, and is about zero or higher for
    texts similar to the trusted ones. ``kept`` is true if the text passes the base checks and
    scores at least `min_log_ratio`.

    Null or empty texts get zero for every metric and fail the base checks. Each row is scored
    independently on its full text, so duplicates get the same result. Other columns pass through,
    and empty input produces empty output.
    """
    passthrough = PassthroughColumns(docs, ["text"])
    df = with_column_evaluated_once(
        passthrough.rows, "pieces", split(text_or_empty(), r"\s")
    )
    df = df.withColumn("word_chars", length(text_or_empty()) - size("pieces") + 1)
    df = with_column_evaluated_once(df, "words", array_remove("pieces", ""))
    df = with_column_evaluated_once(df, "pairs", _bigram_hashes(col("words")))
    df = with_column_evaluated_once(df, "log_ratio", _mean_log_ratio(log_ratios))
    df = _with_repeat_words(df)

    non_blank_lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(r"\S")
    )
    df = df.withColumn("lines", non_blank_lines).withColumns(
        {
            "n_words": size("words"),
            "n_symbols": regexp_count(text_or_empty(), lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size("lines") - size(array_distinct("lines")),
        }
    )
    df = df.withColumns({name: col(name).cast("long") for name in STATISTICS})
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    df = df.withColumn("base_failed", (col("n_words") < min_words) | is_repetitive)
    df = df.withColumn(
        "kept", ~col("base_failed") & (col("log_ratio") >= min_log_ratio)
    )
    return passthrough.restored(df, *STATISTICS, "base_failed", "kept", "log_ratio")


def _bucket(ngram_hash: Column, n_buckets: int) -> Column:
    return ngram_hash.bitwiseAND(n_buckets - 1).cast("int")


def _drop_last(items: Column, count: int) -> Column:
    return F.slice(items, 1, greatest(size(items) - count, lit(0)))


def _bigram_hashes(words: Column) -> Column:
    return transform(_drop_last(words, 1), lambda word, i: xxhash64(word, words[i + 1]))


def _mean_log_ratio(log_ratios: Sequence[float]) -> Column:
    # Constant-folding one string into an array is much faster than building a literal per bucket.
    ratios_csv = ",".join(str(round(ratio * _UNITS_PER_NAT)) for ratio in log_ratios)
    lookup = split(lit(ratios_csv), ",").cast("array<bigint>")

    def add_log_ratio(acc: Column, ngram_hash: Column) -> Column:
        return acc + lookup[_bucket(ngram_hash, len(log_ratios))]

    ngram_hashes = concat(transform("words", lambda word: xxhash64(word)), "pairs")
    ngram_count = greatest(size("words") + size("pairs"), lit(1))
    return (
        aggregate(ngram_hashes, lit(0).cast("long"), add_log_ratio)
        / _UNITS_PER_NAT
        / ngram_count
    )


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` in O(n log n) time for n words.

    Each n-gram's hash and position are packed into one 64-bit integer for fast sorting. Only
    n-grams that share a hash with a sorted neighbour are materialised and compared as strings.
    """
    words, bigram_hashes, keys, ngrams = map(
        col, ("words", "pairs", "hashed", "spelled")
    )

    def pack_key(bigram_hash: Column, i: Column) -> Column:
        return shiftleft(
            xxhash64(bigram_hash, bigram_hashes[i + 2], bigram_hashes[i + 3]), 32
        ).bitwiseOR(i)

    def pair_if_same_hash(key: Column, i: Column) -> Column:
        is_same_hash = shiftright(key.bitwiseXOR(keys[i + 1]), 32) == 0
        return when(is_same_hash, array(key, keys[i + 1])).otherwise(array())

    def resolve_ngram(key: Column) -> Column:
        start = key.bitwiseAND(_LOW_32_BITS_MASK).cast("int")
        ngram_text = concat_ws(
            " ", *(words[start + offset] for offset in range(_REPEAT_NGRAM_SIZE))
        )
        return struct(ngram_text.alias("spelling"), start.alias("at"))

    def is_duplicate(ngram: Column, i: Column) -> Column:
        return ngram["spelling"].isin(
            [get(ngrams, i + offset)["spelling"] for offset in (-1, 1)]
        )

    def count_newly_covered(start: Column, i: Column) -> Column:
        return least(start - get("starts", i - 1), lit(_REPEAT_NGRAM_SIZE))

    df = with_column_evaluated_once(
        df, "hashed", transform(_drop_last(bigram_hashes, 3), pack_key)
    )
    df = with_column_evaluated_once(df, "hashed", sort_array(keys))
    candidate_keys = flatten(transform(_drop_last(keys, 1), pair_if_same_hash))
    candidate_ngrams = sort_array(
        transform(array_distinct(candidate_keys), resolve_ngram)
    )
    df = with_column_evaluated_once(df, "spelled", candidate_ngrams)
    df = with_column_evaluated_once(
        df, "starts", sort_array(F.filter(ngrams, is_duplicate)["at"])
    )
    n_covered = aggregate(
        transform("starts", count_newly_covered), lit(0), lambda a, b: a + b
    )
    return with_column_evaluated_once(df, "n_repeat_words", n_covered)
