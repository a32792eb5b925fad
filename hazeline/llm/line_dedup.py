"""Deduplicate boilerplate lines shared across documents, such as licences, menus and signatures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
)

from hazeline.frames import with_column_evaluated_once
from hazeline.llm.columns import PassthroughColumns
from hazeline.llm.joins import skew_join
from hazeline.llm.text import WHITESPACE, lower_ascii, document_key, text_or_empty
from hazeline.storage import checkpoint_rows


def drop_duplicate_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines`` (original count) and ``n_dropped``.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A normalized line of
    at least `min_length` code points that appears in `min_documents` or more documents is kept only
    in the one with the largest ``doc_id``. Lines are shuffled as 128-bit hashes, and each text is
    shuffled once.

    Null or empty text counts as one empty line, and a text with all lines removed becomes empty.
    Rows with the same ``doc_id`` count as one document, and null ids sort lowest. No rows are
    dropped, other columns pass through, and empty input returns an empty DataFrame.
    """
    passthrough = PassthroughColumns(docs, ["doc_id", "text"])
    df = passthrough.rows.withColumn("row", document_key())
    lines_df = checkpoint_rows(_hash_lines(df, min_length))
    dropped_df = _find_positions_to_drop(lines_df, min_documents)

    # Use a shuffle hash join to avoid sorting the full texts.
    df = df.join(dropped_df.hint("shuffle_hash"), "row", "left")
    df = with_column_evaluated_once(df, "lines", _split_lines())
    dropped_positions = coalesce("dropped", array().cast("array<int>"))
    kept_positions = array_except(
        sequence(lit(0), size("lines") - 1), dropped_positions
    )
    result_cols = {
        "text": array_join(
            transform(kept_positions, lambda pos: col("lines")[pos]), "\n"
        ),
        "n_lines": size("lines").cast("long"),
        "n_dropped": size(dropped_positions).cast("long"),
    }
    return passthrough.restored(df.withColumns(result_cols), "n_lines", "n_dropped")


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _hash_lines(df: DataFrame, min_length: int) -> DataFrame:
    lines_df = df.select("row", posexplode(_split_lines()).alias("position", "line"))
    lines_df = with_column_evaluated_once(
        lines_df, "line", btrim("line", lit(WHITESPACE))
    )
    key_hash = unhex(substring(sha2(lower_ascii(col("line")), 256), 1, 32))
    eligible_df = lines_df.filter(length("line") >= min_length)
    return eligible_df.select("row", "position", key_hash.alias("key_hash"))


def _find_positions_to_drop(lines_df: DataFrame, min_documents: int) -> DataFrame:
    doc_id = col("row.doc_id")
    key_stats_df = lines_df.groupBy("key_hash").agg(
        count_distinct(struct(doc_id)).alias("n_documents"),
        F.max(doc_id).alias("keeper"),
        count("*").alias("n_lines"),
    )
    shared_keys_df = key_stats_df.filter(col("n_documents") >= min_documents)
    matched_df = skew_join(
        lines_df, shared_keys_df, "key_hash", uses="n_lines", spread=col("row")
    )
    duplicates_df = matched_df.filter(~doc_id.eqNullSafe(col("keeper")))
    return duplicates_df.groupBy("row").agg(collect_set("position").alias("dropped"))
