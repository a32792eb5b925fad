"""Five-stage pipeline that turns raw documents into a tokenised training mixture.

Each stage consumes the previous stage's full output. All but the last preserve the input columns.
No stage truncates text, unused columns pass through regardless of their names or null values, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from hazeline.llm.bpe import encode_and_decode
from hazeline.llm.columns import PassthroughColumns
from hazeline.llm.line_dedup import drop_duplicate_lines
from hazeline.llm.mixing import mix_sources
from hazeline.llm.queries import (
    BUDGET_SHARE,
    evaluate_quality_with_labels,
    read_corpus_table,
)
from hazeline.llm.simhash import drop_near_duplicates
from hazeline.llm.text import text_or_empty
from hazeline.llm.tokenizer import load_tokenizer
from hazeline.storage import new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or unlike those labelled as good.

    Null or empty text counts as too short. Only the text is evaluated, so duplicates get the same
    result regardless of id. Without positive labels, only the length and repetition rules apply.
    """
    passthrough = PassthroughColumns(docs, ["doc_id", "text"])
    evaluated_df = evaluate_quality_with_labels(
        passthrough.rows, read_corpus_table(spark, sf_dir, "labels")
    )
    return passthrough.restored(evaluated_df.filter("kept"))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that appear in three or more documents, and recompute ``n_chars``.

    The document with the largest id keeps the line; null ids sort first, and rows sharing an id
    count as one document. No rows are dropped: text that is null or loses every line becomes empty.
    """
    passthrough = PassthroughColumns(docs, ["doc_id", "text", "n_chars"])
    deduplicated_df = drop_duplicate_lines(passthrough.rows)
    return passthrough.restored(
        deduplicated_df.withColumn("n_chars", length("text").cast("long"))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Null ids sort first, and duplicate rows are reduced to one. Texts with no words, including null
    and empty texts, are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample large sources and upsample small ones, emitting one row per sampled copy.

    Null counts as its own source, and sources of equal size get equal quotas. Null or empty text
    uses no quota, but sources with no words are excluded. Duplicate rows are sampled equally often.
    """
    passthrough = PassthroughColumns(docs, ["doc_id", "text", "source"])
    return passthrough.restored(
        mix_sources(passthrough.rows, budget_share=BUDGET_SHARE)
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and flag whether they decode back to the original.

    All rows are kept, including duplicates and null ids. Null or empty text has no tokens and
    round-trips. Existing ``token_ids``, ``n_tokens`` and ``round_trips`` columns are overwritten.
    """
    passthrough = PassthroughColumns(docs, ["text"])
    round_trip_df = encode_and_decode(passthrough.rows, load_tokenizer(spark))
    checked_df = round_trip_df.withColumn(
        "round_trips", col("decoded") == text_or_empty()
    )
    return passthrough.restored(
        checked_df.drop("text"), "token_ids", "n_tokens", "round_trips"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents. Each writes Parquet to shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir)
    scratch_path = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_path}/{name}")
        docs = spark.read.parquet(f"{scratch_path}/{name}")
    return docs
