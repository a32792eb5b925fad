"""Queries that run each corpus operator over a full dataset table with production settings.

A dataset is a folder with ``documents.parquet``, ``labels.parquet`` and ``pages.parquet``. Queries
return one row per document or page, with digests in place of texts, so that runs can be compared.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    format_string,
    lit,
    sha2,
    when,
    xxhash64,
)

from hazeline.frames import literal_frame
from hazeline.llm.bpe import encode_and_decode
from hazeline.llm.exact_dedup import group_exact_duplicates
from hazeline.llm.language_model import score_documents
from hazeline.llm.line_dedup import drop_duplicate_lines
from hazeline.llm.mixing import mix_sources
from hazeline.llm.quality import STATISTICS, fit_log_ratios, evaluate_quality
from hazeline.llm.sharding import assign_shards
from hazeline.llm.simhash import group_near_duplicates
from hazeline.llm.text import text_or_empty, word_count
from hazeline.llm.tokenizer import load_tokenizer
from hazeline.llm.url_filter import RULE_SCHEMA, classify_urls
from hazeline.sources.dataset import table_path

N_SHARDS = 24
# The training budget, as a fraction of the corpus's tokens.
BUDGET_SHARE = 0.9

# (verdict, host, path). Site rules take precedence; spam patterns apply to unmatched URLs.
SITE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
SPAM_PATTERNS = (
    ("block", "ads-*", ""),
    ("block", "adult-*", ""),
    ("block", "casino-*", ""),
    ("block", "spam-*", ""),
    ("block", "*-bets.*", ""),
    ("block", "*-pills.*", ""),
    ("block", "*", "/wp-admin/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def evaluate_quality_with_labels(
    docs: DataFrame, labels: DataFrame, max_trusted_docs: int = 200_000
) -> DataFrame:
    """Run `evaluate_quality` with documents labelled good and non-toxic as the trusted set.

    The target is fitted on a hash-based sample of at most `max_trusted_docs` such labels. The cap
    keeps their ids small enough to broadcast, which avoids shuffling the corpus. The raw counts
    cover all documents.
    """
    trusted_ids = labels.filter(
        (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    ).select("doc_id")
    sample = broadcast(trusted_ids.orderBy(xxhash64("doc_id")).limit(max_trusted_docs))
    return evaluate_quality(
        docs, fit_log_ratios(docs.join(sample, "doc_id", "semi"), docs)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a digest of the remaining text."""
    deduped_df = drop_duplicate_lines(read_corpus_table(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum.

    Shards are balanced by bytes and rebuilt when the shard count grows, so ``grown_shard`` is null.
    """
    docs = read_corpus_table(spark, data_dir).withColumn(
        "text_crc32", crc32(text_or_empty())
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded_df = assign_shards(docs, N_SHARDS)
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, similarity to the trusted set and filter result."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = evaluate_quality_with_labels(docs, labels)
    return scored_df.select("doc_id", *STATISTICS, "base_failed", "kept", "log_ratio")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    digest = sha2(text_or_empty(), 256).alias("text_sha256")
    groups = group_exact_duplicates(
        read_corpus_table(spark, data_dir).select("doc_id", "text", digest)
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sampled document and epoch, with its word count as ``n_tokens``."""
    docs = read_corpus_table(spark, data_dir).withColumn("n_tokens", word_count())
    mixture = mix_sources(docs, budget_share=BUDGET_SHARE, tokens=col("n_tokens"))
    return mixture.select("doc_id", "source", "n_tokens", "epoch", "progress")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity, holding out 10% from training."""
    fold = crc32(col("doc_id").cast("string")) % 10
    return score_documents(read_corpus_table(spark, data_dir), is_training=fold != 0)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and the site ``rule`` or spam ``pattern`` that determined it."""
    rules = literal_frame(spark, [*SITE_RULES, *SPAM_PATTERNS], RULE_SCHEMA)
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    matched_rule = col("rule")
    is_pattern = col("rule").contains("*")
    rule = when(~is_pattern, matched_rule)
    pattern = when(is_pattern, matched_rule)
    return classify_urls(pages, rules).select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the first document id in its group."""
    groups = group_near_duplicates(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    fingerprint_hex = format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", fingerprint_hex, "component_id")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_and_decode(
        read_corpus_table(spark, data_dir), load_tokenizer(spark)
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
