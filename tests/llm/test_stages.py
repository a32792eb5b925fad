"""Test downstream pipeline stages on edge-case rows that the first stage would filter out."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    collect_records,
    count_by_columns,
)
from tests.llm.test_bpe import packed

ROWS = [
    (doc_id, text, "even" if doc_id in (0, 2, 4, 6) else None)
    for doc_id, text in make_edge_case_rows()
]


@pytest.fixture
def docs(spark) -> DataFrame:
    return make_documents(spark, ROWS).withColumn("n_chars", lit(None).cast("long"))


def test_line_dedup_preserves_rows_and_recomputes_n_chars(spark, docs, sample_dir):
    deduplicated_df = corpus_pipeline.remove_shared_lines(spark, docs, sample_dir)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = Counter(
        (doc_id, text or "", len(text or "")) for doc_id, text, _ in ROWS
    )
    assert (
        count_by_columns(collect_records(deduplicated_df), "doc_id", "text", "n_chars")
        == expected
    )


def test_blank_texts_are_treated_as_duplicates(spark, docs, sample_dir):
    deduplicated_df = corpus_pipeline.remove_near_copies(spark, docs, sample_dir)
    assert deduplicated_df.dtypes == docs.dtypes
    actual = collect_records(deduplicated_df)
    assert [row["doc_id"] for row in actual if not (row["text"] or "").strip()] == [
        None
    ]
    assert max(count_by_columns(actual, "text").values()) == 1


def test_mixing_samples_duplicate_rows_equally_and_skips_zero_token_sources(
    spark, sample_dir
):
    docs = make_documents(spark, [*ROWS, (300, "", "wordless")] * 2)
    mixture_df = corpus_pipeline.mix_to_target_weights(spark, docs, sample_dir)
    assert mixture_df.dtypes == docs.dtypes
    repeat_counts = count_by_columns(
        collect_records(mixture_df), "doc_id", "text", "source"
    )
    assert set(repeat_counts) <= set(ROWS) and all(
        count % 2 == 0 for count in repeat_counts.values()
    )
    assert {source for *_, source in repeat_counts} == {"even", None}


def test_tokenise_preserves_rows_and_existing_decoded_column(
    spark, docs, sample_dir, library
):
    docs = docs.withColumn("decoded", lit("mine"))
    actual = collect_records(
        corpus_pipeline.tokenise(spark, docs, sample_dir), "n_tokens"
    )
    assert all(row["round_trips"] and row["decoded"] == "mine" for row in actual)
    expected = Counter(
        (doc_id, packed(library.encode(text or "").ids)) for doc_id, text, _ in ROWS
    )
    assert count_by_columns(actual, "doc_id", "token_ids") == expected
