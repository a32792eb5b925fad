"""Test the corpus queries and pipeline on the sample dataset and on empty tables."""

import hashlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hazeline.definitions import has_definition, sql_definition
from hazeline.llm import queries
from hazeline.sources.dataset import table_path
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import make_documents
from tests.llm.test_bpe import packed
from tests.llm.test_simhash import cluster_by_brute_force

TABLES = ("documents", "labels", "pages")
QUERIES = [
    queries.deduplicated_lines,
    queries.shard_manifest,
    queries.quality_verdicts,
    queries.exact_copy_groups,
    queries.source_mixture,
    queries.language_model_scores,
    queries.url_verdicts,
    queries.near_copy_groups,
    queries.bpe_round_trip,
]
QUERIES_WITH_REFERENCE_SQL = [
    query for query in QUERIES if has_definition(query.__name__)
]


@pytest.fixture(scope="module")
def no_corpus(sample_dir, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("no-corpus"))
    for name in TABLES:
        empty_table = pq.read_schema(table_path(sample_dir, name)).empty_table()
        pq.write_table(empty_table, table_path(data_dir, name))
    return data_dir


def submit_queries(
    spark, data_dir: str, query_fns: list
) -> Iterator[dict[object, Future]]:
    """Run queries concurrently, since planning dominates the runtime of small queries."""
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(lambda query=query: query(spark, data_dir).toArrow())
        for query in query_fns
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def results(spark, sample_dir) -> Iterator[dict[object, Future]]:
    yield from submit_queries(spark, sample_dir, QUERIES)


@pytest.fixture(scope="module")
def empty_results(spark, no_corpus) -> Iterator[dict[object, Future]]:
    yield from submit_queries(spark, no_corpus, [corpus_pipeline.run, *QUERIES])


@pytest.fixture(scope="module")
def beside_documents(results, sample_dir):
    docs = pd.read_parquet(
        table_path(sample_dir, "documents"), columns=["doc_id", "text"]
    )
    return lambda query: docs.merge(
        results[query].result().to_pandas(), "outer", validate="1:1"
    )


@pytest.mark.parametrize("query", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(results, sample_dir, query):
    expected = run_sql(sql_definition(query.__name__), sample_dir, TABLES)
    assert_same_rows(results[query].result(), expected)


def test_quality_verdicts_agree_with_held_out_labels(spark, sample_dir):
    docs, labels = (
        queries.read_corpus_table(spark, sample_dir, name) for name in TABLES[:2]
    )
    evaluated_df = queries.evaluate_quality_with_labels(
        docs, labels.where("doc_id % 2 = 0")
    )
    held_out = evaluated_df.join(labels.where("doc_id % 2 = 1"), "doc_id").select(
        "quality", "kept"
    )
    pass_rates = held_out.toPandas().groupby("quality").kept.mean()
    assert pass_rates[1] > 0.9 and pass_rates[0] < 0.3


def test_shard_sizes_are_within_one_document_of_mean(beside_documents):
    manifest = beside_documents(queries.shard_manifest)
    sizes = manifest.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(24))
    assert (sizes - sizes.mean()).abs().max() <= manifest["size"].max()


def test_mixture_uses_most_of_token_budget(results, beside_documents):
    budget = (
        queries.BUDGET_SHARE * beside_documents(queries.quality_verdicts).n_words.sum()
    )
    tokens_used = results[queries.source_mixture].result().to_pandas().n_tokens.sum()
    assert 0.9 * budget < tokens_used <= budget


def test_language_model_beats_unigram_baseline_on_held_out_documents(beside_documents):
    held_out = beside_documents(queries.language_model_scores).query("held_out")
    assert len(held_out) > 50 and held_out.score.sum() > held_out.base_score.sum()
    assert (held_out.score > held_out.base_score).mean() > 0.5


def test_token_ids_and_counts_match_reference_tokenizer(beside_documents, library):
    for row in beside_documents(queries.bpe_round_trip).itertuples():
        ids = library.encode(row.text).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(packed(ids)).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()


def test_near_duplicate_groups_match_brute_force(beside_documents):
    actual = beside_documents(queries.near_copy_groups)
    fingerprints = [int(hex_digits, 16) for hex_digits in actual.fingerprint]
    components = cluster_by_brute_force(set(fingerprints))
    min_doc_ids = actual.groupby(
        [str(min(components[value])) for value in fingerprints]
    ).doc_id.transform("min")
    assert (actual.fingerprint.str.len() == 16).all() and (
        actual.component_id == min_doc_ids
    ).all()


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_return_no_rows(empty_results, query):
    assert empty_results[query].result().num_rows == 0
