"""Test incremental token counts against a full re-encoding of the edited text."""

import random

import pytest
from pyspark.sql.functions import col, struct, when

from hazeline.llm import segment_tree
from hazeline.llm.segment_tree import Edit, build_trees, edit_trees
from hazeline.llm.token_counts import (
    apply_edits,
    count_before_and_after,
    count_tokens,
    regex_edits,
)
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    collect_records,
)
from tests.llm.test_bpe import EDGE_CASE_FRAGMENTS


@pytest.mark.parametrize("leaf_chars", [1, 6, 40])
def test_segment_tree_stays_consistent_after_random_edits(
    tokenizer, library, monkeypatch, leaf_chars
):
    monkeypatch.setattr(segment_tree, "LEAF_CHARS", leaf_chars)
    rng, text = random.Random(leaf_chars), ""
    [tree] = build_trees([text], tokenizer.count)
    for _ in range(400):
        bounds = sorted(rng.randint(0, len(text)) for _ in range(2 * rng.randint(1, 3)))
        edits, expected = [], text
        for start, end in zip(bounds[::2], bounds[1::2]):
            replacement = "".join(
                rng.choices(
                    EDGE_CASE_FRAGMENTS + [" "] * 8, k=rng.choice([0, 1, 2, 40])
                )
            )
            edits.append(
                Edit(start, rng.choice([start, min(start + 1, end), end]), replacement)
            )
        for start, end, replacement in reversed(edits):
            expected = expected[:start] + replacement + expected[end:]

        [(tree, text, _)] = edit_trees([(tree, text, edits)], tokenizer.count)
        assert text == expected
        assert (tree.chars[1], tree.tokens[1]) == (
            len(text),
            len(library.encode(text).ids),
        )
    for sums in tree:
        assert all(
            sums[n] == sums[2 * n] + sums[2 * n + 1] for n in range(1, len(sums) // 2)
        )


def test_edit_recounts_only_nearby_leaves(tokenizer):
    text = generate_text(0, 20_000)
    [tree] = build_trees([text], tokenizer.count)
    [(*_, n_recounted)] = edit_trees(
        [(tree, text, [Edit(30_000, 30_005, "new")])], tokenizer.count
    )
    assert 0 < n_recounted < 3 * segment_tree.LEAF_CHARS


def test_applies_edits_to_persisted_trees_for_edge_case_rows(
    spark, tokenizer, library, tmp_path
):
    count_tokens(make_documents(spark, make_edge_case_rows()), tokenizer).write.parquet(
        str(tmp_path / "counted")
    )
    counts_df = spark.read.parquet(str(tmp_path / "counted"))
    edits = regex_edits(col("text"), r"w12|one", "<a b>")
    counts_df = counts_df.withColumns(
        {"edits": edits, "old": struct("text", "n_tokens")}
    )
    actual = collect_records(apply_edits(counts_df, tokenizer), "n_tokens")
    assert len(actual) == len(make_edge_case_rows())
    for row in actual:
        original_text = row["old"]["text"] or ""
        assert row["text"] == original_text.replace("w12", "<a b>").replace(
            "one", "<a b>"
        )
        assert row["old"]["n_tokens"] == len(library.encode(original_text).ids)
        assert row["n_tokens"] == len(library.encode(row["text"]).ids)
        assert (row["n_edits"] == 0) == (row["n_recounted"] == 0)


def test_count_before_and_after_uses_two_python_workers_per_task(
    spark, tokenizer, library
):
    edit_columns = {"edits": regex_edits(col("text"), "w12", ""), "old": col("text")}
    counts_df = count_before_and_after(
        make_documents(spark, make_edge_case_rows()).withColumns(edit_columns),
        tokenizer,
    )
    assert get_executed_plan(counts_df).count("ArrowEvalPython") == 2
    for row in collect_records(counts_df, "n_tokens"):
        original_text = row["old"] or ""
        assert row["n_tokens_before"] == len(library.encode(original_text).ids)
        assert row["n_tokens"] == len(
            library.encode(original_text.replace("w12", "")).ids
        )


def test_empty_input_returns_no_counts(spark, tokenizer):
    docs = make_documents(spark, []).withColumn(
        "edits", regex_edits(col("text"), "w12", "")
    )
    assert collect_records(count_before_and_after(docs, tokenizer)) == []


def test_handles_invalid_edits_and_missing_tree(spark, tokenizer):
    invalid_edits = [
        (8, 99, "!"),
        (-5, 3, None),
        (2, 5, "overlaps"),
        (6, 5, "x"),
        (None, 1, "x"),
        None,
    ]
    schema = "text string, edits array<struct<start int, end int, replacement string>>"
    docs = spark.createDataFrame(
        [("one two three", invalid_edits), ("as it was", None)], schema
    )
    nullable_tree = when(col("edits").isNotNull(), col("token_tree"))
    counts_df = count_tokens(docs, tokenizer).withColumn("token_tree", nullable_tree)
    edited_df = apply_edits(counts_df, tokenizer)
    actual = edited_df.select("text", "n_tokens", "n_edits").collect()
    assert sorted(actual) == [(" two !", 2, 2), ("as it was", 3, 0)]
