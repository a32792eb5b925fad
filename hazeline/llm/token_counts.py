"""Incremental token counts that are updated after edits without re-encoding the corpus.

Each document's counts are kept in a segment tree about a tenth of the document's size. The tree is
a regular column, so it can be stored with the text and reused by later jobs. No shuffle is needed.
"""

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, size, struct, when
from pyspark.sql.pandas.types import from_arrow_type

from hazeline.llm.columns import PassthroughColumns
from hazeline.llm.segment_tree import Edit, SegmentTree, build_trees, edit_trees
from hazeline.llm.text import text_or_empty
from hazeline.llm.tokenizer import Tokenizer

_TREE_TYPE = pa.struct({"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())})
_EDITS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "replacement": pa.string()})
)
_EDIT_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "token_tree": _TREE_TYPE,
        "n_edits": pa.int64(),
        "n_recounted": pa.int64(),
    }
)


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``n_tokens`` for each full ``text``, and the ``token_tree`` required by `apply_edits`.

    Null or empty texts have zero tokens. Rows are counted independently, so duplicates are
    preserved. Other columns pass through, and empty input produces empty output.
    """

    @arrow_udf(from_arrow_type(_TREE_TYPE))
    def build_tree_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            build_trees((text.as_py() for text in texts), tokenizer.count), _TREE_TYPE
        )

    passthrough = PassthroughColumns(docs, ["text"])
    df = passthrough.rows.withColumn("token_tree", build_tree_udf(text_or_empty()))
    return passthrough.restored(
        df.withColumn("n_tokens", _root_token_count()), "n_tokens", "token_tree"
    )


def apply_edits(counted_docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply each row's ``edits`` to ``text``, and update ``n_tokens`` and ``token_tree``.

    `counted_docs` is the output of `count_tokens` or of this function. ``edits`` is an unordered
    list of (``start``, ``end``, ``replacement``), with code point offsets into the current text.
    It is replaced by ``n_edits`` (edits applied) and ``n_recounted`` (code points re-encoded).

    Out-of-range offsets are clamped. An edit is skipped if an offset is null, if it ends before it
    starts, or if it overlaps an edit that starts earlier. A null replacement deletes the span, a
    null list or text is treated as empty, and a null tree is rebuilt from the text. Rows are edited
    independently, so duplicates are preserved. Other columns pass through, and empty input produces
    empty output.
    """

    def prepare_document(
        text: str, stored_tree: dict | None, raw_edits: list[dict] | None
    ) -> tuple:
        tree = (
            SegmentTree(**stored_tree)
            if stored_tree
            else next(build_trees([text], tokenizer.count))
        )
        if tree.chars[1] != len(text):
            raise ValueError("a text was changed after its tokens were counted")
        return tree, text, _filter_applicable_edits(raw_edits or [], len(text))

    @arrow_udf(from_arrow_type(_EDIT_RESULT_TYPE))
    def apply_edits_udf(requests: pa.Array) -> pa.Array:
        documents = [
            prepare_document(*row.values()) for row in requests.drop_null().to_pylist()
        ]
        results = zip(edit_trees(documents, tokenizer.count), documents, strict=True)
        outcomes = (
            (text, tree, len(edits), n) for (tree, text, n), (*_, edits) in results
        )
        return pa.array(
            (next(outcomes) if row.is_valid else None for row in requests),
            _EDIT_RESULT_TYPE,
        )

    passthrough = PassthroughColumns(counted_docs, ["text", "token_tree", "edits"])
    state = text_or_empty().alias("text"), col("token_tree")
    needs_update = (size("edits") > 0) | col("token_tree").isNull()
    request = when(needs_update, struct(*state, "edits"))
    unchanged = struct(*state, lit(0), lit(0)).cast(from_arrow_type(_EDIT_RESULT_TYPE))
    df = passthrough.rows.withColumn(
        "outcome", coalesce(apply_edits_udf(request), unchanged)
    )
    df = df.withColumns(
        {name: col("outcome")[name] for name in _EDIT_RESULT_TYPE.names}
    )
    df = df.withColumn("n_tokens", _root_token_count()).drop("edits")
    return passthrough.restored(df, "n_tokens", "token_tree", "n_edits", "n_recounted")


def count_before_and_after(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Run `count_tokens` then `apply_edits`, keeping the initial count as ``n_tokens_before``."""
    passthrough = PassthroughColumns(docs, ["text", "edits"])
    df = count_tokens(passthrough.rows, tokenizer).withColumn(
        "n_tokens_before", col("n_tokens")
    )
    output_cols = "n_tokens_before", "n_tokens", "token_tree", "n_edits", "n_recounted"
    return passthrough.restored(apply_edits(df, tokenizer), *output_cols)


def regex_edits(text: Column, pattern: str, replacement: str) -> Column:
    """Build the ``edits`` that replace every match of a Python regex with a literal string."""
    find_matches = re.compile(pattern).finditer

    @arrow_udf(from_arrow_type(_EDITS_TYPE))
    def regex_edits_udf(texts: pa.Array) -> pa.Array:
        per_text = (find_matches(value.as_py() or "") for value in texts)
        return pa.array(
            ([(*m.span(), replacement) for m in matches] for matches in per_text),
            _EDITS_TYPE,
        )

    return regex_edits_udf(text)


def _root_token_count() -> Column:
    return col("token_tree.tokens")[1].cast("long")


def _filter_applicable_edits(raw_edits: list[dict], n_chars: int) -> list[Edit]:
    def clamp(offset: int) -> int:
        return max(0, min(offset, n_chars))

    non_null = (e for e in raw_edits if e and None not in (e["start"], e["end"]))
    valid = (e for e in non_null if e["start"] <= e["end"])
    edits = (
        Edit(clamp(e["start"]), clamp(e["end"]), e["replacement"] or "") for e in valid
    )
    applicable: list[Edit] = []
    for edit in sorted(edits):
        if not applicable or edit.start >= applicable[-1].end:
            applicable.append(edit)
    return applicable
