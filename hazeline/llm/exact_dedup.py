"""Find exact duplicates by document signature: an ordered list of collision-checked chunk keys.

Full texts are never shuffled. Chunks are deduplicated map-side and shuffled once to detect hash
collisions. After that, a document is represented by its signature (the ``recipe`` column), which is
a few percent of its size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat,
    count,
    explode,
    flatten,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from hazeline.frames import with_column_evaluated_once
from hazeline.llm.columns import PassthroughColumns
from hazeline.llm.joins import skew_join
from hazeline.llm.text import text_or_empty
from hazeline.storage import checkpoint_rows

# A piece extends to the next period or newline, up to a maximum of 512 code points.
_PIECE_PATTERN = r"(?s).[^.\n]{0,511}"
_MAX_PIECES_PER_CHUNK = 128
# Colliding digests are tracked modulo this value, which bounds the list at any corpus size.
_DIGEST_SLOTS = 2**16


def group_exact_duplicates(
    docs: DataFrame, pieces_per_chunk: int = 16, digest_bits: int = 64
) -> DataFrame:
    """Group identical texts, replacing each ``text`` with ``keep_id``, ``group_size`` and ``kept``.

    In each group, the row with the largest ``doc_id`` is marked as kept. The result is exact for
    any `digest_bits`; fewer bits only make signatures larger.

    Null text is treated as empty, and null ids sort lowest. Among fully duplicate rows, exactly one
    is marked as kept. Texts may be any length, other columns pass through, and empty input returns
    an empty DataFrame.
    """
    passthrough = PassthroughColumns(docs, ["doc_id", "text"])
    chunked_df = with_chunks(passthrough.rows, pieces_per_chunk).drop("text")
    collision_slots = _find_collision_slots(chunked_df, digest_bits)
    signature = transform(
        "chunks", lambda chunk: _chunk_key(chunk, digest_bits, collision_slots)
    )
    rank = struct("doc_id", monotonically_increasing_id().alias("serial"))
    # The checkpoint also pins the generated ids, which could otherwise change on task retry.
    signatures_df = checkpoint_rows(
        chunked_df.withColumns({"recipe": signature, "rank": rank}).drop("chunks")
    )

    groups_df = signatures_df.groupBy("recipe").agg(
        F.max("rank").alias("keeper"), count("*").alias("group_size")
    )
    joined_df = skew_join(
        signatures_df, groups_df, "recipe", uses="group_size", spread=col("rank")
    )
    result_cols = {
        "keep_id": col("keeper.doc_id"),
        "kept": col("rank") == col("keeper"),
    }
    return passthrough.restored(
        joined_df.withColumns(result_cols), "keep_id", "group_size", "kept"
    )


def with_chunks(docs: DataFrame, pieces_per_chunk: int = 16) -> DataFrame:
    """Add ``chunks``, an array that concatenates to the text and is empty for null or empty text.

    Uses content-defined chunking: a chunk ends after a piece whose hash is a multiple of
    `pieces_per_chunk`. Boundaries depend only on local content, so texts that share a passage share
    its chunks regardless of its offset.
    """
    passthrough = PassthroughColumns(docs, ["text"])
    pieces = col("pieces")
    boundaries = col("cuts")

    def get_boundary(piece: Column, idx: Column) -> Column:
        return when(xxhash64(piece) % pieces_per_chunk == 0, idx + 1).otherwise(0)

    def split_segment(end: Column, segment_idx: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            indices = sequence(start, least(start + _MAX_PIECES_PER_CHUNK, end) - 1)
            return array_join(transform(indices, lambda idx: pieces[idx]), "")

        return transform(
            sequence(boundaries[segment_idx], end - 1, lit(_MAX_PIECES_PER_CHUNK)),
            build_chunk,
        )

    all_boundaries = concat(
        array(lit(0)), transform(pieces, get_boundary), array(size(pieces))
    )
    df = passthrough.rows
    df = with_column_evaluated_once(
        df, "pieces", regexp_extract_all(text_or_empty(), lit(_PIECE_PATTERN), 0)
    )
    df = with_column_evaluated_once(df, "cuts", array_distinct(all_boundaries))
    chunks = flatten(
        transform(F.slice(boundaries, 2, size(boundaries) - 1), split_segment)
    )
    return passthrough.restored(
        with_column_evaluated_once(df, "chunks", chunks), "chunks"
    )


def _digest(chunk: Column, bits: int) -> Column:
    return shiftrightunsigned(xxhash64(chunk), 64 - bits)


def _find_collision_slots(chunked_df: DataFrame, digest_bits: int) -> list[int]:
    """Return the slots of colliding digests, detected by comparing full chunk contents."""
    distinct_chunks_df = chunked_df.select(explode("chunks").alias("chunk")).distinct()
    counts_df = distinct_chunks_df.groupBy(
        _digest(col("chunk"), digest_bits).alias("digest")
    ).count()
    slots_df = counts_df.filter(col("count") > 1).select(
        pmod("digest", lit(_DIGEST_SLOTS))
    )
    return [slot for (slot,) in slots_df.distinct().collect()]


def _chunk_key(chunk: Column, digest_bits: int, collision_slots: list[int]) -> Column:
    """Build a key from the chunk's digest, including the chunk itself if the digest may collide."""
    digest = _digest(chunk, digest_bits)
    may_collide = pmod(digest, lit(_DIGEST_SLOTS)).isin(collision_slots)
    return struct(digest.alias("digest"), when(may_collide, chunk).alias("literal"))
