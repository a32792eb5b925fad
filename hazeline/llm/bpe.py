"""Encode documents to byte-level BPE token ids and decode them, without a shuffle."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from hazeline.llm.columns import PassthroughColumns
from hazeline.llm.text import text_or_empty
from hazeline.llm.tokenizer import ID_BYTES, Tokenizer


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids``, packed as little-endian unsigned 32-bit integers, and ``n_tokens``.

    The ids match the ``tokenizers`` library without added special tokens; a special token's string
    in the text is encoded as that token. Runs in linear time, even on a single very long word.

    Null or empty text yields no tokens. Rows are encoded independently, so duplicates are
    preserved. Other columns pass through, and empty input returns an empty DataFrame.
    """

    @arrow_udf("binary")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return tokenizer.encode(texts)

    passthrough = PassthroughColumns(docs, ["text"])
    df = passthrough.rows.withColumn("token_ids", encode_udf(text_or_empty()))
    return passthrough.restored(_with_token_count(df), "token_ids", "n_tokens")


def decode_documents(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``decoded``, the text decoded from ``token_ids``, including special tokens.

    Null ids decode to an empty string. Other columns pass through, and empty input returns an
    empty DataFrame.
    """

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids.fill_null(b""))

    passthrough = PassthroughColumns(encoded_df, ["token_ids"])
    return passthrough.restored(
        passthrough.rows.withColumn("decoded", decode_udf("token_ids")), "decoded"
    )


def encode_and_decode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode documents in a single pass.

    Chaining `encode_documents` and `decode_documents` would make Spark encode twice.
    """

    @arrow_udf("token_ids binary, decoded string")
    def round_trip_udf(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer.decode(ids)], ["token_ids", "decoded"]
        )

    passthrough = PassthroughColumns(docs, ["text"])
    df = passthrough.rows.withColumn("both", round_trip_udf(text_or_empty())).select(
        "*", "both.*"
    )
    return passthrough.restored(
        _with_token_count(df), "token_ids", "n_tokens", "decoded"
    )


def _with_token_count(df: DataFrame) -> DataFrame:
    return df.withColumn("n_tokens", (length("token_ids") / ID_BYTES).cast("long"))
