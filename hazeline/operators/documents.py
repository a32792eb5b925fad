"""Strict parsing of JSON documents stored in a column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, from_json, get, lit, when, xxhash64

from hazeline.frames import with_column_evaluated_once

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_json_object(
    df: DataFrame, json_col: str, schema: str, output_col: str
) -> DataFrame:
    """Parse `json_col` with `schema` into `output_col`; null unless it is exactly one JSON object.

    Spark stops parsing after a document's first value and so ignores trailing garbage. The text is
    therefore parsed as the first element of an array, and is valid only if the next element is an
    appended sentinel. The sentinel contains the text's own hash, so the text cannot forge it.
    """
    sentinel = xxhash64(json_col).cast("string")
    wrapped = concat(lit("["), col(json_col), lit(',{"_seal":"'), sentinel, lit('"}]'))
    parsed = from_json(wrapped, f"array<struct<{schema}, _seal string>>", STRICT_JSON)
    items = col("_items")
    document = when(get(items, 1)["_seal"] == sentinel, get(items, 0))
    return with_column_evaluated_once(
        with_column_evaluated_once(df, "_items", parsed), output_col, document
    ).drop("_items")
