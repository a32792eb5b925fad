"""Text column expressions shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    struct,
    translate,
    when,
    xxhash64,
)

# Word delimiters: the same six characters as \s in Spark's regular expressions.
WHITESPACE = " \t\n\x0b\x0c\r"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(r"\S+")).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster, but is equivalent only for ASCII text."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def document_key() -> Column:
    """Build a document join key that works even if ``doc_id`` is null or shared by two texts."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))
