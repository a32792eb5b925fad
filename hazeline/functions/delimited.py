"""Parsing of CSV text stored in a string column.

``from_csv`` requires one schema for all rows, so it cannot handle files with differing headers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'
_QUOTED_FIELD = r'^"(?:[^"]++|"")*+"\z'


def split_lines(content: Column) -> Column:
    """Split file content into non-blank lines, stripping the byte order mark and line endings."""
    lines = split(regexp_replace(content, "^\ufeff", ""), "\r?\n")
    return F.filter(lines, lambda line: trim(line) != "")


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into untrimmed fields. Quotes are literal unless they enclose the field."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA))
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = substring(field, 2, length(field) - 2)
    unescaped = replace(unquoted, lit('""'), lit('"'))
    return when(field.rlike(_QUOTED_FIELD), unescaped).otherwise(field)
