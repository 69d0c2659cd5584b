"""Parse CSV from a column that holds the entire contents of a file.

The dialect uses comma delimiters, optional double quotes (escaped by doubling), LF or CRLF line endings and an optional
byte-order mark. The patterns are possessive, so they run in linear time and long fields cannot overflow the stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from musicmart.functions.values import blank_to_null

_QUOTED = r'(?:"[^"]*+")++'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"


def split_records(content: Column) -> Column:
    """Split a file into records, header first, skipping blank lines. Quoted line breaks do not end a record."""
    return F.regexp_extract_all(
        F.regexp_replace(content, "^\ufeff", ""), F.lit(_RECORD), 0
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Use :func:`field_at` to read their values."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1)


def field_at(fields: Column, index: Column | int) -> Column:
    """Return the unquoted value at a zero-based index, or null if it is empty or out of range."""
    return unquote(F.get(fields, index))


def unquote(field: Column) -> Column:
    """Remove CSV quoting from a field. Empty values become null."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return blank_to_null(
        F.when(F.like(field, F.lit('"%"')), unescaped).otherwise(field)
    )
