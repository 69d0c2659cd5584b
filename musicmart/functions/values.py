"""Strict string conversions that return null unless the input exactly matches the expected format.

Spark's built-in casts also accept ``' 7'``, ``'+7'`` and ``'2024-05-06 x'``, so the format is validated first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_PARTIAL_DATE = r"^(?!0000)[0-9]{4}(-[0-9]{2}){0,2}\z"
_MINUTE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(F.regexp_like(text, F.lit(pattern)), text.try_cast(data_type))


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def to_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional minus sign; null if invalid or out of range for ``data_type``.

    The cast is lenient only about leading and trailing characters. Checking just those is much cheaper than a regex,
    and this runs five times per chart row.
    """
    has_valid_start = text.between("-", ":")
    has_valid_end = F.substring(text, -1, 1).between("0", "9")
    return F.when(has_valid_start & has_valid_end, text.try_cast(data_type))


def to_date(text: Column) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return _cast_if_matches(text, _DATE, "date")


def to_partial_date(text: Column) -> Column:
    """Parse a valid date in ``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd`` format. A missing month or day defaults to 01."""
    return _cast_if_matches(text, _PARTIAL_DATE, "date")


def to_minute(text: Column) -> Column:
    """Parse a valid wall-clock timestamp in ``yyyy-MM-dd HH:mm`` format."""
    return _cast_if_matches(text, _MINUTE, "timestamp_ntz")
