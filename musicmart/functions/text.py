"""Plain text helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OUTER_WHITESPACE = r"(?U)^\s++|(?<!\s)\s++\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only ASCII spaces."""
    return F.regexp_replace(text, _OUTER_WHITESPACE, "")


def words(text: Column) -> Column:
    """Lowercase the text and tokenize it into runs of consecutive Unicode letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
