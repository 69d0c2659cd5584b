"""Parse text scraped from track and review pages. Unparseable input returns a default instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from musicmart.functions.dates import format_minute
from musicmart.functions.text import strip
from musicmart.functions.values import to_integer

# Page formats for counts ("1.1M"), durations ("3:45"), timestamps ("3 Mar 2024, 5:07pm", "3 Mar 5:07pm") and likes.
_COUNTER = r"^([0-9]+\.?[0-9]*|\.[0-9]+)[KM]?\z"
_COUNTER_UNITS = {"K": 1_000, "M": 1_000_000}
_DURATION = r"(?s)^([0-9]).([0-9]+)\z"
_TIME = r"(?i)^([0-9]{1,2})\s+([a-z]{3})\s+(?:((?!0000)[0-9]{4}),\s+)?(0?[1-9]|1[0-2]):([0-5]?[0-9])(?:a|(p))m\z"
_MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
_LIKES_SUFFIX = " likes"


def parse_listeners(text: Column) -> Column:
    """Parse ``1.1M``, ``432.7K`` or ``12,345`` and truncate to an integer; 0 if missing or unparseable."""
    trimmed = strip(text)
    multiplier = F.coalesce(
        *(
            F.when(trimmed.endswith(suffix), factor)
            for suffix, factor in _COUNTER_UNITS.items()
        )
    )
    normalized = F.when(
        F.isnull(multiplier), F.replace(trimmed, F.lit(","), F.lit(""))
    ).otherwise(trimmed)
    number = F.regexp_extract(normalized, _COUNTER, 1).try_cast("double")
    return F.coalesce(
        (number * F.coalesce(multiplier, F.lit(1))).try_cast("bigint"), F.lit(0)
    )


def parse_length(text: Column) -> Column:
    """Parse ``m:ss`` into seconds; null for any other format, including durations of ten minutes or more."""
    minutes, seconds = (
        to_integer(F.regexp_extract(strip(text), _DURATION, group)) for group in (1, 2)
    )
    return F.try_add(minutes * 60, seconds)


def parse_review_time(text: Column, fetched_at: Column) -> Column:
    """Parse a review's timestamp.

    A missing year defaults to the year of ``fetched_at``. Relative (``2 hours ago``), invalid and missing timestamps
    fall back to ``fetched_at`` truncated to the minute, so the result never depends on when the job runs.
    """
    day, month, year, hour, minute, pm_marker = (
        F.regexp_extract(strip(text), _TIME, group) for group in range(1, 7)
    )
    reviewed_at = F.try_make_timestamp_ntz(
        F.coalesce(to_integer(year, "int"), F.year(fetched_at)),
        F.nullifzero(F.find_in_set(F.lower(month), F.lit(",".join(_MONTHS)))),
        to_integer(day, "int"),
        to_integer(hour, "int") % 12 + F.when(pm_marker == "", 0).otherwise(12),
        to_integer(minute, "int"),
        F.lit(0),
    )
    return F.coalesce(reviewed_at, format_minute(fetched_at).cast("timestamp_ntz"))


def parse_likes(text: Column) -> Column:
    """Parse ``12 likes`` from the vote button's last line; 0 otherwise, including ``1 like`` and ``1,204 likes``."""
    last_line = strip(F.substring_index(strip(text), "\n", -1))
    number = F.left(last_line, F.length(last_line) - len(_LIKES_SUFFIX))
    return F.coalesce(to_integer(strip(number)), F.lit(0))


def clean_review(text: Column) -> Column:
    """Trim a review and replace each CR and LF with a space. Null becomes an empty string."""
    return F.coalesce(F.translate(strip(text), "\r\n", "  "), F.lit(""))
