"""URL builders for fetching charts, catalogue entries and pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CHART_BASE_URL = "https://charts.example/charts/view/"
CATALOG_BASE_URL = "https://api.example/v1/"
CATALOG_SUFFIX = "?market=US"
PAGE_BASE_URL = "https://pages.example/music/"

# Track page URL components: the artist/track separator and the wiki and review suffixes.
TRACK_SEPARATOR = "/_/"
WIKI_SUFFIX = "/+wiki"
REVIEWS_SUFFIX = "/+shoutbox?sort=newest&page="

# Spark's url_encode uses form encoding; these replacements convert it to path encoding.
_FORM_TO_PATH = {"+": "%20", "*": "%2A", "%7E": "~", "%2F": "/"}


def percent_encode(name: Column) -> Column:
    """Encode every UTF-8 byte as ``%XX``, except ASCII letters, digits and ``_.-~/``."""
    encoded = F.url_encode(name)
    for form_encoded, path_encoded in _FORM_TO_PATH.items():
        encoded = F.replace(encoded, F.lit(form_encoded), F.lit(path_encoded))
    return encoded


def spaces_to_plus(name: Column) -> Column:
    return F.replace(name, F.lit(" "), F.lit("+"))


def chart_url(
    region: Column, chart_date: Column, base_url: str = CHART_BASE_URL
) -> Column:
    return F.concat(
        F.lit(f"{base_url}regional-"),
        region,
        F.lit("-daily/"),
        chart_date.cast("string"),
    )


def catalog_url(
    entity_type: Column, entity_id: Column, base_url: str = CATALOG_BASE_URL
) -> Column:
    return F.concat(
        F.lit(base_url), entity_type, F.lit("/"), entity_id, F.lit(CATALOG_SUFFIX)
    )


def track_page_url(
    artist: Column, track: Column, base_url: str = PAGE_BASE_URL
) -> Column:
    """Build a track's page URL. The artist and track names must already be URL-encoded."""
    return F.concat(F.lit(base_url), artist, F.lit(TRACK_SEPARATOR), track)


def wiki_url(page_url: Column) -> Column:
    return F.concat(page_url, F.lit(WIKI_SUFFIX))


def review_url(page_url: Column) -> Column:
    """Build the URL of a track's reviews, sorted newest first. The caller appends the page number."""
    return F.concat(page_url, F.lit(REVIEWS_SUFFIX))


def with_page_number(url: Column, page_number: Column) -> Column:
    """Replace the trailing page number in a review URL."""
    return F.concat(F.rtrim(url, F.lit("0123456789")), page_number.cast("string"))
