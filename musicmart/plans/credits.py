"""Warehouse queries for track-artist credits, used as input to page scraping.

A credit is included only if both its track and artist are loaded. Renamed tracks and artists appear under every name.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musicmart.functions import urls
from musicmart.functions.dates import format_minute
from musicmart.plans.measures import review_watermarks
from musicmart.schemas import ARTIST, REVIEWS, TRACK, TRACK_ARTIST
from musicmart.sources import documents
from musicmart.sources.tables import TableReader

CREDITS_QUERY = """
    SELECT DISTINCT track_id, track.name AS track, artist.name AS artist
    FROM track_artist
    JOIN artist USING (artist_id)
    JOIN track USING (track_id)
"""


def query_warehouse(
    spark: SparkSession,
    folder: str,
    query: str,
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run SQL against the eight warehouse tables, binding ``args`` to the query's ``:name`` parameter markers."""
    TableReader(spark, folder).create_views()
    return spark.sql(query, args and dict(args))


def track_artist_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each track with the name of each credited artist."""
    TableReader(spark, folder).create_views([TRACK, ARTIST, TRACK_ARTIST])
    return spark.sql(CREDITS_QUERY)


def credited_track_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct names of tracks with a known artist."""
    return (
        _credited_tracks(TableReader(spark, folder))
        .select(F.col("name").alias("track"))
        .distinct()
    )


def credited_track_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct IDs of tracks with a known artist."""
    return _credited_tracks(TableReader(spark, folder)).select("track_id").distinct()


def credited_artist_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct names of artists credited on a known track."""
    tables = TableReader(spark, folder)
    credited_ids = (
        tables.track_artist.join(tables.track, "track_id", "left_semi")
        .select("artist_id")
        .distinct()
    )
    return (
        tables.artist.join(credited_ids, "artist_id", "left_semi")
        .select(F.col("name").alias("artist"))
        .distinct()
    )


def latest_review_per_track(spark: SparkSession, folder: str) -> DataFrame:
    """Return each track's latest loaded review timestamp, to the minute, as the watermark for the next scrape."""
    return _latest_review_dates(TableReader(spark, folder))


def credits_with_latest_review(spark: SparkSession, folder: str) -> DataFrame:
    """Return reviewed tracks with their names, artists and latest review timestamp, to the minute."""
    return _reviewed_credits(TableReader(spark, folder)).distinct()


def review_refresh_targets(
    spark: SparkSession, folder: str, site: str = urls.PAGE_BASE_URL
) -> DataFrame:
    """Map each review URL to one track and its review watermark, so scraping can stop at already loaded reviews.

    If several tracks share a URL, the maximum track ID is used.
    """
    page_url = urls.track_page_url(
        urls.spaces_to_plus(F.col("artist")), urls.spaces_to_plus(F.col("track")), site
    )
    return (
        _reviewed_credits(TableReader(spark, folder))
        .groupBy(urls.review_url(page_url).alias("review_url"))
        .agg(
            F.max("track_id").alias("track_id"),
            F.max_by("max_review_date", "track_id").alias("max_review_date"),
        )
    )


def get_credits_with_names(tables: TableReader) -> DataFrame:
    """Return ``track_id``, ``track`` and ``artist`` for each credit. The result may contain duplicates."""
    artists = (
        tables.with_repeats(ARTIST)
        .select("artist_id", F.col("name").alias("artist"))
        .distinct()
    )
    tracks = (
        tables.with_repeats(TRACK)
        .select("track_id", F.col("name").alias("track"))
        .distinct()
    )
    return (
        tables.track_artist.join(artists, "artist_id")
        .join(tracks, "track_id")
        .select("track_id", "track", "artist")
    )


def _credited_tracks(tables: TableReader) -> DataFrame:
    credited_ids = (
        tables.track_artist.join(tables.artist, "artist_id", "left_semi")
        .select("track_id")
        .distinct()
    )
    return tables.track.join(credited_ids, "track_id", "left_semi")


def _latest_review_dates(tables: TableReader) -> DataFrame:
    if tables.is_loaded(REVIEWS):
        watermarks = review_watermarks(tables.reviews)
    else:
        watermarks = documents.get_review_watermarks(tables.feeds.read(REVIEWS.feed))
    return watermarks.select(
        "track_id", format_minute(F.col("mark")).alias("max_review_date")
    )


def _reviewed_credits(tables: TableReader) -> DataFrame:
    return get_credits_with_names(tables).join(_latest_review_dates(tables), "track_id")
