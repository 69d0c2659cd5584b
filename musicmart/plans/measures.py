"""Aggregates shared by several reports.

The tables keep every version of a row, so each is reduced to one row per key before it is joined. Pre-aggregating also
shrinks the chart data, including its most skewed track key, before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musicmart.functions.dates import format_month, week_start
from musicmart.schemas import ARTIST, INFORMATION, TRACK
from musicmart.sources.tables import TableReader


def chart_week() -> Column:
    return week_start(F.col("chart_date")).alias("week_start")


def chart_month() -> Column:
    return format_month(F.col("chart_date")).alias("chart_month")


def sum_streams_by(chart: DataFrame, *keys: Column | str) -> DataFrame:
    """Return total ``streams`` for the chart rows, grouped by ``keys``."""
    return chart.groupBy(*keys).agg(F.sum("stream_count").alias("streams"))


def sum_streams_via_bridge(
    chart: DataFrame, bridge: DataFrame, dimension_col: str, *keys: Column | str
) -> DataFrame:
    """Return total ``streams`` by ``keys`` and tag or artist. A track counts in full for each linked tag or artist."""
    track_streams = sum_streams_by(chart, *keys, "track_id")
    key_names = track_streams.columns[: len(keys)]
    return (
        track_streams.join(bridge, "track_id")
        .groupBy(*key_names, dimension_col)
        .agg(F.sum("streams").alias("streams"))
    )


def first_entry_dates(tables: TableReader) -> DataFrame:
    """Return the first chart date for each region and track, as ``entered``."""
    return tables.chart_with_repeats.groupBy("region", "track_id").agg(
        F.min("chart_date").alias("entered")
    )


def track_names(tables: TableReader) -> DataFrame:
    """Return one ``track_name`` per track, using the lexicographically smallest if it was renamed."""
    return (
        tables.with_repeats(TRACK)
        .groupBy("track_id")
        .agg(F.min("name").alias("track_name"))
    )


def artist_names(tables: TableReader) -> DataFrame:
    """Return one ``artist_name`` per artist, using the lexicographically smallest if the artist was renamed."""
    return (
        tables.with_repeats(ARTIST)
        .groupBy("artist_id")
        .agg(F.min("name").alias("artist_name"))
    )


def track_listeners(tables: TableReader) -> DataFrame:
    """Return the maximum ``listeners`` count for each track across all scrapes."""
    return (
        tables.with_repeats(INFORMATION)
        .groupBy("track_id")
        .agg(F.max("listeners").alias("listeners"))
    )


def review_watermarks(reviews: DataFrame) -> DataFrame:
    """Return each reviewed track's latest review timestamp as ``mark``, or null if none of its reviews has a date."""
    return reviews.groupBy("track_id").agg(F.max("review_date").alias("mark"))
