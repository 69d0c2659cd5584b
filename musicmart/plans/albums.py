"""Report streams by album and time since release. A track with several albums is attributed to the lowest album id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musicmart.operators.skew import salted_join
from musicmart.plans import measures
from musicmart.sources.tables import TableReader


def album_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each album's charted track count, total streams, and its top track's share of those streams."""
    tables = TableReader(spark, folder)
    albums = tables.album.groupBy("album_id").agg(
        F.min("name").alias("album_name"), F.min("release_date").alias("release_date")
    )
    chart_stats = (
        measures.sum_streams_by(tables.track_chart, "track_id")
        .join(_track_albums(tables), "track_id")
        .groupBy("album_id")
        .agg(
            F.count("*").alias("charted_tracks"),
            F.sum("streams").alias("total_streams"),
            F.min_by("track_id", F.struct(-F.col("streams"), "track_id")).alias(
                "top_track_id"
            ),
            F.try_divide(F.max("streams"), F.sum("streams")).alias("top_track_share"),
        )
    )
    return albums.join(chart_stats, "album_id", "left").fillna(
        0, ["charted_tracks", "total_streams"]
    )


def release_age_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate streams by album type and whole weeks since release, for albums with a day-precision release date."""
    tables = TableReader(spark, folder)
    releases = (
        tables.album.filter("release_date_precision = 'day'")
        .groupBy("album_id")
        .agg(F.min(F.struct("release_date", "album_type")).alias("release"))
    )
    age_weeks = F.floor(F.datediff("chart_date", "release.release_date") / 7).cast(
        "int"
    )
    return (
        measures.sum_streams_by(tables.track_chart, "track_id", "chart_date")
        .join(salted_join(_track_albums(tables), releases, ["album_id"]), "track_id")
        .groupBy("release.album_type", age_weeks.alias("age_weeks"))
        .agg(
            F.sum("streams").alias("total_streams"),
            F.count_distinct("track_id").alias("track_count"),
        )
        .withColumn("streams_per_track", F.expr("total_streams / track_count"))
    )


def _track_albums(tables: TableReader) -> DataFrame:
    return tables.track.groupBy("track_id").agg(F.min("album_id").alias("album_id"))
