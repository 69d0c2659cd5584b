"""Dashboard datasets: streams by region, genre shares, top tracks and artists, and the denormalized extract."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musicmart.functions.dates import format_month
from musicmart.operators.frames import scalar_aggregate, full_outer_join_all
from musicmart.operators.selection import top_n, top_n_per_group
from musicmart.operators.skew import salted_join
from musicmart.plans import measures
from musicmart.sources.tables import TableReader
from musicmart.storage.scratch import checkpoint, resolve_output_folder
from musicmart.storage.table import Table

EXTRACT_SCHEMA = (
    "chart_date date, region string, track_id string, best_rank int, streams bigint, track_name string, "
    "album_id string, release_date date, listeners bigint, artist_ids array<string>, tags array<string>"
)


def streams_by_region(
    spark: SparkSession,
    folder: str,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Return total streams for each region that has a chart."""
    chart = TableReader(spark, folder).chart_between(first_date, last_date)
    return measures.sum_streams_by(chart, "region").withColumnRenamed(
        "streams", "total_streams"
    )


def stream_share_by_tag(
    spark: SparkSession,
    folder: str,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Return each genre tag's share of streams. A track counts in full under each of its tags; shares sum to 1."""
    tables = TableReader(spark, folder)
    tag_streams = measures.sum_streams_via_bridge(
        tables.chart_between(first_date, last_date), tables.tags, "tag"
    )
    share = F.try_divide("streams", scalar_aggregate(tag_streams, F.sum("streams")))
    return tag_streams.select(
        "tag", F.col("streams").alias("tag_streams"), share.alias("share")
    )


def top_ten_tracks(
    spark: SparkSession,
    folder: str,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Return the ten most streamed tracks. The name is null if a track's document has not been fetched yet."""
    tables = TableReader(spark, folder)
    track_streams = measures.sum_streams_by(
        tables.chart_between(first_date, last_date), "track_id"
    )
    return (
        top_n(track_streams, [F.desc("streams"), "track_id"], 10)
        .join(measures.track_names(tables), "track_id", "left")
        .select(
            "place", "track_id", "track_name", F.col("streams").alias("total_streams")
        )
    )


def top_ten_artists(
    spark: SparkSession,
    folder: str,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Return the ten most streamed artists. A track's streams count in full for each credited artist."""
    tables = TableReader(spark, folder)
    artist_streams = measures.sum_streams_via_bridge(
        tables.chart_between(first_date, last_date), tables.track_artist, "artist_id"
    )
    return (
        top_n(artist_streams, [F.desc("streams"), "artist_id"], 10)
        .join(measures.artist_names(tables), "artist_id", "left")
        .select(
            "place", "artist_id", "artist_name", F.col("streams").alias("total_streams")
        )
    )


def top_tracks_by_region(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """Return the most streamed tracks per region, with their share of the region's total streams."""
    tables = TableReader(spark, folder)
    track_streams = measures.sum_streams_by(tables.track_chart, "region", "track_id")
    region_totals = track_streams.groupBy("region").agg(
        F.sum("streams").alias("region_streams")
    )
    top_tracks = top_n_per_group(
        track_streams, ["region"], [F.desc("streams"), "track_id"], size
    ).join(region_totals, "region")
    return salted_join(
        top_tracks, measures.track_names(tables), ["track_id"], "left"
    ).select(
        "region",
        "place",
        "track_id",
        "track_name",
        F.col("streams").alias("total_streams"),
        F.try_divide("streams", "region_streams").alias("share"),
    )


def top_artists_by_month(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """Return the most streamed artists per month, with their streams in the previous calendar month."""
    tables = TableReader(spark, folder)
    month = F.trunc("chart_date", "month").alias("month")
    monthly_streams = checkpoint(
        measures.sum_streams_via_bridge(
            tables.track_chart, tables.track_artist, "artist_id", month
        )
    )
    previous_month_streams = monthly_streams.select(
        F.add_months("month", 1).alias("month"),
        "artist_id",
        F.col("streams").alias("previous_streams"),
    )
    return (
        top_n_per_group(
            monthly_streams, ["month"], [F.desc("streams"), "artist_id"], size
        )
        .join(previous_month_streams, ["month", "artist_id"], "left")
        .join(measures.artist_names(tables), "artist_id", "left")
        .select(
            format_month(F.col("month")).alias("chart_month"),
            "place",
            "artist_id",
            "artist_name",
            F.col("streams").alias("total_streams"),
            F.zeroifnull("previous_streams").alias("previous_streams"),
        )
    )


def streams_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate streams and distinct track counts by region and month, with subtotals for the dashboard filters."""
    track_streams = measures.sum_streams_by(
        TableReader(spark, folder).track_chart,
        "region",
        measures.chart_month(),
        "track_id",
    )
    grain = F.get(
        F.lit(["region_month", "region", "month", "total"]), F.grouping_id().cast("int")
    )
    return (
        track_streams.cube("region", "chart_month")
        .agg(
            grain.alias("grain"),
            F.sum("streams").alias("total_streams"),
            F.count_distinct("track_id").alias("track_count"),
        )
        .select("grain", "region", "chart_month", "total_streams", "track_count")
        .fillna("ALL")
    )


def dashboard_extract(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard's wide table of chart entries enriched with track attributes, partitioned by date."""
    tables = TableReader(spark, input_dir)
    entries = tables.track_chart.groupBy("chart_date", "region", "track_id").agg(
        F.min("now_rank").alias("best_rank"), F.sum("stream_count").alias("streams")
    )
    enriched_entries = salted_join(
        entries, _track_details(tables), ["track_id"], "left"
    ).withColumns(
        {name: F.coalesce(name, F.array()) for name in ("artist_ids", "tags")}
    )
    extract = Table(
        resolve_output_folder(spark, output_dir) / "marts/dashboard",
        EXTRACT_SCHEMA,
        partition_by="chart_date",
    )
    extract.replace(enriched_entries)
    return extract.read()


def _track_details(tables: TableReader) -> DataFrame:
    """Return one row per track with all attributes for the extract, so the chart is joined only once."""

    def collect_per_track(bridge_df: DataFrame, column: str, alias: str) -> DataFrame:
        return bridge_df.groupBy("track_id").agg(
            F.sort_array(F.collect_list(column)).alias(alias)
        )

    version = F.min(F.struct(F.col("name").alias("track_name"), "album_id"))
    release_dates = tables.album.groupBy("album_id").agg(
        F.min("release_date").alias("release_date")
    )
    tracks = (
        tables.track.groupBy("track_id")
        .agg(version.alias("version"))
        .select("track_id", "version.*")
    )
    return full_outer_join_all(
        ["track_id"],
        salted_join(tracks, release_dates, ["album_id"], "left"),
        measures.track_listeners(tables),
        collect_per_track(tables.track_artist, "artist_id", "artist_ids"),
        collect_per_track(tables.tags, "tag", "tags"),
    )
