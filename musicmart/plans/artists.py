"""Artist metrics and collaboration graph analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musicmart.operators.frames import full_outer_join_all
from musicmart.operators.graph import connected_components, page_rank
from musicmart.operators.pairs import generate_member_pairs
from musicmart.operators.skew import salted_join
from musicmart.plans import measures
from musicmart.sources.tables import TableReader
from musicmart.storage.scratch import checkpoint


def artist_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return catalog, chart, listener and review metrics per artist. Shared tracks count in full for each artist."""
    tables = TableReader(spark, folder)
    regional_metrics = tables.track_chart.groupBy("track_id", "region").agg(
        F.sum("stream_count").alias("streams"), F.min("now_rank").alias("best_rank")
    )
    track_metrics = full_outer_join_all(
        ["track_id"],
        regional_metrics.groupBy("track_id").agg(
            F.sum("streams").alias("streams"), F.min("best_rank").alias("best_rank")
        ),
        measures.track_listeners(tables),
        tables.reviews.groupBy("track_id").agg(F.count("*").alias("reviews")),
    )
    artist_metrics = (
        salted_join(tables.track_artist, track_metrics, ["track_id"], "left")
        .groupBy("artist_id")
        .agg(
            F.count("*").alias("track_count"),
            F.sum("streams").alias("total_streams"),
            F.min("best_rank").alias("best_rank"),
            F.sum("listeners").alias("listeners"),
            F.sum("reviews").alias("review_count"),
        )
    )
    region_counts = (
        regional_metrics.join(tables.track_artist, "track_id")
        .groupBy("artist_id")
        .agg(F.count_distinct("region").alias("region_count"))
    )
    count_columns = [
        "track_count",
        "total_streams",
        "region_count",
        "listeners",
        "review_count",
    ]
    return (
        measures.artist_names(tables)
        .join(artist_metrics, "artist_id", "left")
        .join(region_counts, "artist_id", "left")
        .fillna(0, count_columns)
        .select(
            "artist_id",
            "artist_name",
            *count_columns[:3],
            "best_rank",
            *count_columns[3:]
        )
    )


def artist_collaborations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pair of co-credited artists with the count and total streams of their shared tracks."""
    tables = TableReader(spark, folder)
    track_streams = measures.sum_streams_by(tables.track_chart, "track_id")
    credits = salted_join(tables.track_artist, track_streams, ["track_id"], "left")
    return (
        generate_member_pairs(checkpoint(credits), "track_id", "artist_id")
        .groupBy(F.col("lesser").alias("artist_a"), F.col("greater").alias("artist_b"))
        .agg(
            F.count("*").alias("shared_tracks"),
            F.zeroifnull(F.sum("streams")).alias("shared_streams"),
        )
    )


def artist_circles(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the collaboration graph, each identified by its minimum artist ID."""
    components = connected_components(_load_credit_graph(spark, folder))
    return components.selectExpr(
        "node AS artist_id", "component AS circle_id", "size AS circle_size"
    )


def artist_influence(
    spark: SparkSession, folder: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for each collaborating artist, with edges weighted by shared tracks."""
    ranks = page_rank(_load_credit_graph(spark, folder), iterations, damping)
    return ranks.selectExpr(
        "node AS artist_id", "neighbours AS collaborators", "rank AS influence"
    )


def _load_credit_graph(spark: SparkSession, folder: str) -> DataFrame:
    return TableReader(spark, folder).track_artist.selectExpr(
        "track_id AS hub", "artist_id AS node"
    )
