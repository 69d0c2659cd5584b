"""Genre tag trends, regional rankings and co-occurrence. A track counts in full under each of its tags."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musicmart.operators.frames import scalar_aggregate
from musicmart.operators.pairs import generate_member_pairs
from musicmart.operators.selection import top_n_per_group
from musicmart.operators.skew import salted_join
from musicmart.plans import measures
from musicmart.sources.tables import TableReader
from musicmart.storage.scratch import checkpoint


def weekly_tag_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tag's share of weekly streams, along with its share in the previous week."""
    tables = TableReader(spark, folder)
    weekly_streams = measures.sum_streams_via_bridge(
        tables.track_chart, tables.tags, "tag", measures.chart_week()
    )
    # Safe to broadcast: one row per calendar week, regardless of data volume.
    week_totals = F.broadcast(
        weekly_streams.groupBy("week_start").agg(F.sum("streams").alias("week_streams"))
    )
    tag_window = Window.partitionBy("tag").orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(tag_window)) == 7
    )
    return (
        weekly_streams.join(week_totals, "week_start")
        .selectExpr(
            "week_start",
            "tag",
            "streams AS tag_streams",
            "try_divide(streams, week_streams) AS share",
        )
        .withColumn(
            "previous_share",
            F.when(is_consecutive_week, F.lag("share").over(tag_window)),
        )
    )


def region_top_tags(spark: SparkSession, folder: str, size: int = 5) -> DataFrame:
    """Return the top tags per region. ``lift`` is the ratio of a tag's regional share to its global share."""
    tables = TableReader(spark, folder)
    streams = checkpoint(
        measures.sum_streams_via_bridge(
            tables.track_chart, tables.tags, "tag", "region"
        )
    )
    region_totals = streams.groupBy("region").agg(
        F.sum("streams").alias("region_streams")
    )
    tag_totals = streams.groupBy("tag").agg(
        F.sum("streams").alias("streams_everywhere")
    )
    top_tags = top_n_per_group(
        streams, ["region"], [F.desc("streams"), "tag"], size
    ).join(region_totals, "region")
    regional_share = F.try_divide("streams", "region_streams")
    global_share = F.try_divide(
        "streams_everywhere", scalar_aggregate(streams, F.sum("streams"))
    )
    return salted_join(top_tags, tag_totals, ["tag"]).select(
        "region",
        "place",
        "tag",
        F.col("streams").alias("tag_streams"),
        regional_share.alias("share"),
        F.try_divide(regional_share, global_share).alias("lift"),
    )


def tag_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of tags that occur on the same tracks. ``overlap`` is the Jaccard similarity of their track sets."""
    tags = TableReader(spark, folder).tags
    tags_with_counts = salted_join(
        tags, tags.groupBy("tag").agg(F.count("*").alias("tracks")), ["tag"]
    )
    track_tags = checkpoint(
        tags_with_counts.select("track_id", F.struct("tag", "tracks").alias("tag"))
    )
    return (
        generate_member_pairs(track_tags, "track_id", "tag")
        .groupBy(
            F.col("lesser.tag").alias("tag_a"), F.col("greater.tag").alias("tag_b")
        )
        .agg(
            F.count("*").alias("shared_tracks"),
            F.expr("count(*) / (max(lesser.tracks + greater.tracks) - count(*))").alias(
                "overlap"
            ),
        )
    )
