"""Reports on review content and review activity over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musicmart.functions.dates import week_start
from musicmart.functions.text import words
from musicmart.operators.frames import scalar_aggregate
from musicmart.operators.selection import top_n_per_group
from musicmart.operators.skew import salted_join
from musicmart.plans import measures
from musicmart.sources.tables import TableReader
from musicmart.storage.scratch import checkpoint


def weekly_reviews_and_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Return each track's weekly streams, review count and likes, for every week with streams or dated reviews."""
    tables = TableReader(spark, folder)
    streams = tables.track_chart.select(
        "track_id", measures.chart_week(), "stream_count"
    )
    reviews = tables.reviews.filter(F.isnotnull("review_date")).select(
        "track_id",
        week_start(F.col("review_date").cast("date")).alias("week_start"),
        "review_date",
        "likes",
    )
    return (
        streams.unionByName(reviews, allowMissingColumns=True)
        .groupBy("track_id", "week_start")
        .agg(
            F.zeroifnull(F.sum("stream_count")).alias("streams"),
            F.count("review_date").alias("review_count"),
            F.zeroifnull(F.sum("likes")).alias("likes"),
        )
    )


def top_reviews_per_track(spark: SparkSession, folder: str, size: int = 3) -> DataFrame:
    """Return the ``size`` most liked reviews for each track, breaking ties by most recent date."""
    order_by = [F.desc_nulls_last("likes"), F.desc_nulls_last("review_date"), "review"]
    top_reviews = top_n_per_group(
        TableReader(spark, folder).reviews, ["track_id"], order_by, size
    )
    return top_reviews.select("track_id", "place", "review", "review_date", "likes")


def review_words_by_tag(spark: SparkSession, folder: str, size: int = 20) -> DataFrame:
    """Return each tag's top words by review count. ``lift`` is the ratio of a word's in-tag to overall frequency."""
    tables = TableReader(spark, folder)
    reviews = checkpoint(tables.reviews.select("track_id", "review"))
    tags = tables.tags
    # Pre-aggregate per track so that the join does not fan out every review to each of its track's tags.
    track_word_counts = (
        reviews.select(
            "track_id",
            F.explode(F.array_distinct(words(F.col("review")))).alias("word"),
        )
        .groupBy("track_id", "word")
        .count()
    )
    tag_word_counts = (
        track_word_counts.join(tags, "track_id")
        .groupBy("tag", "word")
        .agg(F.sum("count").alias("review_count"))
    )
    track_review_counts = reviews.groupBy("track_id").count()
    tag_totals = (
        track_review_counts.join(tags, "track_id")
        .groupBy("tag")
        .agg(F.sum("count").alias("of_tag"))
    )
    word_totals = track_word_counts.groupBy("word").agg(
        F.sum("count").alias("with_word")
    )
    top_words = top_n_per_group(
        tag_word_counts, ["tag"], [F.desc("review_count"), "word"], size
    ).join(tag_totals, "tag")
    lift = F.expr("review_count / of_tag") / (
        F.col("with_word") / scalar_aggregate(reviews, F.count("*"))
    )
    return salted_join(top_words, word_totals, ["word"]).select(
        "tag", "place", "word", "review_count", lift.alias("lift")
    )
