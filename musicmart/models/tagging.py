"""Predict a track's genre tag from its introduction and reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musicmart.functions.text import words
from musicmart.operators.skew import salted_join
from musicmart.sources.tables import TableReader
from musicmart.storage.scratch import checkpoint

# Dirichlet smoothing: the number of pseudo-words, distributed like the whole corpus, added to each tag.
SMOOTHING_WORDS = 2_000


def predict_missing_tags(
    spark: SparkSession, folder: str, label_count: int = 12
) -> DataFrame:
    """Predict one of the most frequent tags for every untagged track that has an introduction or a review.

    Tagged tracks whose id starts with a digit are held out of training and also predicted, to measure accuracy. The
    model is naive Bayes on the words in a track's texts. It is stored as a table and applied by a join, so neither the
    vocabulary nor one track's texts have to fit on a single machine.
    """
    tables = TableReader(spark, folder)
    tags = checkpoint(
        tables.tags.withColumn("held_out", F.col("track_id").rlike("^[0-9]"))
    )
    top_tags = (
        tags.filter("NOT held_out")
        .groupBy("tag")
        .count()
        .orderBy(F.desc("count"), "tag")
        .limit(label_count)
    )
    tag_counts = dict(top_tags.collect())
    label = F.when(F.col("tag").isin(*tag_counts), F.col("tag"))
    track_labels = tags.groupBy("track_id", "held_out").agg(
        F.collect_set(label).alias("labels")
    )

    texts = tables.information.selectExpr("track_id", "introduction AS text").dropna()
    texts = texts.unionByName(tables.reviews.selectExpr("track_id", "review AS text"))
    # explode_outer emits a null word for a text without letters, which keeps its track in the result.
    word = F.explode_outer(F.array_distinct(words(F.col("text"))))
    track_words = texts.select("track_id", word.alias("word")).distinct()
    examples = checkpoint(salted_join(track_words, track_labels, ["track_id"], "left"))
    to_score = examples.filter("held_out IS NOT FALSE").selectExpr(
        "track_id", "held_out IS TRUE AS held_out", "word"
    )
    if not tag_counts:
        return to_score.select(
            "track_id", "held_out", F.lit(None).cast("string").alias("predicted_tag")
        ).distinct()

    log_ratios = _word_log_likelihood_ratios(
        examples.filter("NOT held_out AND word IS NOT NULL"), list(tag_counts)
    )
    scores = [
        F.struct(
            (F.log(F.lit(count)) + F.zeroifnull(F.sum(F.get("evidence", n)))).alias(
                "score"
            ),
            F.lit(tag).alias("tag"),
        )
        for n, (tag, count) in enumerate(tag_counts.items())
    ]
    return (
        salted_join(to_score, log_ratios, ["word"], "left")
        .groupBy("track_id", "held_out")
        .agg(F.array_max(F.array(*scores))["tag"].alias("predicted_tag"))
    )


def _word_log_likelihood_ratios(
    training: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Compute each word's smoothed log-likelihood ratio per label, relative to all training tracks."""
    counts = [
        F.count_if(F.array_contains("labels", tag)).alias(f"count_{n}")
        for n, tag in enumerate(labels)
    ]
    total_words, *label_totals = training.agg(F.count("*"), *counts).first()
    frequency = F.col("count") / max(total_words, 1)
    log_ratios = (
        F.log(
            (F.col(f"count_{n}") / frequency + SMOOTHING_WORDS)
            / (total + SMOOTHING_WORDS)
        )
        for n, total in enumerate(label_totals)
    )
    word_counts = training.groupBy("word").agg(F.count("*").alias("count"), *counts)
    return word_counts.select("word", F.array(*log_ratios).alias("evidence"))
