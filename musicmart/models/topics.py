"""LDA topic modelling of reviews."""

import numpy as np
from pyspark.ml.clustering import LDAModel
from pyspark.ml.feature import IDF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from musicmart.functions.dates import format_month
from musicmart.functions.text import words
from musicmart.models.lda import fit_lda
from musicmart.operators.frames import create_local_df, repartition_evenly
from musicmart.operators.skew import assign_salt, salt_count, salted_join
from musicmart.sources.tables import TableReader
from musicmart.storage.scratch import checkpoint

TOPICS_SCHEMA = "tag string, review_month string, topic_no int, top_words array<string>, weight double, review_count bigint"
WORDS_PER_TOPIC = 8
REVIEWS_PER_POOL = 30
# Document concentration, just above the optimizer's lower bound of 1, so that each pool covers few topics.
_POOL_CONCENTRATION = 1.05


def review_topics(
    spark: SparkSession,
    folder: str,
    topics: int = 10,
    seed: int = 1,
    iterations: int = 25,
    features: int = 1 << 17,
) -> DataFrame:
    """Fit LDA on the reviews and return each topic's mean weight per genre tag and month.

    Each of the ``iterations`` uses the full corpus. Words are hashed into ``features`` buckets and weighted by IDF
    instead of filtered by a stop word list, so the model is language-agnostic.

    The weights for a tag and month sum to 1. ``tag`` is null for reviews of untagged tracks, and ``review_month`` for
    undated reviews. A review with no words gets a uniform topic distribution.
    """
    tables = TableReader(spark, folder)
    reviews = checkpoint(
        repartition_evenly(tables.reviews, *tables.reviews.columns).select(
            "track_id",
            format_month(F.col("review_date")).alias("review_month"),
            F.array_distinct(words(F.col("review"))).alias("words"),
        )
    )
    pools = checkpoint(_pool_reviews(reviews.filter("size(words) > 0"), features))
    if pools.isEmpty():
        return create_local_df(spark, [], TOPICS_SCHEMA)

    # Add an empty pool to keep every IDF weight above 0, even when there is only one pool.
    empty_pool = pools.limit(1).select(
        _to_sparse_vector(F.array(), F.array(), features).alias("counts")
    )
    idf_model = IDF(inputCol="counts", outputCol="features").fit(
        pools.unionByName(empty_pool)
    )
    used_mask = np.array(idf_model.docFreq) > 0
    model = fit_lda(
        idf_model.transform(pools),
        used_mask,
        topics,
        seed,
        iterations,
        _POOL_CONCENTRATION,
        1 + 1 / features,
    )

    indices = F.sort_array(
        F.array_distinct(
            F.transform("words", lambda word: _feature_index(word, features))
        )
    )
    counts = _to_sparse_vector(
        F.col("slots"), F.array_repeat(F.lit(1), F.size("slots")), features
    )
    scored = model.transform(
        idf_model.transform(
            reviews.withColumn("slots", indices).withColumn("counts", counts)
        )
    )
    return (
        _mean_topic_weights(
            scored.withColumn("mix", vector_to_array("topicDistribution")),
            tables.tags,
            topics,
        )
        .withColumn(
            "top_words", F.get(F.lit(_get_top_topic_words(model, reviews)), "topic_no")
        )
        .select(
            "tag", "review_month", "topic_no", "top_words", "weight", "review_count"
        )
    )


def _feature_index(word: Column, features: int) -> Column:
    return assign_salt(F.lit(features), word)


def _to_sparse_vector(indices: Column, values: Column, size: int) -> Column:
    """Build a sparse ML vector from ascending indices. A JSON round trip is the only way to avoid a Python UDF."""
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    schema = StructType().add("vector", VectorUDT())
    return F.from_json(F.to_json(F.struct(vector_struct.alias("vector"))), schema)[
        "vector"
    ]


def _pool_reviews(reviews: DataFrame, features: int) -> DataFrame:
    """Pool each track's reviews into term count vectors, as one review is too short to show word co-occurrence."""
    pool_counts = reviews.groupBy("track_id").agg(
        salt_count(F.count("*"), REVIEWS_PER_POOL).alias("pools")
    )
    pooled = salted_join(reviews, pool_counts, ["track_id"]).withColumn(
        "pool", assign_salt(F.col("pools"), "words")
    )
    return (
        pooled.withColumn("word", F.explode("words"))
        .groupBy(
            "track_id", "pool", _feature_index(F.col("word"), features).alias("slot")
        )
        .count()
        .groupBy("track_id", "pool")
        .agg(F.sort_array(F.collect_list(F.struct("slot", "count"))).alias("cells"))
        .sortWithinPartitions("track_id", "pool")
        .select(
            _to_sparse_vector(
                F.col("cells.slot"), F.col("cells.count"), features
            ).alias("counts")
        )
    )


def _get_top_topic_words(model: LDAModel, reviews: DataFrame) -> list[list[str]]:
    """Return each topic's top features by frequency and exclusivity, each mapped to its most frequent word."""
    weights = model.topicsMatrix().toArray()
    relevance = (
        weights * weights / np.maximum(weights.sum(axis=1, keepdims=True), 1e-12)
    )
    top_indices = np.argsort(-relevance, axis=0)[:WORDS_PER_TOPIC].T
    word_by_index = dict(
        reviews.select(F.explode("words").alias("word"))
        .withColumn("slot", _feature_index(F.col("word"), len(weights)))
        .filter(F.col("slot").isin(top_indices.ravel().tolist()))
        .groupBy("slot")
        .agg(F.mode("word", deterministic=True))
        .collect()
    )
    return [
        [word_by_index[index] for index in topic if index in word_by_index]
        for topic in top_indices.tolist()
    ]


def _mean_topic_weights(
    scored_reviews: DataFrame, tags: DataFrame, topics: int
) -> DataFrame:
    sums = F.array(
        *(
            F.expr(f"sum(if(array_max(mix) > 0, mix[{n}], 1 / {topics:d}))")
            for n in range(topics)
        )
    )
    means = F.array(*(F.expr(f"sum(sums[{n}]) / sum(reviews)") for n in range(topics)))
    return (
        scored_reviews.groupBy("track_id", "review_month")
        .agg(F.count("*").alias("reviews"), sums.alias("sums"))
        .join(tags, "track_id", "left")
        .groupBy("tag", "review_month")
        .agg(F.sum("reviews").alias("review_count"), means.alias("means"))
        .select(
            "tag",
            "review_month",
            "review_count",
            F.posexplode("means").alias("topic_no", "weight"),
        )
    )
