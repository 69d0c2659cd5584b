"""Fit LDA by expectation maximisation (Asuncion et al., "On smoothing and inference for topic models", 2009).

Given the same seed and partitioning, this produces the same model as Spark's ``LDA(optimizer="em")``, which sends a
message for every word of every document in each iteration. Here documents stay in their partitions as blocks of arrays.
Only the topic-word matrix is transferred, and its size is independent of the number of documents.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.ml.clustering import LocalLDAModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from musicmart.storage.location import ManagedFolder
from musicmart.storage.scratch import get_shared_folder

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORDS_PER_BLOCK = 1 << 15
_ITERATIONS_PER_CHECKPOINT = 15


class _DocumentBlock(NamedTuple):
    """A batch of documents: their lengths, flattened word indices and weights, and topic-document matrix."""

    lengths: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    mixes: np.ndarray | None = None


def fit_lda(
    documents: DataFrame,
    feature_mask: np.ndarray,
    topics: int,
    seed: int,
    iterations: int,
    doc_concentration: float,
    topic_concentration: float,
) -> LocalLDAModel:
    """Fit LDA on non-empty sparse ``features`` vectors. ``feature_mask`` marks the features present in any document."""
    spark = documents.sparkSession
    vocabulary = np.flatnonzero(feature_mask)
    get_shared_folder(spark)
    vectors = (
        documents.select(F.unwrap_udt("features").alias("vector"))
        .select("vector.indices", "vector.values")
        .rdd
    )
    state = vectors.mapPartitionsWithIndex(partial(_start, vocabulary, topics, seed))
    counts = _aggregate_topic_counts(state)
    smoothing = topic_concentration - 1
    for iteration in range(1, iterations + 1):
        word_probs = (counts + smoothing) / (
            counts.sum(axis=1, keepdims=True) + smoothing * len(feature_mask)
        )
        broadcast_probs = spark.sparkContext.broadcast(word_probs)
        previous_state = state
        state = previous_state.mapPartitions(
            partial(_update_topic_assignments, broadcast_probs, doc_concentration - 1)
        )
        counts = _aggregate_topic_counts(
            state, checkpoint=iteration % _ITERATIONS_PER_CHECKPOINT == 0
        )
        previous_state.unpersist()
        broadcast_probs.unpersist()
    state.unpersist()

    matrix = np.zeros((topics, len(feature_mask)))
    matrix[:, vocabulary] = counts
    return _to_spark_model(spark, matrix, doc_concentration, topic_concentration)


def _aggregate_topic_counts(state: RDD, checkpoint: bool = False) -> np.ndarray:
    """Materialize and persist ``state`` for the next iteration, and sum its per-partition topic-word counts."""
    state.persist(StorageLevel.MEMORY_AND_DISK)
    if checkpoint:
        state.checkpoint()
    return state.filter(lambda item: isinstance(item, np.ndarray)).treeReduce(
        np.add, depth=3
    )


def _start(
    vocabulary: np.ndarray,
    topics: int,
    seed: int,
    partition: int,
    vectors: Iterable[Row],
) -> Iterator:
    """Randomly initialize soft topic assignments. Yield the document blocks, followed by their topic-word counts."""
    counts = np.zeros((topics, len(vocabulary)))
    rng = _JavaRandom(seed + partition)
    for batch in _batch_vectors(vectors):
        block = _DocumentBlock(
            np.array([len(vector.indices) for vector in batch]),
            np.searchsorted(
                vocabulary, np.concatenate([vector.indices for vector in batch])
            ).astype(np.int32),
            np.concatenate([vector.values for vector in batch]),
        )
        yield _allocate_word_weights(
            block, rng.draw(len(block.words) * topics).reshape(-1, topics).T, counts
        )
    yield counts


def _update_topic_assignments(
    chances: Broadcast, smoothing: float, state: Iterable
) -> Iterator:
    """Recompute soft topic assignments from the topic-word probabilities and each document's topic weights."""
    counts = np.zeros_like(chances.value)
    for block in state:
        if not isinstance(block, np.ndarray):
            scores = np.repeat(block.mixes + smoothing, block.lengths, axis=1)
            scores *= chances.value.take(block.words, axis=1)
            yield _allocate_word_weights(block, scores, counts)
    yield counts


def _allocate_word_weights(
    block: _DocumentBlock, scores: np.ndarray, counts: np.ndarray
) -> _DocumentBlock:
    """Split each word's weight across topics in proportion to ``scores`` and accumulate the result in ``counts``."""
    scores *= block.weights / scores.sum(axis=0)
    word_indices = block.words.astype(np.intp)
    for topic_counts, word_weights in zip(counts, scores):
        topic_counts += np.bincount(word_indices, word_weights, len(topic_counts))
    return block._replace(
        mixes=np.add.reduceat(scores, np.cumsum(block.lengths) - block.lengths, axis=1)
    )


def _batch_vectors(vectors: Iterable[Row]) -> Iterator[list[Row]]:
    batch, size = [], 0
    for vector in vectors:
        batch.append(vector)
        size += len(vector.indices)
        if size >= WORDS_PER_BLOCK:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


class _JavaRandom:
    """Vectorized ``java.util.Random.nextDouble``, so that a seed produces the same sequence as in Spark's LDA."""

    _FACTOR, _STEP, _MASK = 0x5DEECE66D, 11, (1 << 48) - 1

    def __init__(self, seed: int):
        self._state = (seed ^ self._FACTOR) & self._MASK

    def draw(self, count: int) -> np.ndarray:
        powers = np.cumprod(
            np.array([1, self._FACTOR], np.uint64).repeat([1, 2 * count])
        )
        states = (
            powers[1:] * self._state + np.cumsum(powers[:-1]) * self._STEP
        ) & self._MASK
        self._state = int(states[-1])
        return ((states[::2] >> 22 << 27) + (states[1::2] >> 21)) / (1 << 53)


def _to_spark_model(
    spark: SparkSession,
    matrix: np.ndarray,
    doc_concentration: float,
    topic_concentration: float,
) -> LocalLDAModel:
    """Build a ``LocalLDAModel`` from a topic-feature matrix via save and load, as it has no public constructor."""
    num_topics, num_features = matrix.shape
    data = Row(
        vocabSize=num_features,
        topicsMatrix=DenseMatrix(num_features, num_topics, matrix.ravel()),
        docConcentration=DenseVector([doc_concentration] * num_topics),
        topicConcentration=float(topic_concentration),
        gammaShape=100.0,
    )
    metadata = {
        "class": "org.apache.spark.ml.clustering.LocalLDAModel",
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": "topics",
        "paramMap": {"k": num_topics},
        "defaultParamMap": {},
    }
    folder = ManagedFolder(get_shared_folder(spark), "musicmart-model")
    try:
        model_df = spark.createDataFrame([data]).coalesce(1)
        model_df.withColumn("vocabSize", model_df.vocabSize.cast("int")).write.parquet(
            (folder.location / "data").uri
        )
        (folder.location / "metadata").write_json(metadata)
        return LocalLDAModel.load(folder.location.uri)
    finally:
        folder.remove()
