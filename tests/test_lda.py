import random

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import SparseVector

from musicmart.models import lda
from musicmart.models.topics import review_topics
from musicmart.storage.scratch import checkpoint
from tests.builders import write_feeds, review, review_doc
from tests.stages import count_executed_stages


def test_each_iteration_makes_one_pass_over_reviews(spark, tmp_path):
    folder = write_feeds(
        tmp_path,
        review_docs=[
            review_doc(track, 1, [review(f"fine {track}")]) for track in "abc"
        ],
    )
    short_run_stages, long_run_stages = (
        count_executed_stages(
            spark, lambda: review_topics(spark, folder, iterations=n, features=64)
        )
        for n in (1, 9)
    )
    assert 0 < long_run_stages - short_run_stages <= 2 * 8


def test_fit_lda_matches_spark_ml(spark, monkeypatch):
    monkeypatch.setattr(lda, "WORDS_PER_BLOCK", 20)
    monkeypatch.setattr(lda, "_ITERATIONS_PER_CHECKPOINT", 2)
    rng = random.Random(1)
    term_weights = [
        {term: rng.uniform(0.1, 5) for term in rng.sample(range(0, 60, 2), 1 + n % 9)}
        for n in range(40)
    ]
    vectors_rdd = spark.sparkContext.parallelize(
        [(SparseVector(60, weights),) for weights in term_weights], 3
    )
    documents_df = checkpoint(vectors_rdd.toDF(["features"]))
    used_term_mask = np.isin(
        np.arange(60), [term for weights in term_weights for term in weights]
    )

    actual = lda.fit_lda(
        documents_df,
        used_term_mask,
        3,
        seed=-7,
        iterations=5,
        doc_concentration=1.05,
        topic_concentration=1.1,
    )
    spark_lda = LDA(
        optimizer="em",
        k=3,
        seed=-7,
        maxIter=5,
        docConcentration=[1.05],
        topicConcentration=1.1,
    )
    expected = spark_lda.fit(documents_df).toLocal()
    np.testing.assert_allclose(
        actual.topicsMatrix().toArray(), expected.topicsMatrix().toArray(), rtol=1e-9
    )
    predictions = (
        model.transform(documents_df).collect() for model in (actual, expected)
    )
    np.testing.assert_allclose(
        *([row.topicDistribution.toArray() for row in rows] for rows in predictions),
        rtol=1e-9,
    )
