from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from musicmart.llm.fingerprints import (
    add_fingerprints,
    fingerprint,
    estimate_similarity,
    text_fingerprints,
)
from musicmart.operators.frames import create_local_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    generate_words,
    read_table_rows,
    with_conflicting_columns,
)


def generalised_jaccard(left, right):
    left = Counter(left.split())
    right = Counter(right.split())
    return (left & right).total() / (left | right).total()


def estimate_similarities(spark, pairs, **options):
    pairs_df = create_local_df(
        spark,
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        "id int, a string, b string",
    )
    estimates_df = pairs_df.select(
        "id",
        estimate_similarity(fingerprint("a", **options), fingerprint("b", **options)),
    )
    return np.array([estimate for _, estimate in collect_sorted_rows(estimates_df)])


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    pairs = [
        ("a", "a a"),
        ("a " * 3, "a " * 30),
        ("a a a b", "a b b b"),
        ("a b c", "c b a"),
        ("a b", "c d"),
    ]
    pairs += [
        (" ".join(generate_words(1, 400, 30)), " ".join(generate_words(2, length, 40)))
        for length in (50, 400, 3_000)
    ]
    exact = [generalised_jaccard(*pair) for pair in pairs]
    assert estimate_similarities(spark, pairs, samples=4_096) == pytest.approx(
        exact, abs=0.025
    )


def test_estimation_error_is_consistent_with_independent_samples(spark):
    texts = [
        [f"{seed}{word}" for word in generate_words(seed, 300, 120)]
        for seed in range(500)
    ]
    pairs = [(" ".join(words[:200]), " ".join(words[60:])) for words in texts]
    exact = np.array([generalised_jaccard(*pair) for pair in pairs])
    z_scores = (estimate_similarities(spark, pairs) - exact) / np.sqrt(
        exact * (1 - exact) / 64
    )
    assert (z_scores.mean(), z_scores.std()) == pytest.approx((0, 1), abs=0.15)


def test_bigram_terms_are_sensitive_to_word_order(spark):
    assert estimate_similarities(
        spark, [("a b c", "c b a"), ("a b c", "a\tb  c")], term_words=2
    ).tolist() == [0, 1]


def test_fingerprint_depends_only_on_text_and_seed(corpus):
    texts = pa.array(row["text"] for row in read_table_rows(corpus, "documents")[:60])
    batch_fingerprints = text_fingerprints(texts, 64, 1, seed=0).to_pylist()
    assert batch_fingerprints == [
        text_fingerprints(texts[i:][:1], 64, 1, seed=0)[0].as_py() for i in range(60)
    ]
    assert batch_fingerprints != text_fingerprints(texts, 64, 1, seed=1).to_pylist()


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, " ".join(generate_words(1, 300_000))]),
        (None, "twice"),
        (None, "twice"),
    ]
    result_df = add_fingerprints(
        with_conflicting_columns(create_documents_df(spark, rows), "fingerprint")
    )
    fingerprints = [
        value
        for _, value in collect_sorted_rows(result_df.select("doc_id", "fingerprint"))
    ]
    assert (
        fingerprints[:4] == ["0" * 256] * 4
        and fingerprints[-1] == fingerprints[-2]
        and len(set(fingerprints)) == len(rows) - 4
    )
    assert_columns_preserved(result_df)
    assert (
        result_df.select(
            estimate_similarity(F.col("fingerprint"), F.lit(None))
        ).first()[0]
        is None
    )
    assert add_fingerprints(create_documents_df(spark, [])).collect() == []
