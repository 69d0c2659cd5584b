import random
from itertools import product
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from musicmart.llm.chain_crf import Posterior
from musicmart.llm.language_id import fit_language_model, identify_languages
from musicmart.llm.queries import language_predictions, read_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    read_table_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit_language_model(
        read_table(spark, corpus, "documents").filter("doc_id < 700")
    )


@pytest.fixture(scope="module")
def unseen_words(corpus):
    rows = [row for row in read_table_rows(corpus, "documents") if row["doc_id"] >= 700]
    texts = {row["lang"]: "" for row in rows}
    for row in rows:
        texts[row["lang"]] += f" {row['text']}"
    return {
        lang: [word for word in text.split() if word.isalpha()]
        for lang, text in texts.items()
    }


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    emissions = rng.normal(size=(3, 7))
    transitions = rng.normal(size=(3, 3))
    is_start = np.isin(range(7), [0, 4, 5])
    marginals = np.zeros((3, 7))
    transition_counts = np.zeros((3, 3))
    for labels in product(range(3), repeat=7):
        label_pairs = [(labels[i - 1], labels[i]) for i in np.flatnonzero(~is_start)]
        weight = np.exp(
            emissions[labels, range(7)].sum()
            + sum(transitions[pair] for pair in label_pairs)
        )
        marginals[labels, range(7)] += weight
        for pair in label_pairs:
            transition_counts[pair] += weight
    posterior = Posterior(emissions, transitions, is_start)
    total = marginals[:, 0].sum()
    assert posterior.marginals == pytest.approx(marginals / total)
    assert posterior.expected_transitions() == pytest.approx(transition_counts / total)


def test_evidence_propagates_across_long_chain():
    emissions, stay_prob = np.zeros((2, 1_001)), 0.999
    emissions[0, 500] = 100
    posterior = Posterior(
        emissions,
        np.log([[stay_prob, 1 - stay_prob], [1 - stay_prob, stay_prob]]),
        np.arange(1_001) == 0,
    )
    assert posterior.marginals[0] == pytest.approx(
        (1 + (2 * stay_prob - 1) ** abs(np.arange(1_001) - 500)) / 2
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, corpus, tmp_path
):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(corpus, "documents")
    }
    actual = collect_sorted_rows(language_predictions(spark, corpus))
    assert [row[:2] for row in actual] == [
        (doc_id, crc32(b"%d" % doc_id) % 4 == 2) for doc_id in sorted(true_labels)
    ]
    assert (
        np.mean(
            [
                lang == true_labels[doc_id]
                for doc_id, held_out, lang, _ in actual
                if held_out
            ]
        )
        >= 0.97
    )
    assert all(0 <= row[3] <= 1 for row in actual)

    corrupted_lang = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, "xx"
    ).otherwise(F.col("lang"))
    docs = read_table(spark, corpus, "documents").withColumn("lang", corrupted_lang)
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(language_predictions(spark, str(tmp_path))) == actual


def test_labels_words_in_code_switched_text(spark, model, unseen_words):
    rng, labelled_words = random.Random(1), []
    for lang in rng.choices(sorted(unseen_words), k=300):
        start = rng.randrange(len(unseen_words[lang]) - 20)
        labelled_words += [
            (word, lang)
            for word in unseen_words[lang][start : start + rng.randint(3, 20)]
        ]
    text = " ".join(word for word, _ in labelled_words)
    (row,) = identify_languages(create_documents_df(spark, [text]), model).collect()
    predictions = [
        (word, lang)
        for start, end, lang in row.lang_spans
        for word in text.encode()[start:end].decode().split()
    ]
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(predictions, labelled_words, strict=True)
            ]
        )
        >= 0.95
    )
    assert row.score < 0.5
    assert (np.diag(model.transitions) == model.transitions.max(axis=1)).all()


def test_scores_long_text_without_truncation(spark, model, unseen_words):
    text = " ".join(unseen_words["de"][:2_000] * 30 + unseen_words["fr"][:2_000] * 90)
    row = (
        identify_languages(create_documents_df(spark, [text]), model)
        .select("lang_pred", "score")
        .first()
    )
    assert tuple(row) == ("fr", pytest.approx(0.75, abs=0.03))


def test_handles_edge_case_rows(spark, model, unseen_words):
    spanish = " ".join(unseen_words["es"][:20])
    rows = [
        *enumerate([None, "", " \n", "12 + 3 🦩", "漢字"]),
        (None, spanish),
        (None, spanish),
    ]
    labelled_df = identify_languages(
        with_conflicting_columns(
            create_documents_df(spark, rows), "result", "lang", "score"
        ),
        model,
    )
    *non_alpha_rows, unknown, first, second = collect_sorted_rows(
        labelled_df.select("doc_id", "lang_pred", "score")
    )
    assert [row[1:] for row in non_alpha_rows] == [("und", 0)] * 4
    assert unknown[1] in model.languages and unknown[2] < 0.5
    assert first == second and first[1] == "es"
    assert_columns_preserved(labelled_df, "result", "lang")
    assert identify_languages(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("lang, expected", [(None, "und"), ("xx", "xx")])
def test_fit_handles_zero_or_one_language(spark, lang, expected):
    docs = create_documents_df(spark, ["some words", "123", None]).withColumn(
        "lang", F.lit(lang).cast("string")
    )
    predictions_df = identify_languages(docs, fit_language_model(docs)).select(
        "doc_id", "lang_pred"
    )
    assert collect_sorted_rows(predictions_df) == [
        (0, expected),
        (1, "und"),
        (2, "und"),
    ]


def test_fit_handles_whitespace_only_segments(spark):
    docs = create_documents_df(spark, ["a" + " " * 100_000] * 2).withColumn(
        "lang", F.col("doc_id").cast("string")
    )
    assert (
        collect_sorted_rows(
            identify_languages(docs, fit_language_model(docs)).select(
                "lang_pred", "score"
            )
        )
        == [("0", 0.5)] * 2
    )
