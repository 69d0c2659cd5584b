import random

import pytest

from musicmart.llm.queries import REPEATED_PASSAGE_REPORT_SQL, repeated_passage_report
from musicmart.llm.substring_dedup import remove_repeated_passages
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    run_duckdb_query,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
    words_of,
)


def assert_matches_brute_force(spark, texts, window=20, **options):
    actual = (
        remove_repeated_passages(create_documents_df(spark, texts), window, **options)
        .orderBy("doc_id")
        .collect()
    )
    seen = set()
    for text, row in zip(texts, actual, strict=True):
        words, removed = words_of(text), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        assert words_of(row.text) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert [i for span in row.removed for i in range(*span)] == sorted(removed)
        assert not removed & {span.end for span in row.removed}
        assert removed or row.text == text


def test_report_matches_reference_sql(spark, corpus):
    expected = run_duckdb_query(REPEATED_PASSAGE_REPORT_SQL, corpus)
    assert sum(0 < n_removed < n_words for _, n_words, n_removed, _ in expected) > 20
    assert_same_rows(repeated_passage_report(spark, corpus), expected)


@pytest.mark.parametrize(
    "window, anchor, vocabulary", [(20, 8, 2), (7, 3, 4), (5, 5, 6), (4, 1, 10)]
)
def test_deduplicates_when_every_anchor_repeats(
    spark, as_on_a_cluster, window, anchor, vocabulary
):
    texts = [
        " ".join(generate_words(seed, seed % 150, vocabulary)) for seed in range(200)
    ]
    assert_matches_brute_force(spark, texts, window, anchor=anchor, group_bytes=500)


def test_deduplicates_fragments_of_widely_shared_passage(spark, as_on_a_cluster):
    rng = random.Random(1)
    passage = generate_words("shared", 90)
    texts = []
    for seed in range(300):
        fragment = passage[rng.randrange(60) :][: 15 + seed // 10]
        texts.append(
            " ".join(
                generate_words(seed, seed % 7)
                + fragment
                + generate_words(f"end{seed}", seed % 5)
            )
        )
    assert_matches_brute_force(spark, texts, group_bytes=300)


def test_handles_edge_case_periodic_and_long_texts(spark):
    words = generate_words(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 20,
        "a " * 500,
        "x y z " * 100,
        *map("\t".join, (words, words[-19:], words[-20:])),
    ]
    assert_matches_brute_force(
        spark, [*texts, " ".join(["new", *words[5_000:150_000], "é"])]
    )


def test_handles_whitespace_duplicate_rows_and_null_ids(spark):
    passage = " ".join(generate_words(1, 20))
    other_passage = " ".join(generate_words(2, 20))
    cases = [
        (None, passage, passage),
        *[(1, passage, passage)] * 2,
        *[(2, f" head\n\n{passage} tail  end\n", " head\n\ntail  end\n")] * 2,
        (3, f"title\n{passage}\n", "title"),
        (4, f" {passage} ", ""),
        (4, other_passage, other_passage),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases]),
        "version",
        "spans",
        "new",
        "n_words",
    )
    cleaned_df = remove_repeated_passages(docs)
    assert collect_sorted_rows(
        cleaned_df.select("doc_id", "text")
    ) == collect_sorted_rows((doc_id, text) for doc_id, _, text in cases)
    assert_columns_preserved(cleaned_df, "version", "spans", "new")


def test_handles_empty_table(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
