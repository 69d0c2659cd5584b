import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from musicmart.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    drop_contaminated,
    find_leaks,
    smith_waterman,
)
from musicmart.llm.queries import contamination_report
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    generate_words,
    read_table_rows,
    with_conflicting_columns,
)

sequence_strategy = st.lists(st.integers(0, 3), min_size=1, max_size=20)


def reference_score(passage, item):
    best_score, row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        prev_row, row = row, [0]
        for column, passage_word in enumerate(passage):
            diagonal_score = prev_row[column] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            row.append(
                max(0, diagonal_score, prev_row[column + 1] + GAP, row[-1] + GAP)
            )
        best_score = max(best_score, *row)
    return best_score


def items(spark, texts):
    return create_documents_df(spark, texts).withColumnRenamed("doc_id", "item_id")


@given(sequence_strategy, sequence_strategy)
def test_smith_waterman_matches_reference_implementation(passage, item):
    (score,), (start,), (end,) = smith_waterman(np.array([passage]), np.array([item]))
    assert (
        score
        == reference_score(passage, item)
        == reference_score(passage[start:end], item)
    )


def test_contamination_report_matches_brute_force_alignment(spark, corpus):
    def hash_words(row):
        return [
            hash(word) for word in re.sub(r"[^\w\s]|_", "", row["text"].lower()).split()
        ]

    benchmark_items = list(map(hash_words, read_table_rows(corpus, "benchmark")))
    lengths = np.array(list(map(len, benchmark_items)))
    padded = np.array(
        [words + [0] * (lengths.max() - len(words)) for words in benchmark_items]
    )
    expected = []
    for row in read_table_rows(corpus, "documents"):
        scores, _, _ = smith_waterman(
            np.array([hash_words(row)] * len(benchmark_items)), padded
        )
        expected.append(
            (row["doc_id"], bool((scores >= np.minimum(lengths, 26)).any()))
        )
    assert 5 < sum(is_contaminated for _, is_contaminated in expected) < 100
    assert collect_sorted_rows(
        contamination_report(spark, corpus).select("doc_id", "contaminated")
    ) == sorted(expected)


@pytest.mark.parametrize("block_bytes", [8 << 20, 3_000])
def test_finds_edited_copies_with_optimal_alignment(spark, block_bytes):
    rng = random.Random(1)
    benchmark_items = [generate_words(seed, 14 + 3 * seed) for seed in range(25)]
    texts = []
    for doc_id in range(200):
        edits = (
            [[word]] * 6 + [[], ["other"], [word, "more"]]
            for word in benchmark_items[doc_id % 25]
        )
        edited_item = [word for choices in edits for word in rng.choice(choices)]
        texts.append(
            generate_words(f"a{doc_id}", doc_id % 90)
            + edited_item
            + generate_words(f"b{doc_id}", doc_id % 7)
        )
    leaks = find_leaks(
        create_documents_df(spark, map(" ".join, texts)),
        items(spark, map(" ".join, benchmark_items)),
        block_bytes=block_bytes,
    ).collect()
    scores = {
        doc_id: reference_score(words, benchmark_items[doc_id % 25])
        for doc_id, words in enumerate(texts)
    }
    expected_ids = {
        doc_id
        for doc_id, score in scores.items()
        if score >= min(len(benchmark_items[doc_id % 25]), 26)
    }
    assert {row.doc_id for row in leaks} <= expected_ids and len(leaks) >= 0.98 * len(
        expected_ids
    ) > 150
    for row in leaks:
        assert (row.item_id, row.score) == (row.doc_id % 25, scores[row.doc_id])
        assert row.score == reference_score(
            texts[row.doc_id][row.start : row.end], benchmark_items[row.item_id]
        )


def test_finds_high_frequency_item_and_ignores_short_quote(spark):
    item = generate_words(1, 30)
    texts = [
        " ".join(item[:8]),
        " ".join(sorted(item)),
        *(", ".join(item).upper() for _ in range(300)),
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, texts), items(spark, [" ".join(item)])
    )
    assert collect_sorted_rows(leaks_df.select("doc_id", "similarity")) == [
        (doc_id, 1.0) for doc_id in range(2, 302)
    ]


def test_short_item_requires_full_match(spark):
    docs_df = create_documents_df(
        spark, ["so what is the answer", "Say, what is the capital city?"]
    )
    assert collect_sorted_rows(
        find_leaks(docs_df, items(spark, ["What is the capital city"])).select("doc_id")
    ) == [(1,)]


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    item = " ".join(generate_words(1, 30))
    long_text = " ".join(generate_words(2, 300_000))
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS[:6]),
        (None, "clean"),
        (20, long_text),
        (21, "twice"),
        (21, "twice"),
    ]
    contaminated_rows = [
        (None, item),
        (20, f"{long_text} {item}"),
        (22, f"{item} {item}"),
        (22, f"{item} {item}"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, clean_rows + contaminated_rows),
        "key",
        "version",
        "score",
    )
    benchmark_df = with_conflicting_columns(
        items(spark, [*enumerate(EDGE_CASE_TEXTS[:6]), (None, item), (None, item)]),
        "shard",
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert collect_sorted_rows(
        clean_df.select("doc_id", "text")
    ) == collect_sorted_rows(clean_rows)
    assert_columns_preserved(clean_df, "key", "version", "score")
    assert collect_sorted_rows(
        find_leaks(docs_df, benchmark_df).select("doc_id", "start")
    ) == [(20, 300_000), (22, 0), (22, 0), (None, 0)]


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            create_documents_df(spark, ["some words of text"]), items(spark, [])
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, []), items(spark, ["some words of text"])
        ).count()
        == 0
    )
