import random
from itertools import combinations

import pytest

from musicmart.llm import jaccard_join as module
from musicmart.llm.jaccard_join import choose_bands, drop_near_duplicates, jaccard_join
from musicmart.llm.queries import NEAR_DUPLICATE_CLASSES_SQL, near_duplicate_classes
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


def brute_force_jaccard_join(texts):
    word_lists = map(words_of, texts)
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
        for words in word_lists
    ]
    class_ids, link_counts = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 5 * len(left & right) >= 4 * len(left | right):
            link_counts[i] += 1
            link_counts[j] += 1
            min_id, max_id = sorted([class_ids[i], class_ids[j]])
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return list(zip(range(len(shingle_sets)), class_ids, link_counts))


def replace_words(words, *positions):
    return " ".join(
        f"edit{position}" if position in positions else word
        for position, word in enumerate(words)
    )


@pytest.fixture
def visits(monkeypatch):
    """Record the number of text-to-block comparisons for each join in a test."""
    counts, original_visits = [], module._visits

    def record_visits(*args):
        visits_df = original_visits(*args)
        counts.append(visits_df.count())
        return visits_df

    monkeypatch.setattr(module, "_visits", record_visits)
    return counts


def test_near_duplicate_classes_match_reference_sql(spark, corpus):
    expected = run_duckdb_query(NEAR_DUPLICATE_CLASSES_SQL, corpus)
    assert sum(doc_id != class_id for doc_id, class_id, _ in expected) > 50
    assert_same_rows(near_duplicate_classes(spark, corpus), expected)


@pytest.mark.parametrize("count_links", [True, False])
def test_splitting_large_group_into_blocks_preserves_links(
    spark, as_on_a_cluster, count_links
):
    rng = random.Random(1)
    base_words = generate_words(1, 200)
    texts = [
        replace_words(base_words, *rng.sample(range(200), rng.randint(0, 5)))
        for _ in range(250)
    ]
    texts += [
        " ".join(base_words[:90] + generate_words(seed, 60)) for seed in range(2, 40)
    ]
    rng.shuffle(texts)
    expected = [
        row if count_links else row[:2] for row in brute_force_jaccard_join(texts)
    ]
    assert_same_rows(
        jaccard_join(
            create_documents_df(spark, texts), block_size=16, count_links=count_links
        ),
        expected,
    )


def test_links_thousands_of_near_duplicates_without_pairwise_comparison(spark, visits):
    template = " ".join(generate_words(1, 100))
    docs_df = create_documents_df(
        spark, [f"{template} serial{doc_id // 2}" for doc_id in range(6_000)]
    )
    assert collect_sorted_rows(jaccard_join(docs_df, block_size=32)) == [
        (doc_id, 0, 5_999) for doc_id in range(6_000)
    ]
    assert visits == [0]


def test_drops_mutually_dissimilar_near_duplicates_without_pairwise_comparison(
    spark, visits
):
    rng = random.Random(1)
    base_words = generate_words(1, 200)
    texts = [
        replace_words(base_words),
        *(replace_words(base_words, *rng.sample(range(200), 3)) for _ in range(3_000)),
    ]
    assert [link_count for _, _, link_count in brute_force_jaccard_join(texts[:3])] == [
        2,
        1,
        1,
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(create_documents_df(spark, texts), block_size=32)
    ) == [(0, texts[0])]
    assert visits == [0]


def test_handles_transitive_links_exact_threshold_edge_cases_and_oversized_texts(
    spark, monkeypatch
):
    monkeypatch.setattr(module, "_GRAMS_PER_BLOCK", 1_000)
    chain_words = generate_words(1, 300)
    long_text_words = generate_words(2, 60_000)
    texts = [
        replace_words(chain_words, *range(0, 20 * step, 5))
        for step in (7, 2, 9, 0, 4, 1, 8, 3, 6, 5)
    ]
    texts += [" ".join(generate_words(3, length)) for length in (104, 84, 67)]
    texts += [
        replace_words(long_text_words),
        replace_words(long_text_words, *range(0, 60_000, 100)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a\nb",
    ]
    expected = brute_force_jaccard_join(texts)
    assert {row[1] for row in expected[:10]} == {0} and expected[10:13] == [
        (10, 10, 1),
        (11, 10, 1),
        (12, 12, 0),
    ]
    assert_same_rows(jaccard_join(create_documents_df(spark, texts)), expected)


def test_drop_near_duplicates_handles_duplicate_rows_and_duplicate_or_null_ids(spark):
    text = replace_words(generate_words(1, 200))
    near_duplicate = replace_words(generate_words(1, 200), 9)
    expected = [
        (1, text),
        (1, text),
        (None, text),
        (5, "one text"),
        (5, "another text"),
        (6, None),
        (7, None),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*expected, (2, near_duplicate), (2, near_duplicate), (3, text)]
        ),
        "class_id",
        "version",
    )
    result_df = drop_near_duplicates(docs_df)
    assert collect_sorted_rows(
        result_df.select("doc_id", "text")
    ) == collect_sorted_rows(expected)
    assert_columns_preserved(result_df, "class_id", "version")


def test_handles_empty_table(spark):
    assert jaccard_join(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9), (1.0, 0.99)]
)
def test_choose_bands_uses_minimum_bands_for_target_recall(threshold, recall):
    bands, rows_per_band = choose_bands(threshold, recall, 128)
    assert bands * rows_per_band <= 128
    assert (
        1 - (1 - threshold**rows_per_band) ** bands
        >= recall
        > 1 - (1 - threshold**rows_per_band) ** (bands - 1)
    )


def test_choose_bands_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        choose_bands(0.1, 0.9999, 8)
