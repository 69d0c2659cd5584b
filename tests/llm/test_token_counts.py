import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from musicmart.llm import transducer
from musicmart.llm.queries import token_count_report
from musicmart.llm.token_counts import count_tokens, count_batch_tokens
from musicmart.llm.vocabularies import BYTE_PAIR_FILE
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    FRAGMENTS,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    read_table_rows,
    get_tokenizer_path,
    edge_case_text_strategy,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def by_library():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(BYTE_PAIR_FILE)))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def machine():
    return transducer.Transducer(get_tokenizer_path(BYTE_PAIR_FILE).read_bytes())


def test_report_matches_reference_tokenizer(spark, corpus, by_library):
    rows = read_table_rows(corpus, "documents")
    expected_counts = [
        (row["doc_id"], len(row["text"].encode()), by_library(row["text"]))
        for row in rows
    ]
    assert collect_sorted_rows(
        token_count_report(spark, corpus)
    ) == collect_sorted_rows((*row, row[2] > 1024) for row in expected_counts)


@settings(max_examples=300)
@given(texts=st.lists(edge_case_text_strategy, min_size=1, max_size=8))
def test_token_counts_match_reference_tokenizer(machine, by_library, texts):
    assert count_batch_tokens(machine, pa.array(texts)).tolist() == list(
        map(by_library, texts)
    )


@pytest.mark.parametrize(
    "period", ["a", "ha", " ", "\n", "-", "0", "é", "'s", "🦩", "<|endoftext|>"]
)
def test_handles_long_range_state_dependencies_across_chunks(
    machine, by_library, period
):
    texts = ["b" * prefix_length + period * 1_500 + "c" for prefix_length in range(3)]
    assert count_batch_tokens(machine, pa.array(texts)).tolist() == list(
        map(by_library, texts)
    )


def test_counts_multi_scan_text_with_transition_cache_eviction(
    machine, by_library, monkeypatch
):
    monkeypatch.setattr(transducer, "_TRANSITIONS_KEPT", 10)
    text = "".join(random.Random(1).choices(FRAGMENTS, k=450_000))
    assert count_batch_tokens(machine, pa.array([text, "and more"])).tolist() == [
        by_library(text),
        2,
    ]


def test_handles_edge_case_rows(spark, by_library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    counts_df = count_tokens(
        with_conflicting_columns(
            create_documents_df(spark, rows), "n_tokens", "input_0"
        )
    )
    assert collect_sorted_rows(
        counts_df.select("doc_id", "n_tokens")
    ) == collect_sorted_rows((doc_id, by_library(text)) for doc_id, text in rows)
    assert_columns_preserved(counts_df, "input_0")
    assert count_tokens(create_documents_df(spark, [])).collect() == []


def test_invalid_utf8_counts_as_replacement_character(spark, by_library):
    # The input is intentionally invalid UTF-8.
    corrupted_df = spark.sql("SELECT string(x'61FF62') AS text")
    assert count_tokens(corrupted_df).select("n_tokens").first()[0] == by_library("a�b")


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        transducer.Transducer(get_tokenizer_path("word_bpe_49k.json").read_bytes())
