from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from musicmart.llm import sentence_pieces
from musicmart.llm.arrays import GOLDEN_RATIO, mix
from musicmart.llm.queries import piece_encodings
from musicmart.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from musicmart.llm.vocabularies import SENTENCEPIECE_FILE
from musicmart.operators.frames import create_local_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    read_table_rows,
    get_tokenizer_path,
    edge_case_text_strategy,
    with_conflicting_columns,
)

unspaced_text_strategy = st.lists(
    st.sampled_from(["the", "a", "re", "in", "tion"]), min_size=25, max_size=60
).map("".join)
batches = st.lists(
    edge_case_text_strategy | unspaced_text_strategy, min_size=1, max_size=4
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(get_tokenizer_path(SENTENCEPIECE_FILE))
    )


@pytest.fixture(scope="module")
def model():
    return PieceModel(get_tokenizer_path(SENTENCEPIECE_FILE).read_bytes())


def reference_bpe_encode(tokenizer, text, key, dropout):
    """Encode the whole text by repeatedly applying the highest-scoring BPE merge not skipped by dropout."""
    normalized = text and f" {text}".replace(" ", "▁")
    boundaries = list(range(len(normalized) + 1))
    while True:
        merges = [
            (a, b, tokenizer.piece_to_id(normalized[a:c]))
            for a, b, c in zip(boundaries, boundaries[1:], boundaries[2:])
        ]
        candidates = [
            (-tokenizer.get_score(piece), boundary)
            for start, boundary, piece in merges
            if not (tokenizer.is_unknown(piece) or tokenizer.is_control(piece))
            and mix((key + start) * GOLDEN_RATIO + piece) / 2**64 >= dropout
        ]
        if not candidates:
            break
        boundaries.remove(min(candidates)[1])
    for piece in (
        normalized[start:end] for start, end in zip(boundaries, boundaries[1:])
    ):
        in_vocab = not tokenizer.is_unknown(tokenizer.piece_to_id(piece))
        yield from tokenizer.piece_to_id(
            [piece] if in_vocab else [f"<0x{byte:02X}>" for byte in piece.encode()]
        )


@given(texts=batches)
def test_token_ids_match_sentencepiece_without_dropout(model, library, texts):
    texts = [text.replace("▁", " ") for text in texts]
    assert model.encode(
        pa.array(texts), np.arange(len(texts)), 0
    ).to_pylist() == library.encode(texts)


@given(
    texts=batches,
    key=st.integers(-(2**63), 2**63 - 1),
    dropout=st.sampled_from([0.1, 0.5, 1]),
)
def test_dropout_matches_reference_implementation(model, library, texts, key, dropout):
    texts = [text.replace("▁", " ").replace("\x00", "") for text in texts]
    expected = [
        list(reference_bpe_encode(library, text, key, dropout)) for text in texts
    ]
    assert (
        model.encode(pa.array(texts), np.full(len(texts), key), dropout).to_pylist()
        == expected
    )


@given(texts=batches, dropout=st.sampled_from([0, 0.1, 1]))
def test_encode_decode_round_trip(model, texts, dropout):
    token_ids = model.encode(pa.array(texts), np.arange(len(texts)), dropout)
    assert model.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@given(text=edge_case_text_strategy | unspaced_text_strategy)
def test_slice_size_does_not_affect_token_ids(model, text):
    expected = model.encode(pa.array([text]), np.array([7]), 0.2)
    with patch.object(sentence_pieces, "_SLICE_SIZE", 20):
        assert model.encode(pa.array([text]), np.array([7]), 0.2) == expected


def test_sentencepiece_decodes_corpus_encoded_with_dropout(spark, corpus, library):
    texts = [
        text
        for _, text in sorted(
            (row["doc_id"], row["text"]) for row in read_table_rows(corpus, "documents")
        )
    ]
    _, token_ids, counts, lossless = zip(
        *collect_sorted_rows(piece_encodings(spark, corpus))
    )
    assert library.decode(list(token_ids)) == texts and all(lossless)
    assert (
        sum(counts)
        == sum(map(len, token_ids))
        > 1.02 * sum(map(len, library.encode(texts)))
    )


def test_segmentation_depends_on_seed_and_doc_id_not_partitioning(spark):
    docs = create_documents_df(
        spark, ["internationalization of the considerations " * 20] * 6
    )
    baseline = collect_sorted_rows(encode_pieces(docs))
    assert (
        baseline
        == collect_sorted_rows(encode_pieces(docs.repartition(1)))
        != collect_sorted_rows(encode_pieces(docs, seed=1))
    )
    assert len({tuple(row[2]) for row in baseline}) == 6


def test_edge_case_rows_round_trip(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a" * 100_000, "many words " * 100_000]),
        (None, "twice"),
        (None, "twice"),
    ]
    encoded_df = encode_pieces(
        with_conflicting_columns(
            create_documents_df(spark, rows), "result", "token_ids"
        )
    )
    decoded_df = decode_pieces(encoded_df.drop("text"))
    assert collect_sorted_rows(
        decoded_df.select("doc_id", "text", "lossless")
    ) == collect_sorted_rows((doc_id, text or "", True) for doc_id, text in rows)
    assert_columns_preserved(decoded_df, "result")
    assert decode_pieces(encode_pieces(create_documents_df(spark, []))).collect() == []


def test_decode_handles_null_control_and_invalid_ids(spark, library):
    (word_id,) = library.encode("word")
    token_id_lists = [
        None,
        [],
        [library.bos_id(), word_id, None, library.eos_id()],
        [-5, 10**6],
        [library.piece_to_id("<0xFF>")],
    ]
    decoded_df = decode_pieces(
        create_local_df(
            spark, enumerate(token_id_lists), "id int, token_ids array<int>"
        )
    )
    assert [row[1] for row in collect_sorted_rows(decoded_df.drop("token_ids"))] == [
        None,
        "",
        "word",
        "��",
        "�",
    ]
