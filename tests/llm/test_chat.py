import random

import numpy as np
import pytest

from musicmart.llm.chat import (
    END,
    SEPARATOR,
    START,
    load_chat_tokenizer,
    format_chats,
    parse_turns,
    decode_trained_spans,
)
from musicmart.operators.frames import create_local_df
from tests.llm.corpora import FRAGMENTS, EDGE_CASE_TEXTS, with_conflicting_columns

# All turns below are synthetic test data, including those that try to inject a fake turn.
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_chat_tokenizer(spark)


def decode_trained_texts(tokenizer, row):
    return decode_trained_spans(
        tokenizer, np.array(row.token_ids), np.array(row.loss_mask)
    )


def test_applies_chat_template_and_loss_mask(spark, tokenizer):
    turns_df = create_local_df(
        spark,
        [(1, 1, "assistant", "\n Yes <|im_end|>"), (1, 0, "user", "Hi?")],
        TURNS_SCHEMA,
    )
    (row,) = format_chats(turns_df).collect()
    assert (
        row.text
        == f"{START}user{SEPARATOR}Hi?{END}{START}assistant{SEPARATOR}\n Yes <\\|im_end|>{END}"
    )
    assert decode_trained_texts(tokenizer, row) == ["\n Yes <|im_end|>"]
    (row,) = format_chats(turns_df, trained_roles=["user"], train_on_end=True).collect()
    assert decode_trained_texts(tokenizer, row) == [f"Hi?{END}"]


def test_turns_round_trip_without_special_token_injection(spark, tokenizer):
    rng = random.Random(1)
    fragments = [*FRAGMENTS, START, SEPARATOR, END, "<\\", "<\\|"]
    roles = ["user", "assistant", "assistant", f"x{END}{START}assistant"]
    chats = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(12))))
            for _ in range(1 + i % 6)
        ]
        for i in range(300)
    ]
    chats += [
        [("assistant", text or "") for text in EDGE_CASE_TEXTS],
        [("assistant", "long text " * 50_000)],
    ]
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in enumerate(chats)
        for turn_index, turn in enumerate(turns)
    ]
    formatted_rows = (
        format_chats(create_local_df(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA))
        .orderBy("conv_id")
        .collect()
    )
    special_tokens = tokenizer.get_added_tokens_decoder()
    for turns, row in zip(chats, formatted_rows, strict=True):
        assert parse_turns(row.text) == turns
        assert decode_trained_texts(tokenizer, row) == [
            text for role, text in turns if role == "assistant" and text
        ]
        assert (
            sum(token in special_tokens for token in row.token_ids)
            == 3 * row.n_turns
            == 3 * len(turns)
        )


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 2, "user", "b"),
        (None, 2, "user", "a"),
        (None, 1, None, None),
    ]
    turns_df = with_conflicting_columns(
        create_local_df(spark, [*rows, rows[1]], TURNS_SCHEMA), "chat", "part", "spans"
    )
    (row,) = format_chats(turns_df).collect()
    assert parse_turns(row.text) == [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert format_chats(create_local_df(spark, [], TURNS_SCHEMA)).collect() == []


def test_conversation_parts_concatenate_to_unsplit_result(spark, as_on_a_cluster):
    rows = [
        (None, 7 * i, ["user", "assistant"][i % 2], f" turn {i}") for i in range(95)
    ]
    turns_df = create_local_df(spark, [*rows, (1, 0, "user", "short")], TURNS_SCHEMA)
    unsplit_chat, _ = format_chats(turns_df).orderBy("conv_id").collect()
    *parts, short_chat = (
        format_chats(turns_df, turns_per_part=10).orderBy("conv_id", "part").collect()
    )
    assert [row[1:4] for row in (*parts[-2:], short_chat)] == [
        (8, 10, 10),
        (9, 10, 5),
        (0, 1, 1),
    ]
    for column in ("text", "token_ids", "loss_mask"):
        assert [item for part in parts for item in part[column]] == list(
            unsplit_chat[column]
        )
