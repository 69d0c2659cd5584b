"""Format conversations as training examples with rendered text, token IDs and a loss mask."""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Iterable
from itertools import accumulate, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from musicmart.llm.arrays import to_list_array, counts_to_offsets, records
from musicmart.llm.batches import apply_text_udf, broadcast_value, sanitize_text
from musicmart.llm.vocabularies import BYTE_PAIR_FILE, read_vocabulary
from musicmart.operators.frames import broadcast_if_small, repartition_evenly
from musicmart.operators.numbering import rank_within
from musicmart.storage.scratch import checkpoint

# A turn is rendered as START role SEPARATOR text END. Each marker is a single token, so no token crosses a text boundary.
START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"
_TURN = re.compile("(.*?)".join(map(re.escape, (START, SEPARATOR, END))), re.DOTALL)


def escape(text: Column) -> Column:
    r"""Escape special tokens by inserting a backslash after each ``<`` that precedes ``|`` or ``\``."""
    return F.regexp_replace(text, r"<(?=[|\\])", r"<\\")


def unescape(text: str) -> str:
    return text.replace("<\\", "<")


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation back into its original (role, text) pairs."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def decode_trained_spans(
    tokenizer: Tokenizer, token_ids: np.ndarray, loss_mask: np.ndarray
) -> list[str]:
    """Decode and unescape each contiguous span of tokens where ``loss_mask`` is true."""
    spans = np.flatnonzero(np.diff(loss_mask, prepend=False, append=False)).reshape(
        -1, 2
    )
    return [
        unescape(
            tokenizer.decode(token_ids[start:end].tolist(), skip_special_tokens=False)
        )
        for start, end in spans
    ]


def load_chat_tokenizer(
    spark: SparkSession, tokenizer_path: str | None = None
) -> Tokenizer:
    """Load the tokenizer and register the three markers as special tokens. Missing markers get the next free IDs."""
    tokenizer = Tokenizer.from_buffer(
        read_vocabulary(spark, tokenizer_path, BYTE_PAIR_FILE)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens([START, SEPARATOR, END])
    for token in tokenizer.get_added_tokens_decoder().values():
        if token.special and "<|" not in token.content:
            raise ValueError(
                f"The special token {token.content} cannot be escaped, since it has no '<|'."
            )
    return tokenizer


def format_chats(
    turns: DataFrame,
    tokenizer_path: str | None = None,
    trained_roles: Collection[str] = ("assistant",),
    train_on_end: bool = False,
    turns_per_part: int = 1_000,
) -> DataFrame:
    """Build each conversation's text, tokens and loss mask from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each conversation is rendered in full and tokenized once. ``loss_mask`` is true for the ``token_ids`` in the texts
    of ``trained_roles``, and also for their end markers if ``train_on_end`` is set. A conversation with more than
    ``turns_per_part`` turns is split into ``n_parts`` rows, indexed by ``part``. Turns end at markers, so concatenating
    the parts reproduces the full conversation exactly. ``n_turns`` is the number of turns in a row.

    Null roles and texts are treated as empty. Turns with a null number sort last, ties are broken by role and text, and
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input returns no rows. Text is never truncated.
    """
    get_tokenizer = broadcast_value(
        turns.sparkSession, load_chat_tokenizer(turns.sparkSession, tokenizer_path)
    )
    turn = F.struct(
        F.isnull("turn"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    # Wrap the ID in a struct to make it a null-safe join and grouping key.
    turns_df = _split_long_conversations(
        turns.select(F.struct("conv_id").alias("chat"), turn.alias("turn")),
        turns_per_part,
    )

    def render_turn(turn: Column) -> Column:
        header = F.concat(F.lit(START), escape(turn["role"]), F.lit(SEPARATOR))
        text = escape(turn["text"])
        is_trained = turn["role"].isin(*trained_roles)
        spans = [
            (header, F.lit(False)),
            (text, is_trained),
            (F.lit(END), is_trained & F.lit(train_on_end)),
        ]
        return F.array(
            *(
                F.struct(text.alias("text"), flag.alias("trained"))
                for text, flag in spans
            )
        )

    rendered_df = (
        repartition_evenly(
            turns_df.select(
                F.struct("chat.conv_id", "part", "n_parts").alias("example"), "turn"
            ),
            "example",
        )
        .groupBy("example")
        .agg(
            F.count("*").alias("n_turns"),
            F.flatten(
                F.transform(F.sort_array(F.collect_list("turn")), render_turn)
            ).alias("spans"),
        )
        .withColumn("text", F.array_join("spans.text", ""))
    )
    tokens = apply_text_udf(
        lambda *columns: _encode(
            get_tokenizer(), zip(*(column.to_pylist() for column in columns))
        ),
        "struct<token_ids: array<int>, loss_mask: array<boolean>>",
        "text",
        F.transform("spans.text", lambda text: F.length(text)),
        F.col("spans.trained"),
    )
    return rendered_df.withColumn("tokens", tokens).select(
        "example.*", "n_turns", "text", "tokens.*"
    )


def _split_long_conversations(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``n_parts``. Only turns in long conversations are ranked, using a distributed sort."""
    long_chats_df = checkpoint(
        df.groupBy("chat")
        .count()
        .filter(F.col("count") > turns_per_part)
        .select("chat")
    )
    single_part_columns = {"part": F.lit(0), "n_parts": F.lit(1)}
    if long_chats_df.isEmpty():
        return df.withColumns(single_part_columns)
    long_chats_df = broadcast_if_small(long_chats_df)
    split_df = rank_within(
        df.join(long_chats_df, "chat", "left_semi"), ["chat"], ["turn"], "place"
    ).select(
        *df.columns,
        F.floor((F.col("place") - 1) / turns_per_part).cast("int").alias("part"),
        F.ceil(F.col("group_size") / turns_per_part).cast("int").alias("n_parts"),
    )
    return (
        df.join(long_chats_df, "chat", "left_anti")
        .withColumns(single_part_columns)
        .unionByName(split_df)
    )


def _encode(
    tokenizer: Tokenizer, chats: Iterable[tuple[str, list[int], list[bool]]]
) -> pa.Array:
    """Tokenize chats and build their loss masks. Each chat is a (text, span lengths, span training flags) tuple."""
    token_ids, masks = [], []
    for text, span_lengths, trained_flags in chats:
        encoding = tokenizer.encode(text, add_special_tokens=False)
        token_indices, token_to_chars = range(len(encoding)), encoding.token_to_chars
        mask = np.zeros(len(encoding), bool)
        for start, end in compress(
            pairwise(accumulate(span_lengths, initial=0)), trained_flags
        ):
            first_token = bisect_right(
                token_indices, start, key=lambda i: token_to_chars(i)[1]
            )
            mask[
                first_token : bisect_left(
                    token_indices, end, first_token, key=lambda i: token_to_chars(i)[0]
                )
            ] = True
        token_ids.append(np.array(encoding.ids, np.int32))
        masks.append(mask)
    offsets = counts_to_offsets([len(mask) for mask in masks])
    return records(
        token_ids=to_list_array(np.concatenate(token_ids), offsets),
        loss_mask=to_list_array(np.concatenate(masks), offsets),
    )
