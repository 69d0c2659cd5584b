"""Builders for small test corpora. All texts, languages, addresses and chat turns in these tests are synthetic."""

import os
import random
import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from hypothesis import strategies
from pyspark.sql import functions as F

from musicmart.operators.frames import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r",
    "a",
    "12 34",
    "no\u00a0break\u2003here",
    "🦩🦩 é\u0301 漢字 \x00",
    " a  b \n",
]
# Fragments that tokenizers treat specially, used to generate texts for property-based tests.
FRAGMENTS = [
    *"aeh1.'_<|\\ \n\t\x00\x1c\x85\u00a0\u2581é漢²🦩",
    *(
        "the",
        "ing",
        "aaaa",
        "    ",
        "----",
        "'s",
        "'re",
        "'ll",
        "'r",
        "'l",
        "<|endoftext|>",
        "<|end",
        "<s>",
    ),
]
edge_case_text_strategy = (
    strategies.lists(strategies.sampled_from(FRAGMENTS), max_size=120).map("".join)
    | strategies.text()
)


def create_documents_df(spark, texts):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs or from plain texts, which get IDs starting at 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    return create_local_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's internal columns, plus two with edge-case names."""
    return df.withColumns(
        {
            name: F.lit(f"own {name}")
            for name in ("row", "a.b", "_salt", "count", *names)
        }
    )


def assert_columns_preserved(df, *names):
    for name, values in (
        df.toArrow()
        .select(["row", "a.b", "_salt", "count", *names])
        .to_pydict()
        .items()
    ):
        assert set(values) == {f"own {name}"}


def generate_words(seed, length, vocab_size=100_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def words_of(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_table_rows(folder, table_name) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def run_duckdb_query(query, folder) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        return connection.sql(query).fetchall()


def get_tokenizer_path(name) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name
