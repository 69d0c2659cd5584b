"""Count tokens without materializing them, by running a transducer over chunks and combining them with a prefix scan.

A chunk's state map gives the exit state and token count for each possible entry state. These maps compose
associatively (Mytkowicz et al., "Data-parallel finite-state machines", 2014).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from musicmart.llm.arrays import get_string_buffers, counts_to_offsets
from musicmart.llm.batches import apply_text_udf, broadcast_value
from musicmart.llm.transducer import END_OF_TEXT, START, Transducer
from musicmart.llm.vocabularies import BYTE_PAIR_FILE, read_vocabulary

# Use a prime size so that chunks of periodic text start at every offset within the period.
_CHUNK_BYTES = 127
_CHUNKS_PER_SCAN = 8_300
_LOOK_BACK_BYTES = 16
_NO_STATE = -1


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the number of tokens the ``tokenizers`` library would produce for each ``text``.

    ``tokenizer_path`` points to a byte-level BPE tokenizer in that library's JSON format. No BOS or EOS tokens are
    added, and a special token's string within a text counts as that token. Null and empty texts have 0 tokens,
    duplicate rows are each counted, and empty input gives empty output. Texts are never truncated, and no shuffle is
    needed. Other columns pass through; an existing ``n_tokens`` column is replaced.
    """
    spark = docs.sparkSession
    get_fst = broadcast_value(
        spark, Transducer(read_vocabulary(spark, tokenizer_path, BYTE_PAIR_FILE))
    )
    return docs.withColumn(
        "n_tokens",
        apply_text_udf(
            lambda texts: pa.array(count_batch_tokens(get_fst(), texts)), "long", "text"
        ),
    )


def count_batch_tokens(fst: Transducer, texts: pa.Array) -> np.ndarray:
    """Count tokens per text in a single stream, padding each to a chunk boundary with at least one ``END_OF_TEXT``."""
    data, offsets = get_string_buffers(texts)
    chunk_offsets = counts_to_offsets(np.diff(offsets) // _CHUNK_BYTES + 1)
    stream = np.full(chunk_offsets[-1] * _CHUNK_BYTES, END_OF_TEXT, np.uint8)
    for stream_offset, start, end in zip(
        chunk_offsets * _CHUNK_BYTES, offsets, offsets[1:]
    ):
        stream[stream_offset : stream_offset + end - start] = data[start:end]

    chunks = stream.reshape(-1, _CHUNK_BYTES)
    totals = [np.zeros(1, np.int64)]
    state = START
    for scan_start in range(0, len(chunks), _CHUNKS_PER_SCAN):
        columns = chunks[scan_start : scan_start + _CHUNKS_PER_SCAN].T.copy()
        entries, exits, counts = _build_state_maps(fst, columns, fst.resume(state))
        _compose_prefixes(exits, counts)
        state = entries[-1, exits[-1, 0]]
        totals.append(totals[-1][-1] + counts[:, 0])
    return np.diff(np.concatenate(totals)[chunk_offsets])


def _build_state_maps(
    fst: Transducer, chunks: np.ndarray, state: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return entry states, exits (as indices into the next row's entries) and token counts, with a row per chunk.

    Each map covers only candidate entry states. The first is predicted from the bytes preceding the chunk, which is
    almost always correct because the transducer resynchronizes quickly. Exit states missing from the next chunk's
    entries are added until a fixed point is reached.
    """
    num_chunks = chunks.shape[1]
    predicted_states, _ = fst.run(
        chunks[-_LOOK_BACK_BYTES:], np.full(num_chunks, START)
    )
    entries = np.concatenate([[state], predicted_states])[:, None]
    exits, counts = np.zeros((2, num_chunks, 1), np.int64)
    rows = np.arange(num_chunks)
    cols = np.zeros(num_chunks, np.int64)
    while len(rows):
        exit_states, counts[rows, cols] = fst.run(
            chunks.take(rows, axis=1), entries[rows, cols]
        )
        if (entries[:, -1] != _NO_STATE).any():
            entries = np.pad(entries, [(0, 0), (0, 1)], constant_values=_NO_STATE)
            exits, counts = np.pad([exits, counts], [(0, 0), (0, 0), (0, 1)])
        existing = entries[rows + 1]
        next_cols = exits[rows, cols] = (
            (existing == exit_states[:, None]) | (existing == _NO_STATE)
        ).argmax(axis=1)
        is_new = (entries[rows + 1, next_cols] == _NO_STATE) & (rows + 1 < num_chunks)
        entries[rows + 1, next_cols] = exit_states
        rows, cols = rows[is_new] + 1, next_cols[is_new]
    return entries, exits, counts


def _compose_prefixes(exits: np.ndarray, counts: np.ndarray) -> None:
    """Compose the chunks' state maps in place with an inclusive prefix scan (Hillis and Steele, 1986)."""
    step = 1
    while step < len(exits):
        counts[step:] = counts[:-step] + np.take_along_axis(
            counts[step:], exits[:-step], axis=1
        )
        exits[step:] = np.take_along_axis(exits[step:], exits[:-step], axis=1)
        step *= 2
