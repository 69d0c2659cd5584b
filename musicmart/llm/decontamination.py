"""Detect exact or edited test items in training text, using rare n-grams as seeds and local alignment to verify them.

Words are normalized to lowercase letters and digits. Items are broadcast in blocks of bounded size, so training text is
never shuffled, and even an item that has leaked into a third of the corpus does not become a hot key.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musicmart.llm.arrays import (
    hash_ngrams,
    concat_ranges,
    find_run_starts,
    sliding_argmin,
)
from musicmart.llm.batches import (
    map_text_batches,
    split_batches,
    broadcast_value,
    slice_by_size,
    limit_arrow_batch_size,
    sanitize_text,
)
from musicmart.llm.columns import pack_rows, unpack_rows
from musicmart.llm.sharding import assign_shards, stored_size
from musicmart.llm.words import Words
from musicmart.operators.frames import broadcast_if_small, union_all
from musicmart.storage.scratch import checkpoint, reduce_output_partitions

MATCH, MISMATCH, GAP = 2, -1, -1
# An n-gram is rare if its probability under the corpus unigram frequencies is at most 1 in 2 ** 27.
_MIN_SURPRISAL_BITS = 27
# The rarest n-gram in each window of this size is always a seed, so seeds cover every part of an item.
_SEED_SPACING = 6
# Matches with fewer words than this may be coincidental, unless they cover a whole item.
_MIN_DISTINCTIVE_WORDS = 7
_CELLS_PER_STEP = 1 << 19
_LEAK_SCHEMA = "doc_id long, version long, item_id long, score long, similarity double, start long, end long"


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    ngram: int = 3,
    min_similarity: float = 0.5,
    min_score: int = 13 * MATCH,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return the best local alignment for each document and each test item (``item_id``, ``text``) it contains.

    ``score`` is the word-level Smith-Waterman score, and ``similarity`` is its ratio to the score of an exact copy. A
    match is a leak if it reaches ``min_similarity`` or ``min_score``. The latter defaults to the score of 13 matching
    words and catches partial leaks of long items. ``start`` and ``end`` are word offsets in the document, and
    ``version`` is the hash of its text. The corpus is scanned twice per ``block_bytes`` of items: once to compute word
    frequencies and once to align.

    A short item must reach the score of seven matching words or match in full. Texts that are null or have fewer than
    ``ngram`` words never match. Ties resolve to the first alignment. Duplicate documents are reported separately,
    items are deduplicated, and IDs may be null. Returns no rows if either input is empty. Long texts are searched in
    full, and other columns are ignored.
    """
    texts_df = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text"
    )
    leak_dfs = []
    for block in _iter_item_blocks(items, block_bytes):
        get_index = broadcast_value(
            docs.sparkSession,
            _SeedIndex(block, ngram, partial(_word_frequencies, texts_df)),
        )
        leak_dfs.append(
            map_text_batches(
                texts_df,
                partial(_find_batch_leaks, get_index, min_similarity, min_score),
                _LEAK_SCHEMA,
            )
        )
    return union_all(leak_dfs)


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop rows in which :func:`find_leaks` detects a test item, leaving all columns unchanged."""
    leak_keys_df = find_leaks(docs, items, **options).select(
        F.struct("doc_id", "version").alias("key")
    )
    packed_df = pack_rows(
        docs,
        key=F.struct(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.xxhash64("text").alias("version"),
        ),
    )
    return unpack_rows(
        packed_df.join(
            broadcast_if_small(
                checkpoint(reduce_output_partitions(leak_keys_df.distinct()))
            ),
            "key",
            "left_anti",
        )
    )


def smith_waterman(
    passages: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best local alignment's score, and its start and end in the passage, for each (passage, item) pair.

    Each cell packs the score into its high 32 bits and the alignment's start column into its low 32 bits, so a single
    maximum propagates both. The gap penalty is linear, so gaps within a row reduce to a cumulative maximum.
    """
    initial_cells = np.arange(passages.shape[1] + 1)
    gap_penalties = initial_cells * (GAP << 32)
    row = best = np.broadcast_to(initial_cells, (len(passages), len(initial_cells)))
    for word in items.T:
        cells = np.maximum(row + (GAP << 32), initial_cells)
        diagonal = row[:, :-1] + np.where(
            passages == word[:, None], MATCH << 32, MISMATCH << 32
        )
        np.maximum(cells[:, 1:], diagonal, out=cells[:, 1:])
        row = np.maximum.accumulate(cells - gap_penalties, axis=1) + gap_penalties
        best = np.maximum(best, row)
    ends = (best >> 32).argmax(axis=1)
    end_cells = best[np.arange(len(best)), ends]
    return end_cells >> 32, end_cells & 0xFFFFFFFF, ends


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate the items, compute their total size, then collect them in blocks of about ``block_bytes`` each."""
    items = items.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    block_count = math.ceil(
        (items.agg(F.sum(stored_size())).first()[0] or 0) / block_bytes
    )
    if block_count <= 1:
        yield items.toArrow()
    else:
        sharded_df = assign_shards(items, block_count, stored_size(), ["item_id"])
        yield from (
            sharded_df.where(F.col("shard") == shard_id).toArrow()
            for shard_id in range(block_count)
        )


def _normalize_words(texts: pa.Array) -> Words:
    return Words.of(texts).folded(r"\pL\pN")


def _word_frequencies(texts: DataFrame, hashes: np.ndarray) -> np.ndarray:
    """Return the relative corpus frequency of each of the distinct word ``hashes``, with add-one smoothing."""
    get_vocabulary = broadcast_value(texts.sparkSession, pd.Index(hashes))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(get_vocabulary()) + 1, np.int64)
        for batch in split_batches(batches):
            words = _normalize_words(batch["text"])
            indices = get_vocabulary().get_indexer(words.vocabulary_hashes)
            np.add.at(counts, indices, np.bincount(words.codes, minlength=len(indices)))
        yield pa.record_batch(
            {"word": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    limit_arrow_batch_size(texts.sparkSession)
    partial_counts_df = texts.select(sanitize_text().alias("text")).mapInArrow(
        count_words, "word long, count long"
    )
    totals = (
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")).toArrow()
    )
    # The last element counts all out-of-vocabulary words.
    counts = np.ones(len(hashes) + 1)
    counts[totals["word"].to_numpy()] += totals["count"].to_numpy()
    return counts[:-1] / counts.sum()


class _SeedIndex:
    """Inverted index from rare n-grams (seeds) to their word positions in a block of items."""

    def __init__(
        self,
        items: pa.Table,
        ngram: int,
        get_frequencies: Callable[[np.ndarray], np.ndarray],
    ):
        words = _normalize_words(items["text"].combine_chunks())
        self.ngram = ngram
        self.item_ids = items["item_id"].combine_chunks()
        self.hashes = words.hashes
        self.offsets = words.offsets
        self.lengths = words.counts

        unique_hashes, codes = np.unique(words.hashes, return_inverse=True)
        cumulative_surprisal = np.concatenate(
            [[0], np.cumsum(-np.log2(get_frequencies(unique_hashes))[codes])]
        )
        positions = np.flatnonzero(words.remaining >= ngram)
        surprisal = (
            cumulative_surprisal[positions + ngram] - cumulative_surprisal[positions]
        )
        # Pad after each item so that a sliding window never selects an n-gram from a different item.
        padded_positions = positions + words.owners[positions] * _SEED_SPACING
        rarity_ranks = np.full(len(codes) + len(items) * _SEED_SPACING, len(positions))
        rarity_ranks[padded_positions] = np.argsort(
            np.argsort(-surprisal.round(6), kind="stable")
        )
        is_window_start = (
            words.remaining[positions] >= ngram + _SEED_SPACING - 1
        ) | np.isin(positions, words.offsets)
        is_rarest = np.isin(
            padded_positions,
            sliding_argmin(rarity_ranks, _SEED_SPACING)[
                padded_positions[is_window_start]
            ],
        )
        positions = positions[is_rarest | (surprisal >= _MIN_SURPRISAL_BITS)]

        ngram_hashes = hash_ngrams(words.hashes, ngram)[positions]
        self.places = positions[np.argsort(ngram_hashes, kind="stable")]
        self.owners = words.owners[self.places]
        seeds, self.counts = np.unique(ngram_hashes, return_counts=True)
        self.seeds, self.firsts = pd.Index(seeds), np.cumsum(self.counts) - self.counts

    def passages(self, words: Words) -> Iterator[np.ndarray]:
        """Join texts to items on seeds and yield candidate passages as (text index, item index, start, end) rows.

        Each seed hit implies a start offset for its item. Offsets are bucketed by item length, and each bucket yields
        one passage, extended by half that length on both sides to allow for insertions.
        """
        seed_indices = self.seeds.get_indexer(hash_ngrams(words.hashes, self.ngram))
        hits = np.flatnonzero((seed_indices >= 0) & (words.remaining >= self.ngram))
        seed_indices = seed_indices[hits]
        for chunk in slice_by_size(self.counts[seed_indices], _CELLS_PER_STEP):
            counts = self.counts[seed_indices[chunk]]
            hit_positions = np.repeat(hits[chunk], counts)
            postings = concat_ranges(self.firsts[seed_indices[chunk]], counts)
            text_idx = np.searchsorted(words.offsets, hit_positions, "right") - 1
            item_idx = self.owners[postings]
            item_start = (hit_positions - words.offsets[text_idx]) - (
                self.places[postings] - self.offsets[item_idx]
            )
            text_idx, item_idx, bucket = np.unique(
                [text_idx, item_idx, item_start // self.lengths[item_idx]], axis=1
            )
            length = self.lengths[item_idx]
            bounds = np.clip(
                bucket * length - length // 2 + [[0], [3]] * length,
                0,
                words.counts[text_idx],
            )
            yield np.column_stack([text_idx, item_idx, *bounds])

    def align(self, words: Words, passages: np.ndarray) -> Iterator[np.ndarray]:
        """Yield alignments as (text index, item index, score, start, end) rows, batching items of similar length."""
        length_buckets = np.ceil(np.log2(self.lengths[passages[:, 1]]))
        for bucket in np.unique(length_buckets):
            bucket_passages = passages[length_buckets == bucket]
            for chunk in slice_by_size(
                3 * self.lengths[bucket_passages[:, 1]], _CELLS_PER_STEP
            ):
                text_idx, item_idx, start, end = bucket_passages[chunk].T
                score, match_start, match_end = smith_waterman(
                    _pad_sequences(
                        words.hashes,
                        words.offsets[text_idx] + start,
                        end - start,
                        filler=0,
                    ),
                    _pad_sequences(
                        self.hashes,
                        self.offsets[item_idx],
                        self.lengths[item_idx],
                        filler=1,
                    ),
                )
                yield np.column_stack(
                    [text_idx, item_idx, score, start + match_start, start + match_end]
                )


def _pad_sequences(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, filler: int
) -> np.ndarray:
    columns = np.arange(lengths.max())
    return np.where(
        columns < lengths[:, None],
        values.take(starts[:, None] + columns, mode="clip"),
        filler,
    )


def _find_batch_leaks(
    shared: Callable[[], _SeedIndex],
    min_similarity: float,
    min_score: int,
    docs: pa.RecordBatch,
) -> pa.RecordBatch:
    index = shared()
    words = _normalize_words(docs["text"])
    min_matching_words = np.maximum(
        min_similarity * index.lengths,
        np.minimum(index.lengths, _MIN_DISTINCTIVE_WORDS),
    )
    score_thresholds = np.minimum(MATCH * min_matching_words, min_score)
    alignments = (
        rows
        for passages in index.passages(words)
        for rows in index.align(words, passages)
    )
    leaks = np.concatenate(
        [
            np.empty((0, 5), np.int64),
            *(rows[rows[:, 2] >= score_thresholds[rows[:, 1]]] for rows in alignments),
        ]
    )
    text_idx, item_idx, score, start, _ = leaks.T
    order = np.lexsort([start, -score, item_idx, text_idx])
    text_idx, item_idx, score, start, end = leaks[
        order[find_run_starts(text_idx[order], item_idx[order])]
    ].T
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(text_idx),
            "version": docs["version"].take(text_idx),
            "item_id": index.item_ids.take(item_idx),
            "score": score,
            "similarity": score / (MATCH * index.lengths[item_idx]),
            "start": start,
            "end": end,
        }
    )
