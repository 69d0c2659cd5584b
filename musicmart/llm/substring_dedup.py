"""Substring deduplication using seed-and-extend matching.

1. Winnowing (Schleimer et al., 2003) selects an anchor in every window: the short n-gram with the smallest hash.
   Identical windows select the same anchor, and adjacent windows usually do, so only a fraction of positions is
   shuffled.
2. Documents are joined on their anchors with each anchor's source, the first document that contains it.
3. Excerpts around shared anchors are grouped by source, and each seed is extended word by word in both directions.
   Matches at least one window long are kept and merged into maximal repeats.
4. A window that does not match its anchor's source may still match a window in another document. These unmatched
   windows are compared with each other by a 128-bit hash, which makes the result exact.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musicmart.llm.arrays import (
    to_binary_array,
    hash_ngrams,
    to_list_array,
    merge_spans,
    counts_to_offsets,
    counts_to_row_indices,
    records,
    find_run_starts,
    sliding_argmin,
)
from musicmart.llm.batches import SLICE_BYTES, map_text_batches, apply_text_udf
from musicmart.llm.columns import evaluate_once, pack_rows, unpack_rows
from musicmart.llm.words import Words, WordSpans
from musicmart.operators.frames import repartition_evenly
from musicmart.operators.skew import assign_salt, salted_join, get_hot_key_salts
from musicmart.session import parallelism
from musicmart.storage.scratch import (
    ScratchTables,
    checkpoint,
    reduce_output_partitions,
    shuffles_released,
)

# The text hash (version) distinguishes different texts that share a doc_id.
_DOCUMENT_KEY = ["doc_id", "version"]
_GROUPS_PER_TASK = 4
_POSITION_SCHEMA = "doc_id long, version int, start long"
_CLEANED_SCHEMA = "struct<text: string, n_words: long, n_removed: long, removed: array<struct<start: long, end: long>>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, anchor: int = 8, group_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Remove from ``text`` every word covered by a sequence of ``window`` words that also starts at an earlier position.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same document. Words are
    compared against the original input, without normalization. Adds ``n_words``, ``n_removed`` and ``removed``, the
    maximal repeats as half-open spans of word positions. Whitespace in the remaining text is preserved. ``anchor``
    (words per seed) and ``group_bytes`` (bytes of text extended at a time) only affect performance.

    Null and empty texts are unchanged. Rows with the same id and text are treated as one document and get the same
    result; different texts that share an id are ordered by hash. Rows with a null id are neither modified nor used as
    a source. Long texts are not truncated, and empty input gives empty output. Other columns pass through regardless
    of name, except that existing columns with an output column's name are overwritten.
    """
    if not 0 < anchor <= window:
        raise ValueError("An anchor must have at least one word and fit into a window.")
    finder = _RepeatFinder(window, anchor)
    packed_df = pack_rows(
        docs, doc_id=F.col("doc_id").cast("long"), version=F.hash("text")
    )
    text = F.col("row")["text"]
    texts_df = packed_df.filter("doc_id IS NOT NULL").select(
        *_DOCUMENT_KEY, text.alias("text")
    )
    with ScratchTables(docs.sparkSession) as scratch, ScratchTables(
        docs.sparkSession, narrow=True
    ) as narrow_scratch:
        with shuffles_released(docs.sparkSession):
            anchors_df = scratch.save(
                map_text_batches(
                    texts_df.drop("version"), finder.anchors, "doc_id long, anchor long"
                )
            )
            sources_df = narrow_scratch.save(
                _find_first_occurrences(anchors_df, ["anchor"], F.col("doc_id"))
            )
            seeds_df = narrow_scratch.save(
                salted_join(anchors_df, sources_df, ["anchor"], sizes=sources_df)
                .groupBy("doc_id")
                .agg(
                    F.sort_array(F.collect_set(F.struct("anchor", "first"))).alias(
                        "seeds"
                    )
                )
            )
            excerpts_df = map_text_batches(
                texts_df.join(seeds_df, "doc_id"),
                finder.excerpts,
                f"{_POSITION_SCHEMA}, text binary, source long",
            )
            candidates_df = scratch.save(
                repartition_evenly(
                    _group_by_source(
                        scratch.save(excerpts_df), group_bytes, narrow_scratch
                    ),
                    "group",
                )
                .groupBy("group")
                .applyInArrow(
                    lambda group: finder.extend(group),
                    f"{_POSITION_SCHEMA}, end long, head long, tail long",
                )
            )
            unmatched_df = candidates_df.filter("head IS NOT NULL")
            position = F.struct(*_DOCUMENT_KEY, "start")
            first_occurrences_df = narrow_scratch.save(
                _find_first_occurrences(unmatched_df, ["head", "tail"], position)
            )
        repeats_df = (
            salted_join(
                unmatched_df,
                first_occurrences_df,
                ["head", "tail"],
                sizes=first_occurrences_df,
            )
            .filter(position != F.col("first"))
            .unionByName(candidates_df.filter("head IS NULL"), allowMissingColumns=True)
            .groupBy(*_DOCUMENT_KEY)
            .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
        )
        repeats_df = checkpoint(reduce_output_partitions(repeats_df))
    cleaned_col = apply_text_udf(_remove_spans, _CLEANED_SCHEMA, text, F.col("spans"))
    cleaned_df = packed_df.join(repeats_df, _DOCUMENT_KEY, "left").withColumn(
        "new", evaluate_once(cleaned_col)
    )
    return unpack_rows(
        cleaned_df.withColumn(
            "row", F.col("row").withField("text", F.coalesce("new.text", text))
        ),
        **{name: F.col("new")[name] for name in ("n_words", "n_removed", "removed")},
    )


def _find_first_occurrences(
    df: DataFrame, key_cols: list[str], position: Column
) -> DataFrame:
    return (
        df.groupBy(*key_cols)
        .agg(F.min(position).alias("first"), F.count("*").alias("count"))
        .filter("count > 1")
    )


def _group_by_source(
    excerpts_df: DataFrame, group_bytes: int, scratch: ScratchTables
) -> DataFrame:
    """Assign each excerpt to a ``group`` that also contains the excerpts of its source document.

    Small sources share a group. A heavily duplicated source is salted across several groups, and its own excerpts are
    replicated to each. No split is smaller than the replicated excerpts, so replication at most doubles the data size.
    """
    is_source = F.col("doc_id") == F.col("source")
    size = F.octet_length("text")
    sizes_df = scratch.save(
        excerpts_df.groupBy("source").agg(
            F.sum(F.when(is_source, size)).alias("own"), F.sum(size).alias("total")
        )
    )
    total_bytes = sizes_df.agg(F.sum("total")).first()[0] or 0
    num_groups = max(
        total_bytes // group_bytes,
        _GROUPS_PER_TASK * parallelism(excerpts_df.sparkSession),
    )
    split_counts_df = sizes_df.withColumn(
        "count",
        F.expr("total - own") / F.greatest("own", F.lit(total_bytes / num_groups)),
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salts = F.when(is_source, F.sequence(F.lit(0), num_salts - 1)).otherwise(
        F.array(assign_salt(num_salts, "doc_id", "start"))
    )
    return (
        excerpts_df.join(
            get_hot_key_salts(split_counts_df, ["source"], rows_per_salt=1),
            "source",
            "left",
        )
        .withColumn("salt", F.explode(salts))
        .select(
            *_DOCUMENT_KEY,
            "start",
            "text",
            assign_salt(F.lit(num_groups), "source", "salt").alias("group"),
        )
    )


@dataclass
class _RepeatFinder:
    window: int
    anchor: int

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend past its anchor on either side."""
        return self.window - self.anchor

    def anchors(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(docs["text"])
        positions, hashes, _, _ = self._winnow(words)
        return pa.record_batch(
            {"doc_id": docs["doc_id"].take(words.owners[positions]), "anchor": hashes}
        )

    def excerpts(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Extract the text within ``reach`` words of each seed, merging overlaps per document and source."""
        spans = WordSpans(docs["text"])
        words = spans.words()
        positions, hashes, _, _ = self._winnow(words)
        seed_hashes, seed_sources = docs["seeds"].flatten().flatten()
        matches = pc.index_in(hashes, seed_hashes)
        positions = positions[matches.is_valid().to_numpy(zero_copy_only=False)]
        sources, source_indices = np.unique(
            seed_sources.take(matches.drop_null()).to_numpy(), return_inverse=True
        )
        row_indices = words.owners[positions]
        pair_keys, starts, ends = merge_spans(
            source_indices * len(docs) + row_indices,
            np.maximum(positions - self.reach, words.offsets[row_indices]),
            np.minimum(positions + self.window, words.offsets[row_indices + 1]),
        )
        source_indices, row_indices = np.divmod(pair_keys, len(docs))
        texts = (
            spans.data[start:end].tobytes()
            for start, end in zip(spans.starts[starts], spans.ends[ends - 1])
        )
        position_cols = {
            name: docs[name].take(row_indices) for name in _DOCUMENT_KEY
        } | {"start": starts - words.offsets[row_indices]}
        return pa.record_batch(
            position_cols
            | {"text": pa.array(texts, pa.binary()), "source": sources[source_indices]}
        )

    def extend(self, excerpts: pa.Table) -> pa.Table:
        """Extend seeds into repeated spans, and also return unmatched windows with ``head`` and ``tail`` hashes."""
        words = Words.of(excerpts["text"].combine_chunks())
        doc_shifts = excerpts["start"].to_numpy() - words.offsets[:-1]
        positions, hashes, window_starts, anchor_indices = self._winnow(words)
        anchor_rows = words.owners[positions]
        context_sizes = np.minimum(
            [
                positions - words.offsets[anchor_rows],
                words.remaining[positions] - self.anchor,
            ],
            self.reach,
        )
        position_keys = [
            *(excerpts[name].to_numpy()[anchor_rows] for name in _DOCUMENT_KEY),
            positions + doc_shifts[anchor_rows],
        ]
        later, first = _pair_with_first_occurrence(
            hashes, position_keys, context_sizes.sum(axis=0)
        )

        repeat_pos, source_pos, (max_left, max_right) = (
            positions[later],
            positions[first],
            np.minimum(context_sizes[:, later], context_sizes[:, first]),
        )
        starts = repeat_pos - _count_matching_words(
            words.codes, repeat_pos - 1, source_pos - 1, max_left, -1
        )
        ends = (
            repeat_pos
            + self.anchor
            + _count_matching_words(
                words.codes,
                repeat_pos + self.anchor,
                source_pos + self.anchor,
                max_right,
                1,
            )
        )
        is_repeat = ends - starts >= self.window
        repeats = merge_spans(
            words.owners[repeat_pos[is_repeat]], starts[is_repeat], ends[is_repeat]
        )

        # Windows at an anchor's first occurrence need no further comparison.
        resolved_starts = np.zeros_like(positions)
        resolved_ends = np.full_like(positions, len(words.codes))
        resolved_starts[later], resolved_ends[later] = starts, ends
        unmatched = window_starts[
            (window_starts < resolved_starts[anchor_indices])
            | (window_starts + self.window > resolved_ends[anchor_indices])
        ]
        half_window = (self.window + 1) // 2
        half_hashes = hash_ngrams(words.hashes, half_window).view(np.int64)

        def build_span_table(
            row_indices: np.ndarray,
            starts: np.ndarray,
            ends: np.ndarray,
            **extra_cols: np.ndarray,
        ) -> pa.Table:
            span_cols = {
                "start": starts + doc_shifts[row_indices],
                "end": ends + doc_shifts[row_indices],
            }
            return pa.table(
                {name: excerpts[name].take(row_indices) for name in _DOCUMENT_KEY}
                | span_cols
                | extra_cols
            )

        ends = unmatched + self.window
        unmatched_table = build_span_table(
            words.owners[unmatched],
            unmatched,
            ends,
            head=half_hashes[unmatched],
            tail=half_hashes[ends - half_window],
        )
        return pa.concat_tables(
            [unmatched_table, build_span_table(*repeats)], promote_options="default"
        )

    def _winnow(
        self, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return anchor positions, anchor hashes, window start positions and the index of each window's anchor."""
        ngram_hashes = hash_ngrams(words.hashes, self.anchor)
        window_starts = np.flatnonzero(words.remaining >= self.window)
        minimizers = sliding_argmin(ngram_hashes >> 32, self.reach + 1)[window_starts]
        run_starts = find_run_starts(minimizers)
        positions = minimizers[run_starts]
        return (
            positions,
            ngram_hashes[positions].view(np.int64),
            window_starts,
            counts_to_row_indices(np.diff(run_starts, append=len(window_starts))),
        )


def _pair_with_first_occurrence(
    hashes: np.ndarray, position_keys: list[np.ndarray], context_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel index arrays pairing each later occurrence of an anchor with its first occurrence.

    Overlapping excerpts may contain the same occurrence twice; the copy with the most surrounding context is used.
    """
    order = np.lexsort([-context_sizes, *reversed(position_keys), hashes])
    run_starts = find_run_starts(hashes[order])
    first_indices = np.repeat(order[run_starts], np.diff(run_starts, append=len(order)))
    is_later = np.any(
        [key[order] != key[first_indices] for key in position_keys], axis=0
    )
    return order[is_later], first_indices[is_later]


def _count_matching_words(
    codes: np.ndarray,
    repeat_pos: np.ndarray,
    source_pos: np.ndarray,
    max_lengths: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count consecutive matching words from each pair of positions, moving in the direction of ``step``."""
    lengths = np.zeros_like(repeat_pos)
    active = np.flatnonzero(max_lengths > 0)
    while len(active):
        offsets = step * lengths[active]
        active = active[
            codes[repeat_pos[active] + offsets] == codes[source_pos[active] + offsets]
        ]
        lengths[active] += 1
        active = active[lengths[active] < max_lengths[active]]
    return lengths


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """Remove each span and its trailing whitespace, or its leading whitespace if the span ends the text.

    The returned ``text`` field is null for texts with no spans.
    """
    words = WordSpans(texts)
    row_indices = counts_to_row_indices(repeats.value_lengths().fill_null(0).to_numpy())
    row_indices, starts, ends = merge_spans(
        row_indices, *(field.to_numpy() for field in repeats.flatten().flatten())
    )
    first_word = starts + words.offsets[row_indices]
    next_word = ends + words.offsets[row_indices]
    at_end = next_word == words.offsets[row_indices + 1]
    previous_end = np.where(
        starts > 0, words.ends[first_word - 1], words.text_offsets[row_indices]
    )
    removed_ranges = np.column_stack(
        [
            np.where(at_end, previous_end, words.starts[first_word]),
            np.where(
                at_end,
                words.text_offsets[row_indices + 1],
                words.starts.take(next_word, mode="clip"),
            ),
        ]
    )
    segment_lengths = np.diff(removed_ranges.ravel(), prepend=0, append=len(words.data))
    retained_bytes = words.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    cleaned = to_binary_array(
        retained_bytes,
        words.text_offsets - counts_to_offsets(segment_lengths[1::2])[offsets],
    ).view(pa.string())
    return records(
        text=pc.if_else(np.diff(offsets) > 0, cleaned, None),
        n_words=np.diff(words.offsets),
        n_removed=np.diff(counts_to_offsets(ends - starts)[offsets]),
        removed=to_list_array(records(start=starts, end=ends), offsets),
    )
