"""Vectorized word splitting for batches of text. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from musicmart.llm.arrays import (
    to_binary_array,
    get_string_buffers,
    counts_to_offsets,
    counts_to_row_indices,
)


class WordSpans:
    """Word boundaries: ``starts`` and ``ends`` are byte offsets into ``data``, and ``offsets`` slices them by text."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = get_string_buffers(texts)
        is_word_byte = (self.data != 0x20) & (self.data - 0x09 > 0x0D - 0x09)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    def words(self) -> "Words":
        boundaries = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        encoded = (
            to_binary_array(self.data, boundaries)
            .take(np.arange(1, len(boundaries), 2))
            .dictionary_encode()
        )
        return Words(encoded.dictionary, encoded.indices.to_numpy(), self.offsets)


@dataclass
class Words:
    """Dictionary-encoded words, so that expensive operations run once per ``vocabulary`` entry."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> "Words":
        return WordSpans(texts).words()

    def folded(self, allowed_chars: str) -> "Words":
        """Lowercase the words, remove characters outside the regex class ``allowed_chars``, and drop empty words."""
        lower = pc.utf8_lower(self.vocabulary.view(pa.string()))
        vocabulary = pc.replace_substring_regex(lower, f"[^{allowed_chars}]+", "").view(
            pa.binary()
        )
        is_nonempty = (pc.binary_length(vocabulary).to_numpy() > 0)[self.codes]
        return Words(
            vocabulary,
            self.codes[is_nonempty],
            counts_to_offsets(is_nonempty)[self.offsets],
        )

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        terms = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, terms), np.uint64, len(terms))

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.vocabulary_hashes[self.codes]

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return counts_to_row_indices(self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.codes))
