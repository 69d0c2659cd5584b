import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from musicmart.llm.arrays import merge_spans, mix, sliding_argmin
from musicmart.llm.batches import slice_by_size
from musicmart.llm.words import Words
from tests.llm.corpora import edge_case_text_strategy, words_of


@given(st.lists(edge_case_text_strategy, max_size=6))
def test_word_splitting_matches_regex_on_sliced_batch(texts):
    words = Words.of(pa.array(["skipped", *texts, "skipped"])[1:-1])
    decoded = [word.decode() for word in words.vocabulary.take(words.codes).to_pylist()]
    assert [
        decoded[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == list(map(words_of, texts))


@given(st.lists(st.integers(0, 3), max_size=30), st.integers(1, 14))
def test_sliding_argmin_returns_first_minimum(scores, window_size):
    expected = [
        scores.index(min(scores[start : start + window_size]), start)
        for start in range(len(scores))
    ]
    assert sliding_argmin(np.array(scores, np.uint64), window_size).tolist() == expected


@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 5))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    groups, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    covered = {
        (group, start + offset)
        for group, start, length in spans
        for offset in range(length)
    }
    merged = list(zip(*merge_spans(groups, starts, starts + lengths)))
    assert [
        (group, position)
        for group, start, end in merged
        for position in range(start, end)
    ] == sorted(covered)
    assert not covered & {(group, end) for group, _, end in merged}


def test_slice_by_size_bounds_slices_and_keeps_all_items():
    sizes = np.array([3, 3, 9, 1, 1, 5])
    assert [sizes[batch_slice].tolist() for batch_slice in slice_by_size(sizes, 6)] == [
        [3, 3],
        [9],
        [1, 1],
        [5],
    ]


def test_mix_is_consistent_for_scalars_and_arrays():
    values = [0, 1, 2**63, 2**64 - 1]
    assert mix(np.array(values, np.uint64)).tolist() == list(map(mix, values))
