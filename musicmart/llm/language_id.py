"""Word-level language identification with a linear-chain conditional random field (CRF), aggregated per text.

Word features are prefixes, suffixes, character n-grams and the word itself, all hashed into a single weight table.
Transition scores between the languages of adjacent words are learned jointly with the feature weights.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musicmart.llm.arrays import (
    GOLDEN_RATIO,
    get_string_buffers,
    to_list_array,
    counts_to_offsets,
    counts_to_row_indices,
    records,
    find_run_starts,
)
from musicmart.llm.batches import apply_text_udf, broadcast_value, sanitize_text
from musicmart.llm.chain_crf import Posterior
from musicmart.llm.columns import with_struct_fields
from musicmart.llm.words import Words, WordSpans
from musicmart.operators.frames import create_local_df
from musicmart.operators.selection import top_n_per_group

UNDETERMINED = "und"
_LETTERS = r"\pL"
_LONGEST_GRAM = 3
_LONGEST_AFFIX = 4
_FEATURE_BITS = 18
_MAX_LANGUAGES = 500
_SAMPLING_HASH_RANGE = 1 << 62
_LONGEST_PHRASE = 24
_PHRASES_PER_SEQUENCE = 8
_PHRASES_PER_STEP = 400
_LEARNING_RATE, _LEAST_STEPS = 0.1, 60
_RESULT_SCHEMA = "struct<lang_pred: string, score: double, lang_spans: array<struct<start: long, end: long, lang: string>>>"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, texts: pa.Array) -> pa.Array:
        spans = WordSpans(texts)
        all_words = spans.words()
        words = all_words.folded(_LETTERS)
        sequence_starts = find_run_starts(words.owners)
        marginals = self.posterior(
            words, _extract_features(words), sequence_starts
        ).marginals

        lang_names = pa.array([*self.languages, UNDETERMINED])
        has_words = words.counts > 0
        lang_fractions = (
            np.add.reduceat(marginals, sequence_starts, axis=1)
            / words.counts[has_words]
        )
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        predictions[has_words], scores[has_words] = lang_fractions.argmax(
            axis=0
        ), lang_fractions.max(axis=0).round(6)

        labels = marginals.argmax(axis=0)
        run_starts = find_run_starts(words.owners, labels)
        alpha_word_indices = np.flatnonzero(
            (pc.binary_length(words.vocabulary).to_numpy() > 0)[all_words.codes]
        )
        text_starts = spans.text_offsets[words.owners[run_starts]]
        lang_spans = records(
            start=spans.starts[alpha_word_indices[run_starts]] - text_starts,
            end=spans.ends[alpha_word_indices[np.roll(run_starts, -1) - 1]]
            - text_starts,
            lang=lang_names.take(labels[run_starts]),
        )
        per_text_spans = to_list_array(
            lang_spans, np.searchsorted(run_starts, words.offsets)
        )
        return records(
            lang_pred=lang_names.take(predictions),
            score=scores,
            lang_spans=per_text_spans,
        )

    def posterior(
        self,
        words: Words,
        features: tuple[np.ndarray, np.ndarray],
        sequence_starts: np.ndarray,
    ) -> Posterior:
        vocab_ids, feature_ids = features
        emissions = np.array(
            [
                np.bincount(vocab_ids, row.take(feature_ids), len(words.vocabulary))
                for row in self.weights
            ]
        )
        is_start = np.zeros(len(words.codes), bool)
        is_start[sequence_starts] = True
        return Posterior(
            emissions.take(words.codes, axis=1), self.transitions, is_start
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a document-level ``lang_pred`` and ``score`` for each ``text``, plus ``lang_spans`` for code-switching.

    The prediction is the language with the highest expected fraction of words, and the score is that fraction. Ties go
    to the language that sorts first. Each span holds the UTF-8 offsets of consecutive words in the same language.

    Null texts and texts without letters get ``und`` with score 0. Duplicate rows are each labelled, and empty input
    gives empty output. Long texts are not truncated, and no shuffle is required. Other columns pass through unread,
    regardless of name, except that existing columns with an output column's name are overwritten.
    """
    get_model = broadcast_value(docs.sparkSession, model)
    return with_struct_fields(
        docs,
        apply_text_udf(lambda texts: get_model().label(texts), _RESULT_SCHEMA, "text"),
    )


def fit_language_model(
    labelled_df: DataFrame,
    sample_size: int = 4_000,
    sample_chars: int = 500,
    epochs: int = 2,
    seed: int = 0,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using a sample of at most ``sample_size`` texts split evenly across languages.

    Each sampled text contributes ``sample_chars`` characters from a random offset. Texts have only one label each, so
    code-switched sequences are synthesized by splitting them into phrases and shuffling the phrases. The sample is
    deduplicated and depends only on the texts and ``seed``. Rows with no language or no letters are ignored; if no
    rows remain, the model always predicts ``und``.
    """
    sample = _sample_by_language(labelled_df, sample_size, sample_chars, seed)
    languages = sorted({lang for lang, _ in sample}) or [UNDETERMINED]
    num_langs = len(languages)
    model = LanguageModel(
        languages,
        np.zeros((num_langs, 1 << _FEATURE_BITS), np.float32),
        np.zeros((num_langs, num_langs)),
    )
    rng = np.random.default_rng(seed)
    phrases, labels = [], []
    for lang, text in sample:
        words = text.split()
        while words:
            length = rng.integers(1, _LONGEST_PHRASE + 1)
            phrases.append(" ".join(words[:length]))
            labels.append(languages.index(lang))
            words = words[length:]
    if num_langs > 1 and phrases:
        _train(model, pa.array(phrases), np.array(labels), epochs, rng)
    return model


def _sample_by_language(
    labelled_df: DataFrame, sample_size: int, sample_chars: int, seed: int
) -> list[tuple[str, str]]:
    """Sample the texts with the smallest hashes per language, prefiltering the scan to about twice the quota."""
    sample_hash = F.pmod(F.xxhash64(F.lit(seed), "text"), _SAMPLING_HASH_RANGE)
    df = labelled_df.select(
        "lang", sanitize_text().alias("text"), sample_hash.alias("lot")
    )
    df = df.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTERS))
    max_langs = min(_MAX_LANGUAGES, sample_size)
    lang_counts = (
        df.groupBy("lang").agg(F.approx_count_distinct("lot")).take(max_langs + 1)
    )
    if len(lang_counts) > max_langs:
        raise ValueError(
            f"Over {max_langs} languages are more than one model, or a sample of {sample_size}, can hold."
        )
    lang_counts_df = create_local_df(
        labelled_df.sparkSession, lang_counts, "lang string, texts long"
    )
    quota = sample_size // max(len(lang_counts), 1)
    start = (
        F.pmod("lot", F.greatest(F.length("text") - sample_chars, F.lit(0)) + 1).cast(
            "int"
        )
        + 1
    )
    candidates_df = (
        df.join(F.broadcast(lang_counts_df), "lang")
        .filter(F.col("lot") / _SAMPLING_HASH_RANGE * F.col("texts") <= 2 * quota + 20)
        .select(
            "lang", "lot", F.substring("text", start, sample_chars).alias("stretch")
        )
        .distinct()
    )
    return sorted(
        (row.lang, row.stretch)
        for row in top_n_per_group(candidates_df, ["lang"], ["lot"], quota).collect()
    )


def _train(
    model: LanguageModel,
    phrases: pa.Array,
    labels: np.ndarray,
    epochs: int,
    rng: np.random.Generator,
) -> None:
    """Maximize the conditional likelihood with AdaGrad. Gradients are observed minus expected feature counts."""
    num_langs = len(model.languages)
    squared_grads = [np.ones_like(model.weights), np.ones_like(model.transitions)]
    steps_per_epoch = -(-len(labels) // _PHRASES_PER_STEP)
    for _ in range(max(epochs, _LEAST_STEPS // steps_per_epoch)):
        for batch_indices in np.array_split(
            rng.permutation(len(labels)), steps_per_epoch
        ):
            words = Words.of(phrases.take(batch_indices)).folded(_LETTERS)
            vocab_ids, feature_ids = _extract_features(words)
            sequence_ids = words.owners // _PHRASES_PER_SEQUENCE
            posterior = model.posterior(
                words, (vocab_ids, feature_ids), find_run_starts(sequence_ids)
            )
            targets = np.eye(num_langs)[:, labels[batch_indices][words.owners]]

            active_ids, inverse = np.unique(feature_ids, return_inverse=True)
            errors = (
                np.bincount(words.codes, row, len(words.vocabulary))
                for row in targets - posterior.marginals
            )
            gradient = np.array(
                [
                    np.bincount(inverse, error[vocab_ids], len(active_ids))
                    for error in errors
                ]
            )
            squared_grads[0][:, active_ids] += gradient**2
            model.weights[:, active_ids] += (
                _LEARNING_RATE * gradient / np.sqrt(squared_grads[0][:, active_ids])
            )

            observed = (
                targets[:, :-1] * (sequence_ids[:-1] == sequence_ids[1:])
            ) @ targets[:, 1:].T
            gradient = observed - posterior.expected_transitions()
            squared_grads[1] += gradient**2
            model.transitions += gradient / np.sqrt(squared_grads[1])


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed features of each distinct word as parallel arrays of vocabulary and weight table indices."""
    lengths = pc.utf8_length(words.vocabulary.view(pa.string())).to_numpy()
    offsets = counts_to_offsets(lengths)
    char_to_word = counts_to_row_indices(lengths)
    utf32_bytes = (
        get_string_buffers(words.vocabulary)[0].tobytes().decode().encode("utf-32-le")
    )
    code_points = np.frombuffer(utf32_bytes, np.uint32).astype(np.uint64)

    vocab_ids = [np.arange(len(lengths))]
    hashes = [words.vocabulary_hashes]
    ngram_hashes = np.zeros(len(code_points) + 1, np.uint64)
    for n in range(1, _LONGEST_AFFIX + 1):
        ngram_hashes = (ngram_hashes[:-1] + code_points[n - 1 :]) * GOLDEN_RATIO
        eligible_ids = np.flatnonzero(lengths >= n)
        vocab_ids += [eligible_ids, eligible_ids]
        # The multipliers distinguish prefixes and suffixes from the same n-gram elsewhere in a word.
        hashes += [
            ngram_hashes[offsets[eligible_ids]] * 3,
            ngram_hashes[offsets[eligible_ids + 1] - n] * 5,
        ]
        if n <= _LONGEST_GRAM:
            within_word = char_to_word[: len(ngram_hashes)] == char_to_word[n - 1 :]
            vocab_ids.append(char_to_word[n - 1 :][within_word])
            hashes.append(ngram_hashes[within_word])
    return np.concatenate(vocab_ids), (
        np.concatenate(hashes) >> (64 - _FEATURE_BITS)
    ).view(np.int64)
