"""Text fingerprints using consistent weighted sampling (Ioffe, "Improved consistent sampling, weighted minhash and L1
sketching", 2010).

Each text is treated as a bag of terms. A sample selects a term and a quantized weight, such that the collision
probability of two texts equals their weighted Jaccard similarity: sum(min weights) / sum(max weights).
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musicmart.llm.arrays import GOLDEN_RATIO, hash_ngrams, mix, find_run_starts
from musicmart.llm.batches import apply_text_udf
from musicmart.llm.words import Words

_DIGITS_PER_SAMPLE = 4


def fingerprint(
    text: Column | str, samples: int = 64, term_words: int = 1, seed: int = 0
) -> Column:
    """Compute a weighted MinHash fingerprint with four hexadecimal digits per sample.

    A term is ``term_words`` consecutive words, weighted by its count. Identical texts have identical fingerprints.
    Texts with no terms, including null and empty texts, get an all-zero fingerprint.
    """
    if samples < 1 or term_words < 1:
        raise ValueError(
            "A fingerprint needs at least one sample, and a term at least one word."
        )
    return apply_text_udf(
        partial(text_fingerprints, samples=samples, term_words=term_words, seed=seed),
        "string",
        text,
    )


def add_fingerprints(docs: DataFrame, **options) -> DataFrame:
    """Add a :func:`fingerprint` column computed from ``text``, without truncation or a shuffle.

    Null and empty texts get all zeros, duplicate rows are kept, and empty input returns no rows. Other columns pass
    through, and an existing ``fingerprint`` column is replaced.
    """
    return docs.withColumn("fingerprint", fingerprint("text", **options))


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate text similarity as the fraction of matching fingerprint samples. Return null if either input is null."""
    sample_pattern = F.lit("." * _DIGITS_PER_SAMPLE)
    matches = F.zip_with(
        *(F.regexp_extract_all(column, sample_pattern, 0) for column in (left, right)),
        lambda a, b: a == b
    )
    return F.array_size(F.array_remove(matches, False)) / F.array_size(matches)


def text_fingerprints(
    texts: pa.Array, samples: int, term_words: int, seed: int
) -> pa.Array:
    words = Words.of(texts)
    is_full_term = words.remaining >= term_words
    codes, terms = pd.factorize(hash_ngrams(words.hashes, term_words)[is_full_term])
    text_term_keys, weights = np.unique(
        words.owners[is_full_term] << 32 | codes, return_counts=True
    )
    text_indices = text_term_keys >> 32
    # Sampling depends only on the term and its weight, so deduplicate (weight, term) pairs across texts.
    term_indices, weighted_terms = pd.factorize(
        weights << 32 | text_term_keys & 0xFFFFFFFF
    )
    starts = find_run_starts(text_indices)
    signatures = np.zeros((len(texts), samples), ">u2")
    signatures[text_indices[starts]] = _weighted_minhash(
        terms[weighted_terms & 0xFFFFFFFF],
        weighted_terms >> 32,
        term_indices,
        starts,
        samples,
        seed,
    )
    return pa.array(
        [signature.tobytes().hex() for signature in signatures], pa.string()
    )


def _weighted_minhash(
    terms: np.ndarray,
    weights: np.ndarray,
    term_indices: np.ndarray,
    starts: np.ndarray,
    samples: int,
    seed: int,
) -> np.ndarray:
    """Return one row of non-zero sample hashes per text.

    ``term_indices`` indexes into ``terms``, and ``starts`` holds each text's start offset in ``term_indices``.
    """
    # Sort terms by hash so that ties are broken the same way in every batch.
    order = np.argsort(terms)
    terms = terms[order]
    log_weights = np.log(weights[order], dtype=np.float32)
    term_indices = np.argsort(order)[term_indices]
    keys = mix(terms + mix(seed)).astype(np.uint32)
    positions = np.arange(len(terms))
    streams = (
        mix(np.arange(1, 5 * samples + 1, dtype=np.uint64) * GOLDEN_RATIO).astype(
            np.uint32
        )
        | 1
    )

    def sample_uniform(stream: np.uint32) -> np.ndarray:
        """Return one uniform pseudorandom value per term in the open interval (0, 1)."""
        return (keys * stream >> 8 | 1).view(np.int32).astype(np.float32) * 2.0**-24

    sample_hashes = []
    for stream in streams.reshape(samples, 5):
        # The sum of two exponential variables follows Gamma(2, 1).
        step_size = -np.log(sample_uniform(stream[0]) * sample_uniform(stream[1]))
        cost = -np.log(sample_uniform(stream[2]) * sample_uniform(stream[3]))
        shift = sample_uniform(stream[4])
        step = np.floor(log_weights / step_size + shift)
        cost *= np.exp(step_size * (shift - step - 1))
        # Positive floats sort like their bit patterns, so one reduction finds both the minimum cost and its index.
        min_indices = np.minimum.reduceat(
            (cost.view(np.int32).astype(np.int64) << 32 | positions).take(term_indices),
            starts,
        )
        min_indices &= 0xFFFFFFFF
        sample_hashes.append(
            terms[min_indices] + step[min_indices].astype(np.uint64) + stream[0]
        )
    return mix(np.column_stack(sample_hashes)) % 0xFFFF + 1
