"""SentencePiece BPE encoding with seeded BPE-dropout (Provilkov et al., 2020), and decoding.

Candidate merges are held in a priority queue, highest score first and then leftmost. A merge is dropped if the hash of
the seed, document, position and piece falls below the dropout rate, so segmentation is independent of partitioning and
task retries.
"""

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from musicmart.llm.arrays import (
    GOLDEN_RATIO,
    to_list_array,
    mix,
    counts_to_offsets,
    concat_ranges,
    records,
)
from musicmart.llm.batches import apply_text_udf, broadcast_value
from musicmart.llm.columns import with_struct_fields
from musicmart.llm.vocabularies import SENTENCEPIECE_FILE, read_vocabulary

_SPACE_MARKER = "▁"
_NO_ID = -1
_MERGE_QUEUE_WIDTHS = (1, 4, 8, 12, 24, 64)
_SLOT_BITS = 6
_SLICE_SIZE = 1 << 19
# Detects models that normalize text or segment it by rules other than BPE merges.
_PROBE_TEXT = (
    "  The quick\tbrown ﬁne  foxes, unsurprisingly, jumped over 1234 cafés \U0001f9a9\n"
)


def encode_pieces(
    docs: DataFrame, model_path: str | None = None, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize each ``text``, adding ``token_ids``, ``n_tokens`` and a ``lossless`` round-trip flag.

    Segmentation varies with ``seed`` and ``doc_id``. Without dropout, the ids match the sentencepiece library, except
    that a literal space marker (U+2581) in the text is encoded as bytes so that it does not decode as a space.

    Null and empty texts have no tokens. Rows with the same text and the same ``doc_id`` (including null) get the same
    token ids. Empty input gives empty output. Long texts are not truncated, and no shuffle is required. Other columns
    pass through regardless of name, except that existing columns with an output column's name are overwritten.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout rate must be between 0 and 1.")
    get_model = broadcast_value(
        docs.sparkSession,
        PieceModel(read_vocabulary(docs.sparkSession, model_path, SENTENCEPIECE_FILE)),
    )

    def encode(texts: pa.Array, doc_seeds: pa.Array) -> pa.Array:
        token_ids = get_model().encode(texts, doc_seeds.to_numpy(), dropout)
        lossless = pc.equal(get_model().decode(token_ids), texts.cast(pa.binary()))
        return records(
            token_ids=token_ids,
            n_tokens=token_ids.value_lengths().cast(pa.int64()),
            lossless=lossless,
        )

    result_type = "struct<token_ids: array<int>, n_tokens: long, lossless: boolean>"
    doc_seed = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"))
    return with_struct_fields(
        docs,
        apply_text_udf(encode, result_type, "text", doc_seed, slice_bytes=_SLICE_SIZE),
    )


def decode_pieces(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column.

    A null list decodes to null. Control tokens and null ids are skipped; unknown ids and invalid UTF-8 become U+FFFD.
    """
    spark = encoded_df.sparkSession
    get_model = broadcast_value(
        spark, PieceModel(read_vocabulary(spark, model_path, SENTENCEPIECE_FILE))
    )

    @F.arrow_udf("binary")
    def decode(token_ids: pa.Array) -> pa.Array:
        return get_model().decode(token_ids)

    return encoded_df.withColumn(
        "text", F.make_valid_utf8(decode("token_ids").cast("string"))
    )


class PieceModel:
    """Lookup tables for a BPE model with byte fallback. Tables that ``_NO_ID`` may index end with a sentinel entry."""

    def __init__(self, model_file: bytes):
        processor = SentencePieceProcessor(model_proto=model_file)
        piece_ids = list(range(len(processor)))
        raw_pieces = processor.id_to_piece(piece_ids)
        is_reserved = np.any(
            [
                check(piece_ids)
                for check in (
                    processor.is_control,
                    processor.is_unknown,
                    processor.is_byte,
                )
            ],
            axis=0,
        )
        vocab = {
            raw_pieces[piece_id].replace(_SPACE_MARKER, " "): piece_id
            for piece_id in piece_ids
            if not is_reserved[piece_id]
        }

        self.unknown = processor.unk_id()
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self.character_ids = np.full(0x110000, self.unknown, np.int32)
        for piece in filter(lambda piece: len(piece) == 1, vocab):
            self.character_ids[ord(piece)] = vocab[piece]
        self.never = len(piece_ids)
        self.ranks = np.append(
            np.unique(-np.array(processor.get_score(piece_ids)), return_inverse=True)[
                1
            ],
            self.never,
        )

        # Include every character pair that is adjacent in some piece, even if the pair is not itself a piece.
        self.neighbours = {
            left + right for piece in vocab for left, right in pairwise(piece)
        }
        splits = {
            (piece[:i], piece[i:]) for piece in vocab for i in range(1, len(piece))
        }
        self.merges = {
            self.pair(vocab[left], vocab[right]): vocab.get(left + right, _NO_ID)
            for left, right in (*splits, *self.neighbours)
            if left in vocab and right in vocab
        }
        self.pairs, self.merged = pd.Index(list(self.merges)), np.array(
            [*self.merges.values(), _NO_ID]
        )

        id_to_bytes = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        id_to_bytes[self.unknown] = "�".encode()
        self.surfaces = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in piece_ids], pa.binary()
        )

        probe_ids = self.encode(
            pa.array([_PROBE_TEXT]), np.zeros(1, np.int64), 0
        ).to_pylist()[0]
        if probe_ids != processor.encode(_PROBE_TEXT) or self.unknown in probe_ids:
            raise ValueError(
                "Merge-dropout needs a BPE model with byte fallback that does not normalize text."
            )

    def pair(self, left, right):
        return left * self.never + right

    def encode(
        self, texts: pa.Array, doc_seeds: np.ndarray, dropout: float
    ) -> pa.Array:
        """Encode each text as token ids. Its seed plus the character position determines which merges are dropped."""
        prefixed_texts = [text and f" {text}" for text in texts.to_pylist()]
        if len(prefixed_texts) > 1 or len(prefixed_texts[0]) <= _SLICE_SIZE:
            return self._encode_marked(prefixed_texts, doc_seeds, dropout)
        encoded_chunks = (
            self._encode_marked([chunk], doc_seeds + start, dropout)
            for start, chunk in self._stretches(prefixed_texts[0])
        )
        token_ids = pa.concat_arrays([encoded.values for encoded in encoded_chunks])
        return to_list_array(token_ids, counts_to_offsets([len(token_ids)]))

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of ids to UTF-8 bytes, stripping the leading space added during encoding."""
        ids = token_ids.flatten()
        ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.surfaces))),
            ids,
            self.unknown,
        )
        offsets = counts_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            to_list_array(self.surfaces.take(ids).fill_null(b""), offsets), b""
        )
        texts = pc.replace_substring_regex(joined, "^ ", "")
        return pc.if_else(token_ids.is_valid(), texts, None)

    def _stretches(self, text: str) -> Iterator[tuple[int, str]]:
        """Chunk a long text at boundaries no merge can cross, bounding memory use without changing the token ids."""
        stop = 0
        while (start := stop) < len(text):
            stop += _SLICE_SIZE
            while stop < len(text) and text[stop - 1 : stop + 1] in self.neighbours:
                stop += 1
            yield start, text[start:stop]

    def _encode_marked(
        self, prefixed_texts: list[str], doc_seeds: np.ndarray, dropout: float
    ) -> pa.Array:
        lengths = np.array([len(text) for text in prefixed_texts], np.int64)
        code_points = np.frombuffer(
            "".join(prefixed_texts).encode("utf-32-le"), np.uint32
        )
        symbols = _BpeMergeState(
            self, self.character_ids[code_points], lengths, doc_seeds, dropout
        ).run()

        is_unknown = symbols == self.unknown
        tokens_per_char = (symbols != _NO_ID).astype(np.int64)
        tokens_per_char[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points[is_unknown], "right"
        )
        token_ids = np.repeat(symbols.astype(np.int32), tokens_per_char)
        fallback_bytes = np.frombuffer(
            code_points[is_unknown].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        token_ids[token_ids == self.unknown] = self.byte_ids[fallback_bytes]
        return to_list_array(
            token_ids, counts_to_offsets(tokens_per_char)[counts_to_offsets(lengths)]
        )


class _BpeMergeState:
    """BPE state for a batch of texts: a linked list of symbols per segment, and each symbol's candidate merge.

    Segments are split between two characters that are not adjacent in any piece. No merge can cross such a boundary,
    so each segment can be processed with its own merge queue.
    """

    def __init__(
        self,
        model: PieceModel,
        symbols: np.ndarray,
        lengths: np.ndarray,
        doc_seeds: np.ndarray,
        dropout: float,
    ):
        self.model = model
        self.cutoff = round(dropout * (1 << 32))
        self.lots = concat_ranges(doc_seeds, lengths).view(np.uint64) * GOLDEN_RATIO
        self.symbols = np.append(symbols, model.unknown).astype(np.int64)
        pair_indices = model.pairs.get_indexer(
            model.pair(self.symbols[:-1], self.symbols[1:])
        )
        pair_indices[np.cumsum(lengths[lengths > 0]) - 1] = _NO_ID
        self.edges = np.concatenate([[0], np.flatnonzero(pair_indices == _NO_ID) + 1])
        self.before = np.arange(-1, len(symbols))
        self.after = np.arange(1, len(symbols) + 2)
        self.before[self.edges] = self.after[self.edges - 1] = _NO_ID
        self.offers = self._unless_dropped(self.lots, model.merged[pair_indices])

    def run(self) -> np.ndarray:
        """Apply the merges and return the id of the piece starting at each character, or ``_NO_ID`` if none does."""
        starts = self.edges[:-1]
        lengths = np.diff(self.edges)
        for prev_width, width in pairwise(_MERGE_QUEUE_WIDTHS):
            in_bucket = (prev_width < lengths) & (lengths <= width)
            self._merge_in_step(starts[in_bucket], lengths[in_bucket], width)
        for segment in np.flatnonzero(lengths > _MERGE_QUEUE_WIDTHS[-1]):
            self._merge_by_heap(*self.edges[segment : segment + 2])
        return self.symbols[:-1]

    def _survives(self, position_hash, piece_id):
        return mix(position_hash + piece_id) >> 32 >= self.cutoff

    def _unless_dropped(
        self, position_hashes: np.ndarray, piece_ids: np.ndarray
    ) -> np.ndarray:
        return np.where(
            self._survives(position_hashes, piece_ids.view(np.uint64)),
            piece_ids,
            _NO_ID,
        )

    def _merge_in_step(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        """Merge short segments in vectorized steps, each applying the best merge from every queue (matrix column)."""
        model = self.model
        symbols = self.symbols
        candidates = self.offers
        slots = np.arange(width)[:, None]
        sentinel = model.never << _SLOT_BITS
        ranks = model.ranks[candidates.take(starts + slots, mode="clip")]
        queues = np.where(
            slots < lengths, ranks << _SLOT_BITS | slots, sentinel
        ).astype(np.int32)
        while len(active := np.flatnonzero((best := queues.min(axis=0)) < sentinel)):
            left = starts[active] + (best[active] & ((1 << _SLOT_BITS) - 1))
            right = self.after[left]
            symbols[left], symbols[right] = candidates[left], _NO_ID
            queues[right - starts[active], active] = sentinel
            next_pos = self.after[left] = self.after[right]
            self.before[next_pos] = left
            prev_pos = self.before[left]
            with_prev = np.flatnonzero(prev_pos != _NO_ID)
            for columns, first, second in (active, left, next_pos), (
                active[with_prev],
                prev_pos[with_prev],
                left[with_prev],
            ):
                piece_ids = model.merged[
                    model.pairs.get_indexer(model.pair(symbols[first], symbols[second]))
                ]
                piece_ids = candidates[first] = self._unless_dropped(
                    self.lots[first], piece_ids
                )
                slot = first - starts[columns]
                queues[slot, columns] = model.ranks[piece_ids] << _SLOT_BITS | slot

    def _merge_by_heap(self, start: int, end: int) -> None:
        """Merge a long segment using a heap, since scanning the whole queue per merge would take quadratic time."""
        model = self.model
        symbols = [*self.symbols[start:end].tolist(), model.unknown]
        position_hashes = self.lots[start:end].tolist()
        prev_pos = list(range(-1, len(position_hashes)))
        next_pos = list(range(1, len(position_hashes) + 1))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            piece_id = model.merges.get(
                model.pair(symbols[left], symbols[right]), _NO_ID
            )
            if piece_id != _NO_ID and self._survives(position_hashes[left], piece_id):
                heapq.heappush(
                    heap,
                    (
                        model.ranks[piece_id],
                        left,
                        right,
                        symbols[left],
                        symbols[right],
                        piece_id,
                    ),
                )

        for pos in range(len(position_hashes) - 1):
            push_candidate(pos, pos + 1)
        while heap:
            _, left, right, *expected_symbols, piece_id = heapq.heappop(heap)
            if expected_symbols == [symbols[left], symbols[right]]:
                symbols[left], symbols[right] = piece_id, _NO_ID
                next_pos[left] = next_pos[right]
                prev_pos[next_pos[left]] = left
                push_candidate(prev_pos[left], left)
                push_candidate(left, next_pos[left])
        self.symbols[start:end] = symbols[:-1]
