"""A byte-level BPE tokenizer as a deterministic finite-state transducer (FST) whose transitions emit token counts.

It composes three small state machines: a decoder from bytes to characters and special tokens, a pre-tokenizer that
applies the split pattern, and a BPE merger for each pre-token. The merger buffers only the bytes whose tokens may still
change. That buffer is bounded (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023), so the state space is
finite. It is far too large to enumerate, so transitions are compiled lazily on first use.
"""

import json
import math
from codecs import utf_8_decode
from typing import NamedTuple

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

END_OF_TEXT = 0xFF
START = 0

_CONTRACTIONS = {"'s", "'t", "'re", "'ve", "'m", "'ll", "'d"}
_CONTRACTION_STARTS = {contraction[:2] for contraction in _CONTRACTIONS} - _CONTRACTIONS
# Each character class is identified by a representative character.
_LETTER = "a"
_NUMBER = "1"
_OTHER = "!"
_SPACE = " "
_NOTHING = ""
_TOKEN_BOUNDARY = None

# A cached transition is packed into one integer, from high to low bits: state, input byte, next state, token count.
_STATE_BITS, _COUNT_BITS, _CACHE_BITS = 22, 11, 22
_VALUE_BITS = _STATE_BITS + _COUNT_BITS
_TRANSITIONS_KEPT = 600_000


class State(NamedTuple):
    unread: bytes = b""  # incomplete character or special token
    run: str = _NOTHING  # character class of the current pre-token
    waiting: str = (
        ""  # whitespace or an apostrophe that needs lookahead to be assigned to a pre-token
    )
    unsettled: bytes = (
        b""  # suffix of the current pre-token whose tokens depend on later input
    )


class Transducer:
    """Token-counting transducer with integer state IDs.

    ``END_OF_TEXT``, a byte that never occurs in valid UTF-8, flushes buffered input and returns to ``START``.
    """

    def __init__(self, tokenizer_json: bytes):
        tokenizer = json.loads(tokenizer_json)
        _validate_byte_level_bpe(tokenizer)
        to_bytes = _byte_alphabet()
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in tokenizer["model"]["merges"]
        )
        pairs = (
            tuple(token.translate(to_bytes).encode("latin-1") for token in merge)
            for merge in merges
        )
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self._token_starts = _proper_prefixes(
            left + right for left, right in self._ranks
        )
        self._specials = {
            token["content"].encode() for token in tokenizer["added_tokens"]
        }
        self._special_starts = _proper_prefixes(self._specials)
        self._kinds = {_NOTHING: _NOTHING}
        self._cache = None

    def resume(self, state: int) -> int:
        """Prepare the caches for about a megabyte of input and return the possibly remapped ID of ``state``.

        Compiled transitions are evicted when there are too many, which affects performance but not results.
        """
        if self._cache is not None and len(self._transitions) < _TRANSITIONS_KEPT:
            return state
        current = self._states[state] if state != START else State()
        self._states, self._numbers, self._transitions, self._boundary_sets = (
            [State()],
            {State(): START},
            {},
            {},
        )
        self._cache = np.full(1 << _CACHE_BITS, -1)
        return self._number(current)

    def run(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process all byte columns in lockstep, each from its own state. Return the final states and token counts."""
        counts = np.zeros(len(states), np.int64)
        for symbols in chunks:
            keys = states << 8 | symbols
            slots = (keys * 0x9E3779B1 >> 20) & (len(self._cache) - 1)
            transitions = self._cache.take(slots)
            misses = np.flatnonzero(transitions >> _VALUE_BITS != keys)
            if len(misses):
                get_compiled = self._transitions.get
                transitions[misses] = [
                    get_compiled(key) or self._compile(key)
                    for key in keys[misses].tolist()
                ]
                self._cache[slots[misses]] = transitions[misses]
            counts += transitions & ((1 << _COUNT_BITS) - 1)
            states = (transitions >> _COUNT_BITS) & ((1 << _STATE_BITS) - 1)
        return states, counts

    def _compile(self, key: int) -> int:
        decode_buffer, run, split_buffer, merge_buffer = self._states[key >> 8]
        chars, token_count, decode_buffer = self._read(decode_buffer, key & 0xFF)
        for char in chars:
            parts, run, split_buffer = _pretokenize_step(
                run, split_buffer, char, self._kind(char)
            )
            for part in parts:
                count, merge_buffer = self._merge(merge_buffer, part)
                token_count += count
        next_state = self._number(State(decode_buffer, run, split_buffer, merge_buffer))
        transition = self._transitions[key] = (
            key << _VALUE_BITS | next_state << _COUNT_BITS | token_count
        )
        return transition

    def _number(self, state: State) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _read(self, decode_buffer: bytes, byte: int) -> tuple[list[str], int, bytes]:
        """Consume one byte and return the decoded characters, the special token count and the remaining bytes."""
        at_end = byte == END_OF_TEXT
        decode_buffer += b"" if at_end else bytes([byte])
        chars, special_count = [], 0
        while decode_buffer and (at_end or decode_buffer not in self._special_starts):
            special = max(
                filter(decode_buffer.startswith, self._specials), key=len, default=b""
            )
            char = (
                _NOTHING
                if special
                else utf_8_decode(decode_buffer, "surrogateescape", at_end)[0][:1]
            )
            if not (special or char):
                break
            chars.append(char)
            special_count += bool(special)
            decode_buffer = decode_buffer[len(special or _encode_utf8(char)) :]
        return chars + [_NOTHING] * at_end, special_count, decode_buffer

    def _kind(self, char: str) -> str:
        """Classify a character using the ``tokenizers`` library, whose Unicode tables may differ from Python's."""
        if char not in self._kinds:
            pretokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
            valid_char = char.encode(errors="replace").decode()
            matching_kinds = (
                kind
                for kind in (_LETTER, _NUMBER, _OTHER)
                if len(pretokenize(kind + valid_char)) == 1
            )
            self._kinds[char] = next(matching_kinds, _SPACE)
        return self._kinds[char]

    def _merge(self, merge_buffer: bytes, part: str | None) -> tuple[int, bytes]:
        """Extend or end the current pre-token and return the number of finalized tokens and the remaining bytes.

        The first token covering any later input starts either here or at an earlier offset that begins a token prefix.
        A boundary is final if it appears when tokenizing the bytes before each of those offsets.
        """
        if part is _TOKEN_BOUNDARY:
            return self._boundaries(merge_buffer).bit_count() - 1, b""
        pretoken = merge_buffer + _encode_utf8(part)
        final_mask = self._boundaries(pretoken)
        for start in range(len(pretoken)):
            if pretoken[start:] in self._token_starts:
                final_mask &= self._boundaries(pretoken[:start])
        return final_mask.bit_count() - 1, pretoken[final_mask.bit_length() - 1 :]

    def _boundaries(self, pretoken: bytes) -> int:
        """Return a bitmask of token boundary offsets, treating ``pretoken`` as complete."""
        if pretoken not in self._boundary_sets:
            offsets = list(range(len(pretoken) + 1))
            while len(offsets) > 2:
                pairs = zip(offsets, offsets[1:], offsets[2:])
                rank, pos = min(
                    (self._ranks.get((pretoken[a:b], pretoken[b:c]), math.inf), b)
                    for a, b, c in pairs
                )
                if rank == math.inf:
                    break
                offsets.remove(pos)
            self._boundary_sets[pretoken] = sum(1 << offset for offset in offsets)
        return self._boundary_sets[pretoken]


def _pretokenize_step(
    run: str, split_buffer: str, char: str, kind: str
) -> tuple[list[str | None], str, str]:
    """Advance the byte-level split pattern by one character.

    Return the emitted text and boundaries, and the updated ``run`` and ``split_buffer``. A pre-token is a contraction
    or a run of one character class. The last whitespace character before other text is split from its run, and is
    prepended to that text if it is a plain space.
    """
    parts = []
    if split_buffer.startswith("'"):
        if split_buffer + char in _CONTRACTIONS:
            return [split_buffer + char, _TOKEN_BOUNDARY], _NOTHING, ""
        if char and split_buffer + char in _CONTRACTION_STARTS:
            return [], run, split_buffer + char
        parts, run = (
            (["'"], _OTHER)
            if split_buffer == "'"
            else (["'", _TOKEN_BOUNDARY, split_buffer[1]], _LETTER)
        )
    elif split_buffer and kind in (_SPACE, _NOTHING):
        parts = [split_buffer]
    elif split_buffer:
        parts = [_TOKEN_BOUNDARY, split_buffer]
        run = kind if split_buffer == " " else _SPACE
    if kind != run:
        parts.append(_TOKEN_BOUNDARY)
    if kind == _SPACE or (char == "'" and kind != run):
        return parts, kind, char
    return [*parts, char], kind, ""


def _encode_utf8(text: str) -> bytes:
    """Encode as UTF-8, round-tripping the invalid bytes that are read when a scan starts mid-character."""
    return text.encode(errors="surrogateescape")


def _proper_prefixes(tokens) -> set[bytes]:
    return {token[:end] for token in tokens for end in range(1, len(token))}


def _byte_alphabet() -> dict[int, int]:
    """Map the placeholder code points of a byte-level vocabulary back to byte values.

    Printable bytes represent themselves; the rest are assigned consecutive code points starting at U+0100.
    """
    alphabet = set(map(ord, ByteLevel.alphabet()))
    return dict(enumerate((byte for byte in range(256) if byte not in alphabet), 0x100))


def _validate_byte_level_bpe(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    unsupported_options = [
        tokenizer.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in tokenizer["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        "merges" not in model
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only a byte-level BPE tokenizer without a normalizer or further options can be compiled."
        )
