"""A byte-level BPE tokenizer, compiled into a deterministic transducer that counts tokens.

Every prefix of a word has exactly one BPE encoding, and a token sequence is a valid encoding if and
only if every adjacent pair is (Berglund and van der Merwe, 2023). A state holds the active
hypotheses about where the last token started. A transition consumes one byte and emits a token
count delta, which is negative when earlier tokens are merged into a longer one.

The state space is finite but far larger than any text visits. Transitions are therefore compiled
lazily and cached in a fixed-size hash table that supports vectorised lookups.
"""

import re

import numpy as np
import pyarrow as pa

from quillstat.llm.arrays import to_byte_buffer
from quillstat.llm.encoding import TokenizerFile

# Input symbols are bytes, with this bit set on the first byte of each word.
WORD_START = 256
START_STATE = 0

TABLE_BITS = 22
MAX_TRANSITIONS = 1_000_000

_SYMBOL_BITS, _GAIN_BITS = 9, 16
_GAIN_BIAS = 1 << (_GAIN_BITS - 1)
_UNKNOWN, _LETTER, _DIGIT, _OTHER, _SPACE = range(5)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# A byte-level vocabulary maps printable bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
_BYTE_TO_UNICODE = [
    chr(b if b in _PRINTABLE else 256 + _UNPRINTABLE.index(b)) for b in range(256)
]

# The previous token, the prefix of the next token, and the token count before that prefix
# relative to the length of the current encoding.
Hypothesis = tuple[str, str, int]


def check_supported(tokenizer_file: TokenizerFile) -> None:
    """Raise ValueError if the transducer cannot reproduce the tokenizer's counts."""
    settings = tokenizer_file.settings()
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or not model["vocab"].keys() >= set(_BYTE_TO_UNICODE)
        or settings["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in settings["added_tokens"]
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be compiled")


class Transducer:
    """Marks word boundaries in a byte sequence and counts its tokens."""

    def __init__(self, tokenizer_file: TokenizerFile) -> None:
        tokenizer = tokenizer_file.build()
        self._model = tokenizer.model
        self._splitter = tokenizer.pre_tokenizer
        self._tokens = {
            token: token for token in tokenizer.get_vocab(with_added_tokens=False)
        }
        self._beginnings = {
            t[:end]: t[:end] for t in self._tokens for end in range(1, len(t))
        }
        self._classes = np.full(0x110000, _UNKNOWN, np.uint8)
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self.special_pattern = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._forget()

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts' concatenated symbols and offsets. Texts must have no special tokens."""
        data, offsets = to_byte_buffer(texts)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        is_word_start = self._word_starts(
            code_points, np.searchsorted(char_offsets, offsets)
        )
        symbols = data.astype(np.int16)
        symbols[char_offsets[is_word_start]] |= WORD_START
        return symbols, offsets

    def run(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of ``symbols`` from its state; return final states and per-symbol deltas."""
        deltas = np.empty(symbols.shape[::-1], np.int16)
        for step, column in enumerate(np.ascontiguousarray(symbols.T)):
            transitions = self._moves(
                np.where(column < WORD_START, states << _SYMBOL_BITS, 0) | column
            )
            states, deltas[step] = (
                transitions >> _GAIN_BITS,
                (transitions & (2 * _GAIN_BIAS - 1)) - _GAIN_BIAS,
            )
        return states, deltas.T

    def make_room(self, state: int) -> int:
        """Clear the transition cache if it exceeds its limit, and return the new id of ``state``."""
        hypotheses = self._guesses[state]
        if self._n_transitions > MAX_TRANSITIONS:
            self._forget()
        return self._number(hypotheses)

    def _forget(self) -> None:
        self._table = np.full(
            1 << TABLE_BITS, -1, [("key", np.int64), ("move", np.int64)]
        )
        self._n_transitions = 0
        self._guesses: list[tuple[Hypothesis, ...]] = []
        self._numbers: dict[tuple[Hypothesis, ...], int] = {}
        self._shared: dict[Hypothesis, Hypothesis] = {}
        self._neighbours: dict[str, bool] = {}
        self._number((("", "", 0),))

    def _number(self, hypotheses: tuple[Hypothesis, ...]) -> int:
        if hypotheses not in self._numbers:
            hypotheses = tuple(self._shared.setdefault(h, h) for h in hypotheses)
            self._numbers[hypotheses] = len(self._guesses)
            self._guesses.append(hypotheses)
        return self._numbers[hypotheses]

    def _moves(self, keys: np.ndarray, probe: int = 0) -> np.ndarray:
        """Look up transitions by linear probing, compiling any that are not cached."""
        slots = (keys * 0x1E3779B97F4A7C15 >> (64 - TABLE_BITS)) + probe & len(
            self._table
        ) - 1
        entries = self._table[slots]
        transitions = entries["move"]
        misses = np.flatnonzero(entries["key"] != keys)
        if len(uncached := misses[entries["key"][misses] < 0]):
            keys_by_slot = dict(zip(slots[uncached].tolist(), keys[uncached].tolist()))
            self._table[list(keys_by_slot)] = [
                (key, self._compile(key)) for key in keys_by_slot.values()
            ]
            self._n_transitions += len(keys_by_slot)
        if len(misses):
            transitions[misses] = self._moves(
                keys[misses], probe if len(uncached) else probe + 1
            )
        return transitions

    def _compile(self, key: int) -> int:
        """Return a transition's next state and token count delta, packed into one integer."""
        state = key >> _SYMBOL_BITS
        byte = _BYTE_TO_UNICODE[key & 0xFF]
        extended = [
            (prev_token, prefix + byte, rel_count)
            for prev_token, prefix, rel_count in self._guesses[state]
        ]
        last_token, delta = next(
            (self._tokens[token], rel_count + 1)
            for prev_token, token, rel_count in extended
            if token in self._tokens and self._may_follow(prev_token, token)
        )
        active = [
            (prev_token, self._beginnings[prefix], rel_count - delta)
            for prev_token, prefix, rel_count in extended
            if prefix in self._beginnings
        ]
        return (
            self._number((*active, (last_token, "", 0))) << _GAIN_BITS
            | delta + _GAIN_BIAS
        )

    def _may_follow(self, before: str, token: str) -> bool:
        """Return whether BPE leaves a token pair, or a word's first token, unchanged."""
        pair = f"{before} {token}"
        if pair not in self._neighbours:
            merged = [t.value for t in self._model.tokenize(before + token)]
            self._neighbours[pair] = merged == pair.split(" ")[not before :]
        return self._neighbours[pair]

    def _word_starts(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the pre-tokenizer's word starts, which depend only on local context."""
        classes = self._classes_of(code_points)
        n = len(code_points)
        is_text_start = np.zeros(n + 3, bool)
        is_text_start[offsets] = True
        is_word_start = is_text_start.copy()
        is_word_start[1:n] |= classes[1:] != classes[:-1]

        # The last character of a whitespace run is its own word or, if a space, starts the next word.
        is_space = classes == _SPACE
        is_last_space = is_space[:-1] & ~is_space[1:] & ~is_text_start[1:n]
        is_word_start[: len(is_last_space)] |= is_last_space
        is_word_start[1:n] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(is_word_start[:n] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + step]]
                matches = matches[code_points[matches + step] == ord(letter)]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return is_word_start[:n]

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify characters by probing the pre-tokenizer, so classes match its Unicode version."""
        for code_point in np.unique(
            code_points[self._classes[code_points] == _UNKNOWN]
        ).tolist():
            matching_classes = (
                char_class
                for char_class, example in (
                    (_LETTER, "a"),
                    (_DIGIT, "1"),
                    (_OTHER, "!"),
                )
                if len(self._splitter.pre_tokenize_str(example + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matching_classes, _SPACE)
        return self._classes[code_points]
