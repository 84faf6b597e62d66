"""Encode text with the ``tokenizers`` library, tokenizing each distinct word only once.

Common tokenizers never merge a character with the whitespace after it, or a letter with the
punctuation after it. A text can therefore be split at those boundaries, and concatenating the token
ids of its parts gives exactly the token ids of the full text.
"""

import json
import os
import string
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quillstat.llm.arrays import from_byte_buffer, to_byte_buffer

# Token ids are passed between operators as binary values of packed little-endian uint32.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Each worker caches the token ids of about a million words.
CACHE_BYTES = 48 << 20
_MAX_CACHE_CHUNKS = 256

# Pre-tokenizer pattern used by tokenizers that drop whitespace before applying their model.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Bit flags for byte classes that can start a new part. Accents, Greek and Cyrillic end at U+045F.
_SPACE, _PUNCTUATION = 1, 2
_LAST_COMMON_LETTER = 0x45F


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a ``tokenizers`` JSON file, serialized with the tasks that need it."""

    content: str = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "TokenizerFile":
        """Read a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
        return cls(Path(folder, name).read_text(encoding="utf-8"))

    def build(self) -> Tokenizer:
        """Build the tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def settings(self) -> dict:
        """Return the parsed tokenizer configuration."""
        return json.loads(self.content)


def encode(
    file: TokenizerFile, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
    data, offsets = to_byte_buffer(texts)
    cache = _get_encoding_cache(file)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[cache.word_ends(data)] = True
    boundaries = np.flatnonzero(is_boundary)

    parts = from_byte_buffer(data, boundaries).dictionary_encode()
    id_bytes, part_offsets = to_byte_buffer(
        cache.ids_of(parts.dictionary).take(parts.indices)
    )
    starts = (
        part_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_ID_DTYPE.itemsize
    )
    return np.insert(
        id_bytes.view(TOKEN_ID_DTYPE), starts[1:], end_id
    ), starts + np.arange(len(starts))


def _build_split_table() -> np.ndarray:
    """Build a lookup from a part's last two bytes to the byte classes that can start the next part."""
    allowed = np.zeros((256, 256), np.uint8)
    allowed[:, 0x21:] = _SPACE
    allowed[:, list(string.ascii_letters.encode())] |= _PUNCTUATION
    for character in map(chr, range(0x80, 0x3001)):
        suffix = tuple(character.encode()[-2:])
        if character.isspace():
            allowed[suffix] = 0
        elif character.isalpha() and ord(character) <= _LAST_COMMON_LETTER:
            allowed[suffix] |= _PUNCTUATION
    return allowed


class _EncodingCache:
    """A size-bounded cache of token ids for text parts, populated on demand."""

    def __init__(self, file: TokenizerFile) -> None:
        self.tokenizer = file.build()
        self.cache = pa.schema(
            {"part": pa.binary(), "ids": pa.large_binary()}
        ).empty_table()
        self.allowed = _build_split_table()
        self.kinds = np.zeros(256, np.uint8)
        if _respects_word_boundaries(settings := file.settings()):
            added_token_chars = "".join(
                token["content"] for token in settings["added_tokens"]
            )
            self.kinds[
                [ord(c) for c in string.punctuation if c not in added_token_chars]
            ] = _PUNCTUATION
            self.kinds[list(b" \n")] = _SPACE

    def word_ends(self, data: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which UTF-8 text can be safely split."""
        pos = np.flatnonzero(self.kinds[data[2:]] != 0) + 2
        return pos[
            self.allowed[data[pos - 2], data[pos - 1]] & self.kinds[data[pos]] != 0
        ]

    def ids_of(self, parts: pa.Array) -> pa.Array:
        """Return the token ids for each of ``parts``, which must be distinct."""
        part_indices = pc.index_in(self.cache["part"], value_set=parts)
        hit_indices = part_indices.drop_null().to_numpy()
        is_miss = np.ones(len(parts), bool)
        is_miss[hit_indices] = False
        new_parts = parts.filter(is_miss)
        new_ids = pa.array(map(self._encode, new_parts.to_pylist()), pa.large_binary())
        ids = pa.concat_arrays(
            [*self.cache["ids"].filter(part_indices.is_valid()).chunks, new_ids]
        )

        self.cache = pa.concat_tables(
            [self.cache, pa.table({"part": new_parts, "ids": new_ids})]
        )
        while self.cache.nbytes > CACHE_BYTES:
            # Evict the newest half, since the words seen first tend to be the most frequent.
            self.cache = self.cache[: len(self.cache) // 2]
        if self.cache["part"].num_chunks > _MAX_CACHE_CHUNKS:
            self.cache = self.cache.combine_chunks()
        return ids.take(
            np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_miss)]))
        )

    def _encode(self, part: bytes) -> bytes:
        encoded = self.tokenizer.encode(part.decode(), add_special_tokens=False)
        return np.array(encoded.ids, TOKEN_ID_DTYPE).tobytes()


@lru_cache(maxsize=1)
def _get_encoding_cache(file: TokenizerFile) -> _EncodingCache:
    return _EncodingCache(file)


def _respects_word_boundaries(settings: dict) -> bool:
    """Return whether a tokenizer is known to encode words independently. Others get unsplit texts."""

    def get_steps(part: dict | None, sequence_key: str) -> list[dict]:
        return part.get(sequence_key, [part]) if part else []

    def is_split_safe(step: dict) -> bool:
        collapses_whitespace = step == {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        }
        return collapses_whitespace or step["type"] in ("NFC", "Lowercase")

    first, *_ = get_steps(settings["pre_tokenizer"], "pretokenizers") or [
        {"type": None}
    ]
    if first["type"] == "ByteLevel":
        splits_words = first.get("use_regex", True) and not first["add_prefix_space"]
    else:
        splits_words = (
            first.get("pattern") == {"Regex": _WORD_SPLIT_PATTERN}
            and first["behavior"] == "Removed"
        )
    added_tokens = settings["added_tokens"]
    return (
        splits_words
        and all(map(is_split_safe, get_steps(settings["normalizer"], "normalizers")))
        and all(
            [t["content"]] == t["content"].split() and not t["rstrip"]
            for t in added_tokens
        )
    )
