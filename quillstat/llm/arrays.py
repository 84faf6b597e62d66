"""NumPy views over the Arrow batches passed to Spark tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

from quillstat.sources.scratch import ship_library

# Bytes of text a task processes at a time, to bound array sizes. A longer text gets its own slice.
SLICE_BYTES = 4 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_tasks(spark: SparkSession) -> None:
    """Ship the library to executors and cap Arrow batches at one slice, unless already configured.

    Several copies of a batch exist at once, in the JVM and in Python, all outside Spark's heap.
    """
    ship_library(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, SLICE_BYTES * 15 // 16)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with total size within ``limit``, or with one oversized item."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_text_ranges(texts: pa.Array) -> Iterator[slice]:
    """Yield size-bounded row ranges of ``texts``, releasing unused Arrow memory after each."""
    for row_range in bounded_ranges(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
        yield row_range
        pa.default_memory_pool().release_unused()


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices of the batches, each holding a bounded amount of ``text``."""
    for batch in batches:
        for row_range in iter_text_ranges(batch["text"]):
            yield batch[row_range]


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from ``data`` and byte offsets; the inverse of ``to_byte_buffer``."""
    buffers = [None, *(pa.py_buffer(np.ascontiguousarray(a)) for a in (offsets, data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 output function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique 64-bit hashes and the index of each input hash among them.

    ``sort`` is several times faster than ``argsort``, so each index is packed into the low bits of
    its hash. Hashes that differ only in those bits are reordered afterwards.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
    order = (packed & index_mask).view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order.take(np.argsort(sorted_hashes, kind="stable"))
        sorted_hashes = hashes.take(order)
    is_first = np.ones(len(hashes), bool)
    codes = np.empty(len(hashes), np.int64)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    codes[order] = np.cumsum(is_first) - 1
    return sorted_hashes[is_first], codes


def extend_ngram_hashes(hashes: np.ndarray, next_word_hashes: np.ndarray) -> np.ndarray:
    """Combine n-gram hashes with the next word's hash to produce (n+1)-gram hashes."""
    return splitmix64(hashes) + next_word_hashes


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` has ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace. The texts must not be null."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces empty tokens.
        is_word = codes != encoded.dictionary.index("").as_py()
        return cls(
            encoded.dictionary,
            codes[is_word],
            sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return self.vocabulary_hashes().take(self.codes)

    def vocabulary_hashes(self) -> np.ndarray:
        """Hash each vocabulary entry. The vocabulary may include an unused empty string."""
        words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def lengths(self) -> np.ndarray:
        """Return the length of each word in code points."""
        return pc.utf8_length(self.vocabulary).to_numpy()[self.codes]
