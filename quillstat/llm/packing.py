"""Packing documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Each document fills as many full sequences as it can, and its remainder is buffered in a pool. Each
further sequence starts with the longest remainder, and a subset-sum over the length counts selects
the remainders that fill it most tightly. A pool of a few thousand remainders already packs almost
perfectly, so each task keeps its own pool and tokens are never shuffled.
"""

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quillstat.llm.arrays import prepare_tasks, iter_text_slices
from quillstat.llm.columns import sanitized_text
from quillstat.llm.encoding import TOKEN_ID_DTYPE, TokenizerFile, encode

POOL_TOKENS = 4_000_000

_BATCH_TOKENS = 250_000
_SEQUENCE_BITS = 33
_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECES_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("ids", pa.binary())]
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens in this piece."""
        return len(self.ids) // TOKEN_ID_DTYPE.itemsize

    def cut(self, begin: int, end: int) -> "Piece":
        """Return the token slice ``[begin, end)``, relative to this piece."""
        ids = self.ids[begin * TOKEN_ID_DTYPE.itemsize : end * TOKEN_ID_DTYPE.itemsize]
        return Piece(self.doc_id, self.doc_tokens, self.start + begin, ids)


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    capacity: int = 1024,
    max_slack: int = 8,
) -> DataFrame:
    """Tokenize each row's ``text``, append ``end_id`` and pack the tokens into sequences.

    Returns one row per piece. A piece holds ``length`` token ``ids`` from position ``start`` of
    ``doc_id``, which has ``doc_tokens`` tokens, and is placed at ``offset`` in ``sequence_id``.
    Sequences whose best packing leaves more than ``max_slack`` unused positions are filled by
    splitting pieces further; set ``max_slack`` to ``capacity`` to disable this.

    Null or empty text yields only the end id. Duplicate rows are each packed, and a null ``doc_id``
    is preserved. Sequence ids are unique but not consecutive, and the output is deterministic for
    the same input partitions.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    prepare_tasks(docs.sparkSession)

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in iter_text_slices(batches):
            ids, offsets = encode(tokenizer, batch["text"], end_id)
            bounds = offsets.tolist()
            for doc_id, begin, end in zip(
                batch["doc_id"].to_pylist(), bounds, bounds[1:]
            ):
                yield Piece(doc_id, end - begin, 0, ids[begin:end].tobytes())

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        sequences = enumerate(
            _pack_sequences(tokenize(batches), capacity, max_slack), first_id
        )
        while chunk := list(islice(sequences, 1 + _BATCH_TOKENS // capacity)):
            yield _to_record_batch(chunk)

    # Sort within partitions so that a retried task produces the same sequences.
    texts = docs.select(col("doc_id").cast("long"), sanitized_text())
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    return sorted_texts.mapInArrow(pack_partition, from_arrow_schema(_PIECES_SCHEMA))


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 1024
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``n_tokens``, piece ``offsets`` and ``ids``.

    The ids are padded to ``capacity``, unless the token count is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(capacity)
    unpadded_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little"))
    ids = rpad(
        unpadded_ids, (length * TOKEN_ID_DTYPE.itemsize).cast("int"), padding
    ).alias("ids")
    return sequences.select(
        "sequence_id", "n_tokens", col("pieces.offset").alias("offsets"), ids
    )


def iter_packing_patterns(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield patterns (multisets of lengths) and their repeat counts until ``counts`` is covered."""
    remaining = Counter(counts)
    lengths = sorted(+remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = _closest_subset_sum(lengths, remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1

        repeats = min(remaining[length] // count for length, count in pattern.items())
        yield pattern, repeats
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                lengths.remove(length)


def _closest_subset_sum(
    lengths: list[int], counts: Mapping[int, int], max_sum: int
) -> Counter:
    """Select the lengths with the largest sum that does not exceed ``max_sum``.

    Short lengths are used last because they are easiest to place. Bit s of ``reachable`` is set if
    a subset of the lengths tried so far sums to s.
    """
    reachable = 1
    sum_mask = (2 << max_sum) - 1
    history = []
    for length in reversed(lengths[: bisect_right(lengths, max_sum)]):
        history.append((length, reachable))
        for _ in range(min(counts[length], max_sum // length)):
            reachable |= (reachable << length) & sum_mask
        if reachable >> max_sum:
            break

    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _pack_sequences(
    documents: Iterable[Piece], capacity: int, max_slack: int
) -> Iterator[list[Piece]]:
    pool, pool_size = defaultdict(list), 0
    for document in documents:
        for begin in range(0, document.length, capacity):
            piece = document.cut(begin, begin + capacity)
            if piece.length == capacity:
                yield [piece]
            else:
                pool[piece.length].append(piece)
                # Account for the fixed memory overhead of each piece.
                pool_size += piece.length + 50
        if pool_size >= POOL_TOKENS:
            yield from _flush_pool(pool, capacity, max_slack)
            pool_size = 0
    yield from _flush_pool(pool, capacity, max_slack)


def _flush_pool(
    pool: dict[int, list[Piece]], capacity: int, max_slack: int
) -> Iterator[list[Piece]]:
    leftover_pieces = []
    for pattern, repeats in iter_packing_patterns(
        {n: len(pieces) for n, pieces in pool.items()}, capacity
    ):
        lengths = sorted(pattern.elements(), reverse=True)
        for _ in range(repeats):
            sequence = [pool[length].pop() for length in lengths]
            if capacity - sum(lengths) <= max_slack:
                yield sequence
            else:
                leftover_pieces += sequence
    yield from _concat_and_split(leftover_pieces, capacity)


def _concat_and_split(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Concatenate pieces, each shorter than ``capacity``, and split them at sequence boundaries."""
    sequence, remaining = [], capacity
    for piece in pieces:
        if piece.length >= remaining:
            yield [*sequence, piece.cut(0, remaining)]
            piece = piece.cut(remaining, piece.length)
            sequence = []
            remaining = capacity
        if piece.length:
            sequence.append(piece)
            remaining -= piece.length
    if sequence:
        yield sequence


def _to_record_batch(sequences: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    rows = []
    for sequence_id, pieces in sequences:
        offset = 0
        for doc_id, doc_tokens, start, ids in pieces:
            length = len(ids) // TOKEN_ID_DTYPE.itemsize
            rows.append((doc_id, start, length, doc_tokens, sequence_id, offset, ids))
            offset += length
    return pa.record_batch(
        [list(column) for column in zip(*rows)], schema=_PIECES_SCHEMA
    )
