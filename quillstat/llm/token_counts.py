"""Exact token counts from a compiled transducer, in one pass without a shuffle.

A transducer consumes bytes sequentially. To vectorise it, each task splits its bytes into chunks
and runs them in parallel. This gives each chunk a state map from its possible entry states to an
exit state and a token count delta. State maps compose associatively, so a parallel prefix scan
yields the actual state and count at the start of every chunk (Ladner and Fischer, 1980).
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from quillstat.llm.arrays import prepare_tasks, iter_text_ranges
from quillstat.llm.columns import sanitized_text
from quillstat.llm.encoding import TokenizerFile
from quillstat.llm.transducer import (
    START_STATE,
    WORD_START,
    Transducer,
    check_supported,
)

CHUNK_BYTES = 128
CHUNKS_AT_ONCE = 4096
# This many preceding bytes are almost always enough to predict a chunk's entry state.
LOOK_BACK = 24


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Add ``n_tokens``, the number of token ids the tokenizer produces for each row's full ``text``.

    No BOS or EOS token is added, and a special token's string counts as a single token. Null or
    empty text has 0 tokens. Each row is counted independently, including duplicates.
    """
    prepare_tasks(docs.sparkSession)
    check_supported(tokenizer)

    @arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for row_range in iter_text_ranges(texts):
            counts[row_range] = count_tokens_per_text(
                _get_transducer(tokenizer), texts[row_range]
            )
        return pa.array(counts)

    return docs.withColumn("n_tokens", count_tokens_udf(sanitized_text()))


@lru_cache(maxsize=1)
def _get_transducer(tokenizer: TokenizerFile) -> Transducer:
    """Return the worker's cached transducer, so compiled transitions are reused across tasks."""
    return Transducer(tokenizer)


def count_tokens_per_text(transducer: Transducer, texts: pa.Array) -> np.ndarray:
    """Return the number of tokens in each text."""
    segment_offsets = np.arange(len(texts) + 1)
    if transducer.special_pattern:
        segments = pc.split_pattern_regex(texts, transducer.special_pattern)
        texts = segments.flatten()
        segment_offsets = segments.offsets.to_numpy()
    symbols, offsets = transducer.symbols(texts)
    n_special = np.diff(segment_offsets) - 1
    return (
        np.diff(_count_tokens_before(transducer, symbols, offsets[segment_offsets]))
        + n_special
    )


def _count_tokens_before(
    transducer: Transducer, symbols: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the cumulative token count before each of the given positions in ``symbols``."""
    padding = np.full(
        CHUNK_BYTES - len(symbols) % CHUNK_BYTES, WORD_START, symbols.dtype
    )
    chunks = np.concatenate([symbols, padding]).reshape(-1, CHUNK_BYTES)
    chunk_indices, offsets_in_chunk = np.divmod(positions, CHUNK_BYTES)

    counts = np.zeros(len(positions), np.int64)
    state = START_STATE
    total = 0
    for start in range(0, len(chunks), CHUNKS_AT_ONCE):
        batch = chunks[start : start + CHUNKS_AT_ONCE]
        exit_states, deltas, successors = _build_state_maps(
            transducer, batch, transducer.make_room(state)
        )
        arc_totals = deltas.sum(axis=1)
        arcs, prefix_sums = prefix_scan(successors, arc_totals, len(batch))

        in_batch = slice(*np.searchsorted(chunk_indices, [start, start + len(batch)]))
        local_indices = chunk_indices[in_batch] - start
        prefix_mask = np.arange(CHUNK_BYTES) < offsets_in_chunk[in_batch, None]
        counts[in_batch] = (
            total
            + prefix_sums[local_indices]
            + (deltas[arcs[local_indices]] * prefix_mask).sum(axis=1)
        )
        state = exit_states[arcs[-1]]
        total = total + prefix_sums[-1] + arc_totals[arcs[-1]]
    return counts


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray, initial_state: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the state maps of consecutive chunks, starting from ``initial_state``.

    A map has one arc per entry state it covers. Returns each arc's exit state, per-byte token count
    deltas and successor arc in the next chunk. Arc k covers the predicted entry state of chunk k.
    Extra arcs are added where the previous chunk can exit in a different state.
    """
    predicted_states, _ = transducer.run(
        np.full(len(chunks) - 1, START_STATE), chunks[:-1, -LOOK_BACK:]
    )
    exit_states, deltas = transducer.run(
        np.append(initial_state, predicted_states), chunks
    )
    successors = [*range(1, len(chunks)), 0]

    @lru_cache(maxsize=None)
    def run_chunk(entry_state: int, content: bytes) -> tuple[np.ndarray, np.ndarray]:
        return transducer.run(
            np.array([entry_state]), np.frombuffer(content, chunks.dtype)[None]
        )

    extra_arcs = {}
    extra_exit_states = []
    extra_deltas = []
    for mismatch in np.flatnonzero(exit_states[:-1] != predicted_states).tolist():
        arc, entry_state = mismatch, int(exit_states[mismatch])
        for chunk in range(mismatch + 1, len(chunks)):
            if (
                entry_state == predicted_states[chunk - 1]
                or (chunk, entry_state) in extra_arcs
            ):
                successors[arc] = extra_arcs.get((chunk, entry_state), chunk)
                break
            successors[arc] = arc = extra_arcs[chunk, entry_state] = len(successors)
            successors.append(0)
            exit_state, chunk_deltas = run_chunk(entry_state, chunks[chunk].tobytes())
            extra_exit_states.append(exit_state)
            extra_deltas.append(chunk_deltas)
            entry_state = int(exit_state[0])
    exit_states = np.concatenate([exit_states, *extra_exit_states])
    deltas = np.concatenate([deltas, *extra_deltas])
    return exit_states, deltas, np.array(successors)


def prefix_scan(
    successors: np.ndarray, deltas: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``n`` arcs on the path from arc 0 and their exclusive prefix sums of deltas.

    Uses pointer jumping: each step composes every map with its successor, doubling its span.
    """
    arcs = np.zeros(1, np.int64)
    prefix_sums = np.zeros(1, np.int64)
    while len(arcs) < n:
        arcs, prefix_sums = np.append(arcs, successors[arcs]), np.append(
            prefix_sums, prefix_sums + deltas[arcs]
        )
        successors, deltas = successors[successors], deltas + deltas[successors]
    return arcs[:n], prefix_sums[:n]
