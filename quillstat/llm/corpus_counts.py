"""Look up the corpus-wide count of every n-gram in every document.

An aggregation and a join would shuffle one row per n-gram three times and be skewed by common
n-grams. Instead, each slice of documents pre-aggregates its n-grams and sends them to hash buckets
as packed requests. Each bucket sums the counts and responds to every slice in request order. A key
therefore costs a few bytes per slice, regardless of its frequency. The slice itself is compressed
and stored in the first shuffle under its own address until the responses are ready.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from quillstat.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    factorize_hashes,
    sizes_to_offsets,
    prepare_tasks,
    iter_text_slices,
)
from quillstat.operators.joins import repartition_for_fan_out, get_shuffle_partitions

KEYS_PER_BUCKET = 1_000_000

# Bucket addresses are non-negative; slice addresses are negative.
_MESSAGE_SCHEMA = pa.schema(
    {
        "address": pa.int64(),
        "sender": pa.int64(),
        "content": pa.binary(),
        "counts": pa.binary(),
    }
)
_VARINT_LIMITS = 128 ** np.arange(1, 9)


class SliceAnalysis(Protocol):
    """The n-grams of a slice: uniformly distributed 64-bit ``keys``, each with a row of ``amounts``."""

    keys: np.ndarray
    amounts: np.ndarray

    def finish(self, totals: np.ndarray) -> pa.Table:
        """Return the slice's result, given each key's amounts summed across all slices."""


def map_with_counts(
    docs: DataFrame,
    analyse: Callable[[pa.RecordBatch], SliceAnalysis],
    schema: pa.Schema,
    expected_keys: int,
    key_bytes: int,
) -> DataFrame:
    """Analyse each slice of ``docs`` using corpus-wide counts. ``text`` must not be null.

    ``expected_keys`` estimates the number of keys across all slices and is only used to size the
    buckets. Within a bucket, keys are compared on their low ``key_bytes`` bytes. A key is never
    undercounted, and is overcounted with probability at most ``KEYS_PER_BUCKET / 256 ** key_bytes``.
    """
    prepare_tasks(docs.sparkSession)
    n_buckets = max(get_shuffle_partitions(docs), expected_keys // KEYS_PER_BUCKET + 1)
    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)

    def aggregate_bucket(requests: pa.Table) -> pa.Table:
        is_bucket = requests["address"][0].as_py() >= 0
        return (
            _aggregate_count_requests(requests, key_bytes)
            if is_bucket
            else _MESSAGE_SCHEMA.empty_table()
        )

    def finish_slice(messages: pa.Table, responses: pa.Table) -> pa.Table:
        if messages["address"][0].as_py() >= 0:
            return schema.empty_table()
        (content,) = messages["content"]
        analysis = analyse(pa.ipc.open_stream(content.as_buffer()).read_next_batch())
        keys, inverse_indices = factorize_hashes(analysis.keys)
        totals = _from_varints(to_byte_buffer(responses.sort_by("sender")["counts"])[0])
        totals = totals.reshape(len(keys), analysis.amounts.shape[1])
        return analysis.finish(totals.take(inverse_indices, axis=0))

    # Sort deterministically so that a retried task produces the same slices.
    sorted_df = docs.sortWithinPartitions(xxhash64("text"), *docs.columns)
    requests_df = sorted_df.mapInArrow(
        partial(_emit_count_requests, analyse, n_buckets, key_bytes), message_schema
    )
    grouped_requests = repartition_for_fan_out(requests_df, "address").groupBy(
        "address"
    )
    grouped_responses = grouped_requests.applyInArrow(
        aggregate_bucket, message_schema
    ).groupBy("address")
    return grouped_requests.cogroup(grouped_responses).applyInArrow(
        finish_slice, from_arrow_schema(schema)
    )


def _emit_count_requests(
    analyse: Callable[[pa.RecordBatch], SliceAnalysis],
    n_buckets: int,
    key_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for slice_id, batch in enumerate(
        iter_text_slices(batches), TaskContext.get().partitionId() << 32
    ):
        content = _serialize_batch(batch)
        address = ~(xxhash.xxh3_64_intdigest(content, seed=slice_id) >> 1)
        yield pa.record_batch(
            [[address], [address], [content], [None]], schema=_MESSAGE_SCHEMA
        )

        analysis = analyse(batch)
        keys, _, sums = _sum_by_key(analysis.keys, analysis.amounts)
        buckets, sizes = np.unique((keys >> 32) * n_buckets >> 32, return_counts=True)
        offsets = sizes_to_offsets(sizes)
        truncated_keys = (
            keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :key_bytes].ravel()
        )
        columns = [
            buckets.astype(np.int64),
            np.full(len(buckets), address),
            from_byte_buffer(truncated_keys, offsets * key_bytes),
            _to_varints(sums, offsets),
        ]
        yield pa.record_batch(columns, schema=_MESSAGE_SCHEMA)


def _aggregate_count_requests(requests: pa.Table, key_bytes: int) -> pa.Table:
    truncated_keys, offsets = to_byte_buffer(requests["content"])
    keys = np.zeros((len(truncated_keys) // key_bytes, 8), np.uint8)
    keys[:, -key_bytes:] = truncated_keys.reshape(-1, key_bytes)
    amounts = _from_varints(to_byte_buffer(requests["counts"])[0]).reshape(
        len(keys), -1
    )
    _, inverse_indices, sums = _sum_by_key(keys.view("<u8").ravel(), amounts)
    totals = _to_varints(sums.take(inverse_indices, axis=0), offsets // key_bytes)
    null_content = pa.nulls(len(requests), pa.binary())
    return pa.table(
        [requests["sender"], requests["address"], null_content, totals],
        schema=_MESSAGE_SCHEMA,
    )


def _sum_by_key(
    keys: np.ndarray, amounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, the inverse indices, and the summed amounts per key."""
    distinct_keys, inverse_indices = factorize_hashes(keys)
    sums = np.empty((len(distinct_keys), amounts.shape[1]), np.int64)
    for column, weights in enumerate(amounts.T):
        sums[:, column] = np.bincount(inverse_indices, weights)
    return distinct_keys, inverse_indices, sums


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _to_varints(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode ``counts`` as base-128 varints, with one binary value per row range in ``offsets``."""
    remaining = counts.ravel()
    starts = sizes_to_offsets(1 + np.searchsorted(_VARINT_LIMITS, remaining, "right"))
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(positions):
        has_more = remaining > 127
        data[positions] = remaining & 127 | has_more * 128
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return from_byte_buffer(data, starts[offsets * counts.shape[1]])


def _from_varints(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending = np.arange(len(positions))
    while len(positions):
        has_more = data[positions - 1] > 127
        positions = positions[has_more] - 1
        pending = pending[has_more]
        values[pending] = values[pending] << 7 | data[positions] & 127
    return values
