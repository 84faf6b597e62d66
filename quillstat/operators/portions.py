"""Resize Arrow record batches to bound task memory, and serialize them for cheaper shuffles."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_batches(
    batches: Iterable[pa.RecordBatch], list_col: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that each batch has at most ``size`` total elements in ``list_col``.

    A row that exceeds the limit gets its own batch. Each row counts as one extra element, so
    batches of empty lists are bounded too.
    """
    buffer, capacity = [], size
    for batch in batches:
        lengths = pc.list_value_length(batch[list_col]).fill_null(0).to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lengths + 1)])
        start = 0
        while start < len(batch):
            split_index = (
                np.searchsorted(offsets, offsets[start] + capacity, "right") - 1
            )
            stop = max(split_index, start if buffer else start + 1)
            buffer.append(batch.slice(start, stop - start))
            capacity = capacity - (offsets[stop] - offsets[start])
            start = stop
            if start < len(batch):
                yield pa.concat_batches(buffer)
                buffer, capacity = [], size
    if buffer:
        yield pa.concat_batches(buffer)


def serialize_rows(batch: pa.RecordBatch) -> bytes:
    """Serialize a record batch to Arrow IPC bytes, with per-column zstd compression."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def unpack(packed: bytes) -> pa.RecordBatch:
    """Deserialize a record batch written by ``serialize_rows``."""
    return pa.ipc.open_stream(packed).read_next_batch()
