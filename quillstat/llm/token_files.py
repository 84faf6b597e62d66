"""File format and I/O for a token store, used by Spark tasks and data loaders.

::

    store.json           bytes per token id and number of index partitions; written last
    ids/000007.bin       a shard: raw little-endian token ids, with documents concatenated
    index/000002.bin     an index partition: cells per level, the cells, then one record per slot
    keys/                Parquet: the key of every document

A key's MD5 digest determines its index partition, its slot and the slot's expected fingerprint.
Every file is written under a unique temporary name and then renamed, so tasks are safe to retry.
The folder must be on a file system that PyArrow supports, such as local disk, HDFS, S3 or GCS.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quillstat.llm import perfect_hash
from quillstat.llm.encoding import TOKEN_ID_DTYPE
from quillstat.sources.files import resolve_arrow_path

DIGEST_DTYPE = np.dtype([("part", ">u4"), ("hash", "<u8"), ("fingerprint", "<u4")])

# ``offset`` is a document's token offset within its shard; ``start`` is its global token offset.
LOCATION_FIELDS = [
    ("shard", "<u4"),
    ("offset", "<u8"),
    ("n_tokens", "<u4"),
    ("start", "<u8"),
]
RECORD_DTYPE = np.dtype([("fingerprint", "<u4"), *LOCATION_FIELDS])

_WIDTH_DTYPE = np.dtype("<u4")
_MAX_POINT_READS = 16


@dataclass(frozen=True)
class _FileBackedArray:
    """An array backed by an open file, which reads only the requested range or elements."""

    file: pa.NativeFile
    position: int
    dtype: np.dtype

    def read(self, start: int, count: int) -> np.ndarray:
        item_size = self.dtype.itemsize
        content = self.file.read_at(
            int(count) * item_size, self.position + int(start) * item_size
        )
        return np.frombuffer(content, self.dtype, int(count))

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        if len(indices) <= _MAX_POINT_READS:
            return np.array([self.read(index, 1)[0] for index in indices], self.dtype)
        return self.read(indices.min(), np.ptp(indices) + 1)[indices - indices.min()]


@dataclass(frozen=True)
class TokenFiles:
    """The store's files under ``folder``, a URI or absolute path. Requires no Spark session."""

    folder: str
    id_bytes: int
    index_parts: int = 0

    @classmethod
    def open(cls, folder: str) -> "TokenFiles":
        """Open a committed store."""
        file_system, path = resolve_arrow_path(folder)
        with file_system.open_input_stream(f"{path}/store.json") as file:
            return cls(folder, **json.loads(file.read()))

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids using a few small reads, or None if it is not found."""
        key = f"{copy}" if doc_id is None else f"{doc_id}:{copy}"
        digests = np.frombuffer(
            hashlib.md5(key.encode(), usedforsecurity=False).digest(), DIGEST_DTYPE
        )
        _, records = self.look_up(int(digests["part"][0]) % self.index_parts, digests)
        return self.read_ids(records) if len(records) else None

    def look_up(
        self, partition_id: int, digests: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the digests found in an index partition, and their records."""
        with self._open("index", partition_id) as file:
            widths = _FileBackedArray(file, 0, _WIDTH_DTYPE).read(
                0, perfect_hash.MAX_LEVELS
            )
            cells = _FileBackedArray(file, widths.nbytes, perfect_hash.CELL_DTYPE)
            slots = perfect_hash.lookup_slots(digests["hash"], widths, cells)
            candidates = np.flatnonzero(slots >= 0)
            records_offset = (
                widths.nbytes + int(widths.sum()) * perfect_hash.CELL_DTYPE.itemsize
            )
            records = _FileBackedArray(file, records_offset, RECORD_DTYPE)[
                slots[candidates]
            ]
        is_match = records["fingerprint"] == digests["fingerprint"][candidates]
        return candidates[is_match], records[is_match]

    def read_ids(self, records: np.ndarray) -> np.ndarray:
        """Return the concatenated token ids of documents in one shard, coalescing adjacent reads."""
        starts = records["offset"]
        ends = starts + records["n_tokens"]
        gaps = np.flatnonzero(starts[1:] != ends[:-1])
        with self._open("ids", records["shard"][0]) as file:
            ids = _FileBackedArray(file, 0, self.id_type)
            ranges = zip(starts[np.append(0, gaps + 1)], ends[np.append(gaps, -1)])
            return np.concatenate(
                [ids.read(start, end - start) for start, end in ranges],
                dtype=TOKEN_ID_DTYPE,
            )

    @property
    def id_type(self) -> np.dtype:
        """The on-disk dtype of a token id."""
        return np.dtype(f"<u{self.id_bytes}")

    def create_shard(self, shard: int) -> AbstractContextManager[pa.NativeFile]:
        """Return a context manager for writing a shard's token ids."""
        return self._create(_relative_path("ids", shard))

    def write_index(
        self, partition_id: int, digests: np.ndarray, records: np.ndarray
    ) -> None:
        """Build and write the index partition that maps the digests to their records."""
        widths, cells = perfect_hash.build(digests["hash"])
        slots = perfect_hash.lookup_slots(digests["hash"], widths, cells)
        table = np.zeros(len(records), RECORD_DTYPE)
        table[slots] = records
        table["fingerprint"][slots] = digests["fingerprint"]
        with self._create(_relative_path("index", partition_id)) as file:
            for array in (widths, cells, table):
                file.write(array.tobytes())

    def finish(self) -> None:
        """Commit the store by writing ``store.json``, which makes it readable."""
        with self._create("store.json") as file:
            metadata = {"id_bytes": self.id_bytes, "index_parts": self.index_parts}
            file.write(json.dumps(metadata).encode())

    def _open(self, subdir: str, file_number: int) -> pa.NativeFile:
        file_system, path = resolve_arrow_path(self.folder)
        return file_system.open_input_file(
            f"{path}/{_relative_path(subdir, file_number)}"
        )

    @contextmanager
    def _create(self, name: str) -> Iterator[pa.NativeFile]:
        file_system, path = resolve_arrow_path(self.folder)
        target_path = f"{path}/{name}"
        temp_path = f"{target_path}.{uuid.uuid4().hex}.tmp"
        file_system.create_dir(target_path.rpartition("/")[0])
        with file_system.open_output_stream(temp_path) as file:
            yield file
        file_system.move(temp_path, target_path)


def to_index_records(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``LOCATION_FIELDS`` columns to index records, leaving fingerprints unset."""
    records = np.zeros(len(table), RECORD_DTYPE)
    for name, _ in LOCATION_FIELDS:
        records[name] = table[name].to_numpy()
    return records


def _relative_path(subdir: str, file_number: int) -> str:
    return f"{subdir}/{file_number:06d}.bin"
