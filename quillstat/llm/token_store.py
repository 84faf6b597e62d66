"""Token ids in raw binary shards, with a minimal perfect hash index for lookup by key.

The texts are shuffled once into sorted range partitions, and each task streams its token ids to a
shard. Only the small document location rows are shuffled again, to build the index in partitions of
bounded size. See ``token_files`` for the file format.
"""

from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count,
    floor,
    lit,
    md5,
    substring,
    unhex,
    xxhash64,
    zeroifnull,
)

from quillstat.llm.arrays import (
    from_byte_buffer,
    bounded_ranges,
    to_byte_buffer,
    sizes_to_offsets,
    prepare_tasks,
    iter_text_slices,
)
from quillstat.llm.columns import sanitized_text
from quillstat.llm.encoding import TOKEN_ID_DTYPE, TokenizerFile, encode
from quillstat.llm.token_files import (
    DIGEST_DTYPE,
    LOCATION_FIELDS,
    TokenFiles,
    to_index_records,
)
from quillstat.operators.joins import (
    repartition_for_fan_out,
    lookup_join,
    get_shuffle_partitions,
)
from quillstat.sources import files
from quillstat.sources.scratch import stage

KEYS_PER_INDEX_PART = 250_000

_KEY_SCHEMA = "doc_id long, copy long"
_LOCATION_SCHEMA = ", ".join(
    [_KEY_SCHEMA, *(f"{name} long" for name, _ in LOCATION_FIELDS)]
)
_IDS_PER_READ = 1_000_000


class TokenStore:
    """Reader for a committed store. Documents are keyed by ``doc_id`` and ``copy`` (normally 0)."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        prepare_tasks(spark)
        self.spark = spark
        self.folder = folder
        self.files = TokenFiles.open(files.resolve_uri(spark, folder))

    def keys(self) -> DataFrame:
        """Return the keys of all stored documents."""
        return self.spark.read.schema(_KEY_SCHEMA).parquet(f"{self.folder}/keys")

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return the key, location and token ``ids`` for each row of ``keys_df`` in the store.

        The location is ``shard``, ``offset`` within it, ``n_tokens`` and the global offset ``start``.
        """
        copy = col("copy") if "copy" in keys_df.columns else lit(0)
        requested_df = keys_df.select(
            col("doc_id").cast("long"), copy.cast("long").alias("copy")
        )
        distinct_keys_df = _with_index_partition(
            requested_df.distinct(), self.files.index_parts
        )
        token_files = self.files

        def look_up_locations(table: pa.Table) -> pa.Table:
            matched_indices, records = token_files.look_up(
                table["part"][0].as_py(), _extract_digests(table)
            )
            key_columns = {
                name: table[name].take(matched_indices) for name in ("doc_id", "copy")
            }
            return pa.table(
                key_columns
                | {name: records[name].astype(np.int64) for name, _ in LOCATION_FIELDS}
            )

        locations_df = distinct_keys_df.groupBy("part").applyInArrow(
            look_up_locations, _LOCATION_SCHEMA
        )
        matched_df = lookup_join(requested_df, locations_df, ["doc_id", "copy"])
        repartitioned_df = repartition_for_fan_out(
            matched_df, floor(col("offset") / _IDS_PER_READ), "shard"
        )
        sorted_df = repartitioned_df.sortWithinPartitions("shard", "offset")
        return sorted_df.mapInArrow(
            partial(_read_ids, token_files), f"{_LOCATION_SCHEMA}, ids binary"
        )


def write_store(
    docs: DataFrame, folder: str, tokenizer: TokenizerFile, end_id: int
) -> TokenStore:
    """Tokenize each row's ``text``, append ``end_id`` and write the ids by ascending ``doc_id``.

    Null or empty text is stored as just ``end_id``, and null ``doc_id`` values sort first. Rows with
    the same ``doc_id`` are all stored, numbered deterministically by ``copy``. Empty input produces
    an empty store. There is one shard per shuffle partition. ``folder`` must not already exist.
    """
    spark = docs.sparkSession
    n_partitions = get_shuffle_partitions(docs)
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    prepare_tasks(spark)
    max_token_id = max(end_id, *tokenizer.build().get_vocab().values())
    token_files = TokenFiles(
        files.resolve_uri(spark, folder), 2 if max_token_id < 1 << 16 else 4
    )

    sort_keys = "doc_id", xxhash64("text")
    texts_df = docs.select(col("doc_id").cast("long"), sanitized_text())
    sorted_df = texts_df.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    schema = "doc_id long, shard long, number long, offset long, n_tokens long"
    local_positions_df = stage(
        sorted_df.mapInArrow(
            partial(_write_shard, token_files, tokenizer, end_id), schema
        )
    )

    locations_df = _with_global_positions(local_positions_df)
    locations_df.write.parquet(f"{folder}/keys")
    locations_df = spark.read.schema(locations_df.schema).parquet(f"{folder}/keys")
    token_files = replace(
        token_files,
        index_parts=max(n_partitions, locations_df.count() // KEYS_PER_INDEX_PART + 1),
    )
    _write_index(locations_df, token_files)
    token_files.finish()
    return TokenStore(spark, folder)


def _write_shard(
    stored: TokenFiles,
    tokenizer: TokenizerFile,
    end_id: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    slices = iter_text_slices(batches)
    if (first_slice := next(slices, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    n_rows = 0
    n_ids = 0
    with stored.create_shard(shard) as file:
        for batch in chain([first_slice], slices):
            ids, offsets = encode(tokenizer, batch["text"], end_id)
            file.write(ids.astype(stored.id_type).tobytes())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard),
                    "number": n_rows + np.arange(len(batch)),
                    "offset": n_ids + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
            )
            n_rows, n_ids = n_rows + len(batch), n_ids + len(ids)


def _with_global_positions(local_positions_df: DataFrame) -> DataFrame:
    """Add ``start`` and ``copy``, which depend on preceding shards.

    The unpartitioned window only processes one row per shard.
    """
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_offsets_df = local_positions_df.groupBy("shard").agg(
        zeroifnull(F.sum(count("*")).over(preceding_shards)).alias("rows_before"),
        zeroifnull(F.sum(F.sum("n_tokens")).over(preceding_shards)).alias("ids_before"),
    )
    row_number = col("rows_before") + col("number")
    start = col("ids_before") + col("offset")
    numbered_df = lookup_join(local_positions_df, stage(shard_offsets_df), "shard")
    numbered_df = numbered_df.withColumns({"number": row_number, "start": start})
    first_rows_df = numbered_df.groupBy("doc_id").agg(F.min("number").alias("first"))
    copy = (col("number") - col("first")).alias("copy")
    return lookup_join(numbered_df, first_rows_df, "doc_id").select(
        "doc_id", copy, *(name for name, _ in LOCATION_FIELDS)
    )


def _with_index_partition(keys_df: DataFrame, n_partitions: int) -> DataFrame:
    digest = md5(concat_ws(":", "doc_id", "copy"))
    partition_id = conv(substring(digest, 1, 8), 16, 10).cast("long") % n_partitions
    return keys_df.withColumns({"digest": unhex(digest), "part": partition_id})


def _extract_digests(table: pa.Table) -> np.ndarray:
    return to_byte_buffer(table["digest"])[0].view(DIGEST_DTYPE)


def _write_index(locations_df: DataFrame, stored: TokenFiles) -> None:
    def write_partition(partition: pa.Table, locations: pa.Table) -> pa.Table:
        stored.write_index(
            partition["part"][0].as_py(),
            _extract_digests(locations),
            to_index_records(locations),
        )
        return partition

    # Write empty partitions too, so that a missing file is always an error.
    partitions = (
        locations_df.sparkSession.range(stored.index_parts).toDF("part").groupBy("part")
    )
    cogrouped = partitions.cogroup(
        _with_index_partition(locations_df, stored.index_parts).groupBy("part")
    )
    cogrouped.applyInArrow(write_partition, "part long").write.format("noop").mode(
        "append"
    ).save()


def _read_ids(
    stored: TokenFiles, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = to_index_records(batch)
        shard_bounds = sizes_to_offsets(
            np.unique(records["shard"], return_counts=True)[1]
        )
        for start, end in zip(shard_bounds, shard_bounds[1:]):
            for row_range in bounded_ranges(
                records["n_tokens"][start:end], _IDS_PER_READ
            ):
                records_to_read = records[start:end][row_range]
                offsets = (
                    sizes_to_offsets(records_to_read["n_tokens"])
                    * TOKEN_ID_DTYPE.itemsize
                )
                ids = from_byte_buffer(stored.read_ids(records_to_read), offsets)
                yield batch[start:end][row_range].append_column("ids", ids)
