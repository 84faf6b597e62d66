"""Read and write corpora as plain UTF-8 text files.

Spark's file sources keep an entry for every file on the driver. Here the file listing is a
DataFrame, and executors write, list and read the files, so it scales to any number of files.

``write_corpora`` produces this layout::

    <folder>/text/<digest prefix>/<digest of the corpus key>-<part number>.txt
    <folder>/parts/*.parquet      each file's corpus key, path and size

File names use a digest because keys such as URLs can be too long. Long texts are split into
multiple parts at line boundaries.
"""

import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    explode_outer,
    format_string,
    greatest,
    left,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quillstat.functions import text as T
from quillstat.operators.joins import repartition_for_fan_out
from quillstat.sources import files
from quillstat.sources.scratch import ship_library, stage

PART_SIZE = 1024 * 1024

_BUCKET_DIGITS = 3
_BATCH_BYTES = 8 * PART_SIZE
_SEARCH_BYTES = 4096
_LINE_END = re.compile(rb"\r\n?|\n")


def write_corpora(
    texts: DataFrame, key: str, folder: str, part_chars: int = PART_SIZE
) -> None:
    """Write the ``text`` of each ``key`` to a new folder, terminating every line with LF."""
    normalized_text = regexp_replace("text", r"\r\n?|(?<=[^\r\n])\z", "\n")
    chunks = T.extract_matches(
        normalized_text, rf"(?s)(?=.).{{0,{part_chars}}}+[^\n]*\n?"
    )
    parts = texts.select(key, posexplode(chunks).alias("part_no", "text"))
    digest = sha2(col(key).cast("string"), 256)
    bucket = left(digest, lit(_BUCKET_DIGITS))
    path = format_string("text/%s/%s-%06d.txt", bucket, digest, "part_no")
    write_files(parts.withColumn("path", path), folder).write.parquet(f"{folder}/parts")


def list_corpus_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the corpus key and ``part_no, path, n_bytes`` of each file from ``write_corpora``."""
    return spark.read.parquet(f"{folder}/parts")


def read_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``write_corpora`` output as one row per line, with its corpus key and ``value``."""
    listing = list_corpus_files(spark, folder)
    parts = _read_files(listing, folder, PART_SIZE)
    return _explode_lines(parts, listing.columns[0]).dropna(subset="value")


def read_text_files(
    spark: SparkSession, folder: str, part_bytes: int = PART_SIZE
) -> DataFrame:
    """Recursively read the text files in any folder as one ``corpus, value`` row per line.

    ``corpus`` is the file's relative path, and an empty file yields one null value. Names that
    start with a dot are skipped. Leading byte-order marks are stripped, and invalid UTF-8 bytes
    are replaced with U+FFFD.
    """
    parts = _read_files(_list_folder(spark, folder), folder, part_bytes)
    text = when(col("offset") == 0, T.strip_byte_order_marks("text")).otherwise(
        col("text")
    )
    parts = parts.where("offset = 0 OR text != ''").withColumn("text", text)
    return _explode_lines(parts.withColumnRenamed("path", "corpus"), "corpus")


def write_files(df: DataFrame, folder: str) -> DataFrame:
    """Lazily write each ``text`` to its ``path`` under ``folder``, replacing it with ``n_bytes``.

    Each file is written to a temporary path and renamed when complete, so tasks are idempotent.
    """
    ship_library(df.sparkSession)
    uri = files.resolve_uri(df.sparkSession, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = files.resolve_arrow_path(uri)
        for batch in batches:
            for path, text in zip(batch["path"].to_pylist(), batch["text"]):
                parent = f"{root}/{path}".rpartition("/")[0]
                temp_path = f"{parent}/.{uuid.uuid4().hex}"
                file_system.create_dir(parent)
                with file_system.open_output_stream(temp_path) as file:
                    file.write(text.as_buffer())
                file_system.move(temp_path, f"{root}/{path}")
            yield batch.drop_columns("text")

    sized_df = repartition_for_fan_out(df, "path").withColumn(
        "n_bytes", octet_length("text").cast("long")
    )
    return sized_df.mapInArrow(write_partition, sized_df.drop("text").schema)


def _explode_lines(parts: DataFrame, key: str) -> DataFrame:
    return parts.select(key, explode_outer(T.lines("text")).alias("value"))


def _list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path, n_bytes`` for all files, listing each level's subfolders in parallel."""
    if not files.exists(spark, folder):
        raise FileNotFoundError(folder)
    ship_library(spark)
    uri = files.resolve_uri(spark, folder)
    schema = pa.schema({"path": pa.string(), "n_bytes": pa.int64()})

    def list_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = files.resolve_arrow_path(uri)
        for batch in batches:
            for prefix in batch["path"].to_pylist():
                entries = [
                    {"path": prefix + entry.base_name, "n_bytes": entry.size}
                    for entry in file_system.get_file_info(
                        FileSelector(f"{root}/{prefix}")
                    )
                    if entry.type in (FileType.File, FileType.Directory)
                    and not entry.base_name.startswith(".")
                ]
                yield pa.RecordBatch.from_pylist(entries, schema)

    listing = None
    folders = spark.range(1).select(lit("").alias("path"))
    while not folders.isEmpty():
        level = stage(
            repartition_for_fan_out(folders, "path").mapInArrow(
                list_entries, from_arrow_schema(schema)
            )
        )
        listing = level if listing is None else listing.union(level)
        folders = level.where("n_bytes IS NULL").select(
            concat("path", lit("/")).alias("path")
        )
    return listing.dropna()


def _read_files(listing: DataFrame, folder: str, part_bytes: int) -> DataFrame:
    """Return one row per file split: its ``offset`` and the ``text`` of lines starting in it."""
    ship_library(listing.sparkSession)
    uri = files.resolve_uri(listing.sparkSession, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = files.resolve_arrow_path(uri)
        for batch in batches:
            texts, n_bytes = [], 0
            for n_read, row in enumerate(
                batch.select(["path", "offset"]).to_pylist(), 1
            ):
                with file_system.open_input_file(f"{root}/{row['path']}") as file:
                    start, end = (
                        _find_line_start(file, row["offset"] + n)
                        for n in (0, part_bytes)
                    )
                    texts.append(
                        file.read_at(end - start, start).decode(errors="replace")
                    )
                n_bytes += end - start
                if n_bytes >= _BATCH_BYTES or n_read == len(batch):
                    yield batch[n_read - len(texts) : n_read].append_column(
                        "text", pa.array(texts)
                    )
                    texts, n_bytes = [], 0

    offsets = sequence(lit(0), greatest(col("n_bytes") - 1, lit(0)), lit(part_bytes))
    parts = repartition_for_fan_out(
        listing.withColumn("offset", explode(offsets)), "path", "offset"
    )
    return parts.mapInArrow(
        read_partition, parts.withColumn("text", lit(None).cast("string")).schema
    )


def _find_line_start(file: pa.NativeFile, position: int) -> int:
    """Return the offset of the first line at or after ``position``, or the file size if none."""
    while 0 < position < file.size():
        # Read one extra byte to detect a CRLF that crosses the end of the search window.
        line_end = _LINE_END.search(file.read_at(_SEARCH_BYTES + 1, position - 1))
        if line_end and line_end.start() < _SEARCH_BYTES:
            return position - 1 + line_end.end()
        position += _SEARCH_BYTES
    return min(position, file.size())
