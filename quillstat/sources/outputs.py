"""Versioned output folders with atomic commits.

Each run or batch writes its Parquet tables to a new subfolder and adds a commit marker once all
of them are written::

    <output>/000000-run-5f0c2a9e/comparisons/part-*.parquet
    <output>/000000-run-5f0c2a9e/_COMMITTED
    <output>/_CURRENT

Readers only see committed folders. A rerun therefore replaces all of a job's tables atomically, an
interrupted run has no visible effect, and no table is ever overwritten or deleted. For external
tools, ``_CURRENT`` names the last committed folder. Concurrent writers are not supported.
"""

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, rank, xxhash64
from pyspark.sql.types import StructType

from quillstat.sources import files
from quillstat.sources.scratch import new_scratch_path

MARKER, POINTER = "_COMMITTED", "_CURRENT"
MAX_LAYERS = 32
MIN_BUCKETS = 8

# Folder and file suffixes for tables that span multiple versions.
ADDITIONS = "_additions"
CHANGES = "_changes"
SNAPSHOT = "_snapshot"
LAYERS = "_layers.json"

_FOLDER_NAME = re.compile(r"(?P<number>\d+)-(?P<label>\w+)-[0-9a-f]{8}")


def _create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins with it.
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class Version:
    """The output folder of a single run or batch."""

    spark: SparkSession
    folder: str
    number: int
    label: str

    @property
    def name(self) -> str:
        """The name of the folder."""
        return self.folder.rpartition("/")[2]

    def path(self, table: str) -> str:
        """Return the path of a table in this version."""
        return f"{self.folder}/{table}"

    def has(self, table: str) -> bool:
        """Return whether the table exists in this version."""
        return files.exists(self.spark, self.path(table))

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table from this version."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(table))

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as a table in this version and read it back."""
        df.write.parquet(self.path(table), partitionBy=list(partition_by) or None)
        return self.read(table, df.schema).select(*df.columns)

    def write_all(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, Sequence[str]] | None = None,
    ) -> dict[str, DataFrame]:
        """Write multiple tables concurrently to use otherwise idle cores, and read them back."""

        def write_table(table: str) -> DataFrame:
            return self.write(table, tables[table], (partition_by or {}).get(table, ()))

        inherit_properties = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor() as pool:
            futures = {
                table: pool.submit(inherit_properties(write_table), table)
                for table in tables
            }
        return {table: future.result() for table, future in futures.items()}

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Like ``write``, but append to the rows from earlier versions."""
        return self.write(table + ADDITIONS, df)


class Output:
    """A job's versioned output. Uses a new scratch folder if no folder is given."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or new_scratch_path(spark)
        matches = filter(
            None, map(_FOLDER_NAME.fullmatch, files.list_names(spark, self.folder))
        )
        versions = (
            Version(
                spark, f"{self.folder}/{match[0]}", int(match["number"]), match["label"]
            )
            for match in matches
        )
        self._begun = sorted(versions, key=lambda version: version.number)

    @property
    def versions(self) -> list[Version]:
        """All committed versions, oldest first."""
        return [version for version in self._begun if version.has(MARKER)]

    def has(self, label: str) -> bool:
        """Return whether a batch with this label has been committed."""
        return any(
            version.has(MARKER) for version in self._begun if version.label == label
        )

    def last(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(
            (version for version in reversed(self._begun) if version.has(MARKER)), None
        )

    def latest(self) -> Version:
        """Return the latest committed version, raising ``FileNotFoundError`` if there is none."""
        if (version := self.last()) is None:
            raise FileNotFoundError(f"nothing has been committed to {self.folder}")
        return version

    def read(self, table: str) -> DataFrame:
        """Read a full-refresh, append-only or keyed table as of the latest commit."""
        latest = self.latest()
        if latest.has(table + ADDITIONS):
            return self.read_appended(table, latest.read(table + ADDITIONS).schema)
        if latest.has(table + LAYERS):
            manifest = json.loads(
                files.read_bytes(self.spark, latest.path(table + LAYERS))
            )
            schema = StructType.fromJson(manifest["schema"])
            summed = manifest.get("summed", False)
            return KeyedTable(self, table, schema, manifest["key"], summed).read()
        return latest.read(table)

    def read_appended(
        self,
        table: str,
        schema: StructType | str,
        versions: Iterable[str] | None = None,
    ) -> DataFrame:
        """Read the rows appended to a table by the named versions (default: all committed)."""
        names = (
            (version.name for version in self.versions)
            if versions is None
            else versions
        )
        paths = [f"{self.folder}/{name}/{table}{ADDITIONS}" for name in names]
        if not paths:
            return _create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    @contextmanager
    def commit(self, label: str = "run") -> Iterator[Version]:
        """Yield the next version and commit it if the block exits without an error."""
        number = last.number + 1 if (last := self.last()) else 0
        name = f"{number:06d}-{label}-{uuid.uuid4().hex[:8]}"
        if not _FOLDER_NAME.fullmatch(name):
            raise ValueError(
                f"a label may hold only letters, digits and underscores: {label!r}"
            )
        version = Version(self.spark, f"{self.folder}/{name}", number, label)
        self._begun.append(version)
        yield version
        files.create_marker(self.spark, version.path(MARKER))
        files.write_bytes(
            self.spark, f"{self.folder}/{POINTER}", name.encode(), overwrite=True
        )

    def publish(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Commit a version containing a single table and return that table."""
        with self.commit() as version:
            return version.write(table, df, partition_by)


class KeyedTable:
    """A merge-on-read table that every output version upserts by key.

    Each version writes only its changed rows as a new layer, which supersedes all earlier rows
    with the same keys. Keys are hashed into buckets, one per core of the application that created
    the table. A batch reads only the affected buckets, and a bucket is compacted into one layer
    when it exceeds ``MAX_LAYERS``. The ``<name>_layers.json`` manifest lists each bucket's layers.

    In a ``summed`` table, rows with the same key are summed instead of replaced.
    """

    def __init__(
        self,
        output: Output,
        name: str,
        schema: StructType | str,
        key: Sequence[str],
        summed: bool = False,
    ) -> None:
        self.output = output
        self.name = name
        self.key = list(key)
        self.summed = summed
        self.no_rows = _create_empty_df(output.spark, schema)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the latest committed rows, pruned to the buckets of ``near``'s keys if given."""
        buckets = self._buckets()
        if near is not None and any(buckets):
            bucket_ids = near.select(self._bucket(len(buckets))).distinct().collect()
            buckets = [buckets[bucket_id] for (bucket_id,) in bucket_ids]
        return (
            self._combine(buckets).drop("deleted", "layer")
            if any(buckets)
            else self.no_rows
        )

    def upsert(
        self, version: Version, changes: DataFrame, deleted: Column | bool = False
    ) -> None:
        """Write a version's changes, even if empty. A ``deleted`` row is its key's tombstone."""
        buckets = self._buckets()
        changes = changes.withColumn("deleted", lit(deleted))
        for bucket_id, layer in self._write(version, CHANGES, changes, len(buckets)):
            buckets[bucket_id].append(layer)
        if buckets_to_compact := [
            layers for layers in buckets if len(layers) > MAX_LAYERS
        ]:
            compacted = self._combine(buckets_to_compact)
            buckets = [[] if len(layers) > MAX_LAYERS else layers for layers in buckets]
            for bucket_id, layer in self._write(
                version, SNAPSHOT, compacted, len(buckets)
            ):
                buckets[bucket_id].append(layer)
        manifest = {
            "key": self.key,
            "schema": self.no_rows.schema.jsonValue(),
            "buckets": buckets,
        }
        content = json.dumps(manifest | {"summed": self.summed}).encode()
        files.write_bytes(version.spark, version.path(self.name + LAYERS), content)

    def _buckets(self) -> list[list[str]]:
        """Return each bucket's layer paths relative to the output folder, oldest first."""
        spark = self.output.spark
        if last := self.output.last():
            return json.loads(files.read_bytes(spark, last.path(self.name + LAYERS)))[
                "buckets"
            ]
        return [
            [] for _ in range(max(MIN_BUCKETS, spark.sparkContext.defaultParallelism))
        ]

    def _bucket(self, n_buckets: int) -> Column:
        key_cols = (
            col(name).cast(self.no_rows.schema[name].dataType) for name in self.key
        )
        return pmod(xxhash64(*key_cols), lit(n_buckets))

    def _write(
        self, version: Version, suffix: str, df: DataFrame, n_buckets: int
    ) -> Iterator[tuple[int, str]]:
        table = self.name + suffix
        df = df.withColumns(
            {"layer": lit(version.number), "bucket": self._bucket(n_buckets)}
        )
        df.hint("rebalance", "bucket").write.parquet(
            version.path(table), partitionBy="bucket"
        )
        for folder in files.list_names(version.spark, version.path(table)):
            if folder.startswith("bucket="):
                yield int(
                    folder.removeprefix("bucket=")
                ), f"{version.name}/{table}/{folder}"

    def _combine(self, buckets: list[list[str]]) -> DataFrame:
        schema = self.no_rows.withColumns(
            {"deleted": lit(False), "layer": lit(0)}
        ).schema

        def read_layers(layers: Iterable[str]) -> DataFrame:
            paths = (f"{self.output.folder}/{layer}" for layer in layers)
            return self.output.spark.read.schema(schema).parquet(*paths)

        df = read_layers(layers[0] for layers in buckets if layers)
        delta_layers = [layer for layers in buckets for layer in layers[1:]]
        if delta_layers and self.summed:
            value_cols = (name for name in self.no_rows.columns if name not in self.key)
            sum_exprs = (F.sum(name).alias(name) for name in value_cols)
            meta_exprs = (F.max(name).alias(name) for name in ("deleted", "layer"))
            df = (
                df.union(read_layers(delta_layers))
                .groupBy(*self.key)
                .agg(*sum_exprs, *meta_exprs)
            )
            df = df.select(*schema.names)
        elif delta_layers:
            changes = read_layers(delta_layers)
            recency_rank = rank().over(
                Window.partitionBy(*self.key).orderBy(desc("layer"))
            )
            latest_changes = changes.withColumn("age", recency_rank).filter("age = 1")
            unchanged = df.join(changes, self.key, "left_anti")
            df = unchanged.select(*schema.names).union(
                latest_changes.select(*schema.names)
            )
        return df.filter(~col("deleted"))
