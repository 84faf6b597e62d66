"""Deduplication of batch and streaming DataFrames."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def once(df: DataFrame, key: Sequence[str], clustered: bool = False) -> DataFrame:
    """Return one row per ``key``.

    In batch queries, Spark deduplicates within each task before shuffling. In streaming queries it
    would send all duplicates to one task, so each Arrow batch is first deduplicated map-side.

    With ``clustered``, those batches are also sorted by string key length and then by ``key``.
    Adjacent rows then differ in few bytes, so rows made up mostly of key columns compress better.
    """
    key = list(key)
    length_columns = {
        f"{name}_length": name for name in key if (name, "string") in df.dtypes
    }

    def sort_keys(keys: pa.Table) -> pa.Table:
        for length_column, name in length_columns.items():
            keys = keys.append_column(length_column, pc.binary_length(keys[name]))
        return keys.sort_by([(name, "ascending") for name in (*length_columns, *key)])

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(key)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_rows = indexed.group_by(key, use_threads=False).aggregate(
                [("row", "min")]
            )
            if clustered:
                first_rows = sort_keys(first_rows)
            yield batch.take(first_rows["row_min"].combine_chunks())

    if df.isStreaming:
        df = df.mapInArrow(deduplicate_batches, df.schema)
    return df.dropDuplicates(key)
