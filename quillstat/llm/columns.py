"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftright,
    struct,
    transform,
)

from quillstat.operators.joins import get_shuffle_partitions
from quillstat.operators.ordering import BLOCK_COLUMN

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BLOCKS_PER_PARTITION = 4


def sanitized_text() -> Column:
    """Return ``text`` as non-null, valid UTF-8, which Python workers require."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` reuses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def nest_input_columns(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns``, nesting all input columns in a ``row`` struct to avoid name collisions."""
    return df.select(struct("*").alias("row"), *columns)


def unnest_input_columns(df: DataFrame, *added_columns: str) -> DataFrame:
    """Undo ``nest_input_columns`` and append ``added_columns``, replacing same-named inputs."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *added_columns)


def with_hash_block(df: DataFrame) -> DataFrame:
    """Add the ``block`` column ``with_running_totals`` needs to order by the 64-bit hash ``draw``.

    Hashes are uniform, so equal-width ranges partition a group of any size evenly without sampling.
    """
    bits = (_BLOCKS_PER_PARTITION * get_shuffle_partitions(df)).bit_length()
    return df.withColumn(BLOCK_COLUMN, shiftright("draw", 64 - bits))
