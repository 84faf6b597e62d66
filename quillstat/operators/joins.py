"""Join operators for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

# Maximum size of the ``prefilter_by_keys`` bitmap in 64-bit words, regardless of the key count.
SIEVE_WORDS = 1 << 20


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` with ``lookup_df``, using null-safe key equality.

    Spark broadcasts ``lookup_df`` if it is small enough, and otherwise splits skewed partitions.
    However, that skew join optimization requires both sides to come directly from a shuffle, which
    is not the case for a table just grouped by the join key. Wrapping the key in a struct forces
    Spark to reshuffle that table, so the optimization always applies.
    """
    key_cols = [on] if isinstance(on, str) else list(on)
    key = struct(*key_cols)
    keyed = lookup_df.withColumn("lookup_key", key).drop(*key_cols)
    return df.join(keyed, key == col("lookup_key"), how).drop("lookup_key")


def repartition_for_fan_out(
    df: DataFrame, key: Column | str, *extra_keys: str
) -> DataFrame:
    """Repartition before a fan-out, so Spark doesn't coalesce the small input into a few tasks.

    Spark skips this shuffle if ``df`` was just grouped by the same key; pass the key's hash then.
    """
    return df.repartition(get_shuffle_partitions(df), key, *extra_keys)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, on: str, how: str = "left_semi"
) -> DataFrame:
    """Return the rows that may have a match in ``keys``, or all other rows with ``left_anti``.

    This keeps wide rows out of the shuffle of a selective join. The keys are broadcast as a
    bounded, single-hash Bloom filter: false positives increase as it fills up, but there are no
    false negatives.
    """
    key_hash = xxhash64(on)
    word_index = pmod(shiftright(key_hash, 6), lit(SIEVE_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(bit_mask).alias("sieve_bits")
    )
    is_set = (word_index == col("sieve_word")) & (
        bit_mask.bitwiseAND(col("sieve_bits")) != 0
    )
    return df.join(broadcast(bitmap), is_set, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: str, salt_col: str, rows_per_salt: int
) -> DataFrame:
    """Join ``df`` with a ``lookup_df`` that has many rows per key, salting to balance the output.

    Spark splits skewed partitions by join input size, which is a poor estimate of output size here.
    Each key's rows are therefore hashed into small buckets by ``salt_col``, and the matching
    ``lookup_df`` rows are replicated to every bucket. ``df`` is read several times.
    """
    salt_counts = df.groupBy(on).agg(ceil(count("*") / rows_per_salt).alias("salts"))
    salted = lookup_join(df, salt_counts, on).withColumn(
        "salt", pmod(xxhash64(salt_col), "salts")
    )
    salt_values = explode(sequence(lit(0), col("salts") - 1))
    replicated = lookup_join(lookup_df, salt_counts, on).withColumn("salt", salt_values)
    return (
        repartition_for_fan_out(salted, on, "salt")
        .join(replicated, [on, "salt"])
        .drop("salt", "salts")
    )
