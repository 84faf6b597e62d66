"""Fuzzy name matching within an edit distance of two, without a cross join.

Uses the symmetric delete algorithm: two strings at most two edits apart can be made equal by
deleting at most two characters from each. These deletion variants serve as join keys, and only
strings that share a key are compared. Each key covers almost the whole string, so a common first
name or surname does not create a hot key.
"""

from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    greatest,
    length,
    levenshtein,
    lit,
    md5,
    sequence,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from quillstat.operators.joins import repartition_for_fan_out, lookup_join
from quillstat.sources.scratch import ship_library

MAX_EDITS = 2

# Long strings are keyed on a prefix and suffix of this length, capping them at about 800 keys each.
# No matches are lost: an edit costs the affected affix at most one deletion in each string.
AFFIX_CHARS = 20


def _delete_char_at(text: Column, pos: Column) -> Column:
    """Remove the character at 1-based position ``pos`` from ``text``; position 0 is a no-op."""
    return concat(F.left(text, pos - 1), substr(text, pos + 1))


def _deletion_keys(text: Column) -> Column:
    """Return the distinct hashes of all variants of ``text`` with up to two characters deleted."""

    def positions_up_to(max_pos: Column) -> Column:
        return sequence(lit(0), greatest(max_pos, lit(0)))

    def hash_variants(later_pos: Column) -> Column:
        variant = _delete_char_at(text, later_pos)
        return transform(
            positions_up_to(later_pos - 1),
            lambda pos: xxhash64(_delete_char_at(variant, pos)),
        )

    return array_distinct(
        flatten(transform(positions_up_to(length(text)), hash_variants))
    )


def _with_tag(df: DataFrame, column: str, affix_chars: int) -> DataFrame:
    """Add a compact tag that identifies each string and is shuffled with its deletion keys.

    The tag holds the string itself or, for a long string, its prefix, suffix and digest.
    """
    affixes = concat(
        F.left(column, lit(affix_chars)), F.right(column, lit(affix_chars))
    )
    core = when(length(column) > 2 * affix_chars, affixes).otherwise(col(column))
    digest = when(length(column) > 2 * affix_chars, md5(column))
    return df.withColumn(
        f"{column}_tag", struct(core.alias("core"), digest.alias("digest"))
    )


def _explode_deletion_keys(tagged: DataFrame, column: str) -> DataFrame:
    tags = repartition_for_fan_out(
        tagged.select(f"{column}_tag"), F.hash(f"{column}_tag")
    )
    return tags.withColumn("key", explode(_deletion_keys(col(f"{column}_tag.core"))))


def _bounded_edit_distance(left: str, right: str, max_edits: int) -> int:
    """Return the edit distance, capped at ``max_edits + 1``, in time linear in string length."""
    prefix_length = len(commonprefix([left, right]))
    left, right = left[prefix_length:], right[prefix_length:]
    if not (left and right and max_edits):
        return min(max(len(left), len(right)), max_edits + 1)
    return 1 + min(
        _bounded_edit_distance(left[i:], right[j:], max_edits - 1)
        for i, j in ((0, 1), (1, 0), (1, 1))
    )


def _edit_distance_column(left: str, right: str, is_long: Column) -> Column:
    """Return the edit distance between two columns, exact up to ``MAX_EDITS``.

    Long strings use a UDF because Spark's ``levenshtein`` is quadratic even with a threshold.
    """

    @arrow_udf("int")
    def edit_distance_udf(left_values: pa.Array, right_values: pa.Array) -> pa.Array:
        pairs = zip(left_values.to_pylist(), right_values.to_pylist())
        return pa.array(
            [
                None if a is None else _bounded_edit_distance(a, b, MAX_EDITS)
                for a, b in pairs
            ],
            "int32",
        )

    long_distance = edit_distance_udf(
        *(when(is_long, col(side)) for side in (left, right))
    )
    return coalesce(long_distance, levenshtein(left, right))


def find_fuzzy_matches(
    queries: DataFrame, targets: DataFrame, affix_chars: int = AFFIX_CHARS
) -> DataFrame:
    """Return every query-target pair within ``MAX_EDITS``, with its edit ``distance``.

    Both inputs must be single-column DataFrames without duplicates.
    """
    ship_library(queries.sparkSession)
    (left,), (right,) = queries.columns, targets.columns
    queries = _with_tag(queries, left, affix_chars)
    targets = _with_tag(targets, right, affix_chars)
    # The keys are hundreds of times larger than Spark estimates, so neither side may be broadcast.
    candidates = (
        _explode_deletion_keys(queries, left)
        .join(_explode_deletion_keys(targets, right).hint("merge"), "key")
        .drop("key")
    )
    left_tag = col(f"{left}_tag")
    right_tag = col(f"{right}_tag")
    is_long = coalesce(left_tag["digest"], right_tag["digest"]).isNotNull()
    filtered = candidates.filter(
        is_long | (levenshtein(left_tag["core"], right_tag["core"], MAX_EDITS) >= 0)
    )
    string_pairs = lookup_join(
        lookup_join(filtered.distinct(), queries, f"{left}_tag"),
        targets,
        f"{right}_tag",
    )
    distances = string_pairs.select(
        left, right, _edit_distance_column(left, right, is_long).alias("distance")
    )
    return distances.filter(col("distance") <= MAX_EDITS)
