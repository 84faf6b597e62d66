"""Approximate statistics from bounded-size sketches and from samples.

Vocabularies are summarised by Theta sketches. Unlike HyperLogLog they can be intersected, are exact
for small sets, and give the same estimate regardless of insertion and merge order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)

from quillstat.functions.readability import SCORE_COLUMNS
from quillstat.operators.pairs import PAIR_KEY, join_pair_sides

# A sketch keeps 2**12 hashes, or 32 KiB, for a standard error of 1.6%.
SKETCH_BITS = 12

QUANTILE_ACCURACY = 10_000
MERGE_FAN_IN = 256


def build_vocabulary_sketches(words: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build one Theta ``sketch`` of the distinct tokens in each corpus."""
    return words.groupBy(*by).agg(
        theta_sketch_agg("words", SKETCH_BITS).alias("sketch")
    )


def estimate_vocabulary_sizes(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge each group's sketches and return its ``distinct_estimate``."""
    merged = theta_union_agg("sketch", SKETCH_BITS)
    return sketches.groupBy(*by).agg(
        theta_sketch_estimate(merged).alias("distinct_estimate")
    )


def estimate_pair_jaccard(pairs: DataFrame, text_sketches: DataFrame) -> DataFrame:
    """Return the ``jaccard_estimate`` of each pair, or null if neither text has a sketch."""
    a, b = col("a.sketch"), col("b.sketch")
    union = theta_union(a, b, SKETCH_BITS)
    # Intersecting with the union bases both counts on the same sample, so the ratio is at most 1.
    intersection = theta_intersection(theta_intersection(a, b), union)
    ratio = theta_sketch_estimate(intersection) / theta_sketch_estimate(union)
    estimate = coalesce(ratio, when(a.isNotNull() | b.isNotNull(), 0.0))
    pair_sketches = join_pair_sides(pairs, text_sketches, "left")
    return pair_sketches.select(*PAIR_KEY, estimate.alias("jaccard_estimate"))


def estimate_frequent_words(words: DataFrame, inverse_support: int) -> DataFrame:
    """Find words with a token share of at least ``1 / inverse_support``, using a Misra-Gries sketch.

    With 16 counters for each word that could qualify, the count error is below a quarter of the
    threshold. A cutoff at three quarters of the threshold therefore gives no false negatives, and
    no false positives below half of the threshold.
    """
    n_counters = lit(16 * inverse_support)
    # Merge the per-partition sketches in two stages, since a single task could not hold them all.
    with_partition_id = words.withColumn("task", spark_partition_id())
    partial_sketches = with_partition_id.groupBy(floor(col("task") / MERGE_FAN_IN)).agg(
        call_function("approx_top_k_accumulate", col("words"), n_counters).alias(
            "summary"
        ),
        count("*").alias("n_words"),
    )
    merged = call_function("approx_top_k_combine", col("summary"), n_counters)
    summary = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_estimate", merged, lit(2 * inverse_support)).alias(
            "leaders"
        ),
        F.sum("n_words").alias("total_words"),
    )
    candidates = summary.select(
        inline("leaders").alias("words", "count_estimate"), "total_words"
    )
    return candidates.filter(
        col("count_estimate") >= 0.75 * col("total_words") / inverse_support
    )


def estimate_score_quantiles(
    book_scores: DataFrame, by: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the approximate book score for each group, ``score_name`` and ``percentile``."""
    fractions = [percentile / 100 for percentile in percentiles]
    score_quantiles = (
        struct(
            lit(name).alias("score_name"),
            percentile_approx(name, fractions, QUANTILE_ACCURACY).alias("estimates"),
        )
        for name in SCORE_COLUMNS
    )
    estimates_by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        book_scores.groupBy(*by)
        .agg(count("*").alias("n_books"), array(*score_quantiles).alias("scores"))
        .select("*", inline("scores"))
        .select("*", explode(estimates_by_percentile).alias("percentile", "estimate"))
        .select(*by, "score_name", "percentile", "n_books", "estimate")
    )


def is_sampled(fraction: float, *key_columns: str) -> Column:
    """Sample rows by key hash, so the result is consistent across duplicates, retries and reruns."""
    return xxhash64(*key_columns) / 2.0**64 + 0.5 < fraction
