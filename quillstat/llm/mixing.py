"""Source mixing to target weights by capped water-filling, using only DataFrame functions.

Planning uses one small metadata row per document. It produces one row per source, holding the
number of full epochs and a seeded hash cutoff that samples documents for the final partial epoch,
so the text itself is never sorted or grouped.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    floor,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from quillstat.llm.columns import (
    WORD_PATTERN,
    with_hash_block,
    nest_input_columns,
    unnest_input_columns,
)
from quillstat.operators.joins import lookup_join
from quillstat.operators.ordering import with_row_number, with_running_totals
from quillstat.sources.scratch import stage

# Adds a non-negative ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name. Unlisted sources, including null, get ``default``."""
    values = [float(weight) for weight in weights.values()]
    weight_map = map_from_arrays(lit(list(weights)), lit(values))
    weight = coalesce(try_element_at(weight_map, "source"), lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def cycled_weights(*weights: float) -> Weighting:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(sources, [], [asc_nulls_last("source")])
        index = ((col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", lit([float(w) for w in weights])[index]
        ).drop("rank")

    return assign_weights


@dataclass(frozen=True)
class Mix:
    """A mixing plan for ``docs``. ``sources`` has each source's ``source_size`` and ``target``."""

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    seed: int

    def decisions(self) -> DataFrame:
        """Return ``doc_id, source, size, source_size, target, copies`` for each input row."""
        columns = "doc_id", "source", "size", "source_size", "target", "copies"
        return self._with_copies(self.sizes).select(*columns)

    def documents(self) -> DataFrame:
        """Return each input row, unchanged, once per planned copy.

        Each epoch is a separate scan, so copies of a document land in different partitions.
        """
        n_epochs = F.max(
            col("whole_epochs") + col("last_draw").isNotNull().cast("long")
        )
        epochs = range(self.sources.agg(n_epochs).first()[0] or 1)
        rows = self._with_copies(
            nest_input_columns(self.docs, "source", _sampling_hash(self.seed))
        )
        epoch_dfs = (
            unnest_input_columns(rows.filter(col("copies") > epoch)) for epoch in epochs
        )
        return reduce(DataFrame.union, epoch_dfs)

    def _with_copies(self, df: DataFrame) -> DataFrame:
        extra_copy = when(col("draw") <= col("last_draw"), 1).otherwise(0)
        joined = lookup_join(df, self.sources, "source")
        return joined.withColumn("copies", col("whole_epochs") + extra_copy)


def plan_mix(
    docs: DataFrame,
    weight_fn: Weighting,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> Mix:
    """Allocate ``budget`` times the word count of ``docs`` across sources by weight.

    Each source is capped at ``max_epochs`` epochs. Any excess is redistributed to the other sources
    in proportion to their weights, and is left unallocated once all weighted sources are capped.
    Each source's word count is within half a document of its target, regardless of partitioning.

    Null is treated as a regular source. A text with no words has size 0, and a source with no
    words is not sampled. Duplicate rows all count and are sampled together.
    """
    size = (
        zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long").alias("size")
    )
    sizes = stage(docs.select("doc_id", "source", size, _sampling_hash(seed)))
    sources = stage(
        weight_fn(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    )

    cap = max_epochs * col("source_size")
    target = least(
        cap.cast("double"),
        _solve_words_per_weight(sources, cap, budget) * col("weight"),
    )
    whole_epochs = zeroifnull(floor(try_divide(target, "source_size")))
    sources = sources.withColumns({"target": target, "whole_epochs": whole_epochs})
    sources = stage(
        lookup_join(
            sources, _compute_sampling_cutoffs(sizes, sources), "source", "left"
        )
    )
    return Mix(docs, sizes, sources, seed)


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text").alias("draw")


def _solve_words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Solve for the words per unit of weight that use up the budget without exceeding any cap.

    Each iteration clamps the sources that reach their cap at the current water-filling level, and
    redistributes the remaining budget among the others.
    """
    level, n_clamped = 0.0, None
    while True:
        is_clamped = cap <= level * col("weight")
        remaining = budget * F.sum("source_size") - F.sum(
            when(is_clamped, cap).otherwise(0)
        )
        unclamped_weight = F.sum(when(~is_clamped, col("weight")))
        count, next_level = sources.agg(
            count_if(is_clamped), try_divide(remaining, unclamped_weight)
        ).first()
        if next_level is None or count == n_clamped:
            return level
        level, n_clamped = max(level, next_level), count


def _compute_sampling_cutoffs(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the largest sampling hash included in each source's final partial epoch."""
    # Wrap the source in a struct to make the join key null-safe.
    hash_sizes = sizes.groupBy(struct("source").alias("of"), "draw").agg(
        F.sum("size").alias("size")
    )
    cumulative = with_running_totals(
        with_hash_block(hash_sizes), ["of"], ["draw"], reach=col("size")
    )
    partial_epoch_size = col("target") - col("whole_epochs") * col("source_size")
    joined = lookup_join(
        cumulative.withColumn("source", col("of.source")), sources, "source"
    )
    sampled = joined.filter(col("reach") - col("size") / 2 < partial_epoch_size)
    return sampled.groupBy("source").agg(F.max("draw").alias("last_draw"))
