"""Ranking and cumulative aggregates over groups of any size.

A window over a whole group sorts that group in a single task. These operators instead
range-partition each group into consecutive *blocks*, apply the window within each block, and
propagate one summary row per block across block boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from quillstat.operators.joins import lookup_join
from quillstat.sources.scratch import materialize

BLOCK_COLUMN = "block"

SortOrder = Sequence[Column | str]


def top_k(
    df: DataFrame, by: Sequence[str], order: SortOrder, k: int, output_col: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark also applies
    the limit before the shuffle, so each task emits at most ``k`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(output_col, rank).filter(col(output_col) <= k)


def get_first_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, by, order, 1, "place").drop("place")


def assign_range_blocks(
    df: DataFrame, by: Sequence[str], order: SortOrder
) -> DataFrame:
    """Range-partition by group and sort order, and add the partition ID as ``block``.

    Range boundaries are sampled, so the result is checkpointed to keep them stable across uses.
    """
    partitioned = df.repartitionByRange(*by, *order)
    return materialize(partitioned.withColumn(BLOCK_COLUMN, spark_partition_id()))


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: SortOrder, **amounts: Column
) -> DataFrame:
    """Add a per-group running total of each amount, including the current row.

    ``df`` must have a ``block`` column that is non-decreasing in ``order``, and no nulls in ``by``.
    """
    block_totals = df.groupBy(*by, BLOCK_COLUMN).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    prefix_sums = (
        F.sum(name).over(_cumulative_window(by, [BLOCK_COLUMN], -1)).alias(name)
        for name in amounts
    )
    block_offsets = block_totals.select(
        *by, BLOCK_COLUMN, struct(*prefix_sums).alias("carried")
    )
    running_totals = {
        name: zeroifnull(col("carried")[name])
        + F.sum(amount).over(_cumulative_window([*by, BLOCK_COLUMN], order, 0))
        for name, amount in amounts.items()
    }
    return (
        df.join(block_offsets, [*by, BLOCK_COLUMN])
        .withColumns(running_totals)
        .drop("carried")
    )


def with_row_number(
    df: DataFrame, by: Sequence[str], order: SortOrder, output_col: str = "rank"
) -> DataFrame:
    """Number all rows of each group from 1. ``order`` must not leave ties."""
    numbered = with_running_totals(
        assign_range_blocks(df, by, order), by, order, **{output_col: lit(1)}
    )
    return numbered.select(*df.columns, output_col)


def with_rank_and_median(
    df: DataFrame, by: str, value_col: str, decimals: int
) -> DataFrame:
    """Add ``rank`` by ascending ``value_col``, plus ``group_size`` and the exact group ``median``.

    Values that are equal when rounded to ``decimals`` places share a rank. Duplicate values are
    aggregated before sorting, so even a group consisting of one large tie causes no skew.
    """
    value = col(value_col)
    count = col("copies")
    cum_count = col("reach")
    value_counts = assign_range_blocks(
        df.groupBy(by, value_col).agg(F.count("*").alias("copies")), [by], [value_col]
    )
    group_sizes = value_counts.groupBy(by).agg(F.sum(count).alias("group_size"))
    value_counts = materialize(
        lookup_join(
            with_running_totals(value_counts, [by], [value_col], reach=count),
            group_sizes,
            by,
        )
    )

    size = col("group_size")
    low, high = (
        F.min(when(past_midpoint, value))
        for past_midpoint in (2 * cum_count >= size, 2 * cum_count > size)
    )
    medians = value_counts.groupBy(by).agg(((low + high) / 2).alias("median"))
    rank = F.min(cum_count - count + 1).over(
        Window.partitionBy(by, F.round(value, decimals))
    )
    value_stats = lookup_join(
        value_counts.select(by, value_col, rank.alias("rank"), size), medians, by
    )
    return lookup_join(df, value_stats, [by, value_col])


def with_previous_non_null(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the last non-null ``value_col`` in the group's preceding rows, by ascending ``order``."""
    df = assign_range_blocks(df, by, order)
    sort_key = when(col(value_col).isNotNull(), struct(*order))
    last_per_block = df.groupBy(*by, BLOCK_COLUMN).agg(
        max_by(value_col, sort_key).alias(value_col)
    )
    last_non_null = last(value_col, ignorenulls=True)
    carried_forward = last_per_block.select(
        *by,
        BLOCK_COLUMN,
        last_non_null.over(_cumulative_window(by, [BLOCK_COLUMN], -1)).alias("carried")
    )
    previous_value = coalesce(
        last_non_null.over(_cumulative_window([*by, BLOCK_COLUMN], order, -1)),
        "carried",
    )
    return (
        df.join(carried_forward, [*by, BLOCK_COLUMN])
        .withColumn(output_col, previous_value)
        .drop("carried", BLOCK_COLUMN)
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    on: str,
    time_col: str,
    tie_break_col: str,
    value_col: str,
) -> DataFrame:
    """Add the ``value_col`` that ``history`` had for each row's key as of its ``time_col``.

    Selects the latest entry at or before the row's time, breaking ties by highest
    ``tie_break_col``. Both tables are unioned into one timeline and forward-filled, so the cost per
    key grows with the sum of their row counts, rather than their product as in a range join.
    """
    updates = history.select(
        on, time_col, lit(0).alias("turn"), tie_break_col, col(value_col).alias("set")
    )
    lookups = df.select(on, time_col, lit(1).alias("turn")).distinct()
    timeline = updates.unionByName(lookups, allowMissingColumns=True)
    filled = with_previous_non_null(
        timeline, [on], [time_col, "turn", tie_break_col], "set", value_col
    )
    return lookup_join(
        df, filled.filter("turn = 1").select(on, time_col, value_col), [on, time_col]
    )


def _cumulative_window(
    by: Sequence[str], order: SortOrder, end_offset: int
) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, end_offset)
    )
