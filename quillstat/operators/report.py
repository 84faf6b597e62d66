"""Build the corpus statistics report as a single table of numbered lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from quillstat.functions.lengths import CLASS_COLUMNS
from quillstat.functions.readability import SCORE_COLUMNS
from quillstat.operators.frequency import get_top_words


def _report_line_struct(
    section: str, rank: int, label: str, count: Column, score: Column
) -> Column:
    return struct(
        lit(section).alias("section"),
        lit(rank).alias("rank"),
        lit(label).alias("label"),
        count.cast("long").alias("count"),
        score.cast("double").alias("score"),
    )


def build_report_lines(
    counts: DataFrame, profiles: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the report as ``section, rank, label, count, score`` rows.

    The sections are the top-word lists, ``classes`` and ``scores``.
    """
    null = lit(None)
    class_lines = (
        _report_line_struct("classes", rank, label, col(column), null)
        for rank, (label, column) in enumerate(CLASS_COLUMNS.items(), 1)
    )
    score_lines = (
        _report_line_struct("scores", rank, name, null, col(name))
        for rank, name in enumerate(sorted(SCORE_COLUMNS), 1)
    )
    metrics = profiles.select(*by, inline(array(*class_lines, *score_lines)))
    top_words = get_top_words(counts, by).withColumnRenamed("words", "label")
    return top_words.unionByName(metrics, allowMissingColumns=True)


def build_check_lines(checks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``audit.check_ranges`` into one ``section, rank, label, passed`` row per check."""
    check_columns = (name for name in checks.columns if name.endswith("_ok"))
    lines = (
        struct(
            lit(rank).alias("rank"), lit(name).alias("label"), col(name).alias("passed")
        )
        for rank, name in enumerate(check_columns, 1)
    )
    return checks.select(*by, lit("checks").alias("section"), inline(array(*lines)))
