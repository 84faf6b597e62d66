"""Segmentation of a book into front matter, opening, chapters and back matter."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bool_or,
    col,
    count_if,
    size,
    when,
    zeroifnull,
)

from quillstat.operators.tokenizer import Tokenizer

# Publishers' marker lines that delimit a book's body, and the chapter heading pattern.
TEXT_BEGINS = "=== TEXT BEGINS ==="
TEXT_ENDS = "=== TEXT ENDS ==="
HEADING_PATTERN = r"\A[A-Z]+ [0-9]+\.\z"


def with_parts(lines: DataFrame, by: str) -> DataFrame:
    """Add each line's ``part_no`` and ``kind`` to the output of ``downloads.split_into_lines``.

    The ``front`` ends at the first start marker, and the ``back`` begins at the first end marker
    after it. In between, each heading starts a ``chapter``, and lines before the first heading form
    the ``opening``. Each window partition holds one text, which previously fit in a single row.
    """
    line_no, value = col("line_no"), col("value")
    text_window = Window.partitionBy(by)
    running_window = text_window.orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, 0
    )
    front_end = col("front_end")
    back_start = col("back_start")
    is_end_marker = (value == TEXT_ENDS) & (line_no > front_end)
    with_bounds = lines.withColumn(
        "front_end",
        zeroifnull(F.min(when(value == TEXT_BEGINS, line_no)).over(text_window)),
    ).withColumn("back_start", F.min(when(is_end_marker, line_no)).over(text_window))

    front_or_back = when(line_no <= front_end, "front").when(
        line_no >= back_start, "back"
    )
    is_heading = front_or_back.isNull() & value.rlike(HEADING_PATTERN)
    kind = front_or_back.when(
        bool_or(is_heading).over(running_window), "chapter"
    ).otherwise("opening")
    part_no = count_if(is_heading | line_no.isin(1, front_end + 1, back_start)).over(
        running_window
    )
    return with_bounds.select(
        by, part_no.alias("part_no"), kind.alias("kind"), "line_no", "value"
    )


def build_table_of_contents(
    lines: DataFrame, by: str, tokenizer: Tokenizer
) -> DataFrame:
    """Return the heading, line range and token count of each part assigned by ``with_parts``."""
    is_heading = (col("kind") == "chapter") & col("value").rlike(HEADING_PATTERN)
    return lines.groupBy(by, "part_no", "kind").agg(
        any_value(when(is_heading, col("value")), True).alias("heading"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.sum(size(tokenizer.kept_pieces("value"))).alias("total_words"),
    )
