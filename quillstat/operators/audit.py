"""Data quality checks for text cleaning. Metrics are computed per line and then aggregated."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from quillstat.functions import text as T
from quillstat.functions.lengths import CLASS_COLUMNS, LARGE, MEDIUM, SMALL
from quillstat.operators.frequency import sum_token_totals, with_token_totals
from quillstat.operators.tokenizer import Tokenizer

# Expected ranges (inclusive) for tokens per raw word, and for each length class's share of tokens.
RETENTION_RANGE = (0.4, 0.6)
CLASS_RANGES = {SMALL: (0.7, 0.9), MEDIUM: (0.075, 0.2), LARGE: (0.0, 0.05)}


def _sum_sizes(array_col: Column | str) -> Column:
    return F.sum(T.size_or_zero(array_col))


def cleaning_losses(
    lines: DataFrame, by: Sequence[str], tokenizer: Tokenizer
) -> DataFrame:
    """Count each corpus's pieces by outcome: stop word, token, or superseded by a later piece."""
    tokenized = lines.withColumns(
        {"pieces": T.extract_pieces("value"), "kept": tokenizer.kept_pieces("value")}
    )
    non_alphabetic = F.filter("kept", lambda piece: piece.rlike(r"[^\p{L}\p{M}]"))
    n_pieces = _sum_sizes("pieces")
    n_tokens = _sum_sizes("kept")
    n_stop_words = _sum_sizes(F.filter("pieces", tokenizer.is_stop_word))
    return tokenized.groupBy(*by).agg(
        count("*").alias("n_lines"),
        _sum_sizes(T.chunks("value")).alias("n_chunks"),
        n_pieces.alias("n_pieces"),
        n_stop_words.alias("stop_pieces"),
        (n_pieces - n_stop_words - n_tokens).alias("lost_pieces"),
        n_tokens.alias("total_words"),
        _sum_sizes(non_alphabetic).alias("dirty_words"),
    )


def check_ranges(
    lines: DataFrame, by: Sequence[str], tokenizer: Tokenizer
) -> DataFrame:
    """Check each corpus's token retention and length class shares against the expected ranges."""

    def is_ratio_in_range(
        numerator: str, denominator: str, bounds: tuple[float, float]
    ) -> Column:
        # Use decimals so that a ratio exactly on a bound does not fail due to floating-point error.
        low, high = (
            col(denominator) * lit(bound).cast("decimal(4, 3)") for bound in bounds
        )
        return (col("total_words") > 0) & zeroifnull(numerator).between(low, high)

    raw_words = _sum_sizes(T.parts("value")).alias("raw_words")
    totals = sum_token_totals(with_token_totals(lines, tokenizer), by, raw_words)
    checks = {
        "count_ok": is_ratio_in_range("total_words", "raw_words", RETENTION_RANGE)
    }
    for label, bounds in CLASS_RANGES.items():
        checks[f"{label.lower()}_ok"] = is_ratio_in_range(
            CLASS_COLUMNS[label], "total_words", bounds
        )
    checks["passed"] = reduce(and_, checks.values())
    return totals.withColumns(checks).select(*by, "raw_words", "total_words", *checks)
