"""Classification of words into three length classes.

Lengths are measured on stored tokens. With the default tokenizer they include the trailing space,
so a seven-letter word is classified as ``medium``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, when, zeroifnull

from quillstat.functions.text import size_or_zero

# Class labels as they appear in reports, and the maximum token lengths of the first two classes.
SMALL, MEDIUM, LARGE = "Small", "medium", "Large"
MAX_SMALL_LENGTH = 7
MAX_MEDIUM_LENGTH = 14

# The profile column that holds each class's total.
CLASS_COLUMNS = {SMALL: "small_words", MEDIUM: "medium_words", LARGE: "large_words"}


def length_class(word: Column | str) -> Column:
    """Return a token's length class label, or null for null input."""
    length = F.length(word)
    return (
        when(length <= MAX_SMALL_LENGTH, SMALL)
        .when(length <= MAX_MEDIUM_LENGTH, MEDIUM)
        .when(length > MAX_MEDIUM_LENGTH, LARGE)
    )


def is_complex(word: Column | str) -> Column:
    """Return whether a token counts as complex (medium or large) in the readability scores."""
    return F.length(word) > MAX_SMALL_LENGTH


def token_total_columns(lengths: Column | str) -> dict[str, Column]:
    """Build the additive profile metrics from an array of token lengths."""
    n_words = size_or_zero(lengths)
    n_complex = size_or_zero(
        F.filter(lengths, lambda length: length > MAX_SMALL_LENGTH)
    )
    n_large = size_or_zero(F.filter(lengths, lambda length: length > MAX_MEDIUM_LENGTH))
    n_chars = zeroifnull(aggregate(lengths, lit(0), lambda acc, length: acc + length))
    return {
        "total_words": n_words.cast("long"),
        "complex_words": n_complex.cast("long"),
        "total_chars": n_chars.cast("long"),
        "large_words": n_large.cast("long"),
    }
