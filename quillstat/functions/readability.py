"""Readability formulas.

The *profile* scores require only a frequency table: they use the distinct word count as a proxy for
sentences and long words as a proxy for polysyllables. They vary with text length and are not grade
levels. The *textbook* scores use the published formulas.
"""

from pyspark.sql import Column
from pyspark.sql.functions import sqrt, try_divide

SCORE_COLUMNS = ("fog_index", "coleman_liau_index", "smog_grade")


def profile_scores(
    words: Column, distinct_words: Column, complex_words: Column, chars: Column
) -> dict[str, Column]:
    """Compute the scores from frequency table totals, keyed by column name; null if no words."""
    mean_frequency = try_divide(words, distinct_words)
    return {
        "fog_index": 0.4 * (mean_frequency + 100 * try_divide(complex_words, words)),
        "coleman_liau_index": 5.8 * try_divide(chars, words)
        - 29.6 * mean_frequency
        - 16,
        "smog_grade": sqrt(30 * try_divide(complex_words, distinct_words)) + 3,
    }


def textbook_scores(
    words: Column, sentences: Column, polysyllables: Column, letters: Column
) -> dict[str, Column]:
    """Compute the scores of Gunning (1952), Coleman and Liau (1975) and McLaughlin (1969)."""
    return {
        "fog_index": 0.4 * (words / sentences + 100 * polysyllables / words),
        "coleman_liau_index": 5.88 * letters / words - 29.6 * sentences / words - 15.8,
        "smog_grade": 1.043 * sqrt(30 * polysyllables / sentences) + 3.1291,
    }
