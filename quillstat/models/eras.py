"""Estimate a book's era from its period words.

A word's year is the mean birth year of the authors who use it. A period word is one whose year
differs significantly from the overall mean. A book's estimate is the mean year of its period words,
weighted by each word's squared z-score divided by its smoothed variance.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, median, try_divide

from quillstat.models.folds import (
    FINAL,
    TableModel,
    add_sums,
    by_fold,
    for_scoring,
    for_training,
    training_sums,
)
from quillstat.operators.joins import lookup_join
from quillstat.sources.scratch import materialize, stage

MIN_WORD_AUTHORS = 2
MIN_STANDARD_ERRORS = 2.5

# Pseudo-count of authors used to shrink a word's variance towards the overall variance.
PRIOR_AUTHORS = 2


def _mean_and_variance() -> tuple[Column, Column]:
    n = col("n")
    sum_years = col("years")
    sum_squares = col("squares")
    mean = try_divide(sum_years, n)
    return mean, try_divide(sum_squares, n) - mean**2


@dataclass(frozen=True)
class EraModel(TableModel):
    """``dates`` holds each period word's ``year`` and ``weight``, ``typical`` the median year."""

    dates: DataFrame
    typical: DataFrame

    @classmethod
    def train(cls, book_words: DataFrame, books: DataFrame) -> Self:
        """Train on each book's ``words``, given its ``fold``, ``author_name`` and ``birth_year``.

        Each author counts once per word, so that words specific to a prolific author are not
        mistaken for period words.
        """
        labelled_df = books.filter(col("fold") != FINAL)
        year = col("birth_year").cast("double")
        moments = {"n": lit(1), "years": year, "squares": year * year}
        word_moments_df = materialize(
            lookup_join(book_words, labelled_df, "book_id")
            .select("fold", "words", "author_name", "birth_year")
            .distinct()
            .groupBy("words")
            .agg(*(training_sums(expr).alias(name) for name, expr in moments.items()))
        )

        mean, variance = _mean_and_variance()
        total_moments_df = word_moments_df.agg(
            *(add_sums(name).alias(name) for name in moments)
        )
        overall_stats_df = by_fold(total_moments_df, *moments).select(
            "fold", mean.alias("overall_mean"), variance.alias("overall_variance")
        )
        n = col("n")
        overall_variance = col("overall_variance")
        z_squared = try_divide(n * (mean - col("overall_mean")) ** 2, overall_variance)
        smoothed_variance = (n * variance + PRIOR_AUTHORS * overall_variance) / (
            n + PRIOR_AUTHORS
        )
        period_words_df = (
            lookup_join(by_fold(word_moments_df, *moments), overall_stats_df, "fold")
            .filter((n >= MIN_WORD_AUTHORS) & (z_squared > MIN_STANDARD_ERRORS**2))
            .select(
                "fold",
                "words",
                mean.alias("year"),
                (z_squared / smoothed_variance).alias("weight"),
            )
        )
        median_year_df = (
            for_training(labelled_df)
            .groupBy("fold")
            .agg(median(year).alias("typical_year"))
        )
        return cls(stage(period_words_df), median_year_df)

    def predict(self, book_words: DataFrame) -> DataFrame:
        """Return each book's ``estimated_year``, or the median year if it has no period words."""
        weighted_year = F.sum(col("year") * col("weight")) / F.sum("weight")
        book_years_df = (
            lookup_join(for_scoring(book_words), self.dates, ["fold", "words"], "left")
            .groupBy("book_id", "fold")
            .agg(weighted_year.alias("year"))
        )
        estimate = coalesce("year", "typical_year").alias("estimated_year")
        return lookup_join(book_years_df, self.typical, "fold", "left").select(
            "book_id", estimate
        )
