"""Subject classification with naive Bayes, restricted to statistically significant marker words.

A word is a marker for a subject if it occurs in significantly more of the subject's books than its
overall document frequency predicts. All other words are ignored, which keeps the model sparse: a
book is only scored against subjects for which it contains a marker.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    lit,
    ln,
    try_divide,
)

from quillstat.functions.numbers import log_likelihood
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
from quillstat.operators.ordering import get_first_per_group
from quillstat.sources.scratch import materialize, stage

MIN_MARKER_BOOKS = 2
MIN_LOG_LIKELIHOOD = 3.0
MIN_LIFT = 1.5


@dataclass(frozen=True)
class SubjectModel(TableModel):
    """``markers`` holds each marker's ``weight``, and ``subjects`` each subject's ``n_books``.

    A subject's ``handicap`` is its expected weight per word. It is applied as a length penalty, so
    that chance matches in long books do not favour subjects with many markers.
    """

    markers: DataFrame
    subjects: DataFrame

    @classmethod
    def train(cls, book_words: DataFrame, books: DataFrame) -> Self:
        """Train on each book's distinct ``words``, given its ``fold`` and ``subjects``."""
        book_subjects_df = books.select(
            "book_id", "fold", explode("subjects").alias("subject")
        )
        counts_df = materialize(
            lookup_join(book_words, book_subjects_df, "book_id")
            .groupBy("subject", "words")
            .agg(training_sums(lit(1)).alias("seen"))
        )
        subject_totals_df = stage(
            counts_df.groupBy("subject").agg(add_sums("seen").alias("size"))
        )
        subject_totals_df = subject_totals_df.withColumn(
            "total", subject_totals_df.agg(add_sums("size")).scalar()
        )
        word_totals_df = counts_df.groupBy("words").agg(
            add_sums("seen").alias("spread")
        )
        candidates_df = counts_df.filter(get("seen", FINAL) >= MIN_MARKER_BOOKS)
        joined_df = lookup_join(
            lookup_join(candidates_df, word_totals_df, "words"),
            subject_totals_df,
            "subject",
        )

        observed = col("seen")
        word_total = col("spread")
        expected = word_total * try_divide("size", "total")
        observed_other = word_total - observed
        log_likelihood_ratio = log_likelihood(observed, expected) + log_likelihood(
            observed_other, word_total - expected
        )
        lift = (observed + 1) / (expected + 1)
        is_marker = (
            (observed >= MIN_MARKER_BOOKS)
            & (lift > MIN_LIFT)
            & (log_likelihood_ratio > MIN_LOG_LIKELIHOOD)
        )
        markers_df = stage(
            by_fold(joined_df, "seen", "spread", "size", "total").filter(is_marker)
        )

        penalties_df = markers_df.groupBy("fold", "subject").agg(
            F.sum((lift - 1) * expected / col("size")).alias("handicap")
        )
        n_books = count("*").alias("n_books")
        subjects_df = (
            for_training(book_subjects_df).groupBy("fold", "subject").agg(n_books)
        )
        return cls(
            markers=markers_df.select(
                "fold", "words", "subject", ln(lift).alias("weight")
            ),
            subjects=stage(subjects_df.join(penalties_df, ["fold", "subject"], "left")),
        )

    def predict(self, book_words: DataFrame) -> DataFrame:
        """Return each book's ``predicted_subject``, or the most common one if it has no markers."""
        subject_weights_df = (
            lookup_join(for_scoring(book_words), self.markers, ["fold", "words"])
            .groupBy("book_id", "fold", "subject")
            .agg(F.sum("weight").alias("weight"))
        )
        book_sizes_df = (
            for_scoring(book_words)
            .groupBy("book_id", "fold")
            .agg(count("*").alias("size"))
        )
        candidates_df = lookup_join(
            lookup_join(subject_weights_df, self.subjects, ["fold", "subject"]),
            book_sizes_df.drop("fold"),
            "book_id",
        )
        score = F.round(col("weight") - col("size") * col("handicap"), 6)
        top_subject_df = get_first_per_group(
            candidates_df, ["book_id"], [score.desc(), "subject"]
        )
        fallback_df = get_first_per_group(
            self.subjects, ["fold"], [desc("n_books"), "subject"]
        )
        return (
            lookup_join(
                book_sizes_df,
                fallback_df.select("fold", col("subject").alias("usual")),
                "fold",
                "left",
            )
            .join(top_subject_df.select("book_id", "subject"), "book_id", "left")
            .select("book_id", coalesce("subject", "usual").alias("predicted_subject"))
        )
