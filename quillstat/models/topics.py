"""Topic modelling by non-negative matrix factorisation (NMF) of the books' TF-IDF vectors.

Books and words each have a weight per topic, and the two factors are updated alternately. An update
multiplies the TF-IDF entries by one factor's weights, sums the products for the other factor, and
solves a small least-squares problem per row. The full vocabulary is used, and only the topic Gram
matrices are collected to the driver.

If the book weights fit within a size limit, they are replicated to the entries' partitions, so the
entries are shuffled only once; see ``topic_slices``. Otherwise each update joins the entries with a
table of weights. Both strategies produce the same model.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    lit,
    ln,
    log1p,
    posexplode,
    posexplode_outer,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
    zip_with,
)

from quillstat.functions import vectors
from quillstat.models.topic_slices import Solver, fit_alternating
from quillstat.operators.joins import lookup_join
from quillstat.operators.matrices import compute_gram_matrix
from quillstat.operators.ordering import top_k
from quillstat.sources.outputs import Output, Version
from quillstat.sources.scratch import ship_library, stage

START_ITERATIONS = 4
ITERATIONS = 8
SWEEPS = 10

# Limit on books times topics; 256 MiB of doubles.
MAX_WEIGHTS_IN_TASK = 2**25


def _orthogonalise(products: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Run one step of subspace iteration, which converges to the leading singular vectors."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_nonzero = eigenvalues > 1e-12 * eigenvalues.max()
    return products @ (
        eigenvectors * is_nonzero / np.sqrt(np.where(is_nonzero, eigenvalues, 1))
    )


def _orthogonalise_abs(products: np.ndarray, gram: np.ndarray) -> np.ndarray:
    return np.abs(_orthogonalise(products, gram))


def _solve_nnls(products: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares from the normal equations by coordinate descent."""
    solution = np.zeros(products.shape, order="F")
    for _ in range(SWEEPS):
        for topic in np.flatnonzero(gram.diagonal()):
            step = (products[:, topic] - solution @ gram[topic]) / gram[topic, topic]
            solution[:, topic] = np.maximum(solution[:, topic] + step, 0)
    return solution


def _tfidf_entries(book_counts: DataFrame, idf: DataFrame) -> DataFrame:
    """Return each book's L2-normalised TF-IDF entries. Log-scaled counts dampen frequent words."""
    tfidf = (log1p("count") * zeroifnull("rarity")).alias("value")
    with_idf = lookup_join(book_counts, idf, "words", "left")
    entries = stage(with_idf.select("book_id", "words", tfidf))
    norms = entries.groupBy("book_id").agg(
        sqrt(F.sum(col("value") ** 2)).alias("length")
    )
    normalized = try_divide("value", "length").alias("value")
    return lookup_join(entries, norms, "book_id").select("book_id", "words", normalized)


def _sum_weighted_products(n_topics: int) -> Column:
    """Build an aggregate that sums ``value`` times ``weights`` for each topic."""
    sums = ", ".join(
        f"coalesce(sum(value * weights[{topic}]), 0)" for topic in range(n_topics)
    )
    return expr(f"array({sums})").alias("products")


def _solve_weights(
    products: Column, fixed_factor: DataFrame, n_topics: int, solve: Solver
) -> Column:
    """Solve for one factor's ``weights``, given the ``products`` with the fixed factor."""
    ship_library(fixed_factor.sparkSession)
    gram = compute_gram_matrix(fixed_factor, "weights", n_topics)

    @arrow_udf("array<double>")
    def solve_batch(products: pa.Array) -> pa.Array:
        weights = solve(products.flatten().to_numpy().reshape(-1, n_topics), gram)
        return pa.ListArray.from_arrays(
            np.arange(len(weights) + 1) * n_topics, weights.ravel()
        )

    return solve_batch(products).alias("weights")


def _fit_books(
    uses: DataFrame, vocabulary: DataFrame, n_topics: int, solve: Solver
) -> DataFrame:
    """Fit ``book_id, length, weights`` from word counts already joined with ``vocabulary``."""
    # Nearly every task emits a partial sum for nearly every book, so coalesce to one task per core.
    entries = uses.coalesce(uses.sparkSession.sparkContext.defaultParallelism)
    entries = entries.withColumn("value", log1p("count") * zeroifnull("rarity"))
    norm = sqrt(F.sum(col("value") ** 2)).alias("length")
    sums = entries.groupBy("book_id").agg(_sum_weighted_products(n_topics), norm)
    scaled = transform(
        "products", lambda product: zeroifnull(try_divide(product, "length"))
    )
    return sums.select(
        "book_id", "length", _solve_weights(scaled, vocabulary, n_topics, solve)
    )


def _with_initial_weights(words: DataFrame, n_books: int, n_topics: int) -> DataFrame:
    """Replace the document frequency ``n_using`` with ``rarity`` (IDF) and random ``weights``."""
    random_weights = (
        xxhash64("words", lit(topic)) / 2.0**63 for topic in range(n_topics)
    )
    idf = ln((n_books + 1) / col("n_using"))
    return words.withColumns({"rarity": idf, "weights": array(*random_weights)}).drop(
        "n_using"
    )


def _fit_in_slices(
    book_counts: DataFrame, n_books: int, n_topics: int, solvers: Sequence[Solver]
) -> DataFrame:
    posting_list = collect_list(struct("book_id", "count")).alias("uses")
    postings = stage(book_counts.groupBy("words").agg(posting_list))
    initial = _with_initial_weights(
        postings.withColumn("n_using", size("uses")), n_books, n_topics
    )
    entries = initial.select("rarity", "weights", inline("uses"))
    return fit_alternating(
        postings, _fit_books(entries, initial, n_topics, solvers[0]), solvers[1:]
    )


def _fit_by_joins(
    book_counts: DataFrame, n_books: int, n_topics: int, solvers: Sequence[Solver]
) -> DataFrame:
    doc_freqs = stage(book_counts.groupBy("words").agg(count("*").alias("n_using")))
    initial = _with_initial_weights(doc_freqs, n_books, n_topics)
    idf = initial.drop("weights")
    factor = initial.drop("rarity")
    entries = stage(_tfidf_entries(book_counts, idf))
    for key, solve in zip(cycle(["book_id", "words"]), solvers):
        joined = lookup_join(entries, factor, factor.columns[0], "left")
        sums = joined.groupBy(key).agg(_sum_weighted_products(n_topics))
        factor = stage(
            sums.select(key, _solve_weights(col("products"), factor, n_topics, solve))
        )
    return idf.join(factor, "words")


@dataclass(frozen=True)
class TopicModel:
    """An NMF topic model, stored as each word's ``rarity`` (IDF) and per-topic ``weights``."""

    vocabulary: DataFrame

    @classmethod
    def train(cls, book_counts: DataFrame, n_topics: int) -> Self:
        """Fit ``n_topics`` topics to a non-empty table of word counts per ``book_id``."""
        n_books = book_counts.select("book_id").distinct().count()

        # Random initialisation often splits a large topic in two and misses a small one.
        # Initialising from the absolute values of the singular vectors covers all topics.
        solvers = [_orthogonalise] * (2 * START_ITERATIONS - 1) + [_orthogonalise_abs]
        solvers += [_solve_nnls] * (2 * ITERATIONS)
        fit = (
            _fit_in_slices
            if n_books * n_topics <= MAX_WEIGHTS_IN_TASK
            else _fit_by_joins
        )
        fitted = stage(fit(book_counts, n_books, n_topics, solvers))

        norms = np.sqrt(compute_gram_matrix(fitted, "weights", n_topics).diagonal())
        scales = lit([1 / norm if norm else 0.0 for norm in norms.tolist()])
        weights = zip_with("weights", scales, lambda weight, scale: weight * scale)
        return cls(stage(fitted.withColumn("weights", weights)))

    def leading_words(self, k: int) -> DataFrame:
        """Return ``words, topic, weight, rank`` for each topic's top ``k`` words by weight."""
        weights = self.vocabulary.select(
            "words", posexplode("weights").alias("topic", "weight")
        )
        return top_k(
            weights.filter("weight > 0"), ["topic"], [desc("weight"), "words"], k
        )

    def mixes(self, book_counts: DataFrame) -> DataFrame:
        """Return ``book_id, topic, share``: the mixture that best fits each book's TF-IDF vector.

        Shares are null if a book matches no topic, e.g. when all its words are out of vocabulary.
        """
        n_topics = len(self.vocabulary.first()["weights"])
        joined = lookup_join(book_counts, self.vocabulary, "words", "left")
        factors = _fit_books(joined, self.vocabulary, n_topics, _solve_nnls)
        factors = factors.withColumn("total", vectors.total(col("weights")))
        topics = factors.select(
            "*", posexplode_outer("weights").alias("topic", "amount")
        )
        return topics.select(
            "book_id", "topic", try_divide("amount", "total").alias("share")
        )

    def save(self, version: Version) -> None:
        """Write the model to the given output version."""
        version.write("model/vocabulary", self.vocabulary)

    @classmethod
    def load(cls, output: Output) -> Self:
        """Load the model saved by the last run, for inference on new books."""
        return cls(output.read("model/vocabulary"))
