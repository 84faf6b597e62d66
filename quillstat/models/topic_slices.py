"""Alternating updates of word and book factors without reshuffling the word counts.

The counts are shuffled once into a few vocabulary partitions (*slices*). Each iteration replicates
the book weights to every slice. A slice streams its counts in batches that never split a word, so
word weights are computed, used and discarded locally. Each slice returns only one sum per book.

This module uses RDDs because a union of co-partitioned RDDs needs neither a shuffle nor a sort.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame, Row

from quillstat.operators.portions import serialize_rows, split_batches, unpack
from quillstat.sources.scratch import ship_library

PORTION_ENTRIES = 2**18
BOOKS_PER_BAND = 2**13

# Each extra slice speeds up an iteration, but receives and returns one more row per book.
CORES_PER_SLICE = 3

Solver = Callable[[np.ndarray, np.ndarray], np.ndarray]


class _BookFactors(NamedTuple):
    """Book IDs, TF-IDF vector norms and weights. ``weights`` has one row per topic."""

    ids: np.ndarray
    lengths: np.ndarray
    weights: np.ndarray


class _WordFactors(NamedTuple):
    """A batch of fitted words with their sparse TF-IDF entries (``book``, ``word``, ``value``)."""

    names: pa.Array
    rarities: np.ndarray
    weights: np.ndarray
    book: np.ndarray
    word: np.ndarray
    value: np.ndarray


def fit_alternating(
    postings: DataFrame, books: DataFrame, solvers: Sequence[Solver]
) -> DataFrame:
    """Run one alternating update per solver and return ``words, rarity, weights``.

    The first and last solvers update the words. ``postings`` has ``words`` with their ``uses``, a
    list of ``book_id, count``. ``books`` has the initial ``book_id, length, weights``.
    """
    spark = postings.sparkSession
    ship_library(spark)
    n_slices = math.ceil(spark.sparkContext.defaultParallelism / CORES_PER_SLICE)
    pack_entries = partial(_pack_entries, size=PORTION_ENTRIES)
    serialized = (
        postings.select("words", "uses").mapInArrow(pack_entries, "entries binary").rdd
    )
    slices = serialized.mapPartitionsWithIndex(
        lambda index, rows: (
            (n % n_slices, row.entries) for n, row in enumerate(rows, index)
        )
    ).partitionBy(n_slices)

    def replicate_to_slices(bands: RDD) -> RDD:
        replicas = bands.flatMap(lambda band: ((n, band) for n in range(n_slices)))
        return replicas.partitionBy(n_slices).union(slices).values()

    bands = books.select("book_id", "length", "weights").rdd.mapPartitions(
        _split_into_bands
    )
    for word_solver, book_solver in zip(solvers[:-1:2], solvers[1::2], strict=True):
        sums = replicate_to_slices(bands).mapPartitions(
            partial(_partial_normal_equations, solve=word_solver)
        )
        bands = (
            sums.groupByKey(n_slices)
            .values()
            .map(partial(_fit_band, solve=book_solver))
        )
    rows = replicate_to_slices(bands).mapPartitions(
        partial(_emit_word_rows, solve=solvers[-1])
    )
    schema = "words string, rarity double, weights array<double>"
    return spark.createDataFrame(rows, schema, verifySchema=False)


def _pack_entries(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "uses", size):
        word_idx = pc.list_parent_indices(batch["uses"]).cast(pa.int32())
        words = pa.DictionaryArray.from_arrays(word_idx, batch["words"])
        entries = pa.RecordBatch.from_struct_array(batch["uses"].flatten())
        entries = entries.append_column("words", words).sort_by("book_id")
        yield pa.record_batch({"entries": [serialize_rows(entries)]})


def _split_into_bands(rows: Iterable[Row]) -> Iterator[_BookFactors]:
    rows = iter(rows)
    while band := list(islice(rows, BOOKS_PER_BAND)):
        yield _BookFactors(
            *(np.ascontiguousarray(np.transpose(column)) for column in zip(*band))
        )


def _read_slice(
    arriving: Iterable[_BookFactors | bytes],
) -> Iterator[tuple[_BookFactors, Iterable[bytes]]]:
    """Yield the book factors, sorted by ID, with the serialized entries that follow them.

    Yields nothing if the slice has no entries.
    """
    for is_book_factors, records in groupby(
        arriving, lambda record: isinstance(record, _BookFactors)
    ):
        if is_book_factors:
            books = _BookFactors(
                *(np.concatenate(parts, axis=-1) for parts in zip(*records))
            )
            order = np.argsort(books.ids)
            books = _BookFactors(*(field.take(order, axis=-1) for field in books))
        else:
            yield books, records


def _fit_words(
    books: _BookFactors, serialized: Iterable[bytes], solve: Solver
) -> Iterator[_WordFactors]:
    gram = books.weights @ books.weights.T
    for entries in map(unpack, serialized):
        book_idx = np.searchsorted(books.ids, entries["book_id"].to_numpy())
        word_idx = entries["words"].indices.to_numpy().astype(np.intp)
        idf = np.log((len(books.ids) + 1) / np.bincount(word_idx))
        tfidf = (
            np.log1p(entries["count"].to_numpy())
            * idf[word_idx]
            / books.lengths[book_idx]
        )
        products = np.array(
            [np.bincount(word_idx, tfidf * topic[book_idx]) for topic in books.weights]
        )
        weights = solve(products.T, gram)
        yield _WordFactors(
            entries["words"].dictionary, idf, weights, book_idx, word_idx, tfidf
        )


def _partial_normal_equations(
    arriving: Iterable[_BookFactors | bytes], solve: Solver
) -> Iterator[tuple]:
    """Yield this slice's partial sums of both sides of the normal equations, per band of books."""
    for books, serialized in _read_slice(arriving):
        sums, gram = books._replace(weights=np.zeros(books.weights.shape)), 0
        for words in _fit_words(books, serialized, solve):
            gram += words.weights.T @ words.weights
            for topic_sums, topic_weights in zip(sums.weights, words.weights.T.copy()):
                np.add.at(
                    topic_sums, words.book, words.value * topic_weights[words.word]
                )
        for band, start in enumerate(range(0, len(books.ids), BOOKS_PER_BAND)):
            yield band, (
                _BookFactors(
                    *(field[..., start : start + BOOKS_PER_BAND] for field in sums)
                ),
                gram,
            )


def _fit_band(
    shares: Iterable[tuple[_BookFactors, np.ndarray]], solve: Solver
) -> _BookFactors:
    partial_sums, grams = zip(*shares)
    products = sum(partial_sum.weights for partial_sum in partial_sums)
    return partial_sums[0]._replace(weights=solve(products.T, sum(grams)).T.copy())


def _emit_word_rows(
    arriving: Iterable[_BookFactors | bytes], solve: Solver
) -> Iterator[tuple]:
    for books, serialized in _read_slice(arriving):
        for words in _fit_words(books, serialized, solve):
            weights = map(np.ndarray.tolist, words.weights)
            yield from zip(words.names.to_pylist(), words.rarities.tolist(), weights)
