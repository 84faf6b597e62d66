"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models are fitted: a target model on documents known to be desirable, and a background
model on all documents. To be comparable, they share the same order, smoothing and vocabulary
(every word in the corpus), and their counts are scaled to the same total. A document scores below
0 if the target model predicts it better than the background model does.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from quillstat.llm.arrays import (
    Words,
    factorize_hashes,
    offsets_to_parent_indices,
    prepare_tasks,
    extend_ngram_hashes,
    splitmix64,
    iter_text_slices,
)
from quillstat.llm.columns import sanitized_text
from quillstat.llm.corpus_counts import map_with_counts
from quillstat.operators.joins import lookup_join, prefilter_by_keys

# Sentinel hashes: the end-of-document token, and the empty n-gram used to count all tokens.
_END, _ANY_TOKEN = splitmix64(np.array([-1, -2]))

_SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "in_target": pa.bool_(),
        "n_tokens": pa.int64(),
        "target_entropy": pa.float64(),
        "background_entropy": pa.float64(),
    }
)


@dataclass(frozen=True)
class SmoothingConfig:
    """The n-gram ``order`` and ``prior`` for Dirichlet smoothing (MacKay and Peto, 1995).

    p(w | h) = (c(hw) + ``prior`` * p(w | shorter h)) / (c(h) + ``prior``), recursing to unigrams,
    which use add-one smoothing. The end-of-document token also serves as the start token.
    """

    order: int = 2
    prior: float = 1000.0

    def __post_init__(self) -> None:
        if self.order < 1 or self.prior <= 0:
            raise ValueError("order and prior must be positive")


def cross_entropy_difference(
    docs: DataFrame, target_ids: DataFrame, smoothing: SmoothingConfig | None = None
) -> DataFrame:
    """Score every row of ``docs`` against those whose ``doc_id`` is in ``target_ids``.

    Returns one row per input row: ``doc_id``, ``in_target``, ``n_tokens``, ``target_entropy`` and
    ``background_entropy`` in bits per token, and ``score`` (target minus background). Scoring is
    leave-one-out: both models exclude the document's own counts, so being in the target set gives
    it no advantage.

    Null or empty text is scored as a single end token. Duplicate rows all count, target ids are
    deduplicated, and a null id is never in the target set. If that set is empty, every score is 0.
    """
    prepare_tasks(docs.sparkSession)
    smoothing = smoothing or SmoothingConfig()
    texts = docs.select(col("doc_id").cast("long"), sanitized_text())
    n_words, n_distinct = _count_words(texts)
    extract_ngrams = partial(_NGrams, smoothing, n_distinct + 1)
    flagged = _with_target_flag(texts, target_ids)
    scores = map_with_counts(
        flagged, extract_ngrams, _SCORES_SCHEMA, n_words * smoothing.order, key_bytes=6
    )
    return scores.withColumn("score", col("target_entropy") - col("background_entropy"))


def _count_words(texts: DataFrame) -> tuple[int, int]:
    """Return the total and distinct word counts across all texts."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            words = Words.of(batch["text"])
            counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            hashes = words.vocabulary_hashes().view(np.int64)
            yield pa.record_batch({"word": hashes, "uses": counts}).filter(counts > 0)

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word long, uses long"
    )
    vocabulary = partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    return tuple(vocabulary.agg(zeroifnull(F.sum("uses")), count("*")).first())


def _with_target_flag(texts: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Add ``in_target``, shuffling only the rows that may match a target id."""
    ids = target_ids.select(col("doc_id").cast("long")).dropna()
    flags = ids.distinct().withColumn("in_target", lit(True))
    candidates = lookup_join(
        prefilter_by_keys(texts, ids, "doc_id"), flags, "doc_id", "left"
    ).fillna(False)
    unmatched = prefilter_by_keys(texts, ids, "doc_id", "left_anti").withColumn(
        "in_target", lit(False)
    )
    return candidates.unionByName(unmatched)


class _NGrams:
    """N-gram keys for a batch: one per token for each order, then one total-count key per text."""

    def __init__(
        self, smoothing: SmoothingConfig, vocabulary_size: int, rows: pa.RecordBatch
    ) -> None:
        self.smoothing = smoothing
        self.vocabulary_size = vocabulary_size
        self.rows = rows
        words = Words.of(rows["text"])
        tokens = np.insert(words.hashes(), words.offsets[1:], _END)
        self.offsets = words.offsets + np.arange(len(words.offsets))
        self.owners, self.n_tokens = offsets_to_parent_indices(self.offsets), np.diff(
            self.offsets
        )

        ngrams = [tokens]
        for order in range(1, smoothing.order):
            ngrams.append(
                extend_ngram_hashes(
                    self._previous(ngrams[-1], _END) + np.uint64(order), tokens
                )
            )
        self.keys = np.concatenate([*ngrams, np.full(len(rows), _ANY_TOKEN)])

        # Column 0 holds the target model's counts, and column 1 the background model's.
        in_target = rows["in_target"].to_numpy(zero_copy_only=False)
        self.in_model = np.stack([in_target, np.ones(len(rows), bool)], axis=1).astype(
            np.int32
        )
        token_weights = [self.in_model.take(self.owners, axis=0)] * smoothing.order
        self.amounts = np.concatenate(
            [*token_weights, self.in_model * self.n_tokens[:, None]]
        )

    def finish(self, totals: np.ndarray) -> pa.Table:
        """Compute each document's leave-one-out cross-entropy under both models."""
        doc_counts = self._uses_in_own_text()
        n_texts = len(self.rows)
        loo_counts = [
            totals[:, model] - self.amounts[:, model] * doc_counts for model in (0, 1)
        ]
        entropies = (
            self._entropies(counts, loo_counts[0][-n_texts:]) for counts in loo_counts
        )
        columns = [
            self.rows["doc_id"],
            self.rows["in_target"],
            self.n_tokens,
            *entropies,
        ]
        return pa.table(columns, schema=_SCORES_SCHEMA)

    def _entropies(self, counts: np.ndarray, target_sizes: np.ndarray) -> np.ndarray:
        """Compute each text's cross-entropy under one model, scaling counts to ``target_sizes``."""
        by_order, sizes = np.split(counts, [-len(self.rows)])
        scales = target_sizes / np.maximum(sizes, 1)
        by_order = by_order.reshape(self.smoothing.order, -1) * scales.take(self.owners)
        end_counts = by_order[0, self.offsets[1:] - 1]

        probs = (by_order[0] + 1) / (target_sizes + self.vocabulary_size).take(
            self.owners
        )
        prior = self.smoothing.prior
        for lower_order, higher_order in zip(by_order, by_order[1:]):
            probs = (higher_order + prior * probs) / (
                self._previous(lower_order, end_counts) + prior
            )
        return -np.add.reduceat(np.log2(probs), self.offsets[:-1]) / self.n_tokens

    def _previous(self, values: np.ndarray, fill_value: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each text."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def _uses_in_own_text(self) -> np.ndarray:
        """Count the occurrences of each key within its own text."""
        counts = []
        for ngrams in self.keys[: -len(self.rows)].reshape(self.smoothing.order, -1):
            _, codes = factorize_hashes(ngrams + self.owners.view(np.uint64))
            counts.append(np.bincount(codes).take(codes))
        return np.concatenate([*counts, np.ones(len(self.rows), np.int64)])
