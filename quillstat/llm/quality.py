"""Repetition-based text quality rules, evaluated in a single pass without a shuffle.

Word n-grams are compared by rolling 64-bit hashes. An n-gram can repeat only if its first n - 1
words do, so each iteration extends only the positions that repeated at the previous length.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, try_divide, zeroifnull

from quillstat.llm.arrays import (
    Words,
    to_byte_buffer,
    offsets_to_parent_indices,
    prepare_tasks,
    extend_ngram_hashes,
    splitmix64,
    iter_text_ranges,
)
from quillstat.llm.columns import (
    nest_input_columns,
    unnest_input_columns,
    sanitized_text,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_chars",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet. Coverage is a fraction of the characters in its words.

    The coverage thresholds are from Rae et al. (2021), table A1.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_coverage: float = 0.20
    max_gram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )


def score_quality(docs: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """Add quality metrics and pass/fail flags for each row's ``text``.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, word code points and ``SYMBOLS``.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words covered by repeated trigrams, including the first occurrence.
    - ``line_coverage``, ``gram_coverage_<n>``: the fraction of ``word_chars`` in lines or n-grams
      that duplicate an earlier one, counting each character once.
    - ``base_failed``: the text has too few words, or too high a share of ``n_repeat_words``.
    - ``kept``: ``base_failed`` is false and no coverage exceeds its threshold.

    A text that is null or has no words scores 0 on every metric and fails. Rows are scored
    independently, so duplicate rows get the same result.
    """
    scored = _apply_rules(docs, rules or QualityRules())
    return unnest_input_columns(scored, *scored.columns[1:])


def filter_by_quality(docs: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """Return the input rows that ``score_quality`` flags as ``kept``, unchanged."""
    return unnest_input_columns(
        _apply_rules(docs, rules or QualityRules()).filter("kept")
    )


def _apply_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    prepare_tasks(docs.sparkSession)
    ngram_sizes = sorted(rules.max_gram_coverage)
    metrics = nest_input_columns(
        docs, _metrics_column(sanitized_text(), ngram_sizes).alias("found")
    ).select("row", "found.*")
    limits = {"line_coverage": ("dup_line_chars", rules.max_line_coverage)} | {
        f"gram_coverage_{n}": (f"dup_gram_chars_{n}", rules.max_gram_coverage[n])
        for n in ngram_sizes
    }
    coverage = {
        name: zeroifnull(try_divide(chars_col, "word_chars"))
        for name, (chars_col, _) in limits.items()
    }
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    failed = (n_words < rules.min_words) | is_repetitive
    passed = reduce(
        and_, (coverage[name] <= limit for name, (_, limit) in limits.items()), ~failed
    )
    scored = metrics.withColumns({"base_failed": failed, "kept": passed, **coverage})
    return scored.drop(*(chars_col for chars_col, _ in limits.values()))


def _metrics_column(text: Column, ngram_sizes: Sequence[int]) -> Column:
    names = [*_COUNT_COLUMNS, *(f"dup_gram_chars_{n}" for n in ngram_sizes)]

    @arrow_udf(", ".join(f"{name} long" for name in names))
    def metrics_udf(texts: pa.Array) -> pa.Array:
        metrics = np.zeros((len(names), len(texts)), np.int64)
        for row_slice in iter_text_ranges(texts):
            for name, values in _compute_metrics(texts[row_slice], ngram_sizes):
                metrics[names.index(name), row_slice] = values
        return pa.StructArray.from_arrays(list(metrics), names)

    return metrics_udf(text)


def _compute_metrics(
    texts: pa.Array, ngram_sizes: Sequence[int]
) -> Iterator[tuple[str, np.ndarray]]:
    def sum_by_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts))

    data, byte_offsets = to_byte_buffer(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    yield "n_symbols", np.diff(
        np.searchsorted(np.flatnonzero(is_symbol[data]), byte_offsets)
    )

    lines = pc.split_pattern(texts, "\n")
    words = Words.of(lines.flatten())
    line_to_text = offsets_to_parent_indices(lines.offsets.to_numpy())
    word_to_line = offsets_to_parent_indices(words.offsets)
    word_to_text = line_to_text[word_to_line]
    lengths = words.lengths()
    yield "n_words", sum_by_text(word_to_text)
    yield "word_chars", sum_by_text(word_to_text, lengths)

    line_codes = lines.flatten().dictionary_encode().indices.to_numpy()
    is_dup = _duplicate_mask(line_to_text << 32 | line_codes) & (
        np.diff(words.offsets) > 0
    )
    yield "n_dup_lines", sum_by_text(line_to_text[is_dup])
    yield "dup_line_chars", sum_by_text(word_to_text, lengths * is_dup[word_to_line])

    max_n = max([REPEAT_WINDOW, *ngram_sizes])
    for n, starts, hashes in _find_repeated_ngrams(words.codes, word_to_text, max_n):
        if n == REPEAT_WINDOW:
            yield "n_repeat_words", sum_by_text(
                word_to_text[_coverage_mask(starts, n, len(lengths))]
            )
        if n in ngram_sizes:
            is_covered = _coverage_mask(
                starts[_duplicate_mask(hashes)], n, len(lengths)
            )
            yield f"dup_gram_chars_{n}", sum_by_text(
                word_to_text[is_covered], lengths[is_covered]
            )


def _find_repeated_ngrams(
    codes: np.ndarray, word_to_text: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each n, yield the start positions and hashes of n-grams that repeat within a text."""
    word_hashes = splitmix64(word_to_text << 32 | codes)
    text_indices = np.append(word_to_text, -1)
    starts = np.arange(len(codes))
    hashes = np.zeros(len(codes), np.uint64)
    for n in range(1, max_n + 1):
        in_bounds = text_indices[starts + n - 1] == text_indices[starts]
        starts = starts[in_bounds]
        hashes = extend_ngram_hashes(hashes[in_bounds], word_hashes[starts + n - 1])
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        is_repeated = counts[inverse] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield n, starts, hashes


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    is_dup = np.ones(len(keys), bool)
    is_dup[np.unique(keys, return_index=True)[1]] = False
    return is_dup


def _coverage_mask(starts: np.ndarray, n: int, n_words: int) -> np.ndarray:
    is_covered = np.zeros(n_words, bool)
    for offset in range(n):
        is_covered[starts + offset] = True
    return is_covered
