"""Word frequency tables, and the profiles and word lists derived from them.

A frequency table has the grouping columns ``by``, which identify a corpus, plus ``words`` and
``count``. A row with null ``words`` is only a placeholder for its corpus; see ``Tokenizer.words``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    col,
    desc,
    inline,
    length,
    lit,
    nullifzero,
    posexplode_outer,
    row_number,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from quillstat.functions.lengths import (
    CLASS_COLUMNS,
    is_complex,
    length_class,
    token_total_columns,
)
from quillstat.functions.readability import SCORE_COLUMNS, profile_scores
from quillstat.functions.text import size_or_zero
from quillstat.operators.ordering import (
    BLOCK_COLUMN,
    assign_range_blocks,
    with_running_totals,
    top_k,
)
from quillstat.operators.tokenizer import Tokenizer

TOTAL_COLUMNS = ("total_words", "distinct_words", "complex_words", "total_chars")
TOKEN_TOTAL_COLUMNS = ("total_words", "complex_words", "total_chars", "large_words")
PROFILE_COLUMNS = (*TOTAL_COLUMNS, *CLASS_COLUMNS.values(), *SCORE_COLUMNS)
PROFILE_SCHEMA = ", ".join(
    f"{name} {'DOUBLE' if name in SCORE_COLUMNS else 'BIGINT'}"
    for name in PROFILE_COLUMNS
)

WORD_LIST_SIZE = 20
WORD_CLOUD_SIZE = 200


def frequency_order() -> list[Column]:
    """Return the sort order for all word lists: count descending, ties broken by code point."""
    return [desc("count"), asc("words")]


def word_counts(words: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count word occurrences per corpus, with partial aggregation before the shuffle."""
    return words.groupBy(*by, "words").count()


def merge_word_counts(
    counts: DataFrame, by: Sequence[str], corpus_count_col: str
) -> DataFrame:
    """Sum frequency tables per group; ``corpus_count_col`` counts the corpora with each word."""
    return counts.groupBy(*by, "words").agg(
        F.sum("count").alias("count"), F.count("*").alias(corpus_count_col)
    )


def filter_by_length_class(rows: DataFrame, label: str) -> DataFrame:
    """Filter tokens or frequency table rows to one length class."""
    return rows.filter(length_class("words") == label)


def with_scores(totals: DataFrame) -> DataFrame:
    """Add the three profile scores, computed from ``TOTAL_COLUMNS``."""
    return totals.withColumns(profile_scores(*map(col, TOTAL_COLUMNS)))


def _length_class_sums(count: Column) -> list[Column]:
    return [
        F.sum(when(length_class("words") == label, count)).alias(name)
        for label, name in CLASS_COLUMNS.items()
    ]


def compute_profiles(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each corpus's totals, token counts per length class (null if none) and scores."""
    word, count = col("words"), col("count")
    totals = counts.groupBy(*by).agg(
        zeroifnull(F.sum(when(word.isNotNull(), count))).alias("total_words"),
        F.count(word).alias("distinct_words"),
        zeroifnull(F.sum(when(is_complex(word), count))).alias("complex_words"),
        zeroifnull(F.sum(length(word) * count)).alias("total_chars"),
        *_length_class_sums(count),
    )
    return with_scores(totals)


def profile_text(rows: DataFrame, by: Sequence[str], tokenizer: Tokenizer) -> DataFrame:
    """Compute profiles from the raw text in ``value``, including corpora with no tokens."""
    return compute_profiles(
        word_counts(tokenizer.words(rows, by, keep_empty=True), by), by
    )


def with_token_totals(rows: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``kept_pieces`` and the ``token_total_columns`` for each row's ``value``."""
    lengths = transform("kept_pieces", lambda token: length(token) + int(tokenizer.pad))
    tokenized = rows.withColumn("kept_pieces", tokenizer.kept_pieces("value"))
    return (
        tokenized.withColumn("lengths", lengths)
        .withColumns(token_total_columns("lengths"))
        .drop("lengths")
    )


def sum_token_totals(
    rows: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate token totals, all three length class counts and any ``extra_aggs`` per corpus."""
    sums = (zeroifnull(F.sum(name)).alias(name) for name in TOKEN_TOTAL_COLUMNS)
    n_words, n_complex, _, n_large = map(col, TOKEN_TOTAL_COLUMNS)
    class_counts = map(nullifzero, (n_words - n_complex, n_complex - n_large, n_large))
    class_cols = dict(zip(CLASS_COLUMNS.values(), class_counts, strict=True))
    return rows.groupBy(*by).agg(*extra_aggs, *sums).withColumns(class_cols)


def profile_passages(
    passages: DataFrame, by: Sequence[str], tokenizer: Tokenizer
) -> DataFrame:
    """Compute profiles from passages whose ``is_whole`` flag marks a single-row corpus.

    The result matches ``profile_text``, but totals are computed per row. Only multi-row corpora
    shuffle their words, to deduplicate them across rows.
    """
    is_whole = col("is_whole")
    vocabulary = col("vocabulary")
    passage_totals = (
        with_token_totals(passages, tokenizer)
        .withColumn("vocabulary", array_distinct("kept_pieces"))
        .withColumn("distinct_words", when(is_whole, size_or_zero(vocabulary)))
    )
    # Sum a row's totals only on its first exploded word, to avoid double counting.
    is_first_word = zeroifnull("at") == 0
    total_cols = (*TOKEN_TOTAL_COLUMNS, "distinct_words")
    per_word = (
        passage_totals.select(
            "*", posexplode_outer(when(~is_whole, vocabulary)).alias("at", "word")
        )
        .groupBy(*by, "word")
        .agg(
            *(F.sum(when(is_first_word, col(name))).alias(name) for name in total_cols)
        )
    )
    distinct_words = F.count("word") + zeroifnull(F.sum("distinct_words"))
    totals = sum_token_totals(per_word, by, distinct_words.alias("distinct_words"))
    return with_scores(totals).select(*by, *PROFILE_COLUMNS)


def compute_class_totals(words: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count tokens overall and per length class, without shuffling words into a frequency table."""
    return words.groupBy(*by).agg(
        F.count("words").alias("total_words"), *_length_class_sums(lit(1))
    )


def compute_class_shares(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot profiles or ``compute_class_totals`` output to ``length_class, counts, share``."""
    class_structs = (
        struct(lit(label).alias("length_class"), col(name).alias("counts"))
        for label, name in CLASS_COLUMNS.items()
    )
    rows = totals.select(*by, "total_words", inline(array(*class_structs)))
    share = try_divide(zeroifnull("counts"), "total_words")
    return rows.select(*by, "length_class", "counts", share.alias("share"))


def get_top_words(
    counts: DataFrame, by: Sequence[str] = (), k: int = WORD_LIST_SIZE
) -> DataFrame:
    """Return each corpus's top ``k`` words per length class and overall (``section`` = ``all``).

    An overall top word is also a top word of its class, so the overall list is derived from the
    three per-class lists.
    """
    classified = counts.withColumn("section", length_class("words"))
    top_per_class = top_k(classified, [*by, "section"], frequency_order(), k)
    overall_rank = row_number().over(
        Window.partitionBy(*by).orderBy(*frequency_order())
    )
    section_ranks = array(
        struct(lit("all").alias("section"), col("overall").alias("rank")),
        struct("section", "rank"),
    )
    ranked = top_per_class.withColumn("overall", overall_rank).select(
        *by, inline(section_ranks), "words", "count"
    )
    return ranked.filter(col("rank") <= k)


def compute_word_cloud_weights(
    counts: DataFrame, by: Sequence[str] = (), k: int = WORD_CLOUD_SIZE
) -> DataFrame:
    """Return each corpus's top ``k`` words, weighted by count relative to the maximum count."""
    top_words = top_k(counts, by, frequency_order(), k)
    weight = col("count") / F.max("count").over(Window.partitionBy(*by))
    return top_words.select(*by, "rank", "words", "count", weight.alias("weight"))


def rank_vocabulary(counts: DataFrame) -> DataFrame:
    """Add ``rank`` and cumulative token share (``covered_share``). Expects one row per word."""
    order = frequency_order()
    blocks = assign_range_blocks(counts, [], order)
    total = blocks.agg(F.sum("count")).scalar()
    ranked = with_running_totals(blocks, [], order, rank=lit(1), covered=col("count"))
    return ranked.withColumn("covered_share", col("covered") / total).drop(
        "covered", BLOCK_COLUMN
    )


def compute_frequency_spectrum(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the number of words (``n_words``) with each ``count``, per corpus.

    A corpus of N tokens has fewer than sqrt(2N) distinct counts, so the result is always small.
    """
    return counts.groupBy(*by, "count").agg(F.count("*").alias("n_words"))
