"""Vocabulary metrics and distinctive words, all computed from word frequency tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    inline,
    lag,
    least,
    lit,
    ln,
    log2,
    map_from_entries,
    rtrim,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from quillstat.functions.numbers import (
    bucket_number,
    sum_of_logs,
    sum_of_squared_logs,
    rounded_sort_key,
)
from quillstat.operators.frequency import compute_frequency_spectrum
from quillstat.operators.joins import lookup_join
from quillstat.operators.ordering import top_k
from quillstat.sources.scratch import materialize


def compute_lexical_richness(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute type-token ratio, Yule's K, entropy and words used once and twice, per corpus."""
    count, n_words = col("count"), col("n_words")
    spectrum = compute_frequency_spectrum(counts, by).withColumn(
        "size", F.sum(count * n_words).over(Window.partitionBy(*by))
    )
    share = count / col("size")
    return spectrum.groupBy(*by).agg(
        F.sum(count * n_words).alias("total_words"),
        F.sum(n_words).alias("distinct_words"),
        F.sum(when(count == 1, n_words).otherwise(0)).alias("once_words"),
        F.sum(when(count == 2, n_words).otherwise(0)).alias("twice_words"),
        (F.sum(n_words) / F.sum(count * n_words)).alias("type_token_ratio"),
        (10_000 * F.sum(n_words * share * (count - 1) / col("size"))).alias("yule_k"),
        F.sum(n_words * share * log2(1 / share)).alias("entropy_bits"),
    )


def fit_zipf(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit ln(count) on ln(rank) by least squares for each corpus with two or more distinct words.

    Words with the same count occupy a range of ranks, over which the regression sums have closed
    forms. The fit therefore needs only the frequency spectrum and avoids sorting the vocabulary.
    """
    count, n_words = col("count"), col("n_words")
    window = Window.partitionBy(*by)
    rank_ranges = compute_frequency_spectrum(counts, by).withColumns(
        {
            "last_rank": F.sum(n_words).over(window.orderBy(count.desc())),
            "top_ranks": bucket_number(F.sum(n_words).over(window), 100),
            "mean_y": F.sum(n_words * ln(count)).over(window)
            / F.sum(n_words).over(window),
        }
    )
    last_rank = col("last_rank")
    rank_offset = last_rank - n_words
    x = sum_of_logs(last_rank) - sum_of_logs(rank_offset)
    y = ln(count) - col("mean_y")
    n_top_words = greatest(least("last_rank", "top_ranks") - rank_offset, lit(0))
    sums = rank_ranges.groupBy(*by).agg(
        F.sum(n_words).alias("distinct_words"),
        (F.count("*") > 1).alias("varies"),
        F.max("mean_y").alias("mean_y"),
        F.sum(x * y).alias("xy"),
        F.sum(n_words * y * y).alias("yy"),
        (F.sum(n_top_words * count) / F.sum(n_words * count)).alias(
            "top_percent_share"
        ),
    )

    size, xy = col("distinct_words"), col("xy")
    mean_x = sum_of_logs(size) / size
    slope = when(col("varies"), xy / (sum_of_squared_logs(size) - size * mean_x**2))
    return sums.filter(size > 1).select(
        *by,
        size,
        zeroifnull(slope).alias("slope"),
        (col("mean_y") - zeroifnull(slope) * mean_x).alias("intercept"),
        (slope * xy / col("yy")).alias("r_squared"),
        "top_percent_share",
    )


def compute_book_sizes(book_counts: DataFrame) -> DataFrame:
    """Return ``book_id, total_words`` for each book in a frequency table."""
    return book_counts.groupBy("book_id").agg(F.sum("count").alias("total_words"))


def get_top_tf_idf_words(book_counts: DataFrame, k: int) -> DataFrame:
    """Return each book's top ``k`` words by TF-IDF ``score``, with document frequency ``n_books``."""
    counts = materialize(book_counts)
    book_sizes = compute_book_sizes(counts)
    doc_freqs = counts.groupBy("words").agg(F.count("*").alias("n_books"))
    idf = ln(book_sizes.agg(F.count("total_words")).scalar() / col("n_books"))
    weighted = lookup_join(counts, doc_freqs, "words").withColumn(
        "weight", col("count") * idf
    )
    top_words = top_k(
        weighted, ["book_id"], [rounded_sort_key(col("weight"), 9).desc(), "words"], k
    )
    score = col("weight") / col("total_words")
    return top_words.join(book_sizes, "book_id").select(
        "book_id", "rank", "words", "count", "n_books", score.alias("score")
    )


def find_exclusive_words(
    book_counts: DataFrame, group_col: str, min_books: int
) -> DataFrame:
    """Return words that occur in at least ``min_books`` books, all with the same ``group_col``."""
    group_counts = book_counts.groupBy("words", group_col).agg(
        F.sum("count").alias("count"), F.count("*").alias("n_books")
    )
    # Two groups are enough to rule a word out, so limit each window partition to two rows.
    first_two = top_k(group_counts, ["words"], [group_col], 2)
    candidates = first_two.withColumn(
        "owners", F.max("rank").over(Window.partitionBy("words"))
    )
    exclusive_words = candidates.filter(
        (col("owners") == 1) & (col("n_books") >= min_books)
    )
    return exclusive_words.select("words", group_col, "count", "n_books")


def compute_length_distribution(counts: DataFrame, by: str) -> DataFrame:
    """Compute the per-corpus ``share`` and overall ``library_share`` of each ``word_length``."""
    length = F.length(rtrim("words")).alias("word_length")
    length_counts = materialize(
        counts.groupBy(by, length).agg(
            F.sum("count").alias("count"), F.count("*").alias("distinct_words")
        )
    )
    overall_share = F.sum("count") / length_counts.agg(F.sum("count")).scalar()
    library_shares = length_counts.groupBy("word_length").agg(
        overall_share.alias("library_share")
    )
    share = col("count") / F.sum("count").over(Window.partitionBy(by))
    return lookup_join(
        length_counts.withColumn("share", share), library_shares, "word_length"
    )


def compute_word_trends(counts: DataFrame, period: str, min_count: int) -> DataFrame:
    """Compute per-million rates by period for words with at least ``min_count`` uses overall.

    Periods without tokens are omitted. Calendar periods have low cardinality, so they are collected
    into a single array, and each word's counts into a single map.
    """
    counts = materialize(counts)
    period_sizes = counts.groupBy(period).agg(F.sum("count").alias("size"))
    periods = period_sizes.agg(
        sort_array(collect_list(struct(period, "size")))
    ).scalar()
    counts_by_period = map_from_entries(collect_list(struct(period, "count")))
    frequent_words = (
        counts.groupBy("words")
        .agg(F.sum("count").alias("overall"), counts_by_period.alias("uses"))
        .filter(col("overall") >= min_count)
    )
    count = zeroifnull(try_element_at("uses", col(period)))
    rates = frequent_words.select("*", inline(periods)).select(
        "words",
        period,
        count.alias("count"),
        (1e6 * count / col("size")).alias("per_million"),
    )
    previous_rate = lag("per_million").over(Window.partitionBy("words").orderBy(period))
    return rates.withColumn("previous_per_million", previous_rate)


def find_common_words(book_counts: DataFrame, by: str, min_books: int) -> DataFrame:
    """Return words in at least half of a group's books, for groups of ``min_books`` or more."""
    counts = materialize(book_counts)
    book_sizes = counts.groupBy(by, "book_id").agg(F.sum("count").alias("total_words"))
    group_sizes = book_sizes.groupBy(by).agg(
        F.count("total_words").alias("group_books")
    )
    word_stats = (
        lookup_join(counts, book_sizes.drop(by), "book_id")
        .groupBy(by, "words")
        .agg(
            F.count("*").alias("n_books"),
            F.sum(col("count") / col("total_words")).alias("rates"),
        )
    )
    group_books = col("group_books")
    return (
        lookup_join(word_stats, group_sizes.filter(group_books >= min_books), by)
        .filter(2 * col("n_books") >= group_books)
        .select(
            by,
            "words",
            "n_books",
            (col("n_books") / group_books).alias("book_share"),
            (col("rates") / group_books).alias("mean_rate"),
        )
    )
