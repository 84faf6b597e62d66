"""Approximate jobs that accept a small, known error to reduce memory use or runtime."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    struct,
    transform,
    zeroifnull,
)

from quillstat.functions import vectors
from quillstat.library import Library
from quillstat.operators import estimates, feed, frequency, neighbours, pairs, style
from quillstat.sources.outputs import Output

INVERSE_MIN_SUPPORT = 1000
PERCENTILES = (5, 25, 50, 75, 95)
SAMPLE_FRACTION = 0.1
NUM_SIMILAR_AUTHORS = 5


def approx_vocabulary_sizes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate vocabulary size per author, per subject and overall, with about 2% error.

    Writes one sketch per book to ``book_sketches`` and merges those sketches for each group.
    """

    def group_key(level: str, name: Column) -> Column:
        return struct(lit(level).alias("level"), name.alias("name"))

    library = Library(spark, data_dir)
    words = library.tokenizer.words(library.lines(), ["book_id"])
    sketches = estimates.build_vocabulary_sketches(words, ["book_id"])
    stored_sketches = Output(spark, output_dir).publish("book_sketches", sketches)
    groups = concat(
        array(group_key("library", lit("")), group_key("author", col("author_name"))),
        transform(
            coalesce("subjects", array()), lambda name: group_key("subject", name)
        ),
    )
    members = stored_sketches.join(library.books(), "book_id", "left").select(
        "sketch", inline(groups)
    )
    return estimates.estimate_vocabulary_sizes(
        members.dropna(subset="name"), ["level", "name"]
    )


def approx_pair_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the Jaccard index of each compared pair using only the stored ``text_sketches``."""
    library = Library(spark, data_dir)
    compared_pairs = library.compared_pairs()
    passages = library.passages(
        library.current_texts(pairs.get_paired_urls(compared_pairs))
    )
    words = library.tokenizer.words(passages, ["text_url"])
    sketches = estimates.build_vocabulary_sketches(words, ["text_url"])
    stored_sketches = Output(spark, output_dir).publish("text_sketches", sketches)
    return estimates.estimate_pair_jaccard(compared_pairs, stored_sketches)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that each make up at least 0.1% of the library, using constant memory."""
    library = Library(spark, data_dir)
    return estimates.estimate_frequent_words(
        library.tokenizer.words(library.lines()), INVERSE_MIN_SUPPORT
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-language percentiles of the three readability scores, as a baseline for books."""
    library = Library(spark, data_dir)
    profiles = library.book_profiles().filter(col("total_words") > 0)
    enriched_profiles = profiles.join(library.books(), "book_id", "left")
    return estimates.estimate_score_quantiles(enriched_profiles, ["lang"], PERCENTILES)


def approx_similar_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per author by stop word rates, for comparisons.

    The distances are exact, and most of the returned authors are true nearest neighbours.
    """
    library = Library(spark, data_dir)
    stop_word_usage = library.by_author(
        lambda lines: style.stop_word_habits(lines, ["author_id"], library.tokenizer)
    )
    rates = style.rates_of(vectors.strings(library.tokenizer.stop_words))
    features = stop_word_usage.select(
        col("author_name").alias("id"), rates.alias("vector")
    )
    nearest_authors = neighbours.nearest_others(features, NUM_SIMILAR_AUTHORS)
    return nearest_authors.toDF("author_name", "rank", "similar_author", "distance")


def sampled_length_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate overall length class shares from a 10% line sample taken before any shuffle."""
    library = Library(spark, data_dir)
    book_lines = library.tables.read("book_lines")
    is_sampled = estimates.is_sampled(SAMPLE_FRACTION, "book_id", "line_no")
    sample = feed.deduplicate_lines(book_lines.filter(is_sampled))
    shares = frequency.compute_class_shares(
        frequency.compute_class_totals(library.tokenizer.words(sample))
    )

    def count_lines(df: DataFrame) -> Column:
        return feed.line_ranges(df).agg(zeroifnull(F.sum("n_lines"))).scalar()

    return shares.select(
        "length_class",
        count_lines(book_lines).alias("n_lines"),
        count_lines(book_lines.filter(is_sampled)).alias("sampled_lines"),
        zeroifnull("counts").alias("sampled_words"),
        col("share").alias("share_estimate"),
    )
