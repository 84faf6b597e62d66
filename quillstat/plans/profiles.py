"""Profiles of books, authors and whole collections: totals, length classes and scores."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, get, grouping, lit, try_divide

from quillstat.functions.numbers import round_down
from quillstat.library import Library
from quillstat.operators import downloads, frequency, ordering, vocabulary
from quillstat.operators.frequency import PROFILE_COLUMNS, TOTAL_COLUMNS
from quillstat.operators.joins import lookup_join
from quillstat.operators.tokenizer import Tokenizer
from quillstat.sources.outputs import Output
from quillstat.sources.scratch import materialize

# Rollup levels, indexed by Spark's grouping ID for (lang, century).
ROLLUP_LEVELS = ["lang_century", "lang", "century", "all"]


def corpus_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile every book in the line feed and write the result to ``profiles``."""
    return Output(spark, output_dir).publish(
        "profiles", Library(spark, data_dir).book_profiles()
    )


def corrected_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile books with URLs removed, all compound parts kept and unpadded word lengths."""
    library = Library(spark, data_dir)
    tokenizer = Tokenizer(
        library.stop_words, all_pieces=True, pad=False, strip_urls=True
    )
    return library.book_profiles(tokenizer)


def corpus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four totals and three ratios used to compute each book's readability scores."""
    total_words, distinct_words, complex_words, total_chars = map(col, TOTAL_COLUMNS)
    profiles = Library(spark, data_dir).book_profiles()
    return profiles.select(
        "book_id",
        *TOTAL_COLUMNS,
        try_divide(total_words, distinct_words).alias("uses_per_word"),
        try_divide(total_chars, total_words).alias("mean_length"),
        (100 * try_divide(complex_words, total_words)).alias("complex_percent"),
    )


def fog_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a variant of the Gunning fog index for each book."""
    return Library(spark, data_dir).book_profiles().select("book_id", "fog_index")


def coleman_liau_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a variant of the Coleman-Liau index for each book."""
    return (
        Library(spark, data_dir).book_profiles().select("book_id", "coleman_liau_index")
    )


def smog_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a variant of the SMOG grade for each book."""
    return Library(spark, data_dir).book_profiles().select("book_id", "smog_grade")


def length_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's count and share of small, medium and large tokens, for a pie chart."""
    library = Library(spark, data_dir)
    words = library.tokenizer.words(library.lines(), ["book_id"], keep_empty=True)
    return frequency.compute_class_shares(
        frequency.compute_class_totals(words, ["book_id"]), ["book_id"]
    )


def length_class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each book's small, medium and large tokens. An empty class has a null count."""
    return length_class_shares(spark, data_dir).drop("share")


def source_profile(
    spark: SparkSession, data_dir: str, *, stop_words_dir: str | None = None
) -> DataFrame:
    """Profile each source in a generic document collection.

    Stop word lists are read from ``stop_words_dir`` if set, otherwise from ``data_dir``.
    """
    library = Library(spark, data_dir)
    tokenizer = Library(spark, stop_words_dir or data_dir).tokenizer
    documents = library.tables.read("documents")
    passages = library.tables.spread(
        downloads.split_into_passages(documents), "documents"
    )
    group_sizes = documents.groupBy("source").agg(count("*").alias("n_documents"))
    return lookup_join(
        group_sizes, frequency.profile_text(passages, ["source"], tokenizer), "source"
    )


def author_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each author across all of their books."""
    library = Library(spark, data_dir)
    books = library.feed_books().join(library.signed_books(), "book_id")
    group_sizes = books.groupBy("author_name").agg(count("*").alias("n_books"))
    profile_authors = partial(
        frequency.profile_text, by=["author_id"], tokenizer=library.tokenizer
    )
    return group_sizes.join(library.by_author(profile_authors), "author_name")


def profile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profiles by language, by author birth century, by both and overall.

    Words are counted once at the finest grain, and those counts are rolled up to the other levels.
    """
    library = Library(spark, data_dir)
    dimensions = ["lang", "century"]
    century = round_down(col("birth_year"), 100).alias("century")
    books = library.books().select("book_id", "lang", century)
    level = get(lit(ROLLUP_LEVELS), 2 * grouping("lang") + grouping("century"))

    group_sizes = (
        library.feed_books()
        .join(books, "book_id", "left")
        .cube(*dimensions)
        .agg(level.alias("level"), count("*").alias("n_books"))
    )
    base_counts = library.count_words(
        library.lines_with(books, "left"), *dimensions, keep_empty=True
    )
    grouping_sets = [
        [*dimensions, "words"],
        ["lang", "words"],
        ["century", "words"],
        ["words"],
    ]
    counts = base_counts.groupingSets(grouping_sets, *dimensions, "words").agg(
        level.alias("level"), F.sum("count").alias("count")
    )
    group_key = ["level", *dimensions]
    profiles = lookup_join(
        group_sizes, frequency.compute_profiles(counts, group_key), group_key
    )
    return profiles.select(*group_key, "n_books", *PROFILE_COLUMNS)


def subject_readability_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each subject's books by fog index, easiest first, and include the subject's median."""
    library = Library(spark, data_dir)
    scores = library.book_profiles().select("book_id", "fog_index").dropna()
    subject_scores = scores.join(library.books(), "book_id").select(
        explode("subjects").alias("subject"), "book_id", "fog_index"
    )
    ranked = ordering.with_rank_and_median(
        materialize(subject_scores), "subject", "fog_index", decimals=9
    )
    return ranked.withColumnsRenamed({"group_size": "n_books", "median": "median_fog"})


def lexical_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lexical richness metrics for each book."""
    return vocabulary.compute_lexical_richness(
        Library(spark, data_dir).book_counts(), ["book_id"]
    )


def zipf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Zipf's law to each book and compute the token share of its top 1% of words."""
    return vocabulary.fit_zipf(Library(spark, data_dir).book_counts(), ["book_id"])
