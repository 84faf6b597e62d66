"""Jobs that compute word frequencies and derived word lists from the line feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, explode, lit, when

from quillstat.functions.lengths import LARGE, MEDIUM, SMALL, length_class
from quillstat.functions.numbers import round_down
from quillstat.library import DEFAULT_LANGUAGE, Library
from quillstat.operators import capitals, frequency, text_rank, vocabulary
from quillstat.operators.joins import lookup_join
from quillstat.operators.tokenizer import Tokenizer
from quillstat.sources import postings
from quillstat.sources.outputs import Output
from quillstat.sources.scratch import materialize

NUM_DISTINCTIVE_WORDS = 10
MIN_SIGNATURE_BOOKS = 2
MIN_LANGUAGE_BOOKS = 5
ERA_YEARS = 50
MIN_TREND_COUNT = 20


def word_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count words per book and write ``word_counts`` partitioned by length class."""
    counts = Library(spark, data_dir).book_counts()
    classified_counts = counts.withColumn("length_class", length_class("words"))
    return Output(spark, output_dir).publish(
        "word_counts", classified_counts, ["length_class"]
    )


def small_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-book counts of words with up to six characters."""
    return frequency.filter_by_length_class(
        Library(spark, data_dir).book_counts(), SMALL
    )


def mid_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-book counts of words with seven to thirteen characters."""
    return frequency.filter_by_length_class(
        Library(spark, data_dir).book_counts(), MEDIUM
    )


def large_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-book counts of words with fourteen or more characters."""
    return frequency.filter_by_length_class(
        Library(spark, data_dir).book_counts(), LARGE
    )


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's twenty most frequent words, overall and per length class."""
    library = Library(spark, data_dir)

    def get_author_top_words(lines: DataFrame) -> DataFrame:
        return frequency.get_top_words(
            library.count_words(lines, "author_id"), ["author_id"]
        )

    return library.by_author(get_author_top_words)


def proper_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each book's person and place names, which look like other words once lowercased."""
    library = Library(spark, data_dir)
    return capitals.names(capitals.cased_tokens(library.lines(), library.tokenizer))


def word_cloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words and relative weights for each book's word cloud."""
    return frequency.compute_word_cloud_weights(
        Library(spark, data_dir).book_counts(), ["book_id"]
    )


def keyword_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each book's words by centrality in the co-occurrence graph (TextRank)."""
    library = Library(spark, data_dir)
    long_books = text_rank.find_long_books(library.tables.read("book_lines"))
    return text_rank.compute_word_scores(library.token_blocks(), long_books)


def library_word_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the full vocabulary by frequency, with cumulative text coverage at each rank.

    Writes ``vocabulary`` globally sorted by rank across its files.
    """
    counts = frequency.merge_word_counts(
        Library(spark, data_dir).book_counts(), [], "n_books"
    )
    ranked = frequency.rank_vocabulary(materialize(counts))
    return Output(spark, output_dir).publish("vocabulary", ranked.orderBy("rank"))


def own_language_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per language, using the stop list for each book's language where available."""
    library = Library(spark, data_dir)
    non_default_langs = sorted(library.stop_lists.keys() - {DEFAULT_LANGUAGE})
    books = library.books().filter(col("lang").isin(non_default_langs))
    lines = library.lines_with(
        books.select("book_id", col("lang").alias("stop_lang")), "left"
    )
    token_exprs = (
        when(
            col("stop_lang") == lang,
            Tokenizer(library.stop_lists[lang]).tokens("value"),
        )
        for lang in non_default_langs
    )
    words = lines.select(
        coalesce("stop_lang", lit(DEFAULT_LANGUAGE)).alias("stop_lang"),
        "book_id",
        explode(coalesce(*token_exprs, library.tokenizer.tokens("value"))).alias(
            "words"
        ),
    )
    counts = frequency.word_counts(words, ["stop_lang", "book_id"])
    return frequency.merge_word_counts(counts, ["stop_lang"], "n_books")


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's top ten words by TF-IDF."""
    return vocabulary.get_top_tf_idf_words(
        Library(spark, data_dir).book_counts(), NUM_DISTINCTIVE_WORDS
    )


def author_exclusive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find signature words: those used in multiple books by one author and by no other author."""
    library = Library(spark, data_dir)

    def find_signature_words(lines: DataFrame) -> DataFrame:
        counts = library.count_words(lines, "author_id", "book_id")
        return vocabulary.find_exclusive_words(counts, "author_id", MIN_SIGNATURE_BOOKS)

    return library.by_author(find_signature_words)


def word_length_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's word length distribution alongside the library-wide distribution."""
    library = Library(spark, data_dir)

    def compute_distributions(lines: DataFrame) -> DataFrame:
        return vocabulary.compute_length_distribution(
            library.count_words(lines, "author_id"), "author_id"
        )

    return library.by_author(compute_distributions, "left")


def era_word_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each common word's rate per author birth era, alongside the previous era's rate."""
    library = Library(spark, data_dir)
    era = round_down(col("birth_year"), ERA_YEARS).alias("era")
    lines = library.lines_with(library.books().select("book_id", era).dropna())
    return vocabulary.compute_word_trends(
        library.count_words(lines, "era"), "era", MIN_TREND_COUNT
    )


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that occur in most books of a language and flag those already in its stop list."""
    library = Library(spark, data_dir)
    lines = library.lines_with(library.books().select("book_id", "lang").dropna())
    counts = library.count_words(lines, "lang", "book_id")
    candidates = vocabulary.find_common_words(counts, "lang", MIN_LANGUAGE_BOOKS)
    stop_words = library.tables.read("stop_words").select(
        "lang", concat("word", lit(" ")).alias("words"), lit(True).alias("listed")
    )
    flagged = lookup_join(candidates, stop_words.distinct(), ["lang", "words"], "left")
    return flagged.fillna({"listed": False})


def word_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an inverted index for ``postings.look_up`` and return each word's books and lines."""
    library = Library(spark, data_dir).sized_for("book_lines")
    index = postings.write_postings(
        library.lines(), library.tokenizer, Output(spark, output_dir)
    )
    return postings.entries(index)
