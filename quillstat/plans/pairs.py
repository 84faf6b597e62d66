"""Jobs that compare books with each other."""

from pyspark.sql import DataFrame, SparkSession

from quillstat.library import Library
from quillstat.operators import pairs, style
from quillstat.sources.scratch import stage

NUM_KEYWORDS = 10
MIN_AUTHOR_BOOKS = 3


def pair_vocabulary_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vocabulary overlap for each requested pair of books."""
    return pairs.compute_vocabulary_overlap(
        *_load_pairs_and_counts(Library(spark, data_dir))
    )


def pair_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten words that best distinguish each book in a pair from the other."""
    library = Library(spark, data_dir).sized_for("book_downloads")
    return stage(
        pairs.extract_keywords(*_load_pairs_and_counts(library), NUM_KEYWORDS), spark
    )


def pair_equal_size_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scores for both books in each pair, adjusted to the same text length."""
    return pairs.compute_size_adjusted_scores(
        *_load_pairs_and_counts(Library(spark, data_dir))
    )


def pair_style_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Delta distance between the books in each pair from their stop word usage."""
    library = Library(spark, data_dir)
    passages = library.passages(library.current_texts())
    stop_word_usage = style.stop_word_habits(passages, ["text_url"], library.tokenizer)
    return style.delta_distances(library.compared_pairs(), stop_word_usage)


def author_style_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each author's books, strongest style outlier first, to detect misattributions."""
    library = Library(spark, data_dir)
    stop_word_usage = style.stop_word_habits(
        library.lines(), ["book_id"], library.tokenizer
    )
    return style.outliers(
        stop_word_usage.join(library.signed_books(), "book_id"), MIN_AUTHOR_BOOKS
    )


def _load_pairs_and_counts(library: Library) -> tuple[DataFrame, DataFrame]:
    compared_pairs = library.compared_pairs()
    passages = library.passages(
        library.current_texts(pairs.get_paired_urls(compared_pairs))
    )
    return compared_pairs, library.count_words(passages, "text_url")
