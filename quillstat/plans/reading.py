"""Jobs that analyse each book's text in line order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, median

from quillstat.functions.readability import textbook_scores
from quillstat.library import Library
from quillstat.operators import feed, frequency, ordering, reading, sentences

GROWTH_STEP = 100
SEGMENT_TOKENS = 500
MIN_COLLOCATION_COUNT = 5
CONTEXT_TOKENS = 5


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's vocabulary size every 100 tokens, showing why scores depend on length."""
    return reading.compute_growth_curves(
        Library(spark, data_dir).token_blocks(), GROWTH_STEP
    )


def segment_readability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each 500-token segment so that books of different lengths are comparable."""
    segments = reading.compute_segment_profiles(
        Library(spark, data_dir).token_blocks(), SEGMENT_TOKENS
    )
    return segments.drop("complex_words", "total_chars", "large_words")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recurring bigrams with their pointwise mutual information (PMI)."""
    blocks = Library(spark, data_dir).token_blocks()
    return reading.compute_collocation_pmi(blocks, MIN_COLLOCATION_COUNT)


def concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of each book's most frequent word, with five tokens on each side."""
    blocks = Library(spark, data_dir).token_blocks("value")
    # The contexts cover every block, which avoids rescanning the text just to get the block keys.
    contexts = feed.get_block_contexts(blocks, CONTEXT_TOKENS)
    words = reading.get_keyword_candidates(feed.mark_whole_books(blocks, contexts))
    counts = frequency.word_counts(words, ["book_id"])
    keywords = ordering.get_first_per_group(
        counts, ["book_id"], frequency.frequency_order()
    )
    blocks_with_context = feed.with_context(blocks, CONTEXT_TOKENS)
    blocks_with_keywords = feed.join_book_metadata(
        blocks_with_context, contexts, keywords
    )
    return reading.build_concordance(blocks_with_keywords, CONTEXT_TOKENS)


def sentence_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's sentence count and mean, median and maximum sentence length in words."""
    lengths = sentences.compute_sentence_lengths(Library(spark, data_dir).line_blocks())
    return lengths.groupBy("book_id").agg(
        count("*").alias("n_sentences"),
        F.sum("n_words").alias("n_words"),
        avg("n_words").alias("mean_words"),
        # Spark's exact median keeps one counter per distinct length, not one value per sentence.
        median("n_words").alias("median_words"),
        F.max("n_words").alias("max_words"),
    )


def textbook_readability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard fog, Coleman-Liau and SMOG scores from actual sentences and syllables."""
    library = Library(spark, data_dir)
    syllables = sentences.count_syllables(library.tables.read("pronunciations"))
    book_sizes = sentence_lengths(spark, data_dir).select(
        "book_id", "n_sentences", "n_words"
    )
    totals = book_sizes.join(
        sentences.count_letters_and_polysyllables(library.line_blocks(), syllables),
        "book_id",
    )
    input_cols = map(col, ("n_words", "n_sentences", "n_polysyllables", "n_letters"))
    return totals.withColumns(textbook_scores(*input_cols))
