"""Text cleaning jobs for the line feed: the full pipeline, individual steps and quality checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, get, lit, lower, posexplode

from quillstat.functions import text as T
from quillstat.library import Library
from quillstat.operators import audit
from quillstat.sources.corpus_files import read_text_files
from quillstat.sources.outputs import Output

LINE_KEY = ["book_id", "line_no"]


def clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token, numbered within its line. All word statistics use these tokens."""
    library = Library(spark, data_dir)
    tokens = posexplode(library.tokenizer.tokens("value")).alias("token_no", "words")
    return (
        library.lines()
        .select(*LINE_KEY, tokens)
        .withColumn("token_no", col("token_no") + 1)
    )


def lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase every line. This is the first cleaning step."""
    return (
        Library(spark, data_dir)
        .lines()
        .select(*LINE_KEY, lower("value").alias("value"))
    )


def replace_em_dash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace em dashes with spaces in the lowercased lines."""
    return lowercase(spark, data_dir).withColumn("value", T.replace_em_dash("value"))


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split normalized lines on spaces into chunks numbered per line, keeping empty chunks."""
    chunks = posexplode(T.split_words("value")).alias("chunk_no", "words")
    exploded = replace_em_dash(spark, data_dir).select(*LINE_KEY, chunks)
    return exploded.withColumn("chunk_no", col("chunk_no") + 1)


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ASCII punctuation with spaces in each chunk."""
    return split_words(spark, data_dir).withColumn(
        "words", T.strip_punctuation("words")
    )


def strip_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace both punctuation and numbers with spaces in each chunk."""
    return strip_punctuation(spark, data_dir).withColumn(
        "words", T.strip_digits("words")
    )


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each chunk with its token, or with an empty string if it has none."""
    token = coalesce(get(_chunk_tokens(spark, data_dir), 0), lit(""))
    return split_words(spark, data_dir).withColumn("words", token)


def drop_empty_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each chunk with its token, dropping chunks with none. This is the final step."""
    token = explode(_chunk_tokens(spark, data_dir))
    return split_words(spark, data_dir).withColumn("words", token)


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove URLs from the lowercased lines. This must happen before punctuation is stripped."""
    return lowercase(spark, data_dir).select(
        *LINE_KEY,
        T.strip_urls("value").alias("value"),
        T.count_urls("value").alias("n_links"),
    )


def cleaning_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dropped stop words, lost compound parts and remaining dirty tokens per book."""
    library = Library(spark, data_dir)
    return audit.cleaning_losses(library.lines(), ["book_id"], library.tokenizer)


def corpus_range_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    text_dir: str | None = None,
) -> DataFrame:
    """Check that each book's token count and length classes are in the usual range for English.

    Writes ``range_checks`` and ``failing_books``. Failed checks do not raise an error. If
    ``text_dir`` is set, checks the files there instead, keyed by file path in ``corpus``.
    """
    library = Library(spark, data_dir)
    lines = library.lines() if text_dir is None else read_text_files(spark, text_dir)
    checks = audit.check_ranges(lines, lines.columns[:1], library.tokenizer)
    with Output(spark, output_dir).commit() as version:
        stored_checks = version.write("range_checks", checks)
        version.write("failing_books", stored_checks.filter(~col("passed")))
    return stored_checks


def _chunk_tokens(spark: SparkSession, data_dir: str) -> Column:
    return Library(spark, data_dir).tokenizer.tokens("words")
