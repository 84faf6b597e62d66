"""Jobs that process the full text of downloaded books."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    length,
    posexplode_outer,
    when,
    zeroifnull,
)

from quillstat.functions.lengths import length_class
from quillstat.library import Library
from quillstat.operators import chapters, downloads, frequency, report
from quillstat.sources import corpus_files
from quillstat.sources.outputs import Output
from quillstat.sources.scratch import released, stage

TEXT_KEY = ["text_url"]


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the current text of each URL into numbered lines."""
    return downloads.split_into_lines(
        Library(spark, data_dir).current_texts(), TEXT_KEY
    )


def corpus_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    text_dir: str | None = None,
) -> DataFrame:
    """Build the full report for each downloaded book: four word lists, class totals and scores.

    Writes ``word_counts`` partitioned by length class, ``profiles``, the chart tables
    ``word_cloud`` and ``length_classes``, and ``report``. Texts are tokenized once. If
    ``text_dir`` is set, reports on the files there instead, using their paths as ``text_url``.
    """
    library = Library(spark, data_dir)
    with released(spark), Output(spark, output_dir).commit() as version:
        if text_dir is None:
            texts = library.passages(library.current_texts())
        else:
            texts = corpus_files.read_text_files(spark, text_dir).toDF(
                *TEXT_KEY, "value"
            )
        counts_with_empty = stage(
            library.count_words(texts, *TEXT_KEY, keep_empty=True)
        )
        counts = counts_with_empty.dropna()
        profiles = version.write(
            "profiles", frequency.compute_profiles(counts_with_empty, TEXT_KEY)
        )
        tables = {
            "report": report.build_report_lines(counts, profiles, TEXT_KEY),
            "word_counts": counts.withColumn("length_class", length_class("words")),
            "word_cloud": frequency.compute_word_cloud_weights(counts, TEXT_KEY),
            "length_classes": frequency.compute_class_shares(profiles, TEXT_KEY),
        }
        return version.write_all(tables, {"word_counts": ["length_class"]})["report"]


def book_chapters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each downloaded book's table of contents for per-chapter analysis.

    Writes ``contents`` and ``lines``, which holds every line with its ``part_no`` in reading order.
    """
    library = Library(spark, data_dir)
    lines = chapters.with_parts(corpus_lines(spark, data_dir), "text_url")
    with Output(spark, output_dir).commit() as version:
        stored_lines = version.write("lines", lines)
        return version.write(
            "contents",
            chapters.build_table_of_contents(
                stored_lines, "text_url", library.tokenizer
            ),
        )


def text_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each downloaded book to text files in ``corpora``; return its file count and size."""
    listing = corpus_files.list_corpus_files(
        spark, _write_corpora(spark, data_dir, output_dir)
    )
    return listing.groupBy(*TEXT_KEY).agg(
        count("*").alias("n_files"), F.sum("n_bytes").alias("n_bytes")
    )


def text_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each downloaded book to text files and read its lines back."""
    return corpus_files.read_corpora(spark, _write_corpora(spark, data_dir, output_dir))


def corpus_files_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each downloaded book to text files and count their lines, characters and words."""
    lines = text_scan(spark, data_dir, output_dir)
    tokens = Library(spark, data_dir).tokenizer.tokens("value")
    # Count line-level metrics on each line's first token so the many files are scanned only once.
    is_line_start = zeroifnull("at") == 0
    counts = (
        lines.withColumn("n_chars", length("value"))
        .select(*TEXT_KEY, "n_chars", posexplode_outer(tokens).alias("at", "words"))
        .groupBy(*TEXT_KEY, "words")
        .agg(
            count_if(is_line_start).alias("n_lines"),
            F.sum(when(is_line_start, col("n_chars"))).alias("n_chars"),
            count("words").alias("total_words"),
        )
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in ("n_lines", "n_chars", "total_words")
    )
    return counts.groupBy(*TEXT_KEY).agg(
        *sum_exprs, count("words").alias("distinct_words")
    )


def text_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word counts that changed between consecutive successful downloads of a book."""
    library = Library(spark, data_dir)
    revision_cols = ["download_id", "previous_id", "text_url"]
    texts = downloads.get_revision_texts(library.tables.read("book_downloads"))
    return (
        library.tokenizer.words(library.passages(texts), [*revision_cols, "is_new"])
        .groupBy("download_id", "words", "previous_id", "text_url")
        .agg(
            count_if(~col("is_new")).alias("old_count"),
            count_if("is_new").alias("new_count"),
        )
        .filter(col("old_count") != col("new_count"))
    )


def _write_corpora(spark: SparkSession, data_dir: str, output_dir: str | None) -> str:
    with Output(spark, output_dir).commit() as version:
        folder = version.path("corpora")
        corpus_files.write_corpora(
            Library(spark, data_dir).current_texts(), "text_url", folder
        )
    return folder
