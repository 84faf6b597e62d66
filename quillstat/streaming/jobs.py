"""Structured Streaming jobs over a directory of input tables.

Each job processes all available files, stops, and returns its output table. Rerunning a job with
the same ``output_dir`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quillstat.functions.readability import SCORE_COLUMNS
from quillstat.library import Library
from quillstat.operators import responses
from quillstat.operators.joins import lookup_join
from quillstat.sources.outputs import Output
from quillstat.sources.scratch import stage
from quillstat.sources.tables import Tables
from quillstat.streaming import lines, requests


def stream_word_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update per-book word counts in the ``word_counts`` table."""
    library = Library(spark, data_dir)
    lines_df = library.tables.stream("book_lines")
    return lines.word_counts(
        lines_df, library.tokenizer, Output(spark, output_dir)
    ).catch_up()


def stream_corpus_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update per-book totals and scores in the ``profiles`` table."""
    library = Library(spark, data_dir)
    lines_df = library.tables.spread(library.tables.stream("book_lines"), "book_lines")
    return lines.profiles(
        lines_df, library.tokenizer, Output(spark, output_dir)
    ).catch_up()


def stream_daily_top_words(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the top 20 words per day in ``daily_top_words``, including late-arriving lines."""
    library = Library(spark, data_dir)
    lines_df = library.tables.stream("book_lines")
    return lines.build_daily_top_words_job(
        lines_df, library.tokenizer, Output(spark, output_dir)
    ).catch_up()


def stream_new_words(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record the time, book and line of each word's first occurrence in ``first_uses``."""
    library = Library(spark, data_dir)
    lines_df = library.tables.spread(library.tables.stream("book_lines"), "book_lines")
    return lines.first_uses(
        lines_df, library.tokenizer, Output(spark, output_dir)
    ).catch_up()


def stream_book_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each book's lines into ``deliveries`` (30-minute gap) and flag missing lines."""
    lines_df = Tables(spark, data_dir).stream("book_lines")
    return lines.deliveries(lines_df, Output(spark, output_dir)).catch_up()


def stream_compare_authors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append both authors' scores, or the rejection reason, to ``answers`` for each request.

    Every book that an author name can resolve to is scored once, before the stream starts.
    """
    library = Library(spark, data_dir)
    directory = stage(responses.author_directory(library.latest_answers()))
    profiles = library.text_profiles(library.current_texts(directory))
    scores = profiles.select("text_url", lit(True).alias("has_text"), *SCORE_COLUMNS)
    scored = stage(
        lookup_join(directory, scores, "text_url", "left").fillna({"has_text": False})
    )
    requests_df = library.tables.stream("author_requests")
    return requests.build_comparisons_job(
        requests_df, scored, Output(spark, output_dir)
    ).catch_up()


def stream_author_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain per-author request counts in ``author_demand`` (6-hour window, 1-hour slide)."""
    requests_df = Tables(spark, data_dir).stream("author_requests")
    return requests.author_demand(requests_df, Output(spark, output_dir)).catch_up()


def stream_search_downloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join catalog responses to subsequent downloads, with each download's delay and success flag.

    Results are appended to the plain Parquet directory ``search_downloads``.
    """
    tables = Tables(spark, data_dir)
    responses_df = tables.stream("catalog_responses")
    downloads_df = tables.stream("book_downloads")
    return requests.build_search_downloads_job(
        responses_df, downloads_df, Output(spark, output_dir)
    ).catch_up()
