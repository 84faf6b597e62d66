"""Test the shuffle volume of ``book_lines`` jobs and that reducing it preserves edge-case rows."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, size

from quillstat import Library, Tokenizer
from quillstat.jobs import JOBS
from quillstat.operators import feed, reading
from quillstat.operators.repeats import once
from quillstat.sources.outputs import Output
from quillstat.sources.tables import SCHEMAS
from quillstat.streaming import lines as streams
from tests import awkward
from tests.support import (
    LARGE_DATA_SETTINGS,
    append_rows,
    assert_matches_sql,
    timestamp_at,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    sum_shuffle_metric,
    spelled,
    write_tables,
)

# Synthetic rows: null keys, null or empty text, duplicates, and two texts for one line number.
EDGE_CASE_LINES = [
    (None, 1, "lost lost lost"),
    (1, 1, "whale sea"),
    (1, 1, "whale sea"),
    (1, 2, None),
    (1, 3, ""),
    (1, 4, "whale ship"),
    (1, 4, "sea"),
    (2, None, "oak oak oak"),
    (2, 5000, "elm oak elm"),
    (3, 1, "the 123"),
]


@pytest.fixture(autouse=True)
def large_data_plans(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def bigram_counts(spark, monkeypatch):
    """Return a function that captures the counts ``collocations`` checkpoints, plan intact."""

    def capture_counts(data_dir):
        captured_dfs = []
        monkeypatch.setattr(
            reading, "materialize", lambda df: captured_dfs.append(df) or df
        )
        JOBS["collocations"](spark, data_dir)
        return captured_dfs[0]

    return capture_counts


def write_library(data_dir, lines):
    timestamped_lines = [(*line, timestamp_at(0)) for line in lines]
    return write_tables(
        data_dir, book_lines=timestamped_lines, stop_words=[("the", "en")]
    )


def generate_random_lines(n_books, n_lines):
    """Generate ``n_lines`` lines per book, each with ten random words."""
    rng = random.Random(5)
    return [
        (book_id, line_no, " ".join(spelled(rng.randrange(5000)) for _ in range(10)))
        for book_id in range(n_books)
        for line_no in range(n_lines)
    ]


@pytest.mark.parametrize(
    ("job", "passes"), [("concordance", 3), ("segment_readability", 2)]
)
def test_summaries_share_single_shuffle_read_of_text(spark, tmp_path, job, passes):
    result_df = JOBS[job](spark, write_library(tmp_path, EDGE_CASE_LINES))
    result_df.collect()
    assert (
        len(
            re.findall(
                r"home#\d+\], functions=\[collect_set", get_physical_plan(result_df)
            )
        )
        == passes
    )


def test_token_shuffle_has_low_size_overhead_over_raw_text(spark, tmp_path):
    library = Library(spark, write_library(tmp_path, generate_random_lines(2, 1500)))
    text_bytes = sum_shuffle_metric(library.line_blocks(), "home", "dataSize")
    assert (
        0
        < sum_shuffle_metric(library.token_blocks(), "home", "dataSize")
        < 1.2 * text_bytes
    )


@pytest.mark.parametrize("options", [{}, {"pad": False, "all_pieces": True}])
def test_shuffle_preserves_tokens(spark, options):
    tokenizer = Tokenizer(**options)
    lines_df = spark.createDataFrame(
        awkward.book_lines(random.Random(2)), SCHEMAS["book_lines"]
    )
    tokenized_df = lines_df.distinct().select(
        "book_id", "line_no", tokenizer.tokens("value").alias("tokens")
    )
    shuffled_df = feed.token_blocks(lines_df, tokenizer).select(
        "book_id", inline("lines")
    )
    assert collect_sorted_rows(shuffled_df) == collect_sorted_rows(
        tokenized_df.filter(size("tokens") > 0)
    )


def test_single_block_book_shuffles_only_its_keyword(spark, tmp_path):
    # This book's keyword is not the most frequent word in either of its two blocks.
    multi_block_book = [
        (99, 1, "ash ash ash yew yew"),
        (99, 5000, "elm elm elm yew yew"),
    ]
    data_dir = write_library(tmp_path, generate_random_lines(20, 30) + multi_block_book)
    result_df = JOBS["concordance"](spark, data_dir)
    assert (
        20 < sum_shuffle_metric(result_df, "words", "shuffleRecordsWritten") <= 20 + 4
    )
    assert_matches_sql(result_df, "concordance", data_dir)


def test_only_multi_block_books_shuffle_bigrams_by_book(tmp_path, bigram_counts):
    multi_block_book = [(99, 1, "ash elm"), (99, 5000, "oak yew")]
    counts_df = bigram_counts(
        write_library(tmp_path, generate_random_lines(20, 30) + multi_block_book)
    )
    assert sum_shuffle_metric(counts_df, ", book_id", "shuffleRecordsWritten") == 3


def test_bigram_is_shuffled_as_single_string(tmp_path, bigram_counts):
    counts_df = bigram_counts(write_library(tmp_path, [(1, 1, "ox ax")]))
    # Eight bytes each for the null bitmap, string offset/length, string data and the two counts.
    assert sum_shuffle_metric(counts_df, "bigram|word", "dataSize") == 40


def test_book_is_counted_once_per_bigram_across_blocks(spark, tmp_path):
    lines = [
        (1, 1, "red fox red fox"),
        (2, 1, "red fox"),
        (2, 5000, "red"),
        (2, 2**40, "fox"),
    ]
    result_df = JOBS["collocations"](
        spark, write_library(tmp_path, [*lines, (3, 1, "red fox")])
    )
    assert collect_sorted_rows(result_df.drop("pmi")) == [("red ", "fox ", 5, 3)]


def test_clustering_improves_streaming_profile_shuffle_compression(
    spark, tmp_path, monkeypatch
):
    lines = generate_random_lines(50, 100)
    random.Random(6).shuffle(lines)
    library = Library(spark, write_library(tmp_path, lines))

    def measure_shuffle_bytes():
        stream_df = library.tables.stream("book_lines")
        query = streams.profiles(stream_df, library.tokenizer, Output(spark)).follow(
            "1 second"
        )
        try:
            return sum_shuffle_metric(query, "word", "shuffleBytesWritten")
        finally:
            query.stop()

    clustered_bytes = measure_shuffle_bytes()
    monkeypatch.setattr(streams, "once", lambda df, key, **options: once(df, key))
    assert 0 < clustered_bytes < 0.9 * measure_shuffle_bytes()


def test_streaming_profiles_handle_edge_case_lines(spark, tmp_path):
    lines = [line for line in EDGE_CASE_LINES if line != (1, 4, "sea")]
    job_args = (spark, write_library(tmp_path / "in", lines), str(tmp_path / "out"))
    JOBS["stream_corpus_profile"](*job_args)
    append_rows(
        tmp_path / "in",
        "book_lines",
        [(1, 4, "mast", timestamp_at(9)), (2, None, "oak", timestamp_at(9))],
    )
    columns = ("book_id", "n_lines", "last_read_at", "total_words", "distinct_words")
    assert collect_sorted_rows(
        JOBS["stream_corpus_profile"](*job_args).select(*columns)
    ) == [
        (1, 4, timestamp_at(0), 4, 4),
        (2, 2, timestamp_at(0), 6, 2),
        (3, 1, timestamp_at(0), 0, 0),
        (None, 1, timestamp_at(0), 3, 1),
    ]


def test_collocations_handle_edge_case_lines(spark, tmp_path):
    blocks_df = Library(spark, write_library(tmp_path, EDGE_CASE_LINES)).token_blocks()
    result_df = reading.compute_collocation_pmi(blocks_df, 1)
    assert collect_sorted_rows(
        result_df.withColumn("pmi", F.round(F.pow(2, "pmi"), 9))
    ) == [
        ("elm ", "oak ", 1, 1, 6),
        ("oak ", "elm ", 1, 1, 6),
        ("sea ", "sea ", 1, 1, 1.5),
        ("sea ", "whale ", 1, 1, 3),
        ("whale ", "sea ", 1, 1, 1.5),
        ("whale ", "ship ", 1, 1, 3),
    ]


def test_concordance_handles_edge_case_lines(spark, tmp_path):
    assert collect_sorted_rows(
        JOBS["concordance"](spark, write_library(tmp_path, EDGE_CASE_LINES))
    ) == [
        (1, 1, 2, "sea ", "whale ", "sea whale ship ", "whale sea"),
        (1, 4, 1, "sea ", "whale sea ", "whale ship ", "sea"),
        (2, 5000, 2, "oak ", "oak oak oak elm ", "elm ", "elm oak elm"),
    ]


def test_vocabulary_growth_offsets_handle_edge_case_lines(spark, tmp_path):
    growth_df = JOBS["vocabulary_growth"](
        spark, write_library(tmp_path, EDGE_CASE_LINES)
    )
    assert collect_sorted_rows(growth_df) == [(1, 5, 3, 3), (2, 6, 2, 2)]
