"""Tests for streams and incremental stores across multiple batches, failures and restarts."""

import json
import random
import re
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from quillstat import Library, Tokenizer
from quillstat.incremental.texts import ProfileStore, WordCountStore
from quillstat.jobs import JOBS
from quillstat.sources import files
from quillstat.sources.outputs import Output
from quillstat.sources.tables import SCHEMAS
from quillstat.streaming import lines
from tests import awkward
from tests.support import (
    append_rows,
    timestamp_at,
    collect_sorted_rows,
    run_concurrently,
    spelled,
    write_tables,
)

SOURCE_TABLES = {
    "stream_word_count": ["book_lines"],
    "stream_corpus_profile": ["book_lines"],
    "stream_daily_top_words": ["book_lines"],
    "stream_new_words": ["book_lines"],
    "stream_book_deliveries": ["book_lines"],
    "stream_compare_authors": ["author_requests"],
    "stream_author_demand": ["author_requests"],
    "stream_search_downloads": ["catalog_responses", "book_downloads"],
    "catalog_upsert": ["catalog_responses"],
    "word_count_merge": ["book_downloads"],
    "profile_refresh": ["book_downloads"],
}

SINK_TABLES = {
    "stream_word_count": "word_counts",
    "stream_corpus_profile": "profiles",
    "stream_daily_top_words": "daily_top_words",
    "stream_new_words": "first_uses",
    "stream_book_deliveries": "deliveries",
    "stream_compare_authors": "answers",
    "stream_author_demand": "author_demand",
    "catalog_upsert": "catalog",
    "word_count_merge": "word_counts",
    "profile_refresh": "profiles",
}


class IncrementalInput:
    """An input directory whose source tables are populated in three random batches."""

    def __init__(self, base_dir, name):
        tables = awkward.tables(seed=2)
        self.waiting = {table: tables.pop(table) for table in SOURCE_TABLES[name]}
        self.data_dir = write_tables(base_dir / "input", **tables)
        self.output_dir = base_dir / "output"
        for rows in self.waiting.values():
            random.Random(7).shuffle(rows)

    def deliver(self, batch_index):
        for table, rows in self.waiting.items():
            append_rows(self.data_dir, table, rows[batch_index::3])


@contextmanager
def stopping_before_the_commit():
    def fail(spark, path):
        raise OSError("made-up power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "create_marker", fail)
        with pytest.raises(
            (OSError, StreamingQueryException), match="made-up power cut"
        ):
            yield


@pytest.fixture(scope="module")
def three_runs(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("portions")

    def run_job(name):
        source = IncrementalInput(base_dir / name, name)
        for batch_index in range(3):
            source.deliver(batch_index)
            result_df = JOBS[name](spark, source.data_dir, str(source.output_dir))
        return source, result_df

    return run_concurrently(request, run_job)


def test_late_line_merges_two_delivery_sessions_in_running_stream(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        book_lines=[(1, 1, "a", timestamp_at(0)), (1, 3, None, timestamp_at(3600))],
    )
    job = lines.deliveries(
        Library(spark, data_dir).tables.stream("book_lines"), Output(spark)
    )
    query = job.follow("100 milliseconds")
    try:
        query.processAllAvailable()
        assert job.read().count() == 2
        append_rows(data_dir, "book_lines", [(1, 2, "b", timestamp_at(1800))])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.read()) == [
        (1, timestamp_at(0), timestamp_at(3600), 3, 1, 3, False)
    ]


def test_profile_store_skips_duplicate_and_stale_downloads(spark, tmp_path):
    def make_batch(*rows):
        return spark.createDataFrame(list(rows), SCHEMAS["book_downloads"])

    current = (2, "doc:1", timestamp_at(9), 200, "new text")
    stale = (1, "doc:1", timestamp_at(0), 200, "old")
    output = Output(spark)
    store = ProfileStore(output, Library(spark, write_tables(tmp_path)).tokenizer)
    store.merge(make_batch(current), "first")
    store.merge(
        make_batch(current, stale, (3, "doc:2", timestamp_at(0), 200, "other")),
        "second",
    )
    assert collect_sorted_rows(
        output.read("profiles_changes").select("download_id")
    ) == [(3,)]


def test_only_periods_with_new_rows_are_reprocessed(spark, tmp_path):
    month = 30 * 24 * 3600
    downloads = [
        (1, "doc:1", timestamp_at(-700 * month), 200, "gone kept"),
        (2, "doc:1", timestamp_at(month), 200, "kept"),
    ]
    library = Library(spark, write_tables(tmp_path, book_downloads=downloads))
    store = WordCountStore(Output(spark), library.tokenizer)
    assert collect_sorted_rows(store.load(library.tables.read("book_downloads"))) == [
        ("kept ", 1, 1)
    ]

    append_rows(
        tmp_path,
        "book_downloads",
        [(3, "doc:2", timestamp_at(month), 200, "kept kept")],
    )
    assert collect_sorted_rows(store.load(library.tables.read("book_downloads"))) == [
        ("kept ", 3, 2)
    ]
    assert len(store.output.versions) == 3


def make_book_event(name, event_id, word):
    """Return the source table name and row for a synthetic book, always dated in the same week."""
    if name != "catalog_upsert":
        return "book_downloads", (
            event_id,
            f"doc:{word}",
            timestamp_at(event_id),
            200,
            word,
        )
    body = json.dumps({"results": [{"id": event_id, "title": word}]})
    return "catalog_responses", (event_id, word, timestamp_at(event_id), 200, body)


def test_small_batch_reads_only_affected_versions_and_buckets(
    spark, tmp_path, monkeypatch
):
    def merge_download(download_id, url, text):
        rows = [(download_id, url, timestamp_at(download_id), 200, text)]
        store.merge(
            spark.createDataFrame(rows, SCHEMAS["book_downloads"]),
            f"batch{download_id}",
        )

    store = WordCountStore(
        Output(spark), Library(spark, write_tables(tmp_path)).tokenizer
    )
    for i in range(3):
        merge_download(i, f"doc:{i}", " ".join(map(spelled, range(1 + 50 * (i != 1)))))

    original_parquet = DataFrameReader.parquet
    read_paths = []

    def parquet_spy(reader, *paths):
        read_paths.extend(path for path in paths if re.search("-batch[012]-", path))
        return original_parquet(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    merge_download(3, "doc:1", f"{spelled(0)} {spelled(0)}")
    assert [
        path for path in read_paths if "text_words" in path and "-batch1-" not in path
    ] == []
    assert (
        len({path.rpartition("/")[2] for path in read_paths if "word_counts" in path})
        == 1
    )
    assert collect_sorted_rows(store.read().filter("count > 2")) == [
        (f"{spelled(0)} ", 4, 3)
    ]


def test_preaggregation_keeps_only_first_occurrence_of_each_word(spark):
    rows = [(2, n, "whale sea whale", timestamp_at(500 - n)) for n in range(500)]
    rows += [
        (1, 9, "sea", timestamp_at(1)),
        (1, 7, "sea", timestamp_at(1)),
        (1, 1, None, timestamp_at(0)),
        (1, 2, "", timestamp_at(0)),
    ]
    lines_df = spark.createDataFrame(rows, SCHEMAS["book_lines"]).coalesce(1)
    result_df = lines._preaggregate_first_occurrences(lines_df, Tokenizer()).select(
        "words", "book_id", "line_no"
    )
    assert collect_sorted_rows(result_df) == [("sea ", 1, 7), ("whale ", 2, 499)]


def test_streaming_counts_accumulate_without_per_word_state(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("quillstat.sources.outputs.MAX_LAYERS", 1)
    data_dir = write_tables(tmp_path / "in")
    output_dir = tmp_path / "out"
    for n in (1, 2):
        append_rows(
            data_dir,
            "book_lines",
            [(1, line_no, "sea sea", timestamp_at(0)) for line_no in range(n)],
        )
        counts_df = JOBS["stream_word_count"](spark, data_dir, str(output_dir))
        assert collect_sorted_rows(counts_df) == [(1, "sea ", 2 * n)]
    state_df = spark.read.format("state-metadata").load(
        str(output_dir / "stream_state")
    )
    assert {row.operatorName for row in state_df.collect()} == {"dedupe"}
