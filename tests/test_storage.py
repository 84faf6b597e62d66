"""Tests for output directories, text file I/O and the word index."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from quillstat.plans.cleaning import corpus_range_checks
from quillstat.plans.folders import text_folder_report
from quillstat.plans.texts import corpus_report, text_sink
from quillstat.plans.words import library_word_ranking, word_index
from quillstat.sources import corpus_files, outputs, postings, scratch
from quillstat.sources.outputs import KeyedTable, Output
from tests.support import (
    LARGE_DATA_SETTINGS,
    timestamp_at,
    get_physical_plan,
    collect_sorted_rows,
    get_sample_dir,
    settings,
    write_tables,
)


def test_failed_run_preserves_last_committed_result(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Output(spark, str(tmp_path)).read("numbers")
    Output(spark, str(tmp_path)).publish("numbers", spark.range(2))
    with pytest.raises(ZeroDivisionError), Output(
        spark, str(tmp_path)
    ).commit() as version:
        version.write("numbers", spark.range(5))
        raise ZeroDivisionError
    assert Output(spark, str(tmp_path)).read("numbers").count() == 2
    Output(spark, str(tmp_path)).publish("numbers", spark.range(3))
    assert Output(spark, str(tmp_path)).read("numbers").count() == 3


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(outputs, "MAX_LAYERS", 2)
    schema, expected = "key INT, value INT", {}
    for changes in [
        {1: 1, 2: 1, 3: 1},
        {1: 2, 4: 1},
        {1: 3, 2: 0},
        {3: 0},
        {},
        {2: 5, 4: 0},
    ]:
        output = Output(spark, str(tmp_path))
        table = KeyedTable(output, "pairs", schema, ["key"])
        changes_df = spark.createDataFrame(list(changes.items()), schema)
        with output.commit() as version:
            table.upsert(version, changes_df, deleted=col("value") == 0)
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert collect_sorted_rows(Output(spark, str(tmp_path)).read("pairs")) == sorted(
        expected.items()
    )
    assert list(tmp_path.glob("*/pairs_snapshot"))


def test_only_buckets_exceeding_max_layers_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "MAX_LAYERS", 3)
    output = Output(spark, str(tmp_path))
    table = KeyedTable(output, "numbers", "id BIGINT", ["id"])
    for size in (100, 1, 1, 1, 1):
        with output.commit() as version:
            table.upsert(version, spark.range(size))
    assert table.read().count() == 100
    assert len(list(tmp_path.glob("*/numbers_snapshot/bucket=*"))) == 1


def test_external_readers_find_current_version_via_pointer_file(spark, tmp_path):
    for size in (2, 3):
        Output(spark, str(tmp_path)).publish("numbers", spark.range(size))
    assert (
        len(pq.read_table(tmp_path / (tmp_path / "_CURRENT").read_text() / "numbers"))
        == 3
    )


def test_cleanup_removes_only_tables_staged_within_context(spark):
    def get_file_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_df = scratch.stage(spark.range(1))
    with scratch.released(spark):
        inner_path = get_file_path(scratch.stage(outer_df))
        assert inner_path.exists()
    assert get_file_path(outer_df).exists() and not inner_path.parent.exists()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_corpus_file_round_trip_preserves_lines(spark, tmp_path):
    texts = {
        "plain": "one\r\ntwo\rthree\n\nfour\n",
        "": "\n",
        "a/b=c?" + "x" * 500: "same\nsame\n\n",
        "marks": "\ufefffirst\n\ufeffsecond\n\ufeff\n \u2028é𝔞\x00\t",
        "nothing": "",
    }
    texts_df = spark.createDataFrame(list(texts.items()), "name STRING, text STRING")
    corpus_files.write_corpora(texts_df, "name", str(tmp_path), part_chars=4)
    expected = [
        (name, line.decode())
        for name, text in texts.items()
        for line in text.encode().splitlines()
    ]
    assert sorted(corpus_files.read_corpora(spark, str(tmp_path)).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("part_bytes", [1, 5, corpus_files.PART_SIZE])
def test_reads_arbitrary_text_files_as_corpora(spark, tmp_path, part_bytes):
    # The last file is deliberately not UTF-8.
    contents = {
        "a.txt": "\ufeff\ufeffone\r\n\r\ntwo é\r\ufeffthree".encode(),
        "b c/_[d]/a.txt": b"x" * 4096 + b"\r\n\n",
        "empty": b"",
        ".hidden": b"no text",
        "latin.txt": b"caf\xe9\n",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    assert collect_sorted_rows(
        corpus_files.read_text_files(spark, str(tmp_path), part_bytes)
    ) == [
        *(("a.txt", line) for line in ("", "one", "two é", "\ufeffthree")),
        *(("b c/_[d]/a.txt", line) for line in ("", "x" * 4096)),
        ("empty", None),
        ("latin.txt", "caf\ufffd"),
    ]


def test_read_corpora_plan_does_not_list_text_files(spark, tmp_path):
    texts_df = spark.range(200).withColumn("text", lit("line"))
    corpus_files.write_corpora(texts_df, "id", str(tmp_path))
    lines_df = corpus_files.read_corpora(spark, str(tmp_path))
    assert lines_df.count() == len(list(tmp_path.glob("text/*/*.txt"))) == 200
    assert all(path.endswith(".parquet") for path in lines_df.inputFiles())


def test_reports_and_checks_run_on_text_directory(spark, tmp_path):
    valid_text = "the king " * 8 + "of richard"
    (text_dir := tmp_path / "texts").mkdir()
    (text_dir / "good.txt").write_text(valid_text)
    (text_dir / "empty.txt").touch()

    report_df = text_folder_report(spark, str(text_dir), str(tmp_path / "out"))
    assert report_df.filter("file_name = 'empty.txt'").count() == 10
    assert collect_sorted_rows(
        report_df.filter("section = 'all'").select("file_name", "label", "count")
    ) == [
        ("good.txt", "king ", 8),
        ("good.txt", "richard ", 1),
    ]
    outcomes_df = (
        report_df.filter("section = 'checks'").groupBy("file_name", "passed").count()
    )
    assert collect_sorted_rows(outcomes_df) == [
        ("empty.txt", False, 4),
        ("good.txt", True, 4),
    ]
    failing_df = Output(spark, str(tmp_path / "out")).read("failing_files")
    assert collect_sorted_rows(failing_df.select("corpus")) == [("empty.txt",)]

    data_dir = write_tables(tmp_path / "in", stop_words=[("the", "en"), ("of", "en")])
    corpus_report_df = corpus_report(spark, data_dir, text_dir=str(text_dir))
    assert collect_sorted_rows(corpus_report_df) == collect_sorted_rows(
        report_df.filter("section != 'checks'").drop("passed")
    )
    checks_df = corpus_range_checks(spark, data_dir, text_dir=str(text_dir))
    assert collect_sorted_rows(checks_df.select("corpus", "passed")) == [
        ("empty.txt", False),
        ("good.txt", True),
    ]
    assert sorted(path.read_text() for path in text_dir.iterdir()) == ["", valid_text]


def test_text_sink_rerun_excludes_files_from_previous_runs(spark, tmp_path):
    for run, (url, text) in enumerate([("doc:1", "old text"), ("doc:2", "é\r\nb")]):
        data_dir = write_tables(
            tmp_path / str(run), book_downloads=[(1, url, timestamp_at(0), 200, text)]
        )
        listing_df = text_sink(spark, data_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(listing_df) == [("doc:2", 1, 5)]


def test_corpus_report_writes_partitioned_counts_and_chart_data(spark, tmp_path):
    downloads = [(1, "doc:1", timestamp_at(0), 200, "king king richard northumberland")]
    corpus_report(
        spark,
        write_tables(tmp_path / "in", book_downloads=downloads),
        str(tmp_path / "out"),
    )
    output = Output(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(output.read("word_counts/length_class=medium")) == [
        ("doc:1", "richard ", 1)
    ]
    assert [row[-1] for row in collect_sorted_rows(output.read("word_cloud"))] == [
        1,
        0.5,
        0.5,
    ]
    assert [row[-1] for row in collect_sorted_rows(output.read("length_classes"))] == [
        0.25,
        0.5,
        0.25,
    ]


def test_vocabulary_is_stored_in_rank_order(spark, tmp_path):
    with settings(spark, LARGE_DATA_SETTINGS):
        library_word_ranking(spark, get_sample_dir("sf0.001"), str(tmp_path))
    part_files = sorted(tmp_path.glob("*/vocabulary/part-*"))
    ranks = [
        row.rank
        for path in part_files
        for row in spark.read.parquet(str(path)).collect()
    ]
    assert len(part_files) > 1
    assert ranks == list(range(1, len(ranks) + 1))


def test_word_lookup_prunes_to_single_bucket(spark, tmp_path):
    lines = [
        (1, 5000, "King king", timestamp_at(0)),
        (1, 2, "queen king", timestamp_at(0)),
        (2, 1, "page", timestamp_at(0)),
    ]
    word_index(
        spark, write_tables(tmp_path / "in", book_lines=lines), str(tmp_path / "out")
    )
    postings_df = postings.look_up(Output(spark, str(tmp_path / "out")), "king ")
    assert collect_sorted_rows(postings_df) == [("king ", 1, 3, [2, 5000])]
    assert re.search(
        r"PartitionFilters: \[[^\]]*bucket#\d+ = \d+", get_physical_plan(postings_df)
    )


def test_multi_table_write_commits_atomically(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    df = spark.range(4).selectExpr("id", "id % 2 AS half")
    with output.commit() as version:
        stored = version.write_all({"plain": df, "split": df}, {"split": ["half"]})
    assert (
        collect_sorted_rows(stored["plain"])
        == collect_sorted_rows(stored["split"])
        == collect_sorted_rows(df)
    )
    assert version.has("split/half=1") and not version.has("plain/half=1")

    failing_df = spark.range(1).selectExpr("raise_error('stopped')::string AS id")
    with pytest.raises(Exception, match="stopped"), output.commit() as version:
        version.write_all({"plain": df.limit(1), "split": failing_df})
    assert collect_sorted_rows(output.read("plain")) == collect_sorted_rows(df)


def test_only_very_long_books_have_multiple_postings_per_word(spark, tmp_path):
    line_keys = [
        (1, 1),
        (1, 2000),
        (1, 9000),
        (2, 5),
        (2, 70_000),
        (2, 2**40),
        (3, -1),
        (3, 1),
    ]
    lines = [
        (book_id, line_no, "king King", timestamp_at(0))
        for book_id, line_no in line_keys * 2
    ]
    data_dir = write_tables(tmp_path / "in", book_lines=lines)
    output_dir = str(tmp_path / "out")
    assert collect_sorted_rows(word_index(spark, data_dir, output_dir)) == [
        ("king ", 1, 6, [1, 2000, 9000]),
        ("king ", 2, 6, [5, 70_000, 2**40]),
        ("king ", 3, 4, [-1, 1]),
    ]
    stored_df = Output(spark, output_dir).read(postings.TABLE)
    assert collect_sorted_rows(stored_df.groupBy("book_id").count()) == [
        (1, 1),
        (2, 3),
        (3, 2),
    ]
