"""Test the physical plan properties that jobs need to scale to a large library."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import size, spark_partition_id

from quillstat import Library, library
from quillstat.jobs import JOBS
from quillstat.operators import feed, joins, spelling
from quillstat.operators.joins import lookup_join
from tests.support import (
    LARGE_DATA_SETTINGS,
    timestamp_at,
    get_physical_plan,
    collect_sorted_rows,
    get_sample_dir,
    settings,
    spelled,
    write_tables,
)

LOW_SKEW_THRESHOLDS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(autouse=True)
def large_data_plans(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


def executed_plan(spark, job):
    result_df = JOBS[job](spark, get_sample_dir("sf0.001"))
    result_df.collect()
    return get_physical_plan(result_df)


@pytest.mark.parametrize(
    "job",
    ["clean_tokens", "fog_index", "top_words", "segment_readability", "concordance"],
)
def test_text_is_scanned_and_tokenized_once_in_jvm(spark, job):
    plan = executed_plan(spark, job)
    assert len(re.findall(r"FileScan parquet \[[^\]]*value#", plan)) == 1
    assert plan.count("regexp_extract_all(lower(") == 1
    assert not re.search("EvalPython|CartesianProduct|NestedLoop|SinglePartition", plan)


def test_top_words_are_limited_before_shuffle(spark):
    assert re.search(
        "WindowGroupLimit .*Partial", executed_plan(spark, "word_cloud_weights")
    )


def test_line_count_prunes_text_column(spark):
    assert "value#" not in executed_plan(spark, "catalog_text_coverage")


def test_download_status_filter_is_pushed_down(spark):
    assert "EqualNullSafe(http_status,200)" in executed_plan(spark, "corpus_lines")


def test_lookup_join_handles_skew_against_aggregated_table(spark):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 500) AS key"
    )
    joined_df = (
        lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        .groupBy("key")
        .sum("id", "count")
    )
    assert len(joined_df.collect()) == 501
    with settings(spark, LOW_SKEW_THRESHOLDS):
        replanned_df = joined_df.select("*")
        assert sorted(replanned_df.collect()) == sorted(joined_df.collect())
        assert "skew=true" in get_physical_plan(replanned_df)


def test_deduplication_avoids_skew_from_long_book_and_duplicate_lines(spark):
    lines_df = spark.range(300_000).selectExpr(
        "1L AS book_id", "if(id % 3 = 0, 0, id) AS line_no", "'text' AS value"
    )
    partition_counts = (
        feed.deduplicate_lines(lines_df).groupBy(spark_partition_id()).count().collect()
    )
    assert sum(row["count"] for row in partition_counts) == 200_001
    assert max(row["count"] for row in partition_counts) < 200_001 / 4


def test_rejects_too_many_stop_words(spark, tmp_path):
    stop_words = [(spelled(n), "en") for n in range(library.MAX_STOP_WORDS + 1)]
    with pytest.raises(ValueError, match="stop_words"):
        Library(spark, write_tables(tmp_path, stop_words=stop_words)).book_counts()


@pytest.mark.parametrize("job", ["compare_authors", "author_corpus", "corpus_report"])
def test_downloaded_texts_are_scanned_once(spark, monkeypatch, job):
    original_parquet = DataFrameWriter.parquet
    plans = []

    def spy_parquet(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    plans.append(get_physical_plan(JOBS[job](spark, get_sample_dir("sf0.001"))))
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^\]]*http_status#\d+,text#", "".join(plans)
            )
        )
        == 1
    )


def test_long_lines_are_grouped_into_passages_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(feed, "BYTE_BITS", 14)
    lines_df = spark.range(1000).selectExpr(
        "1L AS book_id",
        "id % 500 AS line_no",
        "repeat('x', pow(2, id % 500 % 14)) AS value",
    )
    passages = feed.block_passages(lines_df).collect()
    assert max(len(row.value.replace("\n", "")) for row in passages) <= 2**14
    assert not any(row.is_whole for row in passages)
    assert collect_sorted_rows(
        feed.deduplicate_lines(lines_df).select(*lines_df.columns)
    ) == collect_sorted_rows(lines_df.distinct())


def test_ordered_blocks_have_bounded_size_and_are_not_reshuffled(spark, monkeypatch):
    monkeypatch.setattr(feed, "BYTE_BITS", 14)
    lines_df = spark.range(3000).selectExpr(
        "1L AS book_id",
        "id % 1500 AS line_no",
        "repeat('x', pow(2, id % 1500 % 14)) AS value",
    )
    blocks_df = feed.with_offset(feed.line_blocks(lines_df, "value"), size("lines"))
    blocks = sorted(blocks_df.collect(), key=lambda row: row.block)
    assert max(sum(len(line.value) for line in row.lines) for row in blocks) <= 2**14
    expected = [(n, "x" * 2 ** (n % 14)) for n in range(1500)]
    assert [line for row in blocks for line in row.lines] == expected
    assert all(row.offset == row.block for row in blocks)
    assert not re.search(
        r"Exchange hashpartitioning\([^)]*block#", get_physical_plan(blocks_df)
    )


@pytest.mark.parametrize(
    "job",
    ["top_words", "author_profile", "author_exclusive_words", "word_length_spectrum"],
)
def test_very_long_author_name_is_not_replicated_per_word(spark, tmp_path, job):
    name = "Long" * 25_000
    lines = [
        (b, n, f"{spelled(n)} " * 20, timestamp_at(0))
        for b in (1, 2)
        for n in range(200)
    ]
    lines += [(3, n, f"once{spelled(n)} " * 20, timestamp_at(0)) for n in range(50_000)]
    catalog = [(b, None, None, [{"name": name}], None, None, None) for b in (1, 2, 3)]
    result_df = JOBS[job](
        spark, write_tables(tmp_path, book_lines=lines, catalog_books=catalog)
    )
    assert collect_sorted_rows(result_df.select("author_name").distinct()) == [(name,)]


def test_very_long_name_is_matched_without_truncation(spark):
    name = "".join(map(spelled, range(22_000)))
    input_df = spark.createDataFrame(
        [(name[:500] + name[501:],), (name[:500] + name[503:],)], ["a"]
    )
    matches_df = spelling.find_fuzzy_matches(
        input_df, spark.createDataFrame([(name,)], ["b"])
    )
    assert collect_sorted_rows(matches_df.select("b", "distance")) == [(name, 1)]


@pytest.mark.parametrize(
    ("words", "most_passed"), [(4, 4000), (joins.SIEVE_WORDS, 101)]
)
def test_key_prefilter_has_no_false_negatives_at_any_load_factor(
    spark, monkeypatch, words, most_passed
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = spark.range(10_000)
    keys_df = spark.range(0, 10_000, 100)
    passed, rejected = (
        collect_sorted_rows(joins.prefilter_by_keys(df, keys_df, "id", how))
        for how in ("semi", "anti")
    )
    assert (
        set(collect_sorted_rows(keys_df)) <= set(passed) and len(passed) <= most_passed
    )
    assert sorted(passed + rejected) == sorted(collect_sorted_rows(df))
