"""Test ranks and running values across block boundaries against plain Python results."""

import random
import statistics
from collections import Counter

import pyarrow as pa
import pytest

from quillstat import Tokenizer
from quillstat.models import word_vectors
from quillstat.operators import feed, ordering, text_rank
from quillstat.operators.portions import split_batches
from quillstat.sources.tables import SCHEMAS
from tests import awkward, brute_force
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, timestamp_at, settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def rows():
    rng = random.Random(3)
    return [
        (rng.choice("aaaabcd"), i, float(rng.choice([5, 5, rng.randrange(40)])))
        for i in range(400)
    ]


@pytest.fixture
def table(spark, rows):
    return spark.createDataFrame(rows, "key STRING, id INT, value DOUBLE")


@pytest.fixture
def lines():
    return [
        *awkward.book_lines(random.Random(2)),
        (99, 1, "tiny book", timestamp_at(0)),
    ]


@pytest.fixture
def book_lines(spark, lines):
    return spark.createDataFrame(lines, SCHEMAS["book_lines"])


@pytest.fixture
def blocks(book_lines):
    return feed.token_blocks(book_lines, Tokenizer())


def test_large_group_is_split_into_multiple_blocks(table):
    blocks_df = ordering.assign_range_blocks(table, ["key"], ["id"]).filter("key = 'a'")
    assert blocks_df.select(ordering.BLOCK_COLUMN).distinct().count() >= 4


def test_row_numbers(table, rows):
    for key, id_, value, row_number in ordering.with_row_number(
        table, ["key"], ["value", "id"]
    ).collect():
        assert row_number == sum(
            k == key and (v, i) <= (value, id_) for k, i, v in rows
        )


def test_rank_and_median_with_ties(table, rows):
    ranked_rows = ordering.with_rank_and_median(
        table, "key", "value", decimals=-1
    ).collect()
    assert len(ranked_rows) == len(rows)
    for row in ranked_rows:
        group = [value for key, _, value in rows if key == row.key]
        assert row.rank == 1 + sum(
            (value + 5) // 10 < (row.value + 5) // 10 for value in group
        )
        assert (row.group_size, row.median) == (len(group), statistics.median(group))


def test_as_of_join_selects_latest_record_at_or_before_lookup_time(spark, table, rows):
    lookups = [(key, float(time)) for key in "abcde" for time in [*range(-1, 42), 5]]
    history_df = table.selectExpr("key", "value AS time", "id", "id * 2 AS state")
    lookups_df = spark.createDataFrame(lookups, "key STRING, time DOUBLE")
    joined_rows = ordering.as_of_join(
        lookups_df, history_df, "key", "time", "id", "state"
    ).collect()
    assert len(joined_rows) == len(lookups)
    for key, time, state in joined_rows:
        candidates = [(v, i) for k, i, v in rows if k == key and v <= time]
        assert state == (max(candidates)[1] * 2 if candidates else None)


@pytest.mark.parametrize("width", [1, 3])
def test_word_pairs_span_lines_and_blocks(blocks, lines, width):
    expected = [
        (book_id, *pair)
        for book_id, words in brute_force.books(lines).items()
        for distance in range(1, width + 1)
        for pair in zip(words, words[distance:], strict=False)
    ]
    assert sorted(feed.word_pairs(blocks, width).collect()) == sorted(expected)


@pytest.mark.parametrize("max_bytes", [10, text_rank.MAX_BYTES_IN_TASK])
def test_single_task_and_distributed_text_rank_match(
    book_lines, blocks, lines, max_bytes
):
    expected = [
        (book_id, word, score)
        for book_id, words in brute_force.books(lines).items()
        for word, score in brute_force.text_rank(words).items()
    ]
    scores_df = text_rank.compute_word_scores(
        blocks, text_rank.find_long_books(book_lines, max_bytes)
    )
    assert_same_rows(sorted(scores_df.collect()), sorted(expected))


def test_co_occurrences_are_summed_across_chunks_and_blocks(blocks, lines, monkeypatch):
    monkeypatch.setattr(word_vectors, "PORTION_TOKENS", 50)
    expected = Counter(
        pair[::direction]
        for words in brute_force.books(lines).values()
        for distance in range(1, word_vectors.WINDOW + 1)
        for pair in zip(words, words[distance:], strict=False)
        for direction in (1, -1)
        if pair[0] != pair[1]
    )
    actual = word_vectors.count_co_occurrences(blocks).collect()
    assert sorted(actual) == sorted((*pair, count) for pair, count in expected.items())


def test_split_batches_preserves_rows_and_limits_chunk_size():
    rows = [[n] * length for n, length in enumerate([3, 0, 4, 25, 1, 1, 9, 2, 30, 0])]
    batches = pa.table({"tokens": rows}).to_batches(4)
    chunks = [
        chunk["tokens"].to_pylist() for chunk in split_batches(batches, "tokens", 10)
    ]
    assert [row for chunk in chunks for row in chunk] == rows
    assert [len(chunk) for chunk in chunks] == [3, 1, 2, 1, 1, 1, 1]


def test_text_rank_processes_large_batch_in_chunks(blocks, monkeypatch):
    monkeypatch.setattr(
        type(blocks), "mapInArrow", lambda df, function, schema: function
    )
    score_books = text_rank._compute_scores_in_task(blocks)
    tokens = [f"w{n} " for n in range(1000)]
    batch = pa.record_batch({"book_id": range(400), "tokens": [tokens] * 400})
    sizes = [len(scores) for scores in score_books([batch])]
    assert sum(sizes) == 400_000
    assert max(sizes) < 150_000
