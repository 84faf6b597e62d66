"""Compare estimates with exact values on a library that exceeds the sketches' capacity."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, length

from quillstat.operators import estimates
from quillstat.plans import estimates as jobs
from quillstat.statements import build_statement
from tests import brute_force
from tests.support import (
    timestamp_at,
    collect_sorted_rows,
    run_sql,
    spelled,
    sql_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def lines():
    rng = random.Random(4)

    def generate_word():
        number = int(math.exp(rng.uniform(0, 15)))
        return spelled(number) * (1 + number % 4)

    rows = [
        (
            book_id,
            line_no,
            " ".join(generate_word() for _ in range(10)),
            timestamp_at(0),
        )
        for book_id, n_lines in enumerate([6000, 4000, 3000, 2000, 1500, 1000, 50, 1])
        for line_no in range(n_lines)
    ]
    return [
        *rows,
        *rows[::7],
        (8, 1, None, timestamp_at(0)),
        (8, 2, "...", timestamp_at(0)),
    ]


@pytest.fixture(scope="module")
def books(lines):
    return brute_force.books(lines, stop_words=())


@pytest.fixture(scope="module")
def data_dir(lines, tmp_path_factory):
    def make_catalog_row(book_id, author, subjects):
        return (book_id, None, None, [{"name": author}], subjects, None, None)

    catalog = [
        make_catalog_row(0, "Reed", ["Sea", "Sea"]),
        make_catalog_row(1, "Reed", ["Sea", "War"]),
        make_catalog_row(2, None, [None, "War"]),
        make_catalog_row(7, "Ng", None),
        make_catalog_row(8, "Fox", ["Nothing"]),
    ]
    return write_tables(
        tmp_path_factory.mktemp("long"), book_lines=lines, catalog_books=catalog
    )


def test_approx_vocabulary_sizes(spark, data_dir, books):
    book_ids_by_group = {
        ("author", "Reed"): [0, 1],
        ("author", "Ng"): [7],
        ("subject", "Sea"): [0, 1],
        ("subject", "War"): [1, 2],
        ("library", ""): books,
    }
    exact = {
        group: len({w for b in ids for w in books[b]})
        for group, ids in book_ids_by_group.items()
    }
    actual = {
        row[:2]: row[2]
        for row in jobs.approx_vocabulary_sizes(spark, data_dir).collect()
    }
    assert actual == pytest.approx(exact, rel=0.05)


def test_sketches_are_bounded_and_do_not_depend_on_partitioning(spark):
    words_df = spark.range(60_000).selectExpr(
        "id % 3 AS book", "string(id DIV 2) AS words"
    )
    vocabulary_sizes = set()
    for partitioned_df in (
        words_df.coalesce(1),
        words_df.repartition(7),
        words_df.orderBy(desc("words")),
    ):
        sketches_df = estimates.build_vocabulary_sketches(partitioned_df, ["book"])
        assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 33 * 1024
        vocabulary_sizes.add(
            estimates.estimate_vocabulary_sizes(sketches_df, []).first()[0]
        )
    assert len(vocabulary_sizes) == 1


def test_jaccard_of_large_vocabularies(spark):
    vocabularies = {
        "a": range(30_000),
        "b": range(30_000),
        "c": range(15_000, 60_000),
        "d": range(29_900, 30_100),
        "e": range(0),
        "f": range(0),
    }
    rows = [(url, str(word)) for url, words in vocabularies.items() for word in words]
    words_df = spark.createDataFrame(rows, "text_url STRING, words STRING")
    pairs_df = spark.createDataFrame(
        list(combinations(vocabularies, 2)), ["url_a", "url_b"]
    )
    sketches_df = estimates.build_vocabulary_sketches(words_df, ["text_url"])
    actual = {
        row[:2]: row[2]
        for row in estimates.estimate_pair_jaccard(pairs_df, sketches_df).collect()
    }
    assert (actual["a", "b"], actual["a", "e"], actual.pop(("e", "f"))) == (1, 0, None)
    for pair, estimate in actual.items():
        vocab_a, vocab_b = (set(vocabularies[url]) for url in pair)
        exact = len(vocab_a & vocab_b) / len(vocab_a | vocab_b)
        assert abs(estimate - exact) <= 0.01 + 0.1 * exact


def test_approx_overlap_covers_every_compared_pair(spark, either_library):
    exact = {
        row[:2]: row[6] for row in sql_rows("pair_vocabulary_overlap", either_library)
    }
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(jobs.approx_pair_overlap(spark, either_library))
    }
    assert actual == pytest.approx(exact, abs=0.02)


def test_approx_frequent_words(spark, data_dir, books):
    counts = Counter(word for words in books.values() for word in words)
    total = counts.total()
    assert len(counts) > 50_000
    actual = jobs.approx_frequent_words(spark, data_dir).collect()
    assert {w for w, n in counts.items() if n >= total / 1000} <= {
        row.words for row in actual
    }
    for word, estimate, total_words in actual:
        assert total_words == total
        assert counts[word] >= total / 2000 >= abs(estimate - counts[word])


def test_sampled_length_shares(spark, data_dir, lines, books):
    n_lines = len({row[:2] for row in lines})
    lengths = np.array([len(word) for words in books.values() for word in words])
    exact = {"Small": (lengths <= 7).mean(), "Large": (lengths > 14).mean()}
    exact["medium"] = 1 - sum(exact.values())
    actual = collect_sorted_rows(jobs.sampled_length_shares(spark, data_dir))
    assert {row[0]: row[4] for row in actual} == pytest.approx(
        exact, abs=4 / math.sqrt(n_lines)
    )
    for _, total_lines, sampled_lines, _, _ in actual:
        assert total_lines == n_lines
        assert abs(sampled_lines - n_lines / 10) <= 1.5 * math.sqrt(n_lines)
    assert collect_sorted_rows(jobs.sampled_length_shares(spark, data_dir)) == actual


def test_approx_similar_authors(spark, either_library):
    word_counts_sql = f"""
        SELECT authors[1].name AS author, if(is_stop, piece, '') AS word, count(*) AS n
        FROM ({build_statement("line_pieces")}) JOIN catalog_books USING (book_id) GROUP BY ALL
    """
    counts = (
        run_sql(word_counts_sql, either_library)
        .to_pandas()
        .pivot_table("n", "author", "word")
        .fillna(0)
    )
    rates = counts.div(counts.sum(axis=1), axis=0).drop(columns="")
    actual = jobs.approx_similar_authors(spark, either_library).collect()
    assert len(actual) == 5 * len(rates)
    n_true_neighbours = 0
    for author, _, neighbour, distance in actual:
        distances = ((rates - rates.loc[author]) ** 2).sum(axis=1) ** 0.5
        assert distance == pytest.approx(distances[neighbour])
        n_true_neighbours += distance <= np.sort(distances)[5] + 1e-12
    assert n_true_neighbours >= 0.9 * len(actual)
