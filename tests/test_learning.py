"""Test the models on a synthetic library with known authors, periods, subjects and synonyms."""

import random
from collections import Counter
from statistics import mode

import numpy as np
import pytest

from quillstat import Library, session
from quillstat.functions.stop_words import ENGLISH
from quillstat.models import topic_slices, topics, word_vectors
from quillstat.models.topics import TopicModel
from tests.support import (
    timestamp_at,
    collect_sorted_rows,
    spelled,
    track_staged_sizes,
    write_tables,
)

N_BOOKS, N_AUTHORS = 300, 60
SUBJECTS = ["sea", "war", "law", "art"]
STOP_WORDS = sorted(ENGLISH)[:40]
STOP_ROWS = [(word, "en") for word in STOP_WORDS]


def true_labels(book_id):
    """Return the ground-truth author, birth year and subject used to generate a book."""
    author_id = book_id % N_AUTHORS
    return (
        f"Author {author_id}",
        1500 + 400 * author_id // N_AUTHORS,
        SUBJECTS[book_id // 7 % 4],
    )


def text(book_id):
    author, year, subject = true_labels(book_id)
    author_rng = random.Random(author)
    weights = [author_rng.lognormvariate(0, 1) for _ in STOP_WORDS]
    rng = random.Random(book_id)
    for _ in range(25):
        yield " ".join(
            [
                *rng.choices(STOP_WORDS, weights, k=6),
                subject + spelled(rng.randrange(25)),
                "old" + spelled(round(rng.gauss(year, 30)) // 10),
                "any" + spelled(rng.randrange(400)),
            ]
        )


def write_library(data_dir, labels, generate_lines=text):
    """Write the books in ``labels``, plus a duplicate line, a null line and a stop-word book."""
    lines = [
        (b, n, value, timestamp_at(0))
        for b in labels
        for n, value in enumerate(generate_lines(b))
    ]
    lines += [
        lines[0],
        (lines[0][0], 99, None, timestamp_at(0)),
        (-1, 1, "a about 12", timestamp_at(0)),
    ]
    catalog = [
        (
            b,
            None,
            None,
            [{"name": author, "birth_year": year}],
            [subject, None],
            None,
            None,
        )
        for b, (author, year, subject) in labels.items()
    ]
    return write_tables(
        data_dir, book_lines=lines, catalog_books=catalog, stop_words=STOP_ROWS
    )


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    labels = {
        b: true_labels(b) if b % 11 else (None, None, None) for b in range(N_BOOKS)
    }
    return write_library(tmp_path_factory.mktemp("planted"), labels)


@pytest.fixture(scope="module")
def mislabelled(tmp_path_factory):
    """Write the same texts as ``planted`` with randomly shuffled labels."""
    shuffled_ids = random.Random(8).sample(range(N_BOOKS), N_BOOKS)
    labels = {
        book_id: true_labels(other_id) for book_id, other_id in enumerate(shuffled_ids)
    }
    return write_library(tmp_path_factory.mktemp("mislabelled"), labels)


@pytest.fixture(scope="module")
def new_books(spark, tmp_path_factory):
    labels = dict.fromkeys(range(1000, 1040), (None, None, None))
    return Library(spark, write_library(tmp_path_factory.mktemp("new"), labels))


def compute_accuracy(predictions_df, label_index):
    return np.mean(
        [
            row[-1] == true_labels(row.book_id)[label_index]
            for row in predictions_df.collect()
        ]
    )


def mean_absolute_error(predictions_df):
    return np.mean(
        [abs(row[-1] - true_labels(row.book_id)[1]) for row in predictions_df.collect()]
    )


def test_sliced_topic_training_matches_join_training_without_per_step_staging(
    spark, monkeypatch
):
    monkeypatch.setattr(topics, "START_ITERATIONS", 1)
    monkeypatch.setattr(topics, "ITERATIONS", 1)
    monkeypatch.setattr(topic_slices, "PORTION_ENTRIES", 200)
    book_counts = ((b, Counter(" ".join(text(b)).split())) for b in range(30))
    rows = [
        (b, word, count)
        for b, word_counts in book_counts
        for word, count in word_counts.items()
    ]
    counts_df = spark.createDataFrame(rows, ["book_id", "words", "count"])

    staged_sizes = track_staged_sizes(monkeypatch, topics)
    sliced_vocab = sorted(TopicModel.train(counts_df, 4).vocabulary.collect())
    assert len(staged_sizes) == 3
    monkeypatch.setattr(topics, "MAX_WEIGHTS_IN_TASK", 0)
    join_vocab = sorted(TopicModel.train(counts_df, 4).vocabulary.collect())
    for sliced_row, join_row in zip(sliced_vocab, join_vocab, strict=True):
        assert sliced_row.words == join_row.words
        expected = pytest.approx([join_row.rarity, *join_row.weights], abs=1e-9)
        assert [sliced_row.rarity, *sliced_row.weights] == expected


@pytest.mark.parametrize("n_words", [1, 48, 49])
def test_word_vectors_have_fixed_dimensions_for_any_vocabulary_size(spark, n_words):
    pairs = [(f"w{n}", f"c{n + offset}") for n in range(n_words) for offset in range(3)]
    rows = [(*pair[::direction], 2) for pair in pairs for direction in (1, -1)]
    counts_df = spark.createDataFrame(rows, ["words", "context", "count"])
    words_df = counts_df.select("words").filter("words LIKE 'w%'").distinct()
    vectors = np.array(
        [row.vector for row in word_vectors.embed(counts_df, words_df).collect()]
    )
    assert vectors.shape == (n_words, word_vectors.DIMENSIONS)
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1)


def test_rare_word_stats_are_joined_when_only_frequent_words_are_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(word_vectors, "BROADCAST_WORDS", 5)
    stats = [
        ("a", 50, 0.4, True),
        ("b", 40, 0.3, None),
        ("c", 2, 0.2, True),
        ("d", 1, 0.1, None),
    ]
    stats_df = spark.createDataFrame(stats, ["words", "uses", "chance", "is_wanted"])
    pairs = [(word, context, 1) for word in "abcd" for context in "abcd"]
    counts_df = spark.createDataFrame(pairs, ["words", "context", "count"])
    result_df = word_vectors._with_word_stats(counts_df, stats_df).select(
        "words", "context", "uses", "chance"
    )
    assert collect_sorted_rows(result_df) == [
        (w[0], c[0], w[1], c[2]) for w in stats if w[3] for c in stats
    ]
