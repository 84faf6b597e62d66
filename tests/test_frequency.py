"""Test word frequency tables, text profiles and readability scores."""

import math

import pytest
from pyspark.sql.functions import col, explode, lit

from quillstat import Tokenizer
from quillstat.functions.lengths import length_class
from quillstat.functions.numbers import sum_of_logs, sum_of_squared_logs
from quillstat.functions.text import passages
from quillstat.operators import audit, frequency
from quillstat.plans.profiles import source_profile
from tests.support import collect_sorted_rows, get_sample_dir


@pytest.fixture
def corpora(spark):
    texts = [
        (
            "a",
            "The king, the KING—and Richard!\nNorthumberland is well-known; thou art king.\n",
        ),
        ("b", "Thou art good."),
        ("c", "The of 123."),
    ]
    return spark.createDataFrame(texts, "corpus STRING, value STRING")


def test_profiles(corpora):
    assert collect_sorted_rows(
        frequency.profile_text(corpora, ["corpus"], Tokenizer())
    ) == [
        pytest.approx(("a", 8, 6, 2, 53, 6, 1, 1, 10.533333, -17.041667, 6.162278)),
        pytest.approx(("b", 3, 3, 0, 14, 3, None, None, 0.4, -18.533333, 3.0)),
        ("c", 0, 0, 0, 0, None, None, None, None, None, None),
    ]


def test_passage_profiles_match_whole_text_profiles(corpora):
    expected = collect_sorted_rows(
        frequency.profile_text(corpora, ["corpus"], Tokenizer())
    )
    passages_df = corpora.withColumn("value", explode(passages(col("value"), 9)))
    for df, is_whole in ((corpora, True), (passages_df, False)):
        flagged_df = df.withColumn("is_whole", lit(is_whole))
        assert (
            collect_sorted_rows(
                frequency.profile_passages(flagged_df, ["corpus"], Tokenizer())
            )
            == expected
        )


def test_single_corpus_needs_no_grouping_key(corpora):
    counts_df = frequency.word_counts(Tokenizer().words(corpora.filter("corpus = 'a'")))
    assert frequency.compute_profiles(counts_df).first()[:4] == (8, 6, 2, 53)
    assert collect_sorted_rows(frequency.get_top_words(counts_df, k=2)) == [
        ("Large", 1, "northumberland ", 1),
        ("Small", 1, "king ", 3),
        ("Small", 2, "art ", 1),
        ("all", 1, "king ", 3),
        ("all", 2, "art ", 1),
        ("medium", 1, "richard ", 1),
    ]


def test_scores_of_book_sized_totals(spark):
    totals = [(47271, 9302, 14194, 316421), (516062, 29003, 135553, 3320976)]
    scored_df = frequency.with_scores(
        spark.createDataFrame(totals, frequency.TOTAL_COLUMNS)
    )
    assert [row[4:] for row in collect_sorted_rows(scored_df)] == [
        pytest.approx(
            (14.043470691853518, -127.59774549979824, 9.765888870194892), abs=1e-9
        ),
        pytest.approx(
            (17.62408233360281, -505.3603449121157, 14.841145916399045), abs=1e-9
        ),
    ]


def test_length_class_counts_trailing_space(spark):
    expected = {
        "heaven ": "Small",
        "richard ": "medium",
        "understanding ": "medium",
        "northumberland ": "Large",
        "𝔞𝔟𝔠𝔡𝔢𝔣 ": "Small",
    }
    words_df = spark.createDataFrame(list(zip(expected)), "words STRING")
    assert dict(words_df.select("words", length_class("words")).collect()) == expected


def test_range_checks_are_inclusive(spark):
    def make_text(n_small, n_medium, n_large, n_stop):
        return (
            "cat " * n_small
            + "richard " * n_medium
            + "northumberland " * n_large
            + "the " * n_stop
        )

    books = [
        ("upper", make_text(36, 3, 1, 60)),
        ("lower", make_text(45, 12, 3, 40)),
        ("too few kept", make_text(36, 3, 1, 61)),
        ("too many small", make_text(37, 3, 0, 60)),
    ]
    lines_df = spark.createDataFrame(books, "book STRING, value STRING")
    checks_df = audit.check_ranges(lines_df, ["book"], Tokenizer())
    assert {row.book for row in checks_df.filter("passed").collect()} == {
        "upper",
        "lower",
    }


def test_closed_form_log_sums_match_direct_summation(spark):
    sizes_df = spark.createDataFrame(
        list(zip([0, 1, 2, 64, 65, 66, 1000, 300_000])), "n BIGINT"
    )
    n = col("n")
    for size, log_sum, squared_log_sum in sizes_df.select(
        n, sum_of_logs(n), sum_of_squared_logs(n)
    ).collect():
        terms = [math.log(k) for k in range(1, size + 1)]
        assert log_sum == pytest.approx(math.fsum(terms), rel=1e-13)
        assert squared_log_sum == pytest.approx(
            math.fsum(term**2 for term in terms), rel=1e-13
        )


def test_sample_source_profile_matches_known_values(spark):
    row = (
        source_profile(spark, get_sample_dir("sf0.001"))
        .filter("source = 'src0'")
        .first()
    )
    assert row[2:6] == (2727, 1952, 794, 17481)
    assert row[-3:] == pytest.approx((12.205309, -20.172071, 6.493260))
