"""Tests for text tokenization, splitting and cleaning."""

import random
import unicodedata

import pytest
from pyspark.sql.functions import col

from quillstat import Tokenizer
from quillstat.functions import text as T
from quillstat.functions.stop_words import ENGLISH
from tests import brute_force

EXPECTED_TOKENS = {
    "The King": ["king "],
    "love—hate": ["love ", "hate "],
    "well-known": ["known "],
    "mother-in-law": ["law "],
    "passer-by": ["passer "],
    "tick-tock-tick": ["tick "],
    "king's": ["king "],
    "Heaven’s": ["heaven’s "],
    "“The end”": ["“the ", "end” "],
    "end.”": ["” "],
    "act3scene2 1609": ["scene "],
    "https://www.example.com/page": ["page "],
    "alpha\tbeta": ["beta "],
    "alpha\xa0beta": ["beta "],
    "north–south": ["north–south "],
    "ÉTÉ Straße": ["été ", "straße "],
    "ΟΔΟΣ İz": ["οδος ", "i\u0307z "],
    "abc٣def x𝟘y𝔞": ["def ", "y𝔞 "],
    "would let": ["would ", "let "],
    "one\r\ntwo": ["one ", "two "],
    "  the  of ... ": [],
    "": [],
    None: None,
}


def apply(spark, column_fn, texts):
    """Apply ``column_fn`` to each text and return the results keyed by input text."""
    df = spark.createDataFrame([(text,) for text in texts], "value STRING")
    return dict(df.select("value", column_fn(col("value"))).collect())


def random_texts(count):
    rng = random.Random(5)
    fragments = [
        *"abst  --'.,—\t\n\r7\x1f\x01\x85\xa0\u2003\u200b’éЖ𝔞٣²",
        "the",
        "them",
        "an",
        "Of",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)]


def test_tokenizer_returns_expected_tokens(spark):
    assert apply(spark, Tokenizer().tokens, EXPECTED_TOKENS) == EXPECTED_TOKENS


@pytest.mark.parametrize(
    "stop_words",
    [ENGLISH, set(), {"a"}, {"a", "ab", "abs", "a-b", "a b", "Of", "", "ж", "𝔞", "’"}],
)
def test_tokenizer_matches_reference_on_random_text(spark, stop_words):
    texts = random_texts(5000)
    expected = {text: brute_force.tokens(text, stop_words) for text in texts}
    assert apply(spark, Tokenizer(stop_words).tokens, texts) == expected


def test_character_classification_matches_python_through_kana_blocks(spark):
    # Spark may use a newer Unicode version, so skip code points that Python treats as unassigned.
    chars = (c for c in map(chr, range(1, 0x3100)) if unicodedata.category(c) != "Cn")
    texts = [f"x{char}y" for char in chars]
    assert apply(spark, Tokenizer().tokens, texts) == {
        t: brute_force.tokens(t) for t in texts
    }
    assert apply(spark, T.parts, texts) == {text: text.split() for text in texts}
    assert all(
        T.is_piece(t) == (brute_force.tokens(t) == [t.lower() + " "]) for t in texts
    )


def test_long_inputs_avoid_deep_recursion_and_quadratic_time(spark):
    texts = [
        "a-" * 200_000 + "x",
        "x" + "-a" * 200_000,
        "z" * 400_000 + "-x",
        "y-x-" * 100_000,
    ]
    assert list(apply(spark, Tokenizer().tokens, texts).values()) == [["x "]] * 4
    assert list(
        apply(spark, T.strip_urls, ["http://a.b" + "/c" * 100_000]).values()
    ) == [" "]


def test_tokenizer_options_override_default_behavior(spark):
    text = "Well-known http://www.a.example/b the zin-zan-zin"
    tokenizer = Tokenizer(all_pieces=True, pad=False, strip_urls=True)
    assert apply(spark, tokenizer.tokens, [text])[text] == [
        "well",
        "known",
        "zin",
        "zan",
        "zin",
    ]


def test_words_match_exploded_tokens(spark):
    texts = [*set(random_texts(500)), None]
    df = spark.createDataFrame(list(enumerate(texts)), "id INT, value STRING")
    expected = sorted(
        (i, w) for i, text in enumerate(texts) for w in brute_force.tokens(text)
    )
    assert sorted(Tokenizer().words(df, ["id"]).collect()) == expected

    rows_with_empty = Tokenizer().words(df, ["id"], keep_empty=True).collect()
    assert sorted(row for row in rows_with_empty if row.words) == expected
    assert {row.id for row in rows_with_empty} == set(range(len(texts)))


def test_splits_text_into_lines(spark):
    expected = {
        "one\r\ntwo\rthree\n\nfour\n": ["one", "two", "three", "", "four"],
        "a\n\n": ["a", ""],
        "a\r\n": ["a"],
        "a\n\rb": ["a", "", "b"],
        "a\x85b\u2028c\x0c": ["a\x85b\u2028c\x0c"],
        "\n": [""],
        "": [],
    }
    assert apply(spark, T.lines, expected) == expected


def test_passages_preserve_text_and_tokens(spark):
    for text, passages in apply(
        spark, lambda t: T.passages(t, 3), random_texts(2000)
    ).items():
        assert "".join(passages) == text
        assert sum(map(brute_force.tokens, passages), []) == brute_force.tokens(text)


def test_strips_urls(spark):
    expected = {
        "see https://www.press.example/a/b_2/ now": "see   now",
        "https://old.press.example/x": " .example/x",
        "http://wwwXpress.example": " ",
        "http://книга.пример/½": " ",
        "ftp://press.example http://nodot": "ftp://press.example http://nodot",
    }
    assert apply(spark, T.strip_urls, expected) == expected
