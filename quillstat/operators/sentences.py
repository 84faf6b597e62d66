"""Sentence and syllable counts. Here a *word* is a part of the raw text that contains a letter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    explode,
    length,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_count,
    regexp_replace,
    size,
    split,
    when,
)

from quillstat.functions.text import PART_CHAR, extract_matches
from quillstat.operators import feed
from quillstat.operators.joins import lookup_join

# WORD matches a part from its first letter onwards. SENTENCE_END matches a full stop, exclamation
# or question mark, plus any closing brackets, underscores and quotes, at the end of a part.
# VOWEL_RUN matches consecutive vowels, which approximate one syllable.
WORD = rf"\p{{L}}{PART_CHAR}*"
SENTENCE_END = rf"""[.!?][)\]_"'’”]*+(?!{PART_CHAR})"""
VOWEL_RUN = "[aeiouy]+"

POLYSYLLABLE_THRESHOLD = 3


def compute_sentence_lengths(blocks: DataFrame) -> DataFrame:
    """Return ``book_id, sentence_no, n_words`` for each non-empty sentence in ``feed.line_blocks``.

    Each block is split at sentence boundaries. A fragment's sentence number is the count of
    preceding boundaries in the book, so a sentence can span any number of blocks.
    """
    texts = blocks.withColumn("text", array_join("lines.value", " "))
    fragments = posexplode(split("text", SENTENCE_END)).alias("at", "fragment")
    return (
        feed.with_offset(texts, regexp_count("text", lit(SENTENCE_END)))
        .select("book_id", "offset", fragments)
        .groupBy("book_id", (col("offset") + col("at")).alias("sentence_no"))
        .agg(F.sum(regexp_count("fragment", lit(WORD))).alias("n_words"))
        .filter(col("n_words") > 0)
    )


def count_syllables(pronunciations: DataFrame) -> DataFrame:
    """Return ``spelling, syllables`` using each word's first pronunciation.

    Each vowel phone, identified by its trailing digit, counts as one syllable.
    """
    n_vowels = size(F.filter("phones", lambda phone: phone.rlike(r"[0-9]\z")))
    return pronunciations.groupBy(col("word").alias("spelling")).agg(
        min_by(n_vowels, "variant_no").alias("syllables")
    )


def count_letters_and_polysyllables(
    blocks: DataFrame, syllables: DataFrame
) -> DataFrame:
    """Return ``n_letters`` and ``n_polysyllables`` per book.

    For words missing from ``syllables``, fall back to counting vowel runs.
    """
    joined_words = array_join(
        extract_matches(array_join("lines.value", " "), WORD), " "
    )
    words = split(regexp_replace(joined_words, r"[^\p{L} ]+", ""), " ")
    counts = (
        blocks.select(*feed.BLOCK_KEY, explode(words).alias("letters"))
        .groupBy(*feed.BLOCK_KEY, "letters")
        .count()
        .withColumn("spelling", lower("letters"))
    )
    n_syllables = coalesce("syllables", regexp_count("spelling", lit(VOWEL_RUN)))
    n_polysyllables = when(
        n_syllables >= POLYSYLLABLE_THRESHOLD, col("count")
    ).otherwise(0)
    return (
        lookup_join(counts, syllables, "spelling", "left")
        .groupBy("book_id")
        .agg(
            F.sum(length("letters") * col("count")).alias("n_letters"),
            F.sum(n_polysyllables).alias("n_polysyllables"),
        )
    )
