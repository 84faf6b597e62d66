"""Proper name detection based on the capitalisation of the text before cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    lower,
    posexplode,
)

from quillstat.functions import text as T
from quillstat.operators.joins import lookup_join
from quillstat.operators.tokenizer import Tokenizer
from quillstat.operators.vocabulary import compute_book_sizes
from quillstat.sources.scratch import stage

MIN_INNER_USES = 3
MIN_CAPITALISED_PERCENT = 90


def cased_tokens(lines: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each token as ``words``, with ``is_inner`` (not line-initial) and ``is_capitalised``.

    Lower-casing preserves piece boundaries, so a line's raw and lower-case pieces can be zipped.
    """

    def extract_pieces(column: str) -> Column:
        return T.extract_matches(column, f"{T.PIECE_CHAR}+").alias(column)

    chunks = arrays_zip(
        T.chunks(lower("value")).alias("low"), T.chunks("value").alias("raw")
    )
    exploded = lines.select(
        "book_id", "line_no", posexplode(chunks).alias("at", "chunk")
    )
    exploded = exploded.select(
        "book_id", "line_no", (col("at") > 0).alias("is_inner"), "chunk.*"
    )
    zipped = arrays_zip(extract_pieces("low"), extract_pieces("raw"))
    token = F.slice(
        F.filter(zipped, lambda piece: ~tokenizer.is_stop_word(piece["low"])), -1, 1
    )
    return exploded.select("book_id", "line_no", "is_inner", inline(token)).withColumns(
        {
            "words": concat("low", lit(" ")),
            "is_capitalised": col("raw").rlike(r"\A\p{Lu}"),
        }
    )


def names(tokens: DataFrame) -> DataFrame:
    """Return each book's proper names: words that are nearly always capitalised mid-line."""
    is_inner = col("is_inner")
    n_inner = count_if(is_inner)
    n_capitalised = count_if(is_inner & col("is_capitalised"))
    is_mostly_capitalised = 100 * n_capitalised >= MIN_CAPITALISED_PERCENT * n_inner
    is_name = (n_inner >= MIN_INNER_USES) & is_mostly_capitalised
    counts = stage(
        tokens.groupBy("book_id", "words").agg(
            count("*").alias("count"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            is_name.alias("is_name"),
        )
    )
    share = (col("count") / col("total_words")).alias("share")
    with_totals = lookup_join(
        counts.filter("is_name"), compute_book_sizes(counts), "book_id"
    )
    return with_totals.select(
        "book_id", "words", "count", share, "first_line", "last_line"
    )
