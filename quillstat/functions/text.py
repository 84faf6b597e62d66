"""Text splitting and cleaning.

Three kinds of token are used throughout the package:

* a *part* is delimited by whitespace;
* a *chunk* is delimited by spaces, em dashes and line breaks;
* a *piece* is a substring of a chunk, delimited by ASCII punctuation, digits and any other
  whitespace. ``mother-in-law`` is one chunk with three pieces.
"""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    startswith,
    when,
)

EM_DASH = "—"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Latin-1 whitespace. Outside Latin-1, the Unicode separator categories count as whitespace.
LATIN_1_SPACE = " \t\n\v\f\r\x1c\x1d\x1e\x1f\x85\xa0"

# Characters that delimit chunks, and the Latin-1 characters that delimit pieces within a chunk.
CHUNK_DELIMITERS = " \r\n" + EM_DASH
PIECE_DELIMITERS = "".join(
    c
    for c in string.punctuation + string.digits + LATIN_1_SPACE
    if c not in CHUNK_DELIMITERS
)

# Java regex patterns for a word character and a URL.
WORD_CHAR = r"[\p{L}\p{N}_]"
URL_PATTERN = rf"https?://(?:www[^\n])?{WORD_CHAR}+\.{WORD_CHAR}+(?:/{WORD_CHAR}+)*+/?"

PASSAGE_CHARS = 256 * 1024


def escape_regex(literal: str) -> str:
    """Escape a string for use in a Java regex, inside or outside a character class."""
    return "".join(
        c if c in string.ascii_letters else rf"\x{{{ord(c):x}}}" for c in literal
    )


# Java matches individually listed Latin-1 characters with a single table lookup, whereas each
# range or category needs a separate call, so these character classes list them first.
_NON_LATIN_1 = r"[^\x00-\xff]"
PART_CHAR = rf"[^[{escape_regex(LATIN_1_SPACE)}][{_NON_LATIN_1}&&\p{{Z}}]]"
PIECE_DELIMITER_PATTERN = (
    rf"[[{escape_regex(PIECE_DELIMITERS)}][{_NON_LATIN_1}&&[\p{{Z}}\p{{Nd}}]]]"
)
PIECE_CHAR = rf"[^[{escape_regex(PIECE_DELIMITERS)} \r\n][{_NON_LATIN_1}&&[\p{{Z}}\p{{Nd}}{EM_DASH}]]]"


def is_piece(word: str) -> bool:
    """Return whether a Python string is a single piece: non-empty and free of delimiters."""
    return bool(word) and not any(
        c in CHUNK_DELIMITERS
        or c in PIECE_DELIMITERS
        or unicodedata.category(c).startswith(("Z", "Nd"))
        for c in word
    )


def extract_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract all regex matches. Unlike ``split``, this compiles the pattern only once per task."""
    return regexp_extract_all(text, lit(pattern), group)


def replace_em_dash(text: Column | str) -> Column:
    """Replace em dashes with spaces so that cleaning preserves the words on both sides."""
    return replace(text, lit(EM_DASH), lit(" "))


def split_words(text: Column | str) -> Column:
    """Split on each space, CR or LF. Consecutive delimiters produce empty strings."""
    return split(regexp_replace(text, r"[\r\n]", " "), " ")


def strip_punctuation(text: Column | str) -> Column:
    """Replace each ASCII punctuation character with a space."""
    return regexp_replace(text, r"\p{Punct}", " ")


def strip_digits(text: Column | str) -> Column:
    """Replace each run of Unicode decimal digits with one space."""
    return regexp_replace(text, r"\p{Nd}+", " ")


def strip_urls(text: Column | str) -> Column:
    """Replace each URL with one space. Expects lowercase text."""
    return regexp_replace(text, URL_PATTERN, " ")


def count_urls(text: Column | str) -> Column:
    """Count the URLs that ``strip_urls`` would replace; 0 for null input."""
    return size_or_zero(extract_matches(text, URL_PATTERN))


def strip_byte_order_marks(text: Column | str) -> Column:
    """Remove leading byte order marks (BOMs)."""
    has_bom = startswith(text, lit(BYTE_ORDER_MARK))
    return coalesce(
        when(has_bom, regexp_replace(text, f"^{BYTE_ORDER_MARK}+", "")), text
    )


def size_or_zero(items: Column | str) -> Column:
    """Return the array size, or 0 for null input regardless of the session's ANSI mode."""
    return coalesce(array_size(items), lit(0))


def parts(text: Column | str) -> Column:
    """Split on whitespace, omitting empty tokens."""
    return extract_matches(text, f"{PART_CHAR}+")


def chunks(text: Column | str) -> Column:
    """Split on spaces, em dashes and line breaks, omitting empty tokens."""
    return extract_matches(text, f"[^{escape_regex(CHUNK_DELIMITERS)}]+")


def extract_pieces(text: Column | str) -> Column:
    """Extract the lowercase pieces of all chunks, including stop words."""
    return extract_matches(lower(text), f"{PIECE_CHAR}+")


def extract_search_terms(text: Column | str) -> Column:
    """Extract the distinct lowercase alphanumeric terms used for catalog search."""
    return array_distinct(extract_matches(lower(text), r"[\p{L}\p{Nd}]+"))


def lines(text: Column | str) -> Column:
    """Split text into lines on CRLF, CR or LF. A trailing line break adds no empty line."""
    return extract_matches(text, r"(?!\z)([^\r\n]*)(?:\r\n|\r|\n|\z)", 1)


def passages(text: Column, size: int = PASSAGE_CHARS) -> Column:
    """Split text losslessly at chunk boundaries into passages of about ``size`` characters."""
    segments = extract_matches(text, rf"(?s).{{1,{size}}}+[^ \r\n]*")
    return when(octet_length(text) > size, segments).otherwise(array(text))
