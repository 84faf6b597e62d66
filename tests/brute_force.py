"""Simple pure-Python reference implementations for verifying Spark's text processing results."""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Collection
from itertools import pairwise

from quillstat.functions.stop_words import ENGLISH


def split_chunk(chunk: str) -> list[str]:
    return "".join(
        " " if c in string.punctuation or c.isdecimal() else c for c in chunk
    ).split()


def tokens(text: str | None, stop_words: Collection[str] = ENGLISH) -> list[str]:
    chunks = re.split("[ —\r\n]", (text or "").lower())
    filtered_chunks = (
        [piece for piece in split_chunk(chunk) if piece not in stop_words]
        for chunk in chunks
    )
    return [pieces[-1] + " " for pieces in filtered_chunks if pieces]


def books(
    book_lines: list[tuple], stop_words: Collection[str] = ENGLISH
) -> dict[int, list[str]]:
    """Return each book's tokens in reading order."""
    tokens_by_book = defaultdict(list)
    for (book_id, _), value in sorted({row[:2]: row[2] for row in book_lines}.items()):
        tokens_by_book[book_id] += tokens(value, stop_words)
    return {book_id: words for book_id, words in tokens_by_book.items() if words}


def text_rank(words: list[str]) -> dict[str, float]:
    weights = defaultdict(Counter)
    for left, right in pairwise(words):
        if left != right:
            weights[left][right] += 1
            weights[right][left] += 1
    scores = dict.fromkeys(words, 1.0)
    for _ in range(10):
        scores = {
            word: 0.15
            + 0.85
            * sum(scores[n] * w / weights[n].total() for n, w in weights[word].items())
            for word in scores
        }
    return scores


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]
