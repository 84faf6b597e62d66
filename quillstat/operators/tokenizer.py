"""Text tokenization and stop word removal."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    lower,
    posexplode_outer,
    transform,
    when,
    zeroifnull,
)

from quillstat.functions import text as T
from quillstat.functions.stop_words import ENGLISH, build_trie_regex


class Tokenizer:
    """Split text into lower-case tokens, removing punctuation, digits and stop words.

    By default each chunk yields at most one token: its last non-stop-word piece, with a trailing
    space. ``Well-known`` yields ``"known "`` and ``passer-by`` yields ``"passer "``.

    :param stop_words: lower-case pieces to exclude from the tokens.
    :param all_pieces: keep every non-stop-word piece instead of only the last in each chunk.
    :param pad: append the trailing space. It counts towards word lengths and so affects the scores.
    :param strip_urls: remove URLs first. Otherwise a URL is tokenized like any other chunk.
    """

    def __init__(
        self,
        stop_words: Iterable[str] = ENGLISH,
        *,
        all_pieces: bool = False,
        pad: bool = True,
        strip_urls: bool = False,
    ) -> None:
        self.stop_words = sorted(filter(T.is_piece, set(stop_words)))
        self.all_pieces = all_pieces
        self.pad = pad
        self.strip_urls = strip_urls

    def is_stop_word(self, piece: Column) -> Column:
        """Return whether a piece is a stop word."""
        return piece.isin(self.stop_words)

    def tokens(self, text: Column | str) -> Column:
        """Return the tokens of ``text`` as an ordered array, or null for null input."""
        return transform(self.kept_pieces(text), self._finish)

    def joined_tokens(self, text: Column | str) -> Column:
        """Return ``tokens`` as a single string, which roughly halves their shuffle size."""
        return array_join(self.tokens(text), "" if self.pad else " ")

    def split_tokens(self, joined: Column | str) -> Column:
        """Split ``joined_tokens`` back into an array. Lossless, as pieces never contain spaces."""
        return T.extract_matches(joined, "[^ ]+ " if self.pad else "[^ ]+")

    def kept_pieces(self, text: Column | str) -> Column:
        """Return ``tokens`` without the trailing space, which is cheaper when only counting."""
        return F.filter(self._candidates(text), lambda piece: ~self.is_stop_word(piece))

    def words(
        self,
        df: DataFrame,
        by: Sequence[str] = (),
        text: str = "value",
        keep_empty: bool = False,
    ) -> DataFrame:
        """Return one row per token, with the ``by`` columns and ``words``.

        This is faster than exploding ``tokens`` because every expression supports codegen. With
        ``keep_empty``, each input row produces at least one row, with null ``words`` if needed,
        so that a corpus without tokens still appears in downstream aggregations.
        """
        exploded = df.select(
            *by, posexplode_outer(self._candidates(text)).alias("at", "piece")
        )
        piece = col("piece")
        is_token = piece.isNotNull() & ~self.is_stop_word(piece)
        if not keep_empty:
            return exploded.filter(is_token).select(
                *by, self._finish(piece).alias("words")
            )
        is_first_piece = zeroifnull("at") == 0
        word = when(~is_first_piece | is_token, self._finish(piece))
        return exploded.filter(is_first_piece | is_token).select(
            *by, word.alias("words")
        )

    def _candidates(self, text: Column | str) -> Column:
        """Extract candidate tokens, which may still include stop words."""
        text = lower(text)
        if self.strip_urls:
            text = T.strip_urls(text)
        if self.all_pieces:
            return T.extract_matches(text, f"{T.PIECE_CHAR}+")
        # A match spans a chunk. Each repetition captures a piece and skips the stop words after it,
        # so the final capture is the last non-stop-word piece, or the first piece if there is none.
        # Possessive quantifiers prevent backtracking, keeping time linear and stack depth constant.
        stop_word_pattern = f"{T.PIECE_DELIMITER_PATTERN}+{build_trie_regex(self.stop_words)}(?!{T.PIECE_CHAR})"
        return T.extract_matches(
            text,
            f"(?:({T.PIECE_CHAR}+)(?:{stop_word_pattern})*+{T.PIECE_DELIMITER_PATTERN}*)++",
            1,
        )

    def _finish(self, piece: Column) -> Column:
        return concat(piece, lit(" ")) if self.pad else piece
