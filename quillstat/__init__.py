"""Word statistics, readability scores and author comparisons for a library of books, on Spark."""

from quillstat.library import Library
from quillstat.operators.tokenizer import Tokenizer
from quillstat.session import build_session

__all__ = ["Library", "Tokenizer", "build_session"]
