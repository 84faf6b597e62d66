"""Default stop words and a regex builder for stop word lists."""

from collections.abc import Iterable
from itertools import groupby
from os.path import commonprefix

from quillstat.functions.text import escape_regex

# English function words. Contractions are split at the apostrophe to match the tokenizer.
ENGLISH = frozenset("""
    a about above after again against all am an and any are aren as at be because been before being
    below between both but by can cannot could couldn d did didn do does doesn doing don down during
    each few for from further had hadn has hasn have haven having he her here hers herself him
    himself his how i if in into is isn it its itself just ll m me more most mustn my myself no nor
    not now of off on once only or other ought our ours ourselves out over own re s same shan she
    should shouldn so some such t than that the their theirs them themselves then there these they
    this those through to too under until up ve very was wasn we were weren what when where which
    while who whom why will with won wouldn you your yours yourself yourselves
    """.split())


def build_trie_regex(words: Iterable[str]) -> str:
    """Build a Java regex for exactly these words, factoring out prefixes so each is tried once."""
    words = sorted(words)
    if not words:
        return "(?!)"
    prefix = commonprefix(words)
    if len(words) == 1:
        return escape_regex(prefix)
    suffixes = (word[len(prefix) :] for word in words)
    branches = (
        build_trie_regex(branch)
        for _, branch in groupby(suffixes, key=lambda suffix: suffix[:1])
    )
    return f"{escape_regex(prefix)}(?:{'|'.join(branches)})"
