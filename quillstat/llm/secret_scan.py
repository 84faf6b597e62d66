"""Secret detection and redaction, using only DataFrame functions and no shuffle.

Three regex patterns match known secret formats. Other secrets are detected by entropy: a window
slides over each long token-like string, and the string is reported if any window's Shannon entropy
reaches the threshold for its character class, unless the string matches the allow-list.

A span is ``kind, start, end``, with zero-based code point offsets and an exclusive end.
"""

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    exists,
    get,
    greatest,
    least,
    lit,
    log2,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from quillstat.llm.columns import let


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose ``group`` ends the match and is a secret if at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int
    min_length: int


@dataclass(frozen=True)
class CharacterClass:
    """The entropy threshold, ``min_bits``, for a ``window`` of characters from ``alphabet``."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

KNOWN_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT_PATTERN, 2, 6),
    SecretPattern("access", "AKIA[A-Z0-9]+", 0, 20),
    SecretPattern("hex", "[0-9a-f]{24,}", 0, 24),
)

# Each threshold is about 2.5 standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.0),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.4),
    CharacterClass(
        "entropy_mixed", string.ascii_letters + string.digits + "+/_-", 20, 3.7
    ),
)

# High-entropy strings that are not secrets. Each pattern must match the entire candidate.
ALLOW_LIST = (
    # Words, camel-case names and numbers, alone or joined as in paths and identifiers.
    r"(?:(?>(?:[A-Z]?[a-z]{2,}+)++|[A-Z]++|[a-z]|(?=[0-9]))[0-9]*+(?![A-Za-z])|[+/_=-])++",
    # UUIDs.
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    # Subresource Integrity hashes, as used in web pages and lock files.
    r"sha(?:1|256|384|512)-.*",
    # Placeholders and sequential letters or digits.
    r"(?i).*(?:example|placeholder|abcdefgh|01234567).*",
)

MASK = "[REDACTED]"

_SPANS_TYPE = "array<struct<start: int, turn: int, end: int, kind: string>>"
_UTF32_BOM = b"\x00\x00\xfe\xff"


def secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> Column:
    """Return all secret spans in ``text``, sorted by start and then by kind in declaration order.

    Null or empty text has no spans. Spans of different kinds may overlap. The allow-list applies
    only to entropy findings, which take the kind of the first class whose threshold they reach. An
    assignment's span covers its value, or starts at the keyword if ``whole_matches`` is set.
    """
    pattern_spans = [
        _known_pattern_spans(text, rule, priority, whole_matches)
        for priority, rule in enumerate(KNOWN_PATTERNS)
    ]
    entropy_spans = (
        [_high_entropy_spans(text, classes, allow_list, len(pattern_spans))]
        if classes
        else []
    )
    return transform(
        sort_array(concat(*pattern_spans, *entropy_spans)),
        lambda span: struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )


def find_secrets(docs: DataFrame, **options: Sequence | bool) -> DataFrame:
    """Add the secret ``spans`` in each row's ``text``. Options are passed to ``secret_spans``."""
    return docs.withColumn("spans", secret_spans(col("text"), **options))


def redact_secrets(
    docs: DataFrame, mask: str = MASK, **options: Sequence | bool
) -> DataFrame:
    """Replace each secret span in ``text`` with ``mask``, merging adjacent or overlapping spans.

    No rows are dropped, and text that is null or contains no secrets is unchanged.
    """
    text = col("text")

    def redact(spans: Column) -> Column:
        return when(size(spans) > 0, _mask_spans(text, spans, mask)).otherwise(text)

    return docs.withColumn("text", let(secret_spans(text, **options), redact))


def max_window_entropy(run: Column, alphabet: str, window: int) -> Column:
    """Return the maximum sliding-window entropy of a run of ``alphabet``, in bits per character.

    A window with character counts c has entropy log2(window) - sum(c log2 c) / window. The sum is
    updated incrementally: each step changes only the incoming and outgoing characters' terms.
    """
    terms = [count * math.log2(max(count, 1)) for count in range(window + 1)]
    deltas = lit([0.0] + [curr - prev for prev, curr in zip(terms, terms[1:])])

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def slide_window(
        state: Column, incoming: Column, outgoing: Column, is_full: Column
    ) -> Column:
        counts = state["counts"]
        is_same_symbol = (incoming == outgoing).cast("int")
        outgoing_delta = deltas[zeroifnull(get(counts, outgoing))]
        total = (
            state["total"]
            - outgoing_delta
            + deltas[counts[incoming] - is_same_symbol + 1]
        )
        return make_state(
            transform(
                counts,
                lambda c, i: c
                + (i == incoming).cast("int")
                - (i == outgoing).cast("int"),
            ),
            total,
            when(is_full, least(state["least"], total)).otherwise(state["least"]),
        )

    def compute_min_total(symbols: Column) -> Column:
        def make_step(symbol: Column, i: Column) -> Column:
            outgoing = coalesce(get(symbols, i - window), lit(-1))
            return struct(
                symbol.alias("new"), outgoing.alias("old"), (i + 1).alias("seen")
            )

        initial = make_state(
            array_repeat(lit(0), len(alphabet)), lit(0.0), lit(terms[-1])
        )
        return aggregate(
            transform(symbols, make_step),
            initial,
            lambda acc, step: slide_window(
                acc, step["new"], step["old"], step["seen"] >= window
            ),
        )["least"]

    symbols = transform(split(run, ""), lambda c: position(c, lit(alphabet)) - 1)
    return math.log2(window) - let(symbols, compute_min_total) / window


def _known_pattern_spans(
    text: Column, rule: SecretPattern, priority: int, whole_matches: bool
) -> Column:
    def classify(match: Column) -> tuple[Column, Column]:
        length = F.length(regexp_extract(match, rule.pattern, rule.group))
        kind = when(length >= rule.min_length, rule.kind)
        return kind, F.length(match) if whole_matches else length

    return _extract_spans(text, rule.pattern, classify, priority)


def _high_entropy_spans(
    text: Column,
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    priority: int,
) -> Column:
    def has_high_entropy(candidate: Column, rule: CharacterClass) -> Column:
        runs = regexp_extract_all(
            candidate, lit(_build_run_regex(rule.alphabet, rule.window)), 0
        )
        return exists(
            runs,
            lambda run: max_window_entropy(run, rule.alphabet, rule.window)
            >= rule.min_bits,
        )

    def classify(candidate: Column) -> tuple[Column, Column]:
        kind = coalesce(
            *(when(has_high_entropy(candidate, rule), rule.kind) for rule in classes)
        )
        if allow_list:
            allow_regex = "|".join(f"(?:{pattern})" for pattern in allow_list)
            kind = when(~candidate.rlike(rf"\A(?:{allow_regex})\z"), kind)
        return kind, F.length(candidate)

    run_regex = _build_run_regex(
        "".join(rule.alphabet for rule in classes), min(rule.window for rule in classes)
    )
    return _extract_spans(text, run_regex + "={0,2}", classify, priority)


def _build_run_regex(alphabet: str, min_length: int) -> str:
    escaped_chars = "".join(
        rf"\x{{{ord(character):x}}}" for character in sorted(set(alphabet))
    )
    return f"[{escaped_chars}]{{{min_length},}}"


def _extract_spans(
    text: Column,
    pattern: str,
    classify: Callable[[Column], tuple[Column, Column]],
    priority: int,
) -> Column:
    """Extract secret spans from the matches of ``pattern``.

    ``classify`` returns a match's kind (null to drop it) and the length of the secret at its end.
    Spark does not return match offsets, so they are computed as a prefix sum of the lengths of the
    matches and the gaps between them.
    """

    def make_span(match: Column, end: Column) -> Column:
        kind, length = classify(match)
        return struct(end - length, lit(priority), end, kind)

    def locate_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        candidates = zip_with(
            matches, _prefix_scan(strides, lambda a, b: a + b), make_span
        ).cast(_SPANS_TYPE)
        valid_spans = F.filter(
            candidates, lambda candidate: candidate["kind"].isNotNull()
        )
        return when(size(matches) > 0, valid_spans).otherwise(
            F.array().cast(_SPANS_TYPE)
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_spans)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute prefix sums or maxima of positive integers.

    Uses a stride-doubling (Hillis-Steele) scan, because appending to an array would be quadratic.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda value, i: combine(value, zeroifnull(get(acc, i - stride)))
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(exponents, array, scan_step)

    return let(values, scan)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    def rebuild_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 allows constant-time indexing, whereas UTF-8 must be scanned from the start.
            chunk = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_UTF32_BOM), chunk), "UTF-32")

        def mask_segment(span: Column, i: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, i - 1))
            needs_new_mask = (i == 0) | (span["start"] > prev_end)
            return when(
                needs_new_mask, concat(slice_text(prev_end, span["start"]), lit(mask))
            )

        tail = slice_text(element_at(max_ends, -1), F.length(text))
        return concat(array_join(transform(spans, mask_segment), ""), tail)

    ends = _prefix_scan(transform(spans, lambda span: span["end"]), greatest)
    return let(
        encode(text, "UTF-32"),
        lambda utf32: let(ends, lambda e: rebuild_text(utf32, e)),
    )
