"""Numeric expressions that must stay exact or efficient for very large counts."""

import math
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    get,
    lit,
    ln,
    pmod,
    rint,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

_TABULATED_TERMS = 64


def round_down(number: Column, step: int) -> Column:
    """Round ``number`` toward negative infinity to a multiple of ``step``."""
    return number - pmod(number, lit(step))


def rounded_sort_key(number: Column, decimals: int) -> Column:
    """Build a sort key that ties values equal to ``decimals`` places. ``round`` is much slower."""
    return rint(number * 10.0**decimals)


def bucket_number(position: Column, bucket_size: int) -> Column:
    """Return the 1-based bucket number for a 1-based ``position``."""
    return call_function("div", position + (bucket_size - 1), lit(bucket_size))


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned period, regardless of time zone."""
    return timestamp_micros(round_down(unix_micros(timestamp), seconds * 1_000_000))


def log_likelihood(observed: Column, expected: Column) -> Column:
    """Return a cell's log-likelihood ratio term, ``O * ln(O / E)``, or 0 if ``observed`` is 0."""
    return when(observed > 0, observed * ln(try_divide(observed, expected))).otherwise(
        0
    )


def sum_of_logs(n: Column) -> Column:
    """Compute ``ln(1) + ... + ln(n)`` without generating a row per term."""

    def expansion(x: Column) -> Column:
        return (x + 0.5) * ln(x) - x + 1 / (12 * x) - 1 / (360 * x**3)

    return _partial_sum(n, math.log, expansion)


def sum_of_squared_logs(n: Column) -> Column:
    """Compute ``ln(1)**2 + ... + ln(n)**2`` without generating a row per term."""

    def expansion(x: Column) -> Column:
        log = ln(x)
        return (
            (x + 0.5) * log**2
            - 2 * x * (log - 1)
            + log / (6 * x)
            - (2 * log - 3) / (360 * x**3)
        )

    return _partial_sum(n, lambda k: math.log(k) ** 2, expansion)


def _partial_sum(
    n: Column, term: Callable[[int], float], expansion: Callable[[Column], Column]
) -> Column:
    """Sum the leading terms from a lookup table and the tail by its Euler-Maclaurin expansion.

    The approximation error from the 64th term onward is about 1e-12.
    """
    prefix_sums = list(
        accumulate(map(term, range(1, _TABULATED_TERMS + 1)), initial=0.0)
    )
    tail_sum = expansion(n.cast("double")) - expansion(lit(float(_TABULATED_TERMS)))
    return when(n <= _TABULATED_TERMS, get(lit(prefix_sums), n.cast("int"))).otherwise(
        prefix_sums[-1] + tail_sum
    )
