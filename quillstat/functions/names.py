"""Parsing and matching of author names from user requests and from the catalog.

A *name* is a struct of ``first_name`` and ``last_name``. Both input formats put a comma after a
surname. It is removed by dropping the surname's last character, even if that is not a comma.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    left,
    length,
    lit,
    lower,
    size,
    struct,
    when,
)

from quillstat.functions.text import parts

# Each author has two search tiers: tier 1 queries for the complete works, tier 2 for any book.
COMPLETE_WORKS = "complete works"
COMPLETE_TIER, PARTIAL_TIER = 1, 2


def name(first_name: Column, last_name: Column) -> Column:
    """Build a name struct."""
    return struct(first_name.alias("first_name"), last_name.alias("last_name"))


def _strip_trailing_comma(surname: Column) -> Column:
    return left(surname, length(surname) - 1)


def parse_requested_names(request_parts: Column) -> tuple[Column, Column]:
    """Parse a split ``first last, first last`` into two names; null unless it has four parts."""
    first_1, last_1, first_2, last_2 = (get(request_parts, i) for i in range(4))
    is_well_formed = size(request_parts) == 4
    return (
        when(is_well_formed, name(first_1, _strip_trailing_comma(last_1))),
        when(is_well_formed, name(first_2, last_2)),
    )


def catalog_name(author_name: Column | str) -> Column:
    """Parse the catalog's ``Last, First ...`` into a lowercase name; null if under two parts."""
    last, first = (get(parts(author_name), i) for i in range(2))
    return when(
        first.isNotNull(), name(lower(first), lower(_strip_trailing_comma(last)))
    )


def lowercase_name(author: Column) -> Column:
    """Lowercase both fields of a name struct."""
    return name(lower(author["first_name"]), lower(author["last_name"]))


def matches_author(
    author_name: Column | str, requested: Column, ignore_case: bool = False
) -> Column:
    """Return whether a catalog author matches the requested name; never null.

    Only the catalog name is lowercased, so a requested name with capitals needs ``ignore_case``.
    """
    target_name = lowercase_name(requested) if ignore_case else requested
    return coalesce(catalog_name(author_name) == target_name, lit(False))


def full_name(author: Column) -> Column:
    """Format a name struct as ``first last``, preserving case; null for null input."""
    return concat(author["first_name"], lit(" "), author["last_name"])


def normalized_name(author: Column) -> Column:
    """Return lowercase ``first last``, the grouping key for counting requests per author."""
    return lower(full_name(author))


def search_queries_by_tier(author: Column) -> dict[int, Column]:
    """Build the remote catalog search queries for a name, keyed by tier."""
    return {
        COMPLETE_TIER: concat(lit(f"{COMPLETE_WORKS} "), normalized_name(author)),
        PARTIAL_TIER: full_name(author),
    }


def coverage_for_tier(tier: Column) -> Column:
    """Map a search tier to its coverage of the author's work; a null tier means no match."""
    return (
        when(tier == COMPLETE_TIER, "complete")
        .when(tier == PARTIAL_TIER, "partial")
        .otherwise("unresolved")
    )
