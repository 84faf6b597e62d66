"""Parse author comparison requests and resolve each one to a pair of books."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from quillstat.functions import names
from quillstat.functions.text import size_or_zero, parts
from quillstat.operators.joins import lookup_join
from quillstat.operators.ordering import get_first_per_group
from quillstat.operators.repeats import once

SLOTS = (1, 2)

# Request statuses.
MALFORMED = "malformed"
UNRESOLVED = "unresolved"
NO_TEXT = "no_text"
COMPARED = "compared"

# Optional message fields, and the message codes that explain why a request was rejected.
MESSAGE_DETAILS = ("author_name", "title", "text_url")
REJECTION_REASONS = ("wrong_form", "not_found", "no_text")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add ``n_parts`` and the ``name_1`` and ``name_2`` structs.

    Both names are null if the request is malformed. Supports streaming DataFrames.
    """
    with_parts = once(requests, ["request_id"]).withColumn("parts", parts("raw"))
    name_1, name_2 = names.parse_requested_names(col("parts"))
    parsed_columns = {
        "n_parts": size_or_zero("parts"),
        "name_1": name_1,
        "name_2": name_2,
    }
    return with_parts.withColumns(parsed_columns).drop("parts")


def explode_slots(requests: DataFrame, *prefixes: str) -> DataFrame:
    """Explode each well-formed request into two rows, one per ``slot``.

    For each prefix, add a column of that name holding the value of ``<prefix>_<slot>``.
    """
    slots = (
        struct(
            lit(slot).alias("slot"), *(col(f"{p}_{slot}").alias(p) for p in prefixes)
        )
        for slot in SLOTS
    )
    return requests.select("*", inline(when(col("name_1").isNotNull(), array(*slots))))


def explode_search_tiers(authors: DataFrame) -> DataFrame:
    """Explode each ``name`` into its two searches, adding ``tier`` and ``search_text``."""
    searches = (
        struct(lit(tier).alias("tier"), query.alias("search_text"))
        for tier, query in names.search_queries_by_tier(col("name")).items()
    )
    return authors.select("*", inline(array(*searches)))


def with_books(parsed: DataFrame, directory: DataFrame) -> DataFrame:
    """Add each name's directory row as the ``book_1`` or ``book_2`` struct; null if unmatched."""
    book = struct(*(column for column in directory.columns if column != "name"))
    for slot in SLOTS:
        books = directory.select(
            col("name").alias(f"name_{slot}"), book.alias(f"book_{slot}")
        )
        parsed = lookup_join(parsed, books, f"name_{slot}", "left")
    return parsed


def resolve_outcomes(parsed: DataFrame, directory: DataFrame) -> DataFrame:
    """Apply ``with_books`` and add ``status``. The directory must include ``has_text``."""
    status = (
        when(col("name_1").isNull(), MALFORMED)
        .when(col("book_1").isNull() | col("book_2").isNull(), UNRESOLVED)
        .when(col("book_1.has_text") & col("book_2.has_text"), COMPARED)
        .otherwise(NO_TEXT)
    )
    return with_books(parsed, directory).withColumn("status", status)


def is_accepted() -> Column:
    """Return whether both requested authors resolved to a book with available text."""
    return col("status") == COMPARED


def get_accepted_authors(request_outcomes: DataFrame) -> DataFrame:
    """Return both authors of each accepted request, with their books."""
    return explode_slots(request_outcomes.filter(is_accepted()), "name", "book").select(
        "request_id", "slot", "name.*", "book.coverage", "book.title", "book.text_url"
    )


def get_rejected_requests(request_outcomes: DataFrame) -> DataFrame:
    """Return rejected requests with their raw text and rejection ``reason``."""
    rejected = request_outcomes.filter(~is_accepted())
    return rejected.select("request_id", "raw", col("status").alias("reason"))


def build_messages(request_outcomes: DataFrame) -> DataFrame:
    """Build the response messages for each request, numbered by ``message_no``.

    Per-author messages stop after the first author with no available text.
    """

    def build_message(code: str, slot: int | None = None, *book_fields: str) -> Column:
        details = {name: col(f"book_{slot}.{name}") for name in book_fields}
        if slot:
            details["author_name"] = names.full_name(col(f"name_{slot}"))
        fields = (
            lit(details.get(name)).cast("string").alias(name)
            for name in MESSAGE_DETAILS
        )
        slot_field = lit(slot).cast("int").alias("slot")
        return struct(lit(code).alias("message"), slot_field, *fields)

    messages, should_continue = [], col("status") != MALFORMED
    for slot in SLOTS:
        book = col(f"book_{slot}")
        is_complete = book["coverage"].eqNullSafe("complete")
        rules = [
            (is_complete, build_message("found_complete", slot, "text_url")),
            (~is_complete, build_message("no_complete_works", slot)),
            (
                book["coverage"] == "partial",
                build_message("found_partial", slot, "title", "text_url"),
            ),
            (book.isNull(), build_message("not_found", slot)),
            (~book["has_text"], build_message("no_text", slot, "text_url")),
        ]
        messages += [
            when(should_continue & condition, message) for condition, message in rules
        ]
        should_continue &= book["has_text"]
    final_message = (
        when(col("status") == MALFORMED, build_message("wrong_form"))
        .when(is_accepted(), build_message("accepted"))
        .otherwise(build_message("choose_again"))
    )
    exploded = posexplode(array_compact(array(*messages, final_message))).alias(
        "at", "told"
    )
    rows = request_outcomes.select("request_id", exploded)
    return rows.select("request_id", (col("at") + 1).alias("message_no"), "told.*")


def compared_pairs(request_outcomes: DataFrame) -> DataFrame:
    """Count accepted requests (``n_requests``) per pair of distinct books, ``url_a < url_b``."""
    urls = col("book_1.text_url"), col("book_2.text_url")
    return (
        request_outcomes.filter(is_accepted() & (urls[0] != urls[1]))
        .groupBy(least(*urls).alias("url_a"), greatest(*urls).alias("url_b"))
        .agg(count("*").alias("n_requests"))
    )


def summarize_sessions(request_outcomes: DataFrame) -> DataFrame:
    """Return each session's first accepted request and attempt counts up to and including it.

    Uses two aggregations instead of a window so that it scales to sessions of any length.
    """
    attempts = request_outcomes.filter(col("session_id").isNotNull())
    sort_key = struct("requested_at", "request_id")
    cutoffs = attempts.groupBy("session_id").agg(
        F.min(when(is_accepted(), sort_key)).alias("end")
    )
    within_cutoff = lookup_join(attempts, cutoffs, "session_id").filter(
        sort_key <= coalesce("end", sort_key)
    )
    return within_cutoff.groupBy("session_id").agg(
        F.max(when(is_accepted(), col("request_id"))).alias("request_id"),
        count("*").alias("attempts"),
        count_if(col("status") == MALFORMED).alias("malformed"),
        count_if(col("status").isin(UNRESOLVED, NO_TEXT)).alias("refused"),
        *(
            F.max(when(is_accepted(), col(f"book_{slot}.text_url"))).alias(
                f"text_url_{slot}"
            )
            for slot in SLOTS
        ),
    )


def extract_name_mentions(requests_with_books: DataFrame) -> DataFrame:
    """Return one ``typed_name, partner, resolved`` row per distinct name in each request."""

    def build_mention(name: Column, partner: Column, resolved: Column) -> Column:
        return struct(
            name.alias("typed_name"),
            partner.alias("partner"),
            resolved.alias("resolved"),
        )

    name_1, name_2 = (names.normalized_name(col(f"name_{slot}")) for slot in SLOTS)
    resolved_1, resolved_2 = (col(f"book_{slot}").isNotNull() for slot in SLOTS)
    single = array(build_mention(name_1, lit(None), resolved_1 | resolved_2))
    pair = array(
        build_mention(name_1, name_2, resolved_1),
        build_mention(name_2, name_1, resolved_2),
    )
    mentions = when(name_1 == name_2, single).when(name_1 != name_2, pair)
    return requests_with_books.select("session_id", inline(mentions))


def aggregate_author_demand(name_mentions: DataFrame) -> DataFrame:
    """Count requests, sessions and resolved lookups per name, and add its most frequent partner."""
    totals = name_mentions.groupBy("typed_name").agg(
        count("*").alias("n_requests"),
        count_distinct("session_id").alias("n_sessions"),
        count_if("resolved").alias("n_resolved"),
    )
    partners = (
        name_mentions.filter(col("partner").isNotNull())
        .groupBy("typed_name", col("partner").alias("top_partner"))
        .agg(count("*").alias("partner_requests"))
    )
    top_partners = get_first_per_group(
        partners, ["typed_name"], [desc("partner_requests"), "top_partner"]
    )
    return totals.join(top_partners, "typed_name", "left").fillna(
        {"partner_requests": 0}
    )
