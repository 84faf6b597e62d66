"""Parse stored responses from the remote catalog and build the author directory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    desc,
    flatten,
    forall,
    from_json,
    get,
    inline,
    lit,
    map_values,
    posexplode,
    schema_of_variant,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from quillstat.functions import names
from quillstat.operators.joins import lookup_join
from quillstat.operators.ordering import get_first_per_group

PLAIN_TEXT = "text/plain"

# Text fields are declared as VARIANT and validated after parsing, because Spark would coerce any
# JSON value to text for a field declared as STRING.
BODY_TYPE = """STRUCT<
    count: BIGINT,
    results: ARRAY<STRUCT<
        id: BIGINT,
        title: VARIANT,
        authors: ARRAY<STRUCT<name: VARIANT>>,
        formats: MAP<STRING, VARIANT>>>>"""

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def _is_string_or_null(value: Column) -> Column:
    return coalesce(schema_of_variant(value).isin("STRING", "VOID"), lit(True))


def _has_valid_string_fields(result: Column) -> Column:
    fields = (
        array(result["title"]),
        result["authors"]["name"],
        map_values(result["formats"]),
    )
    return forall(flatten(array_compact(array(*fields))), _is_string_or_null)


def _book_struct(result: Column) -> Column:
    return struct(
        result["id"].alias("book_id"),
        result["title"].cast("string").alias("title"),
        get(result["authors"], 0)["name"].cast("string").alias("author_name"),
        try_element_at(result["formats"], lit(PLAIN_TEXT))
        .cast("string")
        .alias("text_url"),
    )


def decode(responses: DataFrame) -> DataFrame:
    """Parse response bodies, adding ``total_hits``, ``books`` and ``defect`` (null if usable).

    Spark's JSON parser ignores trailing content after the first value. To detect it, each body is
    wrapped in an array with its own hash as a sentinel. The sentinel is parsed as the second
    element only if the body is exactly one JSON value.
    """
    sentinel = xxhash64("body")
    envelope = concat(
        lit('{"items":['),
        "body",
        lit(',{"count":'),
        sentinel.cast("string"),
        lit("}]}"),
    )
    parsed = from_json(
        envelope, f"items ARRAY<{BODY_TYPE}>, unreadable STRING", _STRICT_JSON_OPTIONS
    )
    # The generator blocks predicate pushdown, so downstream filters do not re-parse each body.
    rows = responses.select("*", inline(array(parsed)))

    body = get("items", 0)
    is_well_formed = col("unreadable").isNull() & get("items", 1)["count"].eqNullSafe(
        sentinel
    )
    defect = (
        when(~col("http_status").eqNullSafe(200), "failed_call")
        .when(col("body").isNull(), "no_body")
        .when(~is_well_formed, "malformed_body")
        .when(body["results"].isNull(), "no_results")
        .when(~forall(body["results"], _has_valid_string_fields), "malformed_body")
    )
    return rows.select(
        *responses.columns,
        body["count"].alias("total_hits"),
        transform(body["results"], _book_struct).alias("books"),
        defect.alias("defect"),
    )


def filter_usable_responses(decoded: DataFrame) -> DataFrame:
    """Return the responses whose ``defect`` is null."""
    return decoded.filter(col("defect").isNull())


def explode_listed_books(decoded: DataFrame) -> DataFrame:
    """Explode usable responses into one row per book, with a 1-based ``result_no``."""
    columns = ["response_id", "fetched_at", "total_hits"]
    books = filter_usable_responses(decoded).select(
        *columns, posexplode("books").alias("at", "book")
    )
    return books.select(*columns, (col("at") + 1).alias("result_no"), "book.*")


def extract_first_hits(decoded: DataFrame) -> DataFrame:
    """Return each usable response with its first book as ``hit``; null if ``total_hits`` is 0.

    The hit also gets a ``name`` field holding the only requested name that matches its author.
    """
    first_book = when(~col("total_hits").eqNullSafe(0), get("books", 0))
    hit = col("hit").withField("name", names.catalog_name("hit.author_name"))
    with_hits = filter_usable_responses(decoded).withColumn("hit", first_book)
    return with_hits.select(
        "search_text", "response_id", "fetched_at", hit.alias("hit")
    )


def latest_answers(responses: DataFrame) -> DataFrame:
    """Return ``search_text, response_id, hit`` from the latest response to each search."""
    newest_first = [desc("fetched_at"), desc("response_id")]
    return get_first_per_group(responses, ["search_text"], newest_first).drop(
        "fetched_at"
    )


def is_valid_hit(hit: Column, name: Column) -> Column:
    """Return whether a hit matches the requested author and has a plain-text URL; never null."""
    return hit["name"].eqNullSafe(name) & hit["text_url"].isNotNull()


def author_directory(latest_hits: DataFrame) -> DataFrame:
    """Return ``name, coverage, title, text_url`` for every name that resolves to a book.

    A hit is only valid for its own author's name, so books can be selected from the responses
    alone, once per author instead of once per request.
    """
    candidates = latest_hits.filter(col("hit.text_url").isNotNull()).select(
        "hit.name", "search_text", "hit"
    )
    tier = coalesce(
        *(
            when(col("search_text") == query, tier)
            for tier, query in names.search_queries_by_tier(col("name")).items()
        )
    )
    matches = candidates.withColumn("tier", tier).filter(col("tier").isNotNull())
    best_matches = matches.groupBy("name").agg(
        F.min(struct("tier", "hit")).alias("best")
    )
    coverage = names.coverage_for_tier(col("best.tier")).alias("coverage")
    return best_matches.select("name", coverage, "best.hit.title", "best.hit.text_url")


def with_has_text(directory: DataFrame, texts: DataFrame) -> DataFrame:
    """Add a ``has_text`` flag to each book. ``texts`` must have one row per available URL."""
    available = texts.select("text_url", lit(True).alias("has_text"))
    return lookup_join(directory, available, "text_url", "left").fillna(
        {"has_text": False}
    )
