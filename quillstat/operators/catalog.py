"""Book metadata and author search over the local copy of the catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_size,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    lit,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from quillstat.functions import names
from quillstat.functions.text import extract_search_terms
from quillstat.operators.components import connected_components
from quillstat.operators.joins import lookup_join
from quillstat.operators.ordering import get_first_per_group
from quillstat.operators.responses import PLAIN_TEXT
from quillstat.sources.scratch import materialize


def popularity_order() -> list[Column]:
    """Return the sort order in which the catalog lists its books."""
    return [asc_nulls_last("result_rank"), asc("book_id")]


def books(catalog: DataFrame) -> DataFrame:
    """Flatten the catalog, taking each book's author name and birth year from its first author."""
    first_author = get("authors", 0)
    return catalog.select(
        "book_id",
        "result_rank",
        "title",
        "lang",
        first_author["name"].alias("author_name"),
        first_author["birth_year"].alias("birth_year"),
        array_distinct(array_compact("authors.name")).alias("author_names"),
        array_distinct(array_compact("subjects")).alias("subjects"),
        try_element_at("formats", lit(PLAIN_TEXT)).alias("text_url"),
    )


def _contains_all(terms: Column, required_terms: Column) -> Column:
    return array_size(array_except(required_terms, terms)).eqNullSafe(0)


def _mentions_complete_works(terms: Column) -> Column:
    return _contains_all(terms, lit(names.COMPLETE_WORKS.split()))


def search(authors: DataFrame, catalog_books: DataFrame) -> DataFrame:
    """Return the hits in both tiers for each distinct ``name``: books matching all of its terms.

    Each query is joined to the books on its rarest term, and the candidates are filtered by the
    remaining terms. This avoids a many-to-many join explosion on common first names.
    """
    indexed = catalog_books.select(
        "book_id",
        "result_rank",
        "title",
        "author_name",
        "text_url",
        extract_search_terms(concat_ws(" ", "title", "author_name")).alias("terms"),
    )
    postings = indexed.select("book_id", explode_outer("terms").alias("term"))
    term_counts = postings.groupBy("term").count()

    query_terms = extract_search_terms(names.full_name(col("name")))
    name_terms = (
        authors.select("name")
        .distinct()
        .select("name", explode(query_terms).alias("term"))
    )
    rarest_terms = (
        lookup_join(name_terms, term_counts, "term", "left")
        .groupBy("name")
        .agg(F.min(struct(zeroifnull("count"), "term"))["term"].alias("term"))
        .withColumn("wanted", query_terms)
    )
    candidates = lookup_join(
        lookup_join(rarest_terms, postings, "term"), indexed, "book_id"
    )
    tiers = when(
        _mentions_complete_works(col("terms")),
        lit([names.COMPLETE_TIER, names.PARTIAL_TIER]),
    ).otherwise(lit([names.PARTIAL_TIER]))
    hits = candidates.filter(_contains_all(col("terms"), col("wanted")))
    return hits.withColumn("tier", explode(tiers)).drop("term", "terms", "wanted")


def get_top_hits(hits: DataFrame) -> DataFrame:
    """Return the most popular hit for each name and tier."""
    return get_first_per_group(hits, ["name", "tier"], popularity_order())


def select_strict_matches(hits: DataFrame) -> DataFrame:
    """Return each name's first top hit, in tier order, that matches the author and has a text URL."""
    is_valid = (
        names.matches_author("author_name", col("name")) & col("text_url").isNotNull()
    )
    return get_first_per_group(get_top_hits(hits).filter(is_valid), ["name"], ["tier"])


def select_lenient_matches(catalog_books: DataFrame) -> DataFrame:
    """Return the top-ranked authored or co-authored book with a text URL per lower-case ``name``."""
    tier = when(
        _mentions_complete_works(extract_search_terms("title")), names.COMPLETE_TIER
    )
    author_names = array_distinct(
        array_compact(transform("author_names", names.catalog_name))
    )
    sort_key = struct(
        tier.otherwise(names.PARTIAL_TIER).alias("tier"),
        col("result_rank").isNull(),
        "result_rank",
        "book_id",
        "text_url",
    )
    return (
        catalog_books.filter(col("text_url").isNotNull())
        .withColumn("book", sort_key)
        .select("book", explode(author_names).alias("name"))
        .groupBy("name")
        .agg(count("*").alias("n_candidates"), F.min("book").alias("book"))
        .select("name", "n_candidates", "book.tier", "book.book_id", "book.text_url")
    )


def group_coauthors(catalog_books: DataFrame) -> DataFrame:
    """Return each ``author_name`` with the name, size and book count of its co-author group.

    Each book adds an edge from its first author to every co-author. This gives the same connected
    components as linking all pairs, and each book is counted once, under its first author.
    """
    edges = catalog_books.select(
        get("author_names", 0).alias("first_author"),
        explode("author_names").alias("node"),
    )
    is_first_author = col("node") == col("first_author")
    authors = edges.groupBy("node").agg(count_if(is_first_author).alias("n_books"))
    members = materialize(
        authors.join(
            connected_components(edges.filter(~is_first_author)), "node", "left"
        ).withColumn("component", coalesce("component", "node"))
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_name"),
        count("*").alias("group_size"),
        F.sum("n_books").alias("group_books"),
    )
    author_components = members.select(col("node").alias("author_name"), "component")
    return lookup_join(author_components, groups, "component").drop("component")
