"""Jobs that load remote catalog responses and resolve requests against the local catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, zeroifnull

from quillstat.functions import names
from quillstat.library import Library
from quillstat.operators import catalog, downloads, feed, ordering, responses, spelling
from quillstat.operators.joins import lookup_join
from quillstat.sources.outputs import Output
from quillstat.sources.scratch import materialize

MAX_SUGGESTIONS = 3


def catalog_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per book listed in each stored catalog response.

    Writes ``listed_books``, and ``unusable_responses`` with the rejection reason in ``defect``.
    """
    decoded = Library(spark, data_dir).decoded_responses()
    is_unusable = col("defect").isNotNull()
    decoded = materialize(decoded.withColumn("body", when(is_unusable, col("body"))))
    books = responses.explode_listed_books(decoded).select(
        "response_id",
        "result_no",
        "total_hits",
        "book_id",
        "title",
        "author_name",
        "text_url",
    )
    with Output(spark, output_dir).commit() as version:
        version.write(
            "unusable_responses",
            decoded.filter(is_unusable).drop("total_hits", "books"),
        )
        return version.write("listed_books", books)


def catalog_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all local catalog hits for each requested name, ranked by popularity per tier."""
    hits = _search_requested_authors(Library(spark, data_dir)).select(
        "name.*", "tier", "book_id", "result_rank"
    )
    search_key = ["first_name", "last_name", "tier"]
    ranked = ordering.with_row_number(
        materialize(hits), search_key, catalog.popularity_order(), "hit_no"
    )
    return ranked.select(*search_key, "book_id", "hit_no")


def catalog_first_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most popular local catalog hit for each requested name and tier."""
    top_hits = catalog.get_top_hits(_search_requested_authors(Library(spark, data_dir)))
    return top_hits.select(
        "name.*", "tier", "book_id", "title", "author_name", "text_url"
    )


def resolve_author_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested author to a book in the local catalog, considering top hits only."""
    library = Library(spark, data_dir)
    matches = catalog.select_strict_matches(_search_requested_authors(library))
    coverage = names.coverage_for_tier(col("tier")).alias("coverage")
    return lookup_join(library.requested_authors(), matches, "name", "left").select(
        "request_id", "slot", coverage, "book_id", "title", "text_url"
    )


def resolve_author_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested author to the best-matching local catalog book, ignoring case."""
    library = Library(spark, data_dir)
    authors = library.requested_authors().withColumn(
        "name", names.lowercase_name(col("name"))
    )
    return lookup_join(
        authors, catalog.select_lenient_matches(library.books()), "name", "left"
    ).select(
        "request_id",
        "slot",
        zeroifnull("n_candidates").alias("n_candidates"),
        names.coverage_for_tier(col("tier")).alias("coverage"),
        "book_id",
        "text_url",
    )


def author_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the three closest catalog names within edit distance 2 of each unmatched name."""
    library = Library(spark, data_dir)
    suggestion = names.full_name(names.catalog_name("author_name")).alias("suggestion")
    known = library.books().select(suggestion).dropna().distinct()
    requested = library.requested_authors().select(
        names.normalized_name(col("name")).alias("typed_name")
    )
    unmatched = requested.distinct().join(
        known, col("typed_name") == col("suggestion"), "left_anti"
    )
    matches = spelling.find_fuzzy_matches(unmatched, known)
    top_matches = ordering.top_k(
        matches, ["typed_name"], ["distance", "suggestion"], MAX_SUGGESTIONS
    )
    return top_matches.select("typed_name", "rank", "suggestion", "distance")


def coauthor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group authors connected transitively by co-authorship, as their texts are not independent."""
    return catalog.group_coauthors(Library(spark, data_dir).books())


def catalog_text_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report text availability and line completeness for every known book."""
    library = Library(spark, data_dir)
    catalog_books = library.books().select(
        "book_id", "text_url", lit(True).alias("in_catalog")
    )
    fetch_states = downloads.summarize_fetch_states(
        library.tables.read("book_downloads")
    )
    line_ranges = feed.line_ranges(library.tables.read("book_lines"))
    status = (
        when(col("in_catalog").isNull(), "not_in_catalog")
        .when(col("text_url").isNull(), "no_url")
        .when(col("n_downloads").isNull(), "never_fetched")
        .when(col("is_empty").isNull(), "failed")
        .when(col("is_empty"), "empty")
        .otherwise("ready")
    )
    missing_lines = col("last_line") - col("first_line") - (col("n_lines") - 1)
    return (
        lookup_join(catalog_books, fetch_states, "text_url", "left")
        .join(line_ranges, "book_id", "full")
        .select(
            "book_id",
            "text_url",
            status.alias("status"),
            zeroifnull("n_downloads").alias("n_downloads"),
            zeroifnull("n_lines").alias("n_lines"),
            zeroifnull(missing_lines).alias("missing_lines"),
        )
    )


def _search_requested_authors(library: Library) -> DataFrame:
    return catalog.search(library.requested_authors(), library.books())
