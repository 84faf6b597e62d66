"""Jobs that parse requests, resolve them against remote catalog responses and compare authors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, length, lit, struct, unix_micros, when

from quillstat.functions import names
from quillstat.library import Library
from quillstat.operators import frequency, ordering, report, requests, responses
from quillstat.operators.joins import lookup_join, salted_join
from quillstat.sources.outputs import Output
from quillstat.sources.scratch import materialize, released, stage

AUTHOR_KEY = ["request_id", "slot"]
REQUESTS_PER_SALT = 16

# A response fetched within this many seconds after a request is still matched to that request.
RESPONSE_WINDOW_SECONDS = 60


def compare_authors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return both authors of every accepted request, each with the profile of their book.

    Writes ``comparisons`` and ``refused_requests``. Only requested books are profiled, and each is
    profiled once regardless of how many requests reference it.
    """
    library = Library(spark, data_dir)
    with released(spark), Output(spark, output_dir).commit() as version:
        outcomes, texts = library.outcomes_and_texts()
        authors = requests.get_accepted_authors(outcomes)
        comparisons = lookup_join(
            authors,
            library.text_profiles(_filter_texts_by_authors(texts, authors)),
            "text_url",
        )
        tables = {
            "comparisons": comparisons,
            "refused_requests": requests.get_rejected_requests(outcomes),
        }
        return version.write_all(tables)["comparisons"]


def comparison_report(
    spark: SparkSession,
    data_dir: str,
    *,
    request: str | None = None,
    ignore_case: bool = False,
) -> DataFrame:
    """Build the full report, including word lists, for both authors of every accepted request.

    Each row includes the author, coverage and book title. A rejected request gets one row in the
    ``refused`` section, with the reason as its label. If ``request`` is set, for example to
    ``"ann reed, bo ng"``, it is processed instead of the logged requests.
    """
    library = Library(spark, data_dir).asked(request, ignore_case)
    outcomes, texts = library.outcomes_and_texts()
    author_name = concat_ws(" ", "first_name", "last_name").alias("author_name")
    book_cols = "coverage", "title", "text_url"
    authors = requests.get_accepted_authors(outcomes).select(
        *AUTHOR_KEY, author_name, *book_cols
    )

    passages = library.passages(_filter_texts_by_authors(texts, authors))
    counts = stage(library.count_words(passages, "text_url", keep_empty=True))
    profiles = frequency.compute_profiles(counts, ["text_url"])
    report_lines = report.build_report_lines(counts.dropna(), profiles, ["text_url"])
    accepted = salted_join(
        authors, report_lines, "text_url", "request_id", REQUESTS_PER_SALT
    )
    accepted = accepted.select(*authors.columns, *report_lines.columns[1:])

    reasons = requests.build_messages(outcomes).filter(
        col("message").isin(*requests.REJECTION_REASONS)
    )
    rejection_cols = {
        "section": lit("refused"),
        "rank": lit(1),
        "label": col("message"),
    }
    rejected = reasons.withColumns(rejection_cols).drop("message", "message_no")
    return accepted.unionByName(rejected, allowMissingColumns=True)


def request_answers(
    spark: SparkSession,
    data_dir: str,
    *,
    request: str | None = None,
    ignore_case: bool = False,
) -> DataFrame:
    """Return each request's status messages: malformed input, author not found or selected book.

    If ``request`` is set, it is processed instead of the logged requests.
    """
    library = Library(spark, data_dir).asked(request, ignore_case)
    return requests.build_messages(library.request_outcomes())


def author_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the selected book for each author of every accepted request.

    Writes each selected book once to ``texts``, and the author-to-text mapping to ``author_texts``.
    """
    outcomes, texts = Library(spark, data_dir).outcomes_and_texts()
    authors = requests.get_accepted_authors(outcomes)
    selected_texts = _filter_texts_by_authors(texts, authors).withColumn(
        "n_chars", length("text").cast("long")
    )
    with Output(spark, output_dir).commit() as version:
        texts = version.write("texts", selected_texts).select(
            "text_url", "download_id", "n_chars"
        )
        return version.write("author_texts", lookup_join(authors, texts, "text_url"))


def parse_author_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the two author names from each request of the form ``first last, first last``.

    Writes the names to ``authors``, and all other requests with their text to ``malformed_requests``.
    """
    parsed = materialize(Library(spark, data_dir).parsed_requests())
    malformed = parsed.filter(col("name_1").isNull()).drop("name_1", "name_2")
    with Output(spark, output_dir).commit() as version:
        version.write("malformed_requests", malformed)
        return version.write(
            "authors",
            requests.explode_slots(parsed, "name").select(*AUTHOR_KEY, "name.*"),
        )


def validate_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the top hit is a usable book, for both search tiers of each requested author."""
    library = Library(spark, data_dir)
    searches = requests.explode_search_tiers(library.requested_authors())
    is_valid = responses.is_valid_hit(col("hit"), col("name")).alias("valid")
    return lookup_join(
        searches, library.latest_answers(), "search_text", "left"
    ).select(
        *AUTHOR_KEY, "tier", "response_id", "hit.author_name", "hit.text_url", is_valid
    )


def unresolved_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested authors with no matching book and the reason the name-only search failed."""
    library = Library(spark, data_dir)
    latest_responses = materialize(library.latest_answers())
    unresolved = lookup_join(
        library.requested_authors(),
        responses.author_directory(latest_responses),
        "name",
        "left_anti",
    )
    searches = unresolved.withColumn("search_text", names.full_name(col("name")))
    reason = (
        when(col("response_id").isNull(), "no_response")
        .when(col("hit").isNull(), "no_hits")
        .when(~col("hit.name").eqNullSafe(col("name")), "other_author")
        .otherwise("no_text_url")
    )
    search_results = lookup_join(searches, latest_responses, "search_text", "left")
    return search_results.select(*AUTHOR_KEY, "name.*", reason.alias("reason"))


def request_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's first accepted request and the failed attempts before it."""
    return requests.summarize_sessions(
        materialize(Library(spark, data_dir).request_outcomes())
    )


def author_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each name's request count, how often it resolves, and its most co-requested name."""
    library = Library(spark, data_dir)
    author_lookup = responses.author_directory(library.latest_answers())
    mentions = requests.extract_name_mentions(
        requests.with_books(library.parsed_requests(), author_lookup)
    )
    return requests.aggregate_author_demand(materialize(mentions))


def requests_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each requested author's book as of the request time with the current match."""
    library = Library(spark, data_dir)
    first_hits = materialize(responses.extract_first_hits(library.decoded_responses()))
    history = first_hits.withColumns(
        {"moment": unix_micros("fetched_at"), "answer": struct("response_id", "hit")}
    )
    cutoff = unix_micros("requested_at") + RESPONSE_WINDOW_SECONDS * 1_000_000
    searches = requests.explode_search_tiers(library.requested_authors()).withColumn(
        "moment", cutoff
    )
    search_results = ordering.as_of_join(
        searches, history, "search_text", "moment", "response_id", "answer"
    )

    is_valid = responses.is_valid_hit(col("answer.hit"), col("name"))
    candidate = when(
        is_valid, struct("tier", "answer.response_id", "answer.hit.text_url")
    )
    as_of_matches = search_results.groupBy(*AUTHOR_KEY, "name").agg(
        F.min(candidate).alias("then")
    )
    current_matches = responses.author_directory(responses.latest_answers(first_hits))
    return lookup_join(
        as_of_matches, current_matches.select("name", "text_url"), "name", "left"
    ).select(
        *AUTHOR_KEY,
        names.coverage_for_tier(col("then.tier")).alias("coverage"),
        "then.response_id",
        "then.text_url",
        col("text_url").alias("current_url"),
        (~col("then.text_url").eqNullSafe(col("text_url"))).alias("changed"),
    )


def _filter_texts_by_authors(texts: DataFrame, authors: DataFrame) -> DataFrame:
    return texts.join(authors.select("text_url").distinct(), "text_url")
