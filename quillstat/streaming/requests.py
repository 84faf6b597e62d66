"""Tables maintained incrementally from streams of requests, catalog responses and downloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    floor,
    get,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from quillstat.functions import names
from quillstat.functions.numbers import period_start
from quillstat.functions.readability import SCORE_COLUMNS
from quillstat.operators import downloads, requests, responses
from quillstat.sources.outputs import Output, Version
from quillstat.streaming.runner import (
    StreamJob,
    append_rows,
    commit_batches,
    upsert_rows,
)

DEMAND_WINDOW, DEMAND_SLIDE = "6 hours", "1 hour"
MAX_DELAY_SECONDS = 10 * 60


def build_comparisons_job(
    requests_df: DataFrame, scored_directory: DataFrame, output: Output
) -> StreamJob:
    """Build a job that emits each request's ``status`` and, if accepted, its book URLs and scores.

    The lookup runs per micro-batch because a stream-static join cannot handle skew: Spark would not
    split the requests for a very popular author across tasks.
    """

    def resolve_requests(parsed: DataFrame) -> DataFrame:
        book_cols = (
            when(requests.is_accepted(), col(f"book_{slot}.{name}")).alias(
                f"{name}_{slot}"
            )
            for slot in requests.SLOTS
            for name in ("text_url", *SCORE_COLUMNS)
        )
        return requests.resolve_outcomes(parsed, scored_directory).select(
            "request_id", "status", *book_cols
        )

    def append_results(version: Version, batch_df: DataFrame) -> None:
        version.append("answers", resolve_requests(version.write("requests", batch_df)))

    parsed = requests.parse_requests(requests_df).select(
        "request_id", "name_1", "name_2"
    )
    schema = resolve_requests(parsed).schema
    return commit_batches(
        parsed, output, append_results, lambda: output.read_appended("answers", schema)
    )


def author_demand(requests_df: DataFrame, output: Output) -> StreamJob:
    """Build a job that counts requests per normalized author name over sliding windows."""
    normalized_names = array(
        *(names.normalized_name(col(f"name_{slot}")) for slot in requests.SLOTS)
    )
    counts = (
        requests.parse_requests(requests_df)
        .withColumn("typed_name", explode(array_distinct(normalized_names)))
        .filter(col("typed_name").isNotNull())
        .groupBy(window("requested_at", DEMAND_WINDOW, DEMAND_SLIDE), "typed_name")
        .agg(count("*").alias("n_requests"))
        .select(col("window.start").alias("window_start"), "typed_name", "n_requests")
    )
    return upsert_rows(counts, output, "author_demand", ["window_start", "typed_name"])


def build_search_downloads_job(
    responses_df: DataFrame, downloads_df: DataFrame, output: Output
) -> StreamJob:
    """Build a job that joins each response to downloads of its first book in the next ten minutes.

    The join key includes a ten-minute time bucket, and each response is assigned to its own bucket
    and the next. A new row for a hot URL is matched against one bucket, not the URL's full history.
    """

    def to_time_bucket(timestamp: Column) -> Column:
        return period_start(timestamp, MAX_DELAY_SECONDS)

    answered_at = col("answered_at")
    fetched_at = col("fetched_at")
    deadline = timestamp_micros(
        unix_micros(answered_at) + MAX_DELAY_SECONDS * 1_000_000
    )
    bucketed_responses = (
        responses.filter_usable_responses(responses.decode(responses_df))
        .select(
            "response_id",
            fetched_at.alias("answered_at"),
            get("books", 0)["text_url"].alias("text_url"),
        )
        .withColumn(
            "slot",
            explode(array(to_time_bucket(answered_at), to_time_bucket(deadline))),
        )
    )
    bucketed_downloads = downloads_df.select(
        "download_id",
        "text_url",
        fetched_at,
        to_time_bucket(fetched_at).alias("slot"),
        downloads.is_successful().alias("good"),
    )
    delay_ms = floor((unix_micros(fetched_at) - unix_micros(answered_at)) / 1000)
    matched = (
        bucketed_responses.join(bucketed_downloads, ["text_url", "slot"])
        .filter(fetched_at.between(answered_at, deadline))
        .select(
            "response_id", "download_id", "text_url", delay_ms.alias("delay_ms"), "good"
        )
    )
    return append_rows(matched, output, "search_downloads")
