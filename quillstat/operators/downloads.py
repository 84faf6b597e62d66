"""Download log transformations: selecting each book's current text and detecting revisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    posexplode,
    posexplode_outer,
    sha2,
    size,
    struct,
    when,
)

from quillstat.functions import text as T
from quillstat.operators.ordering import get_first_per_group, with_previous_non_null
from quillstat.sources.scratch import materialize


def is_successful() -> Column:
    """Check for HTTP 200 and a non-null text, even an empty or truncated one. Never null."""
    return col("http_status").eqNullSafe(200) & col("text").isNotNull()


def recency_key() -> Column:
    """Return the sort key that orders a URL's downloads chronologically."""
    return struct("fetched_at", "download_id")


def get_successful_texts(downloads: DataFrame) -> DataFrame:
    """Return ``text_url, download_id, fetched_at, text`` of successful downloads, without BOMs."""
    text = T.strip_byte_order_marks("text").alias("text")
    return downloads.filter(is_successful()).select(
        "text_url", "download_id", "fetched_at", text
    )


def current_texts(downloads: DataFrame) -> DataFrame:
    """Return each URL's latest successful text. Each task emits only one text per URL."""
    newest_first = [desc("fetched_at"), desc("download_id")]
    return get_first_per_group(
        get_successful_texts(downloads), ["text_url"], newest_first
    )


def get_latest_downloads(downloads: DataFrame) -> DataFrame:
    """Return ``text_url, download_id, fetched_at`` of each URL's latest successful download."""
    return current_texts(downloads).drop("text")


def get_texts_for_downloads(downloads: DataFrame, requested: DataFrame) -> DataFrame:
    """Return the successful texts whose ``download_id`` is in ``requested``."""
    return get_successful_texts(downloads).join(
        requested.select("download_id"), "download_id", "left_semi"
    )


def summarize_fetch_states(downloads: DataFrame) -> DataFrame:
    """Return each URL's ``n_downloads`` and whether its current text ``is_empty`` (null if none)."""
    is_empty = T.strip_byte_order_marks("text") == ""
    outcome = when(is_successful(), struct(recency_key(), is_empty.alias("is_empty")))
    return (
        downloads.select("text_url", outcome.alias("outcome"))
        .groupBy("text_url")
        .agg(
            count("*").alias("n_downloads"),
            F.max("outcome")["is_empty"].alias("is_empty"),
        )
    )


def split_into_lines(texts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode ``text`` into one row per line, with ``by``, ``line_no`` (1-based) and ``value``."""
    lines = texts.select(*by, posexplode(T.lines("text")).alias("at", "value"))
    return lines.select(*by, (col("at") + 1).cast("long").alias("line_no"), "value")


def split_into_passages(texts: DataFrame) -> DataFrame:
    """Replace column ``text`` with one or more rows of ``is_whole``, ``passage_no`` and ``value``.

    Passages yield the same tokens as the full text, but tokenize independently and in less memory.
    """
    split_texts = texts.withColumn("text", T.passages(col("text")))
    passages = posexplode_outer("text").alias("passage_no", "value")
    return (
        split_texts.withColumn("is_whole", size("text") == 1)
        .select("*", passages)
        .drop("text")
    )


def get_revision_texts(downloads: DataFrame) -> DataFrame:
    """Return an old and a new row for each successful download that changed its URL's text.

    Both have ``download_id``, ``previous_id`` and ``text_url``; ``is_new`` marks which ``text`` the
    row holds. Only digests, not full texts, go through the sort, and duplicates are not reread.
    """
    texts = get_successful_texts(downloads)
    version = struct("download_id", sha2("text", 256).alias("digest")).alias("edition")
    versions = materialize(
        texts.select("text_url", "fetched_at", "download_id", version)
    )
    lagged = with_previous_non_null(
        versions, ["text_url"], ["fetched_at", "download_id"], "edition", "old"
    )
    revisions = lagged.filter(col("edition.digest") != col("old.digest")).select(
        "download_id",
        col("old.download_id").alias("previous_id"),
        "text_url",
        explode(array("old.download_id", "download_id")).alias("source_id"),
    )
    joined = revisions.join(
        texts.select(col("download_id").alias("source_id"), "text"), "source_id"
    )
    return joined.withColumn("is_new", col("source_id") == col("download_id")).drop(
        "source_id"
    )
