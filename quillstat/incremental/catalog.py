"""A book catalog updated incrementally from search responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, struct, when

from quillstat.incremental.store import IncrementalStore
from quillstat.operators import responses
from quillstat.operators.ordering import get_first_per_group
from quillstat.sources.outputs import KeyedTable, Output, Version
from quillstat.sources.scratch import stage

ENTRY_COLUMNS = ("title", "author_name", "text_url")
VERSION_COLUMNS = ("fetched_at", "response_id", "result_no")
VERSION_TYPE = "STRUCT<fetched_at: TIMESTAMP, response_id: BIGINT, result_no: INT>"


def _to_stored_schema(books: DataFrame) -> DataFrame:
    """Select each book's entry and merge outcome, followed by the metadata for later merges."""
    outcome = (
        when(col("first_entry").isNull(), "inserted")
        .when(col("first_entry") == struct(*ENTRY_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    seen_at = col("sighting.fetched_at").alias("seen_at")
    return books.select(
        "book_id",
        *ENTRY_COLUMNS,
        seen_at,
        outcome.alias("outcome"),
        "first_entry",
        "sighting"
    )


class CatalogStore(IncrementalStore):
    """Stores each book's title, author and text URL from the latest response that listed it."""

    identity = ("response_id", "search_text", "fetched_at", "http_status")

    def __init__(self, output: Output, seed_books: DataFrame) -> None:
        """Open the store, initializing it from ``seed_books`` if it has no commits."""
        super().__init__(output)
        seed_metadata = {
            "first_entry": struct(*ENTRY_COLUMNS),
            "sighting": lit(None).cast(VERSION_TYPE),
        }
        seed_rows = _to_stored_schema(seed_books.withColumns(seed_metadata))
        self.table = KeyedTable(output, "catalog", seed_rows.schema, ["book_id"])
        if output.last() is None:
            with output.commit("start") as version:
                self.table.upsert(version, seed_rows)

    def read(self) -> DataFrame:
        """Return each book's entry, last-seen time and outcome relative to the seed catalog."""
        return self.table.read().drop("first_entry", "sighting")

    def _apply(self, version: Version, batch: DataFrame) -> None:
        incoming = responses.explode_listed_books(responses.decode(batch)).dropna(
            subset="book_id"
        )
        latest = stage(
            get_first_per_group(
                incoming, ["book_id"], [desc(column) for column in VERSION_COLUMNS]
            )
        )
        existing = self.table.read(near=latest).select(
            "book_id", "first_entry", "sighting"
        )
        row_version = struct(*VERSION_COLUMNS)
        is_newer = col("sighting").isNull() | (row_version > col("sighting"))
        updates = latest.join(existing, "book_id", "left").filter(is_newer)
        self.table.upsert(
            version, _to_stored_schema(updates.withColumn("sighting", row_version))
        )
