"""Input tables, each stored in one shared folder as a ``<name>.parquet`` file or directory."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from quillstat.sources import files

SCHEMAS = {
    "author_requests": "request_id BIGINT, session_id BIGINT, requested_at TIMESTAMP, raw STRING",
    "book_downloads": (
        "download_id BIGINT, text_url STRING, fetched_at TIMESTAMP, http_status INT, text STRING"
    ),
    "book_lines": "book_id BIGINT, line_no BIGINT, value STRING, read_at TIMESTAMP",
    "catalog_books": (
        "book_id BIGINT, result_rank BIGINT, title STRING, "
        "authors ARRAY<STRUCT<name: STRING, birth_year: INT, death_year: INT>>, "
        "subjects ARRAY<STRING>, lang STRING, formats MAP<STRING, STRING>"
    ),
    "catalog_responses": (
        "response_id BIGINT, search_text STRING, fetched_at TIMESTAMP, http_status INT, body STRING"
    ),
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING",
    "pronunciations": "word STRING, variant_no INT, phones ARRAY<STRING>",
    "stop_words": "word STRING, lang STRING",
}

# Maximum Parquet row group size for common writers. Each row group is read by a single task.
ROW_GROUP_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class Tables:
    """Reads a folder's tables with explicit schemas, unless overridden in ``replaced``."""

    spark: SparkSession
    folder: str
    replaced: Mapping[str, DataFrame] = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a table."""
        if name in self.replaced:
            return self.replaced[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Stream a table's existing and new files, about one row group per core per micro-batch."""
        # The file source only accepts a single file if the path is a glob pattern.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(SCHEMAS[name])
        return reader.option(
            "maxBytesPerTrigger", self._cores * ROW_GROUP_BYTES
        ).parquet(pattern)

    def spread(self, df: DataFrame, name: str) -> DataFrame:
        """Repartition ``df`` across all cores if its table is too small for a row group per core.

        Larger tables keep their partitioning to avoid a shuffle.
        """
        if (
            files.size_in_bytes(self.spark, self.path(name))
            >= self._cores * ROW_GROUP_BYTES
        ):
            return df
        return df.repartition(self._cores)

    @property
    def _cores(self) -> int:
        return self.spark.sparkContext.defaultParallelism
