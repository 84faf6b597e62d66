"""Jobs that update a stored table incrementally. Reruns resume from the same ``output_dir``."""

from pyspark.sql import DataFrame, SparkSession

from quillstat.incremental.catalog import CatalogStore
from quillstat.incremental.texts import ProfileStore, WordCountStore
from quillstat.library import Library
from quillstat.sources.outputs import Output


def catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the books from all responses into the local catalog, stored in ``catalog``."""
    library = Library(spark, data_dir)
    store = CatalogStore(Output(spark, output_dir), library.books())
    return store.load(library.tables.read("catalog_responses"))


def word_count_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ``word_counts`` to reflect the current texts of all downloaded books."""
    library = Library(spark, data_dir)
    store = WordCountStore(Output(spark, output_dir), library.tokenizer)
    return store.load(library.tables.read("book_downloads"))


def profile_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh ``profiles`` for all downloaded books, computing each profile only once."""
    library = Library(spark, data_dir)
    store = ProfileStore(Output(spark, output_dir), library.tokenizer)
    return store.load(library.tables.read("book_downloads"))
