"""Data access layer that exposes a directory of input tables to jobs as cleaned DataFrames."""

from collections import defaultdict
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower

from quillstat.operators import catalog, downloads, feed, frequency, requests, responses
from quillstat.operators.joins import lookup_join, prefilter_by_keys
from quillstat.operators.tokenizer import Tokenizer
from quillstat.session import create_sized_session
from quillstat.sources import files
from quillstat.sources.scratch import materialize, stage
from quillstat.sources.tables import Tables

DEFAULT_LANGUAGE = "en"

# Stop word lists are embedded in the query plan, so limit how many rows are collected.
MAX_STOP_WORDS = 100_000


class Library:
    """Views over the tables in ``data_dir``, evaluated lazily unless noted otherwise."""

    def __init__(
        self, spark: SparkSession, data_dir: str, **overrides: DataFrame
    ) -> None:
        self.tables = Tables(spark, data_dir, overrides)

    def sized_for(self, table: str) -> "Library":
        """Return a copy whose session is tuned to the size of ``table`` to keep tasks small."""
        spark = self.tables.spark
        session = create_sized_session(
            spark, files.size_in_bytes(spark, self.tables.path(table))
        )
        return Library(session, self.tables.folder, **self.tables.replaced)

    def with_tables(self, **overrides: DataFrame) -> "Library":
        """Return a copy with the named tables overridden by the given DataFrames."""
        return Library(
            self.tables.spark, self.tables.folder, **self.tables.replaced | overrides
        )

    def asked(self, request: str | None = None, ignore_case: bool = False) -> "Library":
        """Return a copy scoped to one raw ``request``, or to all logged requests if it is None.

        A single request yields four searches and at most two URLs, which are pushed down as scan
        filters. With ``ignore_case``, requests are lowercased before parsing.
        """
        if request is None:
            raw_requests = self.tables.read("author_requests")
        else:
            raw_requests = (
                self.tables.spark.range(1)
                .toDF("request_id")
                .withColumn("raw", lit(request))
            )
        if ignore_case:
            raw_requests = raw_requests.withColumn("raw", lower("raw"))
        library = self.with_tables(author_requests=raw_requests)
        if request is None:
            return library
        searches = requests.explode_search_tiers(library.requested_authors())
        library = library._narrowed("catalog_responses", "search_text", searches)
        books = responses.author_directory(library.latest_answers())
        return library._narrowed("book_downloads", "text_url", books)

    def _narrowed(self, table: str, column: str, filter_keys: DataFrame) -> "Library":
        values = [value for (value,) in filter_keys.select(column).collect()]
        filtered = self.tables.read(table).filter(col(column).isin(values))
        return self.with_tables(**{table: filtered})

    @cached_property
    def stop_lists(self) -> dict[str, set[str]]:
        """Stop words keyed by language."""
        table = self.tables.read("stop_words")
        rows = table.take(MAX_STOP_WORDS + 1)
        if len(rows) > MAX_STOP_WORDS:
            rows = table.distinct().take(MAX_STOP_WORDS + 1)
        if len(rows) > MAX_STOP_WORDS:
            raise ValueError(
                f"stop_words may have at most {MAX_STOP_WORDS} different rows"
            )
        words_by_lang = defaultdict(set)
        for row in rows:
            words_by_lang[row.lang].add(row.word)
        return dict(words_by_lang)

    @property
    def stop_words(self) -> set[str]:
        """English stop words, applied to all books unless a job overrides them."""
        return self.stop_lists.get(DEFAULT_LANGUAGE, set())

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The default tokenizer, configured with English stop words."""
        return Tokenizer(self.stop_words)

    def books(self) -> DataFrame:
        """Return the catalog with flattened columns."""
        return catalog.books(self.tables.read("catalog_books"))

    def signed_books(self) -> DataFrame:
        """Return ``book_id, author_name`` for books with a non-null author."""
        return self.books().select("book_id", "author_name").dropna()

    def by_author(
        self, transform: Callable[[DataFrame], DataFrame], how: str = "inner"
    ) -> DataFrame:
        """Apply ``transform`` to the ``lines`` of books with an author (all books for ``left``).

        The lines carry ``author_id``, the author's minimum ``book_id``, as a surrogate key.
        ``author_name`` is joined back at the end to avoid copying it onto every word row.
        """
        book_authors = self.signed_books()
        authors = book_authors.groupBy("author_name").agg(
            F.min("book_id").alias("author_id")
        )
        books = lookup_join(book_authors, authors, "author_name").drop("author_name")
        result = transform(self.lines_with(books, how))
        columns = (
            "author_name" if name == "author_id" else name for name in result.columns
        )
        return lookup_join(result, authors, "author_id").select(*columns)

    def feed_books(self) -> DataFrame:
        """Return the distinct ``book_id`` values in the line feed."""
        return self.tables.read("book_lines").select("book_id").distinct()

    def lines(self) -> DataFrame:
        """Return the deduplicated lines of the feed."""
        return feed.deduplicate_lines(self.tables.read("book_lines"))

    def lines_with(self, books: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``lines`` with a table that has one row per ``book_id``."""
        return feed.lines_with_metadata(self.tables.read("book_lines"), books, how)

    def line_blocks(self) -> DataFrame:
        """Return the feed's lines grouped into blocks, in reading order."""
        return feed.line_blocks(self.tables.read("book_lines"), "value")

    def token_blocks(self, *content_columns: str) -> DataFrame:
        """Return the feed's tokens grouped into blocks, in reading order."""
        book_lines = self.tables.spread(self.tables.read("book_lines"), "book_lines")
        return feed.token_blocks(book_lines, self.tokenizer, *content_columns)

    def count_words(
        self, df: DataFrame, *by: str, keep_empty: bool = False
    ) -> DataFrame:
        """Compute word frequencies for the text in column ``value``."""
        return frequency.word_counts(
            self.tokenizer.words(df, by, keep_empty=keep_empty), by
        )

    def book_counts(self) -> DataFrame:
        """Compute word frequencies for each book in the feed."""
        return self.count_words(self.lines(), "book_id")

    def book_profiles(self, tokenizer: Tokenizer | None = None) -> DataFrame:
        """Compute the profile of each book in the feed."""
        passages = feed.block_passages(self.tables.read("book_lines"))
        return frequency.profile_passages(
            passages, ["book_id"], tokenizer or self.tokenizer
        )

    def current_texts(self, urls: DataFrame | None = None) -> DataFrame:
        """Return the current text of each URL, optionally filtered to ``urls.text_url``."""
        if urls is None:
            return downloads.current_texts(self.tables.read("book_downloads"))
        return self._likely_texts(urls).join(
            urls.select("text_url").distinct(), "text_url"
        )

    def _likely_texts(self, urls: DataFrame) -> DataFrame:
        """Return the current texts prefiltered by ``urls``, possibly with a few false positives."""
        return downloads.current_texts(
            prefilter_by_keys(self.tables.read("book_downloads"), urls, "text_url")
        )

    def passages(self, texts: DataFrame) -> DataFrame:
        """Split downloaded texts into passages and repartition them for tokenization."""
        return self.tables.spread(
            downloads.split_into_passages(texts), "book_downloads"
        )

    def text_profiles(self, texts: DataFrame) -> DataFrame:
        """Compute a profile per URL for the given rows of ``current_texts``."""
        passages = self.passages(texts)
        return frequency.profile_passages(passages, ["text_url"], self.tokenizer)

    def parsed_requests(self) -> DataFrame:
        """Return the deduplicated requests, each with its two parsed names."""
        return requests.parse_requests(self.tables.read("author_requests"))

    def requested_authors(self) -> DataFrame:
        """Return one row per well-formed request and ``slot``, with that slot's ``name``."""
        return requests.explode_slots(self.parsed_requests(), "name")

    def decoded_responses(self) -> DataFrame:
        """Return all catalog responses with their bodies decoded."""
        return responses.decode(self.tables.read("catalog_responses"))

    def latest_answers(self) -> DataFrame:
        """Return the first hit of the latest usable response to each search."""
        return responses.latest_answers(
            responses.extract_first_hits(self.decoded_responses())
        )

    def author_directory(self) -> DataFrame:
        """Return the book that each author name resolves to, with a ``has_text`` flag."""
        latest_downloads = downloads.get_latest_downloads(
            self.tables.read("book_downloads")
        )
        return responses.with_has_text(
            responses.author_directory(self.latest_answers()), latest_downloads
        )

    def request_outcomes(self) -> DataFrame:
        """Return the deduplicated requests, each with its two books and its ``status``."""
        return requests.resolve_outcomes(
            self.parsed_requests(), self.author_directory()
        )

    def outcomes_and_texts(self) -> tuple[DataFrame, DataFrame]:
        """Return ``request_outcomes`` and their candidate texts, scanning the downloads once."""
        directory = stage(responses.author_directory(self.latest_answers()))
        requested_names = self.requested_authors().select("name").distinct()
        texts = stage(self._likely_texts(directory.join(requested_names, "name")))
        directory = responses.with_has_text(directory, texts)
        return (
            stage(requests.resolve_outcomes(self.parsed_requests(), directory)),
            texts,
        )

    def compared_pairs(self) -> DataFrame:
        """Return the compared book pairs, checkpointed because jobs reuse them."""
        return materialize(requests.compared_pairs(self.request_outcomes()))
