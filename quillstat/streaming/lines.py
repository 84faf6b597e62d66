"""Tables maintained incrementally from a stream of book lines."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from quillstat.functions.numbers import period_start
from quillstat.operators import frequency
from quillstat.operators.ordering import get_first_per_group, top_k
from quillstat.operators.portions import split_batches
from quillstat.operators.repeats import once
from quillstat.operators.tokenizer import Tokenizer
from quillstat.sources.outputs import KeyedTable, Output, Version
from quillstat.sources.scratch import ship_library
from quillstat.streaming.runner import StreamJob, commit_batches, upsert_rows

DAY_SECONDS = 24 * 3600
SESSION_GAP_SECONDS = 30 * 60
PORTION_TOKENS = 2**20

COUNT_SCHEMA = "book_id BIGINT, words STRING, count BIGINT"
PROFILE_SCHEMA = f"book_id BIGINT, n_lines BIGINT, last_read_at TIMESTAMP, {frequency.PROFILE_SCHEMA}"
DAILY_TOP_WORDS_SCHEMA = "day_start TIMESTAMP, rank INT, words STRING, count BIGINT"
DELIVERY_SCHEMA = (
    "book_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, n_lines BIGINT, "
    "first_line BIGINT, last_line BIGINT, has_holes BOOLEAN"
)


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    return once(lines, ["book_id", "line_no"])


def word_counts(lines: DataFrame, tokenizer: Tokenizer, output: Output) -> StreamJob:
    """Build a job that maintains per-book word counts.

    Each micro-batch adds the counts of its new lines to the table, avoiding per-word stream state.
    """
    table = KeyedTable(
        output, "word_counts", COUNT_SCHEMA, ["book_id", "words"], summed=True
    )

    def upsert_counts(version: Version, new_lines: DataFrame) -> None:
        words = tokenizer.words(new_lines, ["book_id"])
        table.upsert(version, frequency.word_counts(words, ["book_id"]))

    new_lines = _deduplicate_lines(lines.select("book_id", "line_no", "value"))
    return commit_batches(new_lines, output, upsert_counts, table.read)


def first_uses(lines: DataFrame, tokenizer: Tokenizer, output: Output) -> StreamJob:
    """Build a job that tracks each word's first occurrence.

    Duplicate lines cannot change a minimum, so no deduplication state is needed.
    """
    occurrence = struct(col("read_at").alias("first_read_at"), "book_id", "line_no")
    words = _preaggregate_first_occurrences(lines, tokenizer)
    earliest = (
        words.groupBy("words")
        .agg(F.min(occurrence).alias("place"))
        .select("words", "place.*")
    )
    return upsert_rows(earliest, output, "first_uses", ["words"])


def _preaggregate_first_occurrences(
    lines: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Return each word's first occurrence within each chunk of lines.

    Spark uses sort-based aggregation for the minimum of a struct, so avoid one input row per token.
    """
    ship_library(lines.sparkSession)
    occurrence_cols = ["read_at", "book_id", "line_no"]
    chunk_size = PORTION_TOKENS
    sort_keys = [(name, "ascending") for name in occurrence_cols]

    def find_first_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "tokens", chunk_size):
            sorted_chunk = chunk.sort_by(sort_keys, null_placement="at_start")
            encoded = sorted_chunk["tokens"].flatten().dictionary_encode()
            first_indices = np.unique(encoded.indices.to_numpy(), return_index=True)[1]
            line_indices = pc.list_parent_indices(sorted_chunk["tokens"]).take(
                first_indices
            )
            yield sorted_chunk.select(occurrence_cols).take(line_indices).append_column(
                "words", encoded.dictionary
            )

    tokenized = lines.select(
        *occurrence_cols, tokenizer.tokens("value").alias("tokens")
    )
    return tokenized.mapInArrow(
        find_first_occurrences, tokenizer.words(lines, occurrence_cols).schema
    )


def build_daily_top_words_job(
    lines: DataFrame, tokenizer: Tokenizer, output: Output
) -> StreamJob:
    """Build a job that maintains the most frequent words per UTC day.

    Counts only increase, so a word can enter the top k only in a batch that updates its count. Each
    day is therefore re-ranked from its stored top k and updated counts, not its full vocabulary.
    """
    table = KeyedTable(output, "daily_top_words", DAILY_TOP_WORDS_SCHEMA, ["day_start"])

    def get_top_words(counts: DataFrame) -> DataFrame:
        return top_k(
            counts, ["day_start"], frequency.frequency_order(), frequency.WORD_LIST_SIZE
        )

    def upsert_top_words(version: Version, updated_counts: DataFrame) -> None:
        candidates = version.write("risers", get_top_words(updated_counts))
        existing = table.read(near=candidates).join(
            candidates, "day_start", "left_semi"
        )
        latest_counts = get_first_per_group(
            existing.unionByName(candidates), ["day_start", "words"], [desc("count")]
        )
        table.upsert(version, get_top_words(latest_counts))

    lines_with_day = _deduplicate_lines(lines).withColumn(
        "day_start", period_start("read_at", DAY_SECONDS)
    )
    counts = frequency.word_counts(
        tokenizer.words(lines_with_day, ["day_start"]), ["day_start"]
    )
    return commit_batches(counts, output, upsert_top_words, table.read)


def profiles(lines: DataFrame, tokenizer: Tokenizer, output: Output) -> StreamJob:
    """Build a job that maintains each book's profile, line count and latest read time.

    All totals are additive: a new line increments the token totals, and a word not yet seen in its
    book increments the distinct word count. A batch never has to reload a book's vocabulary.
    """
    table = KeyedTable(output, "profiles", PROFILE_SCHEMA, ["book_id"])

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return frequency.sum_token_totals(
            df,
            ["book_id"],
            F.sum("n_lines").alias("n_lines"),
            F.max("last_read_at").alias("last_read_at"),
            zeroifnull(F.sum("distinct_words")).alias("distinct_words"),
        )

    def upsert_profiles(version: Version, increments: DataFrame) -> None:
        batch_totals = version.write("gains", aggregate_totals(increments))
        existing = table.read(near=batch_totals).join(
            batch_totals, "book_id", "left_semi"
        )
        updated = aggregate_totals(
            existing.select(*batch_totals.columns).unionByName(batch_totals)
        )
        table.upsert(version, frequency.with_scores(updated).select(*existing.columns))

    # Explode each line into one line-level row plus one row per distinct word. Both row types share
    # a single deduplication step, so each line is tokenized only once.
    entries = array_prepend(array_distinct(coalesce("kept_pieces", array())), lit(None))
    exploded = frequency.with_token_totals(lines, tokenizer).withColumn(
        "word", explode(entries)
    )
    is_line = col("word").isNull()
    line_cols = ("line_no", *frequency.TOKEN_TOTAL_COLUMNS, "read_at")
    # Put book_id last so that consecutive word rows match right up to the bytes of the word itself.
    rows = exploded.select(
        "word", *(when(is_line, col(name)).alias(name) for name in line_cols), "book_id"
    )
    new_rows = once(rows, ["book_id", "line_no", "word"], clustered=True)
    increments = new_rows.withColumnRenamed("read_at", "last_read_at").withColumns(
        {"n_lines": when(is_line, 1), "distinct_words": when(~is_line, 1)}
    )
    return commit_batches(increments, output, upsert_profiles, table.read)


def deliveries(lines: DataFrame, output: Output) -> StreamJob:
    """Build a job that sessionizes each book's lines into deliveries by read time.

    Spark's session windows emit a session only after the watermark has closed it to late rows.
    Instead, each batch is aggregated into spans no longer than the session gap and merged with the
    existing deliveries of the same books, so a late-arriving line can still merge two deliveries.
    """
    table = KeyedTable(output, "deliveries", DELIVERY_SCHEMA, ["book_id"])

    def upsert_deliveries(version: Version, new_lines: DataFrame) -> None:
        line_spans = new_lines.select(
            "book_id",
            period_start("read_at", SESSION_GAP_SECONDS).alias("span"),
            col("read_at").alias("started_at"),
            col("read_at").alias("ended_at"),
            lit(1).alias("n_lines"),
            col("line_no").alias("first_line"),
            col("line_no").alias("last_line"),
        )
        spans = version.write("spans", _merge_spans(line_spans))
        existing = table.read(near=spans).join(spans, "book_id", "left_semi")
        table.upsert(
            version, _merge_spans(_sessionize_spans(existing.unionByName(spans)))
        )

    new_lines = _deduplicate_lines(lines.select("book_id", "line_no", "read_at"))
    return commit_batches(new_lines, output, upsert_deliveries, table.read)


def _sessionize_spans(spans: DataFrame) -> DataFrame:
    """Set ``span`` to a per-book session ID that increments when the session gap is exceeded.

    The window processes at most two rows per book per half hour, regardless of the line count.
    """
    start_micros = unix_micros("started_at")
    book_window = Window.partitionBy("book_id").orderBy(start_micros)
    preceding_window = book_window.rangeBetween(Window.unboundedPreceding, -1)
    gap_micros = start_micros - F.max(unix_micros("ended_at")).over(preceding_window)
    flagged = spans.withColumn("opens", gap_micros > SESSION_GAP_SECONDS * 1_000_000)
    return flagged.withColumn("span", count_if("opens").over(book_window))


def _merge_spans(spans: DataFrame) -> DataFrame:
    merged = spans.groupBy("book_id", "span").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_lines").alias("n_lines"),
        F.min("first_line").alias("first_line"),
        F.max("last_line").alias("last_line"),
    )
    has_missing_lines = col("first_line") + (col("n_lines") - 1) < col("last_line")
    return merged.drop("span").withColumn("has_holes", has_missing_lines)
