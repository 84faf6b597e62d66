"""Statistics that depend on token order within a book. All read from ``feed.token_blocks``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_repeat,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    posexplode_outer,
    sequence,
    shiftleft,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from quillstat.functions.lengths import token_total_columns
from quillstat.functions.numbers import bucket_number
from quillstat.operators import feed
from quillstat.operators.frequency import with_scores
from quillstat.operators.joins import lookup_join
from quillstat.sources.scratch import materialize


def _steps_in_block(step: int) -> Column:
    """Return the numbers of the ``step``-token buckets that a block spans, per ``feed.offsets``."""
    offset = col("offset")
    return sequence(
        bucket_number(offset + 1, step), bucket_number(offset + col("amount"), step)
    )


def _with_line_index(blocks: DataFrame) -> DataFrame:
    """Add ``line_index``, an array mapping each token in a block to its entry in ``lines``."""
    per_line = transform(
        "lines", lambda line, i: array_repeat(i, F.size(line["tokens"]))
    )
    return blocks.withColumn("line_index", flatten(per_line))


def _line_of(token_index: Column) -> Column:
    return get("lines", get("line_index", token_index))


def compute_growth_curves(blocks: DataFrame, step: int) -> DataFrame:
    """Compute each book's vocabulary size after every ``step`` tokens and at its end.

    A word counts as new in the step where it first occurs. The vocabulary size is the running
    total of new words.
    """
    offset_blocks = feed.with_offset(blocks, F.size("tokens"))
    first_occurrences = (
        offset_blocks.select(
            "book_id", "offset", posexplode_outer("tokens").alias("at", "words")
        )
        .groupBy("book_id", "words")
        .agg(bucket_number(F.min(col("offset") + col("at") + 1), step).alias("step"))
    )
    tokens_read = least(col("step") * step, col("offset") + col("amount"))
    progress = (
        feed.offsets(blocks, F.size("tokens"))
        .withColumn("step", explode(_steps_in_block(step)))
        .select("book_id", "step", tokens_read.alias("reached"))
    )
    steps = materialize(
        first_occurrences.unionByName(progress, allowMissingColumns=True)
        .groupBy("book_id", shiftleft("step", feed.BLOCK_BITS).alias("block"))
        .agg(F.max("reached").alias("tokens_read"), count("words").alias("new_words"))
    )
    distinct_words = (col("offset") + col("new_words")).alias("distinct_words")
    curves = feed.with_offset(steps, col("new_words"))
    return curves.select("book_id", "tokens_read", distinct_words, "new_words")


def compute_segment_profiles(blocks: DataFrame, size: int) -> DataFrame:
    """Compute the line range, totals and scores for each ``size``-token segment of a book."""

    def slice_segment(segment_no: Column) -> Column:
        start = greatest((segment_no - 1) * size - col("offset"), lit(0)).cast("int")
        end = least(segment_no * size - col("offset"), "amount").cast("int")
        return struct(
            segment_no.alias("segment_no"),
            _line_of(start)["line_no"].alias("first_line"),
            _line_of(end - 1)["line_no"].alias("last_line"),
            F.slice("tokens", start + 1, end - start).alias("tokens"),
        )

    segments = (
        _with_line_index(feed.with_offset(blocks, F.size("tokens")))
        .select("book_id", inline(transform(_steps_in_block(size), slice_segment)))
        .groupBy("book_id", "segment_no")
        .agg(
            F.min("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
            flatten(collect_list("tokens")).alias("tokens"),
        )
    )
    distinct_words = F.size(array_distinct("tokens")).cast("long")
    totals = segments.withColumn("lengths", transform("tokens", length)).withColumns(
        token_total_columns("lengths") | {"distinct_words": distinct_words}
    )
    return with_scores(totals.drop("tokens", "lengths"))


def compute_collocation_pmi(blocks: DataFrame, min_count: int) -> DataFrame:
    """Compute pointwise mutual information, in bits, for bigrams seen at least ``min_count`` times.

    Only multi-block books need an extra shuffle to merge their bigram counts across blocks.
    Bigrams from single-block books are aggregated directly into the corpus totals.
    """
    word_columns = ["first_word", "second_word"]
    # One string makes a smaller shuffle key than two. Tokens never contain the tab separator.
    pairs = feed.word_pairs(blocks, marked=True).withColumn(
        "bigram", concat_ws("\t", *word_columns)
    )
    single_block = pairs.filter("is_whole").select(
        "bigram", lit(1).alias("count"), "is_first"
    )
    multi_block = pairs.filter("NOT is_whole").groupBy("bigram", "book_id").count()
    counts = materialize(
        single_block.unionByName(
            multi_block.select("bigram", "count", lit(True).alias("is_first"))
        )
        .groupBy("bigram")
        .agg(F.sum("count").alias("count"), count_if("is_first").alias("n_books"))
    )
    first, second = (substring_index("bigram", "\t", side) for side in (1, -1))
    counts = counts.withColumns({"first_word": first, "second_word": second})
    frequent_bigrams = counts.filter(col("count") >= min_count)
    for column in word_columns:
        marginal_counts = counts.groupBy(column).agg(
            F.sum("count").alias(f"{column}_uses")
        )
        frequent_bigrams = lookup_join(frequent_bigrams, marginal_counts, column)
    total = counts.agg(F.sum("count")).scalar()
    lift = (col("count") / col("first_word_uses")) * (total / col("second_word_uses"))
    return frequent_bigrams.select(
        *word_columns, "count", "n_books", log2(lift).alias("pmi")
    )


def get_keyword_candidates(blocks: DataFrame) -> DataFrame:
    """Return the ``book_id, words`` rows to count when finding each book's most frequent token.

    A single-block book (``is_whole``) emits only its most frequent token, with ties going to the
    first in sort order. Other blocks emit all their tokens.
    """

    def update_mode(acc: Column, index: Column) -> Column:
        # In a sorted array, a word occurs more than n times if it also appears n positions earlier.
        word = get("sorted", index)
        is_more_frequent = word == get("sorted", index - acc["count"])
        new_mode = struct(word.alias("words"), (acc["count"] + 1).alias("count"))
        return when(is_more_frequent, new_mode).otherwise(acc)

    initial = struct(lit(None).cast("string").alias("words"), lit(0).alias("count"))
    mode = aggregate(sequence(lit(0), F.size("sorted") - 1), initial, update_mode)[
        "words"
    ]
    is_whole = col("is_whole")
    candidates = when(is_whole, array(mode)).otherwise(col("tokens"))
    with_sorted_tokens = blocks.withColumn(
        "sorted", when(is_whole, sort_array("tokens"))
    )
    return with_sorted_tokens.select(
        "book_id", explode_outer(candidates).alias("words")
    )


def build_concordance(blocks: DataFrame, width: int) -> DataFrame:
    """Return each occurrence of the keyword in ``words`` with up to ``width`` tokens on each side.

    Expects blocks from ``feed.with_context``.
    """

    def build_occurrence(index: Column) -> Column:
        n_preceding = F.size("before") + index
        n_left = least(n_preceding, lit(width))
        return struct(
            _line_of(index)["line_no"].alias("line_no"),
            get("token_nos", index).alias("token_no"),
            "words",
            array_join(F.slice("run", n_preceding - n_left + 1, n_left), "").alias(
                "left_context"
            ),
            array_join(F.slice("run", n_preceding + 2, width), "").alias(
                "right_context"
            ),
            _line_of(index)["value"].alias("value"),
        )

    token_nos = transform(
        "lines", lambda line: sequence(lit(1), F.size(line["tokens"]))
    )
    indexes = sequence(lit(0), F.size("tokens") - 1)
    match_indexes = F.filter(
        indexes, lambda index: get("tokens", index) == col("words")
    )
    return (
        _with_line_index(blocks)
        .withColumn("token_nos", flatten(token_nos))
        .withColumn("run", concat("before", "tokens", "after"))
        .select("book_id", inline(transform(match_indexes, build_occurrence)))
    )
