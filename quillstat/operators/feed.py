"""Deduplication, blocking and order-dependent operators for the line feed.

Lines are grouped into *blocks*: one row for up to 1024 consecutive line numbers of a book. This
single shuffle deduplicates redelivered lines (mostly map-side), distributes a long book across
many tasks, and colocates adjacent lines so that word counts are partially aggregated before their
own shuffle. Within a block, lines are stored as an array in reading order. Only small summaries,
such as a token count or the last few words, are propagated between blocks.

To bound block size in bytes, a very long line gets its own block and splits the surrounding block
in two. When line order doesn't matter, long lines are bucketed into *bundles* instead.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    get,
    inline,
    inline_outer,
    lead,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    reverse,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from quillstat.operators.joins import lookup_join
from quillstat.operators.tokenizer import Tokenizer

BLOCK_KEY = ["book_id", "block"]
BUNDLE_KEY = [*BLOCK_KEY, "bundle"]
PARTITION_KEY = ["book_id", "home"]
BLOCK_BITS = 10

# A block or bundle holds at most 2**24 bytes of text, unless it consists of a single line.
BYTE_BITS = 24

# Summaries are propagated at two levels: within sections of 2**22 line numbers and across sections.
SECTION_KEY = ["book_id", "section"]
SECTION_BITS = 22


def _with_block(feed: DataFrame) -> DataFrame:
    # Make the key non-nullable so joins don't infer null filters on it. Those filters would be
    # pushed down to only some uses of the feed and prevent shuffle reuse between them.
    block = coalesce(shiftright("line_no", BLOCK_BITS), lit(0))
    return feed.filter(col("book_id").isNotNull()).withColumn("block", block)


def _is_long_line() -> Column:
    return zeroifnull(octet_length("value")) > 2 ** (BYTE_BITS - BLOCK_BITS)


def _group_lines(feed: DataFrame, *content: str) -> DataFrame:
    """Collect sorted, deduplicated ``lines`` per book and ``home`` partition key.

    A long line gets its own key and is recorded in the ``gaps`` of its original block.
    """
    long_line_slots = array(lit(0), pmod("line_no", 2**BLOCK_BITS) + 1)
    slots = when(_is_long_line(), long_line_slots).otherwise(array(lit(0)))
    is_gap = _is_long_line() & (col("place") == 0)
    lines = collect_set(when(~is_gap, struct("line_no", *content)))
    gaps = collect_set(when(is_gap, col("line_no")))
    return (
        _with_block(feed)
        .withColumn("place", explode(slots))
        .withColumn("home", struct("block", "place"))
        .groupBy("book_id", "home")
        .agg(sort_array(lines).alias("lines"), sort_array(gaps).alias("gaps"))
    )


def _split_at_gaps() -> Column:
    """Split ``lines`` into segments at the line numbers in ``gaps``."""

    def segment_before_gap(index: Column) -> Column:
        def is_in_segment(line: Column) -> Column:
            bounds = (
                coalesce(get("gaps", i), line["line_no"]) for i in (index - 1, index)
            )
            return line["line_no"].between(*bounds)

        return F.filter("lines", is_in_segment)

    segments = transform(sequence(lit(0), size("gaps")), segment_before_gap)
    non_empty = F.filter(segments, lambda segment: size(segment) > 0)
    return when(size("gaps") == 0, array("lines")).otherwise(non_empty)


def _build_bundles(feed: DataFrame) -> DataFrame:
    """Collect deduplicated ``lines`` per bundle. Longer lines go in bundles with fewer lines."""
    length_bits = ceil(log2(octet_length("value")))
    n_bundles = F.pow(2, least(length_bits - BYTE_BITS, lit(0)) + BLOCK_BITS).cast(
        "int"
    )
    bundle = zeroifnull(when(_is_long_line(), n_bundles + pmod("line_no", n_bundles)))
    lines = collect_set(struct("line_no", "value")).alias("lines")
    return (
        _with_block(feed).withColumn("bundle", bundle).groupBy(*BUNDLE_KEY).agg(lines)
    )


def _bundle_keys(bundles: DataFrame) -> DataFrame:
    # Referencing the lines makes Spark reuse the bundles' shuffle instead of rescanning for keys.
    return bundles.filter(size("lines") > 0).select(*BUNDLE_KEY)


def _explode_bundles(bundles: DataFrame) -> DataFrame:
    return bundles.select("*", inline_outer("lines")).drop("bundle", "lines")


def _colocated_join(
    df: DataFrame, small_df: DataFrame, key: list[str], how: str = "inner"
) -> DataFrame:
    """Hash join narrow rows to blocks or bundles without reshuffling or sorting the text."""
    return df.join(small_df.hint("shuffle_hash"), key, how)


def _summarize_blocks(blocks: DataFrame, summary: Column) -> DataFrame:
    partition_cols = ["home"] if "home" in blocks.columns else []
    return blocks.select(*BLOCK_KEY, *partition_cols, summary.alias("summary"))


def _join_to_blocks(blocks: DataFrame, per_block: DataFrame) -> DataFrame:
    if "home" not in blocks.columns:
        return _colocated_join(blocks, per_block, BLOCK_KEY)
    # Use a range predicate: an equality would become part of the join key and reshuffle the blocks.
    renamed = per_block.withColumnRenamed("block", "address")
    is_same_block = col("block").between(col("address"), col("address"))
    return (
        _colocated_join(blocks, renamed, PARTITION_KEY)
        .filter(is_same_block)
        .drop("address")
    )


def line_blocks(feed: DataFrame, *content: str) -> DataFrame:
    """Group the feed into ``book_id, block, lines`` rows, with lines deduplicated and sorted.

    Each line holds ``line_no`` and the ``content`` columns. A block's ID is its first line number,
    and ``home`` is its shuffle key.
    """
    segments = _group_lines(feed, *content).select(
        *PARTITION_KEY, explode(_split_at_gaps()).alias("lines")
    )
    return segments.withColumn("block", col("lines")[0]["line_no"])


def token_blocks(feed: DataFrame, tokenizer: Tokenizer, *content: str) -> DataFrame:
    """Return ``line_blocks`` with ``tokens`` per line and per block, dropping lines with no tokens.

    Lines are tokenized before the shuffle, so a plan that uses the blocks twice tokenizes once.
    Each line's tokens are shuffled as a single string.
    """

    def split_line_tokens(line: Column) -> Column:
        return line.withField("tokens", tokenizer.split_tokens(line["tokens"]))

    # The explode blocks filter pushdown, which would tokenize every line a second time.
    lines = feed.withColumn("tokens", explode(array(tokenizer.joined_tokens("value"))))
    unsplit_blocks = line_blocks(lines.filter(col("tokens") != ""), "tokens", *content)
    blocks = unsplit_blocks.withColumn("lines", transform("lines", split_line_tokens))
    return blocks.withColumn("tokens", flatten("lines.tokens"))


def deduplicate_lines(feed: DataFrame) -> DataFrame:
    """Return the distinct lines as ``book_id, block, line_no, value``."""
    return _explode_bundles(_build_bundles(feed))


def join_book_metadata(df: DataFrame, blocks: DataFrame, books: DataFrame) -> DataFrame:
    """Join ``df``, derived from ``blocks``, with a table that has one row per ``book_id``.

    Each book's row is first replicated per block, so a long book doesn't skew the join on the text.
    """
    return _join_to_blocks(
        df, lookup_join(blocks.select(*BLOCK_KEY, "home"), books, "book_id")
    )


def lines_with_metadata(
    feed: DataFrame, books: DataFrame, how: str = "inner"
) -> DataFrame:
    """Deduplicate lines and join them with a table that has one row per ``book_id``."""
    bundles = _build_bundles(feed)
    per_bundle = lookup_join(_bundle_keys(bundles), books, "book_id")
    return _explode_bundles(_colocated_join(bundles, per_bundle, BUNDLE_KEY, how))


def block_passages(feed: DataFrame) -> DataFrame:
    """Concatenate each bundle's lines into one ``value``, in no guaranteed order.

    ``is_whole`` is true if the bundle contains the entire book.
    """
    bundles = _build_bundles(feed)
    min_keys = (F.min(name).alias(name) for name in ("block", "bundle"))
    books = (
        _bundle_keys(bundles)
        .groupBy("book_id")
        .agg(*min_keys, count("*").alias("n_bundles"))
    )
    is_whole = col("n_bundles").eqNullSafe(1).alias("is_whole")
    text = array_join("lines.value", "\n").alias("value")
    return _colocated_join(bundles, books, BUNDLE_KEY, "left").select(
        "book_id", is_whole, text
    )


def line_ranges(feed: DataFrame) -> DataFrame:
    """Return each book's distinct line count and its minimum and maximum line number.

    Line numbers are aggregated into 64-bit masks, so only one row in 64 is shuffled.
    """
    bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod("line_no", 64).cast("int")
    )
    masks = feed.groupBy("book_id", shiftright("line_no", 6)).agg(
        bit_or(bit).alias("seen"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )
    return masks.groupBy("book_id").agg(
        F.sum(bit_count("seen")).alias("n_lines"),
        F.min("first_line").alias("first_line"),
        F.max("last_line").alias("last_line"),
    )


def _propagate_summaries(
    summaries: DataFrame,
    merge: Callable[[Column], Column],
    extend_context: Callable[[WindowSpec, Column], Column],
    nothing: Column,
) -> DataFrame:
    """Add ``around``: each block's context, built from the other summaries in its book.

    ``merge`` reduces an array of consecutive summaries to one. ``extend_context`` combines the
    context outside a window partition with the summaries in a row's frame, and ``nothing`` is the
    empty context. ``extend_context`` runs over the sections of a book and then over the blocks of
    each section, so no task holds all blocks of a long book.
    """
    # All uses of the summaries reuse this shuffle, so they read the blocks only once.
    section = shiftright("block", SECTION_BITS).alias("section")
    entry = struct("block", *summaries.drop(*BLOCK_KEY).columns)
    sorted_entries = sort_array(collect_list(entry)).alias("entries")
    sections = summaries.groupBy("book_id", section).agg(sorted_entries)
    book_window = Window.partitionBy("book_id").orderBy("section")
    merged = sections.withColumn("summary", merge(col("entries.summary")))
    section_contexts = merged.select(
        *SECTION_KEY, extend_context(book_window, nothing).alias("around")
    )
    # An inner join would push a null filter below the shuffle on one side and prevent its reuse.
    joined = _colocated_join(sections, section_contexts, SECTION_KEY, "left")
    entries = joined.select(*SECTION_KEY, inline_outer("entries"), "around")
    section_window = Window.partitionBy(*SECTION_KEY).orderBy("block")
    context = extend_context(section_window, col("around")).alias("around")
    return entries.select(*summaries.columns, context)


def offsets(blocks: DataFrame, amount: Column) -> DataFrame:
    """Return each block's key, ``amount`` and ``offset`` (the sum over its book's prior blocks)."""
    zero = lit(0).cast("long")

    def sum_amounts(amounts: Column) -> Column:
        return aggregate(amounts, zero, lambda acc, x: acc + x)

    def add_prefix_sum(window: WindowSpec, base_offset: Column) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return base_offset + zeroifnull(F.sum("summary").over(preceding))

    propagated = _propagate_summaries(
        _summarize_blocks(blocks, amount), sum_amounts, add_prefix_sum, zero
    )
    return propagated.withColumnsRenamed({"summary": "amount", "around": "offset"})


def with_offset(blocks: DataFrame, amount: Column) -> DataFrame:
    """Add the ``amount`` and ``offset`` columns from ``offsets`` to each block."""
    return _join_to_blocks(blocks, offsets(blocks, amount))


def get_block_contexts(blocks: DataFrame, width: int) -> DataFrame:
    """Return each block's key and up to ``width`` tokens ``before`` and ``after`` it in its book.

    Every block has at least one token, so looking ``width`` blocks in each direction is enough.
    """
    empty = array().cast("array<string>")

    def boundary_tokens(head: Column, tail: Column) -> Column:
        first = F.slice(head, 1, width)
        last = reverse(F.slice(reverse(tail), 1, width))
        return struct(first.alias("head"), last.alias("tail"))

    def merge(summaries: Column) -> Column:
        return boundary_tokens(flatten(summaries["head"]), flatten(summaries["tail"]))

    def add_neighbours(window: WindowSpec, outer_context: Column) -> Column:
        def neighbour_tokens(distance: int, field: str) -> Column:
            return coalesce(lead(f"summary.{field}", distance).over(window), empty)

        following = (
            neighbour_tokens(distance, "head") for distance in range(1, width + 1)
        )
        preceding = (
            neighbour_tokens(distance, "tail") for distance in range(-width, 0)
        )
        return boundary_tokens(
            concat(*following, outer_context["head"]),
            concat(outer_context["tail"], *preceding),
        )

    summaries = _summarize_blocks(blocks, boundary_tokens(col("tokens"), col("tokens")))
    context = _propagate_summaries(
        summaries, merge, add_neighbours, boundary_tokens(empty, empty)
    ).withColumns({"before": col("around.tail"), "after": col("around.head")})
    return context.drop("summary", "around")


def with_context(blocks: DataFrame, width: int) -> DataFrame:
    """Add the ``before`` and ``after`` columns from ``get_block_contexts`` to each block."""
    return _join_to_blocks(blocks, get_block_contexts(blocks, width))


def _is_whole_book() -> Column:
    """Check whether a block contains its entire book, i.e. its context is empty."""
    return size("before") + size("after") == 0


def mark_whole_books(blocks: DataFrame, contexts: DataFrame) -> DataFrame:
    """Add an ``is_whole`` flag for blocks that contain an entire book, based on ``contexts``."""
    whole_books = contexts.filter(_is_whole_book()).select(
        *PARTITION_KEY, lit(True).alias("is_whole")
    )
    return _colocated_join(blocks, whole_books, PARTITION_KEY, "left").fillna(
        {"is_whole": False}
    )


def word_pairs(blocks: DataFrame, width: int = 1, marked: bool = False) -> DataFrame:
    """Return ``book_id, first_word, second_word`` for tokens at most ``width`` positions apart.

    If ``marked`` is set, ``is_whole`` flags rows whose block contains the entire book. For those
    books, ``is_first`` is true for exactly one row per distinct pair.
    """
    sequences = with_context(blocks, width).select(
        "book_id",
        _is_whole_book().alias("is_whole"),
        size("tokens").alias("n_tokens"),
        concat("tokens", "after").alias("run"),
    )

    def pairs_at_distance(distance: int) -> Column:
        second_words = F.slice("run", distance + 1, "n_tokens")
        return arrays_zip(F.slice("run", 1, size(second_words)), second_words)

    def flag_first_occurrence(pair: Column, index: Column) -> Column:
        return pair.withField("is_first", ~pair.eqNullSafe(get("pairs", index - 1)))

    pairs = concat(*map(pairs_at_distance, range(1, width + 1)))
    if not marked:
        return sequences.select(
            "book_id", inline(pairs).alias("first_word", "second_word")
        )
    ordered = when(col("is_whole"), sort_array(pairs)).otherwise(pairs)
    flagged_pairs = inline(transform("pairs", flag_first_occurrence)).alias(
        "first_word", "second_word", "is_first"
    )
    return sequences.withColumn("pairs", ordered).select(
        "book_id", "is_whole", flagged_pairs
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each ``word_pairs`` row in both directions, as ``words`` and ``neighbour``."""
    directions = array(
        struct(col("first_word").alias("words"), col("second_word").alias("neighbour")),
        struct(col("second_word").alias("words"), col("first_word").alias("neighbour")),
    )
    return pairs.select("*", inline(directions)).drop("first_word", "second_word")
