"""A persistent inverted index from words to the lines that contain them.

Postings are stored per block of 65,536 line numbers in a book, which bounds row size while most
books fit in one block. They are partitioned by word hash and sorted by word within each file, so
a lookup reads one partition and skips most of it using Parquet statistics.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    lit,
    pmod,
    shiftright,
    sort_array,
)

from quillstat.operators.joins import get_shuffle_partitions, prefilter_by_keys
from quillstat.operators.tokenizer import Tokenizer
from quillstat.sources.outputs import Output

TABLE = "word_index"
BUCKETS = 32
BLOCK_BITS = 16


def _bucket(word: Column) -> Column:
    return pmod(F.hash(word), BUCKETS)


def write_postings(lines: DataFrame, tokenizer: Tokenizer, output: Output) -> DataFrame:
    """Index the lines of the feed and return the stored postings.

    Each occurrence is shuffled once, to the task that aggregates its posting and writes its file.
    """
    files_per_bucket = math.ceil(get_shuffle_partitions(lines) / BUCKETS)
    bucket = _bucket(col("words"))
    block = shiftright("line_no", BLOCK_BITS)
    file_id = bucket * files_per_bucket + pmod(
        F.hash("book_id", block, "words"), files_per_bucket
    )
    occurrences = tokenizer.words(lines, ["book_id", "line_no"]).withColumn(
        "file", file_id
    )
    postings = (
        occurrences.repartitionById(BUCKETS * files_per_bucket, "file")
        .groupBy("file", "book_id", block.alias("block"), "words")
        .agg(
            count("*").alias("count"),
            sort_array(collect_set("line_no")).alias("line_nos"),
        )
    )
    bucketed_postings = postings.drop("file").withColumn("bucket", bucket)
    sorted_postings = bucketed_postings.sortWithinPartitions(
        "bucket", "words", "book_id"
    )
    return output.publish(TABLE, sorted_postings, partition_by=["bucket"])


def entries(postings: DataFrame) -> DataFrame:
    """Merge postings into one ``words, book_id, count, line_nos`` row per word and book.

    Postings of books that fit in the first block are already complete and are not shuffled.
    """
    later_blocks = postings.filter(~col("block").eqNullSafe(0))
    line_nos = flatten(sort_array(collect_list("line_nos")))
    merged = (
        prefilter_by_keys(postings, later_blocks, "book_id")
        .groupBy("words", "book_id")
        .agg(F.sum("count").alias("count"), line_nos.alias("line_nos"))
    )
    return (
        prefilter_by_keys(postings, later_blocks, "book_id", "left_anti")
        .select(*merged.columns)
        .union(merged)
    )


def look_up(output: Output, token: str) -> DataFrame:
    """Return a token's ``entries`` from a stored index. It must match the tokenizer's output."""
    bucket_filter = col("bucket") == _bucket(lit(token))
    return entries(output.read(TABLE).filter(bucket_filter & (col("words") == token)))
