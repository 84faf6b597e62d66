"""TextRank (Mihalcea and Tarau, 2004): PageRank on a book's word adjacency graph.

Each book has its own graph. Books within the size limit are shuffled once and scored in memory.
Graphs of longer books stay distributed and need one join and aggregation per iteration. Both
implementations produce the same scores.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    octet_length,
    sort_array,
    struct,
)

from quillstat.operators import feed
from quillstat.operators.joins import repartition_for_fan_out, lookup_join
from quillstat.operators.portions import split_batches
from quillstat.sources.scratch import materialize, ship_library, stage

ITERATIONS = 10
DAMPING = 0.85
BASE_SCORE = 0.15

MAX_BYTES_IN_TASK = 16 * 1024 * 1024

# Target token count for each batch of books scored together in memory.
PORTION_TOKENS = 2**17


def find_long_books(
    book_lines: DataFrame, max_bytes: int = MAX_BYTES_IN_TASK
) -> DataFrame:
    """Return the ``book_id`` of each book in ``book_lines`` that is too large for a single task."""
    sizes = book_lines.groupBy("book_id").agg(
        F.sum(octet_length("value")).alias("n_bytes")
    )
    return stage(sizes.filter(col("n_bytes") > max_bytes).select("book_id"))


def compute_word_scores(blocks: DataFrame, long_books: DataFrame) -> DataFrame:
    """Return ``book_id, words, score`` per distinct token of each book in ``feed.token_blocks``."""
    blocks = blocks.select(*feed.BLOCK_KEY, "tokens")
    if long_books.isEmpty():
        return _compute_scores_in_task(blocks)
    blocks = materialize(blocks)
    short_scores = _compute_scores_in_task(
        lookup_join(blocks, long_books, "book_id", "left_anti")
    )
    long_scores = _compute_scores_distributed(
        lookup_join(blocks, long_books, "book_id", "left_semi")
    )
    return short_scores.unionByName(long_scores)


def _compute_scores_in_task(blocks: DataFrame) -> DataFrame:
    ship_library(blocks.sparkSession)
    tokens_per_batch = PORTION_TOKENS

    def score_books(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score each batch of books as a single graph with no edges between books."""
        for books in split_batches(batches, "tokens", tokens_per_batch):
            encoded = pc.list_flatten(books["tokens"]).dictionary_encode()
            word_indices = encoded.indices.to_numpy()
            n_words = len(encoded.dictionary)
            book_indices = pc.list_parent_indices(books["tokens"]).to_numpy()
            nodes, node_ids = np.unique(
                book_indices * n_words + word_indices, return_inverse=True
            )

            is_edge = (book_indices[:-1] == book_indices[1:]) & (
                node_ids[:-1] != node_ids[1:]
            )
            left = node_ids[:-1][is_edge]
            right = node_ids[1:][is_edge]
            source = np.concatenate([left, right])
            target = np.concatenate([right, left])
            strength = np.maximum(np.bincount(source, minlength=len(nodes)), 1)
            score = np.ones(len(nodes))
            for _ in range(ITERATIONS):
                inflow = np.bincount(target, (score / strength)[source], len(nodes))
                score = BASE_SCORE + DAMPING * inflow

            node_books, node_words = np.divmod(nodes, n_words)
            columns = [
                books["book_id"].take(node_books),
                encoded.dictionary.take(node_words),
                score,
            ]
            yield pa.record_batch(columns, ["book_id", "words", "score"])

    ordered_tokens = sort_array(collect_list(struct("block", "tokens")))["tokens"]
    books = blocks.groupBy("book_id").agg(flatten(ordered_tokens).alias("tokens"))
    return books.mapInArrow(score_books, "book_id BIGINT, words STRING, score DOUBLE")


def _compute_scores_distributed(blocks: DataFrame) -> DataFrame:
    node_key = ["book_id", "words"]
    blocks = materialize(repartition_for_fan_out(blocks, *feed.BLOCK_KEY))
    pairs = feed.word_pairs(blocks).filter(col("first_word") != col("second_word"))
    edges = stage(
        feed.symmetrize_pairs(pairs)
        .groupBy(*node_key, "neighbour")
        .agg(count("*").alias("weight"))
    )
    # Edge weights are symmetric, so a word's incoming weights also sum to its strength.
    strength = F.sum("weight").alias("strength")
    inflow = F.sum(col("score") * col("weight") / col("strength"))
    scores = edges.groupBy(*node_key).agg(strength, lit(1.0).alias("score"))
    for _ in range(ITERATIONS):
        scores = materialize(
            lookup_join(edges, scores, node_key)
            .groupBy("book_id", col("neighbour").alias("words"))
            .agg(strength, (BASE_SCORE + DAMPING * inflow).alias("score"))
        )
    words = blocks.select("book_id", explode("tokens").alias("words")).distinct()
    return words.join(scores.drop("strength"), node_key, "left").fillna(
        {"score": BASE_SCORE}
    )
