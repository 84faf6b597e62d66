"""Count-based word vectors: positive pointwise mutual information (PPMI) with truncated SVD.

This finds neighbours about as well as skip-gram training does (Levy, Goldberg and Dagan, 2015), and
needs one aggregation over the text instead of a model that every task updates. The vocabulary stays
in a DataFrame throughout; contexts are hashed, so only a fixed-size matrix is ever decomposed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    lit,
    ln,
    map_from_entries,
    pmod,
    signum,
    size,
    struct,
    transform,
    xxhash64,
)

from quillstat.functions import vectors
from quillstat.operators import feed, matrices
from quillstat.operators.joins import (
    repartition_for_fan_out,
    lookup_join,
    get_shuffle_partitions,
    prefilter_by_keys,
)
from quillstat.operators.portions import serialize_rows, split_batches, unpack
from quillstat.sources.scratch import ship_library, stage

WINDOW = 3
CONTEXT_BUCKETS = 384
DIMENSIONS = 48

# Raising context counts to this power keeps rare contexts from getting the highest weights.
CONTEXT_SMOOTHING = 0.75

# Tokens per batch when generating pairs, and tokens per shard when aggregating them.
PORTION_TOKENS = 2**19
SHARD_TOKENS = 2**19
# Salt each word's pairs across this many shards, by context bucket, to avoid skew.
LANES = 8

# Broadcast the statistics of at most this many frequent words. The rest use a regular join.
BROADCAST_WORDS = 2**22


def common_words(blocks: DataFrame, min_count: int) -> DataFrame:
    """Return the ``words`` that occur at least ``min_count`` times."""
    counts = blocks.select(explode("tokens").alias("words")).groupBy("words").count()
    return stage(counts.filter(col("count") >= min_count).select("words"))


def count_co_occurrences(blocks: DataFrame) -> DataFrame:
    """Count co-occurrences of distinct words within ``WINDOW`` tokens, including rare words.

    Each token yields several pairs, so they are shuffled as serialized batches instead of as rows.
    """
    ship_library(blocks.sparkSession)
    n_tokens = blocks.agg(F.sum(size("tokens"))).first()[0] or 0
    n_shards = max(get_shuffle_partitions(blocks), math.ceil(n_tokens / SHARD_TOKENS))
    batch_size = PORTION_TOKENS

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "run", batch_size):
            if packs := dict(_pack_pairs(batch, n_shards)):
                yield pa.record_batch(
                    {"shard": list(packs), "pairs": list(packs.values())}
                )

    sequence = concat("tokens", "after")
    sequences = feed.with_context(blocks, WINDOW).select(
        size("tokens").alias("n_tokens"),
        sequence.alias("run"),
        transform(sequence, lambda token: F.hash(token)).alias("hashes"),
    )
    packs = sequences.mapInArrow(
        generate_pairs, "shard long, pairs binary"
    ).repartition(n_shards, "shard")
    schema = "words string, context string, count long"
    return stage(
        packs.groupBy("shard").applyInArrow(_aggregate_shard_counts, schema),
        compression="zstd",
    )


def _pack_pairs(batch: pa.RecordBatch, n_shards: int) -> Iterator[tuple[int, bytes]]:
    """Yield each shard's serialized word pairs, emitting every pair in both directions.

    Only pairs that start within the first ``n_tokens`` of a ``run`` are included. The payload is
    tab-separated text in which each line holds a word followed by its contexts.
    """
    encoded = batch["run"].flatten().dictionary_encode()
    token_ids = encoded.indices.to_numpy().astype(np.int64)
    vocab = encoded.dictionary
    hashes = np.empty(len(vocab), np.int64)
    hashes[token_ids] = batch["hashes"].flatten().to_numpy()
    row_idx = pc.list_parent_indices(batch["run"]).to_numpy()
    ends = batch["run"].offsets.to_numpy()[:-1] + batch["n_tokens"].to_numpy()
    is_valid_start = np.arange(len(row_idx)) < ends[row_idx]

    def encode_pairs(distance: int) -> np.ndarray:
        first = token_ids[:-distance]
        second = token_ids[distance:]
        is_pair = is_valid_start[:-distance] & (
            row_idx[:-distance] == row_idx[distance:]
        )
        is_pair &= first != second
        first, second = first[is_pair], second[is_pair]
        return np.concatenate(
            [first * len(vocab) + second, second * len(vocab) + first]
        )

    pairs = np.concatenate(
        [encode_pairs(distance) for distance in range(1, WINDOW + 1)]
    )
    word_ids, context_ids = np.divmod(np.sort(pairs), len(vocab))
    shards = (hashes[word_ids] + hashes[context_ids] % LANES) % n_shards
    order = np.argsort(shards.astype(np.min_scalar_type(n_shards)), kind="stable")
    for shard, pair_idx in enumerate(np.split(order, np.cumsum(np.bincount(shards)))):
        if len(pair_idx):
            offsets = np.flatnonzero(np.diff(word_ids[pair_idx], prepend=-1, append=-1))
            words = vocab.take(word_ids[pair_idx[offsets[:-1]]])
            contexts = pa.ListArray.from_arrays(
                offsets, vocab.take(context_ids[pair_idx])
            )
            lines = pc.binary_join_element_wise(
                words, pc.binary_join(contexts, "\t"), "\t"
            )
            text = pc.binary_join(
                pa.ListArray.from_arrays([0, len(lines)], lines), "\n"
            )
            yield shard, serialize_rows(pa.record_batch({"text": text}))


def _aggregate_shard_counts(packs: pa.Table) -> pa.Table:
    """Aggregate one shard into ``words, context, count``, sorted for better compression."""
    texts = pa.chunked_array(
        [unpack(payload.as_buffer())["text"] for payload in packs["pairs"]]
    )
    lines = pc.split_pattern(pc.list_flatten(pc.split_pattern(texts, "\n")), "\t")
    lengths = pc.list_value_length(lines).to_numpy()
    encoded = pc.list_flatten(lines).dictionary_encode().combine_chunks()
    vocab = encoded.dictionary.sort()
    offsets = np.cumsum(lengths) - lengths
    codes = (pc.rank(encoded.dictionary).to_numpy().astype(np.int64) - 1)[
        encoded.indices.to_numpy()
    ]
    pairs = np.repeat(codes[offsets] * len(vocab), lengths - 1) + np.delete(
        codes, offsets
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    words, contexts = map(vocab.take, np.divmod(pairs, len(vocab)))
    return pa.table({"words": words, "context": contexts, "count": counts})


def _with_word_stats(counts: DataFrame, stats: DataFrame) -> DataFrame:
    """Filter ``counts`` to the target words and add their ``uses`` and the context's ``chance``."""

    def select_word_stats(df: DataFrame) -> DataFrame:
        return df.select("words", "uses", "is_wanted")

    def select_context_stats(df: DataFrame) -> DataFrame:
        return df.select(col("words").alias("context"), "chance")

    # At most BROADCAST_WORDS words can exceed this share of the total, which bounds the broadcast.
    total = stats.agg(F.sum("uses")).scalar()
    frequent = stage(stats.filter(col("uses") > total / BROADCAST_WORDS))
    joined = counts.join(broadcast(select_word_stats(frequent)), "words", "left")
    joined = joined.join(broadcast(select_context_stats(frequent)), "context", "left")
    is_matched = col("uses").isNotNull() & col("chance").isNotNull()
    targets = select_word_stats(stats).filter("is_wanted")
    fallback = prefilter_by_keys(
        joined.filter(~is_matched).select(*counts.columns), targets, "words"
    )
    fallback = lookup_join(
        lookup_join(fallback, targets, "words"), select_context_stats(stats), "context"
    )
    return joined.filter(is_matched & col("is_wanted")).unionByName(fallback)


def embed(counts: DataFrame, words: DataFrame) -> DataFrame:
    """Compute a unit ``vector`` of size ``DIMENSIONS`` for each of ``words`` found in ``counts``.

    ``counts`` is the output of ``count_co_occurrences``.
    """
    totals = stage(counts.groupBy("words").agg(F.sum("count").alias("uses")))
    smoothed = F.pow("uses", CONTEXT_SMOOTHING)
    stats = totals.withColumn("chance", smoothed / totals.agg(F.sum(smoothed)).scalar())
    stats = stage(stats.join(words.withColumn("is_wanted", lit(True)), "words", "left"))
    ppmi = greatest(ln(col("count") / col("uses") / col("chance")), lit(0.0))
    # Signed feature hashing makes colliding contexts cancel out instead of accumulating.
    sign = signum(xxhash64("context"))
    sparse = (
        _with_word_stats(counts, stats)
        .groupBy("words", pmod(F.hash("context"), CONTEXT_BUCKETS).alias("bucket"))
        .agg(F.sum(sign * ppmi).alias("weight"))
        .groupBy("words")
        .agg(
            map_from_entries(collect_list(struct("bucket", "weight"))).alias("weights")
        )
    )
    dense = vectors.dense("weights", F.sequence(lit(0), lit(CONTEXT_BUCKETS - 1)))
    features = repartition_for_fan_out(sparse, F.hash("words")).select(
        "words", dense.alias("vector")
    )
    features = stage(features.withColumn("vector", vectors.unit(col("vector"))))
    _, eigenvectors = np.linalg.eigh(
        matrices.compute_gram_matrix(features, "vector", CONTEXT_BUCKETS)
    )
    reduced = features.withColumn(
        "vector",
        matrices.multiply_vector_matrix("vector", eigenvectors[:, -DIMENSIONS:]),
    )
    return reduced.withColumn("vector", vectors.unit(col("vector")))
