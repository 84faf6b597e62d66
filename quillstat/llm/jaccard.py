"""Exact Jaccard similarity join on word shingles with adaptive prefix filtering (Wang et al., 2012).

Shingles are sorted by ascending document frequency. If two sets meet the similarity threshold,
their first common shingle is in their base prefixes, and their first m are in prefixes extended by
m - 1 shingles. Each document chooses m from its shingle frequencies: a longer prefix costs more to
compare, but only candidates with m prefix matches are verified. Candidates are generated by joining
on the base prefixes, and the extended prefixes complete the match counts. Shingles unique to one
document sort first and are skipped, so most documents are pruned before the join.

Only connected components are needed, so a near-duplicate group is never expanded into all its
pairs. The first pass compares documents with one anchor per shingle, which connects such groups.
The second compares documents across groups, which finds every edge that could still merge two.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    unhex,
    xxhash64,
)

from quillstat.llm.arrays import (
    Words,
    sizes_to_offsets,
    offsets_to_parent_indices,
    extend_ngram_hashes,
    splitmix64,
)
from quillstat.llm.columns import (
    nest_input_columns,
    unnest_input_columns,
    sanitized_text,
)
from quillstat.llm.corpus_counts import map_with_counts
from quillstat.llm.groups import with_component_id, with_group
from quillstat.operators.joins import lookup_join, prefilter_by_keys
from quillstat.operators.ordering import get_first_per_group
from quillstat.sources.scratch import stage

MAX_MATCHES = 6
# Approximate per-shingle cost of verifying a pair, relative to reading one posting.
VERIFY_COST = 0.25
# Each shingle's posting list is salted into partitions of about this size.
POSTINGS_PER_SALT = 256

_BYTES_PER_WORD = 5
_SHINGLE_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_digest": pa.binary(),
        "set_digest": pa.binary(),
        "size": pa.int64(),
        "n_private": pa.int64(),
        "matches": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "shared": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle ``width`` in words, and the minimum Jaccard similarity in ``percent`` for a match.

    ASCII letters are lowercased. A text of fewer than ``width`` words has one shingle, and a text
    with no words has none.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")

    def overlap_with_any(self, size: int) -> int:
        """Return the minimum overlap a set of this size needs to match any other set."""
        return -(-self.percent * size // 100)

    def overlap_needed(self, total_size: Column) -> Column:
        """Return the minimum overlap two sets need to match, given the sum of their sizes."""
        return ceil(self.percent * total_size / (100 + self.percent))

    def margin(self, overlap: Column, total_size: Column) -> Column:
        """Return a margin that is non-negative if sets with this overlap and total size match."""
        return (100 + self.percent) * overlap - self.percent * total_size


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the group's minimum id) per input row.

    Grouping is transitive. A text that is null or has no words matches nothing, not even another
    such text. Repeated rows are exact duplicates, and rows that share only an id are separate
    documents. Rows with a null id match normally but are ignored when choosing the component id.
    """
    clustered_df = _assign_components(docs, similarity or SimilarityConfig())
    return clustered_df.select(
        "doc_id", col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Keep one unmodified row with the minimum id from each ``find_near_duplicate_groups`` group.

    Repeated rows are deduplicated, and all rows with no words are kept. Only rows in groups with
    multiple members are shuffled.
    """
    clustered_df = _assign_components(docs, similarity or SimilarityConfig()).filter(
        "size > 0"
    )
    clustered_df = stage(clustered_df.select("doc_id", "text_digest", "group"))
    min_id_digest = F.min(struct(col("doc_id").isNull(), "doc_id", "text_digest"))[
        "text_digest"
    ]
    groups = clustered_df.groupBy("group").agg(
        min_id_digest.alias("winner"), count("*").alias("n_rows")
    )
    members = lookup_join(
        clustered_df.select("text_digest", "group").distinct(), groups, "group"
    )
    duplicate_keys = stage(members.filter("n_rows > 1").select("text_digest", "winner"))
    canonical_keys = duplicate_keys.filter("text_digest = winner").select("text_digest")

    keyed_df = nest_input_columns(docs, "doc_id", _text_digest())
    candidate_df = lookup_join(
        prefilter_by_keys(keyed_df, duplicate_keys, "text_digest"),
        duplicate_keys,
        "text_digest",
        "left",
    )
    canonical_df = lookup_join(
        prefilter_by_keys(keyed_df, canonical_keys, "text_digest"),
        canonical_keys,
        "text_digest",
        "left_semi",
    )
    return (
        unnest_input_columns(
            prefilter_by_keys(keyed_df, duplicate_keys, "text_digest", "left_anti")
        )
        .union(unnest_input_columns(candidate_df.filter(col("winner").isNull())))
        .union(
            unnest_input_columns(
                get_first_per_group(
                    canonical_df, ["text_digest"], [asc_nulls_last("doc_id")]
                )
            )
        )
    )


def required_matches(other_doc_counts: np.ndarray, similarity: SimilarityConfig) -> int:
    """Return the lowest-cost m for a set, given sorted counts of other documents with each shingle.

    The cost of a prefix is the number of postings it reads. Each candidate accounts for m postings,
    which bounds the number of candidates, and adds the cost of one verification.
    """
    size = len(other_doc_counts)
    n_postings = np.cumsum(other_doc_counts)[
        size - similarity.overlap_with_any(size) :
    ][:MAX_MATCHES]
    max_candidates = n_postings / np.arange(1, len(n_postings) + 1)
    return 1 + int(np.argmin(n_postings + max_candidates * size * VERIFY_COST))


class _ShingleSets:
    """The shingle sets of a slice of documents."""

    def __init__(self, similarity: SimilarityConfig, batch: pa.RecordBatch) -> None:
        self.similarity, self.rows = similarity, batch
        words = Words.of(pc.ascii_lower(batch["text"]))
        word_hashes = words.hashes()
        n_words = np.diff(words.offsets)
        offsets = sizes_to_offsets(
            np.maximum(n_words - similarity.width, 0) + (n_words > 0)
        )
        doc_indices = offsets_to_parent_indices(offsets)
        starts = np.arange(len(doc_indices)) + (words.offsets - offsets)[doc_indices]

        hashes = word_hashes[starts]
        doc_lengths = n_words[doc_indices]
        for step in range(1, similarity.width):
            extended_hashes = extend_ngram_hashes(
                hashes, word_hashes.take(starts + step, mode="clip")
            )
            hashes = np.where(step < doc_lengths, extended_hashes, hashes)
        hashes = splitmix64(hashes)

        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        self.keys = hashes[is_first]
        self.offsets = sizes_to_offsets(is_first)[offsets].tolist()
        self.amounts = np.ones((len(self.keys), 1), np.int8)

    def finish(self, totals: np.ndarray) -> pa.Table:
        """Return one row per document. Among identical sets, only the first includes its shingles."""
        seen_digests, records = set(), []
        for start, end in zip(self.offsets, self.offsets[1:]):
            shingles = self.keys[start:end].view(np.int64)
            digest = xxhash.xxh3_128_digest(shingles.tobytes()) if end > start else None
            is_first = digest is not None and digest not in seen_digests
            seen_digests.add(digest)
            prefix_fields = (
                self._ordered(shingles, totals[start:end, 0] - 1) if is_first else None
            )
            records.append((digest, end - start, *(prefix_fields or [None] * 4)))
        columns = (
            self.rows["doc_id"],
            self.rows["text_digest"],
            *map(list, zip(*records)),
        )
        return pa.table(list(columns), schema=_SHINGLE_SETS_SCHEMA)

    def _ordered(
        self, shingles: np.ndarray, other_doc_counts: np.ndarray
    ) -> tuple | None:
        """Return ``n_private, matches, prefix, shared``, or None if too few shingles are shared."""
        size, similarity = len(shingles), self.similarity
        n_shared = np.count_nonzero(other_doc_counts)
        if n_shared < similarity.overlap_with_any(size):
            return None
        order = np.argsort(other_doc_counts, kind="stable")
        matches = required_matches(other_doc_counts[order], similarity)
        shared = shingles[order[size - n_shared :]]
        prefix = shared[: n_shared - similarity.overlap_with_any(size) + MAX_MATCHES]
        return size - n_shared, matches, prefix, shared


def _text_digest() -> Column:
    return unhex(md5("text")).alias("text_digest")


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), _text_digest(), sanitized_text())
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    # Short keys are safe: counts only drive ordering and pruning, and overcounting loses no edges.
    shingle_sets = map_with_counts(
        texts,
        partial(_ShingleSets, similarity),
        _SHINGLE_SETS_SCHEMA,
        n_bytes // _BYTES_PER_WORD,
        key_bytes=4,
    )
    shingle_sets = stage(shingle_sets.withColumn("node", monotonically_increasing_id()))

    # Identical sets share all their shingles, so they are among the sets that have a prefix.
    candidate_sets = shingle_sets.filter(col("matches").isNotNull())
    distinct_sets = get_first_per_group(
        candidate_sets.drop("shared", "doc_id", "text_digest"), ["set_digest"], ["node"]
    )
    distinct_sets = stage(distinct_sets)
    edges = _find_edges(distinct_sets, candidate_sets, similarity)

    canonical_nodes = distinct_sets.select("set_digest", col("node").alias("first"))
    doc_nodes = lookup_join(shingle_sets, canonical_nodes, "set_digest", "left")
    doc_nodes = doc_nodes.select(
        "doc_id", "text_digest", "size", coalesce("first", "node").alias("node")
    )
    return with_component_id(doc_nodes, edges, "doc_id")


def _find_edges(
    prefixes: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a subset of edges with the same connected components as the full similarity graph."""

    def verify_pairs(met: DataFrame) -> DataFrame:
        return stage(
            _verify_candidates(
                _candidates(met, prefixes, similarity), shingle_sets, similarity
            )
        )

    postings = _build_postings(prefixes, similarity)
    anchor_edges = verify_pairs(_pair_with_anchors(postings))
    return anchor_edges.union(
        verify_pairs(
            _pair_across_groups(with_group(postings, anchor_edges), similarity)
        )
    )


def _build_postings(prefixes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per base prefix ``shingle``. ``rest`` counts it and all shingles after it."""
    exploded_df = prefixes.select("*", posexplode("prefix").alias("place", "shingle"))
    suffix_length = col("size") - col("n_private") - col("place")
    base_prefix_df = exploded_df.filter(
        100 * suffix_length >= similarity.percent * col("size")
    )
    return base_prefix_df.select(
        "shingle", "node", "size", "n_private", "matches", suffix_length.alias("rest")
    )


def _posting_struct(name: str, *extra_columns: str) -> Column:
    return struct("size", "node", "rest", *extra_columns).alias(name)


def _pair_with_anchors(postings: DataFrame) -> DataFrame:
    """Pair each posting ``x`` with its shingle's anchor ``y``, which minimizes ``n_private / size``."""
    anchor = F.min(
        struct((col("n_private") / col("size")).alias("share"), _posting_struct("y"))
    )
    anchors = postings.groupBy("shingle").agg(
        anchor["y"].alias("y"), count("*").alias("n")
    )
    probes = postings.select("shingle", _posting_struct("x", "matches"))
    return lookup_join(probes, anchors.filter("n > 1"), "shingle").filter(
        "x.node != y.node"
    )


def _pair_across_groups(postings: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each posting ``x`` with all postings ``y`` of smaller documents in other groups.

    Each posting list is split into two partitions (``lane``): inside and outside its largest group.
    The inside partition is never self-joined. A probe also skips a partition if it cannot reach the
    similarity threshold even with that partition's best-case posting.
    """
    group_counts = postings.groupBy("shingle", "group").count()
    shingle_stats = group_counts.groupBy("shingle").agg(
        F.max(struct("count", "group"))["group"].alias("largest"),
        count("*").alias("n_groups"),
    )
    postings = lookup_join(postings, shingle_stats.filter("n_groups > 1"), "shingle")
    postings = stage(postings.withColumn("inside", col("group") == col("largest")))

    size, suffix_length = col("size"), col("rest")
    index_postings = postings.filter(similarity.margin(suffix_length, 2 * size) >= 0)
    index_postings = index_postings.withColumnRenamed("inside", "lane")
    partition_stats = index_postings.groupBy("shingle", "lane").agg(
        ceil(count("*") / POSTINGS_PER_SALT).alias("salts"),
        F.min(size).alias("least_size"),
        F.max(similarity.margin(suffix_length, size)).alias("best_margin"),
    )
    partition_stats = stage(partition_stats)
    index = lookup_join(index_postings, partition_stats, ["shingle", "lane"]).select(
        "shingle",
        "lane",
        pmod(xxhash64("node"), "salts").alias("salt"),
        _posting_struct("y", "group"),
    )
    probes = lookup_join(postings, partition_stats, "shingle").filter(
        ~(col("inside") & col("lane"))
        & (similarity.margin(suffix_length, size + col("least_size")) >= 0)
        & (similarity.percent * size <= col("best_margin"))
    )
    salt = explode(sequence(lit(0), col("salts") - 1)).alias("salt")
    probes = probes.select(
        "shingle", "lane", salt, _posting_struct("x", "matches", "group")
    )
    is_smaller = struct("y.size", "y.node") < struct("x.size", "x.node")
    posting_pairs = lookup_join(probes, index, ["shingle", "lane", "salt"])
    return posting_pairs.filter(is_smaller & (col("x.group") != col("y.group")))


def _join_pair_documents(
    pairs: DataFrame, documents: DataFrame, *columns: str
) -> DataFrame:
    """Join ``columns`` of documents ``a`` and ``b`` onto each pair as structs ``x`` and ``y``."""
    joined_df = pairs
    for join_key, name in ("ax", "by"):
        lookup_df = documents.select(
            col("node").alias(join_key), struct(*columns).alias(name)
        )
        joined_df = lookup_join(
            joined_df, prefilter_by_keys(lookup_df, pairs, join_key), join_key
        )
    return joined_df


def _candidates(
    met: DataFrame, prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return pairs that pass the positional filter and have at least ``x.matches`` prefix matches."""
    min_overlap = similarity.overlap_needed(col("x.size") + col("y.size"))
    pair_keys = col("x.node").alias("a"), col("y.node").alias("b"), "x.matches"
    match_counts = stage(
        met.filter(least("x.rest", "y.rest") >= min_overlap).groupBy(*pair_keys).count()
    )

    def get_extended_prefix(side: Column) -> Column:
        length = side["size"] - side["n_private"] - min_overlap + col("matches")
        return F.slice(side["prefix"], 1, length.cast("int"))

    n_matches = F.size(
        array_intersect(get_extended_prefix(col("x")), get_extended_prefix(col("y")))
    )
    pairs_to_recheck = _join_pair_documents(
        match_counts.filter("count < matches"), prefixes, "size", "n_private", "prefix"
    )
    extended_matches = pairs_to_recheck.filter(n_matches >= col("matches")).select(
        "a", "b"
    )
    return stage(
        match_counts.filter("count >= matches").select("a", "b").union(extended_matches)
    )


def _verify_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    min_overlap = similarity.overlap_needed(col("x.size") + col("y.size"))
    overlap = F.size(array_intersect("x.shared", "y.shared"))
    return (
        _join_pair_documents(candidates, shingle_sets, "size", "shared")
        .filter(overlap >= min_overlap)
        .select("a", "b")
    )
