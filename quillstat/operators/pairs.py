"""Pairwise vocabulary comparison between texts.

``pairs`` has the columns ``url_a`` and ``url_b``, and ``counts`` is a frequency table by
``text_url``. The longest texts tend to be the most requested, so every operator here bounds its
cost per pair by the size of the *smaller* vocabulary.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    log1p,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from quillstat.functions.numbers import log_likelihood, rounded_sort_key
from quillstat.functions.readability import profile_scores
from quillstat.operators.frequency import (
    compute_frequency_spectrum,
    frequency_order,
    compute_profiles,
)
from quillstat.operators.joins import (
    repartition_for_fan_out,
    lookup_join,
    prefilter_by_keys,
)
from quillstat.operators.ordering import with_row_number, top_k
from quillstat.sources.scratch import materialize, stage

PAIR_KEY = ["url_a", "url_b"]
KEYNESS_DECIMALS = 6

# Number of shards per vocabulary when joining it with its pairs, to avoid skew on popular texts.
NUM_SHARDS = 32

# The first pass of keyword extraction searches each text's HEAD_FACTOR * k most frequent words.
HEAD_FACTOR = 3

_SIDE_KEY = ["text_url", "other_url"]


def get_paired_urls(pairs: DataFrame) -> DataFrame:
    """Return the ``text_url`` of both sides of every pair."""
    return pairs.select(explode(array(*PAIR_KEY)).alias("text_url"))


def join_pair_sides(
    pairs: DataFrame, per_text: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a table with one row per ``text_url`` to both sides, as structs ``a`` and ``b``."""
    for side in "ab":
        side_df = per_text.select(
            col("text_url").alias(f"url_{side}"), struct("*").alias(side)
        )
        pairs = lookup_join(pairs, side_df, f"url_{side}", how)
    return pairs


def _explode_sides(pairs_with_sides: DataFrame) -> DataFrame:
    side_structs = (
        struct(lit(own).alias("side"), col(own).alias("own"), col(other).alias("other"))
        for own, other in ("ab", "ba")
    )
    return pairs_with_sides.select(*PAIR_KEY, inline(array(*side_structs)))


def _compute_text_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("text_url").agg(
        F.sum("count").alias("total_words"),
        count("*").alias("distinct_words"),
        F.sum(F.pow("count", 2)).alias("squares"),
    )


def _alias_as_other(counts: DataFrame) -> DataFrame:
    return counts.select(
        col("text_url").alias("other_url"), "words", col("count").alias("other_count")
    )


def compute_vocabulary_overlap(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each pair's vocabulary sizes, shared word count, Jaccard index and cosine similarity."""
    counts = materialize(counts)
    pair_totals = materialize(
        join_pair_sides(pairs, _compute_text_totals(counts), "left")
    )
    size_a = col("a.distinct_words")
    size_b = col("b.distinct_words")
    url_a, url_b = map(col, PAIR_KEY)
    smaller_first = pair_totals.select(
        *PAIR_KEY,
        when(size_a <= size_b, url_a).when(size_a > size_b, url_b).alias("text_url"),
        when(size_a <= size_b, url_b).otherwise(url_a).alias("other_url"),
    )
    own_words = lookup_join(
        repartition_for_fan_out(smaller_first, *PAIR_KEY).withColumn(
            "shard", explode(lit(list(range(NUM_SHARDS))))
        ),
        counts.withColumn("shard", pmod(F.hash("words"), NUM_SHARDS)),
        ["text_url", "shard"],
    )
    overlap = (
        lookup_join(own_words, _alias_as_other(counts), ["other_url", "words"])
        .groupBy(*PAIR_KEY)
        .agg(
            count("*").alias("shared"),
            F.sum(col("count").cast("double") * col("other_count")).alias("product"),
        )
    )
    distinct_a, distinct_b, shared = map(zeroifnull, (size_a, size_b, col("shared")))
    cosine = zeroifnull("product") / sqrt(col("a.squares") * col("b.squares"))
    return pair_totals.join(overlap, PAIR_KEY, "left").select(
        *pairs.columns,
        distinct_a.alias("distinct_a"),
        distinct_b.alias("distinct_b"),
        shared.alias("shared_words"),
        try_divide(shared, distinct_a + distinct_b - shared).alias("jaccard"),
        when(cosine > 1, 1.0).otherwise(cosine).alias("cosine"),
    )


def extract_keywords(pairs: DataFrame, counts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` overused words for each side of a pair, by log-likelihood ``keyness``.

    Keyness increases with a word's count and is highest when the word is absent from the other
    text. A scan in descending frequency order can therefore stop early after ``k`` absent words.
    Most sides finish in a first pass over their most frequent words. The rest continue in a second
    pass, to a depth of at most ``k`` + (other vocabulary size) words.
    """
    counts = stage(counts)
    n = col("own.total_words")
    m = col("other.total_words")
    # If the other text is comparatively tiny, rounding makes different counts tie; scan all words.
    can_stop_early = log1p(m / n) > 10.0**-KEYNESS_DECIMALS
    max_depth = when(can_stop_early, col("other.distinct_words") + k)
    sides = stage(
        _explode_sides(join_pair_sides(pairs, _compute_text_totals(counts))).select(
            *PAIR_KEY,
            "side",
            "own.text_url",
            col("other.text_url").alias("other_url"),
            n.alias("n"),
            m.alias("m"),
            least("own.distinct_words", max_depth).alias("depth"),
            can_stop_early.alias("may_stop"),
        )
    )
    distinct_sides = sides.drop(*PAIR_KEY, "side").distinct()

    head_length = HEAD_FACTOR * k
    top_words = top_k(counts, ["text_url"], frequency_order(), head_length)
    head = collect_list(struct("words", "count")).alias("head")
    with_heads = repartition_for_fan_out(
        lookup_join(
            distinct_sides, top_words.groupBy("text_url").agg(head), "text_url"
        ),
        *_SIDE_KEY,
    )
    first_pass = stage(
        _overused(with_heads.select(*_SIDE_KEY, "n", "m", inline("head")), counts)
    )

    absent_counts = first_pass.groupBy(*_SIDE_KEY).agg(
        count_if(col("other_count") == 0).alias("n_lacking")
    )
    is_complete = col("may_stop") & (zeroifnull("n_lacking") >= k)
    sides_with_tail = distinct_sides.filter(col("depth") > head_length)
    pending = stage(
        lookup_join(sides_with_tail, absent_counts, _SIDE_KEY, "left").filter(
            ~is_complete
        )
    )
    tail_rank = explode(sequence(lit(head_length + 1), "depth")).alias("place")
    candidate_ranks = repartition_for_fan_out(pending, *_SIDE_KEY).select(
        *_SIDE_KEY, "n", "m", tail_rank
    )
    own_counts = prefilter_by_keys(counts, pending, "text_url")
    other_counts = prefilter_by_keys(
        counts, pending.select(col("other_url").alias("text_url")), "text_url"
    )
    # Force a sort-merge join: Spark would broadcast candidate_ranks based on its pre-explode size.
    ranked = with_row_number(own_counts, ["text_url"], frequency_order(), "place").hint(
        "merge"
    )
    second_pass = _overused(
        lookup_join(candidate_ranks, ranked, ["text_url", "place"]).drop("place"),
        other_counts,
    )

    x, y, n, m = map(col, ("count", "other_count", "n", "m"))
    pooled_rate = (x + y) / (n + m)
    keyness = 2 * (
        log_likelihood(x, n * pooled_rate) + log_likelihood(y, m * pooled_rate)
    )
    scored = (
        first_pass.unionByName(second_pass)
        .withColumn("keyness", keyness)
        .drop("n", "m")
    )
    order = [rounded_sort_key(col("keyness"), KEYNESS_DECIMALS).desc(), "words"]
    return sides.join(top_k(scored, _SIDE_KEY, order, k), _SIDE_KEY).select(
        *PAIR_KEY, "side", "rank", "words", "count", "other_count", "keyness"
    )


def _overused(own_words: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the words whose relative frequency ``count / n`` exceeds ``other_count / m``."""
    joined = lookup_join(
        own_words, _alias_as_other(counts), ["other_url", "words"], "left"
    )
    x, y, n, m = map(col, ("count", "other_count", "n", "m"))
    is_overused = (y == 0) | (x.cast("decimal(19)") * m > y.cast("decimal(19)") * n)
    return joined.fillna({"other_count": 0}).filter(is_overused)


def compute_size_adjusted_scores(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Score each side from its expected totals when downsampled to the shorter text's size."""
    counts = materialize(counts)
    spectra = (
        compute_frequency_spectrum(counts, ["text_url"])
        .groupBy("text_url")
        .agg(collect_list(struct("count", "n_words")).alias("spectrum"))
    )
    sides = _explode_sides(
        join_pair_sides(
            pairs, compute_profiles(counts, ["text_url"]).join(spectra, "text_url")
        )
    )
    common_size = least("own.total_words", "other.total_words")
    sample_rate = common_size / col("own.total_words")
    expected_distinct = aggregate(
        "own.spectrum",
        lit(0.0),
        lambda acc, entry: acc
        + entry["n_words"] * (1 - F.pow(1 - sample_rate, entry["count"])),
    )
    scores = profile_scores(
        common_size,
        col("expected_distinct"),
        sample_rate * col("own.complex_words"),
        sample_rate * col("own.total_chars"),
    )
    adjusted = sides.withColumns(
        {"common_size": common_size, "expected_distinct": expected_distinct}
    )
    return adjusted.withColumns(scores).drop("own", "other")
