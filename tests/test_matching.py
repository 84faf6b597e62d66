"""Test searches that avoid all-pairs comparison against brute-force results."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, sort_array

from quillstat.operators import pairs, spelling
from quillstat.operators.components import connected_components
from tests import brute_force


def create_points_df(spark, vectors):
    return spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id INT, vector ARRAY<DOUBLE>"
    )


@pytest.mark.parametrize("end_chars", [2, 3, spelling.AFFIX_CHARS])
def test_fuzzy_matching_finds_all_names_within_two_edits(spark, end_chars):
    rng = random.Random(end_chars)
    input_names, known_names = (
        {"".join(rng.choices("aab𝔠", k=rng.randrange(12))) for _ in range(300)}
        for _ in range(2)
    )
    pair_distances = (
        (a, b, brute_force.edit_distance(a, b))
        for a in input_names
        for b in known_names
    )
    matches_df = spelling.find_fuzzy_matches(
        spark.createDataFrame(list(zip(input_names)), "typed STRING"),
        spark.createDataFrame(list(zip(known_names)), "known STRING"),
        end_chars,
    )
    assert sorted(matches_df.collect()) == sorted(
        match for match in pair_distances if match[2] <= 2
    )


@pytest.mark.parametrize("max_links_in_task", [0, 50, 10_000])
def test_connected_components_of_chain_star_and_cycle(spark, max_links_in_task):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1400)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges = chain + star + cycle
    random.Random(1).shuffle(edges)
    components_df = connected_components(
        spark.createDataFrame(edges), max_links_in_task
    )
    groups_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    expected = [range(301), range(1000, 1400), range(2000, 2003)]
    assert sorted(row.nodes for row in groups_df.collect()) == list(map(list, expected))


def test_keywords_are_exact_against_very_short_reference_text(spark):
    # The reference text is so short that every rare word's keyness rounds to 0, so ties are
    # broken alphabetically.
    rare_rows = [("long", f"w{count:02d} ", count) for count in range(1, 31)]
    rows = [*rare_rows, ("long", "common ", 10**10), ("short", "common ", 1)]
    counts_df = spark.createDataFrame(
        rows, "text_url STRING, words STRING, count BIGINT"
    )
    pairs_df = spark.createDataFrame([("long", "short")], pairs.PAIR_KEY)
    keywords_df = (
        pairs.extract_keywords(pairs_df, counts_df, 3)
        .filter("side = 'a'")
        .orderBy("rank")
    )
    assert [row.words for row in keywords_df.collect()] == ["w01 ", "w02 ", "w03 "]


def test_keyword_search_expands_only_when_reference_text_shares_frequent_words(
    spark, monkeypatch
):
    original_overused = pairs._overused
    candidate_counts = []

    def spy_overused(candidates_df, counts_df):
        candidate_counts.append(candidates_df.filter("other_url = 'apart'").count())
        return original_overused(candidates_df, counts_df)

    monkeypatch.setattr(pairs, "_overused", spy_overused)
    prefixes = {"own": "w", "alike": "w", "apart": "x"}
    rows = [
        (url, f"{prefix}{n:03d} ", 500 - n)
        for url, prefix in prefixes.items()
        for n in range(200)
    ]
    rows += [("own", "rare ", 2), ("own", "rarer ", 1)]
    counts_df = spark.createDataFrame(
        rows, "text_url STRING, words STRING, count BIGINT"
    )
    pairs_df = spark.createDataFrame(
        [("own", "alike"), ("own", "apart")], pairs.PAIR_KEY
    )
    keywords = sorted(
        pairs.extract_keywords(pairs_df, counts_df, 2).filter("side = 'a'").collect()
    )
    assert [row.words for row in keywords] == ["rare ", "rarer ", "w000 ", "w001 "]
    assert sum(candidate_counts) == 2 * pairs.HEAD_FACTOR
