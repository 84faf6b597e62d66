import random
import string
from itertools import combinations

import numpy as np
import pytest

from quillstat.llm import jaccard, jobs
from quillstat.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.brute_force import min_component_ids
from tests.llm.support import (
    sort_rows,
    create_documents_df,
    make_document_rows,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import spelled

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected_groups(docs, width=5, percent=80):
    def get_shingles(text):
        words = split_words((text or "").translate(LOWER))
        starts = range(max(len(words) - width, 0) + 1) if words else []
        return {" ".join(words[start : start + width]) for start in starts}

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= percent * (len(a) + len(b) - overlap)

    ids = [doc[0] for doc in docs]
    shingle_sets = [get_shingles(doc[1]) for doc in docs]
    edges = [
        (i, j)
        for i, j in combinations(range(len(docs)), 2)
        if is_similar(shingle_sets[i], shingle_sets[j])
    ]
    return sort_rows(zip(ids, map(len, shingle_sets), min_component_ids(ids, edges)))


def apply_random_edits(text, rng, n_edits, vocab_size=5000):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        replacement = [spelled(rng.randrange(vocab_size))] * rng.randrange(2)
        words[position : position + rng.randrange(2)] = replacement
    return " ".join(words)


def test_groups_match_brute_force(spark, corpus):
    data_dir, docs = corpus
    assert sort_rows(jobs.text_duplicates(spark, data_dir)) == expected_groups(docs)


@pytest.mark.parametrize(
    ("width", "percent", "vocabulary"),
    [(5, 80, 5000), (1, 80, 40), (2, 55, 12), (3, 100, 9)],
)
def test_edited_texts_near_threshold_match_brute_force(
    spark, monkeypatch, width, percent, vocabulary
):
    monkeypatch.setattr(jaccard, "POSTINGS_PER_SALT", 4)
    rng = random.Random(width)
    texts = [generate_text(seed, 1 + seed * width, vocabulary) for seed in range(30)]
    for _ in range(600):
        texts.append(
            apply_random_edits(rng.choice(texts), rng, rng.randrange(8), vocabulary)
        )
    rng.shuffle(texts)
    docs = make_document_rows(*texts)
    result = find_near_duplicate_groups(
        create_documents_df(spark, docs), SimilarityConfig(width, percent)
    )
    assert sort_rows(result) == expected_groups(docs, width, percent)


def test_threshold_is_inclusive_and_only_ascii_case_is_ignored(spark):
    first = generate_text(1, 104).split()
    second = generate_text(2, 104).split()
    texts = [first, first[:84], second, second[:83], ["É", "b"], ["é", "b"], ["é", "B"]]
    result = find_near_duplicate_groups(
        create_documents_df(spark, make_document_rows(*map(" ".join, texts)))
    )
    assert [row[2] for row in sort_rows(result)] == [0, 0, 2, 3, 4, 5, 5]


def test_large_group_and_shared_passage_avoid_candidate_pair_explosion(
    spark, monkeypatch
):
    original_candidates = jaccard._candidates
    pair_counts = []

    def spy_on_candidates(pairs_df, *args):
        pair_counts.append(pairs_df.select("x.node", "y.node").distinct().count())
        return original_candidates(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_candidates", spy_on_candidates)
    rng = random.Random(0)
    near_duplicates = [
        apply_random_edits(generate_text(1, 200), rng, 2) for _ in range(1000)
    ]
    shared_passage_texts = [
        f"{generate_text(seed, 12)} {generate_text(2, 60)}" for seed in range(10, 1010)
    ]
    result = find_near_duplicate_groups(
        create_documents_df(
            spark, make_document_rows(*near_duplicates, *shared_passage_texts)
        )
    )
    component_ids = [row.component_id for row in result.orderBy("doc_id").collect()]
    assert component_ids == [0] * 1000 + list(range(1000, 2000))
    assert sum(pair_counts) < 5000


def test_prefix_extends_while_next_shingles_are_rare():
    def get_required_matches(*frequency_runs):
        return jaccard.required_matches(
            np.repeat(*zip(*frequency_runs)), SimilarityConfig()
        )

    assert get_required_matches((1, 21), (100_000, 79)) == 1
    assert get_required_matches((1, 23), (100_000, 77)) == 3
    assert get_required_matches((1, 100)) == jaccard.MAX_MATCHES
    assert get_required_matches((5, 1)) == 1


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    near_duplicates = [
        (20, generate_text(7, 200), "x"),
        (None, generate_text(7, 200), "y"),
        (19, generate_text(7, 201), "z"),
    ]
    rows = edge_case_rows()
    docs = create_documents_df(spark, [*rows, *near_duplicates, (21, "", "c")])
    expected_rows = [row for row in rows[1:] if row[1] != "ONE "] + [
        near_duplicates[2],
        (21, "", "c"),
    ]
    assert sort_rows(drop_near_duplicates(docs)) == sort_rows(
        create_documents_df(spark, expected_rows)
    )
