import math
from collections import Counter

import numpy as np
import pytest

from quillstat.llm import corpus_counts, jobs
from quillstat.llm.arrays import to_byte_buffer, factorize_hashes
from quillstat.llm.lm_scoring import SmoothingConfig, cross_entropy_difference
from tests.llm.support import (
    create_documents_df,
    make_document_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, get_physical_plan, get_sample_dir

END = " "


def expected_scores(docs, target_ids, order=2, prior=1000.0):
    def iter_ngrams(text):
        """Yield each token's n-grams of every order along with their context n-grams."""
        tokens = [END, *split_words(text), END]
        prev_ngrams = [(1, END)] * order
        for i in range(1, len(tokens)):
            ngrams = [
                (n, *tokens[max(i - n + 1, 0) : i + 1]) for n in range(1, order + 1)
            ]
            yield ngrams, [(), *prev_ngrams]
            prev_ngrams = ngrams

    doc_counts = [
        Counter(g for ngrams, _ in iter_ngrams(text) for g in [(), *ngrams])
        for _, text, _ in docs
    ]
    target, background = Counter(), Counter()
    for (doc_id, _, _), counts in zip(docs, doc_counts):
        background.update(counts)
        target.update(counts if doc_id in target_ids else {})
    vocab_size = 1 + len({word for _, text, _ in docs for word in split_words(text)})

    def negative_log_likelihood(text, model, held_out, total):
        scale = total / max(model[()] - held_out[()], 1)
        loss = 0.0
        for ngrams, contexts in iter_ngrams(text):
            prob = 1 / vocab_size
            for ngram, context, weight in zip(
                ngrams, contexts, [vocab_size] + [prior] * order
            ):
                ngram_count, context_count = (
                    scale * (model[key] - held_out[key]) for key in (ngram, context)
                )
                prob = (ngram_count + weight * prob) / (context_count + weight)
            loss -= math.log2(prob)
        return loss

    for (doc_id, text, _), counts in zip(docs, doc_counts):
        target_held_out = counts if doc_id in target_ids else Counter()
        total, n_tokens = target[()] - target_held_out[()], counts[()]
        target_entropy = (
            negative_log_likelihood(text, target, target_held_out, total) / n_tokens
        )
        background_entropy = (
            negative_log_likelihood(text, background, counts, total) / n_tokens
        )
        yield doc_id, doc_id in target_ids, n_tokens, target_entropy, background_entropy, target_entropy - background_entropy


def sort_score_rows(rows):
    return sorted(map(tuple, rows), key=lambda row: repr(row[:3]))


def create_ids_df(spark, ids):
    return spark.createDataFrame([(doc_id,) for doc_id in ids], "doc_id long")


def test_scores_match_reference_implementation(spark, corpus):
    data_dir, docs = corpus
    target_ids = [1, 1, 2, None, *range(4, 1000, 3)]
    result = cross_entropy_difference(
        jobs.read_table(spark, data_dir), create_ids_df(spark, target_ids)
    )
    expected = expected_scores(docs, set(target_ids) - {None})
    assert_same_rows(sort_score_rows(result.collect()), sort_score_rows(expected))


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_for_other_ngram_orders(spark, order):
    docs = make_document_rows(
        *(generate_text(seed, seed % 30, 4 + seed % 3) for seed in range(100))
    )
    target_ids = range(0, 100, 3)
    smoothing = SmoothingConfig(order, prior=2.0)
    result = cross_entropy_difference(
        create_documents_df(spark, docs), create_ids_df(spark, target_ids), smoothing
    )
    expected = expected_scores(docs, target_ids, order, 2.0)
    assert_same_rows(sort_score_rows(result.collect()), sort_score_rows(expected))


def test_word_order_alone_identifies_unlabelled_in_domain_documents(spark):
    def random_walk_text(seed, stride):
        steps = np.random.default_rng(seed).choice([stride, 2 * stride], 60)
        return " ".join(f"w{position % 31}" for position in seed + np.cumsum(steps))

    docs = make_document_rows(
        *(random_walk_text(seed, 1 if seed % 2 else 7) for seed in range(400))
    )
    result = cross_entropy_difference(
        create_documents_df(spark, docs), create_ids_df(spark, range(1, 200, 2))
    )
    assert all((row.score < 0) == (row.doc_id % 2 == 1) for row in result.collect())


def test_scores_are_zero_when_target_is_empty(spark):
    docs_df = create_documents_df(spark, make_document_rows("a b", "b c", None))
    result = cross_entropy_difference(docs_df, create_ids_df(spark, []))
    assert {row.score for row in result.collect()} == {0}


def test_job_prefers_high_quality_documents_and_shuffles_text_once(spark):
    data_dir = get_sample_dir("sf0.01")
    result = jobs.target_likeness(spark, data_dir)
    scores = {row.doc_id: row.score for row in result.collect()}
    labels = jobs.read_table(spark, data_dir, "labels").collect()
    high_quality_scores, low_quality_scores = (
        [scores[row.doc_id] for row in labels if row.quality == q] for q in (1, 0)
    )
    assert np.less.outer(high_quality_scores, low_quality_scores).mean() > 0.7
    assert get_physical_plan(result).count("MapInArrow") == 1


def test_varint_encoding_round_trips_counts_of_any_size():
    counts = np.array([[0, 127], [128, 16_383], [16_384, 2**31], [2**62, 1]])
    encoded = corpus_counts._to_varints(counts, np.array([0, 1, 4]))
    assert encoded[0].as_py() == b"\x00\x7f"
    assert (
        corpus_counts._from_varints(to_byte_buffer(encoded)[0]).tolist()
        == counts.ravel().tolist()
    )


@pytest.mark.parametrize("values", [[], [5], [3, 2**64 - 1, 2, 3, 0, 2**63, 1]])
def test_factorize_distinguishes_hashes_differing_only_in_low_bits(values):
    uniques, codes = factorize_hashes(np.array(values, np.uint64))
    assert uniques.tolist() == sorted(set(values)) and uniques[codes].tolist() == values
