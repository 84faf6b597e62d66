import random
import re
from collections import Counter

import pyarrow.parquet as pq

from quillstat.llm import jobs
from quillstat.llm.quality import QualityRules, filter_by_quality, score_quality
from tests.llm.support import (
    sort_rows,
    create_documents_df,
    make_document_rows,
    generate_text,
    split_words,
    write_documents,
)
from tests.support import get_physical_plan, get_sample_dir


def expected_report(doc_id, text):
    words = split_words(text)
    lines = (text or "").split("\n")
    n_chars = sum(map(len, words))
    duplicate_lines = [
        line for i, line in enumerate(lines) if split_words(line) and line in lines[:i]
    ]

    def get_ngrams(n):
        return list(zip(*(words[offset:] for offset in range(n))))

    def duplicate_ngram_coverage(n):
        seen, covered_positions = set(), set()
        for start, ngram in enumerate(get_ngrams(n)):
            if ngram in seen:
                covered_positions.update(range(start, start + n))
            seen.add(ngram)
        return sum(len(words[i]) for i in covered_positions) / max(n_chars, 1)

    trigram_counts = Counter(get_ngrams(3))
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(get_ngrams(3))
        if trigram_counts[ngram] > 1
        for offset in range(3)
    }
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    ratios = [
        len("".join(split_words(" ".join(duplicate_lines)))) / max(n_chars, 1),
        *map(duplicate_ngram_coverage, range(5, 11)),
    ]
    thresholds = [0.2, 0.15, 0.14, 0.13, 0.12, 0.11, 0.1]
    passed = not base_failed and all(
        ratio <= threshold for ratio, threshold in zip(ratios, thresholds)
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        n_chars,
        n_symbols,
        len(duplicate_lines),
        len(repeated_positions),
        base_failed,
        passed,
        *ratios,
    )


def test_metrics_match_reference_implementation(spark, corpus):
    data_dir, docs = corpus
    result = jobs.repetition_report(spark, data_dir)
    assert sort_rows(result) == sort_rows(
        expected_report(doc_id, text) for doc_id, text, _ in docs
    )
    assert "Exchange" not in get_physical_plan(result)


def test_metrics_match_reference_for_highly_repetitive_text(spark, tmp_path):
    fragments = ["a ", "a ", "bé ", "#<", "\n", "\r\n", " ", "\U0001f600\t"]
    texts = [
        "".join(random.Random(n).choices(fragments[: 3 + n % 6], k=n))
        for n in range(300)
    ]
    docs = make_document_rows(*texts)
    result = jobs.repetition_report(spark, write_documents(tmp_path, docs))
    assert sort_rows(result) == sort_rows(
        expected_report(doc_id, text) for doc_id, text, _ in docs
    )


def test_each_rule_rejects_a_violating_document(spark):
    texts = [
        generate_text(1, 50),
        generate_text(1, 49),
        " ".join([generate_text(2, 30)] * 2),
        " ".join([generate_text(3, 20), generate_text(4, 60), generate_text(3, 20)]),
        "\nAdvertisement-advertisement\n".join(
            generate_text(seed, 10) for seed in range(8)
        ),
    ]
    docs_df = create_documents_df(spark, make_document_rows(*texts))
    decisions = sort_rows(
        score_quality(docs_df).select("doc_id", "base_failed", "kept")
    )
    assert [decision[1:] for decision in decisions] == [
        (False, True),
        (True, False),
        (True, False),
        (False, False),
        (False, False),
    ]
    assert sort_rows(filter_by_quality(docs_df)) == sort_rows(
        docs_df.filter("doc_id = 0")
    )
    lenient_rules = QualityRules(min_words=1, max_gram_coverage={})
    assert sort_rows(filter_by_quality(docs_df, lenient_rules).select("doc_id")) == [
        (0,),
        (1,),
        (3,),
    ]


def test_high_quality_sample_documents_pass_repetition_filters(spark):
    data_dir = get_sample_dir("sf0.01")
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    high_quality_ids = {label["doc_id"] for label in labels if label["quality"]}
    scored_rows = (
        jobs.repetition_report(spark, data_dir).filter("NOT base_failed").collect()
    )
    decisions = [row.kept for row in scored_rows if row.doc_id in high_quality_ids]
    assert sum(decisions) >= 0.99 * len(decisions) > 0
