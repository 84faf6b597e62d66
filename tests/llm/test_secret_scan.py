"""All keys, tokens and passwords in this file are dummy test values."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from quillstat.llm import jobs
from quillstat.llm.secret_scan import find_secrets, max_window_entropy, redact_secrets
from tests.llm.support import (
    sort_rows,
    create_documents_df,
    make_document_rows,
    edge_case_rows,
    write_documents,
)
from tests.support import get_physical_plan

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]


def expected_report(doc_id, text):
    spans = sorted(
        (match.start(), pattern_index, match.end(), kind)
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            SECRET_PATTERNS
        )
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = [
        sum(span[1] == pattern_index for span in spans) for pattern_index in range(3)
    ]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def assert_reports_match(result, docs):
    def drop_entropy_spans(spans):
        return ",".join(
            span for span in spans.split(",") if not span.startswith("entropy")
        )

    actual = [(*row[:5], drop_entropy_spans(row.spans)) for row in result.collect()]
    assert sort_rows(actual) == sort_rows(
        expected_report(doc_id, text) for doc_id, text, _ in docs
    )


def random_string(seed, alphabet, length):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def collect_spans(spark, texts, **options):
    findings_df = find_secrets(
        create_documents_df(spark, make_document_rows(*texts)), **options
    ).orderBy("doc_id")
    return [list(map(tuple, row.spans)) for row in findings_df.collect()]


def test_known_format_findings_match_reference_regexes(spark, corpus):
    data_dir, docs = corpus
    result = jobs.secret_findings(spark, data_dir)
    assert_reports_match(result, docs)
    assert not re.search("Python|Exchange", get_physical_plan(result))


def test_detects_known_formats_in_fuzzed_text(spark, tmp_path):
    fragments = [
        *"token PassWord api_key APIKEY secret toKen ſecret = : \" ' AKIA abcde".split(),
        *[
            " ",
            "\n",
            "\U0001f600",
            "é",
            "Q" * 15,
            "9",
            "0a1b2c3d4e5f",
            "0a1b2c3d4e5",
            "token=",
        ],
    ]
    texts = [random_string(seed, fragments, 40) for seed in range(400)]
    docs = make_document_rows(
        *texts, "é token=abcdef " * 30_000, "a" * 500_000, "token=token :abcdefg"
    )
    assert_reports_match(
        jobs.secret_findings(spark, write_documents(tmp_path, docs)), docs
    )


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    docs = make_document_rows(f'\U0001f600 Token = "{"a" * 24}" password=short')
    (row,) = jobs.secret_findings(spark, write_documents(tmp_path, docs)).collect()
    assert row.spans == "assign:2:35,hex:11:35"
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()


def test_offsets_are_correct_with_control_characters_and_unicode(spark, tmp_path):
    fragments = [
        *"\x00\t\r\n\x85\xa0\u2028\ufeff\ufffd\uffff\u0301\u0130\u0131\xdf\U0010ffff \"':=",
        *[
            "passwd=",
            "Api_Key: ",
            "secret",
            "AKIA",
            "AKIA" + "7" * 16,
            "0a1b2c3d4e5f" * 2,
            "abc",
        ],
    ]
    texts = [None, "", *(random_string(seed, fragments, 60) for seed in range(400))]
    docs = make_document_rows(*texts)
    assert_reports_match(
        jobs.secret_findings(spark, write_documents(tmp_path, docs)), docs
    )
    for text, spans in zip(texts, collect_spans(spark, texts), strict=True):
        value_spans = [
            match.span(2)
            for match in SECRET_PATTERNS[0][1].finditer(text or "")
            if len(match[2]) >= 6
        ]
        assert [
            (start, end) for kind, start, end in spans if kind == "assign"
        ] == value_spans


def test_incremental_window_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(n / 8 * math.log2(n / 8) for n in Counter(window).values())

    runs = [
        random_string(seed, "abcdef"[: 1 + seed % 6], 8 + seed) for seed in range(40)
    ]
    runs_df = spark.createDataFrame([(run,) for run in runs], "run string")
    for run, max_entropy in runs_df.select(
        "run", max_window_entropy(col("run"), "abcdef", 8)
    ).collect():
        windows = (run[start : start + 8] for start in range(len(run) - 7))
        assert max_entropy == pytest.approx(max(map(entropy, windows)), abs=1e-9)


@pytest.mark.parametrize(
    ("kind", "alphabet"),
    [
        ("entropy_hex", "0123456789ABCDEF"),
        ("entropy_upper", string.ascii_uppercase + string.digits),
        ("entropy_mixed", string.ascii_letters + string.digits + "+/"),
    ],
)
def test_detects_high_entropy_strings_without_keyword(spark, kind, alphabet):
    texts = [
        f"\U0001f600 see {random_string(seed, alphabet, 32)}." for seed in range(200)
    ]
    assert sum(spans == [(kind, 6, 38)] for spans in collect_spans(spark, texts)) >= 196


def test_sliding_window_detects_secret_in_low_entropy_padding(spark):
    text = "A" * 200 + "k9Zq2Lx7Vb4Nw8Rt1Ys6" + "A" * 200
    assert collect_spans(spark, [text, "A1" * 200]) == [[("entropy_mixed", 0, 420)], []]


def test_allow_list_suppresses_false_positives(spark):
    false_positives = [
        "3f2b8c1e-9d4a-4e7b-a6c5-0f1e2d3c4b5a",
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "com/docs/v2/quick_brown-fox/JUMPS",
        "sha256-k9Zq2Lx7Vb4Nw8Rt1Ys6k9Zq2Lx7Vb4Nw8Rt1Ys6=",
        "k9Zq2Lx7Vb4Nw8Rt1Ys6EXAMPLE",
    ]
    assert not any(collect_spans(spark, false_positives))
    assert all(collect_spans(spark, false_positives, allow_list=()))


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    key = "0a1b2c3d4e5f6071" * 2
    expected_by_text = {
        f'\ufeff\U0001f600 token = "{key}"\ufeffx': '\ufeff\U0001f600 token = "[REDACTED]"\ufeffx',
        f"{key} é passwd:hunter2.x{key}": "[REDACTED] é passwd:[REDACTED]",
        "é secret=abcdef " * 20_000: "é secret=[REDACTED] " * 20_000,
        "token: short": "token: short",
    }
    redacted_df = redact_secrets(
        create_documents_df(spark, make_document_rows(*expected_by_text))
    )
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == list(
        expected_by_text.values()
    )
    assert find_secrets(redacted_df).filter("size(spans) > 0").isEmpty()


def test_redaction_leaves_clean_rows_unchanged(spark):
    docs_df = create_documents_df(spark, edge_case_rows())
    assert sort_rows(redact_secrets(docs_df)) == sort_rows(docs_df)
