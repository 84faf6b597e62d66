import json
import random

import numpy as np
import pyarrow as pa
import pytest

from quillstat.llm import encoding, jobs, token_counts, transducer
from quillstat.llm.encoding import TokenizerFile, encode
from quillstat.llm.token_counts import count_tokens_per_text, count_tokens, prefix_scan
from tests.llm.support import (
    sort_rows,
    create_documents_df,
    reference_token_ids,
    generate_text,
)
from tests.support import get_physical_plan

TEXT_FRAGMENTS = [
    *"' 's 't 're 've 'm 'll 'd 'S r e l a the ing 1 23 ! ... - é e\u0301 ß Σ 中文 ٣ ½".split(),
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x00",
        "\x85",
        "\xa0",
        "à",
        "\u2003",
    ],
    *[
        "\u200b",
        "\u3000",
        "\u0301",
        "\U0001f600",
        "\U0001e4d0",
        "<|endoftext|>",
        "<|endof",
    ],
]
REPETITIVE_TEXTS = [
    "a" * 20_001,
    "-" * 9000,
    "ab" * 5000,
    " " * 700,
    "\n" * 701 + "x",
    "0" * 3000,
    "中" * 900,
]


def generate_edge_case_texts(n=3000):
    return [
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=seed % 40))
        for seed in range(n)
    ]


@pytest.fixture
def machine():
    return transducer.Transducer(TokenizerFile.load(jobs.BYTE_TOKENIZER))


def reference_token_counts(texts):
    return list(map(len, reference_token_ids(jobs.BYTE_TOKENIZER, texts)))


def test_counts_match_reference_tokenizer(spark, corpus):
    data_dir, docs = corpus
    result = jobs.token_lengths(spark, data_dir)
    counts = reference_token_counts([text for _, text, _ in docs])
    assert sort_rows(result) == sort_rows(
        (doc_id, len((text or "").encode()), count, count > 1024)
        for (doc_id, text, _), count in zip(docs, counts)
    )
    assert "Exchange" not in get_physical_plan(result)


def test_handles_contractions_whitespace_special_tokens_and_long_runs(machine):
    texts = [*generate_edge_case_texts(), *REPETITIVE_TEXTS]
    assert count_tokens_per_text(
        machine, pa.array(texts)
    ).tolist() == reference_token_counts(texts)


@pytest.mark.parametrize("text", ["", "'", " ", "a", "<|endoftext|>", "x" * 128])
def test_handles_batch_with_single_short_text(machine, text):
    assert count_tokens_per_text(
        machine, pa.array([text])
    ).tolist() == reference_token_counts([text])


def test_counts_are_correct_after_mispredictions_and_transition_table_overflow(
    machine, monkeypatch
):
    monkeypatch.setattr(token_counts, "CHUNK_BYTES", 5)
    monkeypatch.setattr(token_counts, "LOOK_BACK", 1)
    monkeypatch.setattr(token_counts, "CHUNKS_AT_ONCE", 301)
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 100)
    texts = [*generate_edge_case_texts(200), generate_text(0, 2000).replace(" ", "")]
    assert count_tokens_per_text(
        machine, pa.array(texts)
    ).tolist() == reference_token_counts(texts)


def test_prefix_scan_matches_sequential_traversal():
    arcs, prefix_sums = prefix_scan(
        np.array([3, 2, 0, 4, 2]), np.array([5, 100, 7, -1, 2]), 4
    )
    assert arcs.tolist() == [0, 3, 4, 2] and prefix_sums.tolist() == [0, 5, 4, 6]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            create_documents_df(spark, []), TokenizerFile.load(jobs.WORD_TOKENIZER)
        )


@pytest.mark.parametrize("name", [jobs.BYTE_TOKENIZER, jobs.WORD_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(encoding, "CACHE_BYTES", 100_000)
    for texts in (
        [""],
        generate_edge_case_texts(100),
        generate_edge_case_texts(),
        REPETITIVE_TEXTS,
        generate_edge_case_texts(500),
        [" a"],
        [" a"],
    ):
        ids, offsets = encode(
            TokenizerFile.load(name), pa.array(["skipped", *texts])[1:], end_id=7
        )
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            [*expected, 7] for expected in reference_token_ids(name, texts)
        ]


def test_encodes_full_text_when_tokenizer_may_merge_across_words():
    config = TokenizerFile.load(jobs.BYTE_TOKENIZER).settings()
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_file = TokenizerFile(json.dumps(config))
    text = "one\ntwo three"
    ids, _ = encode(tokenizer_file, pa.array([text]), end_id=0)
    assert ids.tolist() == [*tokenizer_file.build().encode(text).ids, 0]
