import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from quillstat.llm import jobs, packing
from quillstat.llm.encoding import TOKEN_ID_DTYPE, TokenizerFile
from quillstat.llm.packing import (
    Piece,
    assemble_sequences,
    iter_packing_patterns,
    pack_documents,
)
from tests.llm.support import (
    sort_rows,
    create_documents_df,
    reference_token_ids,
    make_document_rows,
)
from tests.support import get_physical_plan


def test_each_token_is_packed_exactly_once_and_sequences_are_nearly_full(spark, corpus):
    data_dir, docs = corpus
    pieces_df = jobs.standard_packing(jobs.read_table(spark, data_dir))
    rows = sorted(pieces_df.collect(), key=lambda row: row.offset)

    expected = Counter()
    for (doc_id, _, _), ids in zip(
        docs, reference_token_ids(jobs.BYTE_TOKENIZER, [d[1] for d in docs])
    ):
        expected.update(
            (doc_id, len(ids) + 1, *indexed_token)
            for indexed_token in enumerate([*ids, 0])
        )
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for row in rows:
        ids = np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()
        actual.update(
            (row.doc_id, row.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, row.start)
        )
        assert (
            row.length == len(ids) > 0
            and row.offset == sequence_lengths[row.sequence_id]
        )
        sequence_lengths[row.sequence_id] += row.length
    assert actual == expected
    assert all(length <= 1024 for length in sequence_lengths.values())
    assert sum(length < 1016 for length in sequence_lengths.values()) <= 3
    assert "Exchange" not in get_physical_plan(pieces_df)

    expected_report = [(*row[:3], zlib.crc32(row.ids), *row[3:6]) for row in rows]
    assert sort_rows(jobs.packed_pieces(spark, data_dir)) == sort_rows(expected_report)


@pytest.mark.parametrize("seed", range(30))
def test_each_packing_pattern_minimizes_slack(seed):
    remaining = Counter(random.Random(seed).choices(range(3, 8 + seed), k=12))
    for pattern, repeats in iter_packing_patterns(dict(remaining), 40):
        for _ in range(repeats):
            *others, longest = sorted(remaining.elements())
            subset_sums = (
                sum(subset) for n in range(12) for subset in combinations(others, n)
            )
            best_length = longest + max(
                total for total in subset_sums if longest + total <= 40
            )
            assert (
                pattern <= remaining
                and longest in pattern
                and sum(pattern.elements()) == best_length
            )
            remaining -= pattern
    assert not remaining


def test_subset_sum_packing_fills_gaps_left_by_greedy_packing():
    patterns = list(
        iter_packing_patterns({50: 1000, 40: 1000, 30: 2000, 25: 2000}, 100)
    )
    assert patterns == [({50: 2}, 500), ({40: 1, 30: 2}, 1000), ({25: 4}, 500)]


def test_full_pool_is_packed_before_reading_more_input(monkeypatch):
    monkeypatch.setattr(packing, "POOL_TOKENS", 1000)
    documents = (Piece(n, 5, 0, bytes(5 * TOKEN_ID_DTYPE.itemsize)) for n in range(100))
    sequences = packing._pack_sequences(documents, capacity=10, max_slack=10)
    first_sequence = next(sequences)
    skipped_id = next(documents).doc_id
    packed_ids = [
        piece.doc_id for sequence in [first_sequence, *sequences] for piece in sequence
    ]
    assert skipped_id < 30 and sorted([*packed_ids, skipped_id]) == list(range(100))


def test_extra_splits_can_be_disabled_and_power_of_two_lengths_are_not_padded(spark):
    docs_df = create_documents_df(
        spark, make_document_rows(*(" a" * n for n in (10, 10, 7)))
    ).coalesce(1)
    tokenizer = TokenizerFile.load(jobs.BYTE_TOKENIZER)
    assert (
        pack_documents(docs_df, tokenizer, 0, 16, max_slack=0)
        .select("sequence_id")
        .distinct()
        .count()
        == 2
    )

    unsplit_df = assemble_sequences(
        pack_documents(docs_df, tokenizer, 0, 16, max_slack=16), pad_id=9, capacity=16
    )
    sequences = sorted(
        np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist() for row in unsplit_df.collect()
    )
    assert sequences == [[257] * 7 + [0], *[[257] * 10 + [0] + [9] * 5] * 2]
