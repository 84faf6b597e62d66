import zlib
from itertools import accumulate

import numpy as np
import pytest

from quillstat.llm import jobs, perfect_hash
from quillstat.llm.arrays import splitmix64
from quillstat.llm.encoding import TOKEN_ID_DTYPE, TokenizerFile
from quillstat.llm.token_files import TokenFiles
from quillstat.llm.token_store import TokenStore, write_store
from tests.llm.support import (
    sort_rows,
    create_documents_df,
    reference_token_ids,
    generate_text,
)


def test_documents_round_trip_in_doc_id_order(spark, corpus):
    data_dir, docs = corpus
    rows = jobs.stored_token_ids(spark, data_dir).orderBy("start").collect()
    encoded = reference_token_ids(jobs.WORD_TOKENIZER, [text for _, text, _ in docs])
    assert sort_rows(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in rows
    ) == sort_rows(
        (doc_id, len(ids) + 1, zlib.crc32(np.array([*ids, 2], TOKEN_ID_DTYPE)))
        for (doc_id, _, _), ids in zip(docs, encoded)
    )
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is not None, doc_id))
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]


@pytest.mark.parametrize("n", [0, 1, 2, 33, 100_000])
def test_hash_function_is_minimal_perfect_and_compact(n):
    keys = splitmix64(np.arange(n))
    widths, cells = perfect_hash.build(keys)
    assert sorted(perfect_hash.lookup_slots(keys, widths, cells)) == list(range(n))
    assert 8 * cells.nbytes <= 5.2 * n + 1000


def test_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        perfect_hash.build(np.array([5, 5], np.uint64))


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_key_lookup_with_and_without_spark(spark, tmp_path, end_id, id_type):
    docs = [(3 * n, generate_text(n, n % 20), "s") for n in range(400)]
    encoded = [
        [*ids, end_id]
        for ids in reference_token_ids(jobs.WORD_TOKENIZER, [d[1] for d in docs])
    ]
    store_dir = tmp_path / "token store"
    tokenizer = TokenizerFile.load(jobs.WORD_TOKENIZER)
    write_store(create_documents_df(spark, docs), str(store_dir), tokenizer, end_id)

    shard_paths = sorted((store_dir / "ids").iterdir())
    assert len(shard_paths) > 1
    assert np.concatenate(
        [np.fromfile(path, id_type) for path in shard_paths]
    ).tolist() == sum(encoded, [])

    files = TokenFiles.open(str(store_dir))
    assert [files.get(3 * n).tolist() for n in range(400)] == encoded
    assert all(files.get(3 * n + 1) is None for n in range(400))
    assert files.get(None) is None and files.get(3, copy=1) is None

    keys_df = spark.createDataFrame(
        [(9,), (9,), (10,), (None,), (1197,)], "doc_id long"
    )
    fetched_rows = TokenStore(spark, str(store_dir)).fetch(keys_df).collect()
    actual = sorted(
        (row.doc_id, np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist())
        for row in fetched_rows
    )
    assert actual == [(9, encoded[3]), (9, encoded[3]), (1197, encoded[399])]

    with pytest.raises(FileExistsError):
        write_store(create_documents_df(spark, docs), str(store_dir), tokenizer, end_id)


def test_failed_write_does_not_overwrite_committed_shard(tmp_path):
    files = TokenFiles(str(tmp_path), id_bytes=2)
    with files.create_shard(0) as file:
        file.write(b"good")
    with pytest.raises(ConnectionError), files.create_shard(0) as file:
        file.write(b"go")
        raise ConnectionError
    assert (tmp_path / "ids" / "000000.bin").read_bytes() == b"good"
