"""Synthetic documents and pure-Python reference implementations of shared operator logic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quillstat.llm.encoding import TokenizerFile
from tests.support import get_sample_dir, spelled

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row size draw block rank copies weight target shard slot spans kept n_words n_tokens node group
    found winner text_digest lookup_key sieve_word ids start offset length count in_target score
""".split()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of random synthetic words."""
    rng = random.Random(seed)
    return " ".join(spelled(rng.randrange(vocab_size)) for _ in range(n_words))


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, duplicates, ID collisions, Unicode and a long text."""
    return [
        (1, generate_text(1, 80), "a"),
        (1, generate_text(1, 80), "a"),
        (2, generate_text(2, 70), "a"),
        (2, generate_text(3, 90), "b"),
        (None, generate_text(4, 60), "b"),
        (None, None, None),
        (3, None, "c"),
        (4, "", "c"),
        (5, " \t\r\n\x0b\x0c", "c"),
        (6, "one", None),
        (7, "ONE ", None),
        (8, "Ünï\u00a0côde \U0001f600 e\u0301\x00 \u2003x\x1cy\x85 İ ΣΑΣ \ufeff", "é"),
        (9, "it's  <|endoftext|> we'll\n\n\n  stop<|endoftext|>", "\U0001f600"),
        (-(2**63), generate_text(5, 55), "\uffff"),
        (2**63 - 1, generate_text(6, 300_000), "long"),
    ]


def sample_rows() -> list[tuple]:
    """Read the document rows of the sample dataset."""
    table = pq.read_table(
        f"{get_sample_dir('sf0.01')}/documents.parquet", columns=DOCUMENT_SCHEMA.names
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def make_document_rows(*texts: str | None) -> list[tuple]:
    """Build document rows with a single source and sequential IDs starting at 0."""
    return [(doc_id, text, "s") for doc_id, text in enumerate(texts)]


def _table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a three-partition DataFrame of documents with ``CONFLICTING_COLUMNS`` added."""
    docs = spark.createDataFrame(_table(rows)).repartition(3)
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def write_documents(data_dir: Path, rows: list[tuple]) -> str:
    """Write documents plus ``CONFLICTING_COLUMNS`` to three Parquet files; return ``data_dir``."""
    (data_dir / "documents.parquet").mkdir(parents=True)
    for part in range(3):
        table = _table(rows[part::3])
        for name in CONFLICTING_COLUMNS:
            table = table.append_column(
                name, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, data_dir / "documents.parquet" / f"{part}.parquet")
    return str(data_dir)


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    """Return the token IDs from encoding each full text with the ``tokenizers`` library."""
    tokenizer = TokenizerFile.load(tokenizer_name).build()
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
