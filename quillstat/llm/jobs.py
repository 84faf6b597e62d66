"""Jobs that run each training-data operator on a full table with production parameters.

The jobs return compact reports, with checksums in place of token ids and text. Call the operators
directly to get the data itself.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    transform,
    zeroifnull,
)

from quillstat.llm import (
    embedding_dedup,
    jaccard,
    lm_scoring,
    mixing,
    packing,
    quality,
    secret_scan,
    sharding,
    token_counts,
    token_store,
)
from quillstat.llm.encoding import TokenizerFile
from quillstat.sources.scratch import new_scratch_path, stage
from quillstat.sources.tables import Tables

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 1024
N_SHARDS = 40


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of a Parquet table in the input directory."""
    return spark.read.parquet(Tables(spark, data_dir).path(name))


def standard_mix(docs: DataFrame) -> mixing.Mix:
    """Plan a mix of 1.5x the corpus, with source weights cycling 3, 1, 2 and a 2-epoch cap."""
    return mixing.plan_mix(
        docs, mixing.cycled_weights(3, 1, 2), budget=1.5, max_epochs=2
    )


def standard_packing(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of ``SEQUENCE_TOKENS``, using byte-level BPE and end id 0."""
    tokenizer = TokenizerFile.load(BYTE_TOKENIZER)
    return packing.pack_documents(docs, tokenizer, end_id=0, capacity=SEQUENCE_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and its source's target in the standard mix."""
    decisions = standard_mix(read_table(spark, data_dir)).decisions()
    sampled_words = (col("size") * col("copies")).alias("taken")
    return decisions.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report near-duplicate embedding links and groups per label, at cosine similarity 0.98."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), 0.98
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a token store, then read each document back through the index and report on it."""
    docs = read_table(spark, data_dir)
    tokenizer = TokenizerFile.load(WORD_TOKENIZER)
    store = token_store.write_store(
        docs, output_dir or new_scratch_path(spark), tokenizer, end_id=2
    )
    fetched = store.fetch(store.keys())
    return fetched.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot, and its shard if the shard count grew by one."""
    size = (zeroifnull(octet_length("text")).cast("long") + 16).alias("size")
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    rows = stage(read_table(spark, data_dir).select("doc_id", size, checksum))
    sharded = sharding.assign_shards(
        rows, sharding.build_balanced_tree(N_SHARDS), ties=["text_crc32"]
    )
    grown_shard = sharding.shard_for_key(
        "doc_id", sharding.build_balanced_tree(N_SHARDS + 1)
    ).alias("grown_shard")
    return sharded.select(
        *rows.columns, lit("key").alias("law"), "shard", "slot", grown_shard
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the known-pattern spans.

    Known-pattern spans cover the whole match, so an assignment's span starts at the keyword.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    known_kinds = [pattern.kind for pattern in secret_scan.KNOWN_PATTERNS]
    return secret_scan.find_secrets(
        read_table(spark, data_dir), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return jaccard.find_near_duplicate_groups(read_table(spark, data_dir))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the sequence length."""
    tokenizer = TokenizerFile.load(BYTE_TOKENIZER)
    docs = token_counts.count_tokens(read_table(spark, data_dir), tokenizer)
    n_bytes = zeroifnull(octet_length("text")).cast("long").alias("n_bytes")
    over_limit = (col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit")
    return docs.select("doc_id", n_bytes, "n_tokens", over_limit)


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents against those labelled high-quality and non-toxic; lower is more similar."""
    target_labels = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    return lm_scoring.cross_entropy_difference(
        read_table(spark, data_dir), target_labels
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality rules."""
    return quality.score_quality(
        read_table(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece in the packed training sequences."""
    pieces = standard_packing(read_table(spark, data_dir))
    return with_checksums(pieces).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add the CRC-32 checksum of each packed piece's token ids."""
    placement_cols = "doc_tokens", "sequence_id", "offset"
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, *placement_cols, "ids")
