"""Pipeline that converts raw documents into packed training sequences.

``python corpus_pipeline.py --input <folder> --output <folder>`` persists the output of every stage.
Each stage takes a Spark session, the previous stage's documents, and the input directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from quillstat import build_session
from quillstat.llm import jaccard, jobs, quality, secret_scan
from quillstat.llm.columns import nest_input_columns, unnest_input_columns
from quillstat.sources.outputs import Output
from quillstat.sources.scratch import released


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, too short or repetitive."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Texts without words are all kept."""
    return jaccard.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` where the text changed. No rows are dropped."""
    if "n_chars" not in docs.columns:
        return secret_scan.redact_secrets(docs)
    redacted = secret_scan.redact_secrets(nest_input_columns(docs, "text"))
    is_changed = col("text") != col("row.text")
    n_chars = when(is_changed, length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return unnest_input_columns(redacted.withColumn("row", row))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample with the standard source mix, emitting each row zero, one or two times."""
    return jobs.standard_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return each sequence's segments with their ids."""
    return jobs.with_checksums(jobs.standard_packing(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each writes a table of its name, which the next reads."""
    docs = jobs.read_table(spark, sf_dir)
    with Output(spark, output_dir).commit() as version:
        for name, transform in STAGES:
            with released(spark):
                docs = version.write(name, transform(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Parse the command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training sequences."
    )
    parser.add_argument(
        "--input", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the table of each stage"
    )
    args = parser.parse_args()
    run(build_session(), args.input, args.output)


if __name__ == "__main__":
    main()
