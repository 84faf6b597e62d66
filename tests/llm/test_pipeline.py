import pytest
from pyspark.sql.functions import create_map, length, lit

import corpus_pipeline
from quillstat.llm import jobs
from quillstat.sources.outputs import Output
from tests.llm.support import (
    sort_rows,
    create_documents_df,
    reference_token_ids,
    edge_case_rows,
    generate_text,
    write_documents,
)


def test_each_stage_consumes_previous_stage_output(spark, corpus, tmp_path):
    data_dir, _ = corpus
    pieces_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    output = Output(spark, str(tmp_path / "out"))
    input_dtypes = jobs.read_table(spark, data_dir).dtypes
    stage_dfs = [output.read(name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(df.dtypes == input_dtypes for df in stage_dfs)

    filtered_ids, deduplicated_ids, redacted_ids, mixed_ids = (
        {row.doc_id for row in df.collect()} for df in stage_dfs
    )
    assert (
        filtered_ids
        >= deduplicated_ids
        == redacted_ids
        >= mixed_ids
        == {row.doc_id for row in pieces_df.collect()}
    )
    encoded = reference_token_ids(
        jobs.BYTE_TOKENIZER, [row.text for row in stage_dfs[-1].collect()]
    )
    assert sum(row.length for row in pieces_df.collect()) == sum(
        len(ids) + 1 for ids in encoded
    )


def test_pipeline_filters_deduplicates_redacts_and_mixes(spark, tmp_path):
    # The password is a dummy test value.
    rows = [
        (1, generate_text(1, 100), "a"),
        (2, generate_text(1, 101), "b"),
        (3, "too short", "a"),
        (4, " ".join([generate_text(4, 20)] * 5), "a"),
        (5, generate_text(5, 99) + " password=hunter22", "a"),
        *((n, generate_text(n, 100), "b") for n in range(10, 20)),
    ]
    corpus_pipeline.run(
        spark, write_documents(tmp_path / "in", rows), str(tmp_path / "out")
    )
    mixed_df = Output(spark, str(tmp_path / "out")).read("source_mix")
    small_source_rows = [
        (1, generate_text(1, 100)),
        (5, generate_text(5, 99) + " password=[REDACTED]"),
    ]
    assert sort_rows(
        mixed_df.filter("source = 'a'").select("doc_id", "text")
    ) == sort_rows(small_source_rows * 2)
    assert (
        mixed_df.filter("source = 'b'").count() == 14
        and mixed_df.filter("doc_id = 2").isEmpty()
    )


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows_and_preserves_columns(spark, name, apply):
    docs_df = create_documents_df(spark, edge_case_rows()).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df = docs_df.withColumn("dotted.name", create_map(lit(1), lit(2)))
    result = apply(spark, docs_df, "")
    assert result.dtypes == docs_df.dtypes
    assert set(map(repr, result.collect())) <= set(map(repr, docs_df.collect()))


def test_redaction_updates_character_count(spark):
    # The token is a dummy test value.
    rows = [("token=abcdef", 12), ("clean", None), (None, 3)]
    docs_df = spark.createDataFrame(rows, "text string, n_chars long")
    redacted_df = corpus_pipeline.redact_secrets(spark, docs_df, "")
    assert sort_rows(redacted_df) == sort_rows([("token=[REDACTED]", 16), *rows[1:]])
