import duckdb
import pytest

from quillstat.llm import jobs, statements
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_dir


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.text_duplicates, statements.TEXT_DUPLICATES_SQL),
        (jobs.embedding_duplicates, statements.EMBEDDING_DUPLICATES_SQL),
        (jobs.target_likeness, statements.TARGET_SIMILARITY_SQL),
    ],
    ids=["text_duplicates", "embedding_duplicates", "target_likeness"],
)
def test_job_matches_reference_sql(spark, job, statement):
    data_dir = get_sample_dir("sf0.001")
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "labels"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").to_view(table)
        expected = conn.sql(statement).to_arrow_table()
    result = job(spark, data_dir).toArrow()
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert_same_rows(collect_sorted_rows(result), collect_sorted_rows(expected))
