import pytest

from tests.llm.support import edge_case_rows, sample_rows, write_documents
from tests.support import LARGE_DATA_SETTINGS, get_sample_dir, settings


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request, spark, tmp_path):
    """Yield an input directory and its document rows. Edge cases use large-table query plans."""
    if request.param == "sample":
        yield get_sample_dir("sf0.01"), sample_rows()
        return
    rows = edge_case_rows() if request.param == "odd" else []
    with settings(spark, LARGE_DATA_SETTINGS if rows else {}):
        yield write_documents(tmp_path / "input", rows), rows
