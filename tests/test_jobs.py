"""End-to-end tests of every table-based job on sample, edge-case and empty datasets."""

import pytest

from quillstat.jobs import JOBS
from quillstat.operators import feed
from quillstat.plans import reading
from tests import awkward
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    get_sample_dir,
    settings,
    run_concurrently,
    write_tables,
)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(request, spark, tmp_path_factory):
    """Return the input directory and a completed future for each selected job."""
    if request.param == "sample":
        data_dir = get_sample_dir("sf0.01")
    else:
        tables = awkward.tables() if request.param == "awkward" else {}
        data_dir = write_tables(tmp_path_factory.mktemp(request.param), **tables)

    with settings(spark, LARGE_DATA_SETTINGS if request.param == "awkward" else {}):
        return data_dir, run_concurrently(
            request, lambda name: JOBS[name](spark, data_dir).toArrow()
        )


@pytest.fixture(scope="module")
def cut_runs(request, spark, tmp_path_factory):
    """Like ``runs`` on the edge-case dataset, but treat lines over 32 bytes as oversized."""
    data_dir = write_tables(tmp_path_factory.mktemp("cut"), **awkward.tables())
    with pytest.MonkeyPatch.context() as patch, settings(spark, LARGE_DATA_SETTINGS):
        patch.setattr(feed, "BYTE_BITS", feed.BLOCK_BITS + 5)
        return data_dir, run_concurrently(
            request, lambda name: JOBS[name](spark, data_dir).toArrow()
        )


@pytest.mark.parametrize("name", [name for name in JOBS if hasattr(reading, name)])
def test_splitting_blocks_at_long_lines_preserves_results(cut_runs, name):
    data_dir, futures = cut_runs
    assert_matches_sql(futures[name].result(), name, data_dir)
