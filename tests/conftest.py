import pytest

from quillstat import build_session
from tests import awkward
from tests.support import get_sample_dir, write_tables


@pytest.fixture(scope="session", autouse=True)
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so use one with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["sample", "awkward"])
def either_library(request, tmp_path):
    """Return an input directory, parametrized over the sample and edge-case datasets."""
    if request.param == "sample":
        return get_sample_dir("sf0.01")
    return write_tables(tmp_path / "awkward", **awkward.tables())
