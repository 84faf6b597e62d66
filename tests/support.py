"""Shared test helpers for building small tables and comparing results."""

import io
import math
import os
import re
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import ModuleType
from urllib.parse import unquote, urlparse

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quillstat.sources.tables import SCHEMAS
from quillstat.statements import build_statement

START = datetime(2024, 3, 4, tzinfo=UTC)

# Disable auto-broadcast joins and partition coalescing so small tables are planned like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START`` (midnight UTC)."""
    return START + timedelta(seconds=seconds)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    request: pytest.FixtureRequest, run_job: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``run_job`` with the ``name`` of each selected test that uses the requesting fixture.

    Jobs run concurrently because each uses only one core on small tables. Blocks until all finish.
    """
    fixture_name = request.fixturename
    fixture_param = getattr(request, "param", None)
    test_params = (
        item.callspec.params
        for item in request.session.items
        if fixture_name in item.fixturenames
    )
    names = [
        params["name"]
        for params in test_params
        if params.get(fixture_name) == fixture_param
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in names}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text (the final AQE plan if ``df`` has been collected)."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().rsplit("\n+- == Initial Plan ==", 1)[0]


def sum_shuffle_metric(
    query: DataFrame | StreamingQuery, key_pattern: str, metric: str
) -> int:
    """Run ``query`` and sum ``metric`` over shuffles whose partitioning matches ``key_pattern``.

    For a streaming query, only the last micro-batch is measured.
    """

    def sum_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        children = node.children()
        total = sum(sum_subtree(children.apply(i)) for i in range(children.size()))
        if node.nodeName() == "Exchange" and re.search(
            key_pattern, node.outputPartitioning().toString()
        ):
            total += node.metrics().apply(metric).value()
        return total

    if isinstance(query, StreamingQuery):
        query.processAllAvailable()
        return sum_subtree(query._jsq.streamingQuery().lastExecution().executedPlan())
    query.collect()
    return sum_subtree(query._jdf.queryExecution().executedPlan().executedPlan())


def track_staged_sizes(
    monkeypatch: pytest.MonkeyPatch, module: ModuleType
) -> list[int]:
    """Patch ``module.stage`` to append each staged table's size in bytes to the returned list."""
    original_stage, sizes = module.stage, []

    def stage_and_record_size(df: DataFrame) -> DataFrame:
        staged_df = original_stage(df)
        paths = (Path(unquote(urlparse(uri).path)) for uri in staged_df.inputFiles())
        sizes.append(sum(path.stat().st_size for path in paths))
        return staged_df

    monkeypatch.setattr(module, "stage", stage_and_record_size)
    return sizes


def spelled(number: int) -> str:
    """Encode a number as a synthetic word by mapping each digit to a letter."""
    return str(number).translate(str.maketrans("0123456789", "bcdfghjklq"))


def get_sample_dir(size: str) -> str:
    """Return the sample dataset directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], size)


def append_rows(data_dir: Path | str, table: str, rows: list[tuple]) -> None:
    """Append rows to a table as a new Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``data_dir``, leaving unspecified tables empty."""
    for table in SCHEMAS:
        append_rows(data_dir, table, tables.get(table, []))
    return str(data_dir)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(table)
        return conn.sql(query).to_arrow_table()


def sql_rows(statement_name: str, data_dir: str) -> list[tuple]:
    """Run the named SQL statement and return its sorted rows."""
    return collect_sorted_rows(run_sql(build_statement(statement_name), data_dir))


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows sorted by their non-float values, so rounding errors cannot affect the order."""
    rows = zip(
        *(column.to_pylist() for column in _to_arrow(result).columns), strict=True
    )
    return sorted(
        rows, key=lambda row: [str(v) for v in row if not isinstance(v, float)]
    )


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two ``collect_sorted_rows`` results match within floating-point tolerance."""
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: DataFrame | pa.Table, statement_name: str, data_dir: str
) -> None:
    """Assert that a result's columns, types and rows match those of the named SQL statement."""
    actual, expected = _to_arrow(result), run_sql(
        build_statement(statement_name), data_dir
    )
    assert actual.column_names == expected.column_names
    assert [t.id for t in actual.schema.types] == [t.id for t in expected.schema.types]
    assert len(actual) == len(expected)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    scalar_columns = (
        field.name for field in actual.schema if not pa.types.is_nested(field.type)
    )
    sort_keys = [
        (column, "ascending")
        for column in scalar_columns
        if column not in float_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for column in actual.column_names:
        actual_values = actual[column]
        expected_values = expected[column]
        if column in float_columns:
            assert actual_values.is_null().equals(expected_values.is_null()), column
            np.testing.assert_allclose(
                actual_values, expected_values, rtol=1e-9, atol=1e-9, err_msg=column
            )
        elif not actual_values.equals(expected_values):
            assert actual_values.to_pylist() == expected_values.to_pylist(), column
