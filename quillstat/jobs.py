"""Job registry used by the CLI and by schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quillstat.plans import (
    catalog,
    cleaning,
    estimates,
    folders,
    incremental,
    learning,
    pairs,
    profiles,
    reading,
    requests,
    texts,
    words,
)
from quillstat.sources.outputs import Output
from quillstat.streaming import jobs as streams

_MODULES = (
    requests,
    catalog,
    texts,
    folders,
    cleaning,
    words,
    profiles,
    reading,
    pairs,
    estimates,
    learning,
    incremental,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def run(
    spark: SparkSession, name: str, data_dir: str, output_dir: str, **options
) -> DataFrame:
    """Run a job. If it writes no tables itself, publish its result to ``output_dir`` as ``name``."""
    job = JOBS[name]
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, output_dir, **options)
    return Output(spark, output_dir).publish(name, job(spark, data_dir, **options))
