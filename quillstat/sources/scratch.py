"""Intermediate results, kept in shared storage so that they survive executor loss.

Each Spark application creates its own folder for staged tables and deletes it on exit.
"""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from threading import RLock
from weakref import WeakKeyDictionary, WeakSet

from pyspark.sql import DataFrame, SparkSession

from quillstat.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_LOCK = RLock()
_LOCAL_FOLDERS = WeakKeyDictionary()
_STAGING_FOLDERS = WeakKeyDictionary()
_SHIPPED = WeakSet()
_STAGED_PATHS: ContextVar[list[str]] = ContextVar("staged")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without one. It gets a temporary folder for as long as it lives.
    """
    context = spark.sparkContext
    with _LOCK:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
        if not folder:
            if context.master.partition("[")[0] != "local":
                raise ValueError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors reach"
                )
            temp_dir = tempfile.TemporaryDirectory(
                prefix="quillstat-", ignore_cleanup_errors=True
            )
            _LOCAL_FOLDERS[context], folder = temp_dir, temp_dir.name
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/quillstat-{uuid.uuid4().hex}"


def _get_staging_folder(spark: SparkSession) -> files.ManagedFolder:
    with _LOCK:
        if spark.sparkContext not in _STAGING_FOLDERS:
            _STAGING_FOLDERS[spark.sparkContext] = files.ManagedFolder(
                spark, new_scratch_path(spark)
            )
        return _STAGING_FOLDERS[spark.sparkContext]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint so that a plan can reuse it without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(
    df: DataFrame,
    target_session: SparkSession | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Materialize ``df`` as Parquet so that the optimizer has accurate size statistics.

    A checkpoint inherits its plan's size estimate, which prevents a small result of a large input
    from being broadcast before the other side is shuffled, and grows without bound in a loop.
    The result is bound to ``target_session``, which defaults to the session of ``df``.
    """
    name = uuid.uuid4().hex
    _STAGED_PATHS.get([]).append(name)
    path = f"{_get_staging_folder(df.sparkSession).path}/{name}"
    df.write.parquet(path, compression=compression)
    return (target_session or df.sparkSession).read.schema(df.schema).parquet(path)


@contextmanager
def released(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged within the block on exit. The block must write out its results."""
    staged_names = []
    reset_token = _STAGED_PATHS.set(staged_names)
    try:
        yield
    finally:
        _STAGED_PATHS.reset(reset_token)
        for name in staged_names:
            _get_staging_folder(spark).remove(name)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so tasks can import it without installation."""
    package_dir = Path(__file__).parents[1]
    with _LOCK:
        # A package imported from an archive was already submitted with the application.
        if spark.sparkContext in _SHIPPED or not package_dir.is_dir():
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{_get_staging_folder(spark).path}/quillstat-{uuid.uuid4().hex}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.resolve_uri(spark, path))
        _SHIPPED.add(spark.sparkContext)
