"""Write streams to an output directory with exactly-once semantics across restarts."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quillstat.sources.outputs import KeyedTable, Output, Version

# State store defaults. Values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query, with a ``read`` callable that returns its output table."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all input that has arrived since the last run, stop, and return the table."""
        self._start(self.writer.trigger(availableNow=True)).awaitTermination()
        return self.read()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Keep processing input in the background until the returned query is stopped."""
        return self._start(self.writer.trigger(processingTime=interval))

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        # A query copies the session config on start, so the defaults can be unset right afterwards.
        conf = self.spark.conf
        sc = self.spark.sparkContext
        defaults = dict(STATE_SETTINGS)
        if sc.master.startswith("local"):
            # Each partition opens a state store, and Spark's default of 200 overloads one machine.
            defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        with _START_LOCK:
            missing_keys = [key for key in defaults if conf.get(key, None) is None]
            try:
                for key in missing_keys:
                    conf.set(key, defaults[key])
                return writer.start()
            finally:
                for key in missing_keys:
                    conf.unset(key)


def _create_writer(stream: DataFrame, output: Output) -> DataStreamWriter:
    return stream.writeStream.option(
        "checkpointLocation", f"{output.folder}/stream_state"
    )


def commit_batches(
    stream: DataFrame,
    output: Output,
    process_batch: Callable[[Version, DataFrame], None],
    read: Callable[[], DataFrame],
) -> StreamJob:
    """Pass each micro-batch's new and updated rows to ``process_batch``, one commit per batch."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch_{batch_id}"
        if output.has(label):
            # The batch was committed but not checkpointed. Replay it only to update stream state.
            batch_df.write.format("noop").mode("append").save()
            return
        with output.commit(label) as version:
            process_batch(version, batch_df)

    writer = (
        _create_writer(stream, output).outputMode("update").foreachBatch(commit_batch)
    )
    return StreamJob(output.spark, writer, read)


def upsert_rows(
    stream: DataFrame, output: Output, table_name: str, key_cols: list[str]
) -> StreamJob:
    """Upsert a streaming aggregation into a table, keeping the latest row for each key."""
    table = KeyedTable(output, table_name, stream.schema, key_cols)
    return commit_batches(stream, output, table.upsert, table.read)


def append_rows(stream: DataFrame, output: Output, table_name: str) -> StreamJob:
    """Append a stream's rows to a Parquet directory using Spark's exactly-once file sink."""
    path = f"{output.folder}/{table_name}"
    writer = _create_writer(stream, output).format("parquet").option("path", path)
    reader = output.spark.read.schema(stream.schema)
    return StreamJob(output.spark, writer, lambda: reader.parquet(path))
