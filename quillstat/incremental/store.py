"""Base class for incremental stores: idempotent merges and time-based batching of a log."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds, xxhash64

from quillstat.functions.numbers import period_start
from quillstat.sources.outputs import Output, Version
from quillstat.sources.scratch import released

WEEK_SECONDS = 7 * 24 * 3600


class IncrementalStore(ABC):
    """An output table updated incrementally from a log with a ``fetched_at`` column."""

    # Columns that identify a log row, so that checksums don't need to read the text payloads.
    identity: tuple[str, ...]

    def __init__(self, output: Output) -> None:
        self.output = output

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored table."""

    @abstractmethod
    def _apply(self, version: Version, batch: DataFrame) -> None:
        """Write the batch's changes to ``version``."""

    def merge(self, batch: DataFrame, label: str) -> None:
        """Merge an arbitrary batch of log rows, unless ``label`` is already committed."""
        if not self.output.has(label):
            with released(self.output.spark), self.output.commit(label) as version:
                self._apply(version, batch)

    def load(self, log: DataFrame, period_seconds: int = WEEK_SECONDS) -> DataFrame:
        """Merge the full log, one batch per period, and return the table.

        Each batch label includes a checksum of the period's rows, so a period is merged exactly
        when its rows differ from every committed batch. This covers late-arriving rows, deleted
        rows and an entirely different log.
        """
        fetched_at = col("fetched_at")
        checksum_expr = F.sum(xxhash64(*self.identity).cast("decimal(38)"))
        periods = log.groupBy(
            unix_seconds(period_start(fetched_at, period_seconds))
        ).agg(checksum_expr)
        for start, checksum in sorted(periods.collect()):
            end = start + period_seconds
            start_ts, end_ts = (timestamp_seconds(lit(bound)) for bound in (start, end))
            label = f"from_{start}_to_{end}_{int(checksum) % 2**64:016x}".replace(
                "-", "minus_"
            )
            self.merge(
                log.filter((fetched_at >= start_ts) & (fetched_at < end_ts)), label
            )
        return self.read()
