"""Base class for all streaming jobs.

Late rows must never be dropped, so there is no watermark, and Spark's state store would grow
unbounded as a second copy of the result. These jobs keep their state in the result tables instead:
each micro-batch is aggregated independently and committed to a ``Store`` under its batch ID.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paperloom.sources.store import Store, TableSpec


class StreamJob(ABC):
    """Incrementally updates the tables at ``path``. The checkpoint is stored there too, so they stay in sync."""

    tables: Mapping[str, TableSpec] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(spark, path, self.tables)

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Commit the micro-batch's changes to the store as ``version``."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the query, resuming from its checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.store.path}/_checkpoint"
        )
        return (
            (writer.trigger(**trigger) if trigger else writer)
            .foreachBatch(self._apply_once)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch idempotently, since Spark may replay the last committed batch after a restart."""
        committed_version = self.store.version
        if batch_id < committed_version:
            raise RuntimeError(
                f"The checkpoint of {self.store.path} is older than its tables"
            )
        if batch_id > committed_version:
            self.apply(batch_df, batch_id)
