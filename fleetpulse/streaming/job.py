"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.session import overriding
from fleetpulse.sources.batch_table import BatchTable
from fleetpulse.sources.history_table import HistoryTable
from fleetpulse.sources.workspace import materialize, scratch_scope


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one shared ``folder``.

    Writes are idempotent: on restart, Spark replays the unfinished batch with the same ID, and the
    tables skip IDs they have already committed. No job sets a watermark, so late rows are kept.
    """

    output_mode = "append"
    stateful = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.stream_settings: dict[str, str] = {}

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start with trigger interval ``every`` (e.g. ``"1 minute"``), or availableNow if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.foreachBatch(self._take_batch)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with overriding(streams[0].sparkSession, self.stream_settings):
            return writer.start()

    def run(self, *streams: DataFrame, every: str | None = None) -> DataFrame:
        """Start the job, await termination, and return its ``result``."""
        self.start(*streams, every=every).awaitTermination()
        return self.result()

    def table(self, name: str, schema: str, keys: Sequence[str] = ()) -> BatchTable:
        """Open an output table, or a state table bounded by the fleet size."""
        return BatchTable(self.spark, f"{self.folder}/{name}", schema, keys)

    def history(
        self, name: str, schema: str, keys: Sequence[str], **layout
    ) -> HistoryTable:
        """Open an unbounded table used for lookups in every batch."""
        return HistoryTable(self.spark, f"{self.folder}/{name}", schema, keys, **layout)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the prepared stream to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Spark's state store only advances on evaluation, so materialize even skipped batches.
            self.process(
                materialize(batch_df, "batch") if self.stateful else batch_df, batch_id
            )
