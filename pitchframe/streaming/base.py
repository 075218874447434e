"""Base class for streaming jobs that maintain a table."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pitchframe.workspace import scratch_scope


class TableStream(ABC):
    """A streaming job that merges micro-batches into tables stored under one directory.

    Arbitrarily late data is accepted, so state can never expire. It is therefore kept in tables on
    shared storage rather than in the executors' state stores. Each batch is computed from the
    table state prior to that batch, so retrying it after a failure is idempotent.
    """

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer. The caller sets the trigger and starts the query."""
        writer = stream_df.writeStream.foreachBatch(scratch_scope()(self.process))
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint")

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result table."""

    def quarantine(self, rejected_df: DataFrame, batch_id: int) -> None:
        """Write a batch's rejected rows to the quarantine directory."""
        rejected_df.write.mode("overwrite").parquet(
            f"{self.folder}/quarantine/batch={batch_id}"
        )
