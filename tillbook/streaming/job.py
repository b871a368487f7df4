"""Base class for streaming jobs: query startup, checkpoint recovery and output table locations."""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.sources.versioned import BatchLog, KeyedTable


class StreamJob(ABC):
    """A streaming job that writes its micro-batches to tables under `output`.

    The checkpoint is stored in `output/progress`, so a job with the same `output` resumes where the
    last run stopped. Spark may then replay one micro-batch, which the tables detect by its batch ID (`version`).
    """

    def __init__(self, updates: DataFrame, output: str):
        self.spark = updates.sparkSession
        self.updates = updates
        self.output = output

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, version: int) -> None:
        """Write one micro-batch, which must be materialized if it is read more than once.

        To keep replays idempotent, prior state must be read as it was `before` this version.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its output tables."""

    def start(self, trigger_interval: str | None = None) -> list[StreamingQuery]:
        """Run a micro-batch every `trigger_interval`, e.g. '1 minute'. By default, process available input and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.updates.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.output}/progress"
        )
        return [writer.trigger(**trigger).foreachBatch(self.write_batch).start()]

    def catch_up(self) -> Self:
        """Process all available input, blocking until done."""
        for query in self.start():
            query.awaitTermination()
        return self

    def log(self, name: str, schema: str, *partition_by: str) -> BatchLog:
        return BatchLog(self.spark, f"{self.output}/{name}", schema, partition_by)

    def table(self, name: str, schema: str, *keys: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output}/{name}", schema, keys)
