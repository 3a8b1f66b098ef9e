"""Base class for streaming jobs: output directory, checkpointing and idempotent commits.

A transaction can be corrected months later, so late data is never dropped and state never expires.
Jobs therefore merge each batch into persisted tables instead of using Spark's state store.
"""

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdfast.sources.scratch import short_lived


class StreamJob(ABC):
    """Merges micro-batches into tables under one directory.

    Batch ``n`` is always written as commit ``n + 1`` and computed from the tables as of commit
    ``n``. Spark retries an unfinished batch after a restart, and the retry performs only the
    missing writes.
    """

    def __init__(self, folder: str):
        self.folder = folder

    @abstractmethod
    def apply(self, batch: DataFrame, commit: int) -> None:
        """Write one micro-batch. Must be idempotent for a given commit."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the job. Without a trigger, micro-batches run back to back."""
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        writer = writer.foreachBatch(self._on_batch)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the :meth:`result`."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with short_lived(batch.sparkSession):
            self.apply(batch, batch_id + 1)
