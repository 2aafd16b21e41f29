"""Base class for streaming jobs, handling the output directory, checkpointing and triggers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardmill.scratch import create_scratch_folder, scratch_scope
from cardmill.session import overridden
from cardmill.sources.warehouse import Warehouse


class StreamJob(ABC):
    """Streams source tables into tables under ``folder``. Reusing a folder resumes from its checkpoint.

    Spark replays the unfinished micro-batch after a restart, so ``apply`` must be idempotent.
    """

    output_mode: ClassVar[str] = "append"
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str | None = None,
        max_bytes_per_batch: str | None = None,
    ) -> None:
        self.spark = spark
        self.warehouse = Warehouse(spark, source)
        self.folder = folder or create_scratch_folder(spark, type(self).__name__)
        self._max_bytes_per_batch = max_bytes_per_batch

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the output table."""

    def landed(self, table: str) -> DataFrame:
        return self.warehouse.stream(table, self._max_bytes_per_batch)

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``5 minutes``, or with ``availableNow`` if none is given."""
        writer = (
            self.rows()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_and_clean_up)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        # A streaming query copies the session config on start, so the overrides are only needed for this call.
        with overridden(self.spark, self.settings):
            return writer.start()

    def drain(self) -> DataFrame:
        """Process all available input and return the output table."""
        self.start().awaitTermination()
        return self.read()

    def _apply_and_clean_up(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply(batch_df, batch_id)
