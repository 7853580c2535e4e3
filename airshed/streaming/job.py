"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airshed.operators.latest import latest_per_key
from airshed.sinks.commits import AppendTable, KeyedTable
from airshed.sources.tables import stream_table

logger = logging.getLogger(__name__)

# Number of batches per day at a five-minute trigger interval.
COMPACTION_INTERVAL = 288


class StreamJob(ABC):
    """A streaming job that reads the `inputs` tables and writes its output tables and checkpoint under `folder`.

    Writes are idempotent commits keyed by batch id. A job restarted with the same folder replays at most the
    unfinished batch and skips existing commits, so no rows are lost or duplicated.
    """

    inputs: tuple[str, ...]
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: list[AppendTable] = []

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Combine the input streams into a single stream whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def streams_from(
        self, data_dir: str, files_per_batch: int | None = None
    ) -> list[DataFrame]:
        """Return the job's input streams, read from `data_dir`."""
        return [
            stream_table(self.spark, data_dir, name, files_per_batch)
            for name in self.inputs
        ]

    def start(
        self,
        streams: Sequence[DataFrame],
        interval: str | None = None,
        compact_every: int = COMPACTION_INTERVAL,
    ) -> StreamingQuery:
        """Start the query with a trigger `interval` such as `"5 minutes"`, or with `availableNow` if none is given.

        Each batch adds files to the tables, so they are compacted every `compact_every` batches (0 disables this).
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with ExitStack() as stack:
                for table in self._tables:
                    stack.enter_context(table.listed_once())
                self.apply(batch, batch_id)
            logger.info("%s applied batch %d", type(self).__name__, batch_id)
            if compact_every and (batch_id + 1) % compact_every == 0:
                self.compact()

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )

    def catch_up(self, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all new files in `data_dir` and return the `result`."""
        self.start(self.streams_from(data_dir, files_per_batch)).awaitTermination()
        return self.result()

    def compact(self) -> None:
        """Compact each table's small commits. Safe to call while the stream is running."""
        for table in self._tables:
            table.compact()

    def _append_table(
        self, name: str, schema: str, day: Column | None = None
    ) -> AppendTable:
        table = AppendTable(self.spark, f"{self.folder}/{name}", schema, day)
        self._tables.append(table)
        return table

    def _keyed_table(
        self, name: str, schema: str, keys: Sequence[str], day: Column | None = None
    ) -> KeyedTable:
        table = KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys, day)
        self._tables.append(table)
        return table


def upsert_latest_polls(table: KeyedTable, batch_id: int, polls: DataFrame) -> None:
    """Upsert polls, keeping the highest `doc_id` per key regardless of arrival order."""

    def get_latest_polls(df: DataFrame) -> DataFrame:
        return latest_per_key(df.select(*table.columns), table.keys, ["doc_id"])

    table.merge(batch_id, get_latest_polls(polls), get_latest_polls)
