"""Base classes for streaming jobs: checkpointing, one-off and scheduled runs, and shutdown."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwind.session import default_settings, is_single_machine
from tillwind.sources.paths import SharedPath
from tillwind.sources.tables import Batch

REFRESH_INTERVAL = "5 minutes"

_STREAM_SETTINGS = {
    # Keep state on disk instead of the executor heap, and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for metrics would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No job waits on a watermark to emit output, so no-data micro-batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def find_active_queries(folder: SharedPath) -> list[StreamingQuery]:
    """Return this session's active queries whose checkpoints are under `folder`."""
    return [
        q
        for q in folder.spark.streams.active
        if (q.name or "").startswith(f"{folder}/")
    ]


class Consumer:
    """Manages a streaming query that is initially suspended.

    Progress is checkpointed under `folder`, so a new instance with the same folder resumes where
    the previous one stopped, even in a different session.
    """

    def __init__(self, writer: DataStreamWriter, folder: SharedPath):
        self.folder = folder
        self.name = str(folder / "checkpoint")
        self._writer = writer.queryName(self.name).option(
            "checkpointLocation", self.name
        )
        self._interval = REFRESH_INTERVAL

    @property
    def is_active(self) -> bool:
        return bool(find_active_queries(self.folder))

    def refresh_now(self) -> None:
        """Process all available data, blocking until done, then resume any active schedule."""
        was_active = self.is_active
        self.suspend()
        try:
            self._start(availableNow=True).awaitTermination()
        finally:
            if was_active:
                self.resume(self._interval)

    def resume(self, interval: str = REFRESH_INTERVAL) -> StreamingQuery:
        """Refresh in the background every `interval`. Triggers with no new data are no-ops."""
        self.suspend()
        self._interval = interval
        return self._start(processingTime=interval)

    def suspend(self) -> None:
        """Stop the query. An interrupted micro-batch is replayed on the next start."""
        for query in find_active_queries(self.folder):
            query.stop()

    @contextmanager
    def scheduled(self, interval: str = REFRESH_INTERVAL) -> Iterator[StreamingQuery]:
        """Resume the query for the duration of the `with` block, then suspend it."""
        try:
            yield self.resume(interval)
        finally:
            self.suspend()

    def _start(self, **trigger_options: str | bool) -> StreamingQuery:
        spark = self.folder.spark
        settings = dict(_STREAM_SETTINGS)
        if is_single_machine(spark):
            # Each partition has its own state stores; the default 200 is too many for one machine.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        with default_settings(spark, settings):
            return self._writer.trigger(**trigger_options).start()


class ParquetSink(Consumer):
    """Appends a stream to a Parquet table. Spark's file sink provides exactly-once semantics."""

    def __init__(self, rows: DataFrame, folder: SharedPath):
        self._schema = rows.schema
        self._path = str(folder / "rows")
        super().__init__(
            rows.writeStream.format("parquet").option("path", self._path), folder
        )

    def result(self) -> DataFrame:
        return self.folder.spark.read.schema(self._schema).parquet(self._path)


class MicroBatchJob(Consumer, ABC):
    """Applies each micro-batch of a stream to stored tables.

    After a failure, Spark replays the same rows with the same batch ID, so `apply` must pass
    `batch` to every write that is not otherwise idempotent.
    """

    def __init__(
        self, rows: DataFrame, folder: SharedPath, output_mode: str = "append"
    ):
        writer = rows.writeStream.outputMode(output_mode).foreachBatch(
            lambda batch_df, batch_id: self.apply(batch_df, Batch(self.name, batch_id))
        )
        super().__init__(writer, folder)

    @abstractmethod
    def apply(self, rows: DataFrame, batch: Batch) -> None:
        """Apply one micro-batch to the job's tables."""
