"""Base class for streaming jobs.

Lines arrive out of order, sometimes days late, and must never be dropped. No watermark could safely
evict their state, so jobs store it in day-partitioned tables rather than on the executors, and each
micro-batch rewrites only the affected partitions.

Each micro-batch updates state and results in a single commit, and reprocessing input that is already
in the state is a no-op. A batch replayed after a restart is therefore applied exactly once.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from searchtrail.sources.tables import SHIPPED_LINES, InputTable
from searchtrail.storage.scratch import scratch_scope
from searchtrail.storage.store import Store, StoredTable


class StreamJob(ABC):
    """A job that streams its ``input`` table from a Parquet directory and maintains its ``result`` table."""

    input: InputTable = SHIPPED_LINES
    result: StoredTable

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply stateless transformations to the input stream."""
        return stream

    @abstractmethod
    def apply(self, store: Store, batch: DataFrame) -> None:
        """Update the stored tables with one prepared micro-batch."""

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Return the result as of the last committed micro-batch."""
        return Store(spark, root).read(self.result)

    def start(
        self, stream: DataFrame, root: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query on an input stream from any source, storing tables and the checkpoint under ``root``.

        With a trigger ``interval`` such as ``"5 minutes"``, the query runs until stopped. Otherwise it
        terminates after processing all available data.
        """

        def process_batch(batch: DataFrame, _batch_id: int) -> None:
            store = Store(batch.sparkSession, root)
            with scratch_scope(batch.sparkSession):
                self.apply(store, batch)
            store.commit()

        writer = self.prepare(self.input.check(stream)).writeStream.foreachBatch(
            process_batch
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{root}/checkpoint").start()

    def catch_up(
        self,
        spark: SparkSession,
        path: str,
        root: str,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Process the files added to ``path`` since the last run and return the result."""
        self.start(
            self.input.stream(spark, path, files_per_batch), root
        ).awaitTermination()
        return self.read(spark, root)
