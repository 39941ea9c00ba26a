"""Maintain event counts for the watch list as whole log files are delivered, redelivered or replaced."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, inline, isnull, struct

from searchtrail.operators.counts import fill_missing_counts, find_target_mentions
from searchtrail.sources.deliveries import current_files, file_version
from searchtrail.sources.tables import DELIVERIES
from searchtrail.sources.text_logs import files_to_chunks
from searchtrail.storage.index import SourceIndex
from searchtrail.storage.scratch import materialize
from searchtrail.storage.store import Store, StoredTable
from searchtrail.storage.updates import upsert_counts
from searchtrail.streaming.job import StreamJob
from searchtrail.vocabulary import DOCUMENT_EVENTS


class EventDocCounts(StreamJob):
    """Maintains mention counts per target and event type, using the latest version of each file."""

    input = DELIVERIES
    result = StoredTable(
        "counts", "event string, doc_id string, mention_count bigint", "event"
    )
    # Counts from each file's current version, stored so they can be retracted without rereading a replaced file.
    files = StoredTable(
        "files",
        f"source string, modified_at timestamp_ntz, delivery_id bigint, counts array<struct<{result.schema}>>",
        "cast(modified_at AS date)",
    )
    file_days = SourceIndex("file_days", "source string, stored_in string")

    def __init__(self, targets: DataFrame):
        self.targets = targets

    def apply(self, store: Store, batch: DataFrame) -> None:
        incoming = materialize(current_files(batch), "arrived-files")
        stored = store.read(
            self.files, self.file_days.partitions_of(store, incoming.select("source"))
        )
        existing = materialize(
            stored.join(incoming.select("source"), "source", "left_semi"), "held-files"
        )
        changed = incoming.join(
            existing.select("source", file_version().alias("held_version")),
            "source",
            "left",
        ).filter(isnull("held_version") | (file_version() > col("held_version")))
        upserts = materialize(self._counted(changed), "added-files")
        superseded = existing.join(upserts, "source", "left_semi")
        store.upsert(self.files, upserts, superseded.select("source", "modified_at"))
        self.file_days.append(
            store, upserts.select("source", self.files.partition().alias("stored_in"))
        )
        retractions = superseded.select(inline("counts")).withColumn(
            "mention_count", -col("mention_count")
        )
        upsert_counts(
            store,
            self.result,
            upserts.select(inline("counts")).union(retractions),
            "mention_count",
        )

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        return fill_missing_counts(
            super().read(spark, root), self.targets, DOCUMENT_EVENTS
        )

    def _counted(self, files: DataFrame) -> DataFrame:
        counts = (
            find_target_mentions(files_to_chunks(files), self.targets, DOCUMENT_EVENTS)
            .groupBy("source", "event", "doc_id")
            .agg(count("*").alias("mention_count"))
            .groupBy("source")
            .agg(
                collect_list(struct("event", "doc_id", "mention_count")).alias("counts")
            )
        )
        return files.select("source", "modified_at", "delivery_id").join(
            counts, "source", "left"
        )
