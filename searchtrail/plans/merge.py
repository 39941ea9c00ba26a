"""Merge new and redelivered log files into a stored line table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from searchtrail.functions.times import to_local_date
from searchtrail.operators.joins import materialize_and_join
from searchtrail.operators.lines import LINE_KEY
from searchtrail.sources.deliveries import current_files
from searchtrail.sources.tables import DELIVERIES, LINES, SHIPPED_LINES
from searchtrail.sources.text_logs import file_lines
from searchtrail.storage.index import SourceIndex
from searchtrail.storage.scratch import materialize
from searchtrail.storage.store import Store, StoredTable, partition_by_day_or_source

# Lines are partitioned by arrival date. Redeliveries affect recent files, so older partitions are not rewritten.
STORED_LINES = StoredTable(
    "lines", f"{LINES.schema}, came_on date", partition_by_day_or_source("came_on")
)
# Line count deltas per source and partition, appended by each merge.
LINE_COUNTS = SourceIndex(
    "line_counts", "source string, stored_in string, lines bigint"
)


def create_line_table(shipped_lines: DataFrame, root: str) -> None:
    """Create or overwrite the table at ``root`` with the shipped lines, deduplicating resent rows."""
    store = Store(shipped_lines.sparkSession, root)
    lines = SHIPPED_LINES.check(shipped_lines).select(
        *LINES.columns, to_local_date("received_at").alias("came_on")
    )
    store.replace(STORED_LINES, lines.distinct())
    LINE_COUNTS.replace(store, _count_lines_by_partition(store.read(STORED_LINES), 1))
    store.commit()


def read_line_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the line table as of the last committed merge."""
    return Store(spark, root).read(STORED_LINES).drop("came_on")


def merge_deliveries(deliveries: DataFrame, root: str) -> DataFrame:
    """Replace the lines of each delivered source with its current file, and report the changes per source.

    Only the partitions that contain these sources are read. New lines are appended, and only partitions
    with an updated or deleted line are rewritten. All changes are committed atomically: readers never
    see a partially merged file, and a failed merge can safely be rerun.

    The ``action`` of a source is ``kept`` (not delivered), ``added``, ``unchanged`` or ``replaced``.
    """
    store = Store(deliveries.sparkSession, root)
    old_counts = LINE_COUNTS.read(store)
    files = materialize(current_files(DELIVERIES.check(deliveries)), "current-files")
    stored_lines = store.read(
        STORED_LINES, LINE_COUNTS.partitions_of(store, files.select("source"))
    )
    old_lines = materialize_and_join(
        stored_lines, files.select("source"), ["source"], "left_semi"
    )
    new_lines = file_lines(
        files.withColumn("came_on", to_local_date("modified_at")), "came_on"
    )
    changes = materialize(_diff_lines(old_lines, new_lines), "line-changes")
    stale_keys = changes.filter(col("change") != "inserted").select(
        *LINE_KEY, col("old_came_on").alias("came_on")
    )
    upserts = changes.filter(col("change") != "deleted")
    store.upsert(STORED_LINES, upserts, stale_keys)
    LINE_COUNTS.append(
        store,
        _count_lines_by_partition(upserts, 1).union(
            _count_lines_by_partition(stale_keys, -1)
        ),
    )
    store.commit()
    return _build_change_report(old_counts, files, changes)


def _count_lines_by_partition(lines: DataFrame, sign: int) -> DataFrame:
    grouped = lines.groupBy("source", STORED_LINES.partition().alias("stored_in"))
    return grouped.agg((sign * count("*")).alias("lines"))


def _diff_lines(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Return the ``inserted``, ``updated`` and ``deleted`` lines. Null text is treated as an empty string."""
    change_type = (
        when(isnull("old_line"), "inserted")
        .when(isnull("line"), "deleted")
        .when(col("line") != col("old_line"), "updated")
    )
    return (
        old_lines.select(
            *LINE_KEY,
            coalesce("line", lit("")).alias("old_line"),
            col("came_on").alias("old_came_on"),
        )
        .join(new_lines, list(LINE_KEY), "full")
        .select(*new_lines.columns, "old_came_on", change_type.alias("change"))
        .filter(isnotnull("change"))
    )


def _build_change_report(
    old_counts: DataFrame, files: DataFrame, changes: DataFrame
) -> DataFrame:
    metrics = (
        changes.select("source", "change", lit(1).alias("lines"))
        .union(old_counts.select("source", lit("stored"), "lines"))
        .union(files.select("source", lit("delivered"), lit(1)))
    )
    stored, delivered, inserted, updated, deleted = (
        F.sum(when(col("change") == metric, col("lines")).otherwise(0))
        for metric in ("stored", "delivered", "inserted", "updated", "deleted")
    )
    action = (
        when(delivered == 0, "kept")
        .when(stored == 0, "added")
        .when(inserted + updated + deleted == 0, "unchanged")
        .otherwise("replaced")
    )
    return metrics.groupBy("source").agg(
        action.alias("action"),
        inserted.alias("inserted_lines"),
        updated.alias("updated_lines"),
        deleted.alias("deleted_lines"),
        (stored + inserted - deleted).alias("line_count"),
    )
