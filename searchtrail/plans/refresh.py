"""Incrementally refresh the daily opens table from late-arriving and corrected log files.

A search and its opens can be in different files, so the aggregated counts are not enough to apply a correction.
The store also keeps a ledger of the underlying quick search and open mentions. The ledger is by far the larger
table, so it packs all of a block's documents into one row and is append-only: mentions are retracted by a row
with negative ``occurrences``. A source-to-day index determines which ledger partitions a refresh must read.
"""

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from searchtrail.operators.blocks import (
    BlockParts,
    explode_packed_terms,
    packed,
    parse_blocks,
)
from searchtrail.operators.eventlog import MATCH_KEY, SEARCH_KEY
from searchtrail.operators.joins import bloom_semi_join
from searchtrail.operators.matching import (
    explode_matchable_terms,
    count_matched_opens,
    count_by_match_key,
)
from searchtrail.sources.deliveries import current_files
from searchtrail.sources.tables import DELIVERIES, LINES
from searchtrail.sources.text_logs import files_to_chunks
from searchtrail.storage.index import SourceIndex
from searchtrail.storage.scratch import materialize, scratch_scope
from searchtrail.storage.store import Store, StoredTable
from searchtrail.vocabulary import DOC_OPEN, QUICK_SEARCH

DAILY_OPENS = StoredTable(
    "daily_opens",
    "event_date date, search_id string, doc_id string, open_count bigint",
    "event_date",
)
MENTION_LEDGER = StoredTable(
    "mention_ledger",
    "source string, event string, ts timestamp_ntz, event_date date, search_id string, doc_list string, "
    "occurrences bigint",
    "event_date",
)
LEDGER_DAYS = SourceIndex("ledger_days", "source string, stored_in string")
REPORT_EVENTS = (QUICK_SEARCH, DOC_OPEN)


def create_daily_opens(lines: DataFrame, root: str) -> None:
    """Build the daily opens store at ``root`` from ``lines``, overwriting any existing data."""
    store = Store(lines.sparkSession, root)
    with scratch_scope(lines.sparkSession):
        _initialize_tables(
            store,
            weighted_mentions(parse_blocks(LINES.check(lines), events=REPORT_EVENTS)),
        )
    store.commit()


def read_daily_opens(
    spark: SparkSession, root: str, days: Collection[date] | None = None
) -> DataFrame:
    """Read the daily open counts, scanning only the partitions for ``days`` if given."""
    return Store(spark, root).read(
        DAILY_OPENS, None if days is None else [day.isoformat() for day in days]
    )


def refresh_daily_opens(deliveries: DataFrame, root: str) -> DataFrame:
    """Replace each source with its latest delivery and return ``old_count`` and ``new_count`` for every key.

    Only the day partitions for these sources are read, and changed partitions are written in a single commit.
    The refresh is idempotent and safe to rerun after an interruption.
    """
    store = Store(deliveries.sparkSession, root)
    old_counts = store.read(DAILY_OPENS).withColumnRenamed("open_count", "old_count")
    with scratch_scope(deliveries.sparkSession):
        files = materialize(
            current_files(DELIVERIES.check(deliveries)), "current-files"
        )
        ledger = _read_ledger(
            store, LEDGER_DAYS.partitions_of(store, files.select("source"))
        )
        apply_mention_changes(
            store,
            withdrawn=bloom_semi_join(ledger, files.select("source")),
            added=weighted_mentions(
                parse_blocks(files_to_chunks(files), events=REPORT_EVENTS)
            ),
        )
    store.commit()
    new_counts = store.read(DAILY_OPENS).withColumnRenamed("open_count", "new_count")
    return old_counts.join(new_counts, list(MATCH_KEY), "full").fillna(0)


def weighted_mentions(parsed: BlockParts) -> DataFrame:
    """Convert parsed blocks to ledger rows with ``occurrences`` set to 1."""
    return packed(parsed.term_lists(REPORT_EVENTS)).withColumn("occurrences", lit(1))


def apply_mention_changes(store: Store, withdrawn: DataFrame, added: DataFrame) -> None:
    """Append the net changes to the ledger and recompute the open counts for the affected searches."""
    if not store.partitions(MENTION_LEDGER):
        _initialize_tables(store, added)
        return
    retractions = withdrawn.withColumn("occurrences", -col("occurrences"))
    changes, days = MENTION_LEDGER.stage(
        _sum_ledger_entries(added.unionByName(retractions))
    )
    affected_searches = changes.select(*SEARCH_KEY).distinct()
    entries = changes
    if store.holds(MENTION_LEDGER, days):
        entries = changes.unionByName(
            materialize(
                bloom_semi_join(_read_ledger(store, days), affected_searches),
                "affected",
            )
        )
    store.append(MENTION_LEDGER, changes)
    LEDGER_DAYS.append(store, _build_source_day_index(changes))
    store.upsert(DAILY_OPENS, _compute_open_counts(entries), affected_searches)


def _initialize_tables(store: Store, entries: DataFrame) -> None:
    store.replace(MENTION_LEDGER, entries)
    LEDGER_DAYS.replace(store, _build_source_day_index(entries))
    store.replace(DAILY_OPENS, _compute_open_counts(entries))


def _read_ledger(store: Store, days: Collection[str]) -> DataFrame:
    """Read the ledger entries for ``days``. Legacy rows with a single ``doc_id`` are read as one-element lists."""
    entries = store.read(
        replace(MENTION_LEDGER, schema=f"{MENTION_LEDGER.schema}, doc_id string"), days
    )
    return entries.withColumn("doc_list", coalesce("doc_list", "doc_id")).drop("doc_id")


def _compute_open_counts(entries: DataFrame) -> DataFrame:
    opens = explode_packed_terms(entries.filter(col("event") == DOC_OPEN))
    search_results = explode_matchable_terms(
        entries.filter(col("event") == QUICK_SEARCH), opens
    )
    return count_matched_opens(
        count_by_match_key(
            search_results,
            _sum_ledger_entries(opens),
            [QUICK_SEARCH],
            col("occurrences"),
        )
    )


def _build_source_day_index(entries: DataFrame) -> DataFrame:
    return (
        entries.filter("occurrences > 0")
        .select("source", MENTION_LEDGER.partition().alias("stored_in"))
        .distinct()
    )


def _sum_ledger_entries(entries: DataFrame) -> DataFrame:
    net_entries = entries.groupBy(*entries.drop("occurrences").columns).agg(
        F.sum("occurrences").alias("occurrences")
    )
    return net_entries.filter(col("occurrences") != 0)
