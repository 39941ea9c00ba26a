"""Streaming jobs for multi-line events, whose lines may arrive in different micro-batches."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_distinct,
    explode,
    explode_outer,
    lit,
    min_by,
    size,
    when,
)

from searchtrail.functions.aggregates import integer_divide
from searchtrail.functions.times import to_wall_clock_seconds
from searchtrail.operators.blocks import EVENT_KEY, BlockParts, all_terms, listed_terms
from searchtrail.operators.joins import bloom_semi_join
from searchtrail.plans.refresh import (
    DAILY_OPENS,
    REPORT_EVENTS,
    apply_mention_changes,
    weighted_mentions,
)
from searchtrail.storage.scratch import materialize
from searchtrail.storage.store import Store, StoredTable
from searchtrail.storage.updates import replace_rows
from searchtrail.streaming.job import StreamJob
from searchtrail.streaming.landing import land_and_reparse
from searchtrail.tuning import tasks_sized_for
from searchtrail.vocabulary import DOC_OPEN, DOCUMENT_EVENTS

# Maximum time after a search for a document open to count as a follow-up.
FOLLOW_UP_SECONDS = 1_800

_EVENT_SCHEMA = "event string, ts timestamp_ntz, search_id string"
_DAY_PARTITION_EXPR = "cast(ts AS date)"


class EventBlocks(StreamJob):
    """Maintains a table of complete event blocks, retracting any that a late line modifies or invalidates."""

    result = StoredTable(
        "blocks",
        f"source string, first_line_no bigint, last_line_no bigint, {_EVENT_SCHEMA}, doc_ids array<string>",
        _DAY_PARTITION_EXPR,
        token_lists=("doc_ids",),
    )

    def apply(self, store: Store, batch_df: DataFrame) -> None:
        changes = land_and_reparse(store, batch_df, DOCUMENT_EVENTS)
        before_df, after_df = map(self._records, changes)
        with tasks_sized_for(store.spark, changes.after.byte_count):
            store.upsert(
                self.result, after_df, before_df.select("source", "first_line_no", "ts")
            )

    @staticmethod
    def _records(block_parts: BlockParts) -> DataFrame:
        doc_ids = array_distinct(all_terms()).alias("doc_ids")
        complete_df = block_parts.whole_blocks(col("complete"))
        return complete_df.select(
            "source",
            "first_line_no",
            "last_line_no",
            "event",
            "ts",
            "search_id",
            doc_ids,
        )


class SearchDocOpens(StreamJob):
    """Maintains daily document open counts for quick searches, even when an open arrives before its search."""

    result = DAILY_OPENS

    def apply(self, store: Store, batch_df: DataFrame) -> None:
        before_df, after_df = map(
            weighted_mentions, land_and_reparse(store, batch_df, REPORT_EVENTS)
        )
        apply_mention_changes(store, withdrawn=before_df, added=after_df)


class AbandonedSearches(StreamJob):
    """Maintains a table of searches not followed within 30 minutes by an open with the same source and search ID."""

    result = StoredTable(
        "abandoned",
        f"source string, {_EVENT_SCHEMA}, result_count bigint",
        _DAY_PARTITION_EXPR,
    )
    events = StoredTable(
        "events",
        f"source string, {_EVENT_SCHEMA}, first_line_no bigint, doc_count bigint",
        _DAY_PARTITION_EXPR,
    )

    def apply(self, store: Store, batch_df: DataFrame) -> None:
        before_df, after_df = map(
            self._sized_events, land_and_reparse(store, batch_df, DOCUMENT_EVENTS)
        )
        is_search = col("event") != DOC_OPEN
        if not store.partitions(self.events):
            # Initial load: there is nothing to retract or look up, so only process the new events.
            events_df = store.read_appended(
                self.events, store.append(self.events, after_df)
            )
            store.append(
                self.result,
                _find_abandoned_searches(events_df.filter(is_search), events_df),
            )
            return
        changes_df, changed_days = replace_rows(store, self.events, before_df, after_df)
        # An open just after midnight can be the follow-up to a search from the previous day.
        search_days = _with_adjacent_days(changed_days, -1)
        stored_events_df = store.read(self.events, _with_adjacent_days(search_days, 1))
        changed_keys_df = changes_df.select("source", "search_id").distinct()
        candidate_events_df = materialize(
            bloom_semi_join(stored_events_df, changed_keys_df), "nearby-events"
        )

        search_blocks_df = candidate_events_df.filter(
            is_search & self.events.partition().isin(search_days)
        )
        abandoned_df = _find_abandoned_searches(search_blocks_df, candidate_events_df)
        store.upsert(
            self.result,
            abandoned_df,
            search_blocks_df.select(*EVENT_KEY).union(changes_df.select(*EVENT_KEY)),
        )

    @staticmethod
    def _sized_events(block_parts: BlockParts) -> DataFrame:
        key_cols = [*EVENT_KEY, "first_line_no"]
        complete_df = block_parts.parts.filter("complete")
        unsplit_df = complete_df.filter(~col("is_split")).select(
            *key_cols, size(listed_terms()).cast("long").alias("doc_count")
        )
        split_df = complete_df.filter("is_split").select(
            *key_cols, explode_outer(listed_terms()).alias("doc_id")
        )
        return unsplit_df.union(
            split_df.groupBy(*key_cols).agg(count_distinct("doc_id"))
        )


def _with_adjacent_days(days: list[str], offset_days: int) -> list[str]:
    """Return the given ISO dates together with the same dates shifted by ``offset_days``."""
    ordinals = {
        date.fromisoformat(day).toordinal() + offset
        for day in days
        for offset in (0, offset_days)
    }
    return [
        date.fromordinal(ordinal).isoformat()
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    ]


def _find_abandoned_searches(
    search_blocks_df: DataFrame, events_df: DataFrame
) -> DataFrame:
    """Return the searches in ``search_blocks_df`` that have no follow-up open in ``events_df``."""
    searches_df = search_blocks_df.groupBy(*EVENT_KEY).agg(
        min_by("doc_count", "first_line_no").alias("result_count")
    )
    return _filter_without_follow_up(
        searches_df,
        events_df.filter((col("event") == DOC_OPEN) & (col("doc_count") > 0)),
    )


def _filter_without_follow_up(searches_df: DataFrame, opens_df: DataFrame) -> DataFrame:
    """Return the searches that are not followed by an open within ``FOLLOW_UP_SECONDS``.

    Time buckets are as long as the follow-up window, so only the last open in a search's own bucket and the
    first open in the next bucket need to be checked. This avoids a range join.
    """
    event_seconds = to_wall_clock_seconds("ts")
    time_bucket = integer_divide(event_seconds, FOLLOW_UP_SECONDS)
    bucketed_opens_df = (
        opens_df.withColumn("slot", explode(array(time_bucket, time_bucket - 1)))
        .groupBy("source", "search_id", "slot")
        .agg(
            F.max(when(col("slot") == time_bucket, event_seconds)).alias("last_here"),
            F.min(when(col("slot") < time_bucket, event_seconds)).alias("first_next"),
        )
    )
    has_follow_up = (col("last_here") >= event_seconds) | (
        col("first_next") <= event_seconds + FOLLOW_UP_SECONDS
    )
    return (
        searches_df.withColumn("slot", time_bucket)
        .join(bucketed_opens_df, ["source", "search_id", "slot"], "left")
        .filter(~coalesce(has_follow_up, lit(False)))
        .select(*searches_df.columns)
    )
