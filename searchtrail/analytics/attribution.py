"""Diagnose and recover opens that the daily opens report drops or misattributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    date_sub,
    explode,
    first,
    isnotnull,
    isnull,
    lit,
    when,
)

from searchtrail.functions.aggregates import set_fingerprint
from searchtrail.functions.times import SECONDS_PER_DAY, to_wall_clock_seconds
from searchtrail.operators.blocks import BLOCK_KEY, all_terms
from searchtrail.operators.eventlog import MATCH_KEY, SESSION_KEY, EventLog
from searchtrail.operators.joins import materialize_and_join
from searchtrail.operators.matching import daily_open_counts
from searchtrail.operators.ordered import last_before, with_running_aggregates
from searchtrail.storage.scratch import materialize
from searchtrail.vocabulary import (
    DOC_OPEN,
    DOCUMENT_EVENTS,
    QUICK_SEARCH,
    SEARCH_EVENTS,
)

_SEARCH_DOC_KEYS = ["search_id", "doc_id"]
_DATE_SEARCH_KEYS = ["event_date", "search_id"]


def unmatched_opens(log: EventLog) -> DataFrame:
    """Return opens that match no search, labelled with the first applicable reason.

    ``other_day``: the search id and document appear together, but on a different day. ``not_returned``: the
    search exists on the same day but did not return the document. ``unknown_search``: neither applies.
    """
    opens = materialize(log.opens.select("source", "ts", *MATCH_KEY), "opens")
    result_dates = (
        _opened_doc_occurrences(log, SEARCH_EVENTS, opens)
        .groupBy(*_SEARCH_DOC_KEYS)
        .agg(collect_set("event_date").alias("days"))
    )
    known_searches = (
        log.blocks_of(SEARCH_EVENTS)
        .filter("complete")
        .select(*_DATE_SEARCH_KEYS)
        .distinct()
    )
    unmatched = materialize_and_join(
        opens, result_dates, _SEARCH_DOC_KEYS, "left"
    ).filter(isnull("days") | ~array_contains("days", col("event_date")))
    reason = (
        when(isnotnull("days"), "other_day")
        .when(col("known"), "not_returned")
        .otherwise("unknown_search")
    )
    return materialize_and_join(
        unmatched,
        known_searches.withColumn("known", lit(True)),
        _DATE_SEARCH_KEYS,
        "left",
    ).select("source", "ts", *_SEARCH_DOC_KEYS, reason.alias("reason"))


def overnight_search_opens(log: EventLog) -> DataFrame:
    """Attribute each open to the date of the latest matching quick search within a 24-hour lookback window.

    This is the open's own date if that day's first matching search is at or before the open, or else the
    previous date if its last matching search is within the window. Keeping only the first and last
    timestamp per day avoids a range join.
    """
    ts_seconds = to_wall_clock_seconds("ts")
    opens = materialize(
        log.opens.groupBy(*MATCH_KEY, ts_seconds.alias("second")).agg(
            count("*").alias("opens")
        ),
        "opens",
    )
    daily_search_bounds = (
        _opened_doc_occurrences(log, [QUICK_SEARCH], opens)
        .groupBy(col("event_date").alias("search_date"), *_SEARCH_DOC_KEYS)
        .agg(F.min(ts_seconds).alias("first"), F.max(ts_seconds).alias("last"))
    )
    is_next_day = col("event_date") > col("search_date")
    return (
        opens.withColumn(
            "search_date", explode(array("event_date", date_sub("event_date", 1)))
        )
        .join(daily_search_bounds, ["search_date", *_SEARCH_DOC_KEYS])
        .filter(col("second").between(col("first"), col("last") + SECONDS_PER_DAY))
        .groupBy(*opens.columns)
        .agg(F.max("search_date").alias("search_date"))
        .groupBy("search_date", *_SEARCH_DOC_KEYS)
        .agg(
            F.sum("opens").alias("open_count"),
            F.sum(when(is_next_day, col("opens")).otherwise(0)).alias("next_day_opens"),
        )
    )


def impute_incomplete_opens(log: EventLog) -> DataFrame:
    """Impute the timestamp and search id of incomplete opens from earlier events in the same session.

    A missing timestamp is forward-filled from the most recent complete block, and a missing id from the
    most recent search that returned the document. Imputed values are never used to fill other opens.
    """
    log.parsed.require(DOCUMENT_EVENTS, with_terms=True)
    is_incomplete_open = (col("event") == DOC_OPEN) & ~col("complete")
    timeline = log.blocks_of(DOCUMENT_EVENTS).filter(
        col("complete") | is_incomplete_open
    )
    imputed_timestamps = (
        log.scan_sessions(
            timeline,
            ["block_no"],
            earlier_ts=last_before(when(col("complete"), col("ts"))),
        )
        .filter(~col("complete"))
        .select(
            *BLOCK_KEY,
            coalesce(when(~col("bad_ts"), col("ts")), "earlier_ts").alias("ts"),
        )
    )

    doc_key = [*SESSION_KEY, "doc_id"]
    incomplete_opens = (
        log.parsed.parts.filter(is_incomplete_open)
        .select(
            *SESSION_KEY, explode(all_terms()).alias("doc_id"), "block_no", "search_id"
        )
        .distinct()
    )
    candidate_searches = materialize_and_join(
        log.results.select(*doc_key, "block_no", col("search_id").alias("offered_id")),
        incomplete_opens.filter(isnull("search_id")).select(*doc_key).distinct(),
        doc_key,
        "left_semi",
    )
    history = materialize(
        incomplete_opens.unionByName(candidate_searches, allowMissingColumns=True),
        "open-history",
    )
    imputed_ids = (
        with_running_aggregates(
            history,
            doc_key,
            ["block_no"],
            log.parsed.chunking,
            earlier_id=last_before(col("offered_id")),
        )
        .filter(isnull("offered_id"))
        .withColumn("search_id", coalesce("search_id", "earlier_id"))
    )
    is_repaired = isnotnull("ts") & isnotnull("search_id")
    return materialize_and_join(imputed_ids, imputed_timestamps, BLOCK_KEY).select(
        *BLOCK_KEY, "doc_id", "ts", "search_id", is_repaired.alias("repaired")
    )


def search_id_collisions(log: EventLog) -> DataFrame:
    """Find search ids used by multiple files on the same day. A single distinct result list suggests duplicates."""
    collisions = materialize(
        log.searches.groupBy(*_DATE_SEARCH_KEYS)
        .agg(
            count_distinct("source").alias("source_count"),
            count("*").alias("search_count"),
        )
        .filter(col("source_count") > 1),
        "shared-ids",
    )
    result_list_counts = (
        log.results.join(collisions, _DATE_SEARCH_KEYS, "left_semi")
        .groupBy(*BLOCK_KEY)
        .agg(
            *(first(name).alias(name) for name in _DATE_SEARCH_KEYS),
            set_fingerprint(
                concat_ws(" ", col("result_rank").cast("string"), "doc_id")
            ).alias("fingerprint"),
        )
        .groupBy(*_DATE_SEARCH_KEYS)
        .agg(
            count_distinct("fingerprint").alias("filled_lists"),
            count("*").alias("filled_searches"),
        )
    )
    open_counts = log.opens.groupBy(*_DATE_SEARCH_KEYS).agg(
        count("*").alias("open_count")
    )
    has_empty_list = (col("filled_searches") < col("search_count")).cast("long")
    return (
        collisions.join(result_list_counts, _DATE_SEARCH_KEYS, "left")
        .join(open_counts, _DATE_SEARCH_KEYS, "left")
        .fillna(0)
        .select(
            *collisions.columns,
            (col("filled_lists") + has_empty_list).alias("result_lists"),
            "open_count",
        )
    )


def compare_scopes(lines: DataFrame, search_event: str = QUICK_SEARCH) -> DataFrame:
    """Reconcile daily open counts between block scope and legacy file scope, with a match status per key."""
    block_counts, file_counts = (
        daily_open_counts(lines, search_event, scope).withColumnRenamed(
            "open_count", f"{scope}_count"
        )
        for scope in ("block", "file")
    )
    match_status = (
        when(col("file_count") == 0, "block_only")
        .when(col("block_count") == 0, "file_only")
        .when(col("block_count") == col("file_count"), "equal")
        .otherwise("different")
    )
    return (
        block_counts.join(file_counts, list(MATCH_KEY), "full")
        .fillna(0)
        .withColumn("verdict", match_status)
    )


def _opened_doc_occurrences(
    log: EventLog, events: Sequence[str], opens: DataFrame
) -> DataFrame:
    """Return the occurrences in searches of (``search_id``, ``doc_id``) pairs that were opened on any day."""
    occurrences = log.occurrences(events).select(*MATCH_KEY, "ts")
    return materialize(
        materialize_and_join(
            occurrences,
            opens.select(*_SEARCH_DOC_KEYS).distinct(),
            _SEARCH_DOC_KEYS,
            "left_semi",
        ),
        "followed",
    )
