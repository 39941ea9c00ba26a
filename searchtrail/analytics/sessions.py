"""Session-level reports. A session spans the lines of a file from one start marker to the next."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    sequence,
)

from searchtrail.functions.aggregates import best_by, integer_divide
from searchtrail.functions.times import SECONDS_PER_DAY, to_wall_clock_seconds
from searchtrail.operators.eventlog import SESSION_KEY, EventLog
from searchtrail.operators.ordered import first_after
from searchtrail.vocabulary import CARD_START, QUICK_SEARCH, SESSION_END

# Sentinel ``to_event`` value for the last event of a session.
NO_EVENT = "NONE"


def session_summary(log: EventLog) -> DataFrame:
    """Return each session's time span, line, search and open counts, and whether it has an end marker."""
    spans = log.blocks.groupBy(*SESSION_KEY).agg(
        F.sum("line_count").alias("line_count"),
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        (F.max(to_wall_clock_seconds("ts")) - F.min(to_wall_clock_seconds("ts"))).alias(
            "duration_seconds"
        ),
        bool_or(col("event").eqNullSafe(SESSION_END)).alias("has_end"),
    )
    count_cols = ["quick_searches", "card_searches", "open_count"]
    joined = spans.join(
        session_activity(log, count_empty=False), list(SESSION_KEY), "left"
    ).fillna(0, count_cols)
    return joined.select(*spans.drop("has_end").columns, *count_cols, "has_end")


def session_activity(log: EventLog, count_empty: bool = True) -> DataFrame:
    """Count searches by type, zero-result searches and opens for each session with a search or an open.

    If ``count_empty`` is false, ``empty_searches`` is omitted and the result lists are not required.
    """
    event = col("event")
    searches = log.sized_searches if count_empty else log.searches
    empty_search_aggs = (
        [count_if(col("result_count") == 0).alias("empty_searches")]
        if count_empty
        else []
    )
    return (
        searches.unionByName(log.opens.select(*SESSION_KEY), allowMissingColumns=True)
        .groupBy(*SESSION_KEY)
        .agg(
            count_if(event == QUICK_SEARCH).alias("quick_searches"),
            count_if(event == CARD_START).alias("card_searches"),
            *empty_search_aggs,
            count_if(event.isNull()).alias("open_count"),
        )
    )


def event_transitions(log: EventLog) -> DataFrame:
    """Count within-session transitions between event types, and the sessions in which each occurs."""
    events = log.blocks.filter(isnotnull("event")).select(
        *SESSION_KEY, "block_no", col("event").alias("from_event")
    )
    from_event_total = F.sum("transition_count").over(Window.partitionBy("from_event"))
    return (
        log.scan_sessions(events, ["block_no"], to_event=first_after(col("from_event")))
        .fillna({"to_event": NO_EVENT})
        .groupBy("from_event", "to_event")
        .agg(
            count("*").alias("transition_count"),
            count_distinct(*SESSION_KEY).alias("session_count"),
        )
        .withColumn("share", col("transition_count") / from_event_total)
    )


def search_bursts(log: EventLog, burst_seconds: int = 60) -> DataFrame:
    """Return each session's peak search count within ``burst_seconds``, the peak's start, and its total searches.

    Sessions without a search are omitted.
    """
    ts_seconds = to_wall_clock_seconds("ts")
    # A burst can span midnight, so rows at the start of a day are replicated into the previous day's partition.
    day_buckets = sequence(
        integer_divide(ts_seconds - burst_seconds, SECONDS_PER_DAY),
        integer_divide(ts_seconds, SECONDS_PER_DAY),
    )
    burst_window = (
        Window.partitionBy(*SESSION_KEY, "day")
        .orderBy(ts_seconds)
        .rangeBetween(0, burst_seconds - 1)
    )
    return (
        log.searches.groupBy(*SESSION_KEY, "ts")
        .agg(count("*").alias("searches"))
        .withColumn("day", explode(day_buckets))
        .withColumn("burst", F.sum("searches").over(burst_window))
        .filter(col("day") == integer_divide(ts_seconds, SECONDS_PER_DAY))
        .groupBy(*SESSION_KEY)
        .agg(
            F.max("burst").alias("peak_searches"),
            best_by("ts", col("burst")).alias("peak_start"),
            F.sum("searches").alias("search_count"),
        )
    )


def robot_sessions(
    log: EventLog, min_burst: int = 10, burst_seconds: int = 60
) -> DataFrame:
    """Return likely bot sessions (at least ``min_burst`` searches within ``burst_seconds``) with their open counts."""
    robots = search_bursts(log, burst_seconds).filter(col("peak_searches") >= min_burst)
    open_counts = log.opens.groupBy(*SESSION_KEY).agg(count("*").alias("open_count"))
    return robots.join(open_counts, list(SESSION_KEY), "left").fillna({"open_count": 0})
