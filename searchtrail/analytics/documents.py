"""Document engagement reports: open counts, trends and dwell times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    try_divide,
    unix_date,
    when,
)

from searchtrail.functions.times import to_wall_clock_seconds, format_month
from searchtrail.functions.tokens import document_base
from searchtrail.operators.eventlog import SESSION_KEY, EventLog
from searchtrail.operators.joins import materialize_and_join, skew_join
from searchtrail.operators.matching import count_log_by_match_key
from searchtrail.operators.ordered import (
    DAILY_CHUNKING,
    first_after,
    with_running_aggregates,
    top_n_per_group,
    sum_before,
)
from searchtrail.storage.scratch import materialize
from searchtrail.vocabulary import CARD_START, DOC_OPEN, QUICK_SEARCH, SEARCH_EVENTS

# Placeholder for "all values" in the subtotal rows of a rollup.
ALL = "*"


def daily_doc_opens(log: EventLog) -> DataFrame:
    """Count daily opens per document, and how many match a quick search, a card search or neither."""
    open_count = col(DOC_OPEN)
    has_quick_search = col(QUICK_SEARCH) > 0
    has_card_search = col(CARD_START) > 0
    conditions = {
        "quick_opens": has_quick_search,
        "card_opens": has_card_search,
        "unmatched_opens": ~(has_quick_search | has_card_search),
    }
    return (
        count_log_by_match_key(log, SEARCH_EVENTS)
        .filter(open_count > 0)
        .groupBy("event_date", "doc_id")
        .agg(
            F.sum(open_count).alias("open_count"),
            *(
                F.sum(when(condition, open_count).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )


def top_opened_docs(log: EventLog, count: int = 10) -> DataFrame:
    """Return the ``count`` most opened documents per day, with their share of the day's total opens."""
    daily_counts = _count_daily_opens(log, "open_count")
    daily_totals = daily_counts.groupBy("event_date").agg(
        F.sum("open_count").alias("day_total")
    )
    share = col("open_count") / col("day_total")
    return (
        top_n_per_group(
            daily_counts, ["event_date"], [desc("open_count"), "doc_id"], count
        )
        .join(daily_totals, "event_date")
        .select(
            "event_date", "doc_id", "list_pos", "open_count", share.alias("day_share")
        )
    )


def trending_docs(log: EventLog) -> DataFrame:
    """Compare each document's trailing 7-day opens with the previous 7 days, for every day it was opened."""
    # Opens are pre-aggregated to one row per document and day, so popular documents do not skew the window.
    doc_window = Window.partitionBy("doc_id").orderBy(unix_date("event_date"))
    return (
        _count_daily_opens(log, "day_opens")
        .select(
            "doc_id",
            "event_date",
            "day_opens",
            F.sum("day_opens").over(doc_window.rangeBetween(-6, 0)).alias("week_opens"),
            coalesce(
                F.sum("day_opens").over(doc_window.rangeBetween(-13, -7)), lit(0)
            ).alias("previous_week_opens"),
        )
        .withColumn("growth", try_divide("week_opens", "previous_week_opens"))
    )


def base_month_rollup(log: EventLog) -> DataFrame:
    """Count mentions and distinct opened documents per document base and month, with subtotals and a grand total."""
    event_by_measure = {
        "quick_mentions": QUICK_SEARCH,
        "card_mentions": CARD_START,
        "open_count": DOC_OPEN,
    }
    return (
        log.mentions()
        .groupBy("doc_id", format_month(col("event_date")).alias("event_month"))
        .agg(
            *(
                count_if(col("event") == event).alias(name)
                for name, event in event_by_measure.items()
            )
        )
        .withColumn("doc_base", document_base(col("doc_id")))
        .cube("doc_base", "event_month")
        .agg(
            *(F.sum(name).alias(name) for name in event_by_measure),
            count_distinct(when(col("open_count") > 0, col("doc_id"))).alias(
                "opened_docs"
            ),
        )
        .fillna(ALL, ["doc_base", "event_month"])
    )


def doc_dwell_times(log: EventLog) -> DataFrame:
    """Compute median and maximum dwell time per document, measured from an open to the session's next activity.

    A session's last activity has no dwell time, so ``measured_count`` may be less than ``open_count``.
    """
    ts_seconds = to_wall_clock_seconds("ts").alias("second")
    activity_times = (
        log.blocks.filter(isnotnull("ts")).select(*SESSION_KEY, ts_seconds).distinct()
    )
    intervals = with_running_aggregates(
        activity_times,
        SESSION_KEY,
        ["second"],
        DAILY_CHUNKING,
        next_second=first_after(col("second")),
    )
    histogram = materialize(
        materialize_and_join(
            log.opens.select(*SESSION_KEY, ts_seconds, "doc_id"),
            intervals,
            [*SESSION_KEY, "second"],
        )
        .groupBy("doc_id", (col("next_second") - col("second")).alias("dwell"))
        .agg(F.count("*").alias("opens")),
        "dwells",
    )
    totals = histogram.groupBy("doc_id").agg(
        F.sum("opens").alias("open_count"),
        F.sum(when(isnotnull("dwell"), col("opens")).otherwise(0)).alias(
            "measured_count"
        ),
        F.max("dwell").alias("max_seconds"),
    )
    # The exact median is the mean of the one or two dwell values whose cumulative count range contains the midpoint.
    cumulative_counts = with_running_aggregates(
        histogram.dropna(),
        ["doc_id"],
        ["dwell"],
        DAILY_CHUNKING,
        shorter=sum_before(col("opens")),
    )
    medians = (
        skew_join(cumulative_counts, totals, ["doc_id"])
        .filter(
            col("measured_count").between(
                2 * col("shorter"), 2 * (col("shorter") + col("opens"))
            )
        )
        .groupBy("doc_id")
        .agg(avg("dwell").alias("median_seconds"))
    )
    return totals.join(medians, "doc_id", "left").select(
        "doc_id", "open_count", "measured_count", "median_seconds", "max_seconds"
    )


def _count_daily_opens(log: EventLog, output_col: str) -> DataFrame:
    return log.opens.groupBy("event_date", "doc_id").agg(F.count("*").alias(output_col))
