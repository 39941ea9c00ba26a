"""Search quality metrics: per-search outcomes, daily funnels, and open rates by rank and document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, zeroifnull

from searchtrail.operators.blocks import BLOCK_KEY
from searchtrail.operators.eventlog import EventLog
from searchtrail.operators.joins import materialize_and_join
from searchtrail.storage.scratch import materialize


def search_outcomes(log: EventLog) -> DataFrame:
    """Build the search fact table: query, result and open counts, best opened rank and time to first open."""
    open_stats = log.timed_results.groupBy(*BLOCK_KEY).agg(
        count("*").alias("opened_count"),
        F.min("result_rank").alias("best_rank"),
        F.min("seconds_to_open").alias("seconds_to_open"),
    )
    searches = log.sized_searches.select(
        *BLOCK_KEY, "event", "ts", "search_id", "query_text", "result_count"
    )
    return searches.join(open_stats, list(BLOCK_KEY), "left").fillna(
        {"opened_count": 0}
    )


def daily_search_funnel(log: EventLog) -> DataFrame:
    """Compute the search -> results -> open funnel and mean reciprocal rank per day and search type."""
    has_open = col("opened_count") > 0
    return log.outcomes.groupBy("event_date", "event").agg(
        count("*").alias("search_count"),
        count_if(col("result_count") > 0).alias("with_results"),
        count_if(has_open).alias("with_open"),
        (count_if(has_open) / count("*")).alias("open_rate"),
        avg(zeroifnull(1 / col("best_rank"))).alias("mean_reciprocal_rank"),
    )


def open_rate_by_rank(log: EventLog) -> DataFrame:
    """Compute the open rate (click-through rate) per search type and result rank."""
    counts = count_shown_and_opened(log.labelled_results, "event", "result_rank")
    return counts.withColumn("open_rate", col("opened_count") / col("shown_count"))


def doc_open_rates(log: EventLog) -> DataFrame:
    """Compare each document's actual opens with the opens expected from its ranks alone.

    A ``lift`` above 1 means the document is opened more often than others at the same ranks.
    """
    doc_rank_counts = materialize(
        count_shown_and_opened(log.labelled_results, "doc_id", "result_rank"),
        "doc-ranks",
    )
    rank_rates = doc_rank_counts.groupBy("result_rank").agg(
        (F.sum("opened_count") / F.sum("shown_count")).alias("rank_rate")
    )
    impressions = col("shown_count")
    return (
        materialize_and_join(doc_rank_counts, rank_rates, ["result_rank"])
        .groupBy("doc_id")
        .agg(
            F.sum(impressions).alias("shown_count"),
            F.sum("opened_count").alias("opened_count"),
            (F.sum(impressions * col("result_rank")) / F.sum(impressions)).alias(
                "mean_rank"
            ),
            F.sum(impressions * col("rank_rate")).alias("expected_opens"),
        )
        .withColumn("lift", try_divide("opened_count", "expected_opens"))
    )


def count_shown_and_opened(results: DataFrame, *keys: str) -> DataFrame:
    """Group labelled results by ``keys`` and compute ``shown_count`` and ``opened_count``."""
    return results.groupBy(*keys).agg(
        count("*").alias("shown_count"), count_if("opened").alias("opened_count")
    )


def success_count_aggs() -> list[Column]:
    """Return aggregates over search outcomes that count zero-result searches and searches with an open."""
    return [
        count_if(col("result_count") == 0).alias("empty_count"),
        count_if(col("opened_count") > 0).alias("with_open"),
    ]
