"""Distinct counts, heavy hitters and quantiles from Spark's mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
)

from searchtrail.analytics.documents import ALL
from searchtrail.functions.times import format_month
from searchtrail.operators.blocks import BLOCK_KEY
from searchtrail.operators.eventlog import EventLog
from searchtrail.storage.tables import replace_table

# 2**14 registers: 8 KB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
DELAY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def write_daily_reach(mentions: DataFrame, path: str) -> DataFrame:
    """Write the mention count and HyperLogLog sketches of document and search ids per event type and day."""
    daily_sketches = mentions.groupBy("event", "event_date").agg(
        count("*").alias("mention_count"),
        hll_sketch_agg("doc_id", HLL_PRECISION).alias("docs"),
        hll_sketch_agg("search_id", HLL_PRECISION).alias("search_ids"),
    )
    return replace_table(daily_sketches, path)


def estimate_distinct_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct documents and search ids per day, per month and overall by merging the daily sketches."""
    day = col("event_date")
    return (
        daily_sketches.withColumn(
            "period", explode(array(day.cast("string"), format_month(day), lit(ALL)))
        )
        .groupBy("event", "period")
        .agg(
            F.sum("mention_count").alias("mention_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
                for name in ("docs", "search_ids")
            ),
        )
    )


def find_heavy_hitters(mentions: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Find the most frequent documents per event type using a fixed-size frequent-items sketch.

    Documents with a share of mentions of at least ``2 * tolerance`` are always included, and those below
    ``tolerance`` never are. The sketch is sized to keep its error under half the tolerance, so the cutoff
    is the midpoint, ``1.5 * tolerance``.
    """
    max_items = int(1 / tolerance)
    frequent_items = call_function(
        "approx_top_k", col("doc_id"), lit(max_items), lit(10 * max_items)
    )
    return (
        mentions.groupBy("event")
        .agg(frequent_items.alias("frequent"), count("*").alias("event_mentions"))
        .select(
            "event",
            inline("frequent").alias("doc_id", "approx_count"),
            "event_mentions",
        )
        .filter(col("approx_count") >= 1.5 * tolerance * col("event_mentions"))
    )


def estimate_open_delay_quantiles(log: EventLog) -> DataFrame:
    """Estimate the p50, p90 and p99 delay from a search to its first open, per search type and month."""
    quantiles = percentile_approx(
        "delay", list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_columns = [
        quantiles[index].alias(name) for index, name in enumerate(DELAY_QUANTILES)
    ]
    return (
        log.timed_results.filter(isnotnull("seconds_to_open"))
        .groupBy(
            *BLOCK_KEY, "event", format_month(col("event_date")).alias("event_month")
        )
        .agg(F.min("seconds_to_open").alias("delay"))
        .groupBy("event", "event_month")
        .agg(count("*").alias("search_count"), *quantile_columns)
    )
