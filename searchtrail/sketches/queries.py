"""Entry points that run the approximate reports on the tables in a data directory.

Sketches are written to ``output``, or to scratch storage if it is omitted.
"""

from pyspark.sql import DataFrame, SparkSession

from searchtrail.sketches import count_min, sampling, similarity, summaries
from searchtrail.sources.parsed import load_log
from searchtrail.sources.tables import LINES, TARGET_FILES
from searchtrail.sources.targets import clean_targets
from searchtrail.storage.scratch import new_scratch_path
from searchtrail.vocabulary import SEARCH_EVENTS


def approx_distinct_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct documents and search ids per day, per month and overall from stored daily sketches."""
    mentions = load_log(spark, data_dir).mentions()
    return summaries.estimate_distinct_reach(
        summaries.write_daily_reach(
            mentions, output or new_scratch_path(spark, "daily-reach")
        )
    )


def approx_heavy_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently mentioned documents (heavy hitters) for each event type."""
    return summaries.find_heavy_hitters(load_log(spark, data_dir).mentions())


def approx_target_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate event counts for the targets in all target files from a stored count-min sketch."""
    mentions = load_log(spark, data_dir).mentions()
    sketch = count_min.write_mention_sketch(
        mentions, output or new_scratch_path(spark, "mention-sketch")
    )
    return count_min.estimate_counts(
        sketch, clean_targets(TARGET_FILES.load(spark, data_dir))
    )


def approx_open_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the delay from a search to its first open."""
    return summaries.estimate_open_delay_quantiles(load_log(spark, data_dir))


def similar_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct queries with similar result sets."""
    return similarity.find_similar_queries(load_log(spark, data_dir, SEARCH_EVENTS))


def session_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines from a deterministic 10% sample of sessions."""
    return sampling.sample_sessions(LINES.load(spark, data_dir))
