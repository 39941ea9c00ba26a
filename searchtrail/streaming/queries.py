"""Entry points that run each streaming job over all available input in a data directory.

Each job stores its tables and checkpoint under ``output``, so a later call with the same path
processes only new files. If ``output`` is omitted, the job uses scratch storage and starts with no state.
"""

from pyspark.sql import DataFrame, SparkSession

from searchtrail.sources.targets import load_watch_list
from searchtrail.storage.scratch import new_scratch_path
from searchtrail.streaming.activity import ActivityPeriods, HourlyActivity, WatchedOpens
from searchtrail.streaming.events import AbandonedSearches, EventBlocks, SearchDocOpens
from searchtrail.streaming.file_counts import EventDocCounts
from searchtrail.streaming.job import StreamJob
from searchtrail.streaming.landing import LineIngest


def stream_line_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest shipped log lines into a deduplicated table."""
    return _run_catch_up(LineIngest(), spark, data_dir, output)


def stream_event_blocks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assemble complete multi-line events from out-of-order lines."""
    return _run_catch_up(EventBlocks(), spark, data_dir, output)


def stream_search_doc_opens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally count daily document opens from quick searches."""
    return _run_catch_up(SearchDocOpens(), spark, data_dir, output)


def stream_abandoned_searches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find searches with no document open within 30 minutes."""
    return _run_catch_up(AbandonedSearches(), spark, data_dir, output)


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate total and late-arriving log traffic by hour and marker."""
    return _run_catch_up(HourlyActivity(), spark, data_dir, output)


def stream_activity_periods(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each file into activity periods separated by gaps of more than 30 minutes."""
    return _run_catch_up(ActivityPeriods(), spark, data_dir, output)


def stream_watched_opens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count opens of watch list documents over a one-hour sliding window."""
    return _run_catch_up(
        WatchedOpens(load_watch_list(spark, data_dir)), spark, data_dir, output
    )


def stream_event_doc_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update event counts for watch list documents as whole files are delivered or replaced."""
    return _run_catch_up(
        EventDocCounts(load_watch_list(spark, data_dir)), spark, data_dir, output
    )


def _run_catch_up(
    job: StreamJob, spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    return job.catch_up(
        spark,
        job.input.path(data_dir),
        output or new_scratch_path(spark, job.result.name),
    )
