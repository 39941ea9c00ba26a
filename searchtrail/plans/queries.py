"""Entry points that run the batch jobs on the tables in a data directory.

Each job writes under ``output``. If it is omitted, the job writes to scratch storage, which is kept
for the lifetime of the application.
"""

from pyspark.sql import DataFrame, SparkSession

from searchtrail.operators.queries import daily_open_counts, mention_counts
from searchtrail.plans.compaction import compact_files
from searchtrail.plans.daily_opens import order_report, run_daily_opens
from searchtrail.plans.event_count import run_event_count, write_event_counts
from searchtrail.plans.ingest import ingest_lines
from searchtrail.plans.merge import create_line_table, merge_deliveries
from searchtrail.plans.monthly import run_monthly_reports
from searchtrail.plans.refresh import create_daily_opens, refresh_daily_opens
from searchtrail.plans.requests import process_requests
from searchtrail.sources.tables import (
    COUNT_REQUESTS,
    DELIVERIES,
    LINES,
    SHIPPED_LINES,
    TARGET_FILES,
    WATCH_LIST,
)
from searchtrail.storage.reports import read_report, write_report
from searchtrail.storage.scratch import new_scratch_path
from searchtrail.vocabulary import CARD_START, DOC_OPEN, QUICK_SEARCH


def card_search_doc_opens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the daily opens report for card searches as a directory of text files, sorted by date."""
    output = output or new_scratch_path(spark, "card-opens")
    lines = LINES.load(spark, data_dir)
    return run_daily_opens(
        spark,
        lines,
        CARD_START,
        DOC_OPEN,
        output,
        chronological=True,
        single_file=False,
    )


def search_doc_opens_file_scope(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the daily opens report for quick searches using legacy file-scoped matching."""
    output = output or new_scratch_path(spark, "legacy-opens")
    return run_daily_opens(
        spark, LINES.load(spark, data_dir), QUICK_SEARCH, DOC_OPEN, output, scope="file"
    )


def event_doc_count_file_scope(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the card search event count report for the watch list using legacy file-scoped matching."""
    output = output or new_scratch_path(spark, "legacy-counts")
    lines = LINES.load(spark, data_dir)
    targets = WATCH_LIST.load(spark, data_dir)
    return run_event_count(spark, lines, CARD_START, targets, output, scope="file")


def report_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily opens for quick searches with each row's position in the text report."""
    return order_report(daily_open_counts(spark, data_dir))


def daily_open_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the daily opens for quick searches as sorted text files and read the lines back."""
    output = output or new_scratch_path(spark, "open-report")
    write_report(report_order(spark, data_dir), "report_pos", output, single_file=False)
    return read_report(spark, output)


def event_count_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the mention counts for all documents as text files and read the lines back."""
    output = output or new_scratch_path(spark, "count-report")
    write_event_counts(mention_counts(spark, data_dir), output, single_file=False)
    return read_report(spark, output)


def event_count_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process the queued event count requests and write invalid ones to a separate table."""
    requests, target_files, lines = (
        table.load(spark, data_dir) for table in (COUNT_REQUESTS, TARGET_FILES, LINES)
    )
    return process_requests(
        requests, target_files, lines, output or new_scratch_path(spark, "requests")
    ).counts


def log_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write typed events and mentions partitioned by day, quarantine invalid records and return a summary."""
    return ingest_lines(
        LINES.load(spark, data_dir), output or new_scratch_path(spark, "ingested")
    ).summary()


def stored_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the logs once, then generate both reports for every month from the ingested tables."""
    output = output or new_scratch_path(spark, "monthly")
    ingested_logs = ingest_lines(LINES.load(spark, data_dir), f"{output}/tables")
    return run_monthly_reports(
        spark, ingested_logs, WATCH_LIST.load(spark, data_dir), f"{output}/reports"
    )


def small_file_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the delivered files into a line table and return the manifest."""
    return compact_files(
        DELIVERIES.load(spark, data_dir), output or new_scratch_path(spark, "compacted")
    ).manifest


def redelivered_files_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create the line table, merge the delivered files into it and return the changes per file."""
    output = output or new_scratch_path(spark, "line-table")
    create_line_table(SHIPPED_LINES.load(spark, data_dir), output)
    return merge_deliveries(DELIVERIES.load(spark, data_dir), output)


def daily_opens_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create the daily opens table, refresh it from the delivered files and return the old and new counts."""
    output = output or new_scratch_path(spark, "daily-opens")
    create_daily_opens(LINES.load(spark, data_dir), output)
    return refresh_daily_opens(DELIVERIES.load(spark, data_dir), output)
