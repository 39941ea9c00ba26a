"""Generate the monthly event count and daily opens reports from the ingested tables."""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from searchtrail.errors import InvalidArgumentError
from searchtrail.functions.times import format_month
from searchtrail.operators.joins import skew_join
from searchtrail.operators.matching import count_opens_from_mentions
from searchtrail.plans.daily_opens import format_open_count_line
from searchtrail.plans.event_count import format_event_count_line
from searchtrail.plans.ingest import IngestedLogs
from searchtrail.sources.targets import TargetArgument, load_targets
from searchtrail.storage.reports import (
    validate_output_path,
    write_empty_report,
    write_partitioned_reports,
)
from searchtrail.storage.scratch import materialize
from searchtrail.tuning import small_tasks
from searchtrail.vocabulary import CARD_START

EVENT_COUNT = "event_count"
DAILY_OPENS = "daily_opens"

_REPORT_KEY = ("event_month", "report")


def run_monthly_reports(
    spark: SparkSession,
    tables: str | IngestedLogs,
    target: TargetArgument,
    output: str,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Write the card search event count and quick search daily opens reports for each month that has mentions.

    Each report is a directory of sorted text files, e.g. ``<output>/event_month=2024-02/report=daily_opens``,
    and may be empty. A run overwrites both reports for the months it processes and leaves other months unchanged.
    Only partitions in the date range are read, so a partially covered month gets a partial report.
    Returns ``(event_month, report, report_line)``.

    :param tables: the ingested tables or their root directory.
    :param target: a target file path, a comma-separated list or a single id. Targets that never occur or are
        not document ids get a count of 0.
    """
    if first_day > last_day:
        raise InvalidArgumentError(
            f"the range from {first_day} to {last_day} holds no day"
        )
    ingested_logs = (
        IngestedLogs.load(spark, tables) if isinstance(tables, str) else tables
    )
    validate_output_path(spark, output, ingested_logs.root)
    targets = materialize(load_targets(spark, target), "targets")
    month = format_month(col("event_date")).alias("event_month")
    mentions = ingested_logs.between(first_day, last_day).mentions.select("*", month)
    # Both collect() calls are bounded by the number of possible months, which is under 120,000.
    months = sorted(
        row.event_month for row in mentions.select("event_month").distinct().collect()
    )
    counts = _count_card_mentions(mentions, targets, months).select(
        "event_month", lit(EVENT_COUNT), format_event_count_line()
    )
    opens = count_opens_from_mentions(mentions).select(
        month, lit(DAILY_OPENS), format_open_count_line()
    )
    with small_tasks(spark):
        report_lines = materialize(
            counts.union(opens).toDF(*_REPORT_KEY, "report_line"), "monthly-reports"
        )
    write_partitioned_reports(report_lines, _REPORT_KEY, output)
    written_partitions = set(
        map(tuple, report_lines.select(*_REPORT_KEY).distinct().collect())
    )
    for event_month, report in (
        set(product(months, (EVENT_COUNT, DAILY_OPENS))) - written_partitions
    ):
        write_empty_report(spark, f"{output}/event_month={event_month}/report={report}")
    return report_lines


def _count_card_mentions(
    mentions: DataFrame, targets: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Return the card search ``mention_count`` for each month and target, including zero counts."""
    target_mentions = skew_join(
        mentions.filter(col("event") == CARD_START), targets, ["doc_id"], "left_semi"
    )
    exploded_months = explode(lit(list(months)).cast("array<string>")).alias(
        "event_month"
    )
    return (
        targets.select(exploded_months, "doc_id", lit(0).alias("mentions"))
        .union(target_mentions.select("event_month", "doc_id", lit(1)))
        .groupBy("event_month", "doc_id")
        .agg(F.sum("mentions").alias("mention_count"))
        .withColumn("event", lit(CARD_START))
    )
