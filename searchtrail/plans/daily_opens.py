"""The daily opens report: how often the documents returned by a search were opened."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws

from searchtrail.errors import require_one_of
from searchtrail.functions.times import format_report_date
from searchtrail.functions.tokens import STANDARD_SHAPES, TokenShapes
from searchtrail.operators.counts import SCOPES
from searchtrail.operators.matching import (
    MATCHABLE_EVENTS,
    count_matched_opens,
    count_lines_by_match_key,
    count_mentions_by_match_key,
)
from searchtrail.operators.ordered import with_global_row_number
from searchtrail.operators.quality import require_mentions
from searchtrail.plans.ingest import IngestedLogs
from searchtrail.plans.inputs import LogArgument, resolve_logs
from searchtrail.storage.reports import FIELD_SEPARATOR, write_report
from searchtrail.storage.scratch import materialize
from searchtrail.vocabulary import DOC_OPEN


def run_daily_opens(
    spark: SparkSession,
    logs: LogArgument,
    search_event: str,
    open_event: str,
    output: str,
    *,
    scope: str = "block",
    shapes: TokenShapes = STANDARD_SHAPES,
    chronological: bool = False,
    single_file: bool = True,
) -> DataFrame:
    """Count the opens, overwrite the sorted report at ``output`` and return its rows.

    The job fails without modifying the existing report if an argument is invalid, or if the logs contain
    no mentions of the search event or no opens, which usually means that the wrong logs were passed.

    :param logs: a text file, a directory of text files, a line table, or ingested tables (already parsed).
    :param scope: ``block``, or ``file`` for the legacy rule.
    :param shapes: regex patterns for search ids and document ids in block scope.
    :param chronological: see :func:`order_report`.
    """
    require_one_of(search_event, MATCHABLE_EVENTS, "search event")
    require_one_of(open_event, [DOC_OPEN], "open event")
    require_one_of(scope, SCOPES, "scope")
    logs = resolve_logs(spark, logs, output, scope, shapes)
    if isinstance(logs, IngestedLogs):
        counts_by_key = count_mentions_by_match_key(
            logs.mentions_of([search_event, open_event]), search_event
        )
    else:
        counts_by_key = count_lines_by_match_key(logs, search_event, scope, shapes)
    observation = Observation()
    counts_by_key = counts_by_key.observe(
        observation,
        *(F.sum(event).alias(event) for event in (search_event, open_event)),
    )
    open_counts = materialize(
        count_matched_opens(counts_by_key, search_event, scope), "open-counts"
    )
    require_mentions(observation.get)
    report = order_report(open_counts, chronological)
    write_report(report, "report_pos", output, single_file)
    return report


def order_report(counts: DataFrame, chronological: bool = False) -> DataFrame:
    """Add the ``report_pos`` and ``report_line`` (``dd.MM.yyyy, search_id, doc_id, open_count``) columns.

    Rows are ordered by date, search id and document. Report consumers expect the formatted date to sort
    lexicographically, so 01.02. precedes 02.01.; ``chronological`` sorts by calendar date instead.
    """
    sort_keys = [
        "event_date" if chronological else format_report_date(col("event_date")),
        "search_id",
        "doc_id",
    ]
    return with_global_row_number(counts, sort_keys, "report_pos").withColumn(
        "report_line", format_open_count_line()
    )


def format_open_count_line() -> Column:
    """Format an open count row as a report line."""
    date_text = format_report_date(col("event_date"))
    return concat_ws(
        FIELD_SEPARATOR,
        date_text,
        "search_id",
        "doc_id",
        col("open_count").cast("string"),
    )
