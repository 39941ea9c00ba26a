"""The event count report: how often each target occurs in one event type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from searchtrail.errors import require_one_of
from searchtrail.functions.tokens import STANDARD_SHAPES, TokenShapes
from searchtrail.operators.counts import SCOPES, count_targets
from searchtrail.plans.ingest import IngestedLogs
from searchtrail.plans.inputs import LogArgument, resolve_logs
from searchtrail.sources.targets import TargetArgument, load_targets
from searchtrail.storage.reports import FIELD_SEPARATOR, write_report
from searchtrail.storage.scratch import materialize
from searchtrail.vocabulary import EVENT_WORDS


def run_event_count(
    spark: SparkSession,
    logs: LogArgument,
    event: str,
    target: TargetArgument,
    output: str,
    *,
    scope: str = "block",
    shapes: TokenShapes = STANDARD_SHAPES,
    single_file: bool = True,
) -> DataFrame:
    """Count the targets, overwrite the report at ``output`` and return ``(event, doc_id, mention_count)``.

    :param logs: a text file, a directory of text files, a line table, or ingested tables (already parsed).
    :param target: a file of targets, a comma-separated list or a single id. Targets not found are reported as 0.
    :param scope: ``block``, or ``file`` for the legacy rule.
    :param shapes: regex patterns used to match search ids in block scope. Targets need not match a pattern.
    """
    require_one_of(event, EVENT_WORDS, "event")
    require_one_of(scope, SCOPES, "scope")
    targets = load_targets(spark, target)
    logs = resolve_logs(spark, logs, output, scope, shapes)
    if isinstance(logs, IngestedLogs):
        counts = logs.count_targets(targets, [event])
    else:
        counts = count_targets(logs, targets, [event], scope, shapes)
    counts = materialize(counts, "event-counts")
    write_event_counts(counts, output, single_file)
    return counts


def write_event_counts(
    counts: DataFrame, output: str, single_file: bool = True
) -> None:
    """Overwrite ``output`` with one ``event, doc_id, mention_count`` line per row."""
    write_report(
        counts.withColumn("report_line", format_event_count_line()),
        "doc_id",
        output,
        single_file,
    )


def format_event_count_line() -> Column:
    """Format an event count row as a report line."""
    return concat_ws(
        FIELD_SEPARATOR, "event", "doc_id", col("mention_count").cast("string")
    )
