"""Command-line interface: ``python -m searchtrail <command> ...``."""

import argparse
import sys
from collections.abc import Sequence
from datetime import date
from inspect import signature

from pyspark.sql import SparkSession

from searchtrail.catalog import discover_queries
from searchtrail.errors import InvalidArgumentError, SearchTrailError
from searchtrail.functions.tokens import STANDARD_SHAPES, TokenShapes
from searchtrail.operators.counts import SCOPES
from searchtrail.operators.matching import MATCHABLE_EVENTS
from searchtrail.operators.quality import ERROR_MODES
from searchtrail.plans.daily_opens import run_daily_opens
from searchtrail.plans.event_count import run_event_count
from searchtrail.plans.ingest import IngestedLogs, append_lines
from searchtrail.plans.inputs import LogArgument
from searchtrail.plans.monthly import run_monthly_reports
from searchtrail.sources.text_logs import read_logs
from searchtrail.storage.reports import validate_output_path
from searchtrail.storage.tables import replace_table
from searchtrail.vocabulary import DOC_OPEN, EVENT_WORDS

# Tuned for jobs with many short stages. Set the master, memory and shared directory through spark-submit.
SESSION_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if it raises a ``SearchTrailError``."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        sys.stdout.write(
            "".join(
                f"{name:30}{query.__doc__}\n"
                for name, query in discover_queries().items()
            )
        )
        return 0
    spark = (
        spark
        or SparkSession.builder.appName("searchtrail")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    try:
        arguments.run(spark, arguments)
    except SearchTrailError as error:
        print(f"searchtrail: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="searchtrail", description="Reports on document search logs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    report = argparse.ArgumentParser(add_help=False)
    report.add_argument("logs", help="a text log file or a folder of them")
    report.add_argument(
        "--output", required=True, help="the folder of the report, which is replaced"
    )
    report.add_argument(
        "--scope",
        choices=SCOPES,
        default="block",
        help="'file' applies the legacy rule",
    )
    report.add_argument(
        "--id-pattern",
        default=STANDARD_SHAPES.search_id,
        help="a search id, for block scope",
    )
    report.add_argument(
        "--ingested",
        action="store_true",
        help="logs is the output of ingest or log_ingest",
    )
    report.add_argument(
        "--days",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="with --ingested",
    )
    report.add_argument(
        "--many-files",
        action="store_true",
        help="write in parallel instead of as one file",
    )

    counts = subparsers.add_parser(
        "event-count", parents=[report], help="count targets in one type of event"
    )
    counts.add_argument("event", choices=EVENT_WORDS)
    counts.add_argument("target", help="a file of targets, a comma list or one id")
    counts.set_defaults(run=_handle_event_count)

    opens = subparsers.add_parser(
        "daily-opens",
        parents=[report],
        help="count opens of returned documents per day",
    )
    opens.add_argument("search_event", choices=MATCHABLE_EVENTS)
    opens.add_argument("open_event", choices=[DOC_OPEN], nargs="?", default=DOC_OPEN)
    opens.add_argument(
        "--chronological",
        action="store_true",
        help="sort by the calendar, not by the printed date",
    )
    opens.add_argument(
        "--doc-pattern",
        default=STANDARD_SHAPES.document,
        help="a document id, for block scope",
    )
    opens.set_defaults(run=_handle_daily_opens)

    ingest = subparsers.add_parser(
        "ingest", help="parse new text logs and add them to stored tables"
    )
    ingest.add_argument(
        "logs",
        help="a finished text log file or a folder of them, with names not used before",
    )
    ingest.add_argument(
        "--output",
        required=True,
        help="the folder of the tables, which keeps what it holds",
    )
    ingest.add_argument(
        "--on-error",
        choices=ERROR_MODES,
        default="skip",
        help="'skip' quarantines malformed events",
    )
    ingest.set_defaults(run=_handle_ingest)

    monthly = subparsers.add_parser(
        "monthly-reports", help="issue both reports per month from stored tables"
    )
    monthly.add_argument("tables", help="the output of ingest or log_ingest")
    monthly.add_argument("target", help="a file of targets, a comma list or one id")
    monthly.add_argument(
        "--output",
        required=True,
        help="the folder of the reports, which keeps other months",
    )
    monthly.add_argument(
        "--days",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        default=(),
    )
    monthly.set_defaults(run=_handle_monthly_reports)

    query = subparsers.add_parser(
        "query", help="run a named query on a folder of Parquet tables"
    )
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--result",
        help="store the result here as Parquet instead of showing its first rows",
    )
    query.add_argument(
        "--output", help="where a job keeps its reports, tables, checkpoint or model"
    )
    query.set_defaults(run=_handle_query)

    subparsers.add_parser("list", help="list the named queries")
    return parser


def _resolve_logs(spark: SparkSession, arguments: argparse.Namespace) -> LogArgument:
    if arguments.ingested:
        return IngestedLogs.load(spark, arguments.logs).between(*arguments.days or ())
    if arguments.days:
        raise InvalidArgumentError("--days needs --ingested")
    return arguments.logs


def _handle_event_count(spark: SparkSession, arguments: argparse.Namespace) -> None:
    run_event_count(
        spark,
        _resolve_logs(spark, arguments),
        arguments.event,
        arguments.target,
        arguments.output,
        scope=arguments.scope,
        shapes=TokenShapes(search_id=arguments.id_pattern),
        single_file=not arguments.many_files,
    )


def _handle_daily_opens(spark: SparkSession, arguments: argparse.Namespace) -> None:
    run_daily_opens(
        spark,
        _resolve_logs(spark, arguments),
        arguments.search_event,
        arguments.open_event,
        arguments.output,
        scope=arguments.scope,
        shapes=TokenShapes(arguments.id_pattern, arguments.doc_pattern),
        chronological=arguments.chronological,
        single_file=not arguments.many_files,
    )


def _handle_ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    lines = read_logs(spark, arguments.logs)
    validate_output_path(spark, arguments.output, arguments.logs)
    append_lines(lines, arguments.output, arguments.on_error)


def _handle_monthly_reports(spark: SparkSession, arguments: argparse.Namespace) -> None:
    run_monthly_reports(
        spark, arguments.tables, arguments.target, arguments.output, *arguments.days
    )


def _handle_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = discover_queries()[arguments.name]
    if arguments.output and "output" not in signature(query).parameters:
        raise InvalidArgumentError(
            f"{arguments.name} stores nothing but its result; use --result"
        )
    for path in filter(None, (arguments.output, arguments.result)):
        validate_output_path(spark, path, arguments.data_dir)
    result = query(
        spark,
        arguments.data_dir,
        **({"output": arguments.output} if arguments.output else {}),
    )
    if arguments.result:
        validate_output_path(
            spark, arguments.result, arguments.output or arguments.data_dir
        )
        replace_table(result, arguments.result)
    else:
        result.show(truncate=60)
