"""Queries that run the parsing, counting and matching operators on the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from searchtrail.operators import counts, file_scope, lines, matching, quality, records
from searchtrail.operators.blocks import parse_blocks
from searchtrail.operators.lines import LINE_KEY
from searchtrail.sources.parsed import load_log
from searchtrail.sources.tables import LINES
from searchtrail.sources.targets import load_watch_list
from searchtrail.vocabulary import (
    CARD_END,
    DOC_OPEN,
    DOCUMENT_EVENTS,
    EVENT_WORDS,
    QUICK_SEARCH,
)


def log_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token, treating bracketed and quoted spans as single tokens."""
    return lines.tokenize_lines(LINES.load(spark, data_dir))


def line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line with its marker, search id and document ids."""
    return lines.extract_line_fields(LINES.load(spark, data_dir))


def event_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first marker of each line, or null if it has none."""
    return (
        lines.with_parsed_fields(LINES.load(spark, data_dir))
        .select(*LINE_KEY, "marker")
        .distinct()
    )


def search_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first search id of each line, or null if it has none."""
    return (
        lines.with_parsed_fields(LINES.load(spark, data_dir))
        .select(*LINE_KEY, "search_id")
        .distinct()
    )


def doc_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document ids referenced by each line."""
    return line_fields(spark, data_dir).select(*LINE_KEY, "doc_ids")


def log_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stamps of all lines as wall-clock time and day, with nulls for those that cannot be read."""
    return lines.extract_line_timestamps(LINES.load(spark, data_dir))


def target_filter(
    spark: SparkSession, data_dir: str, target: str = DOC_OPEN
) -> DataFrame:
    """Return every occurrence of ``target`` in the logs. The target can be any token."""
    return counts.find_target(LINES.load(spark, data_dir), target)


def target_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of a watch list target in the logs."""
    return counts.find_targets(
        LINES.load(spark, data_dir), load_watch_list(spark, data_dir)
    )


def event_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line with the multi-line event it belongs to."""
    return lines.assign_sessions_and_blocks(LINES.load(spark, data_dir)).select(
        *LINE_KEY, "block_no", "event"
    )


def block_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed record per multi-line event."""
    return records.build_block_records(parse_blocks(LINES.load(spark, data_dir)))


def event_filter(
    spark: SparkSession, data_dir: str, event: str = CARD_END
) -> DataFrame:
    """Return the complete events of one type; by default, the results of each card search."""
    return records.filter_events_by_type(
        parse_blocks(LINES.load(spark, data_dir), events=[event]), event
    )


def file_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document mentions under the legacy file-scope rule, for tracing legacy counts to their files."""
    return file_scope.extract_file_mentions(LINES.load(spark, data_dir))


def doc_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document mentions with their event, timestamp, search id and occurrence count."""
    return records.build_mention_records(load_log(spark, data_dir))


def mention_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document mentions, deduplicated within each file."""
    return load_log(spark, data_dir).mentions()


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per document and event type."""
    return counts.count_mentions(load_log(spark, data_dir).mentions())


def zero_filled_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each watch list target for each of the four event types, filling missing counts with zero."""
    return counts.count_targets(
        LINES.load(spark, data_dir), load_watch_list(spark, data_dir), EVENT_WORDS
    )


def search_open_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual document opens that can be attributed to a quick or card search."""
    return matching.attribute_opens_to_searches(load_log(spark, data_dir))


def daily_open_counts(
    spark: SparkSession, data_dir: str, search_event: str = QUICK_SEARCH
) -> DataFrame:
    """Count opens of search results per day, search id and document."""
    return matching.daily_open_counts(LINES.load(spark, data_dir), search_event)


def incomplete_blocks(
    spark: SparkSession, data_dir: str, on_error: str = "skip"
) -> DataFrame:
    """Return the rejected events with their rejection reason and raw text."""
    return quality.validate_blocks(
        LINES.load(spark, data_dir), on_error, events=DOCUMENT_EVENTS, terms_of=()
    ).rejects


def event_presence(
    spark: SparkSession, data_dir: str, required: Sequence[str] = ()
) -> DataFrame:
    """Report whether each event type has mentions in the logs; raise if a ``required`` type has none."""
    return quality.event_presence(load_log(spark, data_dir), required)
