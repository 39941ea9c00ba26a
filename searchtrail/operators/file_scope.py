"""Legacy file-scope attribution, which uses one day and one search id per file.

Earlier reports read only the lines that contain an event word. Starting at the first line with the
requested word, they attributed everything to the first day and first id found, regardless of later
events. These operators reproduce those figures so that they can be continued and reconciled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    min_by,
    size,
    struct,
    when,
)

from searchtrail.functions import tokens
from searchtrail.functions.times import to_local_date
from searchtrail.functions.tokens import LEGACY_SHAPES
from searchtrail.operators.chunks import CHUNK_LINES, to_lines
from searchtrail.operators.joins import materialize_and_join, skew_join
from searchtrail.operators.lines import (
    LINE_KEY,
    filter_without_pushdown,
    with_parsed_fields,
)
from searchtrail.operators.ordered import Chunking, first_after, with_running_aggregates
from searchtrail.storage.scratch import materialize_with_metrics
from searchtrail.vocabulary import EVENT_WORDS


def extract_file_mentions(
    lines: DataFrame, events: Sequence[str] = EVENT_WORDS
) -> DataFrame:
    """Return the distinct ``(source, event, event_date, search_id, doc_id)`` of files with both a day and an id."""
    event_lines, chunking = _parse_event_lines(
        lines, tokens.all_matches(col("plain"), LEGACY_SHAPES.document)
    )
    contexts = _resolve_file_contexts(event_lines, events, chunking).dropna(
        subset=["event_date", "search_id"]
    )
    last_seen = (
        event_lines.select(*LINE_KEY, explode("terms").alias("doc_id"))
        .groupBy("source", "doc_id")
        .agg(F.max("line_no").alias("line_no"))
    )
    return (
        materialize_and_join(last_seen, contexts, ["source"])
        .filter(col("line_no") >= col("start_line_no"))
        .select("source", "event", "event_date", "search_id", "doc_id")
    )


def extract_file_target_mentions(
    lines: DataFrame, candidates: Column, targets: DataFrame, events: Sequence[str]
) -> DataFrame:
    """Like :func:`extract_file_mentions`, but for arbitrary target tokens and requiring only a day or an id.

    A target seen while only one of the two is known yields a mention with the other set to null, so a
    file can mention it twice. ``candidates`` is the array of a line's tokens that may be targets.
    """
    event_lines, chunking = _parse_event_lines(lines, candidates)
    contexts = _resolve_file_contexts(event_lines, events, chunking).dropna(
        how="all", subset=["event_date", "search_id"]
    )
    target_matches = skew_join(
        event_lines.select(*LINE_KEY, explode("terms").alias("doc_id")),
        targets,
        ["doc_id"],
        "left_semi",
    )
    effective_line_no = greatest("line_no", least("day_line_no", "id_line_no"))
    return (
        materialize_and_join(target_matches, contexts, ["source"])
        .filter(col("line_no") >= col("start_line_no"))
        .select(
            "source",
            "event",
            when(effective_line_no >= col("day_line_no"), col("event_date")).alias(
                "event_date"
            ),
            when(effective_line_no >= col("id_line_no"), col("search_id")).alias(
                "search_id"
            ),
            "doc_id",
        )
        .distinct()
    )


def _parse_event_lines(lines: DataFrame, terms: Column) -> tuple[DataFrame, Chunking]:
    """Deduplicate, parse and materialize the lines that contain an event word, and return them with their chunking."""
    event_pattern = tokens.any_word_pattern(EVENT_WORDS)
    candidate_lines = (
        to_lines(lines)
        .filter(col("line").rlike(event_pattern))
        .select(*LINE_KEY, "line")
        .distinct()
    )
    parsed = with_parsed_fields(candidate_lines).withColumn(
        "words", array_distinct(tokens.all_matches(col("plain"), event_pattern))
    )
    event_lines = filter_without_pushdown(parsed, size("words") > 0).select(
        *LINE_KEY,
        "words",
        to_local_date("ts").alias("event_date"),
        "search_id",
        terms.alias("terms")
    )
    materialized, metrics = materialize_with_metrics(
        event_lines, "marked-lines", last_line_no=F.max("line_no")
    )
    return materialized, Chunking.covering(metrics["last_line_no"], CHUNK_LINES)


def _resolve_file_contexts(
    event_lines: DataFrame, events: Sequence[str], chunking: Chunking
) -> DataFrame:
    """Find each event word's first line per source, and the first day and id at or after it with their line numbers."""
    current_day = when(
        isnotnull("event_date"),
        struct(col("line_no").alias("day_line_no"), "event_date"),
    )
    current_id = when(
        isnotnull("search_id"), struct(col("line_no").alias("id_line_no"), "search_id")
    )
    with_next_values = with_running_aggregates(
        event_lines,
        ["source"],
        ["line_no"],
        chunking,
        next_day=first_after(current_day),
        next_id=first_after(current_id),
    )
    return (
        with_next_values.withColumn("event", explode("words"))
        .filter(col("event").isin(*events))
        .groupBy("source", "event")
        .agg(
            F.min("line_no").alias("start_line_no"),
            min_by(coalesce(current_day, "next_day"), "line_no").alias("day"),
            min_by(coalesce(current_id, "next_id"), "line_no").alias("id"),
        )
        .select("source", "event", "start_line_no", "day.*", "id.*")
    )
