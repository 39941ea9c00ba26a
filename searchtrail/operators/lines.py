"""Line-level operators for the line table ``(source, line_no, line)``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    posexplode,
    when,
)

from searchtrail.functions import times, tokens
from searchtrail.functions.tokens import STANDARD_SHAPES, TokenShapes
from searchtrail.operators.chunks import CHUNK_LINES
from searchtrail.operators.ordered import (
    Chunking,
    last_before,
    with_running_aggregates,
    sum_before,
)
from searchtrail.vocabulary import CARD_END, MARKERS, SESSION_START

LINE_KEY = ("source", "line_no")
MARKER_PATTERN = tokens.any_word_pattern(MARKERS)


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Remove duplicates caused by redelivered lines."""
    return lines.select(*LINE_KEY, "line").distinct()


def choose_line_chunking(lines: DataFrame) -> Chunking:
    """Return a chunking that covers the longest source in the table."""
    return Chunking.covering(lines.agg(F.max("line_no")).first()[0], CHUNK_LINES)


def with_parsed_fields(
    lines: DataFrame, shapes: TokenShapes = STANDARD_SHAPES
) -> DataFrame:
    """Add the fields parsed from each individual line: ``marker``, ``search_id``, ``doc_ids``, ``raw_ts`` and ``ts``.

    ``text`` is the line with null replaced by an empty string, and ``plain`` is that text with bracketed
    and quoted spans masked. Spark evaluates only the fields that are used.
    """
    text = coalesce("line", lit(""))
    plain = col("plain")
    return (
        lines.withColumns({"text": text, "plain": tokens.mask_spans(text)})
        .withColumns(
            {
                "marker": tokens.first_match(plain, MARKER_PATTERN),
                "search_id": tokens.first_match(plain, shapes.search_id),
                "doc_ids": tokens.all_matches(plain, shapes.document),
                "raw_ts": tokens.first_match(plain, times.TIMESTAMP_PATTERN),
            }
        )
        .withColumn("ts", times.parse_stamp(col("raw_ts")))
    )


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on parsed fields without parsing twice.

    Spark pushes an ordinary filter below a projection by inlining the projected expressions, which
    would evaluate each regular expression many times. A generator is not pushed down.
    """
    return rows.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def is_block_start() -> Column:
    """Return whether a line's ``marker`` starts a block. A card's end marker does not, since its results follow."""
    return coalesce(col("marker") != CARD_END, lit(False))


def is_session_start() -> Column:
    """Return whether a line's ``marker`` starts a session."""
    return col("marker").eqNullSafe(SESSION_START)


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """Return one ``(source, line_no, pos, token)`` row per token, with a 0-based ``pos``."""
    return deduplicate_lines(lines).select(
        *LINE_KEY, posexplode(tokens.tokenize(col("line"))).alias("pos", "token")
    )


def extract_line_fields(
    lines: DataFrame, shapes: TokenShapes = STANDARD_SHAPES
) -> DataFrame:
    """Extract the first marker, the first search id and all document ids from each line."""
    return with_parsed_fields(deduplicate_lines(lines), shapes).select(
        *LINE_KEY, "marker", "search_id", "doc_ids"
    )


def extract_line_timestamps(lines: DataFrame) -> DataFrame:
    """Each line's first stamp with its layout, time and day. A stamp that cannot be read has no time."""
    timestamps = (
        filter_without_pushdown(with_parsed_fields(lines), isnotnull("raw_ts"))
        .select(*LINE_KEY, "raw_ts")
        .distinct()
    )
    raw_ts = col("raw_ts")
    parsed = timestamps.withColumns(
        {
            "layout": times.detect_timestamp_format(raw_ts),
            "ts": times.parse_stamp(raw_ts),
        }
    )
    return parsed.withColumn("event_date", times.to_local_date("ts"))


def assign_sessions_and_blocks(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Assign each line its ``session_no``, its ``block_no`` and the ``event`` of that block.

    Both numbers are running counts of start markers within the source, including the current line, so lines
    before the first marker are in session 0 or block 0. Of the other columns, only ``passthrough_cols`` are kept.
    """
    start_event = when(is_block_start(), col("marker"))
    block_start_flag = is_block_start().cast("long")
    session_start_flag = is_session_start().cast("long")
    with_running_counts = with_running_aggregates(
        with_parsed_fields(lines)
        .select(*LINE_KEY, "marker", *passthrough_cols)
        .distinct(),
        ["source"],
        ["line_no"],
        choose_line_chunking(lines),
        blocks=sum_before(block_start_flag),
        sessions=sum_before(session_start_flag),
        open_event=last_before(start_event),
    )
    return with_running_counts.select(
        *LINE_KEY,
        *passthrough_cols,
        (col("sessions") + session_start_flag).alias("session_no"),
        (col("blocks") + block_start_flag).alias("block_no"),
        coalesce(start_event, "open_event").alias("event"),
    )
