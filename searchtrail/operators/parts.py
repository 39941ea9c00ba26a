"""Parse each log chunk independently into *parts*. A part holds the lines of one block within one chunk."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    element_at,
    exists,
    expr,
    flatten,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from searchtrail.functions import tokens
from searchtrail.functions.times import TIMESTAMP_PATTERN, parse_stamp
from searchtrail.functions.tokens import STANDARD_SHAPES, TokenShapes
from searchtrail.operators.chunks import CHUNK_KEY, CHUNK_LINES, to_chunks
from searchtrail.operators.lines import MARKER_PATTERN, filter_without_pushdown
from searchtrail.vocabulary import (
    CARD_END,
    CARD_START,
    DOCUMENT_EVENTS,
    MARKERS,
    QUICK_SEARCH,
    SESSION_START,
)

LIST_COLUMNS = ("head_terms", "tail_terms", "field_names", "raw_lines")

# Both expressions zip each start index with the next one to build ranges that cover the whole chunk.
_LINE_SESSIONS_SQL = """flatten(transform(
    zip_with(array(0) || session_starts, session_starts || array(size(lines)), (first, stop) -> stop - first),
    (line_count, session_no) -> array_repeat(bigint(session_no), line_count)
))"""
# The head of a part is the lines before its first card end marker. Lines are selected by index
# because slice() would copy the whole chunk for every part.
_CHUNK_PARTS_SQL = f"""zip_with(array(0) || starts, starts || array(size(lines)), (first, stop) -> named_struct(
    'session_no', session_of_line[first],
    'event', if(markers[first] IN ('', '{CARD_END}'), NULL, markers[first]),
    'ends_chunk', is_long AND stop = size(lines),
    'head_size', array_position(transform(sequence(first, stop), i -> i = stop OR markers[i] = '{CARD_END}'), true) - 1,
    'lines', transform(array_repeat(first, stop - first), (offset, i) -> lines[offset + i])
))"""


@dataclass(frozen=True)
class ParseOptions:
    """Log parsing options. The defaults extract everything except the raw text; extracting less is faster.

    :param events: event types to parse blocks for.
    :param terms_of: event types to also extract terms for. Search result lists make up most of a log.
    :param terms: function that extracts the terms from a line's text. By default, document ids are extracted.
    :param keep_text: whether to keep the raw lines of incomplete blocks.
    :param only_with_terms: whether blocks without terms may be dropped.
    :param shapes: regex patterns for search ids and document ids.
    :param chunk_lines: maximum number of shipped lines per chunk. Does not affect the results.
    """

    events: Collection[str] = MARKERS
    terms_of: Collection[str] = MARKERS
    terms: Callable[[Column], Column] | None = None
    keep_text: bool = False
    only_with_terms: bool = False
    shapes: TokenShapes = STANDARD_SHAPES
    chunk_lines: int = CHUNK_LINES


def parse_parts(logs: DataFrame, options: ParseOptions) -> DataFrame:
    """Return one row per part, parsed as if it were a whole block and numbered within its ``chunk``.

    Block 0 continues the block that precedes the chunk, so its event type is unknown and the event
    filters do not apply to it. The ``ends_chunk`` part of a multi-chunk source is always kept, because
    it provides the chunk's block count.
    """
    parts = _split_chunks_into_parts(to_chunks(logs, options.chunk_lines)).filter(
        may_belong_to_events(options.events) | col("ends_chunk")
    )
    parts = _with_terms(parts, options)
    if options.only_with_terms:
        parts = filter_without_pushdown(
            parts, col("is_long") | (size("head_terms") + size("tail_terms") > 0)
        )
    return _with_texts(_with_context(parts, options.shapes), options).drop(
        "lines", "times", "head_size"
    )


def may_belong_to_events(events: Collection[str]) -> Column:
    """Return whether a part's event is in ``events`` or unknown. ``CARD_END`` is treated as ``CARD_START``."""
    block_events = sorted(
        {CARD_START if event == CARD_END else event for event in events}
    )
    return isnull("event") | col("event").isin(block_events)


def is_complete() -> Column:
    """Whether a block is a search or an open with a time, an id and no stamp that cannot be read."""
    is_document_event = coalesce(col("event").isin(*DOCUMENT_EVENTS), lit(False))
    return is_document_event & isnotnull("ts") & isnotnull("search_id") & ~col("bad_ts")


def _split_chunks_into_parts(chunks: DataFrame) -> DataFrame:
    """Split each chunk's line array by index, which is about twice as fast as a window plus an aggregation."""

    def with_masked_text(line: Column) -> Column:
        text = coalesce(line["line"], lit(""))
        return struct(
            line["line_no"].alias("line_no"),
            text.alias("text"),
            tokens.mask_spans(text).alias("plain"),
        )

    starts_sql = f"filter(sequence(0, size(lines) - 1), i -> markers[i] NOT IN ('', '{CARD_END}'))"
    return (
        chunks.filter(size("members") > 0)
        .select(
            *CHUNK_KEY, "is_long", transform("members", with_masked_text).alias("lines")
        )
        .withColumn("markers", _first_match_per_line(MARKER_PATTERN))
        .withColumn("starts", expr(starts_sql))
        .withColumn(
            "session_starts",
            expr(f"filter(starts, i -> markers[i] = '{SESSION_START}')"),
        )
        .withColumn("session_of_line", expr(_LINE_SESSIONS_SQL))
        .select(
            *CHUNK_KEY,
            "is_long",
            posexplode(expr(_CHUNK_PARTS_SQL)).alias("pos", "part"),
        )
        .filter(size("part.lines") > 0)
        .select(
            *CHUNK_KEY, "is_long", col("pos").cast("long").alias("block_no"), "part.*"
        )
    )


def _with_context(parts: DataFrame, shapes: TokenShapes) -> DataFrame:
    event = col("event")
    first_line = get("lines", 0)
    context_columns = {
        "ts": get(array_compact("times"), 0),
        "search_id": tokens.first_match(
            array_join("lines.plain", " "), shapes.search_id
        ),
        "bad_ts": exists("times", isnull),
        "raw_query": when(
            event == QUICK_SEARCH, tokens.first_braced_token(first_line["text"])
        ),
        "has_tokens": event.isNotNull() | array_join("lines.text", "").rlike(r"\S"),
        "line_count": size("lines").cast("long"),
        "first_line_no": first_line["line_no"],
        "last_line_no": element_at("lines", -1)["line_no"],
        "tail_line_no": get("lines", "head_size")["line_no"],
        "part_line_no": first_line["line_no"],
        "is_split": lit(False),
    }
    timestamps = transform(
        array_remove(_first_match_per_line(TIMESTAMP_PATTERN), ""), parse_stamp
    )
    return (
        parts.withColumn("times", timestamps)
        .withColumns(context_columns)
        .withColumn("complete", is_complete())
    )


def _with_terms(parts: DataFrame, options: ParseOptions) -> DataFrame:
    head = F.slice("lines", 1, "head_size")
    tail = F.slice("lines", col("head_size") + 1, size("lines"))

    def extract_terms(lines: Column) -> Column:
        if options.terms is None:
            return tokens.all_matches(
                array_join(lines["plain"], " "), options.shapes.document
            )
        return flatten(transform(lines["text"], options.terms))

    needs_terms = may_belong_to_events(options.terms_of) & lit(bool(options.terms_of))
    array_columns = {
        "head_terms": when(needs_terms, extract_terms(head)),
        "tail_terms": when(
            needs_terms & (col("head_size") < size("lines")), extract_terms(tail)
        ),
    }
    return parts.withColumns(
        {name: value.otherwise(array()) for name, value in array_columns.items()}
    )


def _with_texts(parts: DataFrame, options: ParseOptions) -> DataFrame:
    field_lines = F.filter(
        F.slice("lines", 1, "head_size")["text"],
        lambda _, index: isnull("event") | (index > 0),
    )
    field_names = array_distinct(
        array_compact(transform(field_lines, tokens.first_token))
    )
    may_be_rejected = col("ends_chunk") | ~col("complete")
    array_columns = {
        "field_names": when(may_belong_to_events([CARD_START]), field_names),
        "raw_lines": when(may_be_rejected & lit(options.keep_text), col("lines.text")),
    }
    return parts.withColumns(
        {name: value.otherwise(array()) for name, value in array_columns.items()}
    )


def _first_match_per_line(pattern: str) -> Column:
    return transform(
        "lines", lambda line: tokens.first_match_or_empty(line["plain"], pattern)
    )
