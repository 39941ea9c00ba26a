"""Match opens to the searches that returned their documents, on day, search id and document."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, lit, when, xxhash64, zeroifnull

from searchtrail.errors import require_one_of
from searchtrail.functions.aggregates import bit_mask
from searchtrail.functions.tokens import STANDARD_SHAPES, TokenShapes
from searchtrail.operators.blocks import explode_packed_terms, packed
from searchtrail.operators.counts import SCOPES
from searchtrail.operators.eventlog import MATCH_KEY, SEARCH_KEY, EventLog
from searchtrail.operators.file_scope import extract_file_mentions
from searchtrail.operators.joins import materialize_and_join, skew_join
from searchtrail.storage.scratch import materialize
from searchtrail.tuning import tasks_sized_for
from searchtrail.vocabulary import CARD_END, DOC_OPEN, QUICK_SEARCH, SEARCH_EVENTS

# A card's end marker selects only the card's results, excluding the documents entered in its fields.
MATCHABLE_EVENTS = (*SEARCH_EVENTS, CARD_END)


def explode_matchable_terms(packed_lists: DataFrame, opens: DataFrame) -> DataFrame:
    """Explode ``packed_lists`` to one row per document, nulling the match key of nearly all with no match in ``opens``.

    Few results are ever opened. Each list is joined as a single row to a 64-bit bitmap of the documents opened for its
    day and id, so a downstream aggregate holds about as many keys as were opened. A hot id only saturates its bitmap.
    """
    doc_bit = bit_mask(xxhash64("doc_id"))
    bitmaps = opens.groupBy(*SEARCH_KEY).agg(bit_or(doc_bit).alias("opened_bits"))
    terms = explode_packed_terms(skew_join(packed_lists, bitmaps, SEARCH_KEY, "left"))
    may_match = col("opened_bits").bitwiseAND(doc_bit) != 0
    return terms.withColumns(
        {name: when(may_match, col(name)) for name in MATCH_KEY}
    ).drop("opened_bits")


def count_by_match_key(
    search_results: DataFrame,
    opens: DataFrame,
    search_events: Sequence[str],
    weight: Column | int = 1,
) -> DataFrame:
    """Count rows per match key: ``opens`` in a ``DOC_OPEN`` column and ``search_results`` in one column per event.

    Aggregating the union of both sides replaces a join, so a key with many searches and many opens
    is reduced to one row before the shuffle instead of fanning out after it. Each row of ``search_results``
    counts ``weight`` times.
    """
    search_results = search_results.select(
        *MATCH_KEY, "event", lit(weight).alias("weight")
    )
    combined = search_results.union(opens.select(*MATCH_KEY, lit(DOC_OPEN), lit(1)))
    return _count_by_event(combined, [*search_events, DOC_OPEN], col("weight"))


def count_log_by_match_key(log: EventLog, search_events: Sequence[str]) -> DataFrame:
    """Apply :func:`count_by_match_key` to a parsed log. Most keys without an open are grouped under the null key.

    The counts are materialized eagerly, so that their join and aggregates run in tasks sized for the log.
    """
    search_results = explode_matchable_terms(
        packed(log.parsed.term_lists(search_events)), log.occurrences([DOC_OPEN])
    )
    with tasks_sized_for(search_results.sparkSession, log.parsed.byte_count):
        return materialize(
            count_by_match_key(search_results, log.opens, search_events), "tallies"
        )


def count_lines_by_match_key(
    lines: DataFrame,
    search_event: str = QUICK_SEARCH,
    scope: str = "block",
    shapes: TokenShapes = STANDARD_SHAPES,
) -> DataFrame:
    """Like :func:`count_log_by_match_key`, for a line table and one search type, in block scope or legacy file scope."""
    require_one_of(search_event, MATCHABLE_EVENTS, "search event")
    require_one_of(scope, SCOPES, "scope")
    events = [search_event, DOC_OPEN]
    if scope == "file":
        return _count_by_event(extract_file_mentions(lines, events), events)
    return count_log_by_match_key(
        EventLog.parse(lines, events=events, shapes=shapes), [search_event]
    )


def count_mentions_by_match_key(
    mentions: DataFrame, search_event: str = QUICK_SEARCH
) -> DataFrame:
    """Like :func:`count_by_match_key`, for a stored table of distinct mentions, without parsing."""
    events = [search_event, DOC_OPEN]
    return _count_by_event(mentions.filter(col("event").isin(events)), events)


def count_matched_opens(
    key_counts: DataFrame, search_event: str = QUICK_SEARCH, scope: str = "block"
) -> DataFrame:
    """Return ``open_count`` for each key that was both returned by a search and opened.

    In block scope each open counts once. In legacy file scope it counts once per file that contains the search.
    """
    num_searches = col(search_event)
    num_opens = col(DOC_OPEN)
    open_count = num_opens * num_searches if scope == "file" else num_opens
    return key_counts.filter((num_searches > 0) & (num_opens > 0)).select(
        *MATCH_KEY, open_count.alias("open_count")
    )


def daily_open_counts(
    lines: DataFrame,
    search_event: str = QUICK_SEARCH,
    scope: str = "block",
    shapes: TokenShapes = STANDARD_SHAPES,
) -> DataFrame:
    """Count the opens of documents returned by a search, per day, search id and document."""
    return count_matched_opens(
        count_lines_by_match_key(lines, search_event, scope, shapes),
        search_event,
        scope,
    )


def count_opens_from_mentions(
    mentions: DataFrame, search_event: str = QUICK_SEARCH
) -> DataFrame:
    """Compute :func:`daily_open_counts` from a stored table of distinct mentions, without parsing."""
    return count_matched_opens(
        count_mentions_by_match_key(mentions, search_event), search_event
    )


def attribute_opens_to_searches(log: EventLog) -> DataFrame:
    """Return one row per open and matching ``search_event``, flagging whether any match is in the ``same_source``."""
    opens = materialize(log.opens.select("source", "ts", *MATCH_KEY), "opens")
    search_mentions = log.occurrences(SEARCH_EVENTS).select(
        "source", col("event").alias("search_event"), *MATCH_KEY
    )
    opened_mentions = materialize(
        materialize_and_join(
            search_mentions, opens.select(*MATCH_KEY).distinct(), MATCH_KEY, "left_semi"
        ),
        "followed",
    )
    attributed_opens = materialize_and_join(
        opens, opened_mentions.drop("source").distinct(), MATCH_KEY
    )
    same_source_flags = opened_mentions.distinct().withColumn("same_source", lit(True))
    return (
        attributed_opens.join(same_source_flags, opened_mentions.columns, "left")
        .fillna({"same_source": False})
        .select(*opens.columns, "search_event", "same_source")
    )


def _count_by_event(
    mentions: DataFrame, events: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    counts = (
        zeroifnull(F.sum(when(col("event") == event, weight))).alias(event)
        for event in events
    )
    return mentions.groupBy(*MATCH_KEY).agg(*counts)
