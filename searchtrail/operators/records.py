"""Build human-readable tables of blocks and mentions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    isnotnull,
    lit,
    size,
    when,
)

from searchtrail.errors import require_one_of
from searchtrail.operators.blocks import BLOCK_KEY, BlockParts, all_terms, explode_terms
from searchtrail.operators.eventlog import EventLog
from searchtrail.vocabulary import CARD_END, CARD_START, EVENT_WORDS


def build_block_records(parsed: BlockParts) -> DataFrame:
    """Return one typed record per block, with its first timestamp, first search id and distinct documents in order.

    ``end_doc_ids`` holds the results of a card search, i.e. the documents from its end marker onward.
    """
    card_results = when(
        col("event") == CARD_START, array_distinct("tail_terms")
    ).otherwise(array())
    return parsed.whole_blocks().select(
        *BLOCK_KEY,
        "event",
        "ts",
        "event_date",
        "search_id",
        array_distinct(all_terms()).alias("doc_ids"),
        card_results.alias("end_doc_ids"),
        "bad_ts",
    )


def filter_events_by_type(parsed: BlockParts, event: str) -> DataFrame:
    """Return the complete events of one type with their documents. ``CARD_END`` selects the tails of card blocks."""
    require_one_of(event, EVENT_WORDS, "event")
    parsed.require([event], with_terms=True)
    if event == CARD_END:
        matches_event = (col("event") == CARD_START) & isnotnull("tail_line_no")
        terms = col("tail_terms")
    else:
        matches_event = col("event") == event
        terms = all_terms()
    return parsed.whole_blocks(matches_event & col("complete")).select(
        *BLOCK_KEY,
        lit(event).alias("event"),
        "ts",
        "search_id",
        array_distinct(terms).alias("doc_ids"),
    )


def build_mention_records(log: EventLog) -> DataFrame:
    """Return the deduplicated mentions, each with its number of ``occurrences`` before deduplication."""
    shared_key_lists, unique_key_lists = log.sifted_lists()
    has_duplicates = size(array_distinct("doc_ids")) < size("doc_ids")
    duplicate_candidates = explode_terms(
        shared_key_lists.union(unique_key_lists.filter(has_duplicates))
    )
    counts = duplicate_candidates.groupBy(*duplicate_candidates.columns).agg(
        count("*").alias("occurrences")
    )
    return counts.unionByName(
        explode_terms(unique_key_lists.filter(~has_duplicates)).withColumn(
            "occurrences", lit(1)
        )
    )
