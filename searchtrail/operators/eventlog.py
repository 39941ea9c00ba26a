"""Typed view of parsed logs, used as the input to every report and analysis."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    isnotnull,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from searchtrail.functions.times import to_wall_clock_seconds, to_local_date
from searchtrail.functions.tokens import normalize_query, pack, unpack_tokens
from searchtrail.operators.blocks import (
    BLOCK_KEY,
    EVENT_KEY,
    BlockParts,
    explode_terms,
    is_first_part,
    listed_terms,
    parse_blocks,
)
from searchtrail.operators.joins import (
    materialize_and_join,
    key_filter,
    split_by_bloom_filter,
    skew_join,
)
from searchtrail.operators.ordered import (
    RunningAggregate,
    with_running_aggregates,
    sum_before,
)
from searchtrail.storage.scratch import materialize, materialize_with_metrics
from searchtrail.vocabulary import (
    CARD_START,
    DOC_OPEN,
    DOCUMENT_EVENTS,
    MARKERS,
    SEARCH_EVENTS,
)

SESSION_KEY = ("source", "session_no")
# Join key between opens and search results, which may come from different files.
MATCH_KEY = ("event_date", "search_id", "doc_id")
# The part of the match key shared by all results of a search.
SEARCH_KEY = ("event_date", "search_id")
# Broadcast the searches that are duplicated within their source if there are at most this many.
MAX_BROADCAST_DUPLICATES = 500_000
# Maximum number of opens per day and search id to collect into an array.
LISTED_OPENS = 64

_SEARCH_COLUMNS = (
    *BLOCK_KEY,
    "session_no",
    "event",
    "ts",
    "event_date",
    "search_id",
    "query_text",
    "has_tail",
)


class EventLog:
    """Blocks, mentions, opens, searches and search results, all derived from a single parse of the lines.

    Call :meth:`parse` once and reuse the instance across analyses. Shared intermediate results are
    computed on first use.
    """

    def __init__(self, parsed: BlockParts):
        self.parsed = parsed

    @classmethod
    def parse(cls, lines: DataFrame, **choices) -> "EventLog":
        """Parse ``(source, line_no, line)`` rows. See :class:`ParseOptions` for the supported options."""
        return cls(parse_blocks(lines, **choices))

    @cached_property
    def blocks(self) -> DataFrame:
        """One row per block of any type, including incomplete ones. See :class:`BlockParts` for the columns."""
        self.parsed.require(MARKERS)
        return self.parsed.blocks()

    def blocks_of(self, events: Sequence[str] = DOCUMENT_EVENTS) -> DataFrame:
        """Return :attr:`blocks` filtered to the given events."""
        self.parsed.require(events)
        return self.parsed.blocks().filter(col("event").isin(*events))

    def occurrences(self, events: Sequence[str] = DOCUMENT_EVENTS) -> DataFrame:
        """Return one row per document token in the complete blocks of ``events``, including duplicates."""
        return self.parsed.occurrences(events)

    def mentions(self, events: Sequence[str] = DOCUMENT_EVENTS) -> DataFrame:
        """Return the distinct ``(source, event, ts, event_date, search_id, doc_id)`` rows of the complete blocks."""
        return explode_terms(self.mention_lists(events))

    def mention_lists(self, events: Sequence[str] = DOCUMENT_EVENTS) -> DataFrame:
        """Return :meth:`mentions` as ``doc_ids`` arrays. Each mention appears exactly once across all arrays."""
        possible_duplicates, unique_lists = self.sifted_lists(events)
        deduplicated = (
            explode_terms(possible_duplicates)
            .distinct()
            .withColumn("doc_ids", array("doc_id"))
            .drop("doc_id")
        )
        return unique_lists.withColumn(
            "doc_ids", array_distinct("doc_ids")
        ).unionByName(deduplicated)

    def sifted_lists(
        self, events: Sequence[str] = DOCUMENT_EVENTS
    ) -> tuple[DataFrame, DataFrame]:
        """Split the term lists into the few that may have a duplicate source, event, time and id, and the rest.

        Only the first group needs a shuffle to deduplicate mentions.
        """
        term_lists = self.parsed.term_lists(events)
        key_hash = xxhash64(*EVENT_KEY)
        duplicate_keys = (
            term_lists.groupBy(key_hash.alias("key")).count().filter(col("count") > 1)
        )
        return split_by_bloom_filter(
            term_lists, key_hash, key_filter(duplicate_keys, col("key"))
        )

    @cached_property
    def opens(self) -> DataFrame:
        """``DOC_OPEN`` mentions with the ``session_no``, ``line_no`` and ``pos`` of their first occurrence."""
        self.parsed.require([DOC_OPEN], with_terms=True)
        return (
            self.parsed.parts.filter(col("complete") & (col("event") == DOC_OPEN))
            .select("*", posexplode(listed_terms()).alias("pos", "doc_id"))
            .groupBy("source", "ts", "search_id", "doc_id")
            .agg(
                F.min("session_no").alias("session_no"),
                F.min("part_line_no").alias("line_no"),
                min_by("pos", "part_line_no").alias("pos"),
            )
            .withColumn("event_date", to_local_date("ts"))
        )

    @cached_property
    def search_parts(self) -> DataFrame:
        """Parts of the complete quick and card search blocks, keeping the first of any duplicates within a source."""
        is_search = col("complete") & col("event").isin(*SEARCH_EVENTS)
        duplicates = (
            self.blocks_of(SEARCH_EVENTS)
            .filter("complete")
            .groupBy(*EVENT_KEY)
            .agg(F.min("block_no").alias("original_no"), count("*").alias("copies"))
            .filter(col("copies") > 1)
        )
        duplicates, metrics = materialize_with_metrics(
            duplicates, "repeated-searches", size=count("*")
        )
        duplicates = (
            broadcast(duplicates)
            if metrics["size"] <= MAX_BROADCAST_DUPLICATES
            else duplicates
        )
        return (
            skew_join(
                self.parsed.parts.filter(is_search), duplicates, EVENT_KEY, "left"
            )
            .filter(col("block_no") == coalesce("original_no", "block_no"))
            .drop("original_no", "copies")
            .withColumns(
                {
                    "query_text": normalize_query(col("raw_query")),
                    "has_tail": (col("event") == CARD_START)
                    & isnotnull("tail_line_no"),
                    "listed": listed_terms(),
                }
            )
        )

    @cached_property
    def searches(self) -> DataFrame:
        """One row per search, with its position, event, time, id, ``query_text`` and the ``has_tail`` flag for cards."""
        return self.search_parts.filter(is_first_part()).select(*_SEARCH_COLUMNS)

    @cached_property
    def sized_searches(self) -> DataFrame:
        """:attr:`searches` with their ``result_count``."""
        self.parsed.require(SEARCH_EVENTS, with_terms=True)
        first_parts = self.search_parts.filter(is_first_part())
        result_count = size("listed").cast("long")
        if self.parsed.has_split_blocks:
            split_counts = self._split_results.groupBy(*BLOCK_KEY).agg(
                count("*").alias("split_count")
            )
            first_parts = first_parts.join(split_counts, list(BLOCK_KEY), "left")
            result_count = coalesce("split_count", result_count)
        return first_parts.select(*_SEARCH_COLUMNS, result_count.alias("result_count"))

    @cached_property
    def results(self) -> DataFrame:
        """:attr:`searches` exploded to one row per distinct returned ``doc_id``, with its 1-based ``result_rank``."""
        self.parsed.require(SEARCH_EVENTS, with_terms=True)
        results = _explode_ranked_results(
            self.search_parts.filter(~col("is_split")), col("listed")
        )
        return (
            results.unionByName(self._split_results)
            if self.parsed.has_split_blocks
            else results
        )

    @cached_property
    def labelled_results(self) -> DataFrame:
        """:attr:`results` with an ``opened`` flag, true if any open has the same day, search id and document.

        Most searches are joined as a single row to an array of their opens. Only the results of hot keys and of split
        blocks are exploded before the join.
        """
        self.parsed.require(SEARCH_EVENTS, with_terms=True)
        opens = self.occurrences([DOC_OPEN]).select(*MATCH_KEY)
        key_hash = xxhash64(*SEARCH_KEY)
        hot_keys = (
            opens.groupBy(key_hash.alias("key"))
            .count()
            .filter(col("count") > LISTED_OPENS)
            .select("key")
        )
        if self.parsed.has_split_blocks:
            hot_keys = hot_keys.union(
                self.search_parts.filter("is_split").select(key_hash)
            )
        hot_keys = key_filter(hot_keys, col("key"))
        searches = self.search_parts.filter(~col("is_split")).select(
            *_SEARCH_COLUMNS, "listed"
        )
        hot_opens, cold_opens = split_by_bloom_filter(opens, key_hash, hot_keys)
        hot_searches, cold_searches = split_by_bloom_filter(
            searches, key_hash, hot_keys
        )

        packed_searches = cold_searches.withColumn("listed", pack("listed"))
        opened_docs = cold_opens.groupBy(*SEARCH_KEY).agg(
            collect_set("doc_id").alias("opened")
        )
        listed = when(col("listed") != "", unpack_tokens("listed"))
        cold_results = _explode_ranked_results(
            skew_join(packed_searches, opened_docs, SEARCH_KEY, "left"),
            listed,
            "opened",
        )
        cold_results = cold_results.withColumn(
            "opened", array_contains("opened", col("doc_id"))
        )

        hot_results = _explode_ranked_results(hot_searches, col("listed"))
        if self.parsed.has_split_blocks:
            hot_results = hot_results.unionByName(self._split_results)
        opened_flags = hot_opens.distinct().withColumn("opened", lit(True))
        return cold_results.unionByName(
            skew_join(hot_results, opened_flags, MATCH_KEY, "left")
        ).fillna({"opened": False})

    @cached_property
    def opened_results(self) -> DataFrame:
        """The :attr:`results` that were opened."""
        return skew_join(self.results, self._opened_keys, MATCH_KEY, "left_semi")

    @cached_property
    def outcomes(self) -> DataFrame:
        """:attr:`sized_searches` with ``opened_count`` and ``best_rank``, the minimum rank among opened results."""
        open_stats = self.opened_results.groupBy(*BLOCK_KEY).agg(
            count("*").alias("opened_count"), F.min("result_rank").alias("best_rank")
        )
        return self.sized_searches.join(open_stats, list(BLOCK_KEY), "left").fillna(
            {"opened_count": 0}
        )

    @cached_property
    def timed_results(self) -> DataFrame:
        """:attr:`opened_results` with ``seconds_to_open``, which is null if all their opens precede the search."""
        timeline_key = [*MATCH_KEY, "ts"]
        opens = materialize(
            self.occurrences([DOC_OPEN]).select(*timeline_key).distinct(), "open-times"
        )
        opened_results = materialize(
            skew_join(self.results.drop("query_text"), opens, MATCH_KEY, "semi"),
            "opened-results",
        )
        timeline = (
            opened_results.select(*timeline_key, lit(False).alias("is_open"))
            .union(opens.select(*timeline_key, lit(True)))
            .groupBy(*timeline_key)
            .agg(
                bool_or("is_open").alias("has_open"),
                (~bool_and("is_open")).alias("has_search"),
            )
        )
        # The date is part of the partition key, so a window holds at most one row per second of one day.
        lookahead_window = Window.partitionBy(
            "search_id", "doc_id", "event_date"
        ).orderBy(desc("ts"))
        seconds_to_open = F.min(
            when(col("has_open"), to_wall_clock_seconds("ts"))
        ).over(lookahead_window) - to_wall_clock_seconds("ts")
        open_delays = timeline.withColumn("seconds_to_open", seconds_to_open).filter(
            "has_search"
        )
        return materialize_and_join(
            opened_results,
            open_delays.select(*timeline_key, "seconds_to_open"),
            timeline_key,
        )

    def scan_sessions(
        self, rows: DataFrame, order_by: Sequence[str], **aggregates: RunningAggregate
    ) -> DataFrame:
        """Apply :func:`with_running_aggregates` within each session, ordered by a line or block number."""
        return with_running_aggregates(
            rows, SESSION_KEY, order_by, self.parsed.chunking, **aggregates
        )

    @cached_property
    def _opened_keys(self) -> DataFrame:
        return materialize(
            self.occurrences([DOC_OPEN]).select(*MATCH_KEY).distinct(), "opened-keys"
        )

    @cached_property
    def _split_results(self) -> DataFrame:
        """Results of the few searches that cross a chunk boundary, ranked without reassembling their result lists."""
        first_positions = (
            self.search_parts.filter("is_split")
            .select(
                *_SEARCH_COLUMNS,
                "part_line_no",
                posexplode("listed").alias("pos", "doc_id"),
            )
            .groupBy(*_SEARCH_COLUMNS, "doc_id")
            .agg(F.min(struct("part_line_no", "pos")).alias("place"))
            .select("*", "place.*")
        )
        order_by = ["part_line_no", "pos"]
        ranked = with_running_aggregates(
            first_positions,
            BLOCK_KEY,
            order_by,
            self.parsed.chunking,
            ahead=sum_before(lit(1)),
        )
        rank = (col("ahead") + 1).cast("int").alias("result_rank")
        return materialize(
            ranked.select(*_SEARCH_COLUMNS, "doc_id", rank), "split-results"
        )


def _explode_ranked_results(
    searches: DataFrame, listed: Column, *passthrough_cols: str
) -> DataFrame:
    """Explode searches to one row per ``doc_id`` in ``listed``, with its ``result_rank``."""
    exploded = searches.select(
        *_SEARCH_COLUMNS, *passthrough_cols, posexplode(listed).alias("pos", "doc_id")
    )
    return exploded.select(
        *_SEARCH_COLUMNS,
        "doc_id",
        (col("pos") + 1).alias("result_rank"),
        *passthrough_cols,
    )
