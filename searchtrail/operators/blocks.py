"""Group log lines into blocks: a marker line and all lines up to the next marker.

Each chunk of a source is parsed independently, and the result is stored as *parts*: one row per block and
chunk. Nearly every block is a single part. A block that crosses a chunk boundary stays split, so no
row or task ever holds more than one chunk. A second pass over the multi-chunk sources propagates the
block-level columns to each of its parts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    size,
    when,
)

from searchtrail.errors import InvalidArgumentError
from searchtrail.functions.aggregates import concat_in_order
from searchtrail.functions.times import to_local_date
from searchtrail.functions.tokens import pack, unpack_tokens
from searchtrail.operators.chunks import to_chunks_with_shuffle_size
from searchtrail.operators.ordered import Chunking
from searchtrail.operators.parts import (
    LIST_COLUMNS,
    ParseOptions,
    may_belong_to_events,
    parse_parts,
)
from searchtrail.operators.seams import reconcile_chunk_boundaries
from searchtrail.storage.scratch import materialize_with_metrics
from searchtrail.tuning import limit_in_memory_groups, tasks_sized_for
from searchtrail.vocabulary import CARD_END, CARD_START

BLOCK_KEY = ("source", "block_no")
# Blocks of a source with equal values in these columns describe the same event.
EVENT_KEY = ("source", "event", "ts", "search_id")
# Estimated size of a part without its terms, and of each term.
_PART_BYTES, _TERM_BYTES = 64, 16


@dataclass(frozen=True)
class BlockParts:
    """Parsed logs.

    Every row of ``parts`` has the block-level columns ``source``, ``block_no``, ``session_no``,
    ``event``, ``ts``, ``event_date``, ``search_id``, ``bad_ts``, ``complete``, ``raw_query``,
    ``has_tokens``, ``line_count``, ``first_line_no``, ``last_line_no``, ``is_split`` and
    ``tail_line_no``, the first line with a card's end marker.

    Its array columns cover only the part's own lines, starting at ``part_line_no``: ``head_terms`` before
    that marker, ``tail_terms`` from the marker onwards, a card's ``field_names`` and the ``raw_lines``.

    ``chunking`` can be used for any ordered scan over the line or block numbers of these logs. ``byte_count``
    is the estimated size of the parts, which downstream steps use to choose their number of tasks.
    """

    parts: DataFrame
    options: ParseOptions
    chunking: Chunking
    has_split_blocks: bool
    byte_count: int

    def require(self, events: Sequence[str], with_terms: bool = False) -> None:
        """Raise ``InvalidArgumentError`` if the parse options excluded these events or, with ``with_terms``, their terms."""
        parsed_events = set(self.options.events) & set(
            self.options.terms_of if with_terms else events
        )
        if missing_events := sorted(set(events) - parsed_events):
            missing_kind = "documents" if with_terms else "blocks"
            raise InvalidArgumentError(
                f"the log was parsed without the {missing_kind} of {', '.join(missing_events)}"
            )

    def blocks(self) -> DataFrame:
        """Return one row per block, without the array columns."""
        return self.parts.filter(is_first_part()).drop("part_line_no", *LIST_COLUMNS)

    def whole_blocks(self, condition: Column | None = None) -> DataFrame:
        """Return one row per matching block with all its raw lines and distinct terms, for outputs that require them."""
        parts = self.parts if condition is None else self.parts.filter(condition)
        unsplit_blocks = parts.filter(~col("is_split")).drop("part_line_no")
        if not self.has_split_blocks:
            return unsplit_blocks
        merged_blocks = (
            parts.filter("is_split")
            .withColumns(
                {name: array_distinct(name) for name in ("head_terms", "tail_terms")}
            )
            .groupBy(
                *(name for name in unsplit_blocks.columns if name not in LIST_COLUMNS)
            )
            .agg(
                *(
                    concat_in_order(col(name), "part_line_no").alias(name)
                    for name in LIST_COLUMNS
                )
            )
        )
        return unsplit_blocks.unionByName(merged_blocks)

    def term_lists(self, events: Sequence[str]) -> DataFrame:
        """Return one row per part that has terms, as ``doc_ids``, for the complete blocks of the given events.

        Duplicates are kept. A card's end marker gets the card's tail terms, with the card's timestamp and search id.
        """
        self.require(events, with_terms=True)

        def select_terms(
            block_events: Sequence[str], event: Column, *term_columns: str
        ) -> DataFrame:
            condition = (
                col("complete")
                & col("event").isin(*block_events)
                & (sum(map(size, term_columns)) > 0)
            )
            return self.parts.filter(condition).select(
                "source",
                event.alias("event"),
                "ts",
                "event_date",
                "search_id",
                concat(*term_columns).alias("doc_ids"),
            )

        result = select_terms(events, col("event"), "head_terms", "tail_terms")
        if CARD_END in events:
            result = result.union(
                select_terms([CARD_START], lit(CARD_END), "tail_terms")
            )
        return result

    def occurrences(self, events: Sequence[str]) -> DataFrame:
        """Return :meth:`term_lists` exploded to one row per term, as ``doc_id``."""
        return explode_terms(self.term_lists(events))


def explode_terms(term_lists: DataFrame) -> DataFrame:
    """Explode the ``doc_ids`` array into one row per ``doc_id``."""
    return term_lists.withColumn("doc_id", explode("doc_ids")).drop("doc_ids")


def packed(term_lists: DataFrame) -> DataFrame:
    """Serialize the ``doc_ids`` array into the string column ``doc_list`` for shuffling."""
    return term_lists.withColumn("doc_list", pack("doc_ids")).drop("doc_ids")


def explode_packed_terms(packed_lists: DataFrame) -> DataFrame:
    """Like :func:`explode_terms`, but for the output of :func:`packed`."""
    return packed_lists.withColumn("doc_id", explode(unpack_tokens("doc_list"))).drop(
        "doc_list"
    )


def is_first_part() -> Column:
    """Return whether a part contains the first line of its block."""
    return col("part_line_no") == col("first_line_no")


def all_terms() -> Column:
    """Return a part's terms in order of appearance."""
    return concat("head_terms", "tail_terms")


def listed_terms() -> Column:
    """Return a part's distinct returned or opened terms: the tail terms for a card, otherwise all terms."""
    return array_distinct(
        when(col("event") == CARD_START, col("tail_terms")).otherwise(all_terms())
    )


def parse_blocks(logs: DataFrame, **choices) -> BlockParts:
    """Eagerly parse a log table and materialize it in scratch storage. ``choices`` are passed to :class:`ParseOptions`."""
    options = ParseOptions(**choices)
    chunks, shuffle_bytes = to_chunks_with_shuffle_size(logs, options.chunk_lines)
    # Cluster rows by event, so readers that filter on one event type can skip the pages of all others.
    sorted_parts = parse_parts(chunks, options).sortWithinPartitions(
        when(~col("is_long"), F.hash("event"))
    )
    with limit_in_memory_groups(logs.sparkSession), tasks_sized_for(
        logs.sparkSession, shuffle_bytes
    ):
        parts, metrics = materialize_with_metrics(
            sorted_parts,
            "blocks",
            last_line_no=F.max("last_line_no"),
            long_chunks=count_if("ends_chunk"),
            parts=count("*"),
            terms=F.sum(size("head_terms") + size("tail_terms")),
        )
    byte_count = metrics["parts"] * _PART_BYTES + (metrics["terms"] or 0) * _TERM_BYTES
    chunking = Chunking.covering(metrics["last_line_no"], options.chunk_lines)
    has_split_blocks = False
    if metrics["long_chunks"]:
        reconciled = reconcile_chunk_boundaries(
            parts.filter("is_long"), chunking, metrics["long_chunks"]
        ).filter(may_belong_to_events(options.events))
        reconciled, metrics = materialize_with_metrics(
            reconciled, "stitched-blocks", split_parts=count_if("is_split")
        )
        parts = parts.filter(~col("is_long")).unionByName(reconciled)
        has_split_blocks = metrics["split_parts"] > 0
    parts = parts.drop("chunk", "piece", "is_long", "ends_chunk").withColumn(
        "event_date", to_local_date("ts")
    )
    return BlockParts(parts, options, chunking, has_split_blocks, byte_count)
