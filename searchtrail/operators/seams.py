"""Reconcile chunk boundaries: renumber parts per source and propagate the context of blocks that span chunks."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    first,
    isnotnull,
    struct,
    when,
)

from searchtrail.functions.aggregates import first_non_null
from searchtrail.operators.chunks import CHUNK_KEY
from searchtrail.operators.ordered import Chunking, with_running_aggregates, sum_before
from searchtrail.operators.parts import LIST_COLUMNS, is_complete
from searchtrail.storage.scratch import materialize

# Broadcast the boundary table (one row per chunk) if the multi-chunk sources have at most this many chunks.
BROADCAST_CHUNKS = 4_000


def reconcile_chunk_boundaries(
    parts: DataFrame, chunking: Chunking, chunk_count: int
) -> DataFrame:
    """Finalize the numbering and block context of the parts of multi-chunk sources.

    Only the first and last part of each chunk are shuffled to compute the boundaries.
    """
    boundaries = _compute_chunk_boundaries(
        parts, replace(chunking, depth=max(chunking.depth - 1, 0))
    )
    boundaries = (
        broadcast(boundaries)
        if chunk_count <= BROADCAST_CHUNKS
        else materialize(boundaries, "seams")
    )
    return _apply_chunk_boundaries(parts.join(boundaries, list(CHUNK_KEY))).select(
        *parts.columns
    )


def _context_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions that merge the context columns of a split block's parts."""
    return {
        "event": first("event", ignorenulls=True),
        "ts": first_non_null("ts", "first_line_no"),
        "search_id": first_non_null("search_id", "first_line_no"),
        "bad_ts": bool_or("bad_ts"),
        "raw_query": first("raw_query", ignorenulls=True),
        "has_tokens": bool_or("has_tokens"),
        "line_count": F.sum("line_count"),
        "first_line_no": F.min("first_line_no"),
        "last_line_no": F.max("last_line_no"),
        "tail_line_no": F.min("tail_line_no"),
    }


def _compute_chunk_boundaries(parts: DataFrame, chunking: Chunking) -> DataFrame:
    """Return each chunk's block and session offsets, and the split blocks ``entering`` and ``leaving`` it."""
    starts_chunk = col("block_no") == 0
    ends_chunk = col("ends_chunk")
    boundary_parts = with_running_aggregates(
        parts.filter(starts_chunk | ends_chunk).drop(*LIST_COLUMNS),
        ["source"],
        ["chunk", "piece", "block_no"],
        chunking,
        blocks_before=sum_before(when(ends_chunk, col("block_no"))),
        sessions_before=sum_before(when(ends_chunk, col("session_no"))),
    ).withColumn("final_no", col("blocks_before") + col("block_no"))
    context = struct(
        *(aggregate.alias(name) for name, aggregate in _context_aggregates().items())
    )
    split_blocks = (
        boundary_parts.groupBy("source", "final_no")
        .agg(context.alias("block"), count("*").alias("part_count"))
        .filter(col("part_count") > 1)
    )
    return (
        boundary_parts.join(split_blocks, ["source", "final_no"], "left")
        .groupBy(*CHUNK_KEY, "blocks_before", "sessions_before")
        .agg(
            first(when(starts_chunk, col("block")), ignorenulls=True).alias("entering"),
            first(when(ends_chunk, col("block")), ignorenulls=True).alias("leaving"),
        )
    )


def _apply_chunk_boundaries(parts: DataFrame) -> DataFrame:
    block_context = when(col("block_no") == 0, col("entering")).when(
        col("ends_chunk"), col("leaving")
    )
    follows_card_end = col("block.tail_line_no") < col("part_line_no")
    updates = {
        **{
            name: coalesce(f"block.{name}", name)
            for name in parts.schema["entering"].dataType.names
        },
        "block_no": col("block_no") + col("blocks_before"),
        "session_no": col("session_no") + col("sessions_before"),
        "is_split": isnotnull("block"),
        "head_terms": when(follows_card_end, array()).otherwise(col("head_terms")),
        "tail_terms": when(
            follows_card_end, concat("head_terms", "tail_terms")
        ).otherwise(col("tail_terms")),
        "field_names": when(follows_card_end, array()).otherwise(col("field_names")),
    }
    return (
        parts.withColumn("block", block_context)
        .withColumns(updates)
        .withColumn("complete", is_complete())
    )
