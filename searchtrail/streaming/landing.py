"""Ingest an at-least-once stream of log lines and find the blocks affected by new lines."""

from collections.abc import Sequence
from dataclasses import replace
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    try_element_at,
    when,
    xxhash64,
)

from searchtrail.operators.blocks import BlockParts, parse_blocks
from searchtrail.operators.chunks import CHUNK_LINES
from searchtrail.operators.lines import LINE_KEY, is_block_start, with_parsed_fields
from searchtrail.operators.ordered import (
    Chunking,
    chunk_number,
    first_after,
    last_before,
    with_running_aggregates,
)
from searchtrail.sources.tables import LINES, SHIPPED_LINES
from searchtrail.storage.index import SourceIndex
from searchtrail.storage.scratch import materialize, materialize_with_metrics
from searchtrail.storage.store import Store, StoredTable, partition_by_day_or_source
from searchtrail.streaming.job import StreamJob

# Target number of lines per write task.
SLICE_LINES = 200_000

LANDED_LINES = StoredTable(
    "lines", SHIPPED_LINES.schema, partition_by_day_or_source("received_at")
)
# Maps each (source, chunk) to the partitions containing its lines and to its first and last block start.
CHUNK_INDEX = SourceIndex(
    "chunk_index",
    "source string, chunk bigint, landed_in string, first_start bigint, last_start bigint",
)


class LineIngest(StreamJob):
    """Maintains a deduplicated table of shipped log lines."""

    result = LANDED_LINES

    def apply(self, store: Store, batch: DataFrame) -> None:
        _append_new_lines(store, batch)


class BlockChanges(NamedTuple):
    """The same line ranges, parsed before and after applying a batch.

    Block and session numbers are local to these ranges; a block is identified by its first line.
    """

    before: BlockParts
    after: BlockParts


def land_and_reparse(
    store: Store, batch: DataFrame, events: Sequence[str]
) -> BlockChanges:
    """Append the new lines in a batch and reparse the line ranges they may affect.

    A late line can complete, extend, split or invalidate a block, but has no effect beyond a previously
    seen marker. For a long file, it is therefore enough to reread the chunks with new lines and the
    blocks that cross their boundaries.
    """
    snapshot = Store(store.spark, store.root)
    appended = store.read_appended(LANDED_LINES, _append_new_lines(store, batch))
    new_lines = appended.withColumn("chunk", chunk_number(col("line_no"), CHUNK_LINES))
    block_start = when(is_block_start(), col("line_no"))
    CHUNK_INDEX.append(
        store,
        with_parsed_fields(new_lines)
        .groupBy("source", "chunk", LANDED_LINES.partition().alias("landed_in"))
        .agg(
            F.min(block_start).alias("first_start"),
            F.max(block_start).alias("last_start"),
        ),
    )
    if not snapshot.partitions(LANDED_LINES):
        after = parse_blocks(new_lines, events=events)
        return BlockChanges(replace(after, parts=after.parts.limit(0)), after)
    existing = materialize(
        _read_affected_block_lines(
            snapshot, new_lines.select("source", "chunk").distinct()
        ),
        "surroundings",
    )
    combined = existing.unionByName(new_lines.select(*existing.columns))
    return BlockChanges(
        parse_blocks(existing, events=events), parse_blocks(combined, events=events)
    )


def _append_new_lines(store: Store, batch: DataFrame) -> str:
    """Append the lines that are not already stored and return their output directory.

    Duplicates share a partition, so a single shuffle both deduplicates the lines and sets the file layout.
    Skewed partitions are salted by chunk, which keeps the lines of each chunk together.
    """
    partition = LANDED_LINES.partition()
    # Safe to collect: the result size is bounded by the number of days.
    row_counts = dict(batch.groupBy(partition).count().collect())
    if store.holds(LANDED_LINES, row_counts):
        batch = batch.join(
            store.read(LANDED_LINES, row_counts), list(LINE_KEY), "left_anti"
        )
    skewed = [
        (name, ceil(count / SLICE_LINES))
        for name, count in row_counts.items()
        if count > SLICE_LINES
    ]
    slice_counts = create_map(
        *(lit(value) for entry in skewed for value in entry)
    ).cast("map<string, int>")
    chunk_hash = xxhash64("source", chunk_number(col("line_no"), CHUNK_LINES))
    salted_key = F.hash(
        partition, pmod(chunk_hash, try_element_at(slice_counts, partition))
    )
    num_tasks = max(
        ceil(sum(row_counts.values()) / SLICE_LINES),
        store.spark.sparkContext.defaultParallelism,
    )
    lines = (
        batch.select(*SHIPPED_LINES.columns, salted_key.alias("slice"))
        .repartition(num_tasks, "slice")
        .distinct()
    )
    return store.append(LANDED_LINES, lines, LINE_KEY)


def _read_affected_block_lines(store: Store, changed_chunks: DataFrame) -> DataFrame:
    """Read the stored lines of every block that overlaps, or could overlap, a changed chunk."""
    index_entries = CHUNK_INDEX.look_up(store, changed_chunks.select("source"))
    chunks, metrics = materialize_with_metrics(
        index_entries.unionByName(changed_chunks, allowMissingColumns=True)
        .groupBy("source", "chunk")
        .agg(
            bool_or(isnull("landed_in")).alias("touched"),
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            collect_set("landed_in").alias("partitions"),
        ),
        "chunks",
        last_chunk=F.max("chunk"),
    )
    # In each direction, find the nearest chunk that changed or contains a block start, and check whether it changed.
    boundary_changed = when(col("touched") | isnotnull("first_start"), col("touched"))
    chunking = Chunking.covering(metrics["last_chunk"], CHUNK_LINES)
    flagged = with_running_aggregates(
        chunks,
        ["source"],
        ["chunk"],
        chunking,
        from_behind=last_before(boundary_changed),
        from_ahead=first_after(boundary_changed),
    )
    affected = materialize(
        flagged.filter(col("touched") | col("from_behind") | col("from_ahead")),
        "needed-chunks",
    )
    partitions = [
        row[0] for row in affected.select(explode("partitions")).distinct().collect()
    ]

    line_no = col("line_no")
    has_no_block_start = isnull("first_start")
    in_first_block = col("from_behind") & (line_no < col("first_start"))
    in_last_block = col("from_ahead") & (line_no >= col("last_start"))
    return (
        store.read(LANDED_LINES, partitions)
        .withColumn("chunk", chunk_number(line_no, CHUNK_LINES))
        .join(affected, ["source", "chunk"])
        .filter(col("touched") | has_no_block_start | in_first_block | in_last_block)
        .select(*LINES.columns)
    )
