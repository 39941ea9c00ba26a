"""Running aggregates and row numbering for groups of any size.

A plain window function sends a whole group to one task, and a single log file or session may hold a
large share of all rows. :func:`with_running_aggregates` splits each group into chunks of consecutive
positions, runs the window within each chunk, and merges in the carry from the other chunks. The carry
is computed recursively, on one row per chunk.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    get,
    greatest,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from searchtrail.errors import InvalidArgumentError
from searchtrail.functions.aggregates import integer_divide
from searchtrail.functions.times import SECONDS_PER_DAY
from searchtrail.storage.scratch import materialize
from searchtrail.tuning import tasks_sized_for

# Approximate size of a row of keys and counts during a sort.
_SORTED_ROW_BYTES = 100


@dataclass(frozen=True)
class Chunking:
    """A hierarchy of chunks of ``width`` positions each, nested ``depth`` levels deep."""

    width: int
    depth: int

    @classmethod
    def covering(cls, max_position: int | None, width: int) -> "Chunking":
        """Return the shallowest chunking in which no window spans more than ``width`` positions."""
        if width < 2:
            raise InvalidArgumentError("a chunk must span at least two positions")
        depth = 0
        while width ** (depth + 1) <= (max_position or 0):
            depth += 1
        return cls(width, depth)


# For groups that are small by construction.
UNCHUNKED = Chunking(width=1, depth=0)
# For positions in seconds: a window holds the seconds of one day, or one row per day.
DAILY_CHUNKING = Chunking(SECONDS_PER_DAY, depth=1)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding or following each row. Create one with the factory functions below."""

    value: Column
    over_frame: Callable[[str], Column]
    over_chunk: Callable[[str, Column], Column]
    merge: Callable[[str, str], Column]
    looks_ahead: bool = False


def sum_before(value: Column) -> RunningAggregate:
    """Sum ``value`` over the preceding rows, giving 0 if there are none."""
    return RunningAggregate(
        value,
        over_frame=F.sum,
        over_chunk=lambda name, _: F.sum(name),
        merge=lambda within_chunk, carry: zeroifnull(within_chunk) + zeroifnull(carry),
    )


def last_before(value: Column) -> RunningAggregate:
    """Take the last non-null ``value`` among the preceding rows."""
    return RunningAggregate(
        value, over_frame=_last_non_null, over_chunk=max_by, merge=coalesce
    )


def first_after(value: Column) -> RunningAggregate:
    """Take the first non-null ``value`` among the following rows."""
    return RunningAggregate(
        value,
        over_frame=_last_non_null,
        over_chunk=min_by,
        merge=coalesce,
        looks_ahead=True,
    )


def min_after(value: Column) -> RunningAggregate:
    """Take the minimum ``value`` among the following rows."""
    return RunningAggregate(
        value,
        over_frame=F.min,
        over_chunk=lambda name, _: F.min(name),
        merge=least,
        looks_ahead=True,
    )


def chunk_number(position: Column, width: int) -> Column:
    """Return the 0-based index of the chunk that contains ``position``."""
    return integer_divide(greatest(position, lit(0)), width)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunking: Chunking,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, partitioned by ``keys`` and ordered by ``order_by``.

    The first ``order_by`` column is an integer position and any others break ties; together they must
    be unique within a group. Keys must not be null. The chunking bounds the work per task and never
    changes the result.
    """
    with_values = rows.withColumns(
        {name: agg.value for name, agg in aggregates.items()}
    )
    carry_cols = {name: f"_{name}_carry" for name in aggregates}
    if chunking.depth == 0:
        with_carries = _apply_window_aggregates(
            with_values, keys, order_by, aggregates
        ).withColumns(dict.fromkeys(carry_cols.values(), lit(None)))
    else:
        chunk_col = f"_chunk_{chunking.depth}"
        chunked = with_values.withColumn(
            chunk_col, chunk_number(col(order_by[0]), chunking.width)
        )
        # The join below would add this filter to only one branch, preventing shuffle reuse between the two.
        chunked = chunked.filter(reduce(and_, map(isnotnull, [*keys, chunk_col])))
        chunk_totals = chunked.groupBy(*keys, chunk_col).agg(
            *(
                agg.over_chunk(name, when(isnotnull(name), struct(*order_by))).alias(
                    carry_cols[name]
                )
                for name, agg in aggregates.items()
            )
        )
        chunk_carries = with_running_aggregates(
            chunk_totals,
            keys,
            [chunk_col],
            replace(chunking, depth=chunking.depth - 1),
            **{
                carry_cols[name]: replace(agg, value=col(carry_cols[name]))
                for name, agg in aggregates.items()
            },
        )
        with_carries = _apply_window_aggregates(
            chunked, [*keys, chunk_col], order_by, aggregates
        ).join(chunk_carries, [*keys, chunk_col], "left")
    return with_carries.select(
        *(name for name in rows.columns if name not in aggregates),
        *(
            agg.merge(name, carry_cols[name]).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 1-based row number ordered by a unique sort key, sorting range partitions in parallel."""
    with tasks_sized_for(rows.sparkSession, rows.count() * _SORTED_ROW_BYTES):
        sorted_rows = materialize(
            rows.repartitionByRange(*order_by)
            .sortWithinPartitions(*order_by)
            .withColumns(
                {
                    "_range": spark_partition_id(),
                    "_serial": monotonically_increasing_id(),
                }
            ),
            "sorted",
        )
    # Only one row per shuffle partition is collected.
    partition_stats = sorted(
        sorted_rows.groupBy("_range")
        .agg(F.min("_serial").alias("first"), count("*").alias("size"))
        .collect()
    )
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 1)
    for partition, start in zip(
        partition_stats,
        accumulate((partition.size for partition in partition_stats), initial=1),
    ):
        offsets[partition["_range"]] = start - partition.first
    return sorted_rows.select(
        *rows.columns, (col("_serial") + get(lit(offsets), "_range")).alias(name)
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based position in ``list_pos``.

    Spark applies the limit both before and after the shuffle, so a large group is never shuffled in full.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("list_pos", position).filter(col("list_pos") <= limit)


def _last_non_null(name: str) -> Column:
    return last(name, ignorenulls=True)


def _apply_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    # Implement lookahead as lookback in reverse order, because an expanding frame is evaluated in linear time.
    window = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    lookback_window = window.orderBy(*order_by)
    lookahead_window = window.orderBy(*map(desc, order_by))
    return rows.withColumns(
        {
            name: agg.over_frame(name).over(
                lookahead_window if agg.looks_ahead else lookback_window
            )
            for name, agg in aggregates.items()
        }
    )
