"""Skew-resistant joins for data where one key holds a large share of the rows."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
    zeroifnull,
)

from searchtrail.functions.aggregates import bit_mask
from searchtrail.storage.scratch import materialize

# Approximate number of rows from each side in one cell of a grid join.
ROWS_PER_CELL = 1_024
# Maximum Bloom filter size in 64-bit words. Enough for about ten million keys; false positives increase beyond that.
FILTER_WORDS = 1 << 19


def skew_join(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-key ``facts`` to ``rows`` so that adaptive execution can always split a hot key.

    Spark does not split a skewed join if an aggregate before or after it shares the join's
    partitioning. Adding a hash of the keys as an extra join key gives the join its own partitioning, and
    the hash is much faster to sort by than dates and strings.
    """
    key_hash = F.hash(*(col(key).cast(rows.schema[key].dataType) for key in keys))
    hashed_rows, hashed_facts = (
        side.withColumn("_hash", key_hash) for side in (rows, facts)
    )
    joined = hashed_rows.join(hashed_facts, ["_hash", *keys], how)
    return joined.select(
        *rows.columns,
        *(name for name in joined.columns if name not in hashed_rows.columns),
    )


def materialize_and_join(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize ``facts``, then apply :func:`skew_join`.

    Spark then knows the actual size of ``facts`` and, if it is small enough to broadcast, does not
    shuffle ``rows`` at all.
    """
    return skew_join(rows, materialize(facts, "facts"), keys, how)


def key_filter(rows: DataFrame, key_hash: Column) -> DataFrame:
    """Build a Bloom filter of the rows' 64-bit key hashes, as a bounded-size table for :func:`split_by_bloom_filter`."""
    word_index, mask = _bloom_word_and_mask(key_hash)
    return materialize(
        rows.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits")),
        "key-filter",
    )


def split_by_bloom_filter(
    rows: DataFrame, key_hash: Column, words: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without a shuffle, into those that may match a :func:`key_filter` and those that definitely do not."""
    word_index, mask = _bloom_word_and_mask(key_hash)
    joined = rows.join(broadcast(words), word_index == col("_word"), "left")
    may_match = zeroifnull("_bits").bitwiseAND(mask) == mask
    return joined.filter(may_match).select(*rows.columns), joined.filter(
        ~may_match
    ).select(*rows.columns)


def bloom_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join on the columns of ``keys``, prefiltering with a Bloom filter so that few unmatched rows are shuffled.

    The key columns must have the same types on both sides.
    """
    key_hash = xxhash64(*keys.columns)
    candidates, _ = split_by_bloom_filter(rows, key_hash, key_filter(keys, key_hash))
    return skew_join(candidates, keys, keys.columns, "left_semi")


@contextmanager
def clustered(rows: DataFrame, keys: Sequence[str]) -> Iterator[DataFrame]:
    """Cache rows partitioned and sorted by ``keys``, so that a loop can join them repeatedly without a shuffle.

    Materializing them first fits the partition count to the data size and makes a lost partition cheap to recompute.
    """
    materialized = materialize(rows, "clustered")
    cached = (
        materialized.repartition(len(materialized.inputFiles()), *keys)
        .sortWithinPartitions(*keys)
        .persist()
    )
    try:
        yield cached
    finally:
        cached.unpersist()


def repartition_for_fanout(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ahead of a fan-out, with a fixed count so adaptive execution does not coalesce the small partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def grid_join(
    left: DataFrame, right: DataFrame, key: str, cell_rows: int = ROWS_PER_CELL
) -> DataFrame:
    """Inner join on a key that may be skewed on both sides.

    Each key gets a grid of cells sized by its row counts. A left row is replicated across one grid row and a
    right row across one grid column, so every match is produced exactly once and the work is spread over tasks.
    """
    tagged_keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    grid_sizes = materialize(
        tagged_keys.groupBy(key)
        .agg(
            ceil(count_if("is_left") / cell_rows).alias("_height"),
            ceil(count_if(~col("is_left")) / cell_rows).alias("_width"),
        )
        .filter((col("_height") > 0) & (col("_width") > 0)),
        "grids",
    )
    cell_key = [key, "_height", "_width"]

    def assign_cells(rows: DataFrame, salt_dim: str, replica_dim: str) -> DataFrame:
        salted = rows.join(grid_sizes, key).withColumn(
            salt_dim, pmod(xxhash64(*rows.columns), salt_dim)
        )
        return repartition_for_fanout(
            salted.withColumn(
                replica_dim, explode(sequence(lit(0), col(replica_dim) - 1))
            ),
            cell_key,
        )

    matches = assign_cells(left, "_height", "_width").join(
        assign_cells(right, "_width", "_height"), cell_key
    )
    return matches.drop("_height", "_width")


def _bloom_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of its three bits within that word."""
    first_bit, second_bit, third_bit = (
        bit_mask(shiftright(key_hash, shift)) for shift in (40, 46, 52)
    )
    return key_hash.bitwiseAND(FILTER_WORDS - 1), first_bit.bitwiseOR(
        second_bit
    ).bitwiseOR(third_bit)
