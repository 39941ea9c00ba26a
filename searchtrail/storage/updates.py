"""Incremental update operations for stored tables. Each reads only the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit

from searchtrail.storage.scratch import materialize
from searchtrail.storage.store import Store, StoredTable


def insert_if_absent(
    store: Store, table: StoredTable, df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Append the rows whose key is not yet in the table, and return them.

    Rows with the same key must be exact duplicates. A duplicate then maps to the same partition as the
    original no matter how late it arrives, so no other partition needs to be scanned.
    """
    new_df, partitions = table.stage(df.distinct())
    if store.holds(table, partitions):
        new_df = materialize(
            new_df.join(store.read(table, partitions), list(key_cols), "left_anti"),
            "admitted",
        )
    store.append(table, new_df)
    return new_df


def replace_rows(
    store: Store, table: StoredTable, old_df: DataFrame, new_df: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Replace the stored rows in ``old_df`` with those in ``new_df``.

    Rows present in both do not trigger a write. Returns the inserted and deleted rows and their partitions.
    """
    combined_df = old_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )
    grouped_df = combined_df.groupBy(*new_df.columns).agg(
        bool_or("is_new").alias("is_new"), bool_and("is_new").alias("only_new")
    )
    changes_df, partitions = table.stage(
        grouped_df.filter(col("is_new") == col("only_new")).drop("only_new")
    )
    store.upsert(
        table,
        changes_df.filter("is_new"),
        changes_df.filter(~col("is_new")).drop("is_new"),
    )
    return changes_df.drop("is_new"), partitions


def upsert_counts(
    store: Store,
    table: StoredTable,
    deltas_df: DataFrame,
    count: str,
    **extra_aggs: Column
) -> None:
    """Add the deltas in the column named by ``count`` to the stored counts.

    ``extra_aggs`` maps additional columns to the aggregates that merge them; all remaining columns form
    the key. Rows whose count drops to 0 are deleted.
    """
    key_cols = [
        name for name in deltas_df.columns if name != count and name not in extra_aggs
    ]

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        aggregates = (
            expr.alias(name)
            for name, expr in {count: F.sum(count), **extra_aggs}.items()
        )
        return df.groupBy(*key_cols).agg(*aggregates).filter(col(count) != 0)

    net_deltas_df, partitions = table.stage(aggregate_by_key(deltas_df))
    totals_df = (
        aggregate_by_key(store.read(table, partitions).unionByName(net_deltas_df))
        if store.holds(table, partitions)
        else net_deltas_df
    )
    store.replace(table, totals_df, partitions)
