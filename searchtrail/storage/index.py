"""Small index tables that let incremental jobs find the partitions containing rows for given sources."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from searchtrail.storage.scratch import materialize_with_metrics
from searchtrail.storage.store import Store, StoredTable

# Upper bound on the average number of rows per bucket (a few megabytes).
BUCKET_ROWS = 250_000


@dataclass(frozen=True)
class SourceIndex:
    """An append-only table, hash-bucketed by its ``source`` column.

    The bucket count doubles whenever the table outgrows it. A lookup therefore reads about the same amount
    of data regardless of history length, and each row is rewritten an amortized constant number of times.
    """

    name: str
    schema: str

    def append(self, store: Store, df: DataFrame) -> None:
        df, metrics = materialize_with_metrics(df, self.name, size=count("*"))
        previous_layout = self._layout(store)
        store.row_counts[self.name] = (
            store.row_counts.get(self.name, 0) + metrics["size"]
        )
        if (layout := self._layout(store)) == previous_layout:
            store.append(layout, df)
        else:
            store.replace(layout, store.read(previous_layout).unionByName(df))

    def replace(self, store: Store, df: DataFrame) -> None:
        store.clear(self._layout(store))
        store.row_counts.pop(self.name, None)
        self.append(store, df)

    def read(self, store: Store) -> DataFrame:
        """Read the index rows for all sources."""
        return store.read(self._layout(store))

    def look_up(self, store: Store, keys: DataFrame) -> DataFrame:
        """Return the index rows matching ``keys``, which must contain ``source`` and may contain other index columns."""
        layout = self._layout(store)
        if not store.partitions(layout):
            return store.read(layout)
        keys, buckets = layout.stage(keys.distinct())
        return store.read(layout, buckets).join(keys, keys.columns, "left_semi")

    def partitions_of(self, store: Store, keys: DataFrame) -> list[str]:
        """Return the distinct ``stored_in`` values (partitions of the indexed table) for the given keys."""
        if not store.row_counts.get(self.name):
            return []
        return [
            row.stored_in
            for row in self.look_up(store, keys)
            .select("stored_in")
            .distinct()
            .collect()
        ]

    def _layout(self, store: Store) -> StoredTable:
        num_buckets = (
            1 << (store.row_counts.get(self.name, 0) // BUCKET_ROWS).bit_length()
        )
        return StoredTable(
            self.name, self.schema, f"pmod(xxhash64(source), {num_buckets})"
        )
