"""Updatable Parquet tables with atomic multi-table commits.

Plain Parquet directories cannot swap multiple partitions atomically, so a store treats files as immutable:
an update writes the affected partitions to a new folder, and a commit publishes a small JSON manifest
listing the folders that now make up each table. Readers only see complete commits, and uncommitted
output from an interrupted job is never referenced by a manifest.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_remove, coalesce, collect_set, expr, lit
from pyspark.sql.types import StructType

from searchtrail.errors import ConcurrentWriteError
from searchtrail.functions.tokens import pack, unpack_tokens
from searchtrail.storage.paths import StoragePath, escape_glob
from searchtrail.storage.scratch import materialize_with_metrics
from searchtrail.tuning import parallel_partition_writes

# Once a partition has this many folders, the next append compacts them into one.
MAX_FOLDERS_PER_PARTITION = 32
# Rows with a null date are hashed by source into this many partitions.
UNDATED_PARTITIONS = 32

_PARTITION_COLUMN = "part"


def partition_by_day_or_source(timestamp_col: str) -> str:
    """Return a SQL expression that partitions by date, or by a hash of ``source`` if the timestamp is null."""
    return f"coalesce(string(date({timestamp_col})), 'undated-' || pmod(xxhash64(source), {UNDATED_PARTITIONS}))"


@dataclass(frozen=True)
class StoredTable:
    """A table definition: name, DDL schema and SQL partition expression (for example, a date).

    ``token_lists`` names array columns whose elements are non-null, non-empty and free of line breaks. They are
    stored as arrays, but packed during the shuffle that precedes the write.
    """

    name: str
    schema: str
    partition_by: str
    token_lists: tuple[str, ...] = ()

    def partition(self) -> Column:
        """Return a column with each row's partition value."""
        return coalesce(expr(self.partition_by).cast("string"), lit("none"))

    def stage(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Materialize ``df`` in scratch storage and return it with its distinct partition values."""
        staged_df, metrics = materialize_with_metrics(
            df, self.name, partitions=collect_set(self.partition())
        )
        return staged_df, list(metrics["partitions"])


class Store:
    """A snapshot of the tables under ``root`` at the latest commit, plus changes made through this instance.

    Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = self._latest_version()
        manifest = (
            json.loads(self._manifest(self.version).read_text()) if self.version else {}
        )
        # Row counts of the tables whose partition layout depends on their size.
        self.row_counts: dict[str, int] = manifest.get("row_counts", {})
        self._folders: dict[str, dict[str, list[str]]] = manifest.get("folders", {})

    def partitions(self, table: StoredTable) -> list[str]:
        """List the table's non-empty partitions."""
        return sorted(self._folders.get(table.name, {}))

    def holds(self, table: StoredTable, partitions: Collection[str]) -> bool:
        """Return whether any of the given partitions contains rows."""
        return not set(partitions).isdisjoint(self.partitions(table))

    def read(
        self, table: StoredTable, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        folders = self._folders.get(table.name, {})
        paths = [
            escape_glob(
                f"{self.root}/{table.name}/{folder}/{_PARTITION_COLUMN}={partition}"
            )
            for partition in (
                folders if partitions is None else folders.keys() & partitions
            )
            for folder in folders[partition]
        ]
        return (
            self.spark.read.schema(table.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def read_appended(self, table: StoredTable, folder: str) -> DataFrame:
        """Read the rows written by a single :meth:`append` call."""
        path = escape_glob(f"{self.root}/{table.name}/{folder}")
        return (
            self.spark.read.schema(table.schema)
            .option("recursiveFileLookup", True)
            .parquet(path)
        )

    def append(
        self, table: StoredTable, df: DataFrame, local_sort_cols: Sequence[str] = ()
    ) -> str:
        """Append rows without rewriting existing data, except to compact small files.

        If ``df`` is already distributed by partition, pass ``local_sort_cols`` to skip the shuffle and sort locally.
        Returns the name of the new folder.
        """
        folder = self._write(table, df, local_sort_cols)
        folders = self._folders[table.name]
        partitions_to_compact = [
            partition
            for partition in folders
            if len(folders[partition]) > MAX_FOLDERS_PER_PARTITION
        ]
        if partitions_to_compact:
            self.replace(
                table, self.read(table, partitions_to_compact), partitions_to_compact
            )
        return folder

    def clear(
        self, table: StoredTable, partitions: Collection[str] | None = None
    ) -> None:
        """Truncate the given partitions, or the whole table."""
        folders = self._folders.get(table.name, {})
        for partition in list(folders if partitions is None else partitions):
            folders.pop(partition, None)

    def replace(
        self,
        table: StoredTable,
        df: DataFrame,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Truncate the given partitions, or the whole table, then append ``df``."""
        self.clear(table, partitions)
        self.append(table, df)

    def upsert(
        self, table: StoredTable, df: DataFrame, delete_keys_df: DataFrame
    ) -> None:
        """Delete existing rows that match ``delete_keys_df`` on all of its columns, then insert ``df``.

        ``delete_keys_df`` must include the columns that determine the partition. Only its partitions are read and rewritten.
        """
        affected_partitions = []
        if self.partitions(table):
            delete_keys_df, affected_partitions = table.stage(delete_keys_df.distinct())
        if affected_partitions:
            existing_df = self.read(table, affected_partitions)
            retained_df = existing_df.join(
                delete_keys_df,
                [
                    existing_df[name].eqNullSafe(delete_keys_df[name])
                    for name in delete_keys_df.columns
                ],
                "anti",
            )
            df = retained_df.unionByName(df.select(*retained_df.columns))
        self.replace(table, df, affected_partitions)

    def commit(self) -> None:
        """Atomically publish all pending changes."""
        version = self.version + 1
        temp_manifest = self._path(f"commits/{uuid.uuid4().hex}.draft")
        temp_manifest.write_text(
            json.dumps(
                {
                    "version": version,
                    "folders": self._folders,
                    "row_counts": self.row_counts,
                }
            )
        )
        if not temp_manifest.rename_if_absent(self._manifest(version)):
            raise ConcurrentWriteError(
                f"version {version} of {self.root} was committed by another writer"
            )
        self.version = version

    def unused_folders(self) -> list[str]:
        """List the folders this version does not reference. They can be deleted once no older reader or writer is running.

        For a partially referenced folder, only its unreferenced partition subfolders are listed.
        """
        unused_paths = []
        for table_name, folders_by_partition in self._folders.items():
            for folder in self._path(table_name).child_names():
                written_partitions = self._partitions_in(f"{table_name}/{folder}")
                stale_partitions = [
                    partition
                    for partition in written_partitions
                    if folder not in folders_by_partition.get(partition, ())
                ]
                suffixes = (
                    [""]
                    if stale_partitions == written_partitions
                    else [
                        f"/{_PARTITION_COLUMN}={partition}"
                        for partition in stale_partitions
                    ]
                )
                unused_paths += [
                    f"{self.root}/{table_name}/{folder}{suffix}" for suffix in suffixes
                ]
        return sorted(unused_paths)

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so there is no need to list all commits."""
        upper_bound = 1
        while self._manifest(upper_bound).exists():
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda version: not self._manifest(version).exists(),
            )
            - 1
        )

    def _manifest(self, version: int) -> StoragePath:
        return self._path(f"commits/{version:012d}.json")

    def _write(
        self, table: StoredTable, df: DataFrame, local_sort_cols: Sequence[str]
    ) -> str:
        folder = uuid.uuid4().hex
        output_df = df.to(StructType.fromDDL(table.schema)).withColumn(
            _PARTITION_COLUMN, table.partition()
        )
        if local_sort_cols:
            output_df = output_df.sortWithinPartitions(
                _PARTITION_COLUMN, *local_sort_cols
            )
        else:
            output_df = output_df.withColumns(
                {name: pack(name) for name in table.token_lists}
            ).hint("rebalance", _PARTITION_COLUMN)
            output_df = output_df.withColumns(
                {
                    name: array_remove(unpack_tokens(name), "")
                    for name in table.token_lists
                }
            )
        writer = output_df.write.partitionBy(_PARTITION_COLUMN)
        with parallel_partition_writes(df.sparkSession):
            writer.parquet(f"{self.root}/{table.name}/{folder}", compression="zstd")
        folders = self._folders.setdefault(table.name, {})
        for partition in self._partitions_in(f"{table.name}/{folder}"):
            folders.setdefault(partition, []).append(folder)
        return folder

    def _partitions_in(self, folder: str) -> list[str]:
        split_names = (name.partition("=") for name in self._path(folder).child_names())
        return [
            partition
            for column, _, partition in split_names
            if column == _PARTITION_COLUMN
        ]

    def _path(self, relative_path: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.root}/{relative_path}")
