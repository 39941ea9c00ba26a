from pathlib import Path
from unittest.mock import Mock

import pytest

from searchtrail.errors import ConcurrentWriteError, InvalidArgumentError
from searchtrail.storage.paths import StoragePath
from searchtrail.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    release,
    new_scratch_path,
    scratch_scope,
)
from searchtrail.storage.store import MAX_FOLDERS_PER_PARTITION, Store, StoredTable
from searchtrail.tuning import limit_in_memory_groups
from tests.support import session_settings, tuples

TABLE = StoredTable("things", "day int, name string", "day")


def things(spark, *rows):
    return spark.createDataFrame(rows, TABLE.schema).coalesce(1)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    (tmp_path / "foreign").mkdir()
    settings = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        CHECKPOINT_DIR_KEY: str(tmp_path),
    }
    with session_settings(spark, settings), scratch_scope(spark):
        scratch_df = materialize(spark.range(3), "numbers")
        assert all(str(tmp_path) in file for file in scratch_df.inputFiles())
        assert scratch_df.count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["foreign"]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(InvalidArgumentError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(mock_spark, "numbers")


def test_cleanup_preserves_externally_created_folder(spark, tmp_path):
    StoragePath(spark, str(tmp_path)).remove_temporary_folder()
    assert tmp_path.exists()


def test_changes_are_invisible_until_committed(spark, tmp_path):
    writer = Store(spark, str(tmp_path))
    writer.append(TABLE, things(spark, (1, "a"), (None, "b")))
    assert Store(spark, str(tmp_path)).read(TABLE).count() == 0
    writer.commit()
    assert tuples(Store(spark, str(tmp_path)).read(TABLE)) == [(None, "b"), (1, "a")]


def test_upsert_rewrites_only_affected_partitions_and_preserves_snapshots(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    store.append(TABLE, things(spark, (1, "a"), (2, "b"), (2, "c"), (3, "d")))
    snapshot_df = store.read(TABLE)
    unaffected_files = store.read(TABLE, ["1"]).inputFiles()
    store.upsert(
        TABLE, things(spark, (2, "e")), things(spark, (2, "b"), (2, "e"), (3, "d"))
    )
    assert tuples(store.read(TABLE)) == [(1, "a"), (2, "c"), (2, "e")]
    assert store.partitions(TABLE) == ["1", "2"]
    assert store.read(TABLE, ["1"]).inputFiles() == unaffected_files
    assert snapshot_df.count() == 4
    assert [Path(folder).name for folder in store.unused_folders()] == [
        "part=2",
        "part=3",
    ]


def test_many_small_appends_are_compacted(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    single_row_df = materialize(things(spark, (1, "a")), "row")
    for _ in range(MAX_FOLDERS_PER_PARTITION + 1):
        store.append(TABLE, single_row_df)
    assert store.read(TABLE).count() == MAX_FOLDERS_PER_PARTITION + 1
    (compacted_file,) = store.read(TABLE).inputFiles()
    unused_folders = store.unused_folders()
    assert len(unused_folders) == MAX_FOLDERS_PER_PARTITION + 1
    assert not any(Path(folder).name in compacted_file for folder in unused_folders)


def test_rejects_concurrent_commit(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit()
    with pytest.raises(ConcurrentWriteError):
        second_writer.commit()


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "own"))
    external_df = spark.read.parquet(str(tmp_path / "own"))
    scratch_df = materialize(spark.range(1), "numbers")
    files = [StoragePath(spark, df.inputFiles()[0]) for df in (external_df, scratch_df)]
    release(external_df, scratch_df.select("id"))
    assert [file.exists() for file in files] == [True, True]
    release(scratch_df)
    assert [file.exists() for file in files] == [True, False]


def test_config_is_restored_when_last_overlapping_context_exits(spark):
    config_key = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
    original_value = spark.conf.get(config_key)
    first_context = limit_in_memory_groups(spark)
    second_context = limit_in_memory_groups(spark)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(config_key) != original_value
    assert spark.conf.get(config_key) == original_value


def test_store_loads_latest_committed_version(spark, tmp_path):
    for version in range(20):
        store = Store(spark, str(tmp_path))
        assert store.version == version
        store.commit()
