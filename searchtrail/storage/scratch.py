"""Materialize intermediate tables in the shared directory configured by ``spark.checkpoint.dir``.

A materialized table survives executor loss, truncates the lineage, supports column pruning and has accurate
size statistics, which Spark uses to choose broadcast joins. Scratch tables live in a directory created by
this process, which is deleted when the application, or an enclosing :func:`scratch_scope`, exits.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from searchtrail.errors import InvalidArgumentError
from searchtrail.storage.paths import StoragePath, escape_glob

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in shared scratch storage."""
    return (
        f"{_scope_folder.get() or application_folder(spark)}/{label}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads from it."""
    return _store(rows, new_scratch_path(rows.sparkSession, label))


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate scratch tables it created."""
    path = new_scratch_path(spark, label)
    with scratch_scope(spark):
        return _store(build(), path)


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute aggregate metrics over all rows in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        ),
        label,
    )
    return materialized_df, observation.get


def release(*tables: DataFrame) -> None:
    """Delete scratch tables that are no longer needed, such as those from earlier loop iterations.

    Anything other than the exact DataFrame objects returned by :func:`materialize` is ignored, so only
    tables created by this process can be deleted.
    """
    for table in tables:
        if path := _table_paths.pop(table, None):
            folder = StoragePath(table.sparkSession, path)
            folder.make_temporary_folder()
            folder.remove_temporary_folder()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the ``with`` block on exit.

    Long-running applications should wrap each unit of work in a scope. DataFrames created inside the
    block must not be used after it exits.
    """
    folder = _create_scratch_folder(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        StoragePath(spark, folder).remove_temporary_folder()


def application_folder(spark: SparkSession) -> str:
    """Return the scratch directory that lasts for the application's lifetime, ignoring any active scope."""
    cache_key = (spark.conf.get("spark.app.id"), _resolve_scratch_root(spark))
    if cache_key not in _application_folders:
        _application_folders[cache_key] = _create_scratch_folder(spark)
    return _application_folders[cache_key]


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        escape_glob(path)
    )
    _table_paths[materialized_df] = path
    return materialized_df


def _create_scratch_folder(spark: SparkSession) -> str:
    folder = (
        f"{_resolve_scratch_root(spark).rstrip('/')}/searchtrail-{uuid.uuid4().hex}"
    )
    StoragePath(spark, folder).make_temporary_folder()
    return folder


def _resolve_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the system temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise InvalidArgumentError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"
