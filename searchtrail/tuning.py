"""Temporary Spark config overrides for tuning individual steps. None of them affects results."""

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from math import ceil
from threading import Lock

from pyspark.sql import SparkSession

# Target input size per task for :func:`tasks_sized_for`.
TASK_BYTES = 16 * 1024**2

_lock = Lock()
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_values: dict[tuple[SparkSession, str], str] = {}


def limit_in_memory_groups(spark: SparkSession) -> AbstractContextManager[None]:
    """Make tasks that collect rows into arrays fall back to sort-based aggregation after only a few groups.

    Spark's default of 128 suits small groups, but full chunks would use a gigabyte of heap that cannot spill.
    """
    return _override_config(
        spark, "spark.sql.objectHashAggregate.sortBased.fallbackThreshold", "4"
    )


def parallel_partition_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep small writes parallel, since their cost is dominated by opening one file per partition."""
    return _override_config(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as a write finishes instead of waiting for garbage collection."""
    return _override_config(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Use small partitions for steps whose rows expand to many times their stored size when sorted or grouped."""
    with (
        _override_config(spark, "spark.sql.files.maxPartitionBytes", "16m"),
        _override_config(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m"
        ),
    ):
        yield


@contextmanager
def tasks_sized_for(spark: SparkSession, byte_count: int) -> Iterator[None]:
    """Scale the task count with the estimated input size, ``byte_count``, to keep task size bounded.

    Adaptive query execution coalesces the partitions of an aggregate or sort but never splits them. With a fixed
    partition count, each task would grow with the input until it spills. Settings that already give smaller
    partitions are preserved.
    """
    if byte_count <= TASK_BYTES:
        yield
        return
    num_partitions = max(
        ceil(byte_count / TASK_BYTES),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    with (
        _override_config(spark, "spark.sql.shuffle.partitions", str(num_partitions)),
        _cap_size_config(spark, "spark.sql.files.maxPartitionBytes", TASK_BYTES),
        _cap_size_config(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES
        ),
    ):
        yield


def _cap_size_config(
    spark: SparkSession, setting: str, byte_count: int
) -> AbstractContextManager[None]:
    """Temporarily cap a size setting, with a value such as ``128MB``, at ``byte_count``."""
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(setting).lower()
    ).groups()
    return _override_config(
        spark,
        setting,
        str(min(int(number) * 1024 ** "bkmgtp".index(unit or "b"), byte_count)),
    )


@contextmanager
def _override_config(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Override a setting with reference counting, so the last thread to exit restores the original value."""
    key = (spark, setting)
    with _lock:
        if not _ref_counts[key]:
            _original_values[key] = spark.conf.get(setting)
        spark.conf.set(setting, value)
        _ref_counts[key] += 1
    try:
        yield
    finally:
        with _lock:
            _ref_counts[key] -= 1
            if not _ref_counts[key]:
                del _ref_counts[key]
                spark.conf.set(setting, _original_values.pop(key))
