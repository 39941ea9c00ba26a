"""Helpers for running NumPy code inside Spark tasks on size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from searchtrail.storage.paths import StoragePath
from searchtrail.storage.scratch import application_folder

# Spark starts a new Arrow batch at this size. A single row that exceeds it is not split.
BATCH_BYTES = 2 * 1024**2

Columns = Mapping[str, Any]

_worker_setup_lock = Lock()
_prepared_app_ids: set[str] = set()


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(DataType.fromDDL(ddl))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. Each column mapping it yields becomes an output batch."""
    _prepare_workers(df.sparkSession)
    schema = ddl_to_arrow_schema(ddl)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(dict(columns), schema) for columns in func(batches)
        ),
        ddl,
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], ddl: str
) -> DataFrame:
    """Like :func:`map_partitions`, but call ``func`` once per non-empty batch."""
    return map_partitions(
        df,
        lambda batches: (
            columns for batch in batches if len(batch) for columns in func(batch)
        ),
        ddl,
    )


def batch_column(
    spark: SparkSession, func: Callable[..., Any], ddl: str, *input_cols: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF, passing it one Python list per input column for each batch."""
    _prepare_workers(spark)
    return_type = to_arrow_type(DataType.fromDDL(ddl))

    def apply_to_arrays(*arrays: pa.Array) -> pa.Array:
        return pa.array(func(*(array.to_pylist() for array in arrays)), return_type)

    return arrow_udf(apply_to_arrays, ddl)(*input_cols)


def _prepare_workers(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size, and ship the library to the executors once per application.

    The limit must stay set after this call, because the DataFrames that rely on it are evaluated lazily.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    with _worker_setup_lock:
        app_id = spark.sparkContext.applicationId
        if app_id not in _prepared_app_ids:
            archive_path = StoragePath(
                spark, f"{application_folder(spark)}/searchtrail-code.zip"
            )
            archive_path.write_bytes(_zip_library())
            spark.sparkContext.addPyFile(archive_path.qualified())
            _prepared_app_ids.add(app_id)


def _zip_library() -> bytes:
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()
