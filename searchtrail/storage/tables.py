"""Plain Parquet tables with idempotent writes, so rerunning a job neither loses nor duplicates rows."""

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from searchtrail.storage.paths import StoragePath, escape_glob
from searchtrail.tuning import parallel_partition_writes


def replace_table(
    df: DataFrame, path: str, *partition_cols: str, balanced: bool = False
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a DataFrame that reads from it.

    Unless ``df`` is already ``balanced``, Spark first coalesces small partitions and splits large ones,
    so the file count scales with data volume and a skewed day is not written by a single task.
    """
    balanced_df = df if balanced else df.hint("rebalance", *partition_cols)
    writer = balanced_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    with (
        parallel_partition_writes(df.sparkSession) if partition_cols else nullcontext()
    ):
        writer.partitionBy(*partition_cols).parquet(path, compression="zstd")
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(escape_glob(path))
        .select(*df.columns)
    )


def append_missing(
    df: DataFrame, path: str, key_cols: Sequence[str], *partition_cols: str
) -> None:
    """Append rows whose key is not yet in their partition. Other partitions are not read, and no files are deleted.

    The key must be unique and non-null, and only one job may write to the table at a time.
    """
    spark, missing_df = df.sparkSession, df
    if StoragePath(spark, path).exists():
        existing_df = spark.read.schema(df.schema).parquet(escape_glob(path))
        for name in partition_cols:
            partition_value = col(name).cast("string")
            existing_df = existing_df.filter(
                partition_value.isin(
                    [
                        value
                        for (value,) in df.select(partition_value).distinct().collect()
                    ]
                )
            )
        missing_df = df.join(
            existing_df, [*key_cols, *partition_cols], "left_anti"
        ).select(*df.columns)
    with parallel_partition_writes(spark) if partition_cols else nullcontext():
        missing_df.hint("rebalance", *partition_cols).write.mode("append").partitionBy(
            *partition_cols
        ).parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet table at ``path`` without glob expansion."""
    return spark.read.parquet(escape_glob(path))
