"""Read and write text reports: headerless lines with fields separated by a comma and a space."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from searchtrail.errors import InvalidArgumentError
from searchtrail.storage.paths import StoragePath, escape_glob

FIELD_SEPARATOR = ", "


def validate_output_path(
    spark: SparkSession, output_path: str, *input_paths: str
) -> None:
    """Raise ``InvalidArgumentError`` if the output path is blank or overwriting it would delete an input."""
    if not output_path or not output_path.strip():
        raise InvalidArgumentError("the output path is blank")
    for path in input_paths:
        if StoragePath(spark, output_path).contains(StoragePath(spark, path)):
            raise InvalidArgumentError(
                f"writing to {output_path} would replace the input {path}"
            )


def write_report(
    df: DataFrame, sort_col: str, path: str, single_file: bool = True
) -> None:
    """Overwrite the directory at ``path`` with the ``report_line`` column, sorted by ``sort_col``.

    A single file has to be written by one task. For large reports, pass ``single_file=False`` to sort and
    write range partitions in parallel; reading the files in name order gives the same lines.
    """
    lines_df = df.select(sort_col, "report_line")
    repartitioned_df = (
        lines_df.repartition(1)
        if single_file
        else lines_df.repartitionByRange(sort_col)
    )
    repartitioned_df.sortWithinPartitions(sort_col).select("report_line").write.mode(
        "overwrite"
    ).text(path)


def write_partitioned_reports(
    df: DataFrame, partition_cols: Sequence[str], path: str
) -> None:
    """Write each partition's sorted ``report_line`` values to ``<column>=<value>/...`` under ``path``.

    Only partitions present in ``df`` are overwritten. A large partition spans multiple files, in name order.
    """
    sort_cols = [*partition_cols, "report_line"]
    lines_df = (
        df.select(*sort_cols)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    lines_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*partition_cols).text(path)


def write_empty_report(spark: SparkSession, path: str) -> None:
    """Write an empty report to ``path``. A Spark job is only needed to overwrite an existing report."""
    if StoragePath(spark, path).exists():
        spark.range(0).select(lit("")).write.mode("overwrite").text(path)
    else:
        StoragePath(spark, f"{path}/part-00000.txt").write_bytes(b"")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report's lines into a ``report_line`` column."""
    return spark.read.text(escape_glob(path), lineSep="\n").select(
        col("value").alias("report_line")
    )
