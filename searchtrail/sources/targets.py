"""Load and resolve target lists: the document ids or other tokens that a report counts."""

from collections.abc import Sequence
from pathlib import PurePosixPath

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, split, when

from searchtrail.errors import InvalidArgumentError
from searchtrail.functions.tokens import trim_whitespace
from searchtrail.operators.joins import materialize_and_join, grid_join
from searchtrail.sources.tables import WATCH_LIST
from searchtrail.sources.text_logs import HIDDEN_PREFIXES, UPLOAD_SUFFIX, read_logs
from searchtrail.storage.paths import StoragePath
from searchtrail.storage.scratch import new_scratch_path

TargetArgument = str | Sequence[str] | DataFrame


def clean_targets(entries: DataFrame, *key_columns: str) -> DataFrame:
    """Trim ``entry`` into ``doc_id``, drop null and blank values, and deduplicate within ``key_columns``."""
    trimmed = entries.select(
        *key_columns, trim_whitespace(col("entry")).alias("doc_id")
    )
    return trimmed.filter(col("doc_id") != "").distinct()


def load_watch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned watch list targets from a data directory."""
    return clean_targets(WATCH_LIST.load(spark, data_dir))


def load_targets(spark: SparkSession, target: TargetArgument) -> DataFrame:
    """Resolve a report's target argument into a DataFrame of distinct ``doc_id`` values.

    If a string is the path of an existing file, whatever its name, the file is read with one target per line.
    Otherwise the string is parsed as a comma-separated list or a single id. A sequence of ids or a single-column
    DataFrame is also accepted. Any input other than a DataFrame must contain at least one target.
    """
    if isinstance(target, DataFrame):
        return clean_targets(target.toDF("entry"))
    if isinstance(target, str) and _is_existing_file(spark, target):
        entries = read_logs(spark, _ensure_readable_path(spark, target)).select("line")
    else:
        target_ids = (
            target.split(",") if isinstance(target, str) else list(target or ())
        )
        entries = spark.createDataFrame(
            [(entry,) for entry in target_ids], "entry string"
        )
    targets = clean_targets(entries.toDF("entry"))
    if targets.isEmpty():
        raise InvalidArgumentError(f"the target argument {target!r} names no target")
    return targets


def resolve_request_targets(requests: DataFrame, target_files: DataFrame) -> DataFrame:
    """Expand each request's ``target_arg`` into ``doc_id`` and ``target_form`` rows, keeping the other columns.

    ``target_form`` is ``file`` if the argument matches a ``file_name`` in ``target_files``, ``list`` if it
    does not but contains a comma, and ``single`` otherwise.
    """
    passthrough_columns = [name for name in requests.columns if name != "target_arg"]
    files = target_files.withColumnRenamed("file_name", "target_arg")
    file_targets = grid_join(requests, clean_targets(files, "target_arg"), "target_arg")
    inline_targets = materialize_and_join(
        requests, files.select("target_arg").distinct(), ["target_arg"], "left_anti"
    ).select(
        *passthrough_columns,
        when(col("target_arg").contains(","), "list")
        .otherwise("single")
        .alias("target_form"),
        explode(split("target_arg", ",")).alias("entry"),
    )
    return file_targets.select(
        *passthrough_columns, "doc_id", lit("file").alias("target_form")
    ).unionByName(clean_targets(inline_targets, *passthrough_columns, "target_form"))


def _ensure_readable_path(spark: SparkSession, path: str) -> str:
    """Return a path Spark can read, copying the file to scratch storage if needed.

    Spark's readers skip hidden files and in-progress uploads even when given the exact path.
    """
    name = path.rstrip("/").rpartition("/")[2]
    if not name.startswith(HIDDEN_PREFIXES) and not name.endswith(UPLOAD_SUFFIX):
        return path
    copy_path = f"{new_scratch_path(spark, 'target-file')}/targets{PurePosixPath(name.removesuffix(UPLOAD_SUFFIX)).suffix}"
    StoragePath(spark, path).copy_to(StoragePath(spark, copy_path))
    return copy_path


def _is_existing_file(spark: SparkSession, target: str) -> bool:
    try:
        path = StoragePath(spark, target)
    except (Py4JJavaError, PySparkException):
        # Some strings, such as a timestamp or an empty string, cannot be parsed as a path.
        return False
    return path.is_file()
