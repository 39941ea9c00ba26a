"""Read text files from storage as a log table."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    url_decode,
)

from searchtrail.errors import InvalidArgumentError
from searchtrail.operators.chunks import to_chunks, split_files_into_chunks
from searchtrail.operators.joins import materialize_and_join
from searchtrail.operators.ordered import UNCHUNKED, with_running_aggregates, sum_before
from searchtrail.storage.paths import StoragePath, escape_glob
from searchtrail.storage.scratch import materialize

# Files up to this size are read whole; larger ones are split across multiple tasks.
MAX_WHOLE_FILE_BYTES = 4 * 1024 * 1024
# Writers use these prefixes for in-progress and metadata files.
HIDDEN_PREFIXES = ("_", ".")
UPLOAD_SUFFIX = "._COPYING_"

# File extensions of the compression codecs supported by Spark's text reader.
_COMPRESSED_SUFFIX_PATTERN = r"\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"
# Spark assigns about 32 files to a task no matter how small they are, so coalesce partitions by this factor.
_COALESCE_FACTOR = 16
# An unreadable file must fail the job, regardless of the session configuration.
_READ_OPTIONS = {
    "recursiveFileLookup": True,
    "ignoreCorruptFiles": False,
    "ignoreMissingFiles": False,
}


def read_logs(
    spark: SparkSession, path: str, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read a text file, or all visible files under a directory, as ``(source, line_no, line)`` numbered from 1.

    ``source`` is the file name, prefixed with its subdirectories if it has any. CRLF, CR and LF are all
    line terminators, a leading byte-order mark is dropped, and invalid UTF-8 is replaced with U+FFFD.
    Compression is detected from the file extension. Small files are packed into tasks and numbered without
    a shuffle; large files are read in parallel and never loaded into memory whole.

    Files whose name starts with ``_`` or ``.`` are treated as hidden, as are those ending in ``._COPYING_``,
    which marks an in-progress HDFS upload.

    Raises ``InvalidArgumentError`` for a blank, missing or unreadable path, or a directory with no visible entries.
    """
    small_files_df, large_file_lines_df = _read_by_size(spark, path, whole_file_bytes)
    lines_df = file_lines(small_files_df)
    return (
        lines_df
        if large_file_lines_df is None
        else lines_df.unionByName(large_file_lines_df)
    )


def read_log_chunks(
    spark: SparkSession, path: str, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Like :func:`read_logs`, but return a chunk table so that small files can be parsed without a shuffle."""
    small_files_df, large_file_lines_df = _read_by_size(spark, path, whole_file_bytes)
    chunks_df = files_to_chunks(small_files_df)
    return (
        chunks_df
        if large_file_lines_df is None
        else chunks_df.unionByName(to_chunks(large_file_lines_df))
    )


def resolve_log_path(spark: SparkSession, path: str) -> StoragePath:
    """Resolve a log path, raising ``InvalidArgumentError`` if it is blank, missing or unreadable."""
    if not path or not path.strip():
        raise InvalidArgumentError("the log path is blank")
    try:
        log_path = StoragePath(spark, path)
        if not log_path.exists():
            raise InvalidArgumentError(f"the log path {path} does not exist")
        if log_path.is_file():
            log_path.probe()
    except (Py4JJavaError, PySparkException) as error:
        raise InvalidArgumentError(f"the log path {path} cannot be read") from error
    return log_path


def is_hidden(file_name_col: str) -> Column:
    """Return whether the file name in the given column has a hidden prefix (an in-progress or metadata file)."""
    return substring(file_name_col, 1, 1).isin(*HIDDEN_PREFIXES)


def split_lines(content: Column) -> Column:
    """Split a file's bytes into lines. A trailing newline adds no extra line, and an empty file has no lines."""
    text = regexp_replace(make_valid_utf8(content.cast("string")), "\\A\ufeff", "")
    return regexp_extract_all(text, lit(r"(?!\z)([^\r\n]*+)(?:\r\n|\r|\n)?"), 1)


def file_lines(files_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``(source, content)`` rows into a line table, keeping each file's ``passthrough_cols``."""
    exploded_df = files_df.select(
        "source",
        posexplode(split_lines(col("content"))).alias("pos", "line"),
        *passthrough_cols,
    )
    return exploded_df.select(
        "source",
        (col("pos").cast("long") + 1).alias("line_no"),
        "line",
        *passthrough_cols,
    )


def files_to_chunks(files_df: DataFrame) -> DataFrame:
    """Convert ``(source, content)`` rows into a chunk table."""
    return split_files_into_chunks(files_df, split_lines(col("content")))


def _read_by_size(
    spark: SparkSession, path: str, whole_file_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return small files as ``(source, content)`` and large files as numbered lines (``None`` if there are none)."""
    log_path = resolve_log_path(spark, path)
    source = _source_name(
        log_path.depth() - 1 if log_path.is_file() else log_path.depth()
    )
    # Compressed size is a poor estimate of uncompressed size, so compressed files never count as small.
    is_small = (col("_metadata.file_size") <= whole_file_bytes) & ~col(
        "_metadata.file_name"
    ).rlike(_COMPRESSED_SUFFIX_PATTERN)
    files_df = _read_visible_files(spark, path, "binaryFile")
    # Both partition counts come from the file listing; no data is read.
    num_small_partitions, num_large_partitions = (
        files_df.filter(size_filter).rdd.getNumPartitions()
        for size_filter in (is_small, ~is_small)
    )
    if num_small_partitions + num_large_partitions == 0 and all(
        name.startswith(HIDDEN_PREFIXES) for name in log_path.child_names()
    ):
        raise InvalidArgumentError(f"the log path {path} is empty or hidden")

    target_partitions = max(
        spark.sparkContext.defaultParallelism, num_small_partitions // _COALESCE_FACTOR
    )
    small_files_df = (
        files_df.filter(is_small).select(source, "content").coalesce(target_partitions)
    )
    if num_large_partitions == 0:
        return small_files_df, None
    return small_files_df, _number_lines_across_splits(
        _read_visible_files(spark, path, "text").filter(~is_small), source
    )


def _read_visible_files(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    try:
        df = spark.read.options(**_READ_OPTIONS).load(escape_glob(path), file_format)
    except Py4JJavaError as error:
        raise InvalidArgumentError(f"the log path {path} cannot be read") from error
    return df.filter(~is_hidden("_metadata.file_name"))


def _source_name(base_dir_depth: int) -> Column:
    """Extract each row's file path, relative to the base directory, from the URI that Spark reports."""
    relative_path = regexp_replace(
        "_metadata.file_path",
        rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{base_dir_depth}}}/",
        "",
    )
    return url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("source")


def _number_lines_across_splits(df: DataFrame, source: Column) -> DataFrame:
    """Number each line by its position in its input split plus the line count of the file's preceding splits.

    The scan is materialized first because Spark may choose different split boundaries each time it plans it.
    """
    lines_df = materialize(
        df.select(
            source,
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("serial"),
            make_valid_utf8("value").alias("line"),
        ),
        "large-files",
    )
    splits_df = lines_df.groupBy("source", "split_start").agg(
        F.min("serial").alias("first"), count("*").alias("size")
    )
    offsets_df = with_running_aggregates(
        splits_df,
        ["source"],
        ["split_start"],
        UNCHUNKED,
        lines_before=sum_before(col("size")),
    )
    line_no = col("lines_before") + col("serial") - col("first") + 1
    return materialize_and_join(lines_df, offsets_df, ["source", "split_start"]).select(
        "source", line_no.alias("line_no"), "line"
    )
