"""Convert between the two log table formats: individual lines, and chunks of consecutive lines.

A line table has the columns ``(source, line_no, line)``. A chunk table has one row per ``source`` and
``chunk`` of line numbers, with the sorted, deduplicated lines in ``members``. An oversized chunk is split
into several rows, identified by ``piece``. ``is_long`` marks sources that may span more than one row. The parser
operates on chunks. Shipped lines must be shuffled into chunks; whole files are chunked on read without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from searchtrail.operators.joins import materialize_and_join
from searchtrail.operators.ordered import chunk_number

CHUNK_KEY = ("source", "chunk", "piece")
# Maximum number of lines from one source that are processed together.
CHUNK_LINES = 32_768
# A row holds at most twice this many bytes of text, unless a single line is longer.
CHUNK_BYTES = 8 * 1024**2
# Estimated size of a line, excluding its text.
_LINE_OVERHEAD_BYTES = 16


def to_chunks(logs: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Convert a log table in either format to a chunk table."""
    return to_chunks_with_shuffle_size(logs, chunk_lines)[0]


def to_chunks_with_shuffle_size(
    logs: DataFrame, chunk_lines: int = CHUNK_LINES
) -> tuple[DataFrame, int]:
    """Return the result of :func:`to_chunks` and the estimated shuffle size in bytes.

    Resent rows are deduplicated map-side before the shuffle, so a heavily duplicated line does not cause skew.
    """
    if _is_chunked(logs):
        return logs, 0
    line_chunk = chunk_number(col("line_no"), chunk_lines)
    lines, byte_count = _split_oversized_chunks(logs, line_chunk)
    is_own_chunk = col("chunk") == line_chunk
    # Lines in later chunks also emit a row to the first chunk, without their text, to set its is_long flag.
    chunks = (
        lines.withColumn(
            "chunk",
            explode(
                when(line_chunk > 0, array(line_chunk, lit(0))).otherwise(
                    array(line_chunk)
                )
            ),
        )
        .groupBy(
            "source",
            "chunk",
            zeroifnull(when(is_own_chunk, col("cut_piece"))).alias("piece"),
        )
        .agg(
            sort_array(
                collect_set(when(is_own_chunk, struct("line_no", "line")))
            ).alias("members"),
            bool_or((line_chunk > 0) | isnotnull("cut_piece")).alias("is_long"),
        )
    )
    return chunks, byte_count


def to_lines(logs: DataFrame) -> DataFrame:
    """Convert a log table in either format to a line table."""
    return logs.select("source", inline("members")) if _is_chunked(logs) else logs


def split_files_into_chunks(files: DataFrame, line_array: Column) -> DataFrame:
    """Split rows that each hold all lines of a ``source`` in ``line_array`` into chunks, without a shuffle."""

    def with_line_number(text: Column, index: Column) -> Column:
        return struct((index.cast("long") + 1).alias("line_no"), text.alias("line"))

    def build_chunk(chunk: Column) -> Column:
        first_line_no = greatest(chunk * CHUNK_LINES, lit(1))
        members = F.slice(
            "numbered", first_line_no, (chunk + 1) * CHUNK_LINES - first_line_no
        )
        return struct(
            chunk.alias("chunk"),
            members.alias("members"),
            (last_chunk > 0).alias("is_long"),
        )

    last_chunk = chunk_number(size("numbered"), CHUNK_LINES)
    chunks = transform(sequence(lit(0), last_chunk), build_chunk)
    chunked = files.withColumn(
        "numbered", transform(line_array, with_line_number)
    ).select("source", inline(chunks))
    return chunked.select(
        "source", "chunk", lit(0).cast("long").alias("piece"), "members", "is_long"
    )


def _split_oversized_chunks(
    lines: DataFrame, line_chunk: Column
) -> tuple[DataFrame, int]:
    """Add ``cut_piece`` to the lines of oversized chunks, sizing the pieces by each chunk's longest line.

    Detecting these chunks takes an extra scan, which counts only lines that exceed their share of a chunk's bytes.
    The same scan estimates the size of the whole table, which is also returned.
    """
    line_bytes = octet_length("line")
    lines_with_chunk = lines.withColumn("home", line_chunk)
    long_line_key = (
        when(line_bytes > CHUNK_BYTES // CHUNK_LINES, col(name)).alias(name)
        for name in ("source", "home")
    )
    size_stats = lines_with_chunk.groupBy(*long_line_key).agg(
        zeroifnull(F.sum(line_bytes)).alias("bytes"),
        F.max(line_bytes).alias("longest"),
        count("*").alias("lines"),
    )
    is_oversized = isnotnull("home") & (col("bytes") > CHUNK_BYTES)
    total_bytes = zeroifnull(F.sum(col("bytes") + col("lines") * _LINE_OVERHEAD_BYTES))
    byte_count, oversized_count = size_stats.agg(
        total_bytes, count_if(is_oversized)
    ).first()
    if not oversized_count:
        return lines.withColumn("cut_piece", lit(None).cast("long")), byte_count
    piece_lines = ceil(try_divide(lit(CHUNK_BYTES), "longest")).alias("piece_lines")
    oversized_chunks = size_stats.filter(is_oversized).select(
        "source", "home", piece_lines
    )
    joined = materialize_and_join(
        lines_with_chunk, oversized_chunks, ["source", "home"], "left"
    )
    return joined.withColumn("cut_piece", expr("line_no div piece_lines")), byte_count


def _is_chunked(logs: DataFrame) -> bool:
    return "members" in logs.columns
