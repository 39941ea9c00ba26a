"""Data quality audits of log shipping to the collector."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, count_if, isnull, lit

from searchtrail.functions.aggregates import set_fingerprint
from searchtrail.operators.chunks import CHUNK_LINES
from searchtrail.operators.joins import materialize_and_join
from searchtrail.operators.lines import (
    LINE_KEY,
    deduplicate_lines,
    choose_line_chunking,
    with_parsed_fields,
)
from searchtrail.operators.ordered import (
    Chunking,
    last_before,
    min_after,
    with_running_aggregates,
    sum_before,
)
from searchtrail.storage.scratch import materialize, materialize_with_metrics


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files with identical line sequences, each with the canonical file (``keeper``) of its group.

    Each line is hashed into its file's fingerprint together with its ordinal position, so gaps in the
    line numbers do not matter and a file never has to be collected into a single partition.
    """
    indexed_lines = with_running_aggregates(
        deduplicate_lines(lines),
        ["source"],
        ["line_no"],
        choose_line_chunking(lines),
        place=sum_before(lit(1)),
    )
    hash_input = concat(
        col("place").cast("string"), lit(" "), coalesce("line", lit(""))
    )
    fingerprints = materialize(
        indexed_lines.groupBy("source").agg(
            set_fingerprint(hash_input).alias("fingerprint"),
            count("*").alias("line_count"),
        ),
        "file-fingerprints",
    )
    content_key = ["fingerprint", "line_count"]
    groups = fingerprints.groupBy(*content_key).agg(
        F.min("source").alias("keeper"), count("*").alias("group_size")
    )
    duplicates = materialize_and_join(
        fingerprints, groups.filter(col("group_size") > 1), content_key
    )
    return duplicates.select("source", "keeper", "group_size", "line_count")


def source_health(shipped_lines: DataFrame) -> DataFrame:
    """Count redelivered rows, missing and null lines, out-of-order arrivals and timestamp regressions per file."""
    lines, metrics = materialize_with_metrics(
        with_parsed_fields(shipped_lines)
        .groupBy(*LINE_KEY, "received_at", "ts", isnull("line").alias("is_null"))
        .agg(count("*").alias("copies")),
        "line-health",
        last_line_no=F.max("line_no"),
    )
    windowed_lines = with_running_aggregates(
        lines,
        ["source"],
        ["line_no"],
        Chunking.covering(metrics["last_line_no"], CHUNK_LINES),
        previous_ts=last_before(col("ts")),
        later_received_at=min_after(col("received_at")),
    )
    return windowed_lines.groupBy("source").agg(
        count("*").alias("line_count"),
        (F.sum("copies") - count("*")).alias("resent_rows"),
        (F.max("line_no") - F.min("line_no") + 1 - count("*")).alias("missing_lines"),
        count_if("is_null").alias("null_lines"),
        count_if(col("received_at") > col("later_received_at")).alias(
            "overtaken_lines"
        ),
        count_if(col("ts") < col("previous_ts")).alias("clock_reversals"),
    )
