"""Compact a landing area of many small log files into a line table with a few large files."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, octet_length, size, when

from searchtrail.errors import DataQualityError
from searchtrail.sources.deliveries import current_files
from searchtrail.sources.tables import DELIVERIES
from searchtrail.sources.text_logs import file_lines, is_hidden, split_lines
from searchtrail.storage.reports import validate_output_path
from searchtrail.storage.scratch import materialize, scratch_scope
from searchtrail.storage.tables import replace_table


class CompactedFiles(NamedTuple):
    """The stored ``lines`` of all current files, and the ``manifest`` with one row per delivery."""

    lines: DataFrame
    manifest: DataFrame

    def reconcile(self) -> None:
        """Raise :class:`DataQualityError` if any source's stored line count differs from the manifest."""
        deltas = self.manifest.select("source", "line_count").union(
            self.lines.select("source", lit(-1))
        )
        mismatch = (
            deltas.groupBy("source")
            .agg(F.sum("line_count").alias("missing"))
            .filter("missing != 0")
            .first()
        )
        if mismatch:
            source, missing_count = mismatch
            raise DataQualityError(
                f"the stored lines of {source} differ from the manifest by {-missing_count}"
            )


def compact_files(deliveries: DataFrame, output: str) -> CompactedFiles:
    """Overwrite the ``lines`` and ``manifest`` tables under ``output`` and reconcile their line counts.

    The manifest assigns each delivery the first matching status among ``failed`` (no content),
    ``hidden``, ``superseded`` (a newer version of the file exists) and ``packed``.
    """
    spark = deliveries.sparkSession
    validate_output_path(spark, output)
    deliveries = DELIVERIES.check(deliveries)
    status = (
        when(isnull("byte_count"), "failed")
        .when(is_hidden("source"), "hidden")
        .when(isnull("line_count"), "superseded")
        .otherwise("packed")
    )
    with scratch_scope(spark):
        files = materialize(current_files(deliveries), "current-files")
        line_counts = files.select(
            "delivery_id",
            size(split_lines(col("content"))).cast("long").alias("line_count"),
        )
        manifest = (
            deliveries.select(
                "delivery_id",
                "source",
                octet_length("content").cast("long").alias("byte_count"),
            )
            .join(line_counts, "delivery_id", "left")
            .select(
                "delivery_id",
                "source",
                status.alias("status"),
                "byte_count",
                "line_count",
            )
            .fillna({"line_count": 0})
        )
        # Rebalance before splitting into lines to keep each file's lines together, which compresses best.
        lines = replace_table(
            file_lines(files.hint("rebalance")), f"{output}/lines", balanced=True
        )
        compacted = CompactedFiles(lines, replace_table(manifest, f"{output}/manifest"))
    compacted.reconcile()
    return compacted
