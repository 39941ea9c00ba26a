"""Extract the main text of web pages by diffing each page against its nearest neighbour on the same host.

Pages with similar URL paths share a template. Within each host, pages are sorted by path, and each is
paired with the adjacent page that has the longer common path prefix. Their text lines are aligned by
longest common subsequence (LCS), and the shared lines are removed.

Explicit markup corrects the two failure modes of diffing. Marked-up boilerplate is removed even if it varies
between pages, as ads and comments do. Marked-up article prose is kept even if the neighbour repeats it.
A neighbour is treated as a near-duplicate if the diff would leave almost no text, or if it is the only
neighbour that shares the page's longest line. In that case the other neighbour is used instead.

Null or empty pages produce empty text. A page with no host, or the only page on its host, is cleaned using
markup alone. Pages are never truncated. Each input row produces one output row; duplicate rows get the same
text and are not diffed against each other. Only ``page_id``, ``url`` and ``html`` are read.
"""

from collections.abc import Iterator, Sequence
from math import isqrt
from os.path import commonprefix

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lag,
    lead,
    length,
    lit,
    size,
    spark_partition_id,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_digest

from searchtrail.llm.html_lines import page_lines
from searchtrail.llm.tasks import batch_column, text_or_empty
from searchtrail.llm.urls import url_host, url_path
from searchtrail.operators.joins import skew_join
from searchtrail.storage.scratch import materialize, release
from searchtrail.tuning import eager_shuffle_cleanup

# A neighbour is a near-duplicate if removing the shared lines would leave less than this fraction of the text.
NEAR_DUPLICATE_DIFF_RATIO = 0.02


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url``, ``text`` (one line per block), ``n_chars`` and ``n_shared_lines`` removed.

    Only line hashes are sorted and compared. The HTML is shuffled at most once, to join with the deletions.
    """
    spark = pages.sparkSession
    version = xxhash64("page_id", coalesce("url", lit("")), "html").alias("version")
    keyed = pages.select("page_id", "url", text_or_empty("html"), version).withColumn(
        "host", url_host(col("url"))
    )
    outline = batch_column(
        spark,
        _build_outlines,
        "struct<hashes: binary, open: array<int>, fixed: long>",
        "html",
    )
    outlines = keyed.filter("host != ''").select(
        "host", url_path(col("url")).cast("binary"), "version", outline
    )
    with eager_shuffle_cleanup(spark):
        materialized = materialize(
            outlines.toDF("host", "path", "version", "outline"), "outlines"
        )
        partitioned = _range_partition_by_url(materialized)
        release(materialized)
        shared_lines = batch_column(
            spark, _find_shared_lines, "array<int>", "page", "before", "after"
        ).alias("deleted")
        diffs = materialize(
            _with_neighbours(partitioned).select("host", "page.version", shared_lines),
            "shared-lines",
        )
        release(partitioned)
        deletions = materialize(diffs.filter("size(deleted) > 0"), "deletions")
    joined = skew_join(keyed, deletions, ["host", "version"], "left")
    return joined.withColumn(
        "text", batch_column(spark, _build_main_texts, "string", "html", "deleted")
    ).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        size(coalesce("deleted", array())).alias("n_shared_lines"),
    )


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence, in ascending order.

    Uses the bit-parallel algorithm (Hyyrö, 2004), which stores each row of the DP table as one integer.
    Backtracking recomputes rows from checkpoints about sqrt(n) rows apart, keeping memory low for long pages.
    """
    common = set(left) & set(right)
    positions = [position for position, line in enumerate(left) if line in common]
    columns = np.array([left[position] for position in positions])
    right = [line for line in right if line in common]
    full_mask = (1 << len(columns)) - 1
    block_size = max(isqrt(len(right)), 256)

    def compute_rows(row: int, start: int) -> list[int]:
        rows = []
        for line in right[start : start + block_size]:
            matched = row & int.from_bytes(
                np.packbits(columns == line, bitorder="little"), "little"
            )
            rows.append(row := ((row + matched) | (row - matched)) & full_mask)
        return rows

    checkpoints = {0: full_mask}
    for start in range(block_size, len(right), block_size):
        checkpoints[start] = compute_rows(
            checkpoints[start - block_size], start - block_size
        )[-1]
    lcs_indices, remaining_mask = [], full_mask
    for start, checkpoint in reversed(checkpoints.items()):
        rows = [checkpoint, *compute_rows(checkpoint, start)]
        for row, prev_row in zip(rows[:0:-1], rows[-2::-1]):
            # A zero bit marks a column where the LCS length increases.
            if (increments := ~row & remaining_mask).bit_count() > (
                ~prev_row & remaining_mask
            ).bit_count():
                lcs_indices.append(positions[increments.bit_length() - 1])
                remaining_mask = (1 << increments.bit_length() - 1) - 1
    return lcs_indices[::-1]


def _range_partition_by_url(outlines: DataFrame) -> DataFrame:
    """Deduplicate pages, range-partition them by URL and materialize them. A large host spans many partitions."""
    partitioned = outlines.dropDuplicates(["host", "version"]).repartitionByRange(
        "host", "path", "version"
    )
    page = struct("path", "version", "outline").alias("page")
    return materialize(
        partitioned.select("host", page, spark_partition_id().alias("range")),
        "url-order",
    )


def _with_neighbours(partitioned: DataFrame) -> DataFrame:
    """Add the same-host pages ``before`` and ``after`` each ``page``. Only boundary rows need another partition."""
    range_window = Window.partitionBy("host").orderBy("range")
    boundary_pages = (
        partitioned.groupBy("host", "range")
        .agg(F.min("page").alias("first"), F.max("page").alias("last"))
        .select(
            "host",
            "range",
            array(
                lag("last").over(range_window), lead("first").over(range_window)
            ).alias("pages"),
        )
        .select(
            "host",
            explode(array_compact("pages")).alias("page"),
            "range",
            lit(False).alias("is_own"),
        )
    )
    url_window = Window.partitionBy("host", "range").orderBy(
        "page.path", "page.version"
    )
    return (
        partitioned.withColumn("is_own", lit(True))
        .union(boundary_pages)
        .withColumns(
            {
                "before": lag("page").over(url_window),
                "after": lead("page").over(url_window),
            }
        )
        .filter("is_own")
    )


def _build_outlines(pages: list[str]) -> Iterator[dict]:
    """Yield each page's line ``hashes``, removable line lengths (``open``) and protected content length (``fixed``)."""
    for lines in map(page_lines, pages):
        yield {
            "hashes": b"".join(xxh3_64_digest(line.text.encode()) for line in lines),
            "open": [
                0 if line.is_furniture or line.is_content else len(line.text)
                for line in lines
            ],
            "fixed": sum(len(line.text) for line in lines if line.is_content),
        }


def _find_shared_lines(
    pages: list[dict], befores: list[dict | None], afters: list[dict | None]
) -> Iterator[list[int]]:
    """Yield the indices of the removable lines each page shares with its nearest non-duplicate neighbour."""
    for page, *adjacent in zip(pages, befores, afters):
        lengths = page["outline"]["open"]
        max_removed_chars = (1 - NEAR_DUPLICATE_DIFF_RATIO) * (
            sum(lengths) + page["outline"]["fixed"]
        )
        neighbours = sorted(
            filter(None, adjacent),
            key=lambda other: -len(commonprefix([page["path"], other["path"]])),
        )
        alignments = (
            longest_common_subsequence(_line_hashes(page), _line_hashes(other))
            for other in neighbours
        )
        valid_alignments = (
            indices
            for indices in alignments
            if sum(lengths[i] for i in indices) <= max_removed_chars
        )
        longest_index = max(range(len(lengths)), key=lengths.__getitem__, default=None)
        shared_indices = min(
            valid_alignments, key=lambda indices: longest_index in indices, default=[]
        )
        yield [i for i in shared_indices if lengths[i]]


def _line_hashes(page: dict) -> list[int]:
    return np.frombuffer(page["outline"]["hashes"], np.int64).tolist()


def _build_main_texts(
    pages: list[str], deletions: list[list[int] | None]
) -> Iterator[str]:
    for page, deleted in zip(pages, deletions):
        deleted = set(deleted or ())
        lines = enumerate(page_lines(page))
        yield "\n".join(
            line.text for i, line in lines if not line.is_furniture and i not in deleted
        )
