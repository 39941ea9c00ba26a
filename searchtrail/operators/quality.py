"""Data quality checks that keep malformed events out of the reports."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count_if, isnull, lit, when

from searchtrail.errors import DataQualityError, require_one_of
from searchtrail.operators.blocks import BLOCK_KEY, parse_blocks
from searchtrail.operators.eventlog import EventLog
from searchtrail.storage.scratch import materialize
from searchtrail.vocabulary import DOCUMENT_EVENTS

ERROR_MODES = ("skip", "fail")


class ValidatedLog(NamedTuple):
    """A parsed log with its blocks split into ``complete`` blocks and ``rejects``.

    ``rejected_parts`` is the storage format of the rejects: each block, however long, is split into rows
    of bounded size, each holding the ``raw_lines`` that start at its ``part_line_no``.
    """

    log: EventLog
    complete: DataFrame
    rejects: DataFrame
    rejected_parts: DataFrame


def validate_blocks(
    lines: DataFrame, on_error: str = "skip", **parse_options
) -> ValidatedLog:
    """Parse the lines and separate out the invalid blocks, with their rejection reason and raw text.

    The reason is the first match among ``orphan`` (text before a file's first marker),
    ``bad_timestamp``, ``missing_date`` and ``missing_id``. With ``on_error="fail"``, any rejected block
    raises :class:`DataQualityError`. See :class:`ParseOptions` for the supported ``parse_options``.
    """
    require_one_of(on_error, ERROR_MODES, "error mode")
    parsed = parse_blocks(lines, keep_text=True, **parse_options)
    is_orphan = isnull("event") & col("has_tokens")
    is_incomplete = col("event").isin(*DOCUMENT_EVENTS) & ~col("complete")
    reason = (
        when(is_orphan, "orphan")
        .when(col("bad_ts"), "bad_timestamp")
        .when(isnull("ts"), "missing_date")
        .otherwise("missing_id")
    )
    is_rejected = is_orphan | is_incomplete
    reject_cols = [*BLOCK_KEY, "event", reason.alias("reason"), "first_line_no"]
    rejects = parsed.whole_blocks(is_rejected).select(
        *reject_cols, array_join("raw_lines", "\n").alias("raw_text")
    )
    rejected_parts = parsed.parts.filter(is_rejected).select(
        *reject_cols, "part_line_no", "raw_lines"
    )
    if on_error == "fail" and (reject := rejected_parts.drop("raw_lines").first()):
        raise DataQualityError(
            f"{reject.reason} in {reject.source} at line {reject.first_line_no}"
        )
    log = EventLog(parsed)
    return ValidatedLog(
        log, log.blocks_of().filter("complete"), rejects, rejected_parts
    )


def event_presence(log: EventLog, required: Sequence[str] = ()) -> DataFrame:
    """Return the block, complete block and mention counts per event type, with a ``present`` flag.

    Raises :class:`DataQualityError` if any of the ``required`` events has no mentions.
    """
    for event in required:
        require_one_of(event, DOCUMENT_EVENTS, "event")
    block_counts = (
        log.blocks_of()
        .groupBy("event")
        .agg(
            F.count("*").alias("block_count"),
            count_if("complete").alias("complete_count"),
        )
    )
    mention_counts = (
        log.mentions().groupBy("event").agg(F.count("*").alias("mention_count"))
    )
    presence = (
        block_counts.sparkSession.tvf.explode(lit(list(DOCUMENT_EVENTS)))
        .toDF("event")
        .join(block_counts, "event", "left")
        .join(mention_counts, "event", "left")
        .fillna(0)
        .withColumn("present", col("mention_count") > 0)
    )
    if required:
        presence = materialize(presence, "presence")
        require_mentions(
            {
                row.event: row.mention_count
                for row in presence.collect()
                if row.event in required
            }
        )
    return presence


def require_mentions(mention_counts: dict[str, int | None]) -> None:
    """Raise :class:`DataQualityError` listing the events that have no mentions, if there are any."""
    missing_events = sorted(
        event for event, count in mention_counts.items() if not count
    )
    if missing_events:
        raise DataQualityError(
            f"the logs hold no mentions of {', '.join(missing_events)}"
        )
