"""Ingest raw lines into typed, date-partitioned tables so that downstream reports can skip parsing."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.types import StructType

from searchtrail.errors import InvalidArgumentError, require_one_of
from searchtrail.functions.tokens import STANDARD_SHAPES, normalize_query
from searchtrail.operators.blocks import (
    BLOCK_KEY,
    explode_packed_terms,
    explode_terms,
    packed,
)
from searchtrail.operators.counts import count_mentions, fill_missing_counts
from searchtrail.operators.joins import materialize_and_join
from searchtrail.operators.quality import validate_blocks
from searchtrail.sources.tables import LINES
from searchtrail.storage.paths import StoragePath, escape_glob
from searchtrail.storage.reports import validate_output_path
from searchtrail.storage.scratch import materialize, scratch_scope
from searchtrail.storage.tables import append_missing, read_table, replace_table
from searchtrail.tuning import small_tasks
from searchtrail.vocabulary import DOCUMENT_EVENTS

# An empty partitioned table has no data files, so its schema cannot be inferred on read.
_SCHEMAS = {
    "blocks": "source string, block_no bigint, session_no bigint, first_line_no bigint, event string, "
    "ts timestamp_ntz, search_id string, query_text string, event_date date",
    "mentions": "source string, event string, ts timestamp_ntz, event_date date, search_id string, doc_id string",
}
_MENTION_KEY = ("source", "event", "ts", "search_id", "doc_id")


@dataclass(frozen=True)
class IngestedLogs:
    """The tables stored under ``root``. ``blocks`` and ``mentions`` are partitioned by ``event_date``."""

    root: str
    blocks: DataFrame
    mentions: DataFrame
    quarantine: DataFrame

    def __iter__(self) -> Iterator[DataFrame]:
        return iter((self.blocks, self.mentions, self.quarantine))

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "IngestedLogs":
        """Load the tables that :func:`ingest_lines` wrote to ``root``. Both reports accept them instead of raw logs."""
        for name in (*_SCHEMAS, "quarantine"):
            if not StoragePath(spark, f"{root}/{name}").exists():
                raise InvalidArgumentError(f"there is no table {name} below {root}")
        blocks, mentions = (
            spark.read.schema(ddl)
            .parquet(escape_glob(f"{root}/{name}"))
            .to(StructType.fromDDL(ddl))
            for name, ddl in _SCHEMAS.items()
        )
        return cls(root, blocks, mentions, read_table(spark, f"{root}/quarantine"))

    def between(
        self, start_date: date = date.min, end_date: date = date.max
    ) -> "IngestedLogs":
        """Filter the blocks and mentions to an inclusive date range. Partitions outside the range are pruned."""
        in_range = col("event_date").between(
            start_date.isoformat(), end_date.isoformat()
        )
        return replace(
            self,
            blocks=self.blocks.filter(in_range),
            mentions=self.mentions.filter(in_range),
        )

    def mentions_of(self, events: Sequence[str]) -> DataFrame:
        """Return the mentions of ``events``. ``CARD_END`` is rejected because card tails are not stored separately."""
        for event in events:
            require_one_of(event, DOCUMENT_EVENTS, "stored event")
        return self.mentions.filter(col("event").isin(*events))

    def count_targets(self, targets: DataFrame, events: Sequence[str]) -> DataFrame:
        """Return ``(event, doc_id, mention_count)`` for each event and target.

        Targets must be document ids, because no other tokens are stored.
        """
        if invalid_target := targets.filter(
            ~col("doc_id").rlike(rf"\A(?:{STANDARD_SHAPES.document})\z")
        ).first():
            raise InvalidArgumentError(
                f"{invalid_target.doc_id!r} is no document, and can be counted in raw logs only"
            )
        target_mentions = materialize_and_join(
            self.mentions_of(events), targets, ["doc_id"], "left_semi"
        )
        return fill_missing_counts(count_mentions(target_mentions), targets, events)

    def summary(self) -> DataFrame:
        """Count the stored blocks, distinct sources, mentions and distinct documents per date and event."""
        group_keys = ["event_date", "event"]
        block_counts = self.blocks.groupBy(*group_keys).agg(
            count("*").alias("block_count"),
            count_distinct("source").alias("source_count"),
        )
        mention_counts = self.mentions.groupBy(*group_keys).agg(
            count("*").alias("mention_count"),
            count_distinct("doc_id").alias("doc_count"),
        )
        with small_tasks(self.blocks.sparkSession):
            return materialize(
                block_counts.join(mention_counts, group_keys, "left").fillna(0),
                "summary",
            )


def ingest_lines(lines: DataFrame, output: str, on_error: str = "skip") -> IngestedLogs:
    """Write the ``blocks``, ``mentions`` and ``quarantine`` tables under ``output``.

    Each table is fully overwritten, so the job is idempotent and can be rerun after a failure at any
    point. With ``on_error="fail"``, nothing is written if any block is rejected.
    """
    spark = lines.sparkSession
    validate_output_path(spark, output)
    with scratch_scope(spark):
        blocks, mention_lists, quarantine = _parse_tables(lines, on_error)
        # Shuffle the mentions by date as packed lists, and explode them into rows only in the write stage.
        mentions = explode_packed_terms(
            packed(mention_lists).hint("rebalance", "event_date")
        )
        with small_tasks(spark):
            return IngestedLogs(
                output,
                replace_table(blocks, f"{output}/blocks", "event_date"),
                replace_table(
                    mentions, f"{output}/mentions", "event_date", balanced=True
                ),
                replace_table(quarantine, f"{output}/quarantine"),
            )


def append_lines(lines: DataFrame, output: str, on_error: str = "skip") -> IngestedLogs:
    """Append whole, finalized files to the tables under ``output`` without reparsing historical data.

    Missing tables are created. Existing rows are skipped, so duplicate deliveries and retries are safe. This
    deduplication reads the keys of the affected date partitions and of the quarantine table. Rows are never
    deleted; use :mod:`searchtrail.plans.refresh` for files that may still change.
    """
    spark = lines.sparkSession
    validate_output_path(spark, output)
    with scratch_scope(spark):
        blocks, mention_lists, quarantine = _parse_tables(lines, on_error)
        append_missing(blocks, f"{output}/blocks", BLOCK_KEY, "event_date")
        append_missing(
            explode_terms(mention_lists),
            f"{output}/mentions",
            _MENTION_KEY,
            "event_date",
        )
        append_missing(quarantine, f"{output}/quarantine", [*BLOCK_KEY, "part_line_no"])
    return IngestedLogs.load(spark, output)


def _parse_tables(
    lines: DataFrame, on_error: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the ``blocks`` rows, the unexploded ``mentions`` lists and the ``quarantine`` rows."""
    validated = validate_blocks(LINES.check(lines), on_error, events=DOCUMENT_EVENTS)
    blocks = validated.complete.select(
        *BLOCK_KEY,
        "session_no",
        "first_line_no",
        "event",
        "ts",
        "search_id",
        normalize_query(col("raw_query")).alias("query_text"),
        "event_date",
    )
    return blocks, validated.log.mention_lists(), validated.rejected_parts
