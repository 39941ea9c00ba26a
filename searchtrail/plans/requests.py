"""Process a queue of event count requests in a single pass over the logs."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from searchtrail.operators.counts import count_mentions, find_target_mentions
from searchtrail.operators.joins import materialize_and_join
from searchtrail.sources.targets import resolve_request_targets
from searchtrail.storage.reports import validate_output_path
from searchtrail.storage.scratch import materialize
from searchtrail.storage.tables import replace_table
from searchtrail.vocabulary import EVENT_WORDS


class RequestResults(NamedTuple):
    """Output tables: ``counts`` per valid request and target, and ``invalid`` requests with a rejection reason."""

    counts: DataFrame
    invalid: DataFrame


def process_requests(
    requests: DataFrame, target_files: DataFrame, lines: DataFrame, output: str
) -> RequestResults:
    """Write the ``counts`` and ``invalid`` tables under ``output``.

    A request is rejected as ``unknown_event`` if its ``event_name`` does not exactly match one of
    ``EVENT_WORDS``, or as ``no_targets`` if its target argument resolves to no targets.
    """
    validate_output_path(requests.sparkSession, output)
    is_known_event = coalesce(col("event_name").isin(*EVENT_WORDS), lit(False))
    known_event_requests = requests.filter(is_known_event).select(
        "request_id", col("event_name").alias("event"), "target_arg"
    )
    request_targets = materialize(
        resolve_request_targets(known_event_requests, target_files), "asked"
    )
    invalid = requests.join(
        request_targets.select("request_id").distinct(), "request_id", "left_anti"
    ).withColumn(
        "reason", when(is_known_event, "no_targets").otherwise("unknown_event")
    )
    totals = count_mentions(
        find_target_mentions(
            lines, request_targets.select("doc_id").distinct(), EVENT_WORDS
        )
    )
    counts = materialize_and_join(
        request_targets, totals, ["event", "doc_id"], "left"
    ).select(
        "request_id",
        "event",
        "doc_id",
        zeroifnull("mention_count").alias("mention_count"),
    )
    return RequestResults(
        replace_table(counts, f"{output}/counts"),
        replace_table(invalid, f"{output}/invalid"),
    )
