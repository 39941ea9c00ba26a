"""Build graph edges from event order. The edge count grows linearly with the size of the logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, nullif, struct

from searchtrail.operators.eventlog import SESSION_KEY, EventLog
from searchtrail.operators.ordered import last_before
from searchtrail.storage.scratch import materialize


def build_doc_transitions(log: EventLog) -> DataFrame:
    """Count transitions between consecutive opens in a session, as ``(from_doc, to_doc, steps)``.

    ``from_doc`` is null for the first open of a session and for consecutive opens of the same document.
    These rows are kept so that every opened document appears as a ``to_doc``.
    """
    return (
        log.scan_sessions(
            log.opens, ["line_no", "pos"], previous=last_before(col("doc_id"))
        )
        .groupBy(
            nullif("previous", "doc_id").alias("from_doc"),
            col("doc_id").alias("to_doc"),
        )
        .agg(count("*").alias("steps"))
    )


def reading_lists(log: EventLog) -> DataFrame:
    """Deduplicate opens per session and document, keeping the first ``line_no``, ``pos`` and ``event_date``."""
    first_opens = (
        log.opens.groupBy(*SESSION_KEY, "doc_id")
        .agg(F.min(struct("line_no", "pos", "event_date")).alias("first"))
        .select(*SESSION_KEY, "doc_id", "first.*")
    )
    return materialize(first_opens, "reading-lists")
