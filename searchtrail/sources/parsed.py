"""Load a data directory's line table as an event log, parsing only what an analysis needs."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from searchtrail.operators.eventlog import EventLog
from searchtrail.sources.tables import LINES
from searchtrail.vocabulary import DOCUMENT_EVENTS


def load_log(
    spark: SparkSession,
    data_dir: str,
    events: Sequence[str] = DOCUMENT_EVENTS,
    documents_of: Sequence[str] = DOCUMENT_EVENTS,
) -> EventLog:
    """Parse the blocks for ``events``, extracting documents only for event types also in ``documents_of``."""
    return EventLog.parse(
        LINES.load(spark, data_dir), events=events, terms_of=documents_of
    )
