"""Analytics on the session logs of a document search service, built on PySpark."""

from searchtrail.errors import (
    DataQualityError,
    InvalidArgumentError,
    SchemaError,
    SearchTrailError,
)
from searchtrail.functions.tokens import TokenShapes
from searchtrail.operators.counts import count_targets
from searchtrail.operators.eventlog import EventLog
from searchtrail.operators.matching import daily_open_counts
from searchtrail.plans.daily_opens import run_daily_opens
from searchtrail.plans.event_count import run_event_count
from searchtrail.plans.ingest import IngestedLogs, ingest_lines
from searchtrail.plans.monthly import run_monthly_reports
from searchtrail.sources.targets import load_targets
from searchtrail.sources.text_logs import read_log_chunks, read_logs

__all__ = [
    "DataQualityError",
    "EventLog",
    "IngestedLogs",
    "InvalidArgumentError",
    "SchemaError",
    "SearchTrailError",
    "TokenShapes",
    "count_targets",
    "daily_open_counts",
    "ingest_lines",
    "load_targets",
    "read_log_chunks",
    "read_logs",
    "run_daily_opens",
    "run_event_count",
    "run_monthly_reports",
]
