"""Helpers for the deliveries table, where each row is a whole log file and files may be redelivered."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, max_by, struct

from searchtrail.sources.text_logs import is_hidden


def file_version() -> Column:
    """Return the sort key for a file's deliveries: modification time, with delivery id as the tiebreaker."""
    return struct("modified_at", "delivery_id")


def current_files(deliveries: DataFrame) -> DataFrame:
    """Return the latest successful delivery of each non-hidden file. Failed transfers (null content) are ignored."""
    latest_delivery = max_by(
        struct("delivery_id", "modified_at", "content"), file_version()
    )
    return (
        deliveries.filter(isnotnull("content") & ~is_hidden("source"))
        .groupBy("source")
        .agg(latest_delivery.alias("newest"))
        .select("source", "newest.*")
    )
