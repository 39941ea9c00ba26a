"""Entry point that runs target resolution on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from searchtrail.sources.tables import COUNT_REQUESTS, TARGET_FILES
from searchtrail.sources.targets import resolve_request_targets


def target_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's cleaned targets, resolved from a file, a comma-separated list or a single id."""
    requests = COUNT_REQUESTS.load(spark, data_dir).select("request_id", "target_arg")
    return resolve_request_targets(requests, TARGET_FILES.load(spark, data_dir))
