"""Log input resolution shared by the report jobs."""

from pyspark.sql import DataFrame, SparkSession

from searchtrail.errors import InvalidArgumentError
from searchtrail.functions.tokens import STANDARD_SHAPES, TokenShapes
from searchtrail.plans.ingest import IngestedLogs
from searchtrail.sources.tables import LINES
from searchtrail.sources.text_logs import resolve_log_path, read_log_chunks
from searchtrail.storage.reports import validate_output_path

LogArgument = str | DataFrame | IngestedLogs


def resolve_logs(
    spark: SparkSession, logs: LogArgument, output: str, scope: str, shapes: TokenShapes
) -> DataFrame | IngestedLogs:
    """Resolve the input logs, checking that they support the scope and patterns and ``output`` is safe to overwrite."""
    if isinstance(logs, IngestedLogs):
        if (scope, shapes) != ("block", STANDARD_SHAPES):
            raise InvalidArgumentError(
                "ingested tables were parsed in block scope with the standard patterns"
            )
        validate_output_path(spark, output, logs.root)
        return logs
    if isinstance(logs, DataFrame):
        validate_output_path(spark, output)
        return LINES.check(logs)
    resolve_log_path(spark, logs)
    validate_output_path(spark, output, logs)
    return read_log_chunks(spark, logs)
