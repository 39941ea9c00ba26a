"""Schemas and readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from searchtrail.errors import InvalidArgumentError, SchemaError
from searchtrail.storage.paths import StoragePath, escape_glob

# Maximum input size per micro-batch when a stream processes a backlog.
BATCH_BYTES = 64 * 1024**3
# By default Spark skips files more than a week older than the newest one, but late files must be processed.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class InputTable:
    """The name and declared schema of an input table."""

    name: str
    columns: dict[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from a data directory."""
        return self.read(spark, self.path(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table from a Parquet file or directory."""
        return self.check(spark.read.parquet(self._pattern(spark, path)))

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a Parquet file or directory as a stream with the declared schema."""
        rate_limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": BATCH_BYTES}
        )
        # The file source requires a directory or a glob, so wrap the name in a glob to support single files too.
        parent_dir, separator, name = self._pattern(spark, path).rpartition("/")
        reader = spark.readStream.schema(self.schema).options(
            maxFileAge=_MAX_FILE_AGE, **rate_limit
        )
        return reader.parquet(f"{parent_dir}{separator}{{{name}}}")

    def check(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df``. Raises :class:`SchemaError` if any is missing or has the wrong type."""
        actual_types = dict(df.dtypes)
        errors = [
            f"{column} must be {dtype} but is {actual_types.get(column, 'missing')}"
            for column, dtype in self.columns.items()
            if actual_types.get(column) != dtype
        ]
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")
        return df.select(*self.columns)

    def _pattern(self, spark: SparkSession, path: str) -> str:
        if not StoragePath(spark, path).exists():
            raise InvalidArgumentError(f"there is no table {self.name} at {path}")
        return escape_glob(path.rstrip("/"))


# The subset of SHIPPED_LINES columns required for parsing.
LINES = InputTable(
    "log_lines", {"source": "string", "line_no": "bigint", "line": "string"}
)
SHIPPED_LINES = InputTable(
    "log_lines", {**LINES.columns, "received_at": "timestamp_ntz"}
)
DELIVERIES = InputTable(
    "log_files",
    {
        "delivery_id": "bigint",
        "source": "string",
        "modified_at": "timestamp_ntz",
        "content": "binary",
    },
)
WATCH_LIST = InputTable("watch_list", {"entry": "string"})
TARGET_FILES = InputTable("target_files", {"file_name": "string", "entry": "string"})
COUNT_REQUESTS = InputTable(
    "count_requests",
    {"request_id": "bigint", "event_name": "string", "target_arg": "string"},
)
