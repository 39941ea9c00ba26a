"""Helpers for building small inputs and comparing results."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from searchtrail.plain_sql import with_shared_ctes

ARROW_SCHEMAS = {
    "log_lines": pa.schema(
        {
            "source": pa.string(),
            "line_no": pa.int64(),
            "line": pa.string(),
            "received_at": pa.timestamp("us"),
        }
    ),
    "log_files": pa.schema(
        {
            "delivery_id": pa.int64(),
            "source": pa.string(),
            "modified_at": pa.timestamp("us"),
            "content": pa.binary(),
        }
    ),
    "watch_list": pa.schema({"entry": pa.string()}),
    "target_files": pa.schema({"file_name": pa.string(), "entry": pa.string()}),
    "count_requests": pa.schema(
        {"request_id": pa.int64(), "event_name": pa.string(), "target_arg": pa.string()}
    ),
}


def write_rows(path, table_name, rows):
    """Write tuples to a single Parquet file using the schema of the named input table."""
    schema = ARROW_SCHEMAS[table_name]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_data_dir(data_dir, **tables):
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table_name in ARROW_SCHEMAS:
        write_rows(
            Path(data_dir) / f"{table_name}.parquet",
            table_name,
            tables.get(table_name, ()),
        )
    return str(data_dir)


def write_folder(output_dir, files):
    """Write files from a mapping of relative paths to text or bytes, and return the directory path."""
    for name, content in files.items():
        path = Path(output_dir) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(output_dir)


def build_line_rows(files):
    """Build ``(source, line_no, line)`` tuples from a mapping of file names to text."""
    return [
        (source, line_no, line)
        for source, text in files.items()
        for line_no, line in enumerate(text.splitlines(), 1)
    ]


def line_table(spark, files):
    schema = ARROW_SCHEMAS["log_lines"].remove(3)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in build_line_rows(files)], schema
        )
    )


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for table_name in ARROW_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def select(query, data_dir):
    """Run a query in DuckDB against the shared plain SQL CTEs and return the sorted rows."""
    return tuples(run_sql(with_shared_ctes(query), data_dir))


@contextmanager
def session_settings(spark, settings):
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in reversed(previous_settings.items()):
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(func, items):
    """Map each item to a future of ``func(item)``. Small jobs mostly wait on query planning, so run them concurrently."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {item: pool.submit(func, item) for item in items}


def tuples(result):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, with nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected):
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        tuples(_cast_timestamps_to_numbers(actual)),
        tuples(_cast_timestamps_to_numbers(expected)),
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )


def read_report_lines(report_dir):
    """Return the lines of each part file in a text report, ordered by file name."""
    return [
        part.read_text(encoding="utf-8").splitlines()
        for part in sorted(Path(report_dir).glob("part-*"))
    ]


def _cast_timestamps_to_numbers(table):
    """Cast timestamps to int64, since a sliding window may start before year 1, which Python's datetime cannot represent."""
    fields = [
        field.with_type(pa.int64()) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _get_column_types(table):
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]
