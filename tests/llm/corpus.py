"""Helpers for building small test corpora. All text in these tests is synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from searchtrail.plain_sql import table_statement

_SYLLABLES = "ba ke lo mi nu ra se ti vo zu dal fen gor hup".split()


def words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(num_words, seed):
    """Generate sentences of random synthetic words."""
    tokens = words(num_words, seed)
    return " ".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def table(spark, rows, ddl, clashing=()):
    """Create a DataFrame from tuples, adding a string column per ``clashing`` name to test name collisions."""
    schema = to_arrow_schema(
        StructType.fromDDL(", ".join([ddl, *(f"`{name}` string" for name in clashing)]))
    )
    records = [dict(zip(schema.names, (*row, *clashing))) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def create_texts_df(spark, texts, clashing=()):
    """Create a DataFrame from ``(doc_id, text)`` pairs or plain texts, which get sequential IDs from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, rows, "doc_id long, text string", clashing)


def read_records(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_reference_sql(query_name, data_dir, table_name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(table_statement(f"llm/{query_name}")).to_arrow_table()
