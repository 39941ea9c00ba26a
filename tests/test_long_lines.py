"""Tests that row size stays bounded when parsing lines that are tens of kilobytes long."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, octet_length

from searchtrail import daily_open_counts, read_log_chunks
from searchtrail.operators.chunks import CHUNK_BYTES, to_chunks
from tests.support import line_table, write_folder

NUM_SEARCHES = 1_500
LONG_QUERY = "{" + "word " * 4_000 + "}"
LONG_RESULTS = " ".join(f"LAW_{i}" for i in range(2_400))


@pytest.mark.parametrize(
    "bulk, as_file",
    [(LONG_QUERY, False), (LONG_RESULTS, True)],
    ids=["query", "results"],
)
def test_source_with_long_lines_is_chunked_by_byte_size(spark, tmp_path, bulk, as_file):
    searches = (
        f"QS 01.03.2024_10:00:00 {bulk}\n{1000 + n} ACC_1\n"
        for n in range(NUM_SEARCHES)
    )
    opens = (
        f"DOC_OPEN 01.03.2024_11:00:00 {1000 + n} ACC_1\n" for n in range(NUM_SEARCHES)
    )
    files = {"gateway.log": "".join([*searches, *opens])}
    chunks_df = (
        read_log_chunks(spark, write_folder(tmp_path, files))
        if as_file
        else to_chunks(line_table(spark, files))
    )
    assert (
        chunks_df.agg(F.max(octet_length(array_join("members.line", "")))).first()[0]
        <= 2 * CHUNK_BYTES
    )
    assert daily_open_counts(chunks_df).count() == NUM_SEARCHES
