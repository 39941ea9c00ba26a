import pytest

from searchtrail import SchemaError
from searchtrail.llm.tables import DOCUMENTS


def test_documents_check_casts_types_adds_optional_columns_and_requires_text(spark):
    assert (
        dict(
            DOCUMENTS.check(
                spark.sql("SELECT 1 AS doc_id, NULL AS text, 2 AS other")
            ).dtypes
        )
        == DOCUMENTS.columns
    )
    with pytest.raises(SchemaError, match="lacks text"):
        DOCUMENTS.check(spark.sql("SELECT 1 AS doc_id"))
