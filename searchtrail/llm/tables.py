"""Schemas of the corpus tables in a data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from searchtrail.errors import SchemaError
from searchtrail.sources.tables import InputTable


@dataclass(frozen=True)
class CorpusTable(InputTable):
    """Corpora come from many tools, so columns are cast to their declared types and ``optional`` ones may be absent."""

    optional: tuple[str, ...] = ()

    def check(self, df: DataFrame) -> DataFrame:
        input_columns = df.columns
        if missing := [
            name
            for name in self.columns
            if name not in (*input_columns, *self.optional)
        ]:
            raise SchemaError(f"{self.name} lacks {', '.join(missing)}")
        exprs = {
            name: col(name) if name in input_columns else lit(None)
            for name in self.columns
        }
        return df.select(
            *(
                exprs[name].cast(data_type).alias(name)
                for name, data_type in self.columns.items()
            )
        )


DOCUMENTS = CorpusTable(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    optional=("lang", "source", "n_chars"),
)
LABELS = CorpusTable("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
BENCHMARK = CorpusTable("benchmark", {"item_id": "bigint", "text": "string"})
PAGES = CorpusTable("pages", {"page_id": "bigint", "url": "string", "html": "string"})
EMBEDDINGS = CorpusTable(
    "embeddings", {"vec_id": "bigint", "embedding": "array<double>"}
)
