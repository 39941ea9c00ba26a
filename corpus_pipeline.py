"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, pseudonymisation, tokenisation.

Each stage consumes the previous stage's output, and all but the last return the ``documents`` schema.
Extra input columns are dropped, and every stage returns an empty DataFrame for empty input.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from searchtrail.llm.bpe import encode_texts
from searchtrail.llm.decontamination import drop_contaminated
from searchtrail.llm.jaccard_join import drop_near_duplicates
from searchtrail.llm.pii import replace_pii
from searchtrail.llm.quality import TextClassifier, drop_low_quality
from searchtrail.llm.queries import (
    load_default_vocabulary,
    document_site_columns,
    get_pii_key,
)
from searchtrail.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from searchtrail.storage.scratch import materialize_with_cleanup, release


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, null and blank texts using a classifier trained on the labels in ``sf_dir``."""
    classifier = TextClassifier.fit(
        DOCUMENTS.load(spark, sf_dir), LABELS.load(spark, sf_dir)
    )
    return drop_low_quality(DOCUMENTS.check(docs), classifier, *document_site_columns())


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per group of exact or near duplicates. Texts without words are all kept."""
    return drop_near_duplicates(DOCUMENTS.check(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(DOCUMENTS.check(docs), BENCHMARK.load(spark, sf_dir))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for modified texts. No rows are dropped."""
    pseudonymised = replace_pii(
        DOCUMENTS.check(docs), get_pii_key(spark), count_as="n_replaced"
    )
    n_chars = when(col("n_replaced") > 0, length("text").cast("long")).otherwise(
        col("n_chars")
    )
    return DOCUMENTS.check(pseudonymised.withColumn("n_chars", n_chars))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each text, returning ``doc_id``, ``token_ids``, ``n_tokens`` and the SHA-256 of the decoded bytes.

    A null text produces no tokens.
    """
    return encode_texts(docs, load_default_vocabulary(spark), round_trip=True).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", pseudonymise),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared scratch directory, after which its input and
    intermediate tables are deleted.
    """
    docs = DOCUMENTS.load(spark, sf_dir)
    for name, stage in STAGES:
        result = materialize_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir), name
        )
        release(docs)
        docs = result
    return docs
