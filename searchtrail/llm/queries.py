"""Jobs that run the corpus operators on the tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, regexp_extract, sha2, size, when

from searchtrail.errors import InvalidArgumentError
from searchtrail.llm.bpe import Vocabulary, encode_texts
from searchtrail.llm.decontamination import find_contamination
from searchtrail.llm.jaccard_join import JaccardJoin
from searchtrail.llm.licenses import scan_licenses
from searchtrail.llm.page_diff import extract_main_text
from searchtrail.llm.pii import replace_pii
from searchtrail.llm.pivot_search import PivotIndex, quantise
from searchtrail.llm.quality import TextClassifier, score_quality
from searchtrail.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from searchtrail.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from searchtrail.llm.urls import url_host, url_path

QUERY_ID_STEP = 50
NUM_NEIGHBOURS = 5
QUANTISATION_SCALE = 256
TOXICITY_THRESHOLD = 0.7
RANK_FILE = "byte_bpe_50k.tiktoken"
PII_KEY_SETTING = "spark.searchtrail.pii.secret"
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    return extract_main_text(PAGES.load(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag."""
    docs = DOCUMENTS.load(spark, data_dir)
    return score_quality(
        docs,
        TextClassifier.fit(docs, LABELS.load(spark, data_dir)),
        *document_site_columns(),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth id by quantised inner product, excluding self-matches."""
    embeddings = EMBEDDINGS.load(spark, data_dir)
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), QUANTISATION_SCALE).alias("vector")
    )
    return PivotIndex.build(vectors).search(
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), NUM_NEIGHBOURS
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest document id in its connected component of near duplicates."""
    return JaccardJoin.prepare(DOCUMENTS.load(spark, data_dir)).components()


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all (document, benchmark item) pairs where the document contains the item."""
    return find_contamination(
        DOCUMENTS.load(spark, data_dir), BENCHMARK.load(spark, data_dir)
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the number of replacements."""
    return replace_pii(
        DOCUMENTS.load(spark, data_dir).select("doc_id", "text"),
        get_pii_key(spark),
        count_as="n_replaced",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    return encode_texts(
        DOCUMENTS.load(spark, data_dir), load_default_vocabulary(spark), round_trip=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses named or quoted in each document."""
    return scan_licenses(DOCUMENTS.load(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block decision for each page's URL."""
    return filter_urls(PAGES.load(spark, data_dir), URL_RULES)


def document_site_columns() -> tuple[Column, Column]:
    """Return a document's host and path columns, parsed from ``source`` if it is a URL, else ``source`` and ``lang``.

    For URLs, the path is truncated to its top-level directory.
    """
    source = col("source")
    is_url = url_host(source) != ""
    top_level_dir = regexp_extract(url_path(source), "^/[^/]*/", 0)
    return when(is_url, url_host(source)).otherwise(source), when(
        is_url, top_level_dir
    ).otherwise(col("lang"))


def get_pii_key(spark: SparkSession) -> str:
    """Return the surrogate key from the session config. The default key is public, so it allows dictionary attacks."""
    return spark.conf.get(PII_KEY_SETTING, "searchtrail-public-trial-key")


def load_default_vocabulary(
    spark: SparkSession, folder: str | None = None
) -> Vocabulary:
    """Load the 50k byte-level vocabulary from ``folder`` (a URI or local path), defaulting to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InvalidArgumentError(
            f"set TOKENIZER_DIR to the folder that holds {RANK_FILE}"
        )
    if ":/" not in folder:
        folder = f"file:{Path(folder).resolve()}"
    return Vocabulary.read(spark, f"{folder}/{RANK_FILE}")
