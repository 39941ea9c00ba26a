"""Named graph queries that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from searchtrail.graphs import communities, components, paths, related
from searchtrail.graphs.edges import build_doc_transitions
from searchtrail.sources.parsed import load_log
from searchtrail.sources.targets import load_watch_list
from searchtrail.vocabulary import DOC_OPEN


def co_opened_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the ten documents most often opened in the same session."""
    return related.co_opened_docs(load_log(spark, data_dir, [DOC_OPEN]))


def doc_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's PageRank in the document transition graph."""
    return paths.pagerank(build_doc_transitions(load_log(spark, data_dir, [DOC_OPEN])))


def watch_list_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document reachable from the watch list, with its minimum hop count."""
    return paths.reach(
        build_doc_transitions(load_log(spark, data_dir, [DOC_OPEN])),
        load_watch_list(spark, data_dir),
    )


def query_doc_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group queries and the documents repeatedly opened from them into connected components."""
    return components.query_doc_components(load_log(spark, data_dir))


def doc_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of documents that are opened in the same sessions."""
    return communities.doc_communities(load_log(spark, data_dir, [DOC_OPEN]))
