"""Connected components, and their use for grouping queries and opened documents into topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnotnull, least, lit

from searchtrail.graphs.forest import find_roots, relabel_nodes
from searchtrail.operators.eventlog import EventLog
from searchtrail.operators.joins import materialize_and_join
from searchtrail.storage.scratch import materialize, materialize_with_metrics, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for undirected ``(node, other)`` edges.

    ``root`` is the smallest node in the component, and has no row of its own. Each iteration merges every
    node into its smallest neighbour and contracts the graph. The node count at least halves every two
    iterations, regardless of the graph's diameter.
    """
    merges = edges.limit(0).toDF("node", "parent")
    stale_dfs = ()
    while True:
        oriented_edges = edges.select(
            greatest("node", "other").alias("node"),
            least("node", "other").alias("other"),
        )
        edges, metrics = materialize_with_metrics(
            oriented_edges.filter("node != other").distinct(), "edges", size=count("*")
        )
        release(*stale_dfs)
        if metrics["size"] == 0:
            return find_roots(merges).drop("depth")
        parents = materialize(
            edges.groupBy("node").agg(F.min("other").alias("parent")), "parents"
        )
        roots = find_roots(parents)
        merges = merges.union(roots.select("node", "root"))
        stale_dfs = (edges, parents)
        edges = relabel_nodes(edges, roots, "node", "other")


def query_doc_components(log: EventLog, min_searches: int = 2) -> DataFrame:
    """Group queries and documents that are linked by opens in at least ``min_searches`` searches.

    Each component is labelled with its smallest document ID.
    """
    edges = materialize(
        log.opened_results.filter(isnotnull("query_text"))
        .groupBy("query_text", "doc_id")
        .agg(count("*").alias("searches"))
        .filter(col("searches") >= min_searches),
        "links",
    )
    # Represent each query by its smallest document ID, reducing the bipartite graph to documents only.
    anchors = materialize(
        edges.groupBy("query_text").agg(F.min("doc_id").alias("anchor")), "anchors"
    )
    roots = connected_components(
        edges.join(anchors, "query_text")
        .select("doc_id", "anchor")
        .toDF("node", "other")
    )
    queries = anchors.select(lit("query"), "query_text", "anchor").toDF(
        "node_type", "node", "component"
    )
    documents = edges.select("doc_id").distinct().select(lit("doc"), "doc_id", "doc_id")
    nodes = materialize(
        relabel_nodes(queries.union(documents), roots, "component"), "nodes"
    )
    sizes = nodes.groupBy("component").agg(
        *(
            count_if(col("node_type") == node_type).alias(f"{node_type}_count")
            for node_type in ("query", "doc")
        )
    )
    return materialize_and_join(nodes, sizes, ["component"])
