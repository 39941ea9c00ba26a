"""PageRank and shortest paths on the document transition graph."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from searchtrail.graphs.forest import find_roots
from searchtrail.operators.joins import clustered, skew_join
from searchtrail.storage.scratch import materialize, materialize_with_metrics, release

# To limit skew, the outgoing edges of a high-degree document are split into shards of about this size.
SHARD_EDGES = 10_000


def pagerank(
    transitions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over the output of :func:`build_doc_transitions`.

    Returns ``(doc_id, score, out_steps)``, with scores that sum to 1. Each score is a uniform base score
    plus the inflow from incoming edges. Only the inflow is materialized per iteration; the remaining
    mass (teleportation and dangling nodes) is spread evenly as the next base score. The edges are
    partitioned once and never reshuffled.
    """
    transitions = materialize(transitions, "steps")
    doc_edges = transitions.filter(isnotnull("from_doc"))
    endpoints = doc_edges.select(col("from_doc").alias("doc_id"), "steps").union(
        transitions.select("to_doc", lit(0))
    )
    out_degree = count_if(col("steps") > 0)
    nodes, metrics = materialize_with_metrics(
        endpoints.groupBy("doc_id").agg(
            F.sum("steps").alias("out_steps"),
            ceil(out_degree / SHARD_EDGES).alias("shards"),
        ),
        "nodes",
        size=count("*"),
    )
    node_count = max(metrics["size"], 1)
    edges = (
        doc_edges.withColumnRenamed("from_doc", "doc_id")
        .join(nodes, "doc_id")
        .join(nodes.select("doc_id", "shards").toDF("to_doc", "to_shards"), "to_doc")
        .withColumn("shard", pmod(xxhash64("to_doc"), "shards"))
        .withColumn("passes_on", damping * col("steps") / col("out_steps"))
        .select("doc_id", "shard", "to_doc", "to_shards", "passes_on")
    )

    inflows = nodes.select("doc_id", "shards", lit(0.0).alias("inflow"))
    base_score = 1 / node_count
    shard_ids = explode(when(col("shards") > 0, sequence(lit(0), col("shards") - 1)))
    with clustered(edges, ["doc_id", "shard"]) as edges:
        for _ in range(iterations):
            next_inflows = (
                edges.join(
                    inflows.withColumn("shard", shard_ids), ["doc_id", "shard"], "left"
                )
                .groupBy("to_doc", "to_shards")
                .agg(F.sum(col("passes_on") * (base_score + zeroifnull("inflow"))))
                .toDF(*inflows.columns)
            )
            next_inflows, metrics = materialize_with_metrics(
                next_inflows, "inflows", total=F.sum("inflow")
            )
            release(inflows)
            inflows, base_score = (
                next_inflows,
                (1 - (metrics["total"] or 0)) / node_count,
            )
    score = base_score + zeroifnull("inflow")
    return nodes.join(inflows, "doc_id", "left").select(
        "doc_id", score.alias("score"), "out_steps"
    )


def reach(transitions: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each document reachable from an opened target, with the minimum ``hops`` and the ``nearest_target``.

    The search runs on the output of :func:`_compress_paths`, so it takes one iteration per junction rather
    than one per document. The compressed edges are partitioned once, and each iteration writes only the
    routes that it improves.
    """
    transitions = materialize(
        transitions.select("from_doc", col("to_doc").alias("doc_id")), "steps"
    )
    sources = targets.join(transitions.select("doc_id").distinct(), "doc_id")
    initial_route = struct(
        lit(0).alias("hops"), col("doc_id").alias("nearest_target")
    ).alias("route")
    frontier, metrics = materialize_with_metrics(
        sources.select("doc_id", initial_route), "routes", size=count("*")
    )
    route_tables = [(frontier, metrics["size"])]
    extended_route = col("route").withField("hops", col("route.hops") + col("hops"))
    with clustered(
        _compress_paths(transitions, frontier), ["from_doc"]
    ) as compressed_edges:
        while metrics["size"]:
            frontier_edges = compressed_edges.join(
                frontier.withColumnRenamed("doc_id", "from_doc"), "from_doc"
            )
            candidates = materialize(
                frontier_edges.groupBy("doc_id").agg(
                    F.min(extended_route).alias("route")
                ),
                "offers",
            )
            # Size-tiered compaction keeps the table count low without rewriting any route often.
            while (
                len(route_tables) > 4 and route_tables[-2][1] <= 2 * route_tables[-1][1]
            ):
                tables, sizes = zip(route_tables.pop(), route_tables.pop())
                route_tables.append(
                    (materialize(_select_shortest_routes(tables), "routes"), sum(sizes))
                )
                release(*tables)
            known_routes = reduce(
                DataFrame.union, (table for table, _ in route_tables)
            ).toDF("doc_id", "known")
            unimproved_docs = (
                known_routes.join(candidates, "doc_id")
                .filter("known <= route")
                .select("doc_id")
            )
            improved_routes = candidates.join(unimproved_docs, "doc_id", "left_anti")
            frontier, metrics = materialize_with_metrics(
                improved_routes, "routes", size=count("*")
            )
            route_tables.append((frontier, metrics["size"]))
            release(candidates)
    return _select_shortest_routes([table for table, _ in route_tables]).select(
        "doc_id", "route.*"
    )


def _compress_paths(transitions: DataFrame, sources: DataFrame) -> DataFrame:
    """Extend each edge backwards to the nearest junction or source, returning ``(from_doc, doc_id, hops)``.

    A shortest path never backtracks. So if an edge starts at a document with exactly one incoming edge other
    than its own reverse, that incoming edge must precede it. This collapses the chains produced by crawlers,
    including chains that were paged through in both directions.
    """
    edges = skew_join(
        transitions.filter(isnotnull("from_doc")),
        sources.select("doc_id"),
        ["doc_id"],
        "left_anti",
    )
    predecessors = edges.groupBy("doc_id").agg(
        array(F.min("from_doc"), F.max("from_doc")), count("*")
    )
    low_in_degree_nodes = predecessors.toDF("from_doc", "ways", "way_count").filter(
        "way_count <= 2"
    )
    other_predecessors = array_except("ways", array("doc_id"))
    parent_edge = when(
        size(other_predecessors) == 1, array(other_predecessors[0], "from_doc")
    )
    linked_edges = materialize(
        edges.join(low_in_degree_nodes, "from_doc", "left")
        .select(array("from_doc", "doc_id"), parent_edge)
        .toDF("node", "parent"),
        "linked-steps",
    )
    return linked_edges.join(
        find_roots(linked_edges.filter(isnotnull("parent"))), "node", "left"
    ).select(
        coalesce("root", "node")[0].alias("from_doc"),
        col("node")[1].alias("doc_id"),
        (zeroifnull("depth") + 1).alias("hops"),
    )


def _select_shortest_routes(tables: Sequence[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, tables)
        .groupBy("doc_id")
        .agg(F.min("route").alias("route"))
    )
