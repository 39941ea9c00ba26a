"""Community detection in weighted graphs by greedy modularity optimization (Clauset, Newman and Moore, 2004)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, count, lit, stack, struct

from searchtrail.functions.aggregates import best_by
from searchtrail.graphs.edges import reading_lists
from searchtrail.graphs.forest import find_roots, relabel_nodes
from searchtrail.operators.eventlog import SESSION_KEY, EventLog
from searchtrail.operators.joins import materialize_and_join, skew_join
from searchtrail.storage.scratch import materialize, materialize_with_metrics, release


def find_communities(edges: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Return each merged node with its community's ``root``, given symmetric ``(node, other, weight)`` edges.

    In each iteration, every community selects the neighbour with the highest modularity gain and merges
    into it if that neighbour has the higher weighted degree. The graph is then contracted, so each
    iteration is cheaper than the last. Merging stops when no merge improves modularity. A higher
    ``resolution`` gives smaller communities.
    """
    merges = edges.limit(0).select("node", col("other").alias("parent"))
    stale_dfs = ()
    while True:
        edges, edge_metrics = materialize_with_metrics(
            edges.groupBy("node", "other").agg(F.sum("weight").alias("weight")),
            "edges",
            weight=F.sum("weight"),
        )
        release(*stale_dfs)
        if not edge_metrics["weight"]:
            break
        degree_shares = materialize(
            edges.groupBy("node").agg(
                (F.sum("weight") / edge_metrics["weight"]).alias("share")
            ),
            "shares",
        )
        best_merges = _find_best_merges(
            edges, degree_shares, edge_metrics["weight"], resolution
        )
        parents, merge_metrics = materialize_with_metrics(
            best_merges, "merges", size=count("*")
        )
        if not merge_metrics["size"]:
            break
        roots = find_roots(parents)
        merges = merges.union(roots.select("node", "root"))
        stale_dfs = (edges, degree_shares, parents)
        edges = relabel_nodes(edges, roots, "node", "other")
    return find_roots(merges).drop("depth")


def group_communities(memberships: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Return ``(item, groups, community)`` for materialized, distinct ``(group, item)`` rows.

    Groups and items form a bipartite graph, so a group of any size needs only one edge per item.
    ``groups`` is the number of groups that contain the item. Each community is labelled with the item
    in it that belongs to the most groups.
    """
    multi_item_groups = memberships.groupBy("group").count().filter("count > 1")
    group_node = concat(lit("group "), "group")
    item_node = concat(lit("item "), "item")
    both_directions = stack(lit(2), group_node, item_node, item_node, group_node).alias(
        "node", "other"
    )
    edges = skew_join(memberships, multi_item_groups, ["group"], "left_semi").select(
        both_directions, lit(1).alias("weight")
    )
    items = (
        memberships.groupBy("item")
        .agg(count("*").alias("groups"))
        .withColumn("centre", item_node)
    )
    assignments = materialize(
        relabel_nodes(items, find_communities(edges, resolution), "centre"),
        "communities",
    )
    labels = assignments.groupBy("centre").agg(
        best_by("item", col("groups")).alias("community")
    )
    return skew_join(assignments, labels, ["centre"]).drop("centre")


def doc_communities(log: EventLog, resolution: float = 1.0) -> DataFrame:
    """Return each opened document with its ``community``, ``community_size`` and per-document ``session_count``.

    Documents are grouped by session co-occurrence, regardless of how far apart the opens are in a session.
    """
    memberships = (
        reading_lists(log)
        .select(concat_ws(" ", *SESSION_KEY), "doc_id")
        .toDF("group", "item")
    )
    assignments = group_communities(memberships, resolution).toDF(
        "doc_id", "session_count", "community"
    )
    sizes = assignments.groupBy("community").agg(count("*").alias("community_size"))
    return materialize_and_join(assignments, sizes, ["community"]).select(
        "doc_id", "community", "community_size", "session_count"
    )


def _find_best_merges(
    edges: DataFrame, degree_shares: DataFrame, total_weight: float, resolution: float
) -> DataFrame:
    """Return ``(node, parent)`` where a node's best neighbour has a positive gain and a higher weighted degree."""
    gain = 2 * (
        col("weight") / total_weight - resolution * col("share") * col("other_share")
    )
    other_ranks_higher = struct("share", "node") < struct(
        col("other_share").alias("share"), col("other").alias("node")
    )
    candidate = struct(
        gain.alias("gain"),
        other_ranks_higher.alias("is_uphill"),
        col("other").alias("parent"),
    )
    return (
        edges.filter("node != other")
        .join(degree_shares, "node")
        .join(degree_shares.toDF("other", "other_share"), "other")
        .filter(gain > 0)
        .groupBy("node")
        .agg(F.max(candidate).alias("best"))
        .filter("best.is_uphill")
        .select("node", "best.parent")
    )
