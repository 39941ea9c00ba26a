"""Find the roots of a forest by pointer jumping, in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit, zeroifnull

from searchtrail.storage.scratch import materialize_with_metrics, release


def find_roots(parents: DataFrame) -> DataFrame:
    """Return each node's ``root`` and ``depth``, given one materialized ``(node, parent)`` row per node.

    Each iteration points every node at its current grandparent, halving all path lengths. Nodes in a
    cycle and their descendants have no root and are dropped.
    """
    pointers = parents.select(
        "node", col("parent").alias("root"), lit(1).alias("depth")
    )
    prev_moved_count = None
    while True:
        ancestors = pointers.select(
            col("node").alias("root"),
            col("root").alias("next"),
            col("depth").alias("rest"),
        )
        next_pointers = pointers.join(ancestors, "root", "left").select(
            "node",
            coalesce("next", "root").alias("root"),
            (col("depth") + zeroifnull("rest")).alias("depth"),
            isnotnull("next").alias("moved"),
        )
        next_pointers, metrics = materialize_with_metrics(
            next_pointers, "pointers", moving=count_if("moved")
        )
        release(pointers)
        pointers = next_pointers
        if metrics["moving"] in (0, prev_moved_count):
            return pointers.filter(~col("moved")).drop("moved")
        prev_moved_count = metrics["moving"]


def relabel_nodes(df: DataFrame, roots: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in the given columns with their roots. Nodes without a root are unchanged."""
    for column in columns:
        joined = df.join(
            roots.select(col("node").alias(column), "root"), column, "left"
        )
        df = joined.withColumn(column, coalesce("root", column)).select(*df.columns)
    return df
