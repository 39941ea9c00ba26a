"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Text is tokenized on ASCII whitespace, and only A-Z are lowercased. Each document is represented by its set
of distinct ``width``-word shingles, or by its whole word sequence if it has fewer words. Two documents are
*linked* if the Jaccard similarity (intersection / union) of their sets is at least ``threshold``.

Null, empty and blank texts have an empty set and no links. Texts are never truncated. Rows with the same
``doc_id`` are treated as one document, using the union of their sets. Rows with a null ``doc_id`` are
ignored. Only ``doc_id`` and ``text`` are read, and empty input produces an empty result.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    count,
    expr,
    first,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    max_by,
    posexplode,
    size,
    stack,
    struct,
    to_json,
    zeroifnull,
)

from searchtrail.errors import InvalidArgumentError
from searchtrail.graphs.components import connected_components
from searchtrail.graphs.forest import find_roots, relabel_nodes
from searchtrail.llm.shingle_sets import build_ordered_shingle_sets
from searchtrail.operators.joins import grid_join, skew_join
from searchtrail.storage.scratch import materialize
from searchtrail.tuning import eager_shuffle_cleanup

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.75


@dataclass(frozen=True)
class JaccardJoin:
    """A prepared self-join. Documents equivalent under the join form a *class*, keyed by its minimum ``doc_id``."""

    sets: DataFrame
    classes: DataFrame
    threshold: Fraction

    @classmethod
    def prepare(
        cls,
        docs: DataFrame,
        width: int = SHINGLE_WORDS,
        threshold: float = JACCARD_THRESHOLD,
    ) -> "JaccardJoin":
        if width < 1 or not 0 < threshold <= 1:
            raise InvalidArgumentError(
                "shingles need a word at least, and the threshold must lie in (0, 1]"
            )
        ratio = Fraction(threshold).limit_denominator(10_000)
        sets = build_ordered_shingle_sets(docs, width, ratio)
        class_cols = ("n_shingles", "keys", "prefix_length", "matches", "centrality")
        classes = (
            sets.filter(isnotnull("digest"))
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                count("*").alias("members"),
                *(first(c).alias(c) for c in class_cols),
            )
        )
        with eager_shuffle_cleanup(docs.sparkSession):
            return cls(sets, materialize(classes, "classes"), ratio)

    def links(self) -> DataFrame:
        """Return each linked pair of classes once (``doc_id < other_doc_id``) with its ``jaccard`` similarity."""
        return self._verified(
            self._candidates(self.classes.withColumn("group", col("doc_id")))
        )

    def link_counts(self) -> DataFrame:
        """Return each document's ``n_shingles``, ``class_id`` and ``n_links`` (the number of linked documents)."""
        both_directions = stack(
            lit(2), "doc_id", "other_doc_id", "other_doc_id", "doc_id"
        )
        edges = self.links().select(both_directions.alias("doc_id", "other_doc_id"))
        weighted_edges = skew_join(
            edges,
            _with_other_prefix(self.classes.select("doc_id", "members")),
            ["other_doc_id"],
        )
        cross_class_counts = weighted_edges.groupBy("doc_id").agg(
            F.sum("other_members").alias("outside")
        )
        class_counts = self.classes.join(cross_class_counts, "doc_id", "left").select(
            "digest",
            col("doc_id").alias("class_id"),
            (col("members") - 1 + zeroifnull("outside")).alias("n_links"),
        )
        return self._per_document(class_counts, class_id=col("doc_id"), n_links=lit(0))

    def components(self) -> DataFrame:
        """Return each document's ``n_shingles`` and ``component_id`` (its connected component's minimum ``doc_id``).

        To avoid an all-pairs comparison of near-duplicates, each class is first verified against a single
        central candidate, which clusters the variants of a text into one group. Of the remaining candidates,
        only cross-group pairs can change a component, and all of those are verified.
        """
        with eager_shuffle_cleanup(self.sets.sparkSession):
            parent_edges = (
                self._verified(self._central_candidates())
                .select("doc_id", "other_doc_id")
                .toDF("node", "parent")
            )
            roots = find_roots(materialize(parent_edges, "spokes"))
            grouped = relabel_nodes(
                self.classes.withColumn("group", col("doc_id")), roots, "group"
            )
            cross_group_links = self._verified(
                self._candidates(grouped), "group", "other_group"
            )
            group_labels = connected_components(
                cross_group_links.select("group", "other_group").toDF("node", "other")
            )
            merged = materialize(
                relabel_nodes(
                    grouped.select("digest", "doc_id", "group"), group_labels, "group"
                ),
                "groups",
            )
        labelled = skew_join(
            merged,
            merged.groupBy("group").agg(F.min("doc_id").alias("component_id")),
            ["group"],
        )
        return self._per_document(
            labelled.select("digest", "component_id"), component_id=col("doc_id")
        )

    def _per_document(self, class_results: DataFrame, **defaults: Column) -> DataFrame:
        documents = self.sets.select("doc_id", "n_shingles", "digest")
        members = skew_join(
            documents.filter(isnotnull("digest")), class_results, ["digest"]
        )
        return members.unionByName(
            documents.filter(isnull("digest")).withColumns(defaults)
        ).drop("digest")

    def _postings(self, classes: DataFrame, *extra_cols: str) -> DataFrame:
        """Return one row per prefix shingle. ``reach`` is the largest set size that passes the positional filter."""
        prefix = posexplode(F.slice("keys", 1, col("prefix_length"))).alias(
            "place", "key"
        )
        columns = ["doc_id", "n_shingles", "matches", *extra_cols]
        max_overlap = (col("shared") - col("place") + col("matches") - 1).cast("long")
        numerator, denominator = self.threshold.as_integer_ratio()
        max_other_size = floor(
            max_overlap * (numerator + denominator) / numerator
        ) - col("n_shingles")
        exploded = classes.withColumn("shared", size("keys")).select(
            *columns, "shared", prefix
        )
        return exploded.select("key", *columns, max_other_size.alias("reach"))

    def _central_candidates(self) -> DataFrame:
        """Return at most one candidate per class. It ranks higher by centrality, so the pairs form a forest."""
        postings = self._postings(self.classes, "centrality")
        hubs = postings.groupBy("key").agg(
            F.max(struct("centrality", "doc_id", "matches")).alias("hub")
        )
        return (
            skew_join(postings.select("key", "doc_id", "matches"), hubs, ["key"])
            .filter("doc_id != hub.doc_id")
            .groupBy("doc_id", "matches", "hub")
            .count()
            .filter("count >= least(matches, hub.matches)")
            .groupBy("doc_id")
            .agg(F.max("hub")["doc_id"].alias("other_doc_id"))
        )

    def _candidates(self, grouped: DataFrame) -> DataFrame:
        """Return cross-group pairs that share at least ``least(matches, other_matches)`` prefix shingles.

        For each shingle, the largest group appears on only one side of the join, so it is never self-joined.
        Postings are also bucketed by set size, and each set probes only the buckets within its ``reach``.
        """
        postings = self._postings(grouped, "group")
        largest_groups = (
            postings.groupBy("key", "group")
            .count()
            .groupBy("key")
            .agg(
                F.max(struct("count", "group"))["group"].alias("largest"),
                count("*").alias("groups"),
            )
            .filter("groups > 1")
        )
        shared_postings = materialize(
            skew_join(postings, largest_groups, ["key"]).select(
                *postings.columns, expr("group = largest AS in_largest")
            ),
            "contested",
        )
        size_buckets = (
            shared_postings.groupBy("key", "n_shingles")
            .agg(F.max("reach"))
            .toDF("key", "size", "best_reach")
        )
        probes = skew_join(
            shared_postings.filter("NOT in_largest"), size_buckets, ["key"]
        )
        probes = probes.filter("size <= reach AND n_shingles <= best_reach").withColumn(
            "list", array("key", "size")
        )
        posting_lists = _with_other_prefix(
            shared_postings.withColumn("list", array("key", "n_shingles")), but="list"
        )
        pairs = grid_join(materialize(probes, "seekers"), posting_lists, "list")
        return (
            pairs.filter("other_in_largest OR group < other_group")
            .filter("n_shingles <= other_reach")
            .groupBy(
                *_order_pair("doc_id"),
                *_order_pair("group"),
                least("matches", "other_matches").alias("demanded"),
            )
            .count()
            .filter("count >= demanded")
        )

    def _verified(self, candidates: DataFrame, *extra_cols: str) -> DataFrame:
        """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""
        sets = self.classes.select("doc_id", "n_shingles", "keys")
        pairs = candidates.select("doc_id", "other_doc_id", *extra_cols)
        joined = skew_join(
            skew_join(pairs, sets, ["doc_id"]),
            _with_other_prefix(sets),
            ["other_doc_id"],
        )
        overlap = size(array_intersect("keys", "other_keys")).cast("long")
        union = col("n_shingles") + col("other_n_shingles") - overlap
        linked = joined.filter(
            overlap * self.threshold.denominator >= union * self.threshold.numerator
        )
        return linked.select(*pairs.columns, (overlap / union).alias("jaccard"))


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Keep the document with the minimum ``doc_id`` in each connected component, preserving all columns.

    If several rows share that id, one with the longest text is kept. Rows with a null id are always kept.
    """
    join = JaccardJoin.prepare(docs, width, threshold)
    ids_to_drop = materialize(
        join.components().filter("doc_id != component_id").select("doc_id"),
        "near-duplicates",
    )
    repeated_ids = join.sets.filter("n_rows > 1").select("doc_id")
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    deduplicated = skew_join(rows, ids_to_drop, ["doc_id"], "left_anti")
    if not repeated_ids.isEmpty():
        longest_row = max_by("row", struct(length("row.text"), to_json("row"))).alias(
            "row"
        )
        longest_per_id = (
            deduplicated.join(repeated_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(longest_row)
        )
        deduplicated = deduplicated.join(repeated_ids, "doc_id", "left_anti").union(
            longest_per_id
        )
    return deduplicated.select("row.*")


def _with_other_prefix(df: DataFrame, but: str | None = None) -> DataFrame:
    return df.toDF(*(name if name == but else f"other_{name}" for name in df.columns))


def _order_pair(name: str) -> tuple[Column, Column]:
    other = f"other_{name}"
    return least(name, other).alias(name), greatest(name, other).alias(other)
