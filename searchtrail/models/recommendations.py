"""Recommend documents based on a session's first open.

Scores blend three levels: co-occurrence with the first document, documents that follow a first open in the
same base, and global popularity. The more sessions support a specific level, the less weight the general
levels get, so cold-start documents still receive sensible recommendations.

Each training session pairs its first document with all its other documents, in both directions. This covers
whole sessions with two rows per document, and nothing is pruned before the levels are blended.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    desc,
    inline,
    isnotnull,
    isnull,
    left,
    lit,
    struct,
    when,
    zeroifnull,
)

from searchtrail.functions.tokens import document_base
from searchtrail.operators.eventlog import SESSION_KEY
from searchtrail.operators.joins import materialize_and_join, skew_join
from searchtrail.operators.ordered import top_n_per_group
from searchtrail.storage.scratch import materialize
from searchtrail.storage.tables import read_table, replace_table

MAX_SUGGESTIONS = 10
# Ordered from general to specific. At this session count, a level has the same weight as all previous levels combined.
SHRINKAGE_SESSIONS = {"all": 0, "base": 20, "doc": 5}


def session_starts(session_docs: DataFrame) -> DataFrame:
    """Return each session's ``first_doc_id`` and the ``event_date`` of that open, given :func:`reading_lists` output."""
    first_open = F.min(
        struct("line_no", "pos", col("doc_id").alias("first_doc_id"), "event_date")
    ).alias("first")
    return (
        session_docs.groupBy(*SESSION_KEY)
        .agg(first_open)
        .select(*SESSION_KEY, "first.first_doc_id", "first.event_date")
    )


@dataclass(frozen=True)
class Recommender:
    """A persisted co-occurrence table: the number of ``sessions`` per ``level``, lookup key (``cue``) and ``doc_id``.

    The row with a null ``doc_id`` holds the total session count for its lookup key.
    """

    table: DataFrame

    @classmethod
    def fit(
        cls, session_docs: DataFrame, first_opens: DataFrame, path: str
    ) -> "Recommender":
        """Train on the reading lists of the sessions in ``first_opens`` and save the model to ``path``."""
        first_doc = col("first_doc_id")
        doc = col("doc_id")

        def pair_when(
            condition: Column, level: str, key_doc: Column, related_doc: Column | None
        ) -> Column:
            fields = {
                "level": lit(level),
                "cue": _lookup_key(level, key_doc),
                "doc_id": lit(related_doc).cast("string"),
            }
            return when(
                condition,
                struct(*(value.alias(name) for name, value in fields.items())),
            )

        always = lit(True)
        pairs = array(
            pair_when(doc == first_doc, "all", first_doc, None),
            pair_when(always, "all", first_doc, doc),
            pair_when(doc == first_doc, "base", first_doc, None),
            pair_when(doc != first_doc, "base", first_doc, doc),
            pair_when(always, "doc", doc, None),
            pair_when(doc != first_doc, "doc", first_doc, doc),
            pair_when(doc != first_doc, "doc", doc, first_doc),
        )
        training = materialize_and_join(
            session_docs, first_opens.select(*SESSION_KEY, "first_doc_id"), SESSION_KEY
        )
        pair_rows = training.select(inline(array_compact(pairs)))
        return cls(
            replace_table(
                pair_rows.groupBy(*pair_rows.columns).agg(count("*").alias("sessions")),
                path,
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Recommender":
        return cls(read_table(spark, path))

    def suggest(self, first_opens: DataFrame) -> DataFrame:
        """Return each session's top documents other than its ``first_doc_id``, as ``doc_id`` ranked by ``list_pos``.

        Documents with no counts at a level keep their relative order from the previous level. Only the previous
        level's top blended candidates need to be carried forward, and the result equals a ranking of all documents.
        """
        first_docs = materialize(
            first_opens.select("first_doc_id").distinct(), "first-documents"
        )
        levels, top_docs = [], None
        for level in SHRINKAGE_SESSIONS:
            lookup_keys = first_docs.select(
                *(
                    _lookup_key(name, col("first_doc_id")).alias(name)
                    for name in [*levels, level]
                )
            )
            candidates = (
                self._sessions(level)
                .filter(isnotnull("doc_id"))
                .join(lookup_keys.distinct(), level)
            )
            if top_docs is not None:
                candidates = candidates.unionByName(
                    skew_join(lookup_keys.distinct(), top_docs, levels),
                    allowMissingColumns=True,
                )
            levels.append(level)
            scored = self._blended(
                candidates.select(*levels, "doc_id").distinct(), levels
            )
            if level == "doc":
                scored = scored.filter(col("doc_id") != col("doc"))
            # Keep one extra candidate, since the first document itself may rank at the top of a general level.
            top_docs = materialize(
                top_n_per_group(
                    scored, levels, [desc("score"), "doc_id"], MAX_SUGGESTIONS + 1
                ),
                "best",
            )
        recommendations = top_docs.filter(
            col("list_pos") <= MAX_SUGGESTIONS
        ).withColumnRenamed("doc", "first_doc_id")
        return skew_join(first_opens, recommendations, ["first_doc_id"]).select(
            *SESSION_KEY, "list_pos", "first_doc_id", "doc_id"
        )

    def _sessions(self, level: str) -> DataFrame:
        return self.table.filter(col("level") == level).select(
            col("cue").alias(level), "doc_id", "sessions"
        )

    def _blended(self, candidates: DataFrame, levels: list[str]) -> DataFrame:
        """Add the ``score``: each level's co-occurrence rate, shrunk towards the score from the previous levels."""
        scored = candidates.withColumn("score", lit(0.0))
        for level in levels:
            counts = self._sessions(level)
            prior_weight = SHRINKAGE_SESSIONS[level]
            totals = counts.filter(isnull("doc_id")).select(
                level, col("sessions").alias("total")
            )
            joined = skew_join(
                skew_join(scored, counts, [level, "doc_id"], "left"),
                totals,
                [level],
                "left",
            )
            score = (zeroifnull("sessions") + prior_weight * col("score")) / (
                zeroifnull("total") + prior_weight
            )
            scored = joined.select(*candidates.columns, score.alias("score"))
        return scored


def _lookup_key(level: str, doc: Column) -> Column:
    """Return a document's lookup key at the given level."""
    return {"all": left(doc, lit(0)), "base": document_base(doc), "doc": doc}[level]
