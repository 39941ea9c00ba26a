"""Predict the target document base of a query from its words."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    min_by,
    split,
)

from searchtrail.functions.aggregates import best_by, short_hash
from searchtrail.functions.tokens import document_base
from searchtrail.operators.blocks import BLOCK_KEY
from searchtrail.operators.eventlog import EventLog
from searchtrail.operators.joins import materialize_and_join, skew_join
from searchtrail.storage.scratch import materialize
from searchtrail.storage.tables import read_table, replace_table

# Pseudo-count added to each feature's search total, so rare features carry less weight than frequent ones.
SMOOTHING_SEARCHES = 1


def label_searches(log: EventLog) -> DataFrame:
    """Label each search that has a query with the ``actual_base`` of its top-ranked opened result, or null."""
    top_ranked_doc = min_by("doc_id", "result_rank")
    labels = log.opened_results.groupBy(*BLOCK_KEY).agg(
        document_base(top_ranked_doc).alias("actual_base")
    )
    searches = log.searches.filter(isnotnull("query_text")).select(
        *BLOCK_KEY, "event_date", "query_text"
    )
    return searches.join(labels, list(BLOCK_KEY), "left")


@dataclass(frozen=True)
class BaseClassifier:
    """Voting classifier: each feature (``cue``), a query word or the full query, votes for the bases it led to.

    The model is a table rather than a weight matrix, so neither the vocabulary nor the set of
    bases has to fit on one machine. Votes are exact decimals, which keeps ties deterministic.
    """

    votes: DataFrame
    bases: DataFrame

    @classmethod
    def fit(cls, searches: DataFrame, path: str) -> "BaseClassifier":
        """Train on rows with a non-null ``query_text`` and ``actual_base``, and save the model under ``path``."""
        examples = searches.select(
            "query_text", col("actual_base").alias("base")
        ).dropna()
        features = examples.select(_explode_query_features(), "base")
        counts = materialize(
            features.groupBy("cue", "base").agg(count("*").alias("searches")), "cues"
        )
        totals = counts.groupBy("cue").agg(F.sum("searches").alias("total"))
        vote = (col("searches") / (col("total") + SMOOTHING_SEARCHES)).cast(
            "decimal(8,7)"
        )
        votes = skew_join(counts, totals, ["cue"]).select(
            "cue", "base", vote.alias("vote")
        )
        return cls(
            replace_table(votes, f"{path}/votes"),
            replace_table(
                examples.groupBy("base").agg(count("*").alias("searches")),
                f"{path}/bases",
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BaseClassifier":
        return cls(
            read_table(spark, f"{path}/votes"), read_table(spark, f"{path}/bases")
        )

    def predict(self, searches: DataFrame) -> DataFrame:
        """Add the ``predicted_base``. Queries with no known words fall back to the most frequent base."""
        most_frequent_base = self.bases.agg(best_by("base", col("searches"))).first()[0]
        searches_with_id = searches.withColumn("query_id", short_hash("query_text"))
        query_predictions = (
            searches_with_id.select("query_id", "query_text")
            .distinct()
            .select("query_id", _explode_query_features())
            .join(self.votes, "cue")
            .groupBy("query_id", "base")
            .agg(F.sum("vote").alias("votes"))
            .groupBy("query_id")
            .agg(best_by("base", col("votes")).alias("elected"))
        )
        predicted_base = coalesce("elected", lit(most_frequent_base)).alias(
            "predicted_base"
        )
        return materialize_and_join(
            searches_with_id, query_predictions, ["query_id"], "left"
        ).select(*searches.columns, predicted_base)


def _explode_query_features() -> Column:
    return explode(array_union(split("query_text", " "), array("query_text"))).alias(
        "cue"
    )
