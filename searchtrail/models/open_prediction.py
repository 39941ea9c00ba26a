"""Predict the probability that each returned document is opened.

The model consists of a table of open rates per rank, two tables of lift over the rank-based expectation
(per document and per query-document pair), and a logistic regression that combines them.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lag,
    lit,
    log,
    pmod,
    xxhash64,
    zeroifnull,
)

from searchtrail.analytics.search_quality import count_shown_and_opened
from searchtrail.storage.scratch import materialize
from searchtrail.storage.tables import read_table, replace_table
from searchtrail.tuning import small_tasks

# Pseudo-count of results used to smooth each rank's open rate towards a generic prior curve.
RANK_PRIOR_RESULTS = 20
# Pseudo-count added to both actual and expected opens to smooth a document's lift towards 1.
LIFT_PRIOR_OPENS = 1.0
MIN_PROBABILITY = 1e-6
# Skew detection: documents are hashed into buckets. A bucket that exceeds twice the mean size by more than
# FREQUENT_EXAMPLES is assumed to contain a hot key.
DOCUMENT_BUCKETS = 4_096
FREQUENT_EXAMPLES = 100_000

_RANK_KEY = ["event", "result_rank"]
_HISTORY_KEYS = {"doc": ["doc_id"], "query_doc": ["query", "doc_id"]}


@dataclass(frozen=True)
class OpenModel:
    """A persisted open prediction model. Fitting and scoring take rows shaped like ``EventLog.labelled_results``."""

    ranks: DataFrame
    histories: dict[str, DataFrame]
    regression: LogisticRegressionModel

    @classmethod
    def fit(cls, results: DataFrame, path: str) -> "OpenModel":
        """Train on results labelled with ``opened`` and save the model under ``path``."""
        with small_tasks(results.sparkSession):
            results = materialize(
                _with_query_hash(results).select(
                    *_RANK_KEY, "query", "doc_id", "opened"
                ),
                "training",
            )
            ranks = replace_table(
                count_shown_and_opened(results, *_RANK_KEY), f"{path}/ranks"
            )
            examples, histories = _build_training_histories(results, ranks)
            for name, history in histories.items():
                replace_table(history, f"{path}/{name}", balanced=True)
        # Leave-one-out: exclude each example from its own history to prevent target leakage.
        training = _with_features(examples, col("label"), col("rank_rate")).select(
            "features", "label"
        )
        # One zero-feature example per class keeps the fit finite when the logs are empty or contain only one class.
        neutral_examples = results.sparkSession.range(2).select(
            lit([0.0] * (1 + len(histories))), col("id").cast("double")
        )
        vectors = training.union(neutral_examples).withColumn(
            "features", array_to_vector("features")
        )
        LogisticRegression(regParam=1e-4, tol=1e-4).fit(
            vectors
        ).write().overwrite().save(f"{path}/regression")
        return cls.load(results.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OpenModel":
        histories = {
            name: read_table(spark, f"{path}/{name}") for name in _HISTORY_KEYS
        }
        # Backward compatibility: older models store the query text instead of its hash.
        if ("query", "string") in histories["query_doc"].dtypes:
            histories["query_doc"] = histories["query_doc"].withColumn(
                "query", xxhash64("query")
            )
        return cls(
            read_table(spark, f"{path}/ranks"),
            histories,
            LogisticRegressionModel.load(f"{path}/regression"),
        )

    def score(self, results: DataFrame) -> DataFrame:
        """Add the ``probability`` of an open. Unseen ranks, documents and queries fall back to their priors."""
        enriched = _with_rank_rate(
            _join_histories(_with_query_hash(results), self.histories), self.ranks
        )
        featurized = _with_features(enriched, lit(0), lit(0))
        scored = self.regression.transform(
            featurized.withColumn("features", array_to_vector("features"))
        )
        probability = (
            MIN_PROBABILITY
            + (1 - 2 * MIN_PROBABILITY) * vector_to_array("probability")[1]
        )
        return scored.select(*results.columns, probability.alias("probability"))


def _with_query_hash(results: DataFrame) -> DataFrame:
    """Add a 64-bit hash of the query text. Collisions only matter between queries that return the same document."""
    return results.withColumn("query", xxhash64(coalesce("query_text", lit(""))))


def _with_rank_rate(results: DataFrame, ranks: DataFrame) -> DataFrame:
    prior_rate = 1 / (2 * (col("result_rank") + 1))
    opens = zeroifnull("opened_count") + RANK_PRIOR_RESULTS * prior_rate
    rate = opens / (zeroifnull("shown_count") + RANK_PRIOR_RESULTS)
    return results.join(ranks, _RANK_KEY, "left").select(
        *results.columns, rate.alias("rank_rate")
    )


def _build_training_histories(
    results: DataFrame, ranks: DataFrame
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the training examples with their history aggregates, and the history tables.

    A single shuffle by document produces both. Very frequent documents would skew that shuffle, so they are
    aggregated separately and joined back instead.
    """
    label = col("opened").cast("double").alias("label")
    bucket = pmod(xxhash64("doc_id"), lit(DOCUMENT_BUCKETS))
    examples = _with_rank_rate(results, ranks).select(
        "query", "doc_id", "rank_rate", label
    )
    bucket_sizes = dict(results.groupBy(bucket).count().collect())
    skew_threshold = (
        2 * sum(bucket_sizes.values()) / DOCUMENT_BUCKETS + FREQUENT_EXAMPLES
    )
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]

    enriched = (
        examples.filter(~bucket.isin(skewed_buckets))
        .repartition("doc_id")
        .sortWithinPartitions("doc_id", "query")
    )
    for name, key in _HISTORY_KEYS.items():
        history_window = Window.partitionBy(*reversed(key))
        enriched = enriched.withColumns(
            {
                column: total.over(history_window)
                for column, total in _history_aggregates(name).items()
            }
        )
    doc_window = Window.partitionBy("doc_id").orderBy("query")
    previous_query = lag("query").over(doc_window)
    first_row_flags = {
        "starts_doc": isnull(previous_query),
        "starts_query_doc": ~previous_query.eqNullSafe(col("query")),
    }
    enriched = materialize(enriched.withColumns(first_row_flags), "examples")
    histories = {
        name: enriched.filter(f"starts_{name}").select(*key, *_history_aggregates(name))
        for name, key in _HISTORY_KEYS.items()
    }
    enriched = enriched.drop("query", "doc_id", *first_row_flags)
    if skewed_buckets:
        skewed_examples = examples.filter(bucket.isin(skewed_buckets))
        skewed_histories = {}
        for name, key in _HISTORY_KEYS.items():
            aggregates = (
                total.alias(column)
                for column, total in _history_aggregates(name).items()
            )
            skewed_histories[name] = materialize(
                skewed_examples.groupBy(*key).agg(*aggregates), "frequent-histories"
            )
            histories[name] = histories[name].unionByName(skewed_histories[name])
        joined = materialize(
            _join_histories(skewed_examples, skewed_histories).select(
                *enriched.columns
            ),
            "frequent-examples",
        )
        enriched = enriched.union(joined)
    return enriched, histories


def _history_aggregates(name: str) -> dict[str, Column]:
    return {f"{name}_opens": F.sum("label"), f"{name}_expected": F.sum("rank_rate")}


def _join_histories(results: DataFrame, histories: dict[str, DataFrame]) -> DataFrame:
    # Join the finer-grained history first, so the query column can be pruned before the second shuffle.
    for name, key in reversed(_HISTORY_KEYS.items()):
        results = results.join(histories[name], key, "left")
    return results


def _with_features(
    examples: DataFrame, excluded_opens: Column, excluded_expected: Column
) -> DataFrame:
    features = [log(col("rank_rate") / (1 - col("rank_rate")))]
    for name in _HISTORY_KEYS:
        opens = zeroifnull(f"{name}_opens") - excluded_opens + LIFT_PRIOR_OPENS
        expected = zeroifnull(f"{name}_expected") - excluded_expected + LIFT_PRIOR_OPENS
        features.append(log(opens / expected))
    return examples.withColumn("features", array(*features))
