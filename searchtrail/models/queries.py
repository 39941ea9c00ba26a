"""Entry points that run the models on the tables in a data directory.

Predictive models are trained on the days before ``cutoff`` and applied to the days from ``cutoff`` onwards.
They are saved to ``output``, or to scratch storage if no output is given.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from searchtrail.analytics.sessions import session_activity
from searchtrail.graphs.edges import reading_lists
from searchtrail.models.anomalies import AnomalyModel, compute_session_features
from searchtrail.models.forecast import forecast_volumes
from searchtrail.models.open_prediction import OpenModel
from searchtrail.models.position_bias import fit_position_bias
from searchtrail.models.query_routing import BaseClassifier, label_searches
from searchtrail.models.recommendations import Recommender, session_starts
from searchtrail.models.session_clusters import cluster_sessions
from searchtrail.models.topics import compute_topic_shares
from searchtrail.operators.blocks import BLOCK_KEY
from searchtrail.sources.parsed import load_log
from searchtrail.storage.scratch import materialize, new_scratch_path
from searchtrail.vocabulary import DOC_OPEN, MARKERS, SEARCH_EVENTS

# Default train/test split: train on December 2023 to February 2024 and predict March.
HISTORY_FROM = date(2023, 12, 1)
CUTOFF = date(2024, 3, 1)
FORECAST_TO = date(2024, 3, 31)


def position_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's attractiveness separately from each rank's position bias."""
    return fit_position_bias(load_log(spark, data_dir).labelled_results)


def open_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, output: str | None = None
) -> DataFrame:
    """Predict the open probability of each search result from ``cutoff`` onwards."""
    train_df, test_df = _split_by_date(
        load_log(spark, data_dir).labelled_results, cutoff
    )
    model = OpenModel.fit(train_df, output or new_scratch_path(spark, "open-model"))
    return model.score(test_df).select(
        *BLOCK_KEY, "doc_id", "result_rank", "opened", "probability"
    )


def next_doc_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, output: str | None = None
) -> DataFrame:
    """Recommend ten documents for each session from ``cutoff`` onwards, based on its first open."""
    session_docs = reading_lists(load_log(spark, data_dir, [DOC_OPEN]))
    train_df, test_df = _split_by_date(session_starts(session_docs), cutoff)
    return Recommender.fit(
        session_docs, train_df, output or new_scratch_path(spark, "recommender")
    ).suggest(test_df)


def query_base_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, output: str | None = None
) -> DataFrame:
    """Predict the document base from the query of each quick search from ``cutoff`` onwards."""
    train_df, test_df = _split_by_date(
        materialize(label_searches(load_log(spark, data_dir)), "labelled"), cutoff
    )
    model = BaseClassifier.fit(
        train_df, output or new_scratch_path(spark, "base-classifier")
    )
    return model.predict(test_df.drop("event_date"))


def session_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each active session to one of five behaviour clusters."""
    return cluster_sessions(session_activity(load_log(spark, data_dir)))


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    history_from: date = HISTORY_FROM,
    cutoff: date = CUTOFF,
    forecast_to: date = FORECAST_TO,
) -> DataFrame:
    """Return the forecast and actual daily counts of quick searches, card searches and opens."""
    return forecast_volumes(
        load_log(spark, data_dir, documents_of=()).blocks_of(),
        history_from,
        cutoff,
        forecast_to,
    )


def query_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the query topics and each topic's monthly share of searches."""
    return compute_topic_shares(
        load_log(spark, data_dir, SEARCH_EVENTS, documents_of=()).searches
    )


def session_anomaly_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each session's anomaly score and the reason for it."""
    features = materialize(
        compute_session_features(load_log(spark, data_dir, MARKERS)), "traits"
    )
    return AnomalyModel.fit(
        features, output or new_scratch_path(spark, "anomaly-model")
    ).score(features)


def _split_by_date(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    return df.filter(col("event_date") < cutoff), df.filter(col("event_date") >= cutoff)
