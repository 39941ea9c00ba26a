"""Session anomaly detection using empirical tail probabilities (based on ECOD, Li et al., 2022).

For each feature, the model records the fraction of sessions at or above each bucket. A session's score is
the sum over its features of the surprisal, the negative logarithm of that fraction. This needs no thresholds
or distributional assumptions, and the largest term identifies the session's most anomalous feature.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    log2,
    struct,
    when,
)

from searchtrail.analytics.sessions import search_bursts, session_activity
from searchtrail.functions.aggregates import best_by
from searchtrail.functions.times import to_wall_clock_seconds
from searchtrail.operators.eventlog import SESSION_KEY, EventLog
from searchtrail.storage.tables import read_table, replace_table
from searchtrail.vocabulary import DOCUMENT_EVENTS

# Features are bucketed into log-scale levels, four per doubling, up to the largest possible count.
LEVELS_PER_DOUBLING = 4
MAX_LEVEL = 63 * LEVELS_PER_DOUBLING


def compute_session_features(log: EventLog) -> DataFrame:
    """Compute per-session features that are high for scrapers (volume, speed) and broken clients (invalid events)."""
    duration = F.max(to_wall_clock_seconds("ts")) - F.min(to_wall_clock_seconds("ts"))
    session_stats_df = log.blocks.groupBy(*SESSION_KEY).agg(
        duration.alias("duration_seconds"),
        (60 * count("ts") / (duration + 60)).alias("events_per_minute"),
        count_if(col("event").isin(*DOCUMENT_EVENTS) & ~col("complete")).alias(
            "broken_events"
        ),
        F.max("line_count").alias("longest_block_lines"),
    )
    unmatched_opens_df = (
        log.opens.select(*SESSION_KEY, "search_id", lit(True).alias("is_open"))
        .union(log.searches.select(*SESSION_KEY, "search_id", lit(False)))
        .groupBy(*SESSION_KEY, "search_id")
        .agg(when(bool_and("is_open"), count("*")).alias("opens"))
        .groupBy(*SESSION_KEY)
        .agg(F.sum("opens").alias("opens_without_search"))
    )
    features_df = session_stats_df
    for extra_df in (
        session_activity(log),
        search_bursts(log).select(*SESSION_KEY, "peak_searches"),
        unmatched_opens_df,
    ):
        features_df = features_df.join(extra_df, list(SESSION_KEY), "left")
    return features_df.fillna(0)


@dataclass(frozen=True)
class AnomalyModel:
    """A persisted lookup table of ``surprise`` by feature (``trait``) and ``level``, a few thousand rows at most."""

    table: DataFrame

    @classmethod
    def fit(cls, features_df: DataFrame, path: str) -> "AnomalyModel":
        """Fit the model on the output of :func:`compute_session_features` and save it to ``path``."""
        observed_counts_df = (
            _bucketize_features(features_df)
            .groupBy("trait", "level")
            .agg(count("*").alias("sessions"))
        )
        all_levels_df = features_df.sparkSession.range(
            MAX_LEVEL + 1, numPartitions=1
        ).select(
            explode(lit(features_df.drop(*SESSION_KEY).columns)).alias("trait"),
            col("id").alias("level"),
        )
        feature_window = Window.partitionBy("trait")
        tail_count = F.sum("sessions").over(feature_window.orderBy(desc("level")))
        total_count = F.sum("sessions").over(feature_window)
        surprisal = F.log((total_count + 1) / (tail_count + 1)).alias("surprise")
        histogram_df = all_levels_df.join(
            observed_counts_df, ["trait", "level"], "left"
        ).fillna(0)
        return cls(
            replace_table(histogram_df.select("trait", "level", surprisal), path)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AnomalyModel":
        return cls(read_table(spark, path))

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return each session's ``anomaly_score``, most anomalous feature (``oddest_trait``) and ``trait_value``."""
        return (
            _bucketize_features(features_df)
            .join(broadcast(self.table), ["trait", "level"])
            .withColumn(
                "finding",
                struct(
                    col("trait").alias("oddest_trait"),
                    col("value").alias("trait_value"),
                ),
            )
            .groupBy(*SESSION_KEY)
            .agg(
                F.sum("surprise").alias("anomaly_score"),
                best_by("finding", col("surprise")).alias("finding"),
            )
            .select(*SESSION_KEY, "anomaly_score", "finding.*")
        )


def _bucketize_features(features_df: DataFrame) -> DataFrame:
    level = floor(LEVELS_PER_DOUBLING * log2(1 + col("value")))
    return features_df.unpivot(list(SESSION_KEY), None, "trait", "value").withColumn(
        "level", level
    )
