"""Cluster sessions by their search and open activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr, log1p

from searchtrail.operators.joins import materialize_and_join
from searchtrail.operators.ordered import with_global_row_number
from searchtrail.storage.scratch import materialize, materialize_with_metrics

ACTIVITY_COUNT_COLUMNS = (
    "quick_searches",
    "card_searches",
    "empty_searches",
    "open_count",
)
# K-means can produce an empty cluster; it is then rerun with a new seed, up to this many attempts.
MAX_RESTARTS = 20


def cluster_sessions(activity: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Add a ``cluster_id`` to :func:`session_activity` output using k-means on the log-transformed counts.

    Billions of sessions share a few thousand combinations of counts, so k-means runs on the
    distinct combinations, weighted by session count.
    """
    activity = materialize(activity, "activity")
    points, metrics = materialize_with_metrics(
        activity.groupBy(*ACTIVITY_COUNT_COLUMNS)
        .agg(count("*").alias("sessions"))
        .orderBy(*ACTIVITY_COUNT_COLUMNS),
        "points",
        size=count("*"),
    )
    if metrics["size"] > num_clusters:
        assignments = _run_k_means(points, num_clusters)
    else:
        assignments = with_global_row_number(
            points, ACTIVITY_COUNT_COLUMNS, "number"
        ).withColumn("cluster_id", expr("int(number - 1)"))
    labels = assignments.select(*ACTIVITY_COUNT_COLUMNS, "cluster_id")
    return materialize_and_join(activity, labels, ACTIVITY_COUNT_COLUMNS).select(
        *activity.columns, "cluster_id"
    )


def _run_k_means(points: DataFrame, num_clusters: int) -> DataFrame:
    vectors = points.withColumn(
        "features", array_to_vector(array(*map(log1p, ACTIVITY_COUNT_COLUMNS)))
    )
    k_means = KMeans(
        k=num_clusters,
        weightCol="sessions",
        predictionCol="cluster_id",
        initSteps=num_clusters,
        maxIter=100,
    )
    for seed in range(MAX_RESTARTS):
        model = k_means.setSeed(seed).fit(vectors)
        if all(model.summary.clusterSizes):
            break
    return model.transform(vectors)
