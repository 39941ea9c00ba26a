"""Position-based click model (PBM): a result is opened if its rank is examined and its document is attractive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from searchtrail.analytics.search_quality import count_shown_and_opened
from searchtrail.operators.joins import clustered, skew_join
from searchtrail.storage.scratch import materialize, materialize_with_metrics, release
from searchtrail.tuning import small_tasks

INITIAL_PROBABILITY = 0.5
# Rank estimates are broadcast unless a result list is longer than this.
MAX_BROADCAST_RANKS = 1_000_000


def fit_position_bias(labelled_results: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit by expectation maximisation (EM) and return ``(factor, item, probability, observations)`` per ``rank`` and ``doc``.

    Results with the same rank and document are interchangeable, as are documents with the same *profile* (their
    counts at every rank). EM therefore iterates over the distinct profiles, weighted by document count.
    """
    counts = count_shown_and_opened(labelled_results, "doc_id", "result_rank")
    rank_stats = struct(
        col("result_rank").cast("long").alias("rank"), "shown_count", "opened_count"
    )
    profile = sort_array(collect_list(rank_stats)).alias("profile")
    with small_tasks(labelled_results.sparkSession):
        documents = materialize(counts.groupBy("doc_id").agg(profile), "documents")
        profiles = documents.groupBy("profile").agg(count("*").alias("documents"))
        profiles = materialize(
            profiles.withColumn("doc", monotonically_increasing_id()), "profiles"
        )
    estimates = _run_em(
        profiles.select("doc", "documents", inline("profile")), iterations
    )
    profile_estimates = estimates.filter(col("factor") == "doc").join(
        profiles, col("item") == col("doc")
    )
    doc_estimates = skew_join(documents, profile_estimates, ["profile"]).withColumn(
        "item", col("doc_id")
    )
    rank_estimates = estimates.filter(col("factor") == "rank").withColumn(
        "item", col("item").cast("string")
    )
    return rank_estimates.union(doc_estimates.select(*rank_estimates.columns))


def _run_em(counts: DataFrame, iterations: int) -> DataFrame:
    with clustered(counts, ["doc"]) as clustered_counts:
        initialized = clustered_counts.withColumns(
            dict.fromkeys(["p_rank", "p_doc"], lit(INITIAL_PROBABILITY))
        )
        estimates, rank_count = _run_em_step(initialized)
        for _ in range(iterations - 1):
            counts_with_probs, previous_estimates = clustered_counts, estimates
            for factor in ("doc", "rank"):
                factor_probs = (
                    previous_estimates.filter(col("factor") == factor)
                    .select("item", "probability")
                    .toDF(factor, f"p_{factor}")
                )
                should_broadcast = (
                    factor == "rank" and rank_count <= MAX_BROADCAST_RANKS
                )
                counts_with_probs = counts_with_probs.join(
                    broadcast(factor_probs) if should_broadcast else factor_probs,
                    factor,
                )
            estimates, rank_count = _run_em_step(counts_with_probs)
            release(previous_estimates)
    return estimates


def _run_em_step(counts_with_probs: DataFrame) -> tuple[DataFrame, int]:
    """Run one EM iteration and return the materialized estimates and the number of rank estimates."""
    unopened = col("shown_count") - col("opened_count")

    def expected_counts(factor: str, other_factor: str, weight: Column) -> Column:
        p_factor = col(f"p_{factor}")
        p_other = col(f"p_{other_factor}")
        expected_from_unopened = when(
            unopened > 0, unopened * p_factor * (1 - p_other) / (1 - p_factor * p_other)
        )
        total = (
            weight * (col("opened_count") + zeroifnull(expected_from_unopened))
        ).alias("credit")
        shown = (weight * col("shown_count")).alias("shown_count")
        return struct(
            lit(factor).alias("factor"), col(factor).alias("item"), total, shown
        )

    estimates = (
        counts_with_probs.select(
            inline(
                array(
                    expected_counts("rank", "doc", col("documents")),
                    expected_counts("doc", "rank", lit(1)),
                )
            )
        )
        .groupBy("factor", "item")
        .agg(
            (F.sum("credit") / F.sum("shown_count")).alias("probability"),
            F.sum("shown_count").alias("observations"),
        )
    )
    materialized, metrics = materialize_with_metrics(
        estimates, "estimates", ranks=count_if(col("factor") == "rank")
    )
    return materialized, metrics["ranks"]
