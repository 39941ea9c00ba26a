"""Query suggestions: autocomplete, and spelling corrections for zero-result queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    left,
    length,
    lit,
    sequence,
    struct,
)

from searchtrail.functions.aggregates import short_hash
from searchtrail.operators.edit_join import edit_distance_join
from searchtrail.operators.eventlog import EventLog
from searchtrail.operators.joins import skew_join, repartition_for_fanout
from searchtrail.operators.ordered import with_global_row_number, top_n_per_group
from searchtrail.storage.scratch import materialize

MAX_COMPLETIONS = 10
# A query that succeeded only once may contain one user's private data, so it is never suggested.
MIN_SUCCESSES = 2


def query_completions(
    log: EventLog, count: int = MAX_COMPLETIONS, min_successes: int = MIN_SUCCESSES
) -> DataFrame:
    """Return the queries that most often led to an open for each prefix, breaking ties lexicographically.

    Successes are counted by distinct search id, so page reloads and duplicate files count once. Ranking uses
    prefix hashes and query numbers to avoid shuffling a long query's text once per character.
    """
    candidates = (
        log.opened_results.filter(isnotnull("query_text"))
        .groupBy("query_text")
        .agg(count_distinct("search_id").alias("success_count"))
        .filter(col("success_count") >= min_successes)
    )
    ranked = with_global_row_number(
        materialize(candidates, "offered"),
        [desc("success_count"), "query_text"],
        "query_no",
    )
    prefix = left("query_text", "typed_length").alias("typed_text")
    prefix_hashes = (
        repartition_for_fanout(ranked, ["query_no"])
        .withColumn("typed_length", explode(sequence(lit(1), length("query_text"))))
        .select("query_no", "typed_length", prefix)
        .select("query_no", "typed_length", short_hash("typed_text").alias("typed_id"))
    )
    top_completions = top_n_per_group(prefix_hashes, ["typed_id"], ["query_no"], count)
    return skew_join(top_completions, ranked, ["query_no"]).select(
        prefix, "list_pos", "query_text", "success_count"
    )


def spelling_corrections(log: EventLog) -> DataFrame:
    """Suggest the closest non-failing query within edit distance 2 for each failing query.

    A query is failing if more than half of its searches return no results. Ties are broken by highest search
    count, then lexicographically. If there is no match, ``suggestion``, ``distance`` and
    ``suggestion_searches`` are null.
    """
    is_failing = 2 * count_if(col("result_count") == 0) > F.count("*")
    queries = materialize(
        log.sized_searches.filter(isnotnull("query_text"))
        .groupBy("query_text")
        .agg(F.count("*").alias("search_count"), is_failing.alias("is_failing")),
        "queries",
    )
    failing_queries = queries.filter("is_failing").select("query_text", "search_count")
    candidates = (
        queries.filter("NOT is_failing")
        .select(failing_queries.columns)
        .toDF("suggestion", "suggestion_searches")
    )
    pairs = edit_distance_join(
        failing_queries.select("query_text"), candidates.select("suggestion")
    )
    sort_key = struct(
        "distance", (-col("suggestion_searches")).alias("rarity"), *candidates.columns
    )
    best_matches = (
        skew_join(
            pairs.toDF("query_text", "suggestion", "distance"),
            candidates,
            ["suggestion"],
        )
        .groupBy("query_text")
        .agg(F.min(sort_key).alias("closest"))
    )
    return failing_queries.join(best_matches, "query_text", "left").select(
        *failing_queries.columns,
        "closest.suggestion",
        "closest.distance",
        "closest.suggestion_searches"
    )
