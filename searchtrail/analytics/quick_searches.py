"""Quick search query reports: usage statistics, reformulations and result drift."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    array_contains,
    array_union,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    struct,
    transform,
    trunc,
    try_divide,
)

from searchtrail.analytics.search_quality import success_count_aggs
from searchtrail.functions.aggregates import best_by
from searchtrail.functions.times import format_month
from searchtrail.operators.eventlog import SESSION_KEY, EventLog
from searchtrail.operators.ordered import last_before


def query_stats(log: EventLog) -> DataFrame:
    """Return each query's search, session, zero-result and success counts, and its most opened document."""
    has_query = isnotnull("query_text")
    usage = (
        log.outcomes.filter(has_query)
        .groupBy("query_text")
        .agg(
            count("*").alias("search_count"),
            count_distinct(*SESSION_KEY).alias("session_count"),
            *success_count_aggs()
        )
    )
    top_docs = (
        log.opened_results.filter(has_query)
        .groupBy("query_text", "doc_id")
        .agg(count("*").alias("searches"))
        .groupBy("query_text")
        .agg(best_by("doc_id", col("searches")).alias("top_doc_id"))
    )
    return usage.join(top_docs, "query_text", "left")


def query_reformulations(log: EventLog) -> DataFrame:
    """Count consecutive pairs of different queries in a session, and how often only the second leads to an open.

    A card search between two quick searches breaks the pair; opens do not.
    """
    outcomes = log.outcomes.select(
        *SESSION_KEY, "block_no", "query_text", "result_count", "opened_count"
    )
    query_pairs = log.scan_sessions(
        outcomes,
        ["block_no"],
        previous=last_before(struct("query_text", "result_count", "opened_count")),
    )
    previous = col("previous")
    return (
        query_pairs.filter(previous["query_text"] != col("query_text"))
        .groupBy(
            previous["query_text"].alias("from_query"),
            col("query_text").alias("to_query"),
        )
        .agg(
            count("*").alias("pair_count"),
            count_if(previous["result_count"] == 0).alias("after_empty"),
            count_if((previous["opened_count"] == 0) & (col("opened_count") > 0)).alias(
                "rescued_count"
            ),
        )
    )


def result_drift(log: EventLog) -> DataFrame:
    """Compare each query's result set between consecutive months, where the query was issued in both."""
    month = trunc("event_date", "month").alias("month")
    # Rows with a null doc_id record that the query was issued, even if it returned no results.
    occurrences = log.results.select("query_text", month, "doc_id").unionByName(
        log.searches.select("query_text", month), allowMissingColumns=True
    )
    comparison_months = array_union(
        "months", transform("months", lambda m: add_months(m, 1))
    )
    in_current = array_contains("months", col("month"))
    in_previous = array_contains("months", add_months("month", -1))
    is_doc = isnotnull("doc_id")
    return (
        occurrences.filter(isnotnull("query_text"))
        .groupBy("query_text", "doc_id")
        .agg(collect_set("month").alias("months"))
        .withColumn("month", explode(comparison_months))
        .groupBy("query_text", format_month(col("month")).alias("event_month"))
        .agg(
            bool_or(~is_doc & in_current & in_previous).alias("asked_in_both"),
            count_if(is_doc & in_current & in_previous).alias("kept_docs"),
            count_if(is_doc & ~in_previous).alias("added_docs"),
            count_if(is_doc & ~in_current).alias("dropped_docs"),
            try_divide(
                count_if(is_doc & in_current & in_previous), count_if(is_doc)
            ).alias("overlap"),
        )
        .filter("asked_in_both")
        .drop("asked_in_both")
    )
