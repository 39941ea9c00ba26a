"""Search form (card) usage reports. Fields can be separated from results only in cards with an end marker."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    sort_array,
)

from searchtrail.analytics.search_quality import success_count_aggs
from searchtrail.operators.blocks import BLOCK_KEY
from searchtrail.operators.eventlog import EventLog


def card_field_usage(log: EventLog) -> DataFrame:
    """Return total, zero-result and successful search counts and the mean result count per set of filled fields."""
    field_names = array_distinct(flatten(collect_set("field_names")))
    filled_fields = (
        log.search_parts.filter("has_tail")
        .groupBy(*BLOCK_KEY)
        .agg(array_join(sort_array(field_names), " ").alias("field_names"))
    )
    return (
        log.outcomes.filter("has_tail")
        .join(filled_fields, list(BLOCK_KEY))
        .groupBy("field_names")
        .agg(
            count("*").alias("search_count"),
            *success_count_aggs(),
            avg("result_count").alias("mean_results")
        )
    )


def card_doc_lookups(log: EventLog) -> DataFrame:
    """Count how often each document entered in a card's fields was requested, returned and opened."""
    join_keys = [*BLOCK_KEY, "doc_id"]
    requested_docs = (
        log.search_parts.filter("has_tail")
        .select(*BLOCK_KEY, explode("head_terms").alias("doc_id"))
        .distinct()
    )
    return (
        requested_docs.join(
            log.labelled_results.filter("has_tail").select(*join_keys, "opened"),
            join_keys,
            "left",
        )
        .groupBy("doc_id")
        .agg(
            count("*").alias("asked_count"),
            count("opened").alias("returned_count"),
            count_if("opened").alias("opened_count"),
        )
    )
