"""Discover search topics from word co-occurrence in queries.

Queries are too short for a per-document topic mixture, so topics are defined as the communities
of the graph that links each query's first word to all its other words: one edge per word, regardless
of query length. The number of topics does not have to be chosen in advance.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    isnotnull,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    stack,
    struct,
)

from searchtrail.functions.aggregates import concat_in_order, short_hash
from searchtrail.functions.times import format_month
from searchtrail.graphs.communities import find_communities
from searchtrail.graphs.forest import relabel_nodes
from searchtrail.operators.joins import materialize_and_join
from searchtrail.operators.ordered import top_n_per_group
from searchtrail.storage.scratch import materialize

WORDS_PER_LABEL = 5
# Greater than 1, so topics that only share a stop word are not merged.
TOPIC_RESOLUTION = 3.0
# Placeholder topic for queries that contain only numbers and symbols.
NO_TOPIC = "(no words)"


def assign_topics(queries: DataFrame) -> DataFrame:
    """Assign each distinct ``query_text`` with at least one word to the ``topic`` that contains most of its words."""
    words = array_distinct(
        regexp_extract_all("query_text", lit(r"\p{L}[\p{L}\p{M}\p{N}_]*+"), 0)
    )
    distinct_queries = (
        queries.select("query_text")
        .distinct()
        .withColumn("query_id", short_hash("query_text"))
    )
    exploded = distinct_queries.select(
        "query_id",
        get(words, 0).alias("head"),
        posexplode(words).alias("place", "word"),
    )
    query_words = materialize(exploded, "words")
    symmetric_edges = stack(lit(2), "head", "word", "word", "head").alias(
        "node", "other"
    )
    communities = find_communities(
        query_words.filter("place > 0").select(symmetric_edges, lit(1).alias("weight")),
        TOPIC_RESOLUTION,
    )
    return (
        relabel_nodes(
            query_words.withColumn("topic", col("word")), communities, "topic"
        )
        .groupBy("query_id", "topic")
        .agg(collect_list("word").alias("words"), F.min("place").alias("first_place"))
        .groupBy("query_id")
        .agg(
            F.min(struct(-size("words"), "first_place", "topic", "words")).alias("best")
        )
        .join(distinct_queries, "query_id")
        .select("query_text", "best.topic", "best.words")
    )


def compute_topic_shares(searches: DataFrame) -> DataFrame:
    """Return the ``top_words``, search count and ``share`` of monthly searches for each ``topic`` and month."""
    monthly_queries = materialize(
        searches.filter(isnotnull("query_text"))
        .groupBy("query_text", format_month(col("event_date")).alias("event_month"))
        .agg(count("*").alias("searches")),
        "monthly-queries",
    )
    topics = assign_topics(monthly_queries)
    queries_with_topic = materialize(
        monthly_queries.join(topics, "query_text", "left").fillna({"topic": NO_TOPIC}),
        "monthly-topics",
    )
    words = queries_with_topic.select(
        "topic", explode("words").alias("word"), "searches"
    )
    word_counts = words.groupBy("topic", "word").agg(
        F.sum("searches").alias("searches")
    )
    labels = (
        top_n_per_group(
            word_counts, ["topic"], [desc("searches"), "word"], WORDS_PER_LABEL
        )
        .groupBy("topic")
        .agg(
            array_join(concat_in_order(array("word"), "list_pos"), " ").alias(
                "top_words"
            )
        )
    )
    topic_counts = queries_with_topic.groupBy("topic", "event_month").agg(
        F.sum("searches").alias("search_count")
    )
    monthly_totals = queries_with_topic.groupBy("event_month").agg(
        F.sum("searches").alias("month_total")
    )
    share = col("search_count") / col("month_total")
    labelled = topic_counts.join(labels, "topic", "left").fillna({"top_words": ""})
    return materialize_and_join(labelled, monthly_totals, ["event_month"]).select(
        "topic", "top_words", "event_month", "search_count", share.alias("share")
    )
