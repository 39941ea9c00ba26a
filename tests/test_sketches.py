"""Tests that the approximate jobs stay within their error bounds relative to exact results."""

import math
import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col

from searchtrail.sketches import queries
from searchtrail.sketches.count_min import SKETCH_COLUMNS, SKETCH_ROWS
from searchtrail.sketches.sampling import sample_sessions
from searchtrail.sketches.similarity import find_similar_sets
from searchtrail.sources.tables import LINES
from tests.support import select, tuples


def get_similar_pairs(doc_sets):
    overlaps = (
        (left, right, len(doc_sets[left] & doc_sets[right]))
        for left, right in permutations(doc_sets, 2)
    )
    scored_pairs = (
        (left, right, overlap, overlap / len(doc_sets[left] | doc_sets[right]))
        for left, right, overlap in overlaps
        if overlap
    )
    return {row for row in scored_pairs if row[3] >= 0.6}


def get_max_result_counts(similar_pairs):
    return {
        query: min(count, 5)
        for query, count in Counter(row[0] for row in similar_pairs).items()
    }


@pytest.mark.parametrize("logs", ["large_dir", "messy_dir"])
def test_distinct_counts_are_within_five_percent(spark, request, logs):
    data_dir = request.getfixturevalue(logs)
    exact_rows = select(
        """SELECT event, period, count(*), count(DISTINCT doc_id), count(DISTINCT search_id)
        FROM (SELECT *, unnest([event_date::TEXT, left(event_date::TEXT, 7), '*']) AS period FROM mentions)
        GROUP BY ALL""",
        data_dir,
    )
    expected = [
        (*row[:3], *(pytest.approx(count, rel=0.05, abs=2) for count in row[3:]))
        for row in exact_rows
    ]
    assert tuples(queries.approx_distinct_reach(spark, data_dir)) == expected


@pytest.mark.parametrize("logs", ["large_dir", "messy_dir"])
def test_heavy_hitters_include_frequent_documents_and_exclude_rare_ones(
    spark, request, logs
):
    data_dir = request.getfixturevalue(logs)
    exact_rows = select(
        "SELECT event, doc_id, count(*), sum(count(*)) OVER (PARTITION BY event)::BIGINT FROM mentions GROUP BY 1, 2",
        data_dir,
    )
    heavy_hitters = {
        (event, doc): counts
        for event, doc, *counts in tuples(queries.approx_heavy_docs(spark, data_dir))
    }
    for event, doc, count, total in exact_rows:
        if (event, doc) in heavy_hitters:
            assert count >= 0.001 * total
            assert heavy_hitters.pop((event, doc)) == [
                pytest.approx(count, abs=0.001 * total),
                total,
            ]
        else:
            assert count < 0.002 * total
    assert not heavy_hitters


@pytest.mark.parametrize("logs", ["large_dir", "messy_dir"])
def test_target_counts_never_underestimate_and_stay_within_error_bound(
    spark, request, tmp_path, logs
):
    data_dir = request.getfixturevalue(logs)
    exact_counts = {
        (event, doc): count
        for event, doc, count in select(
            "SELECT event, doc_id, count(*) FROM mentions GROUP BY ALL", data_dir
        )
    }
    totals = dict(select("SELECT event, count(*) FROM mentions GROUP BY ALL", data_dir))
    targets = {
        entry.strip(" \t\n\x0b\f\r")
        for (entry,) in select("SELECT entry FROM target_files", data_dir)
        if entry
    } - {""}
    rows = tuples(queries.approx_target_counts(spark, data_dir, str(tmp_path)))
    assert [(event, doc, total) for event, doc, _, total in rows] == sorted(
        (event, doc, totals[event]) for event in totals for doc in targets
    )
    normalized_errors = [
        (estimate - exact_counts.get((event, doc), 0)) / total
        for event, doc, estimate, total in rows
    ]
    assert 0 <= min(normalized_errors) <= max(normalized_errors) <= 0.001
    assert sum(error <= 0.0001 for error in normalized_errors) >= 0.99 * len(rows)
    assert (
        spark.read.parquet(str(tmp_path)).count()
        <= len(totals) * SKETCH_ROWS * SKETCH_COLUMNS
    )


@pytest.mark.parametrize("logs", ["medium_dir", "messy_dir"])
def test_delay_quantiles_are_within_rank_error_bound(spark, request, logs):
    data_dir = request.getfixturevalue(logs)
    exact_rows = select(
        """SELECT event, left(event_date::TEXT, 7), list(seconds_to_open)
        FROM outcomes WHERE seconds_to_open NOTNULL GROUP BY ALL""",
        data_dir,
    )
    rows = tuples(queries.approx_open_delay_quantiles(spark, data_dir))
    assert [row[:3] for row in rows] == [
        (event, month, len(delays)) for event, month, delays in exact_rows
    ]
    for row, (*_, delays) in zip(rows, exact_rows):
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in delays
            assert sum(delay < estimate for delay in delays) <= (
                quantile + 0.005
            ) * len(delays)
            assert sum(delay <= estimate for delay in delays) >= (
                quantile - 0.005
            ) * len(delays)


def test_similar_queries_have_no_false_positives_and_high_recall(spark, medium_dir):
    query_docs = select(
        "SELECT query_text, list(doc_id) FROM results WHERE query_text NOTNULL GROUP BY ALL",
        medium_dir,
    )
    exact_pairs = get_similar_pairs({query: set(docs) for query, docs in query_docs})
    rows = tuples(queries.similar_queries(spark, medium_dir))
    assert (
        len(rows)
        == len(set(rows) & exact_pairs)
        >= 0.97 * sum(get_max_result_counts(exact_pairs).values())
    )


def test_oversized_buckets_do_not_reduce_recall(spark):
    rng = random.Random(7)
    common_docs = {f"HOT_{n}" for n in range(10)}
    doc_sets = {f"copy {n}": {"A_1", "A_2"} for n in range(60)}
    for pair_id in range(60):
        pair_docs = {f"OWN{pair_id}_{n}" for n in range(4)}
        doc_sets[f"near {pair_id}"] = common_docs | pair_docs
        doc_sets[f"twin {pair_id}"] = (
            common_docs | pair_docs | {f"EXTRA_{rng.randrange(99)}"}
        )
    query_docs_df = spark.createDataFrame(
        [(query, doc) for query, docs in doc_sets.items() for doc in docs],
        "query_text string, doc_id string",
    )
    rows = tuples(find_similar_sets(query_docs_df, 0.6, 5, slice_size=4))
    exact_pairs = get_similar_pairs(doc_sets)
    assert set(rows) <= exact_pairs
    assert Counter(row[0] for row in set(rows)) == get_max_result_counts(exact_pairs)


def test_samples_ten_percent_of_whole_sessions_deterministically(spark, medium_dir):
    all_rows = select(
        "SELECT source, line_no, session_no, line FROM placed", medium_dir
    )
    sample = tuples(queries.session_sample(spark, medium_dir))
    sessions, sampled_sessions = (
        {(source, session_no) for source, _, session_no, _ in rows}
        for rows in (all_rows, sample)
    )
    assert sample == [row for row in all_rows if (row[0], row[2]) in sampled_sessions]
    assert abs(len(sampled_sessions) - len(sessions) / 10) <= 1 + 1.5 * math.sqrt(
        len(sessions)
    )

    ((largest_source, session_count),) = Counter(
        source for source, _ in sessions
    ).most_common(1)
    assert abs(
        sum(source == largest_source for source, _ in sampled_sessions)
        - session_count / 10
    ) <= 1 + 1.5 * math.sqrt(session_count)
    single_source_df = (
        LINES.load(spark, medium_dir)
        .filter(col("source") == largest_source)
        .repartition(3)
    )
    assert tuples(sample_sessions(single_source_df)) == [
        row for row in sample if row[0] == largest_source
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_distinct_reach,
        queries.approx_heavy_docs,
        queries.approx_target_counts,
        queries.approx_open_delay_quantiles,
        queries.similar_queries,
        queries.session_sample,
    ],
)
def test_empty_logs_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0
