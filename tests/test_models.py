"""Tests that the models beat simple baselines on held-out days, with no data leakage from those days."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, percentile

from searchtrail import EventLog
from searchtrail.models import queries
from searchtrail.models.anomalies import AnomalyModel, compute_session_features
from searchtrail.models.forecast import forecast_volumes
from searchtrail.models.open_prediction import OpenModel
from searchtrail.models.queries import CUTOFF
from searchtrail.models.query_routing import BaseClassifier
from searchtrail.models.recommendations import SHRINKAGE_SESSIONS, Recommender
from searchtrail.models.session_clusters import ACTIVITY_COUNT_COLUMNS, cluster_sessions
from searchtrail.models.topics import assign_topics, compute_topic_shares
from tests.support import build_line_rows, line_table, select, tuples, write_data_dir


def build_session_log(day, query, opened_docs):
    return f"QS {day}_10:00:00 {{{query}}} 1001 LAW_1 REG_2 ACC_3\n" + "".join(
        f"DOC_OPEN {day}_10:0{minute}:00 1001 {doc}\n"
        for minute, doc in enumerate(opened_docs.split(), 1)
    )


def write_small_log_dataset(data_dir, holdout_opens):
    files = {
        "a": build_session_log("01.02.2024", "tax law", "LAW_1 REG_2"),
        "b": build_session_log("02.02.2024", "lease", "ACC_3"),
        "later": build_session_log("01.03.2024", "tax", holdout_opens),
    }
    return write_data_dir(data_dir, log_lines=build_line_rows(files))


@pytest.mark.parametrize("logs", ["small_dir", "messy_dir"])
def test_position_bias_matches_reference_em(spark, request, logs):
    data_dir = request.getfixturevalue(logs)
    impressions = [
        (("rank", str(rank)), ("doc", doc), opened)
        for rank, doc, opened in select(
            "SELECT result_rank, doc_id, opened FROM results", data_dir
        )
    ]
    params = defaultdict(lambda: 0.5)
    for _ in range(10):
        posteriors = defaultdict(list)
        for rank, doc, opened in impressions:
            for key, other_key in ((rank, doc), (doc, rank)):
                posteriors[key].append(
                    1
                    if opened
                    else params[key]
                    * (1 - params[other_key])
                    / (1 - params[key] * params[other_key])
                )
        params = {key: fmean(values) for key, values in posteriors.items()}
    expected = [
        (*key, pytest.approx(params[key], rel=1e-9), len(posteriors[key]))
        for key in sorted(params)
    ]
    assert tuples(queries.position_bias_model(spark, data_dir)) == expected


def test_open_prediction_beats_overall_rate_baseline(spark, medium_dir, tmp_path):
    rows = tuples(queries.open_prediction(spark, medium_dir, output=str(tmp_path)))
    holdout_sql = f"SELECT source, block_no, doc_id, result_rank, opened FROM results WHERE event_date >= '{CUTOFF}'"
    assert [row[:5] for row in rows] == select(holdout_sql, medium_dir)
    ((open_rate,),) = select(
        f"SELECT avg(opened::INT) FROM results WHERE event_date < '{CUTOFF}'",
        medium_dir,
    )
    log_loss = fmean(
        -math.log(probability if opened else 1 - probability)
        for *_, opened, probability in rows
    )
    assert log_loss <= 0.88 * fmean(
        -math.log(open_rate if opened else 1 - open_rate) for *_, opened, _ in rows
    )

    unseen_df = spark.createDataFrame(
        [("QS", 10**6, None, "NEW_1")],
        "event string, result_rank int, query_text string, doc_id string",
    )
    assert (
        0
        < OpenModel.load(spark, str(tmp_path)).score(unseen_df).first().probability
        < 0.01
    )


@pytest.mark.parametrize("logs", ["medium_dir", "large_dir"])
def test_recommendations_beat_popularity_baseline(spark, request, logs, tmp_path):
    data_dir = request.getfixturevalue(logs)
    sessions = select(
        """SELECT source, session_no, first(event_date ORDER BY place), list(doc_id ORDER BY place)
        FROM opens GROUP BY ALL""",
        data_dir,
    )
    popularity = Counter(
        doc for *_, day, docs in sessions if day < CUTOFF for doc in set(docs)
    )
    popular_docs = sorted(popularity, key=lambda doc: (-popularity[doc], doc))[:11]
    holdout = {
        (source, session_no): docs
        for source, session_no, day, docs in sessions
        if day >= CUTOFF
    }
    recommended = defaultdict(list)
    for source, session_no, rank, first_doc, doc in tuples(
        queries.next_doc_recommendations(spark, data_dir, output=str(tmp_path))
    ):
        recommended[source, session_no].append(doc)
        assert (rank, first_doc) == (
            len(recommended[source, session_no]),
            holdout[source, session_no][0],
        )
    assert all(
        len(set(recommended[session]) & popularity.keys() - {docs[0]}) == 10
        for session, docs in holdout.items()
    )
    hits = sum(
        not set(docs).isdisjoint(recommended[session])
        for session, docs in holdout.items()
    )
    assert hits >= 1.5 * sum(
        not set(docs).isdisjoint([doc for doc in popular_docs if doc != docs[0]][:10])
        for docs in holdout.values()
    )

    cold_start_df = spark.createDataFrame(
        [("a", 1, "UNSEEN_1")], "source string, session_no long, first_doc_id string"
    )
    assert [
        row[-1]
        for row in tuples(Recommender.load(spark, str(tmp_path)).suggest(cold_start_df))
    ] == popular_docs[:10]


def test_recommendations_match_brute_force_top_ten_by_smoothed_score(spark):
    rng = random.Random(3)
    docs = [f"{base}_{i}" for base in "AB" for i in range(25)]
    contexts = [("all", ""), ("base", "A"), *(("doc", doc) for doc in docs[::2])]
    counts = {
        ctx: {
            doc: rng.randint(1, 9)
            for doc in rng.sample(docs, 50 if ctx[0] == "all" else 20)
        }
        for ctx in contexts
    }
    rows = [
        (*ctx, doc, count)
        for ctx in contexts
        for doc, count in [(None, 10), *counts[ctx].items()]
    ]

    def score(first_doc, doc):
        smoothed_score = 0
        for ctx in filter(
            counts.get, [("all", ""), ("base", first_doc[0]), ("doc", first_doc)]
        ):
            prior_weight = SHRINKAGE_SESSIONS[ctx[0]]
            smoothed_score = (
                counts[ctx].get(doc, 0) + prior_weight * smoothed_score
            ) / (10 + prior_weight)
        return smoothed_score

    model = Recommender(
        spark.createDataFrame(
            rows, "level string, cue string, doc_id string, sessions long"
        )
    )
    sessions_df = spark.createDataFrame(
        [(doc, 1, doc) for doc in docs], ["source", "session_no", "first_doc_id"]
    )
    top_scores = [
        sorted(
            (score(first_doc, doc) for doc in docs if doc != first_doc), reverse=True
        )[:10]
        for first_doc in sorted(docs)
    ]
    assert [
        score(first_doc, doc)
        for *_, first_doc, doc in tuples(model.suggest(sessions_df))
    ] == pytest.approx(sum(top_scores, []))


def test_base_classifier_beats_majority_class_baseline(spark, medium_dir, tmp_path):
    labelled_rows = select(
        r"""SELECT source, block_no, s.query_text,
        regexp_replace(arg_min(doc_id, result_rank) FILTER (opened), '_+\d+$', ''), s.event_date
        FROM searches s LEFT JOIN results USING (source, block_no) WHERE s.query_text NOTNULL GROUP BY ALL""",
        medium_dir,
    )
    ((majority_base, _),) = Counter(
        base for *_, base, day in labelled_rows if base and day < CUTOFF
    ).most_common(1)
    rows = tuples(
        queries.query_base_classifier(spark, medium_dir, output=str(tmp_path))
    )
    assert [row[:4] for row in rows] == [
        row[:4] for row in labelled_rows if row[4] >= CUTOFF
    ]
    assert (
        fmean(
            (predicted == actual) - (majority_base == actual)
            for *_, actual, predicted in rows
            if actual
        )
        >= 0.25
    )

    unseen_df = spark.createDataFrame([("never seen",)], "query_text string")
    assert (
        BaseClassifier.load(spark, str(tmp_path))
        .predict(unseen_df)
        .first()
        .predicted_base
        == majority_base
    )


@pytest.mark.parametrize(
    ("query", "truth", "other_opens"),
    [
        (queries.open_prediction, "opened", "ACC_3"),
        (queries.query_base_classifier, "actual_base", "ACC_3"),
        (queries.next_doc_recommendations, "first_doc_id", "LAW_1 ACC_3 NEW_4"),
    ],
)
def test_holdout_opens_do_not_leak_into_predictions(
    spark, tmp_path, query, truth, other_opens
):
    original_rows, modified_rows = (
        tuples(
            query(spark, write_small_log_dataset(tmp_path / opens, opens)).drop(truth)
        )
        for opens in ("LAW_1", other_opens)
    )
    assert original_rows
    assert original_rows == [pytest.approx(row) for row in modified_rows]


def test_models_handle_empty_training_data(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        log_lines=build_line_rows(
            {"later": build_session_log("01.03.2024", "tax", "LAW_1")}
        ),
    )
    assert [
        0 < row.probability < 1
        for row in queries.open_prediction(spark, data_dir).collect()
    ] == [True] * 3
    assert tuples(queries.query_base_classifier(spark, data_dir)) == [
        ("later", 1, "tax", "LAW", None)
    ]
    assert queries.next_doc_recommendations(spark, data_dir).count() == 0


def test_session_clusters_are_compact_and_converged(spark, medium_dir):
    rows = tuples(queries.session_clusters(spark, medium_dir))
    assert [row[:6] for row in rows] == select(
        """SELECT source, session_no, count(*) FILTER (event = 'QS'), count(*) FILTER (event = 'CARD_SEARCH_START'),
        count(*) FILTER (result_count = 0), count(*) FILTER (event = 'DOC_OPEN')
        FROM (FROM outcomes UNION ALL BY NAME FROM opens) GROUP BY ALL""",
        medium_dir,
    )
    points = np.log1p([row[2:6] for row in rows])
    labels = np.array([row[6] for row in rows])
    assert set(labels) == set(range(5))
    distances = np.stack(
        [
            ((points - points[labels == label].mean(0)) ** 2).sum(1)
            for label in range(5)
        ],
        axis=1,
    )
    assert (
        distances[np.arange(len(rows)), labels].sum()
        <= 0.4 * ((points - points.mean(0)) ** 2).sum()
    )
    assert (distances.argmin(1) == labels).mean() >= 0.99


@pytest.mark.parametrize("different_points", [1, 3, 5, 6])
def test_cluster_count_is_capped_by_distinct_points(spark, different_points):
    rows = [(1, 0, 0, opens) for opens in range(different_points)] + [
        (1, 0, 0, 0)
    ] * 500
    clustered_df = cluster_sessions(
        spark.createDataFrame(rows, list(ACTIVITY_COUNT_COLUMNS))
    )
    assert clustered_df.count() == len(rows)
    assert clustered_df.distinct().count() == different_points
    assert clustered_df.select("cluster_id").distinct().count() == min(
        5, different_points
    )


def test_forecast_beats_mean_volume_baseline(spark, large_dir):
    volumes = {
        (event, day): count
        for event, day, count in select(
            "SELECT event, event_date, count(*) FROM blocks WHERE complete GROUP BY ALL",
            large_dir,
        )
    }
    rows = tuples(queries.daily_volume_forecast(spark, large_dir))
    events = sorted({event for event, _ in volumes})
    training_days = [CUTOFF - timedelta(days=lag) for lag in range(1, 92)]
    forecast_keys = [
        (event, date(2024, 3, day)) for event in events for day in range(1, 32)
    ]
    assert [row[:3] for row in rows] == [
        (*key, volumes.get(key, 0)) for key in forecast_keys
    ]
    for event in events:
        mean = fmean(volumes.get((event, day), 0) for day in training_days)
        errors = [
            (abs(forecast - actual), abs(mean - actual))
            for name, _, actual, forecast in rows
            if name == event
        ]
        assert sum(model_error for model_error, _ in errors) <= 0.6 * sum(
            baseline_error for _, baseline_error in errors
        )


def test_forecast_captures_weekly_seasonality_and_ignores_holdout_days(spark):
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(28)]
    blocks = [
        ("QS", day, True)
        for day in days
        for _ in range(day.weekday() if day < days[21] else 50)
    ]
    forecast_df = forecast_volumes(
        spark.createDataFrame(blocks, ["event", "event_date", "complete"]),
        days[0],
        days[21],
        days[27],
    )
    assert tuples(forecast_df.filter(col("event") == "QS")) == [
        ("QS", day, 50, day.weekday()) for day in days[21:]
    ]
    assert {row[2:] for row in tuples(forecast_df.filter(col("event") != "QS"))} == {
        (0, 0)
    }


def test_planted_topics_are_separated_despite_shared_word(spark):
    topic_words = [
        ["tax", "vat", "refund", "rate"],
        ["lease", "rent", "tenant", "flat"],
        ["visa", "border", "permit", "entry"],
    ]
    true_topics = {
        f"{first} {second}": i
        for i, words in enumerate(topic_words)
        for first in words
        for second in words
    }
    true_topics |= {
        f"{words[0]} {words[1]} law 2020": i for i, words in enumerate(topic_words)
    }
    assignments = tuples(
        assign_topics(
            spark.createDataFrame(
                [(text,) for text in true_topics], "query_text string"
            )
        )
    )
    assert len(assignments) == len(true_topics)
    assert (
        len({topic for _, topic, _ in assignments})
        == len({(true_topics[text], topic) for text, topic, _ in assignments})
        == 3
    )


def test_dominant_query_gets_its_own_topic(spark):
    texts = ["income tax"] * 900 + ["lease rent", "rent flat", "flat lease"] * 10
    searches_df = spark.createDataFrame(
        [(text, CUTOFF) for text in texts], "query_text string, event_date date"
    )
    assert ("income tax", 900) in tuples(
        compute_topic_shares(searches_df).select("top_words", "search_count")
    )


def test_topic_shares_cover_all_queries_per_month(spark, small_dir):
    totals_df = (
        queries.query_topics(spark, small_dir)
        .groupBy("event_month")
        .sum("search_count", "share")
    )
    monthly_counts_sql = "SELECT left(event_date::TEXT, 7), count(*) FROM searches WHERE query_text NOTNULL GROUP BY ALL"
    assert tuples(totals_df) == [
        (*row, pytest.approx(1)) for row in select(monthly_counts_sql, small_dir)
    ]


def test_queries_in_same_topic_have_higher_result_overlap(spark, medium_dir):
    docs_by_query = dict(
        select(
            "SELECT query_text, list(doc_id) FROM results WHERE query_text NOTNULL GROUP BY 1",
            medium_dir,
        )
    )
    assignments_df = assign_topics(
        spark.createDataFrame(
            [(query,) for query in docs_by_query], "query_text string"
        )
    )
    jaccard_scores = {True: [], False: []}
    topic_doc_sets = [
        (topic, set(docs_by_query[query])) for query, topic, _ in tuples(assignments_df)
    ]
    for (topic, docs), (other_topic, other_docs) in combinations(topic_doc_sets, 2):
        jaccard_scores[topic == other_topic].append(
            len(docs & other_docs) / len(docs | other_docs)
        )
    assert fmean(jaccard_scores[True]) > 5 * fmean(jaccard_scores[False])


def test_scraper_and_broken_client_get_high_anomaly_scores(spark, medium_dir, tmp_path):
    baseline_df = queries.session_anomaly_scores(
        spark, medium_dir, output=str(tmp_path)
    )
    assert tuples(baseline_df.select("source", "session_no")) == select(
        "SELECT DISTINCT source, session_no FROM placed", medium_dir
    )
    median, p90 = baseline_df.agg(percentile("anomaly_score", [0.5, 0.9])).first()[0]

    timestamps = [
        f"{datetime(2024, 3, 1) + timedelta(seconds=second):%d.%m.%Y_%H:%M:%S}"
        for second in range(300)
    ]
    files = {
        "scraper": "".join(
            f"DOC_OPEN {ts} 1001 LAW_{i}\n" for i, ts in enumerate(timestamps)
        ),
        "broken": "".join(f"QS {ts} {{again}}\n" for ts in timestamps),
        "reader": build_session_log("01.03.2024", "tax", "LAW_1"),
    }
    scored_df = AnomalyModel.load(spark, str(tmp_path)).score(
        compute_session_features(EventLog.parse(line_table(spark, files)))
    )
    scores = {row.source: row.anomaly_score for row in scored_df.collect()}
    assert scores["reader"] < median < p90 < min(scores["scraper"], scores["broken"])


@pytest.mark.parametrize(
    "query",
    [
        queries.position_bias_model,
        queries.open_prediction,
        queries.next_doc_recommendations,
        queries.query_base_classifier,
        queries.session_clusters,
        queries.query_topics,
        queries.session_anomaly_scores,
    ],
)
def test_empty_logs_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0
