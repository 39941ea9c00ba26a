"""Tests of shuffle volume, which determines disk and memory usage at scale. All logs here are synthetic."""

import json
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from searchtrail import tuning
from searchtrail.analytics import queries as analytics
from searchtrail.models import open_prediction
from searchtrail.models import queries as models
from searchtrail.operators import eventlog, joins
from searchtrail.operators import queries as operators
from searchtrail.operators.ordered import with_global_row_number
from searchtrail.plans import queries as plans
from searchtrail.plans import refresh
from searchtrail.sketches.similarity import find_similar_sets
from searchtrail.sources.parsed import load_log
from searchtrail.sources.tables import DELIVERIES, LINES
from searchtrail.storage.store import Store, StoredTable
from searchtrail.streaming import landing
from searchtrail.streaming import queries as streaming
from tests.support import (
    assert_same_rows,
    build_line_rows,
    select,
    session_settings,
    tuples,
    write_data_dir,
)

SEARCHES, RESULTS, BLANK_LINES = 100, 200, 40
TOTAL_RESULTS = SEARCHES * RESULTS
TASK_BYTES = 16 * 1024


@pytest.fixture(scope="module")
def long_lists_dir(tmp_path_factory):
    """Write one file per search, with many unique results. Every other search has an open; file 0 is redelivered empty."""
    files = {}
    for i in range(SEARCHES):
        day = "01.03.2024" if i % 5 == 4 else "01.02.2024"
        search_id = 1000 + i
        results = " ".join(f"LAW{i}_{rank}" for rank in range(RESULTS))
        open_line = (
            "" if i % 2 else f"DOC_OPEN {day}_10:01:00 {search_id} LAW{i}_{i % 3}"
        )
        search_line = f"QS {day}_10:00:00 {{topic {i}}} {search_id} {results}"
        files[str(i)] = search_line + "\n" * BLANK_LINES + open_line
    empty_deliveries = [(1, "0", datetime(2024, 3, 2), b"")]
    data_dir = tmp_path_factory.mktemp("long-lists")
    return write_data_dir(
        data_dir,
        log_lines=build_line_rows(files),
        log_files=empty_deliveries,
        watch_list=[("LAW0_1",)],
    )


@pytest.fixture
def logged(spark, tmp_path):
    """Provide a job runner that returns the output rows and the task metrics from Spark's event log."""

    def run(job):
        jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
        (event_log_dir := tmp_path / "events").mkdir()
        conf = sc.getConf().set("spark.eventLog.compress", "false")
        conf.set("spark.eventLog.rolling.enabled", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "job",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(event_log_dir.as_uri()),
            conf,
        )
        listener.start()
        sc.addSparkListener(listener)
        try:
            rows = tuples(job())
            sc.listenerBus().waitUntilEmpty(120_000)
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        with (event_log_dir / "job").open() as events:
            tasks = [
                json.loads(event)
                for event in events
                if event.startswith('{"Event":"SparkListenerTaskEnd"')
            ]
        return rows, [task["Task Metrics"] for task in tasks if "Task Metrics" in task]

    return run


@pytest.fixture
def measured(logged):
    """Provide a job runner that returns the output rows and the number of shuffle records written."""

    def run(job):
        rows, task_metrics = logged(job)
        return rows, sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        )

    return run


@pytest.fixture
def largest_task(spark, logged, monkeypatch):
    """Provide a job runner that returns the output rows and the maximum shuffle bytes read by any task.

    The job runs in a session configured with too few shuffle partitions.
    """
    monkeypatch.setattr(tuning, "TASK_BYTES", TASK_BYTES)
    settings = {
        "spark.sql.shuffle.partitions": 1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        # By default AQE coalesces partitions smaller than 1 MB, which exceeds the size of these logs.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }

    def run(job):
        with session_settings(spark, settings):
            rows, task_metrics = logged(job)
        shuffle_reads = (metrics["Shuffle Read Metrics"] for metrics in task_metrics)
        return rows, max(
            read["Local Bytes Read"] + read["Remote Bytes Read"]
            for read in shuffle_reads
        )

    return run


def test_similarity_avoids_pairwise_comparison_of_identical_result_sets(
    spark, measured
):
    pairs = [
        (f"wording {query}", f"LAW_{doc}") for query in range(100) for doc in range(30)
    ]
    query_docs_df = spark.createDataFrame(pairs, "query_text string, doc_id string")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        rows, shuffle_records = measured(
            lambda: find_similar_sets(query_docs_df, 0.6, 5)
        )
    assert len(set(rows)) == 500
    assert all(query != other and rest == [30, 1.0] for query, other, *rest in rows)
    assert 0 < shuffle_records < 5 * len(pairs)


def test_refresh_shuffles_result_lists_without_exploding(
    spark, measured, long_lists_dir
):
    rows, shuffle_records = measured(
        lambda: plans.daily_opens_refresh(spark, long_lists_dir)
    )
    assert [row[3:] for row in rows] == [(1, 0)] + [(1, 1)] * (SEARCHES // 2 - 1)
    assert shuffle_records < TOTAL_RESULTS / 4


def test_refresh_supports_ledger_with_one_row_per_document(
    spark, long_lists_dir, tmp_path
):
    refresh.create_daily_opens(LINES.load(spark, long_lists_dir), str(tmp_path))
    store = Store(spark, str(tmp_path))
    ledger = refresh.MENTION_LEDGER
    ledger_df = (
        load_log(spark, long_lists_dir).occurrences().withColumn("occurrences", lit(1))
    )
    store.replace(
        replace(ledger, schema=ledger.schema.replace("doc_list", "doc_id")), ledger_df
    )
    store.commit()
    rows = tuples(
        refresh.refresh_daily_opens(
            DELIVERIES.load(spark, long_lists_dir), str(tmp_path)
        )
    )
    assert [row[3:] for row in rows] == [(1, 0)] + [(1, 1)] * (SEARCHES // 2 - 1)


def test_saturated_bloom_filter_does_not_change_join_result(spark, monkeypatch):
    monkeypatch.setattr(joins, "FILTER_WORDS", 2)
    assert tuples(joins.bloom_semi_join(spark.range(700), spark.range(0, 700, 7))) == [
        (n,) for n in range(0, 700, 7)
    ]


def test_streaming_opens_shuffle_lines_once_and_no_exploded_results(
    spark, measured, long_lists_dir
):
    rows, shuffle_records = measured(
        lambda: streaming.stream_search_doc_opens(spark, long_lists_dir)
    )
    assert [row[3] for row in rows] == [1] * (SEARCHES // 2)
    assert shuffle_records < 1.6 * SEARCHES * BLANK_LINES


def test_line_ingest_splits_large_partition_and_deduplicates_lines(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(landing, "SLICE_LINES", 50)
    lines = [
        (str(source), line_no, "text", datetime(2024, 2, 1))
        for source in range(10, 50)
        for line_no in range(1, 6)
    ]
    data_dir = write_data_dir(tmp_path / "data", log_lines=lines * 2)
    assert (
        tuples(
            landing.LineIngest().catch_up(
                spark, LINES.path(data_dir), str(tmp_path / "store")
            )
        )
        == lines
    )
    assert len(list((tmp_path / "store").glob("lines/*/part=2024-02-01/*.parquet"))) > 1


def test_training_examples_are_shuffled_once(spark, measured, long_lists_dir):
    rows, shuffle_records = measured(
        lambda: models.open_prediction(spark, long_lists_dir)
    )
    assert len(rows) == TOTAL_RESULTS // 5
    assert shuffle_records < 1.5 * TOTAL_RESULTS


def test_hot_key_handling_does_not_change_predictions(spark, monkeypatch, small_dir):
    expected = models.open_prediction(spark, small_dir).toArrow()
    monkeypatch.setattr(open_prediction, "FREQUENT_EXAMPLES", 5)
    monkeypatch.setattr(eventlog, "LISTED_OPENS", 1)
    assert_same_rows(models.open_prediction(spark, small_dir), expected)


def test_list_based_and_row_based_labelling_match_reference(
    spark, monkeypatch, stretched_dir
):
    monkeypatch.setattr(eventlog, "LISTED_OPENS", 2)
    columns = ["source", "block_no", "doc_id", "result_rank", "opened"]
    labelled_df = load_log(spark, stretched_dir).labelled_results.select(*columns)
    assert tuples(labelled_df) == select(
        f"SELECT {', '.join(columns)} FROM results", stretched_dir
    )


def test_monthly_reports_shuffle_exploded_mentions_once(
    spark, measured, long_lists_dir
):
    rows, shuffle_records = measured(
        lambda: plans.stored_reports(spark, long_lists_dir)
    )
    assert sum(report == "daily_opens" for _, report, _ in rows) == SEARCHES // 2
    assert shuffle_records < 1.5 * TOTAL_RESULTS


def test_abandoned_searches_shuffle_lines_once(spark, measured, long_lists_dir):
    rows, shuffle_records = measured(
        lambda: streaming.stream_abandoned_searches(spark, long_lists_dir)
    )
    assert [row[4] for row in rows] == [RESULTS] * (SEARCHES // 2)
    assert shuffle_records < 1.5 * SEARCHES * BLANK_LINES


def test_ingest_shuffles_exploded_documents_only_for_counts(
    spark, measured, long_lists_dir
):
    rows, shuffle_records = measured(lambda: plans.log_ingest(spark, long_lists_dir))
    assert sum(row[4] for row in rows) == TOTAL_RESULTS + SEARCHES // 2
    assert shuffle_records < 1.5 * TOTAL_RESULTS


def test_streaming_blocks_shuffle_lines_once(spark, measured, long_lists_dir):
    rows, shuffle_records = measured(
        lambda: streaming.stream_event_blocks(spark, long_lists_dir)
    )
    assert sum(len(row[6]) for row in rows) == TOTAL_RESULTS + SEARCHES // 2
    assert shuffle_records < 1.5 * SEARCHES * BLANK_LINES


def test_streaming_blocks_have_bounded_task_size(
    spark, largest_task, monkeypatch, long_lists_dir
):
    monkeypatch.setattr(landing, "SLICE_LINES", 100)
    rows, max_task_bytes = largest_task(
        lambda: streaming.stream_event_blocks(spark, long_lists_dir)
    )
    assert sum(len(row[6]) for row in rows) == TOTAL_RESULTS + SEARCHES // 2
    assert 0 < max_task_bytes < 2 * TASK_BYTES


def test_token_lists_round_trip_through_store(spark, tmp_path):
    table = StoredTable(
        "lists", "id int, doc_ids array<string>", "id % 2", token_lists=("doc_ids",)
    )
    rows = [(1, ["B_2", "A_1", "B_2"]), (2, ["A_1"]), (3, []), (4, None)]
    store = Store(spark, str(tmp_path))
    store.append(table, spark.createDataFrame(rows, table.schema))
    assert tuples(store.read(table)) == rows


@pytest.mark.parametrize(
    "given, used",
    [
        (["2", "1GB", "64m"], [10, 16 << 20, 16 << 20]),
        (["50", "1m", "500b"], [50, 1 << 20, 500]),
    ],
)
def test_task_sizing_keeps_finer_settings_and_restores_session_config(
    spark, given, used
):
    key_suffixes = (
        "shuffle.partitions",
        "files.maxPartitionBytes",
        "adaptive.advisoryPartitionSizeInBytes",
    )
    config_keys = [f"spark.sql.{suffix}" for suffix in key_suffixes]
    with session_settings(spark, dict(zip(config_keys, given))):
        with tuning.tasks_sized_for(spark, 10 * tuning.TASK_BYTES):
            assert [int(spark.conf.get(key)) for key in config_keys] == used
        assert [spark.conf.get(key) for key in config_keys] == given


def test_open_counts_shuffle_few_unopened_results(spark, measured, long_lists_dir):
    rows, shuffle_records = measured(
        lambda: operators.daily_open_counts(spark, long_lists_dir)
    )
    assert [row[3] for row in rows] == [1] * (SEARCHES // 2)
    assert shuffle_records < TOTAL_RESULTS / 10


def test_ordered_report_shuffles_few_unopened_results(spark, measured, long_lists_dir):
    rows, shuffle_records = measured(
        lambda: plans.report_order(spark, long_lists_dir).select("report_pos")
    )
    assert rows == [(i + 1,) for i in range(SEARCHES // 2)]
    assert shuffle_records < TOTAL_RESULTS / 10


def test_ordered_report_has_bounded_task_size(spark, largest_task, long_lists_dir):
    rows, max_task_bytes = largest_task(
        lambda: plans.report_order(spark, long_lists_dir).select(
            "report_pos", "open_count"
        )
    )
    assert rows == [(i + 1, 1) for i in range(SEARCHES // 2)]
    assert 0 < max_task_bytes < 2 * TASK_BYTES


def test_global_row_number_has_bounded_task_size(spark, largest_task):
    keys_df = spark.range(10_000).select((col("id") * 7_919 % 10_000).alias("key"))
    rows, max_task_bytes = largest_task(
        lambda: with_global_row_number(keys_df, ["key"], "number")
    )
    assert rows == [(key, key + 1) for key in range(10_000)]
    assert 0 < max_task_bytes < 2 * TASK_BYTES


def test_daily_doc_opens_shuffle_few_unopened_results(spark, measured, long_lists_dir):
    rows, shuffle_records = measured(
        lambda: analytics.daily_doc_opens(spark, long_lists_dir)
    )
    assert [row[2:] for row in rows] == [(1, 1, 0, 0)] * (SEARCHES // 2)
    assert shuffle_records < TOTAL_RESULTS / 10


def test_mentions_known_to_be_unique_are_not_shuffled(spark, measured, long_lists_dir):
    rows, shuffle_records = measured(
        lambda: operators.doc_mentions(spark, long_lists_dir)
    )
    assert [row[-1] for row in rows] == [1] * (TOTAL_RESULTS + SEARCHES // 2)
    assert shuffle_records < TOTAL_RESULTS / 10


def test_position_bias_fits_equivalent_documents_once(spark, measured, long_lists_dir):
    rows, shuffle_records = measured(
        lambda: models.position_bias_model(spark, long_lists_dir)
    )
    assert [row[3] for row in rows] == [1] * TOTAL_RESULTS + [SEARCHES] * RESULTS
    assert shuffle_records < 5 * TOTAL_RESULTS
