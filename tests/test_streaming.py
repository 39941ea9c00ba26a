"""A streaming job ends with the result of its SQL statement, however its input is batched, resent or interrupted."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from searchtrail.operators.chunks import CHUNK_LINES
from searchtrail.plain_sql import load_statement
from searchtrail.sources.targets import load_watch_list
from searchtrail.storage.store import Store
from searchtrail.streaming import queries
from searchtrail.streaming.activity import ActivityPeriods, HourlyActivity, WatchedOpens
from searchtrail.streaming.events import AbandonedSearches, EventBlocks, SearchDocOpens
from searchtrail.streaming.file_counts import EventDocCounts
from searchtrail.streaming.landing import LineIngest, land_and_reparse
from tests.support import (
    assert_same_rows,
    run_sql,
    run_concurrently,
    tuples,
    write_rows,
)

JOBS = {
    LineIngest: (queries.stream_line_ingest, load_statement("streaming/landed_lines")),
    EventBlocks: (
        queries.stream_event_blocks,
        load_statement("streaming/complete_blocks"),
    ),
    SearchDocOpens: (
        queries.stream_search_doc_opens,
        load_statement("operators/daily_open_counts"),
    ),
    AbandonedSearches: (
        queries.stream_abandoned_searches,
        load_statement("streaming/abandoned_searches"),
    ),
    HourlyActivity: (
        queries.stream_hourly_activity,
        load_statement("streaming/hourly_activity"),
    ),
    ActivityPeriods: (
        queries.stream_activity_periods,
        load_statement("streaming/activity_periods"),
    ),
    WatchedOpens: (
        queries.stream_watched_opens,
        load_statement("streaming/watched_opens"),
    ),
    EventDocCounts: (
        queries.stream_event_doc_count,
        load_statement("streaming/file_target_counts", "file_lines"),
    ),
}


class StreamInputDir:
    """An input folder into which a test drops one file of lines at a time."""

    def __init__(self, spark, job, folder):
        self.spark, self.job, self.drops = spark, job, 0
        self.path = str(folder / "in")
        self.root = str(folder / "out")

    def deliver(self, rows):
        self.drops += 1
        write_rows(f"{self.path}/{self.drops}.parquet", self.job.input.name, rows)
        return self.job.catch_up(self.spark, self.path, self.root)


@pytest.fixture(scope="module", params=["medium_dir", "empty_dir"])
def in_one_batch(spark, request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, run_concurrently(lambda kind: JOBS[kind][0](spark, data_dir), JOBS)


@pytest.fixture(scope="module", params=["messy_dir", "stretched_dir"])
def in_shuffled_batches(spark, request, tmp_path_factory):
    """Each job's result after two overlapping batches, a restart, and a small late batch with more resent rows."""
    data_dir = request.getfixturevalue(request.param)
    folder = tmp_path_factory.mktemp("batches")

    def run(kind):
        job = (
            kind(load_watch_list(spark, data_dir))
            if kind in (WatchedOpens, EventDocCounts)
            else kind()
        )
        path = str(folder / kind.__name__ / "in")
        root = str(folder / kind.__name__ / "out")
        rows = [
            tuple(row.values())
            for row in pq.read_table(job.input.path(data_dir)).to_pylist()
        ]
        random.Random(5).shuffle(rows)
        half, most = len(rows) // 2, len(rows) * 19 // 20
        write_rows(f"{path}/0.parquet", job.input.name, rows[:half])
        write_rows(f"{path}/1.parquet", job.input.name, rows[half - 20 : most])
        job.catch_up(spark, path, root, files_per_batch=1)
        write_rows(f"{path}/2.parquet", job.input.name, rows[most:] + rows[:20])
        return job.catch_up(spark, path, root), Store(spark, root).version

    return data_dir, run_concurrently(run, JOBS)


@pytest.mark.parametrize("kind", JOBS)
def test_query_equals_its_statement(in_one_batch, kind):
    data_dir, results = in_one_batch
    assert_same_rows(results[kind].result(), run_sql(JOBS[kind][1], data_dir))


@pytest.mark.parametrize("kind", JOBS)
def test_result_does_not_depend_on_batching(in_shuffled_batches, kind):
    data_dir, results = in_shuffled_batches
    result, commits = results[kind].result()
    assert commits == 3
    assert_same_rows(result, run_sql(JOBS[kind][1], data_dir))


def test_a_file_that_arrives_with_an_old_date_is_not_ignored(spark, tmp_path):
    inbox = StreamInputDir(spark, LineIngest(), tmp_path)
    inbox.deliver([("a", 1, "recent")])
    write_rows(
        f"{inbox.path}/old.parquet", "log_lines", [("a", 2, "restored from a backup")]
    )
    os.utime(f"{inbox.path}/old.parquet", (10**9, 10**9))
    assert inbox.job.catch_up(spark, inbox.path, inbox.root).count() == 2


def test_a_running_job_picks_up_new_files(spark, tmp_path):
    job = LineIngest()
    path = str(tmp_path / "in")
    root = str(tmp_path / "out")
    write_rows(f"{path}/1.parquet", "log_lines", [("a", 1, "first")])
    running = job.start(job.input.stream(spark, path), root, interval="1 second")
    try:
        running.processAllAvailable()
        write_rows(
            tmp_path / "2.parquet", "log_lines", [("a", 1, "first"), ("a", 2, None)]
        )
        (tmp_path / "2.parquet").rename(f"{path}/2.parquet")
        running.processAllAvailable()
    finally:
        running.stop()
    assert tuples(job.read(spark, root)) == [
        ("a", 1, "first", None),
        ("a", 2, None, None),
    ]


@pytest.mark.parametrize(
    "commits_first", [False, True], ids=["before_commit", "after_commit"]
)
def test_a_batch_that_is_cut_short_counts_once(
    spark, tmp_path, monkeypatch, commits_first
):
    inbox = StreamInputDir(spark, HourlyActivity(), tmp_path)
    inbox.deliver([("a", 1, "QS 01.03.2024_10:00:00")])
    commit = Store.commit

    def stop(store):
        if commits_first:
            commit(store)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "commit", stop)
        inbox.deliver([("a", 2, "QS 01.03.2024_10:10:00")])
    assert inbox.job.read(spark, inbox.root).first().line_count == (
        2 if commits_first else 1
    )
    assert inbox.deliver([("a", 3, "QS 01.03.2024_10:20:00")]).first().line_count == 3


def test_late_lines_complete_split_and_spoil_a_block(spark, tmp_path):
    inbox = StreamInputDir(spark, EventBlocks(), tmp_path)

    def blocks_after(*lines):
        return tuples(
            inbox.deliver([("a", *line) for line in lines]).select(
                "first_line_no", "last_line_no", "doc_ids"
            )
        )

    assert blocks_after((1, "QS 01.03.2024_10:00:00"), (6, "LAW_2")) == []
    assert blocks_after((2, "1001 LAW_1")) == [(1, 6, ["LAW_1", "LAW_2"])]
    assert blocks_after((5, "DOC_OPEN 02.03.2024_10:00:00 1001")) == [
        (1, 2, ["LAW_1"]),
        (5, 6, ["LAW_2"]),
    ]
    assert blocks_after((3, "31.02.2024_10:00:00")) == [(5, 6, ["LAW_2"])]


def test_a_late_open_after_midnight_withdraws_an_abandoned_search(spark, tmp_path):
    inbox = StreamInputDir(spark, AbandonedSearches(), tmp_path)
    far = 5 * CHUNK_LINES
    searched = [("a", 1, "QS 01.03.2024_23:45:00 1001 LAW_1"), ("a", 2, "SESSION_END")]
    assert (
        inbox.deliver(
            [*searched, ("a", far, "DOC_OPEN 02.03.2024_00:15:01 1001 LAW_1")]
        ).count()
        == 1
    )
    assert (
        inbox.deliver(
            [("a", far + 1, "DOC_OPEN 02.03.2024_00:15:00 1001 LAW_9")]
        ).count()
        == 0
    )


def test_a_late_line_joins_two_periods(spark, tmp_path):
    inbox = StreamInputDir(spark, ActivityPeriods(), tmp_path)
    assert (
        inbox.deliver(
            [("a", 1, "01.03.2024_23:30:00"), ("a", 3, "02.03.2024_00:30:00")]
        ).count()
        == 2
    )
    joined = inbox.deliver([("a", 2, "DOC_OPEN 02.03.2024_00:00:00")])
    assert tuples(joined.select("line_count", "open_lines")) == [(3, 1)]


def test_only_the_surroundings_of_a_new_line_are_parsed_again(spark, tmp_path):
    inbox = StreamInputDir(spark, EventBlocks(), tmp_path)
    inbox.deliver(
        [
            ("a", chunk * CHUNK_LINES + line, "QS")
            for chunk in range(20)
            for line in (5, 6)
        ]
    )
    batch = spark.createDataFrame(
        [("a", 10 * CHUNK_LINES + 1, "late", None)], inbox.job.input.schema
    )
    before = land_and_reparse(Store(spark, inbox.root), batch, ["QS"]).before
    assert tuples(before.blocks().select("first_line_no")) == [
        (9 * CHUNK_LINES + 6,),
        (10 * CHUNK_LINES + 5,),
        (10 * CHUNK_LINES + 6,),
    ]
