"""What an incremental job reads for a small batch does not grow with unrelated history."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from searchtrail.plans.merge import merge_deliveries
from searchtrail.plans.refresh import DAILY_OPENS, refresh_daily_opens
from searchtrail.sources.tables import DELIVERIES, SHIPPED_LINES
from searchtrail.storage import index
from searchtrail.storage.store import Store
from searchtrail.streaming.activity import ActivityPeriods
from searchtrail.streaming.events import AbandonedSearches, EventBlocks, SearchDocOpens
from searchtrail.streaming.file_counts import EventDocCounts
from tests.support import run_concurrently, write_data_dir

FILE_JOBS = [refresh_daily_opens, merge_deliveries]
JOBS = [
    *FILE_JOBS,
    EventBlocks,
    SearchDocOpens,
    AbandonedSearches,
    ActivityPeriods,
    EventDocCounts,
]
BUCKET_ROWS = 50
SHORT_HISTORY, LONG_HISTORY = 100, 1_000


def tables(folder, sessions, line_count):
    """A data folder with the first lines of a session for each ``(source, time)``, as lines and as files."""
    lines, files = [], []
    for number, (source, time) in enumerate(sessions):
        stamps = (
            f"{time + timedelta(minutes=minute):%d.%m.%Y_%H:%M:%S}"
            for minute in range(line_count)
        )
        texts = [
            f"{'DOC_OPEN' if place else 'QS'} {stamp} 1001 LAW_1"
            for place, stamp in enumerate(stamps)
        ]
        lines += [
            (source, line_no, text, time) for line_no, text in enumerate(texts, 1)
        ]
        files.append(
            (
                number,
                source,
                time + timedelta(minutes=line_count),
                "\n".join(texts).encode(),
            )
        )
    return write_data_dir(folder, log_lines=lines, log_files=files)


@pytest.fixture(scope="module")
def rows_read(spark, tmp_path_factory):
    """Per job and length of history: the rows of the stored files that one late line makes it open."""
    opened, read = {}, Store.read
    own = ("own", datetime(2024, 3, 20, 12))

    def recording(store, table, partitions=None):
        rows = read(store, table, partitions)
        # The two file jobs return a lazy report on everything stored, which the update itself does not evaluate.
        if partitions is not None or table.name not in (
            DAILY_OPENS.name,
            "line_counts",
        ):
            opened.get(store.root, set()).update(rows.inputFiles())
        return rows

    def apply(job, data_dir, root):
        if job in FILE_JOBS:
            return job(DELIVERIES.load(spark, data_dir), root)
        store = Store(spark, root)
        by_files = job is EventDocCounts
        stream = job(spark.sql("SELECT 'LAW_1' AS doc_id")) if by_files else job()
        stream.apply(
            store,
            stream.prepare(
                (DELIVERIES if by_files else SHIPPED_LINES).load(spark, data_dir)
            ),
        )
        return store.commit()

    def measure(case):
        job, history = case
        folder = base / f"{job.__name__}-{history}"
        others = [
            (f"other-{number}", datetime(2024, 1, 1 + number % 3, 12))
            for number in range(history)
        ]
        apply(
            job,
            tables(folder / "history", [own, *others], 2),
            root := str(folder / "store"),
        )
        opened[root] = set()
        apply(job, tables(folder / "late", [own], 3), root)
        return sum(
            pq.read_metadata(file.removeprefix("file://")).num_rows
            for file in opened[root]
        )

    base = tmp_path_factory.mktemp("history")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(index, "BUCKET_ROWS", BUCKET_ROWS)
        patch.setattr(Store, "read", recording)
        return run_concurrently(
            measure,
            [
                (job, history)
                for job in JOBS
                for history in (SHORT_HISTORY, LONG_HISTORY)
            ],
        )


@pytest.mark.parametrize("job", JOBS)
def test_ten_times_the_history_is_not_read(rows_read, job):
    assert (
        0
        < rows_read[job, LONG_HISTORY].result()
        <= rows_read[job, SHORT_HISTORY].result() + BUCKET_ROWS
    )
