"""Tests for the persisted output of table-writing jobs, including idempotency and failure recovery."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from searchtrail import DataQualityError, SchemaError, daily_open_counts
from searchtrail.cli import main
from searchtrail.operators.chunks import CHUNK_LINES
from searchtrail.operators.matching import count_opens_from_mentions
from searchtrail.plain_sql import with_shared_ctes, load_statement
from searchtrail.plans import ingest, queries
from searchtrail.plans.compaction import compact_files
from searchtrail.plans.merge import create_line_table, merge_deliveries, read_line_table
from searchtrail.plans.refresh import (
    create_daily_opens,
    read_daily_opens,
    refresh_daily_opens,
)
from searchtrail.plans.requests import process_requests
from searchtrail.sources.tables import (
    COUNT_REQUESTS,
    DELIVERIES,
    SHIPPED_LINES,
    TARGET_FILES,
)
from searchtrail.storage.store import Store
from searchtrail.storage.tables import append_missing, replace_table
from tests.sample_logs import ALL_FILES, CLEAN_FILES
from tests.support import assert_same_rows, line_table, run_sql, tuples


class SimulatedFailure(Exception):
    pass


def stop(*_):
    raise SimulatedFailure


def delivered(spark, files):
    rows = [
        (index, source, datetime(2024, 1, 1), text.encode())
        for index, (source, text) in enumerate(files.items())
    ]
    return spark.createDataFrame(rows, DELIVERIES.schema)


def test_ingest_retry_after_failure_matches_clean_run(spark, tmp_path, monkeypatch):
    lines_df = line_table(spark, ALL_FILES)
    output = str(tmp_path / "restarted")
    ingest.ingest_lines(
        line_table(spark, {"stale": "QS 01.01.1999_00:00:00 1001 LAW_1"}), output
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(ingest, "replace_table", lambda *args: stop(replace_table(*args)))
        ingest.ingest_lines(lines_df, output)
    retried_run = ingest.ingest_lines(lines_df, output)
    clean_run = ingest.ingest_lines(lines_df, str(tmp_path / "clean"))
    assert list(map(tuples, retried_run)) == list(map(tuples, clean_run))
    assert retried_run.quarantine.count() == 4
    assert spark.read.parquet(f"{output}/mentions/event_date=2020-03-01").count() == 9
    assert tuples(count_opens_from_mentions(retried_run.mentions)) == tuples(
        daily_open_counts(lines_df)
    )


def test_appending_overlapping_batches_with_retry_matches_full_ingest(
    spark, tmp_path, monkeypatch
):
    files = list(ALL_FILES.items())
    output = str(tmp_path / "appended")
    first_batch_df = line_table(spark, dict(files[1:]))
    second_batch_df = line_table(spark, dict([files[0], files[-1]]))
    ingest.append_lines(first_batch_df, output)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(
            ingest, "append_missing", lambda *args: stop(append_missing(*args))
        )
        ingest.append_lines(second_batch_df, output)
    full_ingest = ingest.ingest_lines(
        line_table(spark, ALL_FILES), str(tmp_path / "whole")
    )
    assert list(map(tuples, ingest.append_lines(second_batch_df, output))) == list(
        map(tuples, full_ingest)
    )


def test_ingesting_new_date_does_not_read_or_modify_other_partitions(spark, tmp_path):
    def ingest_file(name, text):
        (tmp_path / name).write_text(text)
        assert (
            main(
                ["ingest", str(tmp_path / name), "--output", str(tmp_path / "tables")],
                spark,
            )
            == 0
        )

    ingest_file("old.log", "QS 01.01.1999_00:00:00 1001 LAW_1")
    old_files = list(tmp_path.glob("tables/*/event_date=1999-01-01/*.parquet"))
    # Corrupt the existing partition so the job fails if it reads these files.
    for file in old_files:
        file.write_text("damaged")
    ingest_file("new.log", "QS 02.01.1999_00:00:00 1002 LAW_2")
    assert [file.read_text() for file in old_files] == ["damaged"] * 2
    new_logs = ingest.IngestedLogs.load(spark, str(tmp_path / "tables")).between(
        date(1999, 1, 2)
    )
    assert tuples(new_logs.mentions.select("source", "doc_id")) == [
        ("new.log", "LAW_2")
    ]


def test_quarantine_splits_long_rejected_block_into_bounded_rows_without_data_loss(
    spark, tmp_path
):
    orphan_lines = [f"stray {index}" for index in range(2 * CHUNK_LINES)]
    quarantine_df = ingest.ingest_lines(
        line_table(spark, {"a": "\n".join(orphan_lines)}), str(tmp_path)
    ).quarantine
    parts = [
        lines
        for _, lines in tuples(
            quarantine_df.filter("reason = 'orphan'").select(
                "part_line_no", "raw_lines"
            )
        )
    ]
    assert [line for lines in parts for line in lines] == orphan_lines
    assert max(map(len, parts)) <= CHUNK_LINES


def test_ingest_validates_input_before_writing(spark, tmp_path):
    with pytest.raises(SchemaError):
        ingest.ingest_lines(line_table(spark, ALL_FILES).drop("line_no"), str(tmp_path))
    with pytest.raises(DataQualityError):
        ingest.ingest_lines(
            line_table(spark, ALL_FILES), str(tmp_path), on_error="fail"
        )
    assert not list(tmp_path.iterdir())


def test_compaction_preserves_all_lines_and_reduces_file_count(
    spark, messy_dir, tmp_path
):
    compact_files(delivered(spark, CLEAN_FILES), str(tmp_path))
    compacted = compact_files(
        DELIVERIES.load(spark, messy_dir).repartition(20), str(tmp_path)
    )
    assert_same_rows(
        compacted.lines, run_sql(with_shared_ctes("FROM file_lines"), messy_dir)
    )
    assert len(compacted.lines.inputFiles()) == 1
    with pytest.raises(DataQualityError, match="differ from the manifest by -1"):
        compacted._replace(lines=compacted.lines.filter(col("line_no") > 1)).reconcile()


def test_merge_is_atomic_and_idempotent(spark, messy_dir, tmp_path, monkeypatch):
    root = str(tmp_path)
    deliveries_df = DELIVERIES.load(spark, messy_dir)
    create_line_table(SHIPPED_LINES.load(spark, messy_dir), root)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Store, "commit", stop)
        merge_deliveries(deliveries_df, root)
    assert_same_rows(
        read_line_table(spark, root),
        run_sql(with_shared_ctes("FROM table_lines"), messy_dir),
    )

    merge_deliveries(deliveries_df, root)
    merged_df = read_line_table(spark, root)
    assert_same_rows(
        merged_df, run_sql(with_shared_ctes("FROM merged_lines"), messy_dir)
    )

    assert tuples(
        merge_deliveries(deliveries_df, root)
        .filter("line_count > 0")
        .select("action")
        .distinct()
    ) == [
        ("kept",),
        ("unchanged",),
    ]
    assert sorted(read_line_table(spark, root).inputFiles()) == sorted(
        merged_df.inputFiles()
    )


def test_incremental_refresh_matches_full_recompute(spark, messy_dir, tmp_path):
    queries.daily_opens_refresh(spark, messy_dir, str(tmp_path))
    rerun_df = refresh_daily_opens(DELIVERIES.load(spark, messy_dir), str(tmp_path))
    assert rerun_df.filter("old_count != new_count").isEmpty()
    expected = run_sql(
        load_statement("operators/daily_open_counts", "merged_lines"), messy_dir
    )
    assert_same_rows(read_daily_opens(spark, str(tmp_path)), expected)


def test_refresh_matches_across_files_and_preserves_other_partitions(
    spark, tmp_path, monkeypatch
):
    root = str(tmp_path)
    march_dates = [date(2020, 3, 1)]
    create_daily_opens(line_table(spark, CLEAN_FILES), root)
    original_rows = tuples(read_daily_opens(spark, root))
    march_files = read_daily_opens(spark, root, march_dates).inputFiles()
    deliveries_df = delivered(
        spark, {"s3.log": "", "new.log": "QS 02.02.2020_18:00:00 3003 ACC_100"}
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Store, "commit", stop)
        refresh_daily_opens(deliveries_df, root)
    assert tuples(read_daily_opens(spark, root)) == original_rows

    assert tuples(
        refresh_daily_opens(deliveries_df, root).filter("old_count != new_count")
    ) == [
        (date(2020, 2, 2), "3003", "ACC_100", 0, 1),
        (date(2020, 2, 2), "4004", "REG020_1", 1, 0),
    ]
    assert read_daily_opens(spark, root, march_dates).inputFiles() == march_files


def test_invalid_requests_are_written_with_rejection_reason(spark, tmp_path):
    requests = [
        (1, "QS", "list.txt"),
        (2, "qs", "LAW_7"),
        (3, None, None),
        (4, "QS", "blank.txt"),
        (5, "DOC_OPEN", None),
    ]
    process_requests(
        spark.createDataFrame(requests, COUNT_REQUESTS.schema),
        spark.createDataFrame(
            [("list.txt", "LAW_7"), ("blank.txt", " ")], TARGET_FILES.schema
        ),
        line_table(spark, CLEAN_FILES),
        str(tmp_path),
    )
    assert tuples(spark.read.parquet(f"{tmp_path}/counts")) == [(1, "QS", "LAW_7", 1)]
    assert tuples(
        spark.read.parquet(f"{tmp_path}/invalid").select("request_id", "reason")
    ) == [
        (2, "unknown_event"),
        (3, "unknown_event"),
        (4, "no_targets"),
        (5, "no_targets"),
    ]
