"""Tests for the daily-opens and event-count reports on raw logs, using hand-computed expected results."""

from datetime import date

import pytest

from searchtrail import (
    DataQualityError,
    IngestedLogs,
    InvalidArgumentError,
    count_targets,
    daily_open_counts,
    ingest_lines,
    load_targets,
    read_logs,
    run_daily_opens,
    run_event_count,
)
from searchtrail.cli import main
from searchtrail.operators.counts import INLINE_TARGET_LIMIT
from searchtrail.plans.queries import card_search_doc_opens
from searchtrail.vocabulary import EVENT_WORDS
from tests.sample_logs import ALL_FILES, CARD_SEARCH_LOG, CLEAN_FILES, QUICK_SEARCH_LOG
from tests.support import (
    line_table,
    read_report_lines,
    session_settings,
    tuples,
    write_folder,
)

EXPECTED_OPEN_REPORTS = {
    ("QS", "block"): [
        "01.03.2020, -2002, REG011_3, 1",
        "01.03.2020, 1001, LAW_7, 1",
        "01.03.2020, 1001, REG011_1, 2",
        "02.02.2020, 4004, REG020_1, 1",
    ],
    ("QS", "file"): [
        "01.03.2020, 1001, REG011_1, 1",
        "01.03.2020, 1001, REG011_3, 1",
        "01.03.2020, 1001, REG011_9, 1",
        "02.02.2020, 4004, REG020_1, 1",
        "02.02.2020, 4004, REG020_2, 1",
    ],
    ("CARD_SEARCH_START", "block"): [
        "02.02.2020, 3003, ACC_100, 1",
        "02.02.2020, 3003, EXP411_5, 1",
    ],
    ("CARD_SEARCH_START", "file"): ["02.02.2020, 3003, EXP411_5, 1"],
    ("CARD_SEARCH_END", "block"): [
        "02.02.2020, 3003, ACC_100, 1",
        "02.02.2020, 3003, EXP411_5, 1",
    ],
}
# Each row is (event, target, block-scope count, file-scope count).
EXPECTED_TARGET_COUNTS = [
    ("CARD_SEARCH_START", "ACC_100", 2, 1),
    ("CARD_SEARCH_END", "ACC_100", 1, 1),
    ("QS", "REG011_2", 1, 0),
    ("QS", "REG011_9", 0, 1),
    ("QS", "{lease}", 1, 1),
    ("DOC_OPEN", "REG011_1", 2, 1),
    ("DOC_OPEN", "LAW_7", 1, 1),
    ("DOC_OPEN", "NONE_1", 0, 0),
]


@pytest.fixture
def logs(tmp_path):
    return write_folder(tmp_path / "logs", CLEAN_FILES)


@pytest.fixture
def output(tmp_path):
    return write_folder(tmp_path / "report", {"part-earlier": "earlier"})


@pytest.mark.parametrize(("search_event", "scope"), EXPECTED_OPEN_REPORTS)
def test_daily_opens_overwrites_existing_report(
    spark, logs, output, search_event, scope
):
    assert (
        main(
            [
                "daily-opens",
                logs,
                search_event,
                "DOC_OPEN",
                "--output",
                output,
                "--scope",
                scope,
            ],
            spark,
        )
        == 0
    )
    assert read_report_lines(output) == [EXPECTED_OPEN_REPORTS[search_event, scope]]


@pytest.mark.parametrize("scope", ["block", "file"])
@pytest.mark.parametrize(
    "padding", [0, INLINE_TARGET_LIMIT], ids=["few_targets", "many_targets"]
)
def test_target_counts(spark, scope, padding):
    targets_df = load_targets(
        spark,
        [row[1] for row in EXPECTED_TARGET_COUNTS]
        + [f"PAD_{n}" for n in range(padding)],
    )
    counts = set(
        tuples(
            count_targets(
                line_table(spark, CLEAN_FILES), targets_df, EVENT_WORDS, scope
            )
        )
    )
    assert len(counts) == len(EVENT_WORDS) * targets_df.count()
    assert counts >= {
        (event, target, block_count if scope == "block" else file_count)
        for event, target, block_count, file_count in EXPECTED_TARGET_COUNTS
    }


def test_event_count_overwrites_existing_report_even_without_matches(
    spark, logs, output
):
    assert (
        main(
            [
                "event-count",
                logs,
                "CARD_SEARCH_START",
                "NONE_1, ACC_100",
                "--output",
                output,
            ],
            spark,
        )
        == 0
    )
    assert read_report_lines(output) == [
        ["CARD_SEARCH_START, ACC_100, 2", "CARD_SEARCH_START, NONE_1, 0"]
    ]
    run_event_count(spark, f"{logs}/s1.log", "QS", "NONE_1", output)
    assert read_report_lines(output) == [["QS, NONE_1, 0"]]


@pytest.mark.parametrize(
    ("job", "arguments"),
    [
        (run_event_count, ("qs", "LAW_7")),
        (run_event_count, ("SESSION_START", "LAW_7")),
        (run_event_count, ("QS", " , ")),
        (run_daily_opens, ("DOC_OPEN", "DOC_OPEN")),
        (run_daily_opens, ("QS", "QS")),
    ],
)
def test_invalid_arguments_raise_and_preserve_existing_report(
    spark, logs, output, job, arguments
):
    with pytest.raises(InvalidArgumentError):
        job(spark, logs, *arguments, output)
    assert read_report_lines(output) == [["earlier"]]


@pytest.mark.parametrize("scope", ["block", "file"])
@pytest.mark.parametrize(
    ("text", "absent"),
    [(CARD_SEARCH_LOG, "QS"), ("QS 01.03.2020_09:00:10 1001 REG011_1", "DOC_OPEN")],
    ids=["no_searches", "no_opens"],
)
def test_missing_searches_or_opens_raise_and_preserve_existing_report(
    spark, output, scope, text, absent
):
    with pytest.raises(DataQualityError, match=f"no mentions of {absent}$"):
        run_daily_opens(
            spark, line_table(spark, {"a": text}), "QS", "DOC_OPEN", output, scope=scope
        )
    assert read_report_lines(output) == [["earlier"]]


def test_unmatched_searches_and_opens_produce_empty_report(spark, output):
    lines_df = line_table(
        spark,
        {
            "a": "QS 01.03.2020_09:00:10 1001 LAW_1\nDOC_OPEN 01.03.2020_09:00:20 1001 LAW_2"
        },
    )
    assert run_daily_opens(spark, lines_df, "QS", "DOC_OPEN", output).count() == 0
    assert read_report_lines(output) == [[]]


def test_supports_custom_token_patterns(spark, tmp_path, output):
    text = "CARD_SEARCH_START 01.03.2024_10:00:00\nyear 2020\n7205704 doc-7\nDOC_OPEN 01.03.2024_10:01:00 7205704 doc-7"
    logs_dir = write_folder(tmp_path / "other", {"a.log": text})
    pattern_args = ["--id-pattern", r"\d{5,}", "--doc-pattern", r"doc-\d+"]
    assert (
        main(
            [
                "daily-opens",
                logs_dir,
                "CARD_SEARCH_START",
                "--output",
                output,
                *pattern_args,
            ],
            spark,
        )
        == 0
    )
    assert read_report_lines(output) == [["01.03.2024, 7205704, doc-7, 1"]]


def test_rejects_output_path_containing_input_logs(spark, logs, tmp_path, capsys):
    assert (
        main(["event-count", logs, "QS", "LAW_7", "--output", str(tmp_path)], spark)
        == 1
    )
    assert "would replace the input" in capsys.readouterr().err
    assert (tmp_path / "logs" / "s1.log").read_text() == QUICK_SEARCH_LOG


def test_report_is_sorted_across_part_files(spark, small_dir, output):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        report_df = card_search_doc_opens(spark, small_dir, output)
    lines_per_file = read_report_lines(output)
    assert len(lines_per_file) > 1
    assert [line for file_lines in lines_per_file for line in file_lines] == [
        line for _, line in tuples(report_df.select("report_pos", "report_line"))
    ]


@pytest.mark.parametrize(("scope", "factor"), [("block", 2), ("file", 4)])
def test_duplicating_files_multiplies_counts(spark, scope, factor):
    baseline_counts = tuples(
        daily_open_counts(line_table(spark, ALL_FILES), scope=scope)
    )
    duplicated_files = ALL_FILES | {
        f"copy of {name}": text for name, text in ALL_FILES.items()
    }
    assert tuples(
        daily_open_counts(line_table(spark, duplicated_files), scope=scope)
    ) == [(*key, factor * count) for *key, count in baseline_counts]


def test_duplicate_blocks_within_file_do_not_change_counts(spark):
    files_with_duplicates = {name: text * 3 for name, text in CLEAN_FILES.items()}
    assert tuples(
        daily_open_counts(line_table(spark, files_with_duplicates))
    ) == tuples(daily_open_counts(line_table(spark, CLEAN_FILES)))


def test_cli_lists_and_runs_named_queries(spark, small_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "event_presence" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "event_presence",
                small_dir,
                "--result",
                str(tmp_path / "result"),
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).filter("present").count() == 3
    assert (
        main(
            ["query", "event_presence", small_dir, "--output", str(tmp_path / "other")],
            spark,
        )
        == 1
    )


@pytest.mark.parametrize(
    "report",
    [["daily-opens", "QS"], ["event-count", "DOC_OPEN", "LAW_7,REG030_1,UNSEEN_1"]],
)
def test_reports_from_ingested_tables_match_reports_from_raw_logs(
    spark, logs, tmp_path, output, report
):
    (command, *arguments), root = report, str(tmp_path / "ingested")
    ingest_lines(read_logs(spark, logs), root)
    assert main([command, logs, *arguments, "--output", output], spark) == 0
    expected = read_report_lines(output)
    assert (
        main(
            [command, root, *arguments, "--ingested", "--output", f"{output}-stored"],
            spark,
        )
        == 0
    )
    assert read_report_lines(f"{output}-stored") == expected != [[]]


def test_ingested_tables_prune_date_partitions_and_reject_unsupported_arguments(
    spark, logs, tmp_path, output
):
    ingest_lines(read_logs(spark, logs), str(tmp_path / "ingested"))
    ingested_logs = IngestedLogs.load(spark, str(tmp_path / "ingested"))
    day = date(2020, 3, 1)
    plan = (
        ingested_logs.between(day, day)
        .mentions._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "PartitionFilters: [isnotnull(event_date" in plan
    report_df = run_daily_opens(
        spark, ingested_logs.between(day, day), "QS", "DOC_OPEN", output
    )
    assert {row.event_date for row in report_df.collect()} == {day}
    for event, target, scope in [
        ("CARD_SEARCH_END", "A_7", "block"),
        ("QS", "1001", "block"),
        ("QS", "A_7", "file"),
    ]:
        with pytest.raises(InvalidArgumentError):
            run_event_count(spark, ingested_logs, event, target, output, scope=scope)
    with pytest.raises(InvalidArgumentError):
        run_event_count(spark, ingested_logs, "QS", "LAW_7", ingested_logs.root)
