from datetime import date
from pathlib import Path

import pytest

from searchtrail import InvalidArgumentError, ingest_lines, run_monthly_reports
from searchtrail.cli import main
from tests.sample_logs import CARD_SEARCH_LOG, CLEAN_FILES
from tests.support import line_table, read_report_lines, tuples, write_folder

FEBRUARY_DATE_RANGE = date(2020, 2, 1), date(2020, 2, 29)
EXPECTED_REPORTS = {
    ("2020-02", "daily_opens"): ["02.02.2020, 4004, REG020_1, 1"],
    ("2020-02", "event_count"): [
        "CARD_SEARCH_START, ACC_100, 2",
        "CARD_SEARCH_START, number, 0",
    ],
    ("2020-03", "daily_opens"): [
        "01.03.2020, -2002, REG011_3, 1",
        "01.03.2020, 1001, LAW_7, 1",
        "01.03.2020, 1001, REG011_1, 2",
    ],
    ("2020-03", "event_count"): [
        "CARD_SEARCH_START, ACC_100, 0",
        "CARD_SEARCH_START, number, 0",
    ],
}


@pytest.fixture
def tables(spark, tmp_path):
    return ingest_lines(line_table(spark, CLEAN_FILES), str(tmp_path / "tables")).root


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "reports")


def written(output_dir):
    return {
        tuple(name.partition("=")[2] for name in partition_dir.parts[-2:]): sum(
            read_report_lines(partition_dir), []
        )
        for partition_dir in Path(output_dir).glob("event_month=*/report=*")
    }


def test_rerun_overwrites_only_selected_months_including_empty_reports(
    spark, tables, tmp_path, output
):
    targets_dir = write_folder(tmp_path, {"_ids.txt": "ACC_100\n number \nACC_100\n"})
    assert (
        main(
            ["monthly-reports", tables, f"{targets_dir}/_ids.txt", "--output", output],
            spark,
        )
        == 0
    )
    assert written(output) == EXPECTED_REPORTS
    corrected_logs = ingest_lines(
        line_table(spark, {"s2.log": CARD_SEARCH_LOG}), str(tmp_path / "corrected")
    )
    run_monthly_reports(spark, corrected_logs, "EXP411_5", output, *FEBRUARY_DATE_RANGE)
    february_reports = {
        ("2020-02", "daily_opens"): [],
        ("2020-02", "event_count"): ["CARD_SEARCH_START, EXP411_5, 1"],
    }
    assert written(output) == EXPECTED_REPORTS | february_reports
    assert run_monthly_reports(
        spark, corrected_logs, "EXP411_5", output, date(2021, 1, 1)
    ).isEmpty()
    assert written(output) == EXPECTED_REPORTS | february_reports


def test_prunes_partitions_outside_date_range(spark, tables, output):
    # Corrupt the March partition so the job fails if it reads those files.
    for part_file in Path(tables).glob("*/event_date=2020-03-01/*.parquet"):
        part_file.write_bytes(b"no parquet")
    result_df = run_monthly_reports(
        spark, tables, "ACC_100,number", output, *FEBRUARY_DATE_RANGE
    )
    assert tuples(result_df) == [
        (*key, line)
        for key, lines in EXPECTED_REPORTS.items()
        if "2020-02" in key
        for line in lines
    ]


def test_rejects_reversed_date_range_and_output_overwriting_input(
    spark, tables, output
):
    with pytest.raises(InvalidArgumentError):
        run_monthly_reports(
            spark, tables, "ACC_100", output, *reversed(FEBRUARY_DATE_RANGE)
        )
    with pytest.raises(InvalidArgumentError):
        run_monthly_reports(spark, tables, "ACC_100", tables)
