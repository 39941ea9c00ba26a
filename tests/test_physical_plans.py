"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re

from pyspark.sql.functions import col, when

from searchtrail import EventLog, read_log_chunks
from searchtrail.operators.joins import skew_join
from searchtrail.operators.lines import (
    extract_line_timestamps,
    assign_sessions_and_blocks,
)
from searchtrail.operators.ordered import top_n_per_group
from searchtrail.operators.parts import ParseOptions, parse_parts
from searchtrail.sources.tables import LINES
from tests.sample_logs import CLEAN_FILES
from tests.support import session_settings, write_folder


def get_physical_plan(df):
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def test_parsing_shuffles_shipped_lines_once_and_skips_shuffle_for_small_files(
    spark, small_dir, tmp_path
):
    shipped_df = LINES.load(spark, small_dir)
    file_chunks_df = read_log_chunks(spark, write_folder(tmp_path, CLEAN_FILES))
    plans = [
        get_physical_plan(parse_parts(logs_df, ParseOptions()))
        for logs_df in (shipped_df, file_chunks_df)
    ]
    assert [plan.count("Exchange") for plan in plans] == [1, 0]
    assert not any("Python" in plan or "received_at" in plan for plan in plans)


def test_span_masking_is_evaluated_once_even_with_filter(spark, small_dir):
    lines_df = LINES.load(spark, small_dir)
    for df in (
        extract_line_timestamps(lines_df),
        parse_parts(lines_df, ParseOptions(events=["QS"])),
    ):
        assert get_physical_plan(df).count(r"\G") == 1


def test_event_filter_is_pushed_down_to_materialized_parts(spark, small_dir):
    plan = get_physical_plan(EventLog.parse(LINES.load(spark, small_dir)).opens)
    assert "EqualTo(event,DOC_OPEN)" in plan
    assert "raw_query" not in plan


def test_windows_over_long_sources_are_partitioned_by_chunk(spark, stretched_dir):
    window_specs = re.findall(
        r"windowspecdefinition\((.*?) ASC",
        get_physical_plan(assign_sessions_and_blocks(LINES.load(spark, stretched_dir))),
    )
    assert window_specs
    assert all("_chunk" in window_spec for window_spec in window_specs)


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 3)
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(top_n_per_group(df, ["key"], ["id"], 2)),
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    skewed_df = spark.range(60_000, numPartitions=8).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    settings = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, settings):
        totals_df = (
            skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
            .groupBy("key")
            .sum("id", "count")
        )
        assert len(totals_df.collect()) == 30_001
    assert "skew=true" in get_physical_plan(totals_df)
