import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, size, when

from searchtrail import DataQualityError, EventLog, InvalidArgumentError, TokenShapes
from searchtrail.operators import chunks, seams
from searchtrail.operators.chunks import CHUNK_LINES, to_chunks
from searchtrail.operators.quality import validate_blocks, event_presence
from searchtrail.operators.records import build_block_records
from searchtrail.sources.tables import LINES
from tests.sample_logs import ALL_FILES, CARD_SEARCH_LOG, CLEAN_FILES
from tests.support import line_table, tuples


def test_invalid_blocks_are_quarantined_with_reason_and_text(spark):
    validation = validate_blocks(line_table(spark, ALL_FILES))
    assert tuples(validation.rejects) == [
        ("s4.log", 0, None, "orphan", 1, "stray line"),
        ("s4.log", 1, "QS", "missing_id", 2, "QS 04.02.2020_08:00:00 {no results}"),
        ("s4.log", 2, "DOC_OPEN", "missing_date", 3, "DOC_OPEN 5005 REG030_1"),
        (
            "s4.log",
            3,
            "DOC_OPEN",
            "bad_timestamp",
            4,
            "DOC_OPEN 99.99.2020_08:01:00 5005 REG030_2",
        ),
    ]
    assert tuples(validation.complete.groupBy("source").count()) == [
        ("s1.log", 8),
        ("s2.log", 4),
        ("s3.log", 3),
    ]
    assert tuples(validation.log.mentions().groupBy("source").count()) == [
        ("s1.log", 9),
        ("s2.log", 6),
        ("s3.log", 4),
    ]


def test_fail_mode_raises_only_on_rejected_blocks(spark):
    assert validate_blocks(line_table(spark, CLEAN_FILES), "fail").rejects.isEmpty()
    with pytest.raises(DataQualityError, match="s4.log"):
        validate_blocks(line_table(spark, ALL_FILES), "fail")


def test_error_names_required_event_without_mentions(spark):
    log = EventLog.parse(line_table(spark, {"s2.log": CARD_SEARCH_LOG}))
    assert event_presence(log, ["DOC_OPEN"]).count() == 3
    with pytest.raises(DataQualityError, match="no mentions of QS$"):
        event_presence(log, ["QS", "DOC_OPEN"])


def test_parsing_is_independent_of_chunk_size_and_partitioning(
    spark, messy_dir, monkeypatch
):
    monkeypatch.setattr(seams, "BROADCAST_CHUNKS", 0)
    lines_df = LINES.load(spark, messy_dir)
    baseline_log = EventLog.parse(lines_df)
    chunked_log = EventLog.parse(lines_df.repartition(5), chunk_lines=16)
    assert (baseline_log.parsed.chunking.depth, chunked_log.parsed.chunking.depth) == (
        0,
        2,
    )
    assert tuples(build_block_records(chunked_log.parsed)) == tuples(
        build_block_records(baseline_log.parsed)
    )
    assert tuples(chunked_log.outcomes) == tuples(baseline_log.outcomes)
    assert tuples(chunked_log.results) == tuples(baseline_log.results)


def test_task_retries_do_not_change_parsed_blocks(spark, stretched_dir):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    chunks_df = to_chunks(LINES.load(spark, stretched_dir))
    flaky_df = chunks_df.mapInArrow(fail_first_attempt, chunks_df.schema)
    assert tuples(EventLog.parse(flaky_df).blocks) == tuples(
        EventLog.parse(chunks_df).blocks
    )


def test_block_spanning_chunks_is_not_collected_into_one_row(spark):
    num_lines = 3 * CHUNK_LINES
    num_distinct_docs = 2 * CHUNK_LINES
    result_line = concat(
        lit("LAW_"), ((col("id") - 2) % num_distinct_docs).cast("string")
    )
    line = when(col("id") == 1, "QS 01.03.2024_10:00:00 1001").otherwise(result_line)
    log = EventLog.parse(
        spark.range(1, num_lines + 1).select(
            lit("a").alias("source"), col("id").alias("line_no"), line.alias("line")
        )
    )
    assert log.parsed.parts.agg(F.max(size("head_terms"))).first()[0] <= CHUNK_LINES
    assert tuples(log.sized_searches.select("result_count")) == [(num_distinct_docs,)]
    assert tuples(log.results.select("result_rank", "doc_id")) == [
        (n + 1, f"LAW_{n}") for n in range(num_distinct_docs)
    ]


def test_stricter_search_id_pattern_does_not_match_year(spark):
    lines_df = line_table(
        spark,
        {
            "a": "CARD_SEARCH_START 01.03.2024_10:00:00\nyear 2020\nCARD_SEARCH_END\n7205704 LAW_1"
        },
    )
    assert EventLog.parse(lines_df).searches.first().search_id == "2020"
    assert (
        EventLog.parse(lines_df, shapes=TokenShapes(search_id=r"-?\d{5,}"))
        .searches.first()
        .search_id
        == "7205704"
    )


def test_requesting_unparsed_documents_raises(spark):
    log = EventLog.parse(line_table(spark, CLEAN_FILES), terms_of=["DOC_OPEN"])
    assert log.opens.count() == 9
    with pytest.raises(
        InvalidArgumentError, match="without the documents of CARD_SEARCH_START, QS"
    ):
        log.mentions()


@pytest.mark.parametrize("logs", ["messy_dir", "stretched_dir"])
def test_splitting_chunks_by_byte_size_preserves_blocks(
    spark, request, monkeypatch, logs
):
    lines_df = LINES.load(spark, request.getfixturevalue(logs))
    expected = tuples(build_block_records(EventLog.parse(lines_df).parsed))
    monkeypatch.setattr(chunks, "CHUNK_BYTES", 120)
    assert to_chunks(lines_df).filter("piece > 0").count() > 0
    assert tuples(build_block_records(EventLog.parse(lines_df).parsed)) == expected
