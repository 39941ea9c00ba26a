import gzip
import random
import re

import pytest

from searchtrail import (
    InvalidArgumentError,
    SchemaError,
    load_targets,
    read_log_chunks,
    read_logs,
)
from searchtrail.operators.chunks import CHUNK_LINES, to_chunks
from searchtrail.sources.tables import LINES
from searchtrail.sources.text_logs import MAX_WHOLE_FILE_BYTES
from tests.support import session_settings, tuples, write_folder

PARAMETRIZE_READERS = pytest.mark.parametrize(
    "whole_file_bytes", [MAX_WHOLE_FILE_BYTES, 0], ids=["whole", "by_splits"]
)


def build_numbered_lines(source, content):
    lines = re.split("\r\n|\r|\n", content.decode("utf-8-sig", errors="replace"))
    return [
        (source, line_no, line)
        for line_no, line in enumerate(lines if lines[-1] else lines[:-1], 1)
    ]


@PARAMETRIZE_READERS
def test_decodes_arbitrary_bytes_as_utf8_with_replacement(
    spark, tmp_path, whole_file_bytes
):
    # Synthetic files, deliberately corrupted with truncated, overlong and surrogate byte sequences.
    rng = random.Random(1)
    fragments = [
        b"\n",
        b"\r",
        b"\r\n",
        b"a",
        b" ",
        b"\x00",
        "\ufeff\u2028\x85".encode(),
        b"\xef\xbb\xbf",
    ]
    fragments += [
        bytes([byte])
        for byte in b"\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe2\xed\xf0\xf1\xf4\xf5\xff"
    ]
    files = {
        f"{index}.log": b"".join(rng.choices(fragments, k=rng.choice([0, 1, 3, 400])))
        for index in range(120)
    }
    files |= {
        "mark.log": b"\xef\xbb\xbf",
        "marked.log": b"\xef\xbb\xbf\n\xef\xbb\xbfa\n\n",
    }
    expected = sorted(
        row
        for source, content in files.items()
        for row in build_numbered_lines(source, content)
    )
    assert (
        tuples(read_logs(spark, write_folder(tmp_path, files), whole_file_bytes))
        == expected
    )


@PARAMETRIZE_READERS
def test_sources_are_unescaped_relative_paths_and_exclude_hidden_files(
    spark, tmp_path, whole_file_bytes
):
    names = ["a b (2).log", "50%25+.log", "[x]{y}*?#.log", "day=1/a.log", "day=2/a.log"]
    files = dict.fromkeys(
        [*names, "_SUCCESS", "_a=b", ".a.log.tmp", "_tmp/a.log"], "text"
    )
    folder = write_folder(
        tmp_path / "in [1]", files | {"old.log.gz": gzip.compress(b"text")}
    )
    assert tuples(read_logs(spark, folder, whole_file_bytes)) == [
        (name, 1, "text") for name in sorted([*names, "old.log.gz"])
    ]
    assert tuples(
        read_logs(spark, f"file://{folder}/{names[0]}", whole_file_bytes)
    ) == [(names[0], 1, "text")]


@pytest.mark.parametrize("split_bytes", [997, 20_000])
def test_line_numbers_are_independent_of_input_splits(spark, tmp_path, split_bytes):
    rng = random.Random(2)
    lines = (
        rng.choice(["", "same", "\u044f" * rng.randint(1, 40)])
        + rng.choice(["\n", "\r\n"])
        for _ in range(3_000)
    )
    files = {
        "big.log": ("x" * 5_000 + "\n" + "".join(lines)).encode(),
        "small.log": b"one\ntwo",
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        lines_df = read_logs(spark, write_folder(tmp_path, files), whole_file_bytes=100)
    assert tuples(lines_df) == [
        row
        for source, content in files.items()
        for row in build_numbered_lines(source, content)
    ]


@pytest.mark.parametrize(
    "whole_file_bytes", [MAX_WHOLE_FILE_BYTES, 1_000], ids=["whole", "mixed"]
)
def test_file_chunks_match_line_table_chunks(spark, tmp_path, whole_file_bytes):
    line_counts = [3, CHUNK_LINES - 1, CHUNK_LINES, 2 * CHUNK_LINES + 1]
    folder = write_folder(
        tmp_path,
        {f"{count}.log": "\n".join(map(str, range(count))) for count in line_counts},
    )
    actual_df = read_log_chunks(spark, folder, whole_file_bytes)
    expected_df = to_chunks(read_logs(spark, folder))
    assert tuples(actual_df) == tuples(expected_df)


@pytest.mark.parametrize(
    ("path", "complaint"),
    [
        ("{}/missing", "does not exist"),
        ("{}", "is empty"),
        (" ", "is blank"),
        ("nowhere://logs", "cannot be read"),
    ],
)
def test_rejects_invalid_log_paths(spark, tmp_path, path, complaint):
    with pytest.raises(InvalidArgumentError, match=complaint):
        read_logs(spark, path.format(write_folder(tmp_path, {"_SUCCESS": ""})))


def test_load_targets_accepts_file_list_or_single_id(spark, tmp_path):
    path = write_folder(tmp_path, {"a,b.txt": "A_1\r\n\n B_2,C_3 \nA_1"}) + "/a,b.txt"
    assert tuples(load_targets(spark, path)) == [("A_1",), ("B_2,C_3",)]
    assert tuples(load_targets(spark, "A_1, B_2,A_1,")) == [("A_1",), ("B_2",)]
    assert tuples(load_targets(spark, "01.03.2020_09:00:00")) == [
        ("01.03.2020_09:00:00",)
    ]
    assert tuples(load_targets(spark, ["a_1\xa0", None, "\tA_1"])) == [
        ("A_1",),
        ("a_1\xa0",),
    ]


@pytest.mark.parametrize("target", ["", " ", ", ,", [], None])
def test_rejects_blank_target_arguments(spark, target):
    with pytest.raises(InvalidArgumentError, match="names no target"):
        load_targets(spark, target)


def test_schema_error_lists_missing_columns_and_type_mismatches(spark):
    with pytest.raises(
        SchemaError,
        match="line_no must be bigint but is string; line must be string but is missing",
    ):
        LINES.check(spark.createDataFrame([], "source string, line_no string"))


@pytest.mark.parametrize("name", ["_ids.txt", ".ids", "ids._COPYING_"])
def test_load_targets_reads_hidden_files(spark, tmp_path, name):
    folder = write_folder(tmp_path, {name: "LAW_1\n LAW_2\n"})
    assert tuples(load_targets(spark, f"{folder}/{name}")) == [("LAW_1",), ("LAW_2",)]
