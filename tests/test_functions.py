import random
from datetime import datetime

from pyspark.sql.functions import col

from searchtrail.functions import times, tokens
from searchtrail.functions.aggregates import set_fingerprint
from searchtrail.functions.tokens import LEGACY_SHAPES, STANDARD_SHAPES
from tests.support import tuples

CLOSING_DELIMITERS = dict(zip("{[<(\"'", "}]>)\"'"))
WHITESPACE = " \t\n\x0b\f\r"


def evaluate(spark, column_fn, inputs):
    df = spark.createDataFrame([(value,) for value in inputs], "value string")
    return dict(tuples(df.select("value", column_fn(col("value")))))


def reference_tokenize(line):
    """Scan a line character by character and return ``(token, is_span)`` pairs, flagging closed delimited spans."""
    parsed_tokens, start = [], 0
    while start < len(line):
        if line[start] in WHITESPACE:
            start += 1
            continue
        close_index = (
            line.find(CLOSING_DELIMITERS[line[start]], start + 1)
            if line[start] in CLOSING_DELIMITERS
            else -1
        )
        next_space = next(
            (index for index in range(start, len(line)) if line[index] in WHITESPACE),
            len(line),
        )
        end = close_index + 1 if close_index >= 0 else next_space
        parsed_tokens.append((line[start:end], close_index >= 0))
        start = end
    return parsed_tokens


def test_delimited_spans_are_single_tokens(spark):
    cases = {
        "QS {a b} 1001": ["QS", "{a b}", "1001"],
        "[a b] <c d> \"e f\" 'g h' (i j)": [
            "[a b]",
            "<c d>",
            '"e f"',
            "'g h'",
            "(i j)",
        ],
        "{a b": ["{a", "b"],
        "x{a b}": ["x{a", "b}"],
        "{a {b} c}": ["{a {b}", "c}"],
        "{a}b": ["{a}", "b"],
        "a\xa0b": ["a\xa0b"],
        "": [],
    }
    assert evaluate(spark, tokens.tokenize, cases) == cases


def test_token_expressions_match_reference_tokenizer(spark):
    rng = random.Random(0)
    lines = {
        "".join(rng.choices("{{}}[]<>()\"'   \t\nab\xa0\u2028", k=rng.randint(0, 14)))
        for _ in range(5_000)
    }
    expected = {line: reference_tokenize(line) for line in lines}

    def extract_non_span_tokens(line):
        return tokens.all_matches(tokens.mask_spans(line), r"\S+")

    assert evaluate(spark, tokens.tokenize, lines) == {
        line: [token for token, _ in expected[line]] for line in lines
    }
    assert evaluate(spark, extract_non_span_tokens, lines) == {
        line: [token for token, is_span in expected[line] if not is_span]
        for line in lines
    }
    assert evaluate(spark, tokens.first_braced_token, lines) == {
        line: next(
            (token for token, is_span in expected[line] if is_span and token[0] == "{"),
            None,
        )
        for line in lines
    }


def test_patterns_match_whole_tokens(spark):
    def get_matching_tokens(pattern, candidates):
        matches = evaluate(
            spark,
            lambda token: tokens.first_match(token, pattern),
            candidates.split(" "),
        )
        return {token for token in matches.values() if token}

    search_ids = "1001 -123 0123 123 +1234 12a4 --123 1234-"
    doc_ids = "REG011_1 REG011__1 LAW_7 9ZONE1_1 REG011_ REG011_1, REG011_1\u2028"
    assert get_matching_tokens(STANDARD_SHAPES.search_id, search_ids) == {
        "1001",
        "-123",
        "0123",
    }
    assert get_matching_tokens(STANDARD_SHAPES.document, doc_ids) == {
        "REG011_1",
        "REG011__1",
        "LAW_7",
    }
    assert get_matching_tokens(LEGACY_SHAPES.document, doc_ids) == {
        "REG011_1",
        "REG011__1",
        "9ZONE1_1",
    }


def test_all_timestamp_formats_parse_to_wall_clock_time(spark):
    timestamps = [
        "10.03.2024_02:30:00",
        "10/03/2024T02:30:00",
        "10-03-2024_02:30:00+0300",
        "10.03.2024_02:30:00_+0300",
        "2024.03.10_02:30:00",
        "2024-03-10T02:30",
        "2024-03-10T02:30-05:00",
        "2024-03-10T02:30:00Z",
        "Sun,_10_Mar_2024_02:30:00_+0300",
        "Wrongday,_10_Mar_2024_02:30:00",
    ]
    assert set(evaluate(spark, times.parse_stamp, timestamps).values()) == {
        datetime(2024, 3, 10, 2, 30)
    }


def test_invalid_timestamps_parse_to_null(spark):
    timestamps = [
        "31.02.2020_10:00:00",
        "29.02.2023_10:00:00",
        "01.03.2020_00:30",
        "01.03.2020_00:30:00.123",
        "01.03.2020_24:00:00",
        "01.03.2020_23:59:60",
        "01.03.0000_10:00:00",
        "0000-03-01T10:00",
        "Sun,_1_Mar_0000_00:30:00",
        "Sun,_1_MAR_2020_00:30:00",
        "Sun,_0_Mar_2020_00:30:00",
        "2020-03-01T00:30:00Z+0300",
    ]
    assert set(evaluate(spark, times.parse_stamp, timestamps).values()) == {None}


def test_wall_clock_seconds_count_from_year_one(spark):
    timestamps = [
        "0001-01-01 00:00:00",
        "1582-10-10 00:00:01",
        "2024-03-10 02:30:00.999999",
        "9999-12-31 23:59:59",
    ]
    seconds = evaluate(
        spark,
        lambda text: times.to_wall_clock_seconds(text.cast("timestamp_ntz")),
        timestamps,
    )
    elapsed = {ts: datetime.fromisoformat(ts) - datetime.min for ts in timestamps}
    assert seconds == {
        ts: delta.days * 86_400 + delta.seconds for ts, delta in elapsed.items()
    }


def test_normalize_query_normalizes_only_case_and_whitespace(spark):
    cases = {
        "{ Tax \t CODE }": "tax code",
        "{\u00c9t\u00e9\xa0}": "\u00e9t\u00e9\xa0",
        "{{a}": "{a",
        "{ }": None,
        "{}": None,
    }
    assert evaluate(spark, tokens.normalize_query, cases) == cases


def test_document_base_strips_trailing_underscores_and_number(spark):
    cases = {"LAW_7": "LAW", "REG011__1": "REG011", "A_1_2": "A_1"}
    assert evaluate(spark, tokens.document_base, cases) == cases


def test_set_fingerprint_depends_on_members_not_order(spark):
    df = spark.createDataFrame(
        [(group, member) for group in ("abc", "cba", "abd", "ab") for member in group]
    )
    fingerprints = dict(tuples(df.groupBy("_1").agg(set_fingerprint(col("_2")))))
    assert fingerprints["abc"] == fingerprints["cba"]
    assert len(set(fingerprints.values())) == 3
