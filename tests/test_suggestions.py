"""Tests for query completions and spelling corrections. The search queries built here are synthetic."""

import random
from os.path import commonprefix

import pytest

from searchtrail import EventLog
from searchtrail.analytics import queries, suggestions
from searchtrail.operators import edit_join
from tests.support import line_table, select, tuples


def bounded_edit_distance(left, right, max_distance=2):
    """Return the brute-force edit distance if it is at most ``max_distance``, otherwise some larger value."""
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    if not left or not right or not max_distance:
        return len(left) + len(right)
    suffix_pairs = [(left[1:], right), (left, right[1:]), (left[1:], right[1:])]
    return 1 + min(
        bounded_edit_distance(*pair, max_distance - 1) for pair in suffix_pairs
    )


def brute_force_close_pairs(left_texts, right_texts):
    pairs = (
        (left, right)
        for left in left_texts
        for right in right_texts
        if abs(len(left) - len(right)) <= 2
    )
    return sorted(
        (*pair, distance)
        for pair in pairs
        if (distance := bounded_edit_distance(*pair)) <= 2
    )


def create_text_df(spark, texts):
    return (
        spark.createDataFrame([(text,) for text in texts], "text string")
        .coalesce(1)
        .cache()
    )


def create_search_log(spark, searches):
    """Build an event log with one file per ``(query, search_id, succeeds)`` tuple.

    A successful search returns a document and opens it.
    """
    timestamp, files = "01.03.2024_10:00:00", {}
    for index, (query, search_id, succeeds) in enumerate(searches):
        outcome = f"LAW_1\nDOC_OPEN {timestamp} {search_id} LAW_1" if succeeds else ""
        files[f"{index}.log"] = f"QS {timestamp} {{{query}}} {search_id} {outcome}"
    return EventLog.parse(line_table(spark, files))


@pytest.mark.parametrize("crowd", [1, 1_000])
def test_edit_distance_join_matches_brute_force_for_any_max_bucket_size(spark, crowd):
    rng, alphabet = random.Random(3), "aб😀 "
    base_texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in (1, 2, 3, 4, 5, 7, 9, 16, 17, 30)
    ]

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    left_texts, right_texts = (
        {apply_random_edits(text) for text in base_texts * 25} - {""} for _ in range(2)
    )
    pairs_df = edit_join.edit_distance_join(
        create_text_df(spark, [*left_texts, "", None]),
        create_text_df(spark, [*right_texts, None]),
        crowd,
    )
    assert tuples(pairs_df) == brute_force_close_pairs(left_texts, right_texts)


def test_templated_texts_avoid_all_pairs_comparison(spark):
    numbers = random.Random(4).sample(range(10**7, 10**8), 2_000)
    texts = [f"the tax code and its article {number}" for number in numbers]
    left_df, right_df = (
        edit_join._with_text_id(create_text_df(spark, half))
        for half in (texts[::2], texts[1::2])
    )
    assert (
        edit_join._candidates(left_df, right_df, edit_join.MAX_BUCKET_SIZE).count()
        < 1_000**2 / 20
    )


@pytest.mark.parametrize("logs", ["medium_dir", "stretched_dir", "empty_dir"])
def test_corrections_match_brute_force(spark, request, logs):
    data_dir = request.getfixturevalue(logs)
    query_stats = select(
        "SELECT query_text, count(*), 2 * count(*) FILTER (result_count = 0) > count(*) "
        "FROM outcomes WHERE query_text IS NOT NULL GROUP BY query_text",
        data_dir,
    )
    failing, successful = (
        {text: count for text, count, is_failing in query_stats if is_failing == flag}
        for flag in (True, False)
    )
    best_matches = {}
    for text, candidate, distance in sorted(
        brute_force_close_pairs(failing, successful),
        key=lambda row: (row[2], -successful[row[1]]),
    ):
        best_matches.setdefault(text, (candidate, distance, successful[candidate]))
    expected = [
        (text, count, *best_matches.get(text, [None] * 3))
        for text, count in failing.items()
    ]
    assert tuples(queries.spelling_corrections(spark, data_dir)) == expected


def test_corrections_break_ties_and_do_not_truncate_long_queries(spark):
    long_prefix = "lease " * 2_000
    successful = [
        "tax",
        "tab",
        "tab",
        "tag",
        "tag",
        "code",
        "half",
        f"{long_prefix}terms",
    ]
    failing = [
        "tan",
        "cdoe",
        "half",
        "zzzzzz",
        f"{long_prefix}term",
        f"{long_prefix}dates",
    ]
    searches = [
        (query, 1000, group is successful)
        for group in (successful, failing)
        for query in group
    ]
    assert tuples(
        suggestions.spelling_corrections(create_search_log(spark, searches))
    ) == [
        ("cdoe", 1, "code", 2, 1),
        (f"{long_prefix}dates", 1, None, None, None),
        (f"{long_prefix}term", 1, f"{long_prefix}terms", 1, 1),
        ("tan", 1, "tab", 1, 2),
        ("zzzzzz", 1, None, None, None),
    ]


def test_completions_count_distinct_search_ids_and_slice_prefixes_by_code_point(spark):
    ids_by_query = {"a 😀": [1, 2], "ab": [3, 4, 5], "ac": [6, 7], "ad": [8, 8, 8]}
    log = create_search_log(
        spark,
        [
            (query, 1000 + search_id, True)
            for query, search_ids in ids_by_query.items()
            for search_id in search_ids
        ],
    )
    assert tuples(suggestions.query_completions(log, count=2)) == [
        ("a", 1, "ab", 3),
        ("a", 2, "a 😀", 2),
        ("a ", 1, "a 😀", 2),
        ("a 😀", 1, "a 😀", 2),
        ("ab", 1, "ab", 3),
        ("ac", 1, "ac", 2),
    ]
