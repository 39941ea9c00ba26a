import random

import pytest
from pyspark.sql.functions import col

from searchtrail.operators.joins import grid_join
from searchtrail.operators.ordered import (
    Chunking,
    first_after,
    last_before,
    min_after,
    with_global_row_number,
    with_running_aggregates,
    sum_before,
)
from tests.support import session_settings, tuples


@pytest.mark.parametrize(
    "chunking", [Chunking(1_000, 0), Chunking(7, 1), Chunking(3, 3)], ids=str
)
def test_running_aggregates_match_python_reference(spark, chunking):
    rng = random.Random(3)
    sort_keys = sorted(
        {
            (rng.choice("aaab"), rng.randint(-5, 200), rng.randint(0, 2))
            for _ in range(300)
        }
    )
    rows = [
        (*sort_key, rng.choice([None] * 6 + [rng.randint(-9, 9)]))
        for sort_key in sort_keys
    ]
    expected = []
    for index, row in enumerate(rows):
        preceding, following = (
            [other[3] for other in frame if other[0] == row[0] and other[3] is not None]
            for frame in (rows[:index][::-1], rows[index + 1 :])
        )
        expected.append(
            (
                *row,
                sum(preceding),
                next(iter(preceding), None),
                next(iter(following), None),
                min(following, default=None),
            )
        )

    value = col("value")
    result_df = with_running_aggregates(
        spark.createDataFrame(
            rng.sample(rows, len(rows)),
            "key string, position long, tie int, value long",
        ),
        ["key"],
        ["position", "tie"],
        chunking,
        total=sum_before(value),
        last=last_before(value),
        next=first_after(value),
        least=min_after(value),
    )
    assert tuples(result_df) == expected


@pytest.mark.parametrize(
    ("greatest", "depth"), [(None, 0), (9, 0), (10, 1), (99, 1), (100, 2), (10**12, 12)]
)
def test_chunking_depth_grows_to_bound_window_size(greatest, depth):
    assert Chunking.covering(greatest, width=10).depth == depth


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(5_000).select(((col("id") * 7_919) % 5_000).alias("key"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_global_row_number(df, ["key"], "number")
    assert len(numbered_df.inputFiles()) > 1
    assert tuples(numbered_df) == [(key, key + 1) for key in range(5_000)]


def test_grid_join_matches_inner_join(spark):
    left_df = spark.createDataFrame(
        [("hot", n) for n in range(40)] + [("a", 1), ("a", 1), ("b", 2), (None, 3)],
        "key string, x int",
    )
    right_df = spark.createDataFrame(
        [("hot", n) for n in range(25)] + [("a", 1), ("c", 2), (None, 3)],
        "key string, y int",
    )
    assert tuples(grid_join(left_df, right_df, "key", cell_rows=4)) == tuples(
        left_df.join(right_df, "key")
    )
