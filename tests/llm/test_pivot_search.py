import math

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from searchtrail.llm import pivot_search, queries
from searchtrail.llm.pivot_search import PivotIndex, quantise
from tests.llm.corpus import run_reference_sql, table
from tests.support import assert_same_rows, tuples

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = [
            (-math.sumprod(*zip(*zip(vectors[query_id] + [0], vector + [0]))), vec_id)
            for vec_id, vector in vectors.items()
        ]
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(rows)


def test_nearest_embeddings_match_reference_sql(spark, medium_dir):
    expected = run_reference_sql("nearest_embeddings", medium_dir, "embeddings")
    assert_same_rows(queries.nearest_embeddings(spark, medium_dir), expected)


def test_search_on_clustered_vectors_is_exact_and_prunes_most_pivots(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 8))
    centres *= 200 / np.linalg.norm(centres, axis=1, keepdims=True)
    points = (
        centres[rng.integers(20, size=6_000)] + rng.normal(0, 4, (6_000, 8))
    ).astype(int)
    # Skew the data so that a third of the rows share the same vector.
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, vectors.items(), VECTORS_SCHEMA)
    index = PivotIndex.build(vectors_df, vectors_per_pivot=100)
    expected = brute_force_knn(vectors, range(0, 6_000, 100), 5)
    assert tuples(index.search(vectors_df.filter("vec_id % 100 = 0"), 5)) == expected

    query_rows = [
        {"vec_id": vec_id, "vector": vectors[vec_id], "floor": score}
        for vec_id, rank, _, score in expected
        if rank == 5
    ]
    batches = pivot_search._route_queries(
        index.geometry, False, pa.RecordBatch.from_pylist(query_rows)
    )
    nonempty_pivots = {pivot for (pivot,) in index.annuli.select("pivot").collect()}
    assert (
        sum(
            len(batch["ids"][0]) // 8
            for batch in batches
            if batch["pivot"][0] in nonempty_pivots
        )
        < len(query_rows) * len(nonempty_pivots) / 3
    )


def test_single_pivot_with_many_annuli_matches_brute_force(spark):
    vectors = dict(
        enumerate(np.random.default_rng(2).integers(-40, 40, (4_000, 2)).tolist())
    )
    vectors_df = table(spark, vectors.items(), VECTORS_SCHEMA)
    result_df = PivotIndex.build(vectors_df, vectors_per_pivot=4_000).search(
        vectors_df.filter("vec_id < 40"), 7
    )
    assert tuples(result_df) == brute_force_knn(vectors, range(40), 7)


def test_handles_edge_case_vectors_and_skips_invalid_rows(spark):
    large = 2**30
    valid_vectors = {
        0: [0, 0],
        1: [1, 2],
        2: [1, 2],
        3: [-5],
        4: [],
        5: [1, 1, 9],
        6: [large + 1, 1],
        7: [large + 1, 2],
    }
    invalid_rows = [
        (1, [1, 2]),
        (2, [0, 7]),
        (None, [1, 1]),
        (8, None),
        (9, [1, None]),
        (10, [2**40]),
    ]
    vectors_df = table(
        spark,
        [*valid_vectors.items(), *invalid_rows],
        VECTORS_SCHEMA,
        clashing=["pivot", "score", "rank", "floor"],
    )
    assert tuples(
        PivotIndex.build(vectors_df, vectors_per_pivot=2).search(vectors_df, 20)
    ) == brute_force_knn(valid_vectors, valid_vectors, 20)


def test_quantise_scales_values_and_maps_invalid_ones_to_null(spark):
    embeddings_df = table(
        spark,
        [([0.5, -0.001, math.nan, math.inf, None, 1e38],), (None,)],
        "embedding array<float>",
    )
    assert tuples(embeddings_df.select(quantise(col("embedding"), 256))) == [
        (None,),
        ([128, -1, None, None, None, None],),
    ]


def test_empty_index_returns_no_rows(spark):
    assert (
        PivotIndex.build(table(spark, [], VECTORS_SCHEMA))
        .search(table(spark, [(1, [1])], VECTORS_SCHEMA), 5)
        .collect()
        == []
    )
