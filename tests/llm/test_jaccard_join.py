import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from searchtrail.llm import jaccard_join, queries, shingle_sets
from searchtrail.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from searchtrail.llm.shingle_sets import MAX_MATCHES, choose_adaptive_prefix
from tests.llm.corpus import run_reference_sql, generate_text, create_texts_df, words
from tests.support import assert_same_rows, tuples


def brute_force_jaccard_join(rows, width=5, threshold=0.75):
    """Return each document's ID, shingle count, connected component and link count by comparing all pairs."""
    shingles = defaultdict(set)
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] |= {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
    shingles.pop(None, None)
    components, link_counts = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for left, right in combinations(shingles, 2):
        if shingles[left] and len(shingles[left] & shingles[right]) >= threshold * len(
            shingles[left] | shingles[right]
        ):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            min_root, max_root = sorted((components[left], components[right]))
            components = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in components.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), components[doc_id], link_counts[doc_id])
        for doc_id in shingles
    )


def run_jaccard_join(docs, **options):
    join = JaccardJoin.prepare(docs, **options)
    return tuples(
        join.components().join(join.link_counts().select("doc_id", "n_links"), "doc_id")
    )


def test_sample_document_groups_match_reference_sql(spark, medium_dir):
    expected = run_reference_sql("near_duplicate_groups", medium_dir, "documents")
    assert_same_rows(queries.near_duplicate_groups(spark, medium_dir), expected)


@pytest.mark.parametrize(
    "width, threshold, sizing",
    [
        (5, 0.75, {}),
        (1, 0.5, {"BUCKET_POSTINGS": 200, "MAX_FAN_OUT": 8, "HOT_DOCUMENTS": 20}),
    ],
)
def test_randomly_edited_copies_match_brute_force(
    spark, monkeypatch, width, threshold, sizing
):
    for name, value in sizing.items():
        monkeypatch.setattr(shingle_sets, name, value)
    rng = random.Random(width)
    texts = [words(rng.choice([2, 6, 12, 40, 90]), seed) for seed in range(25)]
    for seed in range(400):
        text = list(rng.choice(texts))
        position = rng.choice([0, len(text), rng.randrange(len(text) + 1)])
        text[position : position + rng.randrange(3)] = words(
            rng.randrange(4), seed % 60
        )
        texts.append(text)
    rng.shuffle(texts)
    rows = [(i - 50, " ".join(text)) for i, text in enumerate(texts)]
    assert run_jaccard_join(
        create_texts_df(spark, rows), width=width, threshold=threshold
    ) == brute_force_jaccard_join(rows, width, threshold)


def test_edge_case_rows(spark):
    long_text = generate_text(150_000, 1)
    short_tokens = words(8, 2)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (5, "A\tB"),
        (6, "É"),
        (7, "é"),
        (8, "a\xa0b"),
        (None, "a b"),
    ]
    rows += [
        (10, long_text),
        (11, "Another start. " + long_text),
        (12, long_text[:2_000]),
    ]
    # Three of four shingles are shared, so the Jaccard similarity is exactly at the threshold.
    rows += [(20, " ".join(short_tokens)), (21, " ".join(short_tokens[:7]))]
    rows += [
        (30, "same row"),
        (30, "same row"),
        (31, "first"),
        (31, "the second"),
        (None, None),
    ]
    docs = create_texts_df(
        spark, rows, clashing=["row", "digest", "group", "component_id"]
    )
    assert run_jaccard_join(docs) == brute_force_jaccard_join(rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    dropped_rows = {(5, "A\tB"), rows[10], rows[13], (31, "first")}
    assert sorted(tuples(deduplicated.select("doc_id", "text")), key=str) == sorted(
        set(rows) - dropped_rows, key=str
    )


def test_large_near_duplicate_group_avoids_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(1)
    original = words(150, 1)
    join_results = []
    variants = [list(original) for _ in range(3_000)]
    for i, variant in enumerate(variants[1_000:]):
        for position in rng.sample(range(150), 2):
            variant[position] = f"edit{i}"
    grid_join = jaccard_join.grid_join
    monkeypatch.setattr(
        jaccard_join,
        "grid_join",
        lambda *args: join_results.append(grid_join(*args)) or join_results[-1],
    )
    components = JaccardJoin.prepare(
        create_texts_df(spark, map(" ".join, variants))
    ).components()
    assert tuples(components.groupBy("component_id").count()) == [(0, 3_000)]
    assert join_results[0].count() < 3_000


def test_adaptive_prefix_extends_only_over_low_cost_shingles():
    assert choose_adaptive_prefix(np.full(100, 5.0), 75, 86) == (
        25 + MAX_MATCHES,
        MAX_MATCHES,
    )
    assert choose_adaptive_prefix(np.repeat([5.0, 1e6], [28, 72]), 75, 86) == (28, 3)
    assert choose_adaptive_prefix(np.repeat([5.0, 1e6], [26, 74]), 75, 86) == (26, 1)
    assert choose_adaptive_prefix(np.repeat([2.0, 3e3], [16, 84]), 75, 86) == (26, 1)
    assert choose_adaptive_prefix(np.array([2.0]), 1, 1) == (1, 1)


def test_empty_input(spark):
    assert drop_near_duplicates(create_texts_df(spark, [])).collect() == []
