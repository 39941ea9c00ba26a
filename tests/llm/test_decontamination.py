import re

import numpy as np
import pytest

from searchtrail.llm import decontamination, queries
from searchtrail.llm.decontamination import (
    BenchmarkIndex,
    HammingIndex,
    MatchRule,
    SlidingSimHash,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import generate_text, read_records, table, create_texts_df, words
from tests.support import tuples

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 100, np.uint64)
    bit_flips = np.packbits(rng.random((3_000, 64)) < rng.random((3_000, 1)) / 4).view(
        np.uint64
    )
    probes = np.resize(indexed, 3_000) ^ bit_flips
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert set(zip(*HammingIndex(indexed, radius).search(probes))) == set(
        zip(*expected)
    )


def test_sliding_simhash_matches_naive_implementation():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**64, 40_000, np.uint64)
    weights = rng.integers(1, 8, 40_000, np.uint8)
    signs = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int) * 2 - 1
    weighted_sums = [
        weights[i : i + 30] @ signs[i : i + 30] for i in range(0, 40_000 - 29, 7)
    ]
    expected = np.packbits(np.array(weighted_sums) > 0).view(np.uint64)
    assert np.array_equal(SlidingSimHash(hashes, weights).fingerprints(30, 7), expected)


def test_finds_verbatim_items_of_any_length_at_any_offset():
    items = [
        " ".join(f"w{size}x{i}" for i in range(size))
        for size in [*range(1, 70), 300, 5_000]
    ]
    index = BenchmarkIndex(range(len(items)), items, MatchRule())
    for offset in range(12):
        texts = [
            f"{generate_text(offset, 1)} {item} {generate_text(offset % 3 * 50, 2)}"
            for item in items
        ]
        for item_id, (text, (match,)) in enumerate(zip(texts, index.matches(texts))):
            assert (match["item_id"], match["similarity"]) == (item_id, 1)
            assert text[match["start"] : match["end"]] == items[item_id]


def test_finds_edited_items_but_not_fragments_or_reordered_words():
    items = [words(50, seed) for seed in range(100)]
    index = BenchmarkIndex(range(100), list(map(" ".join, items)), MatchRule())

    def count_matches(transform):
        texts = [
            f"{generate_text(33, 501)} {' '.join(transform(item))} {generate_text(9, 502)}"
            for item in items
        ]
        return sum(map(len, index.matches(texts)))

    assert count_matches(lambda item: [f"{word.upper()},\n" for word in item]) == 100
    assert count_matches(lambda item: [*item[:25], "other", *item[26:]]) >= 98
    assert (
        count_matches(lambda item: [*item[:15], "more", *item[15:35], *item[36:]]) >= 95
    )
    assert count_matches(lambda item: item[:20]) == count_matches(sorted) == 0


def test_sample_document_leaks_match_substring_search(spark, medium_dir):
    def normalize_text(row):
        return f" {' '.join(re.findall(r'[^\W_]+', row['text'].lower()))} "

    items = {
        item["item_id"]: normalize_text(item)
        for item in read_records(medium_dir, "benchmark")
    }
    texts = {
        doc["doc_id"]: normalize_text(doc)
        for doc in read_records(medium_dir, "documents")
    }
    expected = sorted(
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id in items
        if items[item_id] in text
    )
    actual = (
        queries.benchmark_leaks(spark, medium_dir)
        .filter("similarity = 1")
        .select("doc_id", "item_id")
    )
    assert expected and tuples(actual) == expected


@pytest.mark.parametrize("index_entries", [decontamination.INDEX_ENTRIES, 25_000])
def test_edge_case_rows_with_single_and_sharded_index(
    spark, monkeypatch, index_entries
):
    monkeypatch.setattr(decontamination, "INDEX_ENTRIES", index_entries)
    text_a = generate_text(30, 1)
    text_b = generate_text(30, 2)
    items = table(
        spark,
        [(1, text_a), (1, text_a), (None, text_b), (3, None), (4, ""), (5, "?!")],
        ITEMS_SCHEMA,
        ["doc_id"],
    )
    clean = [
        (1, None),
        (2, ""),
        (3, generate_text(30, 3)),
        (None, "x"),
        (7, text_a[:90]),
        (8, text_a[90:]),
    ]
    contaminated = [
        (3, text_a),
        (3, text_a),
        (None, text_b),
        (5, f"{generate_text(200_000, 4)} {text_a}"),
        (6, f"{text_a} {text_a}"),
    ]
    docs = create_texts_df(
        spark, clean + contaminated, clashing=["item_id", "similarity"]
    ).coalesce(1)
    expected = [
        (None, None, 0),
        (3, 1, 0),
        (3, 1, 0),
        (5, 1, len(contaminated[3][1]) - len(text_a)),
        (6, 1, 0),
    ]
    assert (
        tuples(find_contamination(docs, items).select("doc_id", "item_id", "start"))
        == expected
    )
    assert tuples(drop_contaminated(docs, items)) == tuples(
        create_texts_df(spark, clean, ["item_id", "similarity"])
    )


def test_sharding_benchmark_preserves_matches_and_similarities(spark, monkeypatch):
    items = [words(40, seed) for seed in range(300)]
    texts = [" ".join([*item[:20], "other", *item[21:]]) for item in items]
    item_texts = list(map(" ".join, items))
    unsharded_matches = BenchmarkIndex(
        range(len(items)), item_texts, MatchRule()
    ).matches(texts)
    expected = [
        (doc_id, *match.values())
        for doc_id, matches in enumerate(unsharded_matches)
        for match in matches
    ]
    monkeypatch.setattr(decontamination, "INDEX_ENTRIES", 500_000)
    actual = find_contamination(
        create_texts_df(spark, texts).coalesce(1),
        table(spark, enumerate(item_texts), ITEMS_SCHEMA),
    )
    assert len(expected) > 250 and tuples(actual) == expected


def test_empty_inputs(spark):
    assert (
        drop_contaminated(
            create_texts_df(spark, ["kept"]), table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert (
        find_contamination(
            create_texts_df(spark, []), table(spark, [(1, "item")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
