import math
import random

import pytest

from searchtrail.llm import queries
from searchtrail.llm.license_templates import LicenseTemplate, standard_templates
from searchtrail.llm.licenses import (
    ROWS_PER_BAND,
    CONTAINMENT_THRESHOLD,
    MISS_PROBABILITY,
    TemplateIndex,
    min_lsh_bands,
    scan_licenses,
)
from tests.llm.corpus import generate_text, read_records, create_texts_df, words
from tests.support import tuples


@pytest.mark.parametrize("jaccard", [0.1, 0.25, 0.9])
def test_lsh_band_count_is_minimal_for_miss_probability(jaccard):
    band_miss_prob = 1 - jaccard**ROWS_PER_BAND
    num_bands = min_lsh_bands(jaccard)
    assert (
        band_miss_prob**num_bands
        <= MISS_PROBABILITY
        < band_miss_prob ** (num_bands - 1)
    )


def test_distinguishes_similar_templates_at_any_offset():
    templates = list(standard_templates())
    index = TemplateIndex(templates, CONTAINMENT_THRESHOLD)
    for offset in (0, 1, 2, 3, 7, 63, 127):
        texts = [
            f"{generate_text(offset, 1)}\n# {template.text.upper()}\n{generate_text(20, 2)}"
            for template in templates
        ]
        actual = [
            [(match["license"], match["containment"]) for match in matches]
            for matches in index.matches(texts)
        ]
        assert actual == [[(template.license, 1)] for template in templates]


def test_edited_passage_containment_matches_brute_force():
    rng = random.Random(1)
    passages = [[f"w{size}x{i}" for i in range(size)] for size in (20, 33, 70, 130)]
    index = TemplateIndex(
        [
            LicenseTemplate(str(len(tokens)), "", " ".join(tokens))
            for tokens in passages
        ],
        CONTAINMENT_THRESHOLD,
    )
    outcomes = set()
    for seed in range(200):
        passage = rng.choice(passages)
        edits = rng.choices([0, 1, 2], [1, 25, 1], k=len(passage))
        tokens = words(seed, seed) + [
            word
            for word, edit in zip(passage, edits)
            for word in [word, "extra"][:edit]
        ]
        template_bigrams, text_bigrams = set(zip(passage, passage[1:])), list(
            zip(tokens, tokens[1:])
        )
        required_overlap = math.ceil(CONTAINMENT_THRESHOLD * len(template_bigrams))
        best_overlap = max(
            len(
                template_bigrams.intersection(
                    text_bigrams[i : i + 2 * len(template_bigrams) - required_overlap]
                )
            )
            for i in range(len(text_bigrams))
        )
        expected = (
            [best_overlap / len(template_bigrams)]
            if best_overlap >= required_overlap
            else []
        )
        assert [
            match["containment"] for match in index.matches([" ".join(tokens)])[0]
        ] == expected
        outcomes.add(bool(expected))
    assert outcomes == {True, False}


def test_edge_case_rows(spark):
    long_text = f"{generate_text(200_000, 1)} Released under the MIT License."
    multi_license_text = "All rights reserved; CC BY-NC 4.0; all rights reserved"
    rows = [
        (None, multi_license_text),
        (1, None),
        (2, ""),
        (3, "MIT"),
        (4, "License"),
        (5, long_text),
        (5, long_text),
    ]
    rows += [(6, "GNU General Public License, version 7")]
    actual = scan_licenses(
        create_texts_df(spark, rows, clashing=["matches", "licenses"]).coalesce(1)
    )
    assert tuples(
        actual.select("doc_id", "licenses", "matches.start", "matches.end")
    ) == [
        (None, ["All-Rights-Reserved", "CC-BY-NC-4.0"], [0, 21, 35], [19, 33, 54]),
        *[(doc_id, [], [], []) for doc_id in (1, 2, 3, 4)],
        *[(5, ["MIT"], [len(long_text) - 12], [len(long_text) - 1])] * 2,
        (6, [], [], []),
    ]


def test_ties_are_broken_by_template_order():
    index = TemplateIndex(
        [LicenseTemplate(name, "", "same words") for name in ("first", "second")],
        CONTAINMENT_THRESHOLD,
    )
    assert [match["license"] for match in index.matches(["the same words"])[0]] == [
        "first"
    ]


def test_empty_documents_or_templates(spark):
    assert scan_licenses(create_texts_df(spark, [])).collect() == []
    assert tuples(
        scan_licenses(create_texts_df(spark, ["MIT License"]), templates=[])
    ) == [(0, [], [])]


def test_detects_license_notices_in_sample_documents(spark, medium_dir):
    notices = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "General Public License",
        "MIT": "MIT License",
    }
    docs = read_records(medium_dir, "documents")
    expected = sorted(
        (doc["doc_id"], [name for name in notices if notices[name] in doc["text"]])
        for doc in docs
    )
    assert (
        tuples(
            queries.document_licenses(spark, medium_dir).select("doc_id", "licenses")
        )
        == expected
    )
