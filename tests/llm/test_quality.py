import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from searchtrail.llm import queries
from searchtrail.llm.quality import (
    TextClassifier,
    apply_site_priors,
    drop_low_quality,
    score_quality,
)
from searchtrail.llm.tables import DOCUMENTS, LABELS
from searchtrail.llm.training import sample_labelled_docs
from tests.llm.corpus import generate_text, table, create_texts_df
from tests.support import tuples

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def classifier(spark, medium_dir):
    return TextClassifier.fit(
        DOCUMENTS.load(spark, medium_dir),
        LABELS.load(spark, medium_dir).filter("doc_id % 2 = 0"),
    )


def test_held_out_accuracy(spark, medium_dir, classifier):
    scored_df = score_quality(
        DOCUMENTS.load(spark, medium_dir), classifier, *queries.document_site_columns()
    )
    held_out_df = scored_df.join(
        LABELS.load(spark, medium_dir).filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rate_by_label = dict(
        held_out_df.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] >= 0.99 and keep_rate_by_label[0] <= 0.1


def test_site_priors_score_borderline_documents_and_shrink_for_sparse_sites(spark):
    rng = random.Random(1)
    quality_rates = {
        ("good", "a"): 0.95,
        ("good", "b"): 0.9,
        ("good", "forum"): 0.3,
        ("bad", "a"): 0.1,
        ("bad", "b"): 0.15,
    }
    rows = [
        (None, *site, 6.0 if rng.random() < rate else -6.0)
        for site, rate in quality_rates.items()
        for _ in range(200)
    ]
    rows += [(None, "sparse", "a", -6.0)]
    borderline_doc_sites = [
        *quality_rates,
        ("good", "new"),
        ("bad", "new"),
        ("sparse", "a"),
        ("new", "new"),
    ]
    rows += [("/".join(site), *site, 0.0) for site in borderline_doc_sites] + [
        ("clear", "bad", "a", 6.0)
    ]
    scored_df = apply_site_priors(
        table(spark, rows, "name string, host string, path string, evidence double"),
        0.0,
    )
    scores = dict(
        scored_df.filter("name IS NOT NULL").select("name", "score").collect()
    )
    assert (
        scores["good/a"]
        > scores["good/new"]
        > scores["new/new"]
        > scores["bad/new"]
        > scores["bad/a"]
    )
    assert scores["good/forum"] == pytest.approx(0.3, abs=0.07)
    assert scores["new/new"] == pytest.approx(
        np.mean([1 / (1 + np.exp(-row[3])) for row in rows])
    )
    assert scores["new/new"] > scores["sparse/a"] > scores["bad/a"]
    assert scores["clear"] > 0.9


def test_handles_duplicates_nulls_blank_texts_and_column_collisions(spark, classifier):
    good_text = generate_text(300, 1)
    spam_text = "BUY!! NOW!! " * 200
    high_quality_rows = [
        (1, good_text, "en", "s"),
        (1, good_text, "en", "s"),
        (None, good_text, None, None),
        (2, generate_text(20_000, 2), "en", "s"),
    ]
    low_quality_rows = [(1, spam_text, "en", "s"), (None, spam_text, None, None)]
    low_quality_rows += [(3, None, "en", "s"), (4, "", None, "s"), (5, " ", "", "")]
    docs_df = table(
        spark,
        high_quality_rows + low_quality_rows,
        DOCS_SCHEMA,
        clashing=["score", "keep", "host", "row", "row_hash"],
    )
    site_columns = queries.document_site_columns()
    result_df = drop_low_quality(docs_df, classifier, *site_columns)
    assert result_df.columns == docs_df.columns
    assert sorted((row[:4] for row in tuples(result_df)), key=str) == sorted(
        high_quality_rows, key=str
    )
    zero_threshold_df = score_quality(
        docs_df, classifier, *site_columns, threshold=0
    ).filter("doc_id >= 3")
    assert tuples(zero_threshold_df.select("score", "keep")) == [(0, True)] * 3


def test_site_columns_parse_urls_and_fall_back_to_source_and_lang(spark):
    docs_df = table(
        spark,
        [(1, "", "en", "https://A.test/blog/1"), (2, "", "de", "crawl")],
        DOCS_SCHEMA,
    )
    assert tuples(docs_df.select(*queries.document_site_columns())) == [
        ("a.test", "/blog/"),
        ("crawl", "de"),
    ]


def test_untrained_classifier_keeps_all_texts_and_handles_empty_input(spark):
    docs_df = table(spark, [(1, "any text", "en", "s")], DOCS_SCHEMA)
    untrained = TextClassifier.fit(docs_df, table(spark, [], LABELS.schema))
    assert (
        drop_low_quality(docs_df, untrained, *queries.document_site_columns()).count()
        == 1
    )
    assert (
        drop_low_quality(
            table(spark, [], DOCS_SCHEMA), untrained, *queries.document_site_columns()
        ).count()
        == 0
    )


def test_training_sample_respects_limit_and_skips_invalid_labels(spark):
    docs_df = create_texts_df(
        spark, [(doc_id, "text") for doc_id in (1, 1, 2, 3, 4, 5, None)]
    )
    labels_df = table(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 0), (None, 1), (9, 1)],
        "doc_id long, q int",
    )
    assert tuples(
        sample_labelled_docs(docs_df, labels_df, "q", 10).select("doc_id", "label")
    ) == [(1, 1), (4, 0)]
    assert sample_labelled_docs(docs_df, labels_df, "q", 1).count() == 1
