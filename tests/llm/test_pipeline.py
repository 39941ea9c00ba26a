import shutil

import pyarrow.parquet as pq

import corpus_pipeline
from searchtrail.llm.bpe import decode_tokens
from searchtrail.llm.queries import load_default_vocabulary
from searchtrail.llm.tables import DOCUMENTS
from searchtrail.storage.scratch import materialize
from tests.llm.corpus import generate_text, read_records, table
from tests.support import tuples


def test_each_stage_handles_its_target_rows_and_preserves_clean_rows(spark, medium_dir):
    clean_text = generate_text(300, 1)
    long_text = generate_text(20_000, 2)
    # The email address is synthetic.
    pii_text = f"{generate_text(200, 3)} Write to someone@example.com today."
    rows = [
        (None, generate_text(300, 4)),
        (1, clean_text),
        (1, clean_text),
        (2, "BUY!! NOW!! " * 200),
        (3, None),
        (4, ""),
        (5, f"{clean_text} One more sentence."),
        (
            6,
            f"{generate_text(200, 5)} {read_records(medium_dir, 'benchmark')[0]['text']}",
        ),
        (7, pii_text),
        (8, long_text),
    ]
    docs_df = table(
        spark,
        [(*row, None, None, None) for row in rows],
        DOCUMENTS.schema,
        ["row", "keep", "n_replaced"],
    )
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert not doc_ids_by_stage or dict(docs_df.dtypes) == DOCUMENTS.columns
        stage_input_df, docs_df = docs_df, materialize(
            stage(spark, docs_df, medium_dir), name
        )
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in tuples(docs_df.select("doc_id"))]
        )
    assert doc_ids_by_stage == [
        [None, 1, 1, 5, 6, 7, 8],
        [None, 1, 6, 7, 8],
        *[[None, 1, 7, 8]] * 3,
    ]

    decoded = dict(
        tuples(
            decode_tokens(docs_df, load_default_vocabulary(spark)).select(
                "doc_id", "decoded"
            )
        )
    )
    assert (decoded[1].decode(), decoded[8].decode()) == (clean_text, long_text)
    assert b"someone@" not in decoded[7] and b"@" in decoded[7]
    assert tuples(
        stage_input_df.filter("n_chars IS NOT NULL").select("doc_id", "n_chars")
    ) == [(7, len(pii_text))]


def test_sample_corpus_is_deduplicated_and_quality_filtered(spark, small_dir):
    hash_by_id = dict(
        tuples(corpus_pipeline.run(spark, small_dir).select("doc_id", "decoded_sha256"))
    )
    low_quality_ids = {
        label["doc_id"]
        for label in read_records(small_dir, "labels")
        if label["quality"] == 0
    }
    assert (
        len(set(hash_by_id.values()))
        == len(hash_by_id)
        > 0.65 * len(read_records(small_dir, "documents"))
    )
    assert not low_quality_ids & hash_by_id.keys()


def test_empty_corpus_returns_no_rows(spark, small_dir, tmp_path):
    pq.write_table(
        pq.read_schema(f"{small_dir}/documents.parquet").empty_table(),
        tmp_path / "documents.parquet",
    )
    for name in ("labels", "benchmark"):
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
