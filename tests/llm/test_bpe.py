import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken

from searchtrail.llm import queries
from searchtrail.llm.bpe import decode_tokens, encode_texts
from searchtrail.llm.bpe_merges import SHORT_PIECE_BYTES, BpeEncoder
from tests.llm.corpus import generate_text, read_records, table, create_texts_df
from tests.support import tuples


@pytest.fixture(scope="module")
def vocabulary(spark):
    return queries.load_default_vocabulary(spark)


@pytest.fixture(scope="module")
def encode(vocabulary):
    pattern = vocabulary.pattern
    ranks = vocabulary.ranks()
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_short_and_long_pieces_match_tiktoken(vocabulary, encode):
    rng = random.Random(1)
    sizes = [size for size in range(1, 2 * SHORT_PIECE_BYTES) for _ in range(10)]
    alphabets = ("a", "ab", "etaoinsré漢", "01", "=-")
    pieces = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in sizes
    ]
    assert BpeEncoder(vocabulary.ranks()).encode(
        pa.array(pieces, pa.binary())
    ).to_pylist() == list(map(encode, pieces))


@pytest.mark.parametrize("chunk_chars, overlap_chars", [(4, 4), (9, 6), (40, 16)])
def test_chunked_encoding_matches_single_pass(
    spark, vocabulary, encode, chunk_chars, overlap_chars
):
    rng = random.Random(chunk_chars)
    parts = [
        *"'slv e!1\n\t\x1c\x85\xa0é漢😀\0",
        "'ll",
        "'re",
        "  ",
        "\r\n",
        " word",
        "x" * 50,
        " " * 30,
    ]
    texts = [
        "".join(
            rng.choices(parts, [5] * (len(parts) - 2) + [1, 1], k=rng.randrange(60))
        )
        for _ in range(1_500)
    ]
    encoded = encode_texts(
        create_texts_df(spark, texts), vocabulary, chunk_chars, overlap_chars
    )
    expected = [
        (doc_id, encode(text), text.encode()) for doc_id, text in enumerate(texts)
    ]
    assert tuples(decode_tokens(encoded, vocabulary)) == expected


def test_edge_case_rows(spark, vocabulary, encode):
    long_text = generate_text(60_000, 1)
    rows = [(None, long_text), (1, None), (2, ""), (3, "<|endoftext|>")]
    rows += [(4, long_text), (4, long_text), (5, "ab" * 20_000)]
    docs = create_texts_df(
        spark, rows, clashing=["token_ids", "start", "chunk_no", "text_no"]
    )
    assert tuples(encode_texts(docs, vocabulary)) == [
        (doc_id, encode(text or "")) for doc_id, text in rows
    ]


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, vocabulary, encode):
    token_lists = [encode("😀")[:1], [], None, [1, None], [-1], [10**6]]
    decoded = decode_tokens(
        table(spark, enumerate(token_lists), "doc_id long, token_ids array<int>"),
        vocabulary,
    )
    assert [row[2] for row in tuples(decoded)] == [
        "😀".encode()[:3],
        b"",
        None,
        None,
        None,
        None,
    ]


def test_empty_input(spark, vocabulary):
    assert (
        decode_tokens(
            encode_texts(create_texts_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_sample_document_digests_match_tiktoken(spark, medium_dir, encode):
    def compute_digests(doc):
        token_ids = encode(doc["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, token_ids)), doc["text"])
        )
        return doc["doc_id"], len(token_ids), *digests

    assert tuples(queries.token_digests(spark, medium_dir)) == sorted(
        map(compute_digests, read_records(medium_dir, "documents"))
    )
