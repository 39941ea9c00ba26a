import numpy as np
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from searchtrail.llm.tasks import BATCH_BYTES, batch_column, map_batches
from searchtrail.llm.words import hash_normalized_words, hash_whitespace_tokens
from tests.llm.corpus import generate_text


@settings(deadline=None)
@given(st.lists(st.text("abÉé1 ,\n\0😀")))
def test_normalized_words_are_alphanumeric_runs(texts):
    actual = hash_normalized_words(texts)
    hash_by_word = {}
    for text_index, text in enumerate(texts):
        expected = list(regex.finditer(r"[\p{L}\p{N}]+", text))
        assert len(actual[text_index]) == len(expected)
        for word_index, word in enumerate(expected):
            assert (
                tuple(actual.span(text_index, word_index, word_index).values())
                == word.span()
            )
            assert (
                hash_by_word.setdefault(word[0].lower(), actual[text_index][word_index])
                == actual[text_index][word_index]
            )
    assert len(set(hash_by_word.values())) == len(hash_by_word)


def test_word_hash_is_independent_of_position_in_long_text():
    text = generate_text(30_000, 1)
    assert np.array_equal(
        hash_normalized_words([text]).values,
        hash_normalized_words(text.split()[::-1]).values[::-1],
    )


def test_unspaced_scripts_are_tokenized_per_character():
    assert hash_normalized_words(["abc漢字def"]).lengths.tolist() == [4]


def test_short_texts_have_one_shingle_and_blank_texts_have_none():
    shingles = hash_whitespace_tokens(
        [b"", b" \t", b"a b", b"A\x0bb", b"a b c d", b"a b c"]
    ).shingles(3)
    assert shingles.lengths.tolist() == [0, 0, 1, 1, 2, 1]
    assert shingles[2][0] == shingles[3][0] != shingles[4][0] == shingles[5][0]


def test_task_batch_size_is_bounded(spark):
    texts_df = spark.range(0, 200, 1, 1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    batch_sizes_df = map_batches(
        texts_df, lambda batch: [{"size": [batch.nbytes]}], "size long"
    )
    batch_size_col = batch_column(
        spark, lambda batch: [sum(map(len, batch))] * len(batch), "long", "text"
    )
    assert (
        max(
            size
            for (size,) in batch_sizes_df.union(
                texts_df.select(batch_size_col)
            ).collect()
        )
        < 2 * BATCH_BYTES
    )


def test_stem_hash_matches_hash_of_identical_word():
    actual = hash_normalized_words(["Überlang, ab", "", "abcd"], stems=(3, 5))
    assert actual.lengths.tolist() == [2, 0, 1]
    assert (
        actual.values.ravel().tolist()
        == hash_normalized_words(
            ["überlang übe überl ab ab ab abcd abc abcd"]
        ).values.tolist()
    )
