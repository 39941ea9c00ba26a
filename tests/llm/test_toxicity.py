import copy
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from searchtrail.llm import queries
from searchtrail.llm.text_cnn import EMBEDDING_RATE, TextCnn, encode_texts
from tests.llm.corpus import generate_text, table

DOCS_SCHEMA = "doc_id long, text string, lang string"
# A made-up insult used as synthetic toxic text.
TOXIC_TEXT = "grobnik zarg grobnik"


def test_training_step_matches_numerical_gradient_in_every_layer():
    model = TextCnn()
    encoded_text = encode_texts([generate_text(12, 1)])[0]
    learning_rate = 1e-2
    model.table *= 50
    updated_model = copy.deepcopy(model)
    updated_model.step(encoded_text, 0, learning_rate)
    for layer, lr_multiplier in (
        ("table", EMBEDDING_RATE),
        ("kernel", 1),
        ("output", 1),
    ):
        weight_delta = getattr(updated_model, layer) - getattr(model, layer)
        max_index = np.unravel_index(np.abs(weight_delta).argmax(), weight_delta.shape)
        perturbed_model = copy.deepcopy(model)
        getattr(perturbed_model, layer)[max_index] += 1e-2
        numerical_gradient = (
            np.logaddexp(0, perturbed_model.logit(encoded_text))
            - np.logaddexp(0, model.logit(encoded_text))
        ) / 1e-2
        assert -weight_delta[max_index] / (
            learning_rate * lr_multiplier
        ) == pytest.approx(numerical_gradient, rel=0.05)


def test_wider_filters_learn_word_order():
    labels = np.arange(1_200) % 2
    phrases = ("zarg grobnik", "grobnik zarg")
    raw_texts = [
        f"{generate_text(5, seed)} {phrases[label]} {generate_text(5, seed + 5_000)}"
        for seed, label in enumerate(labels)
    ]
    encoded_texts = list(encode_texts(raw_texts))
    model = TextCnn.fit(encoded_texts[:1_000], labels[:1_000], epochs=10)
    assert (
        np.mean(
            [
                (model.logit(text) > 0) == label
                for text, label in zip(encoded_texts[1_000:], labels[1_000:])
            ]
        )
        > 0.9
    )


def test_detects_unseen_insult_variants_by_stem():
    labels = np.arange(400) % 4 == 0
    raw_texts = [
        f"{generate_text(40, seed)} {f'grobnik{seed} ' * 2 * int(label)}"
        for seed, label in enumerate(labels)
    ]
    encoded_texts = list(encode_texts(raw_texts))
    model = TextCnn.fit(encoded_texts[:300], labels[:300].astype(int))
    assert [model.logit(text) > 0 for text in encoded_texts[300:]] == labels[
        300:
    ].tolist()
