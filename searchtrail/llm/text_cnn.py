"""A small convolutional text classifier in NumPy (Kim, EMNLP 2014) on hashed word embeddings."""

from collections.abc import Sequence

import numpy as np

from searchtrail.llm.arrays import HashSequences, mix_hashes
from searchtrail.llm.training import sigmoid
from searchtrail.llm.words import hash_normalized_words

# A word's embedding is the sum of several embedding table rows. Multiple hashes of the whole word make full
# collisions negligible, and one hash per stem length gives unseen word forms an embedding close to related ones.
HASHES_PER_WORD = 2
STEM_LENGTHS = (4, 5, 6, 7)
ROWS_PER_WORD = HASHES_PER_WORD + len(STEM_LENGTHS)
TABLE_BITS = 19
EMBEDDING_DIM = 8
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
# Keep the top k activations of each filter to distinguish an isolated word from repeated abuse.
POOLING_TOP_K = 3

EPOCHS = 3
LEARNING_RATE = 0.03
# Learning rate multiplier for embeddings. Without it, a text's rare words would quickly memorize its label.
EMBEDDING_RATE = 0.03

_MAX_FILTER_WIDTH = max(KERNEL_WIDTHS)
_FILTER_WIDTHS = np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)
_FILTER_INDICES = np.arange(len(_FILTER_WIDTHS))
# All filters are stored at the maximum width, with the narrower ones zero-padded.
_KERNEL_MASK = np.repeat(
    np.arange(_MAX_FILTER_WIDTH) < _FILTER_WIDTHS[:, None], EMBEDDING_DIM, axis=1
)
# Longer texts are convolved in segments of this many words.
_WORDS_PER_SEGMENT = 16_384


def encode_texts(texts: Sequence[str]) -> HashSequences:
    """Encode texts as model input, with one row of embedding table indices per word."""
    words = hash_normalized_words(texts, STEM_LENGTHS)
    hashes = words.values[
        :, [0] * HASHES_PER_WORD + list(range(1, len(STEM_LENGTHS) + 1))
    ]
    indices = mix_hashes(
        hashes + np.arange(ROWS_PER_WORD, dtype=np.uint64)
    ) >> np.uint64(64 - TABLE_BITS)
    return HashSequences(np.ascontiguousarray(indices, np.int32), words.offsets)


class TextCnn:
    """A CNN with hashed embeddings, filters of several widths, global k-max pooling and a linear output layer."""

    def __init__(self, seed: int = 0):
        self._random = np.random.default_rng(seed)
        self.table = 0.02 * self._random.standard_normal(
            (1 << TABLE_BITS, EMBEDDING_DIM), np.float32
        )
        self.kernel = (
            0.3
            * self._random.standard_normal(_KERNEL_MASK.shape, np.float32)
            * _KERNEL_MASK
        )
        self.output = np.full((POOLING_TOP_K, len(_FILTER_INDICES)), 0.05, np.float32)
        self.bias = 0.0

    @classmethod
    def fit(
        cls, texts: Sequence[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS
    ) -> "TextCnn":
        """Train all layers by stochastic gradient descent on texts from :func:`encode_texts`."""
        model = cls()
        if len(set(labels)) == 2:
            model._seed_with_word_evidence(texts, labels)
            for _ in range(epochs):
                for i in model._random.permutation(len(texts)):
                    model.step(texts[i], labels[i], LEARNING_RATE)
        return model

    def logit(self, words: np.ndarray) -> float:
        return float(np.vdot(self.output, self._pool(words)[0])) + self.bias

    def step(self, words: np.ndarray, label: int, learning_rate: float) -> None:
        """Take one gradient step on the log loss. Gradients only flow to words in windows selected by pooling."""
        pooled, pooled_positions = self._pool(words)
        error = float(sigmoid(np.vdot(self.output, pooled) + self.bias)) - label
        if abs(error) < 0.01:
            return
        positions = pooled_positions[..., None] + np.arange(_MAX_FILTER_WIDTH)
        in_bounds = positions < len(words)
        windows = np.zeros((*positions.shape, EMBEDDING_DIM), np.float32)
        windows[in_bounds] = self._embed(words[positions[in_bounds]])
        scaled_grad = (learning_rate * error * self.output * (pooled > 0))[..., None]
        embedding_updates = (
            EMBEDDING_RATE
            * (scaled_grad * self.kernel).reshape(windows.shape)[in_bounds]
        )
        np.subtract.at(
            self.table, words[positions[in_bounds]], embedding_updates[:, None]
        )
        self.kernel -= (
            scaled_grad * windows.reshape(POOLING_TOP_K, *self.kernel.shape)
        ).sum(axis=0) * _KERNEL_MASK
        self.output -= learning_rate * error * pooled
        self.bias -= learning_rate * error

    def _embed(self, words: np.ndarray) -> np.ndarray:
        return self.table.take(words.T, axis=0).sum(axis=0)

    def _pool(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's top-k ReLU activations in descending order, and their window start positions."""
        pooled = [np.zeros(self.output.shape, np.float32)]
        pooled_positions = [np.zeros(self.output.shape, np.int64)]
        for start in range(0, len(words), _WORDS_PER_SEGMENT):
            num_windows = min(_WORDS_PER_SEGMENT, len(words) - start)
            embeddings = self._embed(
                words[start : start + num_windows + _MAX_FILTER_WIDTH - 1]
            )
            windows = np.zeros(
                (num_windows, _MAX_FILTER_WIDTH, EMBEDDING_DIM), np.float32
            )
            for shift in range(_MAX_FILTER_WIDTH):
                shifted = embeddings[shift : shift + num_windows]
                windows[: len(shifted), shift] = shifted
            activations = self.kernel @ windows.reshape(num_windows, -1).T
            for _ in range(POOLING_TOP_K):
                positions = activations.argmax(axis=1)
                pooled.append(activations[_FILTER_INDICES, positions][None])
                pooled_positions.append(start + positions[None])
                activations[_FILTER_INDICES, positions] = 0
        pooled = np.concatenate(pooled)
        pooled_positions = np.concatenate(pooled_positions)
        top_indices = np.argsort(-pooled, axis=0)[:POOLING_TOP_K]
        return (
            pooled[top_indices, _FILTER_INDICES],
            pooled_positions[top_indices, _FILTER_INDICES],
        )

    def _seed_with_word_evidence(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> None:
        """Initialize the first filter to detect words and stems that occur mostly in texts with label 1.

        With random initialization, max pooling is slow to find the few predictive words in long texts, and
        the model overfits the training texts in the meantime.
        """
        doc_frequencies = np.zeros((2, len(self.table)), np.float32)
        for text, label in zip(texts, labels):
            doc_frequencies[label][text] += 1
        precision = (doc_frequencies[1] - 1) / (doc_frequencies.sum(axis=0) + 1)
        evidence = np.maximum(precision - labels.mean(), 0) / (1 - labels.mean())
        self.table[:, 0] += evidence / ROWS_PER_WORD
        self.kernel[0] = 3 * np.eye(1, self.kernel.shape[1])
        self.output[:, 0] = 2
        self.bias = -float(
            np.quantile(
                [self.logit(text) for text in texts[:500]], 1 - labels[:500].mean()
            )
        )
