"""Detect license text in documents using MinHash LSH over sliding windows, verified by exact shingle containment.

Texts and templates are split into two-word shingles, ignoring case, punctuation and whitespace. Windows are
at least twice a template's maximum match length and overlap by half, so every occurrence fits inside one.
Only shingles in the template vocabulary are MinHashed, since the others cannot contribute to containment.
The number of LSH bands is derived from the minimum Jaccard similarity of a window containing a true match,
so such a window retrieves its template with a probability of at least ``1 - MISS_PROBABILITY``.

Texts are never truncated; null and empty texts have no matches. Each input row produces one output row,
regardless of its ``doc_id``, and empty input produces an empty result. When matches overlap, the highest
score wins, with ties broken by template order. Other columns are ignored, and no shuffle is needed.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array

from searchtrail.errors import InvalidArgumentError
from searchtrail.llm.arrays import HashSequences, distinct, mix_hashes
from searchtrail.llm.license_templates import LicenseTemplate, standard_templates
from searchtrail.llm.tasks import batch_column, text_or_empty
from searchtrail.llm.words import hash_normalized_words

SHINGLE_WORDS = 2
CONTAINMENT_THRESHOLD = 0.8
# Notices with at most this many shingles must match in full, since a single word can change the license.
SHORT_NOTICE_LENGTH = 12
MISS_PROBABILITY = 1e-6
ROWS_PER_BAND = 2
# Templates are broadcast, so their combined length is capped.
MAX_TEMPLATE_CHARS = 10_000_000

_MATCHES_SCHEMA = "array<struct<license: string, family: string, containment: double, start: long, end: long>>"
_PREFILTER_BITS = 22


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[LicenseTemplate] | None = None,
    containment: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id``, sorted ``licenses``, and ``matches`` ordered by position in the text.

    Each match has a ``license``, its ``family``, the ``containment`` of the template's shingles, and a
    half-open span ``[start, end)`` in zero-based code point offsets.
    """
    templates = list(standard_templates() if templates is None else templates)
    if (
        not 0 < containment <= 1
        or sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS
    ):
        raise InvalidArgumentError(
            f"containment must lie in (0, 1], and templates within {MAX_TEMPLATE_CHARS} chars"
        )
    index = docs.sparkSession.sparkContext.broadcast(
        TemplateIndex(templates, containment)
    )
    matches = batch_column(
        docs.sparkSession,
        partial(_match_batch, index),
        _MATCHES_SCHEMA,
        text_or_empty(),
    )
    licenses = sort_array(array_distinct("matches.license"))
    return docs.select("doc_id", matches.alias("matches")).select(
        "doc_id", licenses.alias("licenses"), "matches"
    )


def min_lsh_bands(
    jaccard: float,
    rows_per_band: int = ROWS_PER_BAND,
    miss_probability: float = MISS_PROBABILITY,
) -> int:
    """Return the fewest bands that keep the false negative rate at this similarity within ``miss_probability``."""
    return (
        math.ceil(math.log(miss_probability) / math.log1p(-(jaccard**rows_per_band)))
        if jaccard < 1
        else 1
    )


class _Match(NamedTuple):
    text: int
    merit: int
    template: int
    containment: float
    first_word: int
    last_word: int


class _MinHashBands:
    """MinHash LSH index of the templates that share a window size."""

    def __init__(self, shingle_sets: dict[int, np.ndarray], min_jaccard: float):
        self._seeds = mix_hashes(
            np.arange(
                1, min_lsh_bands(min_jaccard) * ROWS_PER_BAND + 1, dtype=np.uint64
            )
        )
        self._templates_by_band = defaultdict(list)
        for template_id, shingles in shingle_sets.items():
            for band in self._bands(shingles):
                self._templates_by_band[band].append(template_id)

    def retrieve(self, shingles: np.ndarray) -> set[int]:
        matching_bands = self._templates_by_band.keys() & self._bands(shingles)
        return {
            template_id
            for band in matching_bands
            for template_id in self._templates_by_band[band]
        }

    def _bands(self, shingles: np.ndarray) -> list[int]:
        chunks = (
            shingles[start : start + 256, None]
            for start in range(0, len(shingles), 256)
        )
        signature = np.min(
            [mix_hashes(chunk ^ self._seeds).min(axis=0) for chunk in chunks], axis=0
        )
        return signature.reshape(-1, ROWS_PER_BAND).sum(axis=1).tolist()


class TemplateIndex:
    """Template shingle sets, with one LSH index per window size."""

    def __init__(self, templates: Sequence[LicenseTemplate], containment: float):
        words = hash_normalized_words([template.text for template in templates])
        if (words.lengths < SHINGLE_WORDS).any():
            raise InvalidArgumentError(
                f"a template needs at least {SHINGLE_WORDS} words"
            )
        shingles = words.shingles(SHINGLE_WORDS)
        self._templates = templates
        self._sets = list(map(distinct, shingles))
        sizes = list(map(len, self._sets))
        self._needed = [
            size if size <= SHORT_NOTICE_LENGTH else math.ceil(containment * size)
            for size in sizes
        ]
        # A match may exceed its template's length by the number of shingles it is allowed to miss.
        self._spans = [
            len(seq) + size - required
            for seq, size, required in zip(shingles, sizes, self._needed)
        ]
        self._vocabulary = distinct(shingles.values)
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[_prefilter_slots(self._vocabulary)] = True
        ids_by_stride = defaultdict(list)
        for template_id, span in enumerate(self._spans):
            ids_by_stride[1 << (span - 1).bit_length()].append(template_id)
        self._windows = [
            (
                stride,
                min(self._needed[i] for i in template_ids),
                self._bands_for(template_ids, 2 * stride),
            )
            for stride, template_ids in ids_by_stride.items()
        ]

    def matches(self, texts: Sequence[str]) -> list[list[dict]]:
        words = hash_normalized_words(texts)
        shingles = words.shingles(SHINGLE_WORDS)
        results = [[] for _ in texts]
        ranked = sorted(
            set(self._verified(shingles)),
            key=lambda match: (match.text, -match.merit, *match[2:]),
        )
        for text_id, matches in groupby(ranked, lambda match: match.text):
            covered = np.zeros(len(words[text_id]), bool)
            for *_, template_id, containment, first, last in matches:
                if not covered[first : last + 1].any():
                    covered[first : last + 1] = True
                    name, family, _ = self._templates[template_id]
                    span = words.span(text_id, first, last)
                    results[text_id].append(
                        {
                            "license": name,
                            "family": family,
                            "containment": containment,
                            **span,
                        }
                    )
            results[text_id].sort(key=lambda match: match["start"])
        return results

    def _bands_for(self, template_ids: list[int], window_size: int) -> _MinHashBands:
        min_jaccard = min(
            self._needed[i] / (window_size + len(self._sets[i]) - self._needed[i])
            for i in template_ids
        )
        return _MinHashBands({i: self._sets[i] for i in template_ids}, min_jaccard)

    def _verified(self, shingles: HashSequences) -> Iterator[_Match]:
        """Yield verified matches, skipping windows with too few in-vocabulary shingles to match any template."""
        vocab_indices = np.flatnonzero(self._sieve[_prefilter_slots(shingles.values)])
        vocab_indices = vocab_indices[
            np.isin(shingles.values[vocab_indices], self._vocabulary)
        ]
        text_ids = shingles.owners(vocab_indices)
        hashes = shingles.values[vocab_indices]
        positions = vocab_indices - shingles.offsets[text_ids]
        for stride, min_shingles, bands in self._windows:
            half_window_ids = text_ids << 32 | positions // stride
            # Skip windows with an empty first half, since the next window covers their shingles.
            starts = np.flatnonzero(np.diff(half_window_ids, prepend=-1))
            ends = np.searchsorted(half_window_ids, half_window_ids[starts] + 2)
            for start, end in np.stack([starts, ends], axis=1)[
                ends - starts >= min_shingles
            ].tolist():
                for template_id in bands.retrieve(hashes[start:end]):
                    yield from self._verify(
                        int(text_ids[start]),
                        template_id,
                        positions[start:end],
                        hashes[start:end],
                    )

    def _verify(
        self, text_id: int, template_id: int, positions: np.ndarray, hashes: np.ndarray
    ) -> Iterator[_Match]:
        """Slide a template-sized span over the window and yield the shortest best match, if it meets the threshold."""
        if len(positions) < self._needed[template_id]:
            return
        template_set = set(self._sets[template_id].tolist())
        hits = [
            (pos, shingle)
            for pos, shingle in zip(positions.tolist(), hashes.tolist())
            if shingle in template_set
        ]
        last_seen, left, best = {}, 0, (0, 0, 0)
        for pos, shingle in hits:
            last_seen[shingle] = pos
            while (
                last_seen[hits[left][1]] != hits[left][0]
                or hits[left][0] <= pos - self._spans[template_id]
            ):
                if last_seen[hits[left][1]] == hits[left][0]:
                    del last_seen[hits[left][1]]
                left += 1
            best = max(best, (len(last_seen), hits[left][0] - pos, -pos))
        overlap, last = best[0], -best[2]
        if overlap >= self._needed[template_id]:
            score = overlap - (len(template_set) - overlap)
            yield _Match(
                text_id,
                score,
                template_id,
                overlap / len(template_set),
                last + best[1],
                last + SHINGLE_WORDS - 1,
            )


def _prefilter_slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)


def _match_batch(index: Broadcast, texts: list[str]) -> list[list[dict]]:
    return index.value.matches(texts)
