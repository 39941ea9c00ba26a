"""Detect benchmark contamination using sliding-window SimHash, multi-index Hamming search and exact verification.

1. A window of roughly an item's length slides over the words of every text, and each position gets a 64-bit
   SimHash fingerprint. Items of similar length share one window size.
2. Each fingerprint is split into four blocks. If two fingerprints differ in at most ``radius`` bits, some block
   differs in at most ``radius // 4``, and the index stores every such variant of the items' blocks. No
   fingerprint within the radius is therefore missed (Norouzi, Punjani and Fleet, CVPR 2012).
3. A candidate's *similarity* is the weighted fraction of the item's shingles that occur at that position. A
   shingle's weight is the sum of its words' inverse document frequency (IDF) weights over the whole benchmark.

Case, punctuation and formatting are ignored. An exact copy of an item is always found; an edited copy is found
if its fingerprint stays within the radius. Texts are searched in full. Null and empty texts match nothing, and
items without words are ignored. Each input row is evaluated independently, regardless of its ``doc_id``; items
are deduplicated. If either input is empty, there are no matches. The corpus is never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, inline, lit, pmod, xxhash64

from searchtrail.errors import InvalidArgumentError
from searchtrail.llm.arrays import (
    HashSequences,
    distinct,
    look_up,
    lengths_to_offsets,
    concat_ranges,
)
from searchtrail.llm.tasks import batch_column, text_or_empty
from searchtrail.llm.words import hash_normalized_words
from searchtrail.storage.scratch import materialize, materialize_with_metrics, release

# Approximate maximum size of a broadcast index, in 4-byte entries. Larger benchmarks take multiple passes.
INDEX_ENTRIES = 16_000_000

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_MAX_WEIGHT = 7
# An index stores three 8-byte values per word and per window.
_RECORD_ENTRIES = 6
# The sum of the weights in a window must fit in 16 bits.
_MAX_WINDOW = 4_096
# Number of window positions fingerprinted at once, chosen so that their bit counts fit in the CPU cache.
_SEGMENT_WORDS = 8_192
_MATCHES_SCHEMA = (
    "array<struct<item_id: long, similarity: double, start: long, end: long>>"
)


@dataclass(frozen=True)
class MatchRule:
    """The Hamming radius for candidate search, and the shingle size and similarity threshold for verification."""

    radius: int = 11
    shingle_words: int = 5
    threshold: float = 0.75

    def __post_init__(self) -> None:
        if not (
            0 <= self.radius < 64 and self.shingle_words > 0 and 0 < self.threshold <= 1
        ):
            raise InvalidArgumentError(f"{self} is out of range")


def find_contamination(
    docs: DataFrame, items: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per document and matching item: ``doc_id``, ``item_id``, ``similarity``, ``start`` and ``end``.

    The span covers the most similar match, or the first on a tie. Offsets are 0-based code points, end exclusive.
    """
    match_dfs = []
    for matches in _build_match_columns(items, rule):
        # Materialize the previous pass, so that executors hold only one index at a time.
        if match_dfs:
            match_dfs[-1] = materialize(match_dfs[-1], "contamination")
        match_dfs.append(docs.select("doc_id", inline(matches)))
    return reduce(DataFrame.union, match_dfs)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark item, keeping all columns."""
    materialized_dfs = []
    for pass_idx, matches in enumerate(_build_match_columns(items, rule)):
        if pass_idx:
            docs = materialize(docs, "decontaminated")
            release(*materialized_dfs)
            materialized_dfs = [docs]
        docs = docs.filter(F.size(matches) == 0)
    return docs


def choose_window(word_count: int) -> tuple[int, int]:
    """Return the largest ``(size, stride)`` on a geometric scale such that any copy of the item spans a full window."""
    size = 1
    while (
        next_size := size + max(1, size // 4)
    ) <= _MAX_WINDOW and next_size + _window_stride(next_size) - 1 <= word_count:
        size = next_size
    return size, _window_stride(size)


class WordWeights:
    """IDF weights from sorted word hashes and their document frequencies. Unlisted words are treated as the rarest."""

    def __init__(self, words: np.ndarray, doc_freqs: np.ndarray, items: int):
        self._words = words
        self._weights = _idf_weights(items, doc_freqs)
        self._unlisted = int(_idf_weights(items, 1))

    @classmethod
    def of_items(cls, items: HashSequences) -> "WordWeights":
        occurrences = np.concatenate([np.empty(0, np.uint64), *map(distinct, items)])
        return cls(*np.unique(occurrences, return_counts=True), len(items.lengths))

    @classmethod
    def of_profiles(cls, profiles: DataFrame, items: int) -> "WordWeights":
        """Compute the same weights as :meth:`of_items` from a DataFrame of each item's distinct ``words``.

        A word that occurs in fewer than 1/128 of the items gets the maximum weight anyway. The driver therefore
        collects at most 128 times the word count of an average item, regardless of the number of items.
        """
        word_counts = (
            profiles.select(explode("words").alias("word")).groupBy("word").count()
        )
        frequent_words = word_counts.filter(
            col("count") > max(items >> _MAX_WEIGHT, 1)
        ).toArrow()
        words = frequent_words["word"].to_numpy().view(np.uint64)
        order = np.argsort(words)
        return cls(words[order], frequent_words["count"].to_numpy()[order], items)

    def __call__(self, words: np.ndarray) -> np.ndarray:
        return look_up(self._words, self._weights, words, self._unlisted)


class SlidingSimHash:
    """Computes the SimHash of any window over a sequence of weighted hashes, using per-bit prefix sums."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray):
        votes = np.zeros((len(hashes) + 1, 64), np.uint16)
        np.multiply(
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64),
            weights[:, None],
            out=votes[1:],
        )
        # Sum four 16-bit counters as one 64-bit integer. Carries between them cancel when prefix sums are subtracted.
        self._totals = np.cumsum(votes.view(np.uint64), axis=0)
        self._weights = lengths_to_offsets(weights)

    def fingerprints(self, size: int, stride: int) -> np.ndarray:
        """Return the fingerprints of the windows that start at 0, ``stride``, ``2 * stride``, and so on."""
        votes = (self._totals[size::stride] - self._totals[:-size:stride]).view(
            np.uint16
        )
        half_weights = (
            (self._weights[size::stride] - self._weights[:-size:stride]) // 2
        ).astype(np.uint16)
        return np.packbits(votes > half_weights[:, None]).view(np.uint64)


class HammingIndex:
    """Finds all indexed fingerprints within a Hamming radius of each query fingerprint."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = _block_flip_masks(radius)
        buckets = (self._slots(fingerprints)[:, None] ^ flip_masks).ravel()
        self._entries = (
            np.argsort(buckets, kind="stable") // (_BLOCKS * len(flip_masks))
        ).astype(np.int32)
        self._counts = np.bincount(buckets, minlength=_BLOCKS * _BLOCK_VALUES).astype(
            np.int32
        )
        self._starts = lengths_to_offsets(self._counts).astype(np.int32)

    def search(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matching query and indexed fingerprints. A pair may appear once per block."""
        buckets = self._slots(fingerprints)
        counts = self._counts[buckets]
        non_empty = np.flatnonzero(counts)
        query_idx = np.repeat(non_empty // _BLOCKS, counts[non_empty])
        entry_idx = self._entries[
            concat_ranges(self._starts[buckets[non_empty]], counts[non_empty])
        ]
        within_radius = (
            np.bitwise_count(fingerprints[query_idx] ^ self._fingerprints[entry_idx])
            <= self._radius
        )
        return query_idx[within_radius], entry_idx[within_radius]

    @staticmethod
    def _slots(fingerprints: np.ndarray) -> np.ndarray:
        return (
            fingerprints.view(np.uint16).reshape(-1, _BLOCKS)
            + np.arange(_BLOCKS) * _BLOCK_VALUES
        ).ravel()


class BenchmarkIndex:
    """Indexes the items' window fingerprints by window size, and keeps their words for verifying candidates.

    If the items are a shard of a larger benchmark, pass its ``weights`` so that matches do not depend on the sharding.
    """

    def __init__(
        self,
        item_ids: Sequence[int | None],
        texts: Sequence[str],
        rule: MatchRule,
        weights: WordWeights | None = None,
    ):
        self._item_ids = item_ids
        self._items = hash_normalized_words(texts)
        self._rule = rule
        self._weights = weights or WordWeights.of_items(self._items)
        items_by_window = defaultdict(list)
        for item_idx in np.flatnonzero(self._items.lengths):
            items_by_window[choose_window(len(self._items[item_idx]))].append(item_idx)
        self._windows = {
            window: self._index_windows(items, window[0])
            for window, items in items_by_window.items()
        }

    def matches(self, texts: Sequence[str]) -> list[list[dict]]:
        """Return, for each text, the best verified match of every item it contains."""
        words = hash_normalized_words(texts)
        best_matches: dict[tuple[int, int], tuple[float, int, int]] = {}
        for text_idx, item_idx, start in sorted(set(self._candidates(words))):
            best_similarity = best_matches.get((text_idx, item_idx), (0.0,))[0]
            if (
                best_similarity < 1
                and (match := self._verify(words[text_idx], item_idx, start))[0]
                > best_similarity
            ):
                best_matches[text_idx, item_idx] = match
        matches_by_text = [[] for _ in texts]
        for (text_idx, item_idx), (
            similarity,
            first_word,
            last_word,
        ) in best_matches.items():
            if similarity >= self._rule.threshold:
                span = words.span(text_idx, first_word, last_word)
                matches_by_text[text_idx].append(
                    {
                        "item_id": self._item_ids[item_idx],
                        "similarity": similarity,
                        **span,
                    }
                )
        return matches_by_text

    def _index_windows(
        self, items: list[int], size: int
    ) -> tuple[HammingIndex, np.ndarray, np.ndarray]:
        """Return a Hamming index of the items' windows, plus each window's item index and offset within that item."""
        hashers = (
            SlidingSimHash(self._items[item_idx], self._weights(self._items[item_idx]))
            for item_idx in items
        )
        fingerprints = [hasher.fingerprints(size, 1) for hasher in hashers]
        counts = np.array(
            [len(item_fingerprints) for item_fingerprints in fingerprints]
        )
        index = HammingIndex(np.concatenate(fingerprints), self._rule.radius)
        return (
            index,
            np.repeat(items, counts),
            concat_ranges(np.zeros_like(counts), counts),
        )

    def _candidates(self, words: HashSequences) -> Iterator[tuple[int, int, int]]:
        """Yield ``(text_idx, item_idx, start)``, where ``start`` is the word offset at which the item would begin.

        Windows slide over the concatenated texts of the batch. Each is assigned to the text containing its midpoint.
        """
        overlap = max((size + stride for size, stride in self._windows), default=0)
        for segment_start in range(
            0, len(words.values) if self._windows else 0, _SEGMENT_WORDS
        ):
            segment = words.values[
                segment_start : segment_start + _SEGMENT_WORDS + overlap
            ]
            hasher = SlidingSimHash(segment, self._weights(segment))
            for (size, stride), (index, items, offsets) in self._windows.items():
                windows, entries = index.search(hasher.fingerprints(size, stride))
                positions = segment_start + windows * stride
                text_indices = words.owners(positions + size // 2)
                starts = positions - offsets[entries] - words.offsets[text_indices]
                yield from zip(
                    text_indices.tolist(), items[entries].tolist(), starts.tolist()
                )

    def _verify(
        self, text: np.ndarray, item_idx: int, start: int
    ) -> tuple[float, int, int]:
        """Return the similarity at ``start``, allowing for insertions, and the first and last matching word offsets."""
        item_words = self._items[item_idx]
        width = min(self._rule.shingle_words, len(item_words))
        margin = len(item_words) // 4
        prefix_sums = lengths_to_offsets(self._weights(item_words))
        shingle_weights = dict(
            zip(
                _shingles(item_words, width),
                (prefix_sums[width:] - prefix_sums[:-width]).tolist(),
            )
        )
        search_start = max(start - margin, 0)
        match_positions = {}
        for position, shingle in enumerate(
            _shingles(
                text[search_start : max(start + len(item_words) + margin, 0)], width
            ),
            search_start,
        ):
            if shingle in shingle_weights:
                match_positions.setdefault(shingle, position)
        similarity = sum(map(shingle_weights.get, match_positions)) / sum(
            shingle_weights.values()
        )
        return (
            similarity,
            min(match_positions.values(), default=0),
            max(match_positions.values(), default=0) + width - 1,
        )


def _build_match_columns(items: DataFrame, rule: MatchRule) -> Iterator[Column]:
    """Split the benchmark into shards that each fit one index, and yield a column of ``text`` matches per shard."""
    spark = items.sparkSession
    items = items.select(col("item_id").cast("long"), text_or_empty()).distinct()
    profile_col = batch_column(
        spark,
        partial(_profile_items, rule),
        "struct<words: array<long>, entries: long>",
        "text",
    )
    profiles, metrics = materialize_with_metrics(
        items.withColumn("profile", profile_col).select(*items.columns, "profile.*"),
        "benchmark",
        items=count("*"),
        entries=F.sum("entries"),
    )
    weights = WordWeights.of_profiles(profiles, metrics["items"])
    num_shards = math.ceil((metrics["entries"] or 1) / INDEX_ENTRIES)
    for shard_idx in range(num_shards):
        shard = (
            profiles.filter(
                pmod(xxhash64(*items.columns), lit(num_shards)) == shard_idx
            )
            .select(items.columns)
            .toArrow()
        )
        shard = shard.sort_by([("item_id", "ascending"), ("text", "ascending")])
        index = BenchmarkIndex(
            shard["item_id"].to_pylist(), shard["text"].to_pylist(), rule, weights
        )
        yield batch_column(
            spark,
            partial(_match_batch, spark.sparkContext.broadcast(index)),
            _MATCHES_SCHEMA,
            text_or_empty(),
        )
    release(profiles)


def _profile_items(rule: MatchRule, texts: list[str]) -> Iterator[dict]:
    """Yield each item's distinct words and the number of index entries it needs."""
    entries_per_window = _BLOCKS * len(_block_flip_masks(rule.radius)) + _RECORD_ENTRIES
    for words in hash_normalized_words(texts):
        num_windows = len(words) - choose_window(len(words))[0] + 1
        num_entries = (
            num_windows * entries_per_window + (len(words) + 1) * _RECORD_ENTRIES
        )
        yield {"words": distinct(words).view(np.int64), "entries": num_entries}


def _match_batch(index: Broadcast, texts: list[str]) -> list[list[dict]]:
    return index.value.matches(texts)


def _window_stride(size: int) -> int:
    return max(1, size // 6)


def _block_flip_masks(radius: int) -> np.ndarray:
    """Return every XOR mask by which the closest block of two fingerprints within the radius can differ."""
    masks = np.arange(_BLOCK_VALUES)
    return masks[np.bitwise_count(masks) <= radius // _BLOCKS]


def _idf_weights(items: int, doc_freqs: np.ndarray | int) -> np.ndarray:
    return np.clip(np.rint(np.log2((items + 1) / doc_freqs)), 1, _MAX_WEIGHT).astype(
        np.uint8
    )


def _shingles(words: np.ndarray, width: int) -> Iterator[tuple[int, ...]]:
    word_list = words.tolist()
    return zip(*(word_list[shift:] for shift in range(width)))
