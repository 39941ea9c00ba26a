"""Build each document's shingle set, ordered by corpus frequency, and its prefix for similarity joins.

A corpus has about as many shingles as words, and most occur once. Postings are therefore packed many
to a row and shuffled twice: first into buckets by shingle, where they are counted, and then, for shared
shingles only, into buckets by document. The number of buckets scales with the size of the corpus.

A shingle is a 48-bit hash, so a collision overcounts the overlap of two sets of 1,000 shingles by one
with a probability below 4 in a billion. A shared shingle's *key* stores its frequency in the bits above
the hash, so that keys sort from rare to common.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, when

from searchtrail.llm.arrays import distinct, look_up, mix_hashes, find_runs
from searchtrail.llm.tasks import (
    Columns,
    ddl_to_arrow_schema,
    map_batches,
    text_or_empty,
)
from searchtrail.llm.words import hash_whitespace_tokens
from searchtrail.storage.scratch import materialize, materialize_with_metrics, release
from searchtrail.tuning import eager_shuffle_cleanup

# Target number of (shingle, document) postings per bucket. Each bucket is sorted in memory.
BUCKET_POSTINGS = 1_000_000
# Above this many buckets, a batch has too few postings per bucket to pack well, so the shuffle takes two stages.
MAX_FAN_OUT = 16_384
# Hot shingles are spread over all buckets to avoid skew, so their counts are broadcast (4 MB at most).
MAX_HOT_SHINGLES = 250_000
HOT_DOCUMENTS = 1_000
# Upper bound on the number of prefix shingles that a document can require a candidate to share.
MAX_MATCHES = 8
# Cost of verifying one shingle, relative to the cost of joining one posting.
VERIFICATION_COST = 0.1

_HASH_BITS = 48
_STEPS_PER_DOUBLING = 512
_PACKET_SCHEMA = "bucket long, postings binary"
_SHINGLE_SET_SCHEMA = (
    "doc_id long, n_rows long, n_shingles long, "
    "digest binary, keys array<long>, prefix_length int, matches int, centrality double"
)


@dataclass(frozen=True)
class _PackedShuffle:
    """Shuffles ``(doc_id, value)`` pairs into buckets as packed rows, each initially covering ``span`` buckets."""

    bucket_of: Callable[[np.ndarray, np.ndarray], np.ndarray]
    span: int

    def pack(self, doc_ids: np.ndarray, values: np.ndarray) -> dict:
        return _pack_postings(
            self.bucket_of(doc_ids, values) // self.span, doc_ids, values
        )

    def deliver(self, packets_df: DataFrame) -> GroupedData:
        if self.span > 1:
            rebalanced_df = packets_df.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket"
            )
            second_stage = _PackedShuffle(self.bucket_of, span=1)
            packets_df = map_batches(
                rebalanced_df,
                lambda batch: [second_stage.pack(*_unpack_postings(batch))],
                _PACKET_SCHEMA,
            )
        return packets_df.groupBy("bucket")


def build_ordered_shingle_sets(
    docs_df: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Materialize a table with one row per ``doc_id``, holding its input row count and distinct shingle count.

    The other columns are null unless enough of the shingles occur elsewhere to reach ``threshold``:

    * ``keys``: the shared shingles, rarest first;
    * ``prefix_length`` and ``matches``: see :func:`choose_adaptive_prefix`;
    * ``digest``: equal for documents that match each other and have the same overlap with every other document;
    * ``centrality``: how common the shingles are, which is highest for the original among its near-duplicates.
    """
    texts_df = docs_df.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    counts_df, metrics = materialize_with_metrics(
        map_batches(
            texts_df,
            partial(_count_shingles, width=width),
            "is_shingle boolean, id long, tally long",
        ),
        "tallies",
        postings=F.sum(when(~col("is_shingle"), col("tally") + 1)),
    )
    num_buckets = max(
        docs_df.sparkSession.sparkContext.defaultParallelism,
        (metrics["postings"] or 0) // BUCKET_POSTINGS,
    )
    hot_shingles = _broadcast_hot_shingles(counts_df.filter("is_shingle"))
    packet_schema = ddl_to_arrow_schema(_PACKET_SCHEMA)
    set_schema = ddl_to_arrow_schema(_SHINGLE_SET_SCHEMA)

    def bucket_by_shingle(doc_ids: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        bucket_ids = shingles % num_buckets
        is_hot = look_up(*hot_shingles.value, shingles) > 0
        bucket_ids[is_hot] = _document_bucket(doc_ids[is_hot], num_buckets)
        return bucket_ids

    span = 1 if num_buckets <= MAX_FAN_OUT else math.isqrt(num_buckets)
    shingle_shuffle = _PackedShuffle(bucket_by_shingle, span)
    doc_shuffle = _PackedShuffle(
        lambda doc_ids, _: _document_bucket(doc_ids, num_buckets), span
    )

    def pack_shingles(batch: pa.RecordBatch) -> Iterator[Columns]:
        sizes, shingles = _build_shingle_sets(batch, width)
        yield shingle_shuffle.pack(
            np.repeat(batch["doc_id"].to_numpy(), sizes), shingles
        )

    def pack_shared_keys(packets: pa.Table) -> pa.Table:
        return pa.table(
            doc_shuffle.pack(
                *_find_shared_keys(*_unpack_postings(packets), hot_shingles.value)
            ),
            packet_schema,
        )

    def pack_sizes(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield doc_shuffle.pack(batch["id"].to_numpy(), batch["tally"].to_numpy())

    def assemble_sets(size_packets: pa.Table, key_packets: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(
                _build_set_rows(
                    _unpack_postings(size_packets),
                    _unpack_postings(key_packets),
                    threshold,
                )
            ),
            set_schema,
        )

    shared_keys_df = shingle_shuffle.deliver(
        map_batches(texts_df, pack_shingles, _PACKET_SCHEMA)
    ).applyInArrow(pack_shared_keys, _PACKET_SCHEMA)
    sizes_df = map_batches(
        counts_df.filter("NOT is_shingle"), pack_sizes, _PACKET_SCHEMA
    )
    cogrouped = doc_shuffle.deliver(sizes_df).cogroup(
        doc_shuffle.deliver(shared_keys_df)
    )
    with eager_shuffle_cleanup(docs_df.sparkSession):
        sets_df = materialize(
            cogrouped.applyInArrow(assemble_sets, _SHINGLE_SET_SCHEMA), "shingle-sets"
        )
    release(counts_df)
    return sets_df


def choose_adaptive_prefix(
    frequencies: np.ndarray, min_overlap: int, same_size_overlap: int
) -> tuple[int, int]:
    """Return the cheapest ``(prefix length, matches)`` for a set, given its shared shingles' ascending frequencies.

    Two sets with enough overlap share a shingle in their minimal prefixes, plus one more for each
    shingle by which both prefixes are extended (Wang, Li and Feng, SIGMOD 2012). A longer prefix
    joins more postings, but divides the number of candidates to verify by ``matches``.

    Any similar set needs ``min_overlap``, and one of equal size needs ``same_size_overlap``. The candidate estimate
    uses the latter, so a prefix is not extended into common shingles that rank too late to yield any candidates.
    """
    min_prefix_length = len(frequencies) - min_overlap + 1
    matches = np.arange(1, min(MAX_MATCHES, min_overlap) + 1)
    num_postings = np.cumsum(frequencies[: min_prefix_length + len(matches) - 1] - 1)[
        min_prefix_length - 1 :
    ]
    num_candidates = np.sum(
        frequencies[: max(len(frequencies) - same_size_overlap + 1, 0)] - 1
    )
    extension = int(
        np.argmin(
            num_postings
            + num_candidates / matches * len(frequencies) * VERIFICATION_COST
        )
    )
    return min_prefix_length + extension, 1 + extension


def _build_shingle_sets(
    batch: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each text's shingle set, and all the sets concatenated."""
    shingles = hash_whitespace_tokens(batch["text"].to_pylist()).shingles(width)
    sets = [distinct(hashes >> np.uint64(64 - _HASH_BITS)) for hashes in shingles]
    return np.array([len(shingle_set) for shingle_set in sets]), np.concatenate(
        sets
    ).view(np.int64)


def _count_shingles(batch: pa.RecordBatch, width: int) -> Iterator[Columns]:
    """Yield the set size of each text, then the count of each shingle that is frequent within the batch."""
    sizes, shingles = _build_shingle_sets(batch, width)
    yield {
        "is_shingle": np.zeros(len(sizes), bool),
        "id": batch["doc_id"],
        "tally": sizes,
    }
    shingles.sort()
    starts, counts = find_runs(shingles)
    is_frequent = counts >= 3
    yield {
        "is_shingle": is_frequent[is_frequent],
        "id": shingles[starts[is_frequent]],
        "tally": counts[is_frequent],
    }


def _broadcast_hot_shingles(counts_df: DataFrame) -> Broadcast:
    """Broadcast the most frequent shingles, sorted by hash, with lower-bound frequencies used only for ordering."""
    totals_df = (
        counts_df.groupBy("id")
        .agg(F.sum("tally").alias("tally"))
        .filter(col("tally") >= HOT_DOCUMENTS)
    )
    hot_shingles = (
        totals_df.orderBy(desc("tally"), "id")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("id")
    )
    return counts_df.sparkSession.sparkContext.broadcast(
        (hot_shingles["id"].to_numpy(), hot_shingles["tally"].to_numpy())
    )


def _find_shared_keys(
    doc_ids: np.ndarray,
    shingles: np.ndarray,
    hot_shingles: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document IDs and keys of a bucket's postings whose shingle occurs more than once."""
    order = np.argsort(shingles)
    starts, counts = find_runs(shingles[order])
    unique_shingles = shingles[order[starts]]
    hot_counts = look_up(*hot_shingles, unique_shingles)
    frequencies = np.where(hot_counts > 0, hot_counts, counts)
    is_shared = frequencies > 1
    frequency_bins = np.rint(
        np.log2(frequencies[is_shared]) * _STEPS_PER_DOUBLING
    ).astype(np.int64)
    return doc_ids[order[np.repeat(is_shared, counts)]], np.repeat(
        frequency_bins << _HASH_BITS | unique_shingles[is_shared], counts[is_shared]
    )


def _build_set_rows(
    sizes: np.ndarray, shared_keys: np.ndarray, threshold: Fraction
) -> Iterator[dict]:
    """Yield the output rows for one bucket of documents."""
    doc_ids, doc_indices, row_counts = np.unique(
        sizes[0], return_inverse=True, return_counts=True
    )
    total_sizes = np.bincount(doc_indices, sizes[1]).astype(np.int64)
    key_doc_ids, all_keys = shared_keys[:, np.argsort(shared_keys[0])]
    starts, ends = (
        np.searchsorted(key_doc_ids, doc_ids, side) for side in ("left", "right")
    )
    for doc_id, n_rows, size, start, end in np.stack(
        [doc_ids, row_counts, total_sizes, starts, ends], axis=1
    ).tolist():
        keys = distinct(all_keys[start:end])
        # A shingle in several rows of the same document was counted once per row, so subtract the duplicates.
        size -= end - start - len(keys)
        row = {"doc_id": doc_id, "n_rows": n_rows, "n_shingles": size}
        min_overlap = math.ceil(threshold * size)
        if len(keys) >= min_overlap > 0:
            log_frequencies = (keys >> _HASH_BITS) / _STEPS_PER_DOUBLING
            same_size_overlap = math.ceil(2 * size * threshold / (1 + threshold))
            row["prefix_length"], row["matches"] = choose_adaptive_prefix(
                np.exp2(log_frequencies), min_overlap, same_size_overlap
            )
            can_match_same_size = len(keys) >= same_size_overlap
            digest_input = np.append(
                keys, [size, 0, 0] if can_match_same_size else [size, 1, doc_id]
            )
            row |= {
                "keys": keys,
                "digest": blake2b(digest_input, digest_size=16).digest(),
            }
            row["centrality"] = log_frequencies.sum() / size
        yield row


def _document_bucket(doc_ids: np.ndarray, num_buckets: int) -> np.ndarray:
    return (mix_hashes(doc_ids.view(np.uint64)) % np.uint64(num_buckets)).view(np.int64)


def _pack_postings(
    bucket_ids: np.ndarray, doc_ids: np.ndarray, values: np.ndarray
) -> dict:
    """Pack postings into one row per bucket. Bytes are transposed so that the unused high bytes compress well."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    starts, counts = find_runs(bucket_ids[order])
    pairs = np.stack([doc_ids[order], values[order]], axis=1).view(np.uint8)
    compress = zstandard.ZstdCompressor(level=1).compress
    packets = [
        compress(pairs[start : start + count].T.tobytes())
        for start, count in zip(starts, counts)
    ]
    return {"bucket": bucket_ids[order[starts]], "postings": packets}


def _unpack_postings(packets: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Unpack packed rows into a two-row array of document IDs and values."""
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = (
        np.frombuffer(decompress(packet.as_py()), np.uint8).reshape(16, -1)
        for packet in packets["postings"]
    )
    return (
        np.frombuffer(b"".join(packet.T.tobytes() for packet in byte_planes), np.int64)
        .reshape(-1, 2)
        .T
    )
