"""Byte-pair merges within pre-tokens: the lowest-ranked adjacent pair merges first, and ties go to the leftmost."""

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from searchtrail.llm.arrays import look_up, lengths_to_offsets, concat_ranges

# Pre-tokens of up to this many bytes use the vectorised merge. It takes quadratic time, so longer ones use a heap.
SHORT_PIECE_BYTES = 48

_NO_TOKEN = np.iinfo(np.int32).max


class BpeEncoder:
    """Encodes pre-tokens using the merge ranks of a byte-level vocabulary. A token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._byte_pairs = np.array(
            [ranks.get(pair.to_bytes(2), _NO_TOKEN) for pair in range(1 << 16)],
            np.int32,
        )
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        merges = [
            (ranks[left] << 32 | ranks[right], rank)
            for left, right, rank in splits
            if left in ranks and right in ranks
        ]
        self._pairs, self._joined = (
            np.array(sorted(merges), np.int64).reshape(-1, 2).T.copy()
        )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )

    def encode(self, pre_tokens: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each pre-token. A pre-token that is in the vocabulary maps directly to its id."""
        sizes = pc.binary_length(pre_tokens).to_numpy()
        starts = lengths_to_offsets(sizes)[:-1]
        flat_bytes = np.frombuffer(
            b"".join(pre_tokens.to_numpy(zero_copy_only=False)), np.uint8
        )
        # The output buffer has one slot per input byte, and each pre-token's ids start at its byte offset.
        ids = np.empty(len(flat_bytes), np.int32)
        counts = np.ones(len(pre_tokens), np.int64)
        vocab_ids = pc.index_in(pre_tokens, self.tokens).fill_null(-1).to_numpy()
        ids[starts[vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
        for idx in np.flatnonzero((vocab_ids < 0) & (sizes > SHORT_PIECE_BYTES)):
            merged = self._merge_long(pre_tokens[idx].as_py())
            ids[starts[idx] : starts[idx] + len(merged)], counts[idx] = merged, len(
                merged
            )

        # Batch pre-tokens with equal part counts into a matrix. Each merge moves a row to the next shorter batch.
        active = np.empty(0, np.int64)
        parts, pair_ranks = (
            np.empty((0, SHORT_PIECE_BYTES), np.int32) for _ in range(2)
        )
        for size in range(SHORT_PIECE_BYTES, 0, -1):
            new_indices = np.flatnonzero((vocab_ids < 0) & (sizes == size))
            new_bytes = flat_bytes[starts[new_indices, None] + np.arange(size)].astype(
                np.int32
            )
            new_pair_ranks = np.full(new_bytes.shape, _NO_TOKEN, np.int32)
            new_pair_ranks[:, :-1] = self._byte_pairs[
                new_bytes[:, :-1] << 8 | new_bytes[:, 1:]
            ]
            active = np.concatenate([active, new_indices])
            parts = np.concatenate([parts, self._byte_ids[new_bytes]])
            pair_ranks = np.concatenate([pair_ranks, new_pair_ranks])
            best_pair = pair_ranks.argmin(axis=1)
            done = pair_ranks[np.arange(len(best_pair)), best_pair] == _NO_TOKEN
            ids[starts[active[done], None] + np.arange(size)], counts[active[done]] = (
                parts[done],
                size,
            )
            active, (parts, pair_ranks) = active[~done], self._merge_once(
                parts[~done], pair_ranks[~done], best_pair[~done]
            )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), ids[concat_ranges(starts, counts)]
        )

    def _merge_once(
        self, parts: np.ndarray, pair_ranks: np.ndarray, best_pair: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at index ``best_pair`` in each row. ``pair_ranks`` holds the rank of each adjacent pair."""
        num_rows, size = len(parts), parts.shape[1] - 1
        merge_idx = np.arange(num_rows) * (size + 1) + best_pair
        parts = parts.ravel()
        pair_ranks = pair_ranks.ravel()
        parts[merge_idx] = pair_ranks[merge_idx]
        parts = np.delete(parts, merge_idx + 1)
        pair_ranks = np.delete(pair_ranks, merge_idx)
        merge_idx = merge_idx - np.arange(num_rows)
        changed_idx = np.concatenate(
            [merge_idx[best_pair > 0] - 1, merge_idx[best_pair < size - 1]]
        )
        pair_keys = parts[changed_idx].astype(np.int64) << 32 | parts[changed_idx + 1]
        pair_ranks[changed_idx] = look_up(
            self._pairs, self._joined, pair_keys, _NO_TOKEN
        )
        return parts.reshape(num_rows, size), pair_ranks.reshape(num_rows, size)

    def _merge_long(self, pre_token: bytes) -> list[int]:
        get_rank, size = self._ranks.get, len(pre_token)
        # Parts form a linked list indexed by start offset. A part's end is None once merged into its left neighbour.
        ends = [*range(1, size + 1), None]
        prev_starts = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(pre_token[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            if (middle := ends[start]) is None or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, None, start
            for left, right in (prev_starts[start], end), (start, ends[end]):
                if (
                    left >= 0
                    and right is not None
                    and (rank := get_rank(pre_token[left:right])) is not None
                ):
                    heapq.heappush(heap, (rank, left, right))
        return [
            get_rank(pre_token[start:end])
            for start, end in enumerate(ends)
            if end is not None
        ]
