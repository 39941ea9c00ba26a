"""Exact top-k maximum inner product search over integer vectors, using a pivot-distance index.

An extra coordinate maps every vector onto a sphere, which reduces maximum inner product search to
nearest-neighbour search (Bachrach et al., RecSys 2014). Each vector is keyed by its nearest pivot and its
distance to that pivot, and vectors with consecutive keys form *annuli* (Jagadish et al., TODS 2005). By the triangle
inequality, the difference between a query's and an annulus's distances to the pivot is a lower bound on their distance.
A query scans annuli in ascending order of lower bound and stops when the bound exceeds its k-th best distance.

Rows with a null id, a null vector or a null component are dropped, as are vectors whose norm is too large
for their scores to fit in 64 bits. Vectors with fewer dimensions are zero-padded. Rows are deduplicated by id, keeping
the lexicographically greatest vector. Ties are broken by the smaller id. If either input is empty, so is the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    isnotnull,
    lit,
    row_number,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from searchtrail.errors import InvalidArgumentError
from searchtrail.llm.arrays import concat_ranges, find_runs
from searchtrail.llm.tasks import Columns, map_batches, map_partitions
from searchtrail.operators.joins import grid_join
from searchtrail.storage.scratch import materialize, materialize_with_metrics, release

# Maximum number of vector components in the pivot training sample. The broadcast pivots are at most an eighth of that.
MAX_SAMPLE_VALUES = 2_000_000
VECTORS_PER_PIVOT = 2_048
VECTORS_PER_ANNULUS = 512
# Maximum number of vector components in a packed row, which holds consecutive annuli of one pivot or a pack of queries.
MAX_VALUES_PER_ROW = 262_144

_MAX_SQUARED_NORM = 2.0**62
# Margin added to distance bounds on the unit sphere, well above any floating-point rounding error.
_TOLERANCE = 1e-6
_PACKED_SCHEMA = (
    "pivot int, low double, high double, ids binary, distances binary, vectors binary"
)
_HITS_SCHEMA = "query_id long, vec_id long, score long"
_NO_SCORE = np.iinfo(np.int64).min + 1


def quantise(embedding: Column, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``. Null, non-finite and out-of-range components become null."""

    def to_integer(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < _MAX_SQUARED_NORM, floor(scaled))

    return transform(embedding, to_integer)


@dataclass(frozen=True)
class _PivotSpace:
    """Pivots on the unit sphere, and the mapping onto that sphere for vectors with a norm of at most ``longest``."""

    longest: float
    pivots: np.ndarray

    @property
    def width(self) -> int:
        return self.pivots.shape[1] - 1

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Return the distances from unit vectors, with or without the extra coordinate, to every pivot."""
        return np.sqrt(
            np.maximum(2 - 2 * points @ self.pivots[:, : points.shape[1]].T, 0)
        )

    def radii(self, queries: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Return the search radius around each normalised query that covers all vectors reaching its minimum score."""
        norms = np.linalg.norm(queries, axis=1)
        cosines = np.where(
            norms > 0, min_scores / (np.maximum(norms, 1) * self.longest), -1
        )
        return np.sqrt(2 - 2 * np.clip(cosines, -1, 1)) + _TOLERANCE


@dataclass(frozen=True)
class PivotIndex:
    """A vector index sorted by nearest pivot and distance to that pivot."""

    annuli: DataFrame
    geometry: Broadcast

    @classmethod
    def build(
        cls, vectors: DataFrame, vectors_per_pivot: int = VECTORS_PER_PIVOT
    ) -> "PivotIndex":
        """Build an index from the ``vec_id`` and ``vector`` (integer array) columns. Other columns are ignored."""
        cleaned, metrics = materialize_with_metrics(
            _clean_vectors(vectors),
            "vectors",
            count=F.count("*"),
            width=greatest(F.max(F.size("vector")), lit(1)),
            longest=greatest(sqrt(F.max(_squared_norm())), lit(1.0)),
        )
        space = _fit_pivots(
            cleaned, math.ceil(metrics.pop("count") / vectors_per_pivot), **metrics
        )
        geometry = vectors.sparkSession.sparkContext.broadcast(space)
        keyed = map_batches(
            cleaned,
            partial(_assign_pivots, geometry),
            "pivot int, distance double, vec_id long, vector array<long>",
        )
        sort_keys = ["pivot", "distance", "vec_id"]
        ordered = keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        annuli = materialize(
            map_batches(ordered, partial(_pack_annuli, space.width), _PACKED_SCHEMA),
            "annuli",
        )
        release(cleaned)
        return cls(annuli, geometry)

    def search(self, queries: DataFrame, k: int, skip_own_id: bool = True) -> DataFrame:
        """Return each query's top k hits as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        ``queries`` must have ``vec_id`` and ``vector`` columns. Each query first probes its nearest pivot, and the
        k-th score found there is used to prune the remaining pivots. Queries are shuffled in packs, and neither
        they nor the index are collected to the driver.
        """
        if k < 1:
            raise InvalidArgumentError("k must be at least 1")
        valid_queries = materialize(_clean_vectors(queries), "queries")
        initial_hits = self._best(
            self._visit(
                valid_queries.withColumn("floor", lit(_NO_SCORE)), k, skip_own_id, True
            ),
            k,
        )
        initial_hits = materialize(initial_hits, "nearby")
        min_scores = initial_hits.filter(col("rank") == k).select(
            col("query_id").alias("vec_id"), "score"
        )
        bounded_queries = valid_queries.join(min_scores, "vec_id", "left").withColumn(
            "floor", coalesce("score", lit(_NO_SCORE))
        )
        return self._best(
            initial_hits.drop("rank").unionByName(
                self._visit(bounded_queries, k, skip_own_id, False)
            ),
            k,
        )

    def _visit(
        self, queries: DataFrame, k: int, skip_own_id: bool, at_home: bool
    ) -> DataFrame:
        routed = map_batches(
            queries,
            partial(_route_queries, self.geometry, at_home),
            f"{_PACKED_SCHEMA}, floors binary",
        )
        query_packs = materialize(routed, "query-packs").select(
            "pivot", struct(*routed.columns[1:]).alias("pack")
        )
        pairs = grid_join(self.annuli, query_packs, "pivot", cell_rows=8)
        overlapping_pairs = pairs.filter("low <= pack.high AND pack.low <= high")
        return map_partitions(
            overlapping_pairs,
            partial(_search_partition, self.geometry, k, skip_own_id),
            _HITS_SCHEMA,
        )

    @staticmethod
    def _best(hits: DataFrame, k: int) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )


def _squared_norm() -> Column:
    return aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") ** 2)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid = typed.filter(isnotnull("vec_id") & (_squared_norm() < _MAX_SQUARED_NORM))
    return valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _fit_pivots(
    vectors: DataFrame, num_pivots: int, width: int, longest: float
) -> _PivotSpace:
    """Fit pivots with a few iterations of spherical k-means on a bounded sample. Pivot quality only affects speed."""
    sample_size = max(min(MAX_SAMPLE_VALUES // width, 256 * num_pivots), 8)
    sample = (
        vectors.orderBy(xxhash64("vec_id"))
        .limit(sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    default_space = _PivotSpace(longest, np.eye(1, width + 1, width))
    points = default_space.lift(_to_matrix(sample, width))
    pivots = (
        points[: min(num_pivots, sample_size // 8)]
        if len(points)
        else default_space.pivots
    )
    for _ in range(5):
        sums = pivots * _TOLERANCE
        for chunk in _chunk_slices(len(points), MAX_VALUES_PER_ROW // len(pivots)):
            np.add.at(sums, (points[chunk] @ pivots.T).argmax(axis=1), points[chunk])
        pivots = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return _PivotSpace(longest, pivots)


def _assign_pivots(geometry: Broadcast, batch: pa.RecordBatch) -> Iterator[Columns]:
    space = geometry.value
    for chunk in _chunk_slices(len(batch), MAX_VALUES_PER_ROW // len(space.pivots)):
        rows = batch[chunk]
        distances = space.distances(space.lift(_to_matrix(rows["vector"], space.width)))
        key_columns = {
            "pivot": distances.argmin(axis=1),
            "distance": distances.min(axis=1),
        }
        yield {**key_columns, "vec_id": rows["vec_id"], "vector": rows["vector"]}


def _pack_annuli(width: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    for start, count in zip(*find_runs(batch["pivot"].to_numpy())):
        for chunk in _chunk_slices(count, MAX_VALUES_PER_ROW // width):
            rows = batch.slice(start, count)[chunk]
            ids = rows["vec_id"].to_numpy()
            distances = rows["distance"].to_numpy()
            yield _pack_row(
                rows["pivot"][0].as_py(),
                ids,
                distances,
                _to_matrix(rows["vector"], width),
                0,
            )


def _route_queries(
    geometry: Broadcast, at_home: bool, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Route each query to its nearest pivot if ``at_home``, else to all other pivots that could reach its minimum score."""
    space = geometry.value
    for chunk in _chunk_slices(
        len(batch),
        min(
            MAX_VALUES_PER_ROW // space.width,
            16 * MAX_VALUES_PER_ROW // len(space.pivots),
        ),
    ):
        rows = batch[chunk]
        ids = rows["vec_id"].to_numpy()
        min_scores = rows["floor"].to_numpy()
        queries = _to_matrix(rows["vector"], space.width)
        distances = space.distances(
            queries / np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1)
        )
        radii = space.radii(queries, min_scores)
        is_nearest = np.arange(len(space.pivots)) == distances.argmin(axis=1)[:, None]
        # A vector is no farther from its own pivot than from the query's nearest pivot, so its distance
        # to the query is at least half the difference between the query's distances to those two pivots.
        within_radius = (distances - distances.min(axis=1, keepdims=True)) / 2 <= radii[
            :, None
        ]
        should_probe = is_nearest if at_home else within_radius & ~is_nearest
        for pivot in np.flatnonzero(should_probe.any(axis=0)):
            mask = should_probe[:, pivot]
            packed = _pack_row(
                pivot, ids[mask], distances[mask, pivot], queries[mask], radii[mask]
            )
            yield {**packed, "floors": [min_scores[mask].tobytes()]}


def _search_partition(
    geometry: Broadcast, k: int, skip_own_id: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Search each (annuli, query pack) pair in a partition, merging the top-k hits before the shuffle."""
    hits = np.empty((3, 0), np.int64)
    for batch in batches:
        batch_hits = [
            _search_annuli(geometry.value, row, row["pack"], k, skip_own_id)
            for row in batch.to_pylist()
        ]
        hits = _top_k_hits(np.hstack([hits, *batch_hits]), k)
        if hits.size > MAX_VALUES_PER_ROW:
            yield dict(zip(("query_id", "vec_id", "score"), hits))
            hits = hits[:, :0]
    yield dict(zip(("query_id", "vec_id", "score"), hits))


def _search_annuli(
    space: _PivotSpace, annuli: dict, query_pack: dict, k: int, skip_own_id: bool
) -> np.ndarray:
    """Return a 3 x n array of query ids, vector ids and scores. Each iteration scans one annulus per active query."""
    vec_ids, vec_distances, vectors = _unpack_row(annuli, space.width)
    query_ids, query_distances, queries = _unpack_row(query_pack, space.width)
    min_scores = np.frombuffer(query_pack["floors"], np.int64).copy()
    # Floating-point products are much faster, and exact as long as every partial sum is below 2 ** 53.
    exact_dtype = (
        np.float64
        if np.linalg.norm(queries, axis=1).max() * space.longest < 2**53
        else np.int64
    )
    annulus_slices = list(_chunk_slices(len(vec_distances), VECTORS_PER_ANNULUS))
    lower_bounds = np.stack(
        [
            np.maximum(
                vec_distances[annulus][0] - query_distances,
                query_distances - vec_distances[annulus][-1],
            )
            for annulus in annulus_slices
        ],
        axis=1,
    )
    hits = np.empty((3, 0), np.int64)
    for next_annuli, next_bounds in zip(
        np.argsort(lower_bounds, axis=1).T, np.sort(lower_bounds, axis=1).T
    ):
        is_active = next_bounds <= space.radii(queries, min_scores)
        if not is_active.any():
            break
        candidates = [hits]
        for annulus_idx in np.unique(next_annuli[is_active]):
            query_idx, annulus = (
                np.flatnonzero(is_active & (next_annuli == annulus_idx)),
                annulus_slices[annulus_idx],
            )
            scores = (
                queries[query_idx].astype(exact_dtype)
                @ vectors[annulus].astype(exact_dtype).T
            ).astype(np.int64)
            if skip_own_id:
                scores[query_ids[query_idx, None] == vec_ids[annulus]] = _NO_SCORE - 1
            if scores.shape[1] >= k and (min_scores[query_idx] == _NO_SCORE).any():
                min_scores[query_idx] = np.maximum(
                    min_scores[query_idx], np.partition(scores, -k, axis=1)[:, -k]
                )
            rows, columns = np.nonzero(scores >= min_scores[query_idx, None])
            candidates.append(
                np.stack(
                    [query_idx[rows], vec_ids[annulus][columns], scores[rows, columns]]
                )
            )
        hits = _top_k_hits(np.hstack(candidates), k)
        starts, counts = find_runs(hits[0])
        kth_idx = starts[counts == k] + k - 1
        min_scores[hits[0, kth_idx]] = hits[2, kth_idx]
    return np.stack([query_ids[hits[0]], hits[1], hits[2]])


def _top_k_hits(hits: np.ndarray, k: int) -> np.ndarray:
    """Return the top k hits for each query, in descending order of score."""
    ordered = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
    starts, counts = find_runs(ordered[0])
    return ordered[:, concat_ranges(starts, np.minimum(counts, k))]


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to a dense matrix, zero-padding or truncating them to ``width``.

    Truncation is safe: only queries can exceed ``width``, and their extra components would be multiplied by zero.
    """
    lengths = vectors.value_lengths().to_numpy()
    column_idx = concat_ranges(np.zeros_like(lengths), lengths)
    matrix = np.zeros((len(vectors), width), np.int64)
    in_bounds = column_idx < width
    matrix[
        np.repeat(np.arange(len(vectors)), lengths)[in_bounds], column_idx[in_bounds]
    ] = vectors.flatten().to_numpy()[in_bounds]
    return matrix


def _pack_row(
    pivot: int,
    ids: np.ndarray,
    distances: np.ndarray,
    vectors: np.ndarray,
    radii: np.ndarray | int,
) -> dict:
    """Serialise vectors into a single row, downcast to the smallest integer dtype that fits."""
    downcast = vectors.astype(np.min_scalar_type(-np.abs(vectors).max() - 1))
    row = {
        "pivot": pivot,
        "low": (distances - radii).min(),
        "high": (distances + radii).max(),
    }
    row |= {
        "ids": ids.tobytes(),
        "distances": distances.tobytes(),
        "vectors": downcast.tobytes(),
    }
    return {name: [value] for name, value in row.items()}


def _unpack_row(row: dict, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(row["ids"], np.int64)
    vectors = np.frombuffer(
        row["vectors"], f"i{len(row['vectors']) // (len(ids) * width)}"
    )
    return (
        ids,
        np.frombuffer(row["distances"], np.float64),
        vectors.reshape(len(ids), width),
    )


def _chunk_slices(count: int, size: int) -> Iterator[slice]:
    return (
        slice(start, start + max(size, 1)) for start in range(0, count, max(size, 1))
    )
