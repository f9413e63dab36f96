"""Exact top-k search by inner product, with norm buckets (LEMP: Teflioudi, Gemulla and Mykytiuk, SIGMOD 2015).

An inner product equals the product of the two norms and the cosine. A lower bound on a query's k-th best
score therefore gives a local cosine threshold for each bucket of vectors with similar norms. Above 1 the
bucket is skipped; near 1 few directions qualify, so coordinate pruning applies; below that only norm pruning
does. The remaining candidates are scored exactly, so the result matches a brute-force search.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sector_uptake.llm.arrays import positions_within_runs
from sector_uptake.llm.texts import map_batches
from sector_uptake.llm.vectors import as_matrix, is_finite
from sector_uptake.session import materialize_step, get_shuffle_partitions
from sector_uptake.sources.frames import create_local_df, union_all

# Norms within a bucket differ by at most this factor.
LENGTH_RATIO = 1.1
BLOCK_COMPONENTS = 1 << 23
COORDINATE_PRUNING_FROM = 0.9
FOCUS_COORDINATES = 8
_ROWS_AT_ONCE = 1024
_NO_FLOOR = -(2**63)
# Floating-point bounds are widened by this tolerance, so rounding never prunes a tie.
_SLACK = 1e-7


def quantize(vector: Column | str, scale: int) -> Column:
    """Apply ``floor(scale * x)`` to each component. Return null if any component is null or non-finite."""
    return F.when(
        is_finite(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


def top_k_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` items by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; extra columns are ignored. An item with the same id
    as the query is excluded, and ties go to the smaller id. Rows with a null id, vector or component are dropped,
    and ids are deduplicated by keeping the greatest vector. Shorter vectors are zero-padded. If there are fewer than
    ``k`` items, all are returned, and empty input produces an empty result. Vectors with norms large enough for an
    inner product to overflow 64 bits raise an error.

    Items are shuffled once for deduplication, then sorted by norm within each partition. Queries are broadcast in
    batches of at most ``block_components`` components, and each task returns only its local top ``k`` per query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize_step(_with_norm_and_width(queries))
    items = materialize_step(
        _with_norm_and_width(items).sortWithinPartitions(F.desc("length"))
    )
    width = queries.union(items).agg(F.max("width")).first()[0] or 1
    batch_size = max(1, block_components // width)
    seed_items = (
        items.orderBy(F.desc("length"), "vec_id")
        .limit(min(batch_size, _ROWS_AT_ONCE))
        .toArrow()
    )
    query_batches = (
        Vectors.of(batch.toArrow(), width)
        for batch in _split_query_batches(queries, batch_size)
    )
    results = [
        _search_query_batch(batch, items, Vectors.of(seed_items, width), k)
        for batch in query_batches
    ]
    return union_all(
        results
        or [
            create_local_df(
                items.sparkSession,
                [],
                "query_id long, rank int, vec_id long, score long",
            )
        ]
    )


def _split_query_batches(queries: DataFrame, max_rows: int) -> list[DataFrame]:
    """Hash-partition the queries into batches, increasing the batch count until none exceeds ``max_rows``."""
    num_batches = math.ceil(queries.count() / max_rows)
    while num_batches:
        batch_col = F.pmod(F.xxhash64("vec_id"), F.lit(num_batches))
        sizes = queries.groupBy(batch_col).count().collect()
        if max(size for _, size in sizes) <= max_rows:
            return [queries.filter(batch_col == batch_id) for batch_id, _ in sizes]
        num_batches = math.ceil(1.25 * num_batches)
    return []


def _search_query_batch(
    query_batch: Vectors, items: DataFrame, seed_items: Vectors, k: int
) -> DataFrame:
    """Search one query batch. ``seed_items``, those with the largest norms, set each task's initial score bounds."""
    broadcast_vectors = items.sparkSession.sparkContext.broadcast(
        (query_batch.narrow(), seed_items.narrow())
    )
    width = query_batch.values.shape[1]

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, seeds = (vectors.wide() for vectors in broadcast_vectors.value)
        seed_search = TopKSearch(queries, np.full(len(queries.ids), _NO_FLOOR), k)
        seed_search.scan(seeds)
        search = TopKSearch(queries, seed_search.floors, k)
        for batch in batches:
            search.scan(Vectors.of(batch, width))
        yield from search.best().to_batches()

    candidates = map_batches(
        items, search_partition, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    top_k = materialize_step(
        candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            F.col("rank") <= k
        )
    )
    broadcast_vectors.destroy()
    return top_k


def _with_norm_and_width(df: DataFrame) -> DataFrame:
    valid_df = df.select(F.col("vec_id").cast("long"), "vector").filter(
        F.isnotnull("vec_id") & is_finite("vector")
    )
    # Set the partition count explicitly: Spark coalesces by byte size, which underestimates the search cost.
    by_id = valid_df.repartition(
        get_shuffle_partitions(df.sparkSession), "vec_id"
    ).groupBy("vec_id")
    squared_norm = F.aggregate(
        F.col("vector").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    deduplicated_df = by_id.agg(F.max("vector").alias("vector"))
    return deduplicated_df.withColumns(
        {"length": F.sqrt(squared_norm), "width": F.size("vector")}
    )


@dataclass(frozen=True)
class Vectors:
    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, width: int) -> Vectors:
        return cls(
            table["vec_id"].to_numpy(),
            as_matrix(table["vector"], width, np.int64),
            table["length"].to_numpy(),
        )

    def take(self, rows: np.ndarray) -> Vectors:
        return Vectors(self.ids[rows], self.values[rows], self.lengths[rows])

    def narrow(self) -> Vectors:
        """Downcast the components to the smallest integer type that fits, to reduce broadcast size."""
        dtype = np.min_scalar_type(
            min(self.values.min(initial=0), -1 - self.values.max(initial=0))
        )
        return Vectors(self.ids, self.values.astype(dtype), self.lengths)

    def wide(self) -> Vectors:
        return Vectors(self.ids, self.values.astype(np.int64), self.lengths)

    def directions(self) -> np.ndarray:
        return np.clip(self.values / np.maximum(self.lengths, 1)[:, None], -1, 1)


class TopKSearch:
    """Running top-k results for a batch of queries. ``floors`` holds a lower bound on each query's k-th best score."""

    def __init__(self, queries: Vectors, lower_bounds: np.ndarray, k: int) -> None:
        self.floors = lower_bounds
        self._queries, self._k = queries, k
        self._found = [np.empty((3, 0), np.int64)] * (
            1 + len(lower_bounds) // _ROWS_AT_ONCE
        )

    def scan(self, items: Vectors) -> None:
        """Scan items in descending norm order, in buckets of similar norm that fit in the CPU cache."""
        if (
            self._queries.lengths.max(initial=0)
            * items.lengths.max(initial=0)
            * (1 + _SLACK)
            >= 2**63
        ):
            raise OverflowError(
                "These vectors are too long for their products to fit 64 bits"
            )
        order = np.lexsort((items.ids, -items.lengths))
        norm_bins = np.log1p(items.lengths[order]) // math.log(LENGTH_RATIO)
        norm_groups = np.split(order, 1 + np.flatnonzero(np.diff(norm_bins)))
        buckets = [
            items.take(rows) for group in norm_groups for rows in _batch_rows(group)
        ]
        for batch_index, query_rows in enumerate(
            _batch_rows(np.arange(len(self.floors)))
        ):
            top_k = self._found[batch_index]
            for bucket in buckets:
                upper_bounds = np.maximum(
                    self._queries.lengths[query_rows] * bucket.lengths[0], _SLACK
                )
                min_cosines = self.floors[query_rows] / upper_bounds - _SLACK
                use_coordinates = (min_cosines >= COORDINATE_PRUNING_FROM) & (
                    min_cosines <= 1
                )
                norm_candidates = self._by_length(
                    query_rows[min_cosines < COORDINATE_PRUNING_FROM], bucket
                )
                coordinate_candidates = (
                    self._by_coordinates(
                        query_rows[use_coordinates],
                        bucket,
                        min_cosines[use_coordinates],
                    )
                    if use_coordinates.any()
                    else []
                )
                top_k = self._keep_best(
                    np.hstack([top_k, norm_candidates, *coordinate_candidates])
                )
            self._found[batch_index] = top_k

    def best(self) -> pa.Table:
        rows, ids, scores = np.hstack(self._found)
        return pa.table(
            {"query_id": self._queries.ids[rows], "vec_id": ids, "score": scores}
        )

    def _by_length(self, query_rows: np.ndarray, bucket: Vectors) -> np.ndarray:
        """Score the items whose norm is large enough to reach a query's lower bound at a cosine of 1."""
        queries = self._queries.take(query_rows)
        lower_bounds = self.floors[query_rows]
        min_norm = (lower_bounds / np.maximum(queries.lengths, 1)).min(initial=np.inf)
        items = bucket.take(bucket.lengths * (1 + _SLACK) >= min_norm)
        # Matrix multiplication is much faster in float64, which represents every partial sum exactly below 2**53.
        dtype = (
            np.float64
            if queries.lengths.max(initial=0) * bucket.lengths[0] < 2**52
            else np.int64
        )
        scores = (queries.values.astype(dtype) @ items.values.astype(dtype).T).astype(
            np.int64
        )
        rows, columns = np.nonzero(scores >= lower_bounds[:, None])
        return np.stack([query_rows[rows], items.ids[columns], scores[rows, columns]])

    def _by_coordinates(
        self, query_rows: np.ndarray, bucket: Vectors, min_cosines: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Score the items whose angle to each focus axis is within ``arccos(min_cosines)`` of the query's angle."""
        query_directions = self._queries.take(query_rows).directions()
        item_coords = bucket.directions().T
        max_angles = np.arccos(min_cosines)
        feasible = True
        for axes in np.argsort(-np.abs(query_directions), axis=1).T[:FOCUS_COORDINATES]:
            angles = np.arccos(query_directions[np.arange(len(query_rows)), axes])
            low = np.cos(np.minimum(angles + max_angles, np.pi))
            high = np.cos(np.maximum(angles - max_angles, 0))
            feasible &= (item_coords[axes] >= low[:, None] - _SLACK) & (
                item_coords[axes] <= high[:, None] + _SLACK
            )
        for pairs in _batch_rows(np.argwhere(feasible)):
            rows = query_rows[pairs[:, 0]]
            items = bucket.take(pairs[:, 1])
            yield np.stack(
                [
                    rows,
                    items.ids,
                    np.einsum("ij,ij->i", self._queries.values[rows], items.values),
                ]
            )

    def _keep_best(self, candidates: np.ndarray) -> np.ndarray:
        """Keep each query's top k (query row, item id, score) columns and raise its lower bound to the k-th score."""
        rows, ids, scores = candidates
        rows, ids, scores = candidates = candidates[
            :, (ids != self._queries.ids[rows]) & (scores >= self.floors[rows])
        ]
        rows, ids, scores = candidates = candidates[:, np.lexsort((ids, -scores, rows))]
        ranks = positions_within_runs(np.unique(rows, return_counts=True)[1]) + 1
        self.floors[rows[ranks == self._k]] = scores[ranks == self._k]
        return candidates[:, ranks <= self._k]


def _batch_rows(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _ROWS_AT_ONCE]
        for start in range(0, len(rows), _ROWS_AT_ONCE)
    ]
