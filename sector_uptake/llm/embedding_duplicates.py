"""Group near-duplicate embeddings by cosine similarity.

Identical vectors are deduplicated first, and each distinct vector gets a binary code and a correction factor. These
give unbiased cosine estimates, and only pairs whose confidence bound reaches the threshold are verified exactly. Two
indexes are available for candidate generation:

- ``BandIndex``, the default, assigns each code to one bucket per band of its sign bits; see ``band_links``.
- ``CellIndex`` assigns each vector to its nearest (home) cell, and its code probes every cell in range, with no limit.
  Of two linked vectors, one always probes the other's home cell. The full query vector is shuffled to a probed cell
  only if it has a candidate there.

Each tile emits link counts and one link per vector, so a dense group is never expanded into all of its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sector_uptake.llm.band_links import LINKS, BandIndex, find_links_by_bands
from sector_uptake.llm.binary_codes import (
    RandomRotation,
    fit_centroids,
    nearest_cells,
    rescale_rows,
    normalize_rows,
    cell_probe_mask,
)
from sector_uptake.llm.grouping import union_find, with_connected_components
from sector_uptake.llm.texts import map_batches
from sector_uptake.llm.tiles import compare_in_tiles
from sector_uptake.llm.vectors import as_lists, as_matrix, is_finite
from sector_uptake.operators.joins import broadcast_if_small
from sector_uptake.session import materialize_step, get_shuffle_partitions
from sector_uptake.sources.frames import create_local_df

_QUERIES_PER_BATCH = 512
_PROBES_PER_BATCH = 1 << 20
_MAX_SMALL_BLOCKS = 8
_CANDIDATE_SCHEMA = "name long, key int, is_visitor boolean"


@dataclass(frozen=True)
class CellIndex:
    """Settings for an IVF-style search whose probing misses no pair. No setting can link a pair below the threshold.

    Unless the vectors are clustered, each code probes a large share of the cells and the cost is nearly quadratic.
    ``cell_rows`` is the target cell size; larger cells are split into blocks. Centroids are fitted on at most
    ``sample_components`` values (by default 65,536 vectors of dimension 64), with at most one centroid per two of those
    vectors. Each vector probes its ``probes`` nearest cells in addition to those in range; this doesn't affect the
    links. ``deviations`` is the width of the confidence bound; at 6, about one link in a billion is missed.
    """

    cell_rows: int = 2048
    sample_components: int = 1 << 22
    probes: int = 1
    deviations: float = 6.0
    seed: int = 0


def group_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    index: BandIndex | CellIndex = BandIndex(),
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id`` and ``embedding``.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``. A link is missed only
    with the small probability documented by ``index``. ``component_id`` is the smallest id in the connected component,
    and the row with that id is marked ``kept``.

    A row has no links if its id is null, or its vector is null, empty or zero or has a null or non-finite element.
    Shorter vectors are zero-padded. Duplicate rows link to each other, rows that share an id are always in the same
    group, and other columns are ignored. Empty input produces empty output.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite("embedding")
        & F.exists("embedding", lambda x: x != 0)
    )
    hashes = F.struct(
        F.xxhash64("embedding").alias("high"),
        F.xxhash64(F.lit(1), "embedding").alias("low"),
    )
    hashed = embeddings.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.when(is_valid, hashes).alias("fingerprint"),
    )

    links = _find_links(hashed.dropna(subset="fingerprint"), threshold, index)
    aggs = F.min("vec_id").alias("first_copy"), (F.sum("met") - 1).alias("n_links")
    link_counts = materialize_step(links.groupBy("fingerprint").agg(*aggs))
    rows = materialize_step(
        hashed.join(link_counts, "fingerprint", "left").select(
            "vec_id", "first_copy", "n_links"
        )
    )
    edges = links.select("vec_id", "root").union(rows.select("vec_id", "first_copy"))
    return with_connected_components(
        rows.select("vec_id", F.zeroifnull("n_links").alias("n_links")), "vec_id", edges
    )


def _find_links(
    rows: DataFrame, threshold: float, index: BandIndex | CellIndex
) -> DataFrame:
    """Return each distinct vector's match count (``met``) and ``root``, once for its duplicates and once per tile."""
    num_vectors, dim = rows.agg(
        F.approx_count_distinct("fingerprint.high"), F.max(F.size("embedding"))
    ).first()
    if not dim:
        return create_local_df(rows.sparkSession, [], LINKS)
    if isinstance(index, BandIndex):
        return find_links_by_bands(
            _deduplicate_vectors(rows), num_vectors, dim, threshold, index
        )
    return _find_links_by_cells(rows, num_vectors, dim, threshold, index)


def _find_links_by_cells(
    rows: DataFrame, num_vectors: int, dim: int, threshold: float, index: CellIndex
) -> DataFrame:
    spark = rows.sparkSession
    centroids = _fit_index_centroids(rows, num_vectors, dim, index)
    probes = min(len(centroids), index.probes or 1)
    broadcast = spark.sparkContext.broadcast(
        (RandomRotation.random(dim, index.seed).matrix, centroids)
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation = RandomRotation(broadcast.value[0])
        cell_centroids = broadcast.value[1]
        step = max(1, _PROBES_PER_BATCH // len(cell_centroids))
        for batch in (
            source[start : start + step]
            for source in batches
            for start in range(0, len(source), step)
        ):
            unit_vectors = normalize_rows(as_matrix(batch["embedding"], dim))
            codes, factors = rotation.encode(unit_vectors)
            arrays = (
                as_lists(codes),
                pa.array(factors),
                *_assign_cells(unit_vectors, cell_centroids, probes, threshold),
            )
            yield pa.record_batch(
                [*batch.columns, *arrays],
                [*batch.schema.names, "code", "factor", "home", "cells"],
            )

    def find_candidates(
        queries: pa.Table, targets: pa.Table
    ) -> Iterator[tuple[int, np.ndarray]]:
        return _iter_candidate_masks(
            queries,
            targets,
            RandomRotation(broadcast.value[0]),
            threshold,
            index.deviations,
        )

    def prefilter_tile(queries: pa.Table, targets: pa.Table) -> pa.Table:
        return _select_candidate_rows(
            queries, targets, find_candidates(queries, targets)
        )

    def verify_tile(queries: pa.Table, targets: pa.Table) -> pa.Table:
        pairs = _verify_candidate_pairs(
            queries, targets, find_candidates(queries, targets), dim, threshold
        )
        return _build_tile_links(queries, targets, pairs, broadcast.value[1], threshold)

    def with_block_columns(df: DataFrame, cells_per_block: int) -> DataFrame:
        return df.withColumns(
            {
                "lot": F.col("name"),
                "load": F.lit(1 / (cells_per_block * index.cell_rows)),
            }
        )

    # Key each code by half of its fingerprint. At worst, a hash collision causes an unnecessary exact comparison.
    distinct = _deduplicate_vectors(rows).withColumn("name", F.col("fingerprint.high"))
    schema = f"{distinct.schema.toDDL()}, code array<long>, factor float, home int, cells array<int>"
    encoded = materialize_step(map_batches(distinct, encode_batches, schema))
    codes = encoded.select("name", "code", "factor", F.explode("cells").alias("key"))
    vectors = encoded.select("name", "embedding", F.col("home").alias("key"))
    hits = compare_in_tiles(
        with_block_columns(codes, 32),
        with_block_columns(vectors, 2),
        prefilter_tile,
        _CANDIDATE_SCHEMA,
    )
    aggs = F.collect_set(F.when(F.col("is_visitor"), F.col("key"))).alias(
        "keys"
    ), F.min("is_visitor").alias("away")
    candidate_keys = broadcast_if_small(
        materialize_step(hits.groupBy("name").agg(*aggs))
    )
    candidates = materialize_step(encoded.drop("cells").join(candidate_keys, "name"))
    queries = candidates.withColumn("key", F.explode("keys")).drop("keys", "away")
    targets = (
        candidates.filter("not away")
        .withColumn("key", F.col("home"))
        .drop("code", "factor", "keys", "away")
    )
    # Smaller blocks replicate vectors, which is only worthwhile when there are too few cells to keep every task busy.
    num_blocks = min(
        _MAX_SMALL_BLOCKS, math.ceil(get_shuffle_partitions(spark) / len(centroids))
    )
    tile_links = compare_in_tiles(
        with_block_columns(queries, 1),
        with_block_columns(targets, 1),
        verify_tile,
        LINKS,
        num_blocks,
    )
    return materialize_step(tile_links).union(
        encoded.select("fingerprint", "vec_id", "vec_id", "copies")
    )


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    aggs = (
        F.min("vec_id").alias("vec_id"),
        F.first("embedding").alias("embedding"),
        F.count("*").alias("copies"),
    )
    return rows.groupBy("fingerprint").agg(*aggs)


def _fit_index_centroids(
    rows: DataFrame, num_vectors: int, dim: int, index: CellIndex
) -> np.ndarray:
    max_samples = max(2, index.sample_components // dim)
    num_cells = min(math.ceil(num_vectors / index.cell_rows), max_samples // 2)
    sample_size = min(max_samples, 128 * num_cells)
    # Downsample by hash first so that each task doesn't contribute a full sample of its own.
    downsampled = _deduplicate_vectors(
        rows.filter(
            F.pmod("fingerprint.low", F.lit(num_vectors)) < 2 * sample_size + 64
        )
    )
    sample = (
        downsampled.orderBy("fingerprint.high")
        .limit(sample_size)
        .select("embedding")
        .toArrow()
    )
    return fit_centroids(normalize_rows(as_matrix(sample["embedding"], dim)), num_cells)


def _assign_cells(
    unit_vectors: np.ndarray, centroids: np.ndarray, probes: int, threshold: float
) -> tuple[pa.Array, pa.Array]:
    """Return each vector's home cell and the list of cells it probes, including the home cell."""
    nearest = nearest_cells(unit_vectors, centroids, probes)
    is_probed = cell_probe_mask(
        unit_vectors, centroids[nearest[:, 0]], centroids, threshold
    )
    np.put_along_axis(is_probed, nearest, True, axis=1)
    offsets = np.append(0, is_probed.sum(axis=1).cumsum()).astype(np.int32)
    return pa.array(nearest[:, 0]), pa.ListArray.from_arrays(
        offsets, np.nonzero(is_probed)[1].astype(np.int32)
    )


def _iter_candidate_masks(
    queries: pa.Table,
    targets: pa.Table,
    rotation: RandomRotation,
    threshold: float,
    deviations: float,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query batch's start row and a mask of pairs whose bound reaches the threshold, except self-matches."""
    codes = as_matrix(queries["code"], rotation.bits // 64, np.int64)
    factors = queries["factor"].to_numpy()
    cutoffs = threshold - rotation.margins(factors, threshold, deviations)
    rotated = rotation.rotate(
        normalize_rows(as_matrix(targets["embedding"], len(rotation.matrix)))
    )
    hashes = (side["name"].combine_chunks() for side in (queries, targets))
    self_columns = pc.index_in(*hashes).fill_null(-1).to_numpy()
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch = slice(start, start + _QUERIES_PER_BATCH)
        mask = (
            rotation.estimates(codes[batch], factors[batch], rotated)
            >= cutoffs[batch, None]
        )
        self_rows = np.flatnonzero(self_columns[batch] >= 0)
        mask[self_rows, self_columns[batch][self_rows]] = False
        yield start, mask


def _select_candidate_rows(
    queries: pa.Table, targets: pa.Table, candidates: Iterable[tuple[int, np.ndarray]]
) -> pa.Table:
    """Return the query and target rows of a tile that appear in at least one candidate pair."""
    query_masks, target_masks = zip(
        *((mask.any(axis=1), mask.any(axis=0)) for _, mask in candidates)
    )
    combined = _stacked(queries, targets, "name", "key")
    flagged = combined.append_column(
        "is_visitor", [np.arange(len(combined)) < len(queries)]
    )
    return flagged.filter(np.concatenate([*query_masks, np.any(target_masks, axis=0)]))


def _verify_candidate_pairs(
    queries: pa.Table,
    targets: pa.Table,
    candidates: Iterable[tuple[int, np.ndarray]],
    dim: int,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and target row indices of candidate pairs whose exact cosine reaches the threshold."""
    for start, mask in candidates:
        rows = np.flatnonzero(mask.any(axis=1))
        columns = np.flatnonzero(mask.any(axis=0))
        if len(rows):
            left = rescale_rows(as_matrix(queries["embedding"].take(start + rows), dim))
            right = rescale_rows(as_matrix(targets["embedding"].take(columns), dim))
            cosines = (
                left
                @ right.T
                / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
            )
            query_idx, target_idx = np.nonzero(
                mask[np.ix_(rows, columns)] & (cosines >= threshold)
            )
            yield start + rows[query_idx], columns[target_idx]


def _build_tile_links(
    queries: pa.Table,
    targets: pa.Table,
    pairs: Iterable[tuple[np.ndarray, np.ndarray]],
    centroids: np.ndarray,
    threshold: float,
) -> pa.Table:
    combined = _stacked(targets, queries, "fingerprint", "vec_id", "copies")
    ids = combined["vec_id"].to_numpy()
    copies = combined["copies"].to_numpy()
    home_cells, home_idx = np.unique(queries["home"].to_numpy(), return_inverse=True)
    target_probes = _probe_mask(targets, home_cells, centroids, threshold)
    in_range = _probe_mask(
        queries, targets["home"].to_numpy()[:1], centroids, threshold
    )[:, 0]

    match_counts = np.zeros(len(ids), np.int64)
    roots = ids
    for query_idx, target_idx in pairs:
        if not in_range.all():
            # Pairs with an out-of-range query are counted in the query's home cell, which their targets probe.
            query_idx, target_idx = (
                query_idx[in_range[query_idx]],
                target_idx[in_range[query_idx]],
            )
        np.add.at(match_counts, len(targets) + query_idx, copies[target_idx])
        # Avoid double counting: a target that probes the query's home cell counts the pair there.
        is_one_way = ~target_probes[target_idx, home_idx[query_idx]]
        np.add.at(
            match_counts,
            target_idx[is_one_way],
            copies[len(targets) + query_idx[is_one_way]],
        )
        roots = union_find(roots, len(targets) + query_idx, target_idx)
    links = (
        combined.drop_columns("copies")
        .append_column("root", [roots])
        .append_column("met", [match_counts])
    )
    return links.filter((match_counts > 0) | (roots != ids))


def _probe_mask(
    rows: pa.Table, cells: np.ndarray, centroids: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of which ``cells`` are in range of each row."""
    unit_vectors = normalize_rows(as_matrix(rows["embedding"], centroids.shape[1]))
    return cell_probe_mask(
        unit_vectors, centroids[rows["home"].to_numpy()], centroids[cells], threshold
    )


def _stacked(first: pa.Table, second: pa.Table, *columns: str) -> pa.Table:
    return pa.concat_tables(
        [first.select(columns), second.select(columns)], promote_options="default"
    )
