"""Link similar embeddings using locality-sensitive hashing (LSH) on bands of their binary codes.

1. Candidate generation: 32 bytes of each vector's code are shuffled to one bucket per band. Codes within a small
   Hamming distance become a candidate pair in the first band where they collide.
2. Verification: full vectors are shuffled only for candidates. The code and its correction factor give an unbiased
   cosine similarity estimate, and pairs whose confidence bound reaches the threshold are recomputed exactly.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sector_uptake.llm.binary_codes import RandomRotation, rescale_rows, normalize_rows
from sector_uptake.llm.grouping import union_find
from sector_uptake.llm.sign_bands import (
    SIGN_WORDS,
    SIGN_BITS,
    Pairs,
    SignBands,
    compact_pairs,
)
from sector_uptake.llm.texts import map_batches
from sector_uptake.llm.tiles import compare_among
from sector_uptake.llm.vectors import as_lists, as_matrix
from sector_uptake.operators.joins import broadcast_if_small
from sector_uptake.session import materialize_step

logger = logging.getLogger(__name__)

LINKS = "fingerprint struct<high: long, low: long>, vec_id long, root long, met long"
_WORDS = [f"signs_{word_index}" for word_index in range(SIGN_WORDS)]
_ROUTES_AT_ONCE = 1 << 20
# Keys store the band in the high bits and the bin in the low bits.
_BIN_BITS = 32
# Block sizes, as multiples of the target rows per bucket.
_BLOCK_OF_CODES, _BLOCK_OF_VECTORS = 32, 2


@dataclass(frozen=True)
class BandIndex:
    """Settings for a banded LSH search, whose cost does not depend on the vectors being clustered or low-dimensional.

    The number of bands is chosen so that a pair exactly at the threshold is missed with probability ``miss_rate``,
    regardless of table size; more similar pairs are missed far less often. Each band uses ``least_bits`` sign bits, or
    more if needed to keep the average bucket size within ``bucket_rows``. ``deviations`` is the width of the confidence
    bound; a value of 6 misses about one link in a billion. No setting can cause a pair below the threshold to be linked.
    """

    miss_rate: float = 1e-6
    least_bits: int = 8
    bucket_rows: int = 4096
    deviations: float = 6.0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.miss_rate < 1
            or not 1 <= self.least_bits < _BIN_BITS
            or self.bucket_rows < 1
        ):
            raise ValueError(
                "Bands need a miss rate between 0 and 1, from 1 to 31 bits, and room for a row"
            )

    def layout(self, count: int, threshold: float) -> tuple[SignBands, int]:
        """Return the bands and the number of bins per band for ``count`` vectors. Small buckets share a bin."""
        bits = (max(1, math.ceil(count / self.bucket_rows)) - 1).bit_length()
        return (
            SignBands.plan(
                threshold, max(bits, self.least_bits), self.miss_rate, self.seed
            ),
            1 << bits,
        )


def find_links_by_bands(
    distinct_df: DataFrame, count: int, width: int, threshold: float, index: BandIndex
) -> DataFrame:
    """Return each vector's matched row count (``met``) and a ``root`` to link to.

    Each vector gets one row for its exact duplicates and one per tile in which it has matches.
    ``distinct_df`` has about ``count`` rows, with columns ``fingerprint``, ``vec_id``, ``embedding`` and ``copies``.
    """
    bands, num_bins = index.layout(count, threshold)
    logger.info(
        "Each code goes to %d buckets, picked by %d signs each", *bands.places.shape
    )
    matrix_bc = distinct_df.sparkSession.sparkContext.broadcast(
        RandomRotation.random(width, index.seed, SIGN_BITS).matrix
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_size = _ROUTES_AT_ONCE // max(len(bands.places), SIGN_BITS)
        for batch in (
            source[start : start + batch_size]
            for source in batches
            for start in range(0, len(source), batch_size)
        ):
            codes, factors = RandomRotation(matrix_bc.value).encode(
                normalize_rows(as_matrix(batch["embedding"], width))
            )
            new_columns = (
                as_lists(codes),
                pa.array(factors),
                as_lists(bands.buckets(codes) % num_bins),
            )
            yield pa.record_batch(
                [*batch.columns, *new_columns],
                [*batch.schema.names, "code", "factor", "bins"],
            )

    def find_candidates(
        key: int, tile: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> pa.Table:
        codes = np.column_stack([tile[col_name].to_numpy() for col_name in _WORDS])
        is_candidate = np.zeros(len(tile), bool)
        for rows, columns, _ in bands.meetings(codes, key >> _BIN_BITS, left, right):
            is_candidate[rows] = is_candidate[columns] = True
        candidate_keys = tile["name"].filter(is_candidate)
        return pa.table(
            {
                "name": candidate_keys,
                "band": np.full(len(candidate_keys), key >> _BIN_BITS, np.int32),
            }
        )

    def verify_candidates(
        key: int, tile: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> pa.Table:
        rotation = RandomRotation(matrix_bc.value)
        codes = as_matrix(tile["code"], rotation.bits // 64, np.int64)
        candidates = bands.meetings(codes, key >> _BIN_BITS, left, right)
        return _build_tile_links(
            tile,
            _verify_candidate_pairs(
                tile, codes, candidates, rotation, threshold, index.deviations
            ),
        )

    def add_tiling_columns(df: DataFrame, buckets_per_block: int) -> DataFrame:
        key = F.shiftleft(F.col("band").cast("long"), _BIN_BITS) + F.col("bin")
        row_load = F.lit(1 / (buckets_per_block * index.bucket_rows))
        return df.withColumns(
            {"key": key, "lot": F.col("name"), "load": row_load}
        ).drop("band", "bin")

    # Use half of the fingerprint as the join key. At worst, a collision needlessly shuffles a vector
    # to one of its own buckets.
    keyed_df = distinct_df.withColumn("name", F.col("fingerprint.high"))
    schema = (
        f"{keyed_df.schema.toDDL()}, code array<long>, factor float, bins array<int>"
    )
    encoded_df = materialize_step(map_batches(keyed_df, encode_batches, schema))
    sign_cols = [F.col("code")[i].alias(col_name) for i, col_name in enumerate(_WORDS)]
    signs_df = encoded_df.select(
        "name", *sign_cols, F.posexplode("bins").alias("band", "bin")
    )
    candidate_keys_df = compare_among(
        add_tiling_columns(signs_df, _BLOCK_OF_CODES),
        find_candidates,
        "name long, band int",
    )
    candidate_bands_df = materialize_step(
        candidate_keys_df.groupBy("name").agg(F.collect_set("band").alias("bands"))
    )
    candidates_df = materialize_step(
        encoded_df.join(broadcast_if_small(candidate_bands_df), "name")
    ).withColumn("band", F.explode("bands"))
    vectors_df = candidates_df.withColumn("bin", F.col("bins")[F.col("band")]).drop(
        "bins", "bands"
    )
    links_df = materialize_step(
        compare_among(
            add_tiling_columns(vectors_df, _BLOCK_OF_VECTORS), verify_candidates, LINKS
        )
    )
    return links_df.union(
        encoded_df.select("fingerprint", "vec_id", "vec_id", "copies")
    )


def _verify_candidate_pairs(
    tile: pa.Table,
    codes: np.ndarray,
    candidates: Iterable[Pairs],
    rotation: RandomRotation,
    threshold: float,
    deviations: float,
) -> Iterator[Pairs]:
    """Yield the candidate pairs whose confidence bound and exact cosine similarity both reach the threshold."""
    vectors = rescale_rows(as_matrix(tile["embedding"], len(rotation.matrix)))
    factors = tile["factor"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    rotated = rotation.rotate(normalize_rows(vectors))
    cutoffs = threshold - rotation.margins(factors, threshold, deviations)
    for rows, columns, is_candidate in candidates:
        within_bound = is_candidate & (
            rotation.estimates(codes[rows], factors[rows], rotated[columns])
            >= cutoffs[rows, None]
        )
        rows, columns, within_bound = compact_pairs(rows, columns, within_bound)
        cosines = (
            vectors[rows] @ vectors[columns].T / np.outer(norms[rows], norms[columns])
        )
        yield rows, columns, within_bound & (cosines >= threshold)


def _build_tile_links(tile: pa.Table, pairs: Iterable[Pairs]) -> pa.Table:
    roots = tile["vec_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    match_counts = np.zeros(len(tile), np.int64)
    for rows, columns, is_match in pairs:
        match_counts[rows] += is_match @ copies[columns]
        match_counts[columns] += copies[rows] @ is_match
        row_indices, col_indices = np.nonzero(is_match)
        roots = union_find(roots, rows[row_indices], columns[col_indices])
    links = (
        tile.select(["fingerprint", "vec_id"])
        .append_column("root", [roots])
        .append_column("met", [match_counts])
    )
    return links.filter(match_counts > 0)
