"""LSH banding over the sign bits of binary codes, which buckets vectors by cosine similarity.

After a random rotation, two vectors differ in each sign bit with probability angle / pi (Charikar, STOC 2002).
Each band uses a subset of the sign bits as a bucket ID, so more similar vectors collide in more bands.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np

# Number of leading 64-bit words of a code used for banding. Only these need to be shuffled to a bucket.
SIGN_WORDS = 4
SIGN_BITS = 64 * SIGN_WORDS
MAX_BANDS = 1 << 14
_ROWS_PER_BATCH = 256

# Left row indices, right row indices, and a boolean matrix selecting pairs between them.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SignBands:
    """LSH band layout: ``places`` holds each band's bit positions, and ``reach`` is the maximum Hamming distance."""

    places: np.ndarray
    reach: int

    @classmethod
    def plan(
        cls, cosine: float, band_bits: int, miss_rate: float, seed: int
    ) -> SignBands:
        """Choose the fewest bands of ``band_bits`` bits with a false negative rate within ``miss_rate`` at ``cosine``.

        Bands share bits, so their misses are only independent conditional on the Hamming distance. The miss
        probability is summed over all distances, with a quarter of ``miss_rate`` reserved for those above ``reach``.
        """
        p_flip = math.acos(cosine) / math.pi
        distances = range(SIGN_BITS + 1)
        pmf = np.array(
            [
                math.comb(SIGN_BITS, d) * p_flip**d * (1 - p_flip) ** (SIGN_BITS - d)
                for d in distances
            ]
        )
        max_distance = bisect_left(
            distances, True, key=lambda d: pmf[d + 1 :].sum() <= miss_rate / 4
        )
        p_miss = np.array(
            [
                1
                - math.comb(SIGN_BITS - d, band_bits) / math.comb(SIGN_BITS, band_bits)
                for d in distances
            ]
        )
        p_miss[max_distance + 1 :] = 1
        num_bands = bisect_left(
            range(MAX_BANDS + 1), True, lo=1, key=lambda n: pmf @ p_miss**n <= miss_rate
        )
        if num_bands > MAX_BANDS:
            raise ValueError(
                f"A cosine of {cosine} needs over {MAX_BANDS} bands; use larger buckets, or cells"
            )
        rng = np.random.default_rng(seed)
        return cls(
            np.array(
                [
                    rng.choice(SIGN_BITS, band_bits, replace=False)
                    for _ in range(num_bands)
                ]
            ),
            max_distance,
        )

    def buckets(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's bucket ID in every band."""
        signs = _unpack_signs(codes)
        return np.column_stack(
            [_signs_to_buckets(signs, positions) for positions in self.places]
        )

    def meetings(
        self,
        codes: np.ndarray,
        band: int,
        left_rows: np.ndarray,
        right_rows: np.ndarray,
    ) -> Iterator[Pairs]:
        """Yield row pairs (left < right) that are within the maximum Hamming distance and first collide in ``band``.

        Each pair is emitted for only one band, even if its codes share several buckets.
        """
        buckets = _signs_to_buckets(_unpack_signs(codes), self.places[band])
        right_batches = _runs_by_bucket(right_rows, buckets)
        for bucket, left_batches in _runs_by_bucket(left_rows, buckets).items():
            for rows, columns in product(left_batches, right_batches.get(bucket, ())):
                if rows[0] < columns[-1]:
                    mask = (
                        _hamming_distances(codes[rows], codes[columns]) <= self.reach
                    ) & (rows[:, None] < columns)
                    if mask.any():
                        yield from self._not_met_before(
                            codes, band, *compact_pairs(rows, columns, mask)
                        )

    def _not_met_before(
        self,
        codes: np.ndarray,
        band: int,
        rows: np.ndarray,
        columns: np.ndarray,
        mask: np.ndarray,
    ) -> Iterator[Pairs]:
        left_signs = _unpack_signs(codes[rows])
        right_signs = _unpack_signs(codes[columns])
        for positions in self.places[:band]:
            mask &= _signs_to_buckets(left_signs, positions)[
                :, None
            ] != _signs_to_buckets(right_signs, positions)
            if not mask.any():
                return
        yield compact_pairs(rows, columns, mask)


def compact_pairs(rows: np.ndarray, columns: np.ndarray, mask: np.ndarray) -> Pairs:
    """Drop the rows and columns that are not part of any pair."""
    row_mask = mask.any(axis=1)
    column_mask = mask.any(axis=0)
    return (
        rows[row_mask],
        columns[column_mask],
        mask[row_mask].compress(column_mask, axis=1),
    )


def _unpack_signs(codes: np.ndarray) -> np.ndarray:
    return np.unpackbits(codes[:, :SIGN_WORDS].view(np.uint8), axis=1)


def _signs_to_buckets(signs: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return signs[:, positions] @ (1 << np.arange(len(positions), dtype=np.int32))


def _hamming_distances(left_codes: np.ndarray, right_codes: np.ndarray) -> np.ndarray:
    distances = np.zeros((len(left_codes), len(right_codes)), np.uint16)
    for word in range(SIGN_WORDS):
        distances += np.bitwise_count(
            (left_codes[:, word, None] ^ right_codes[:, word].copy()).view(np.uint64)
        )
    return distances


def _runs_by_bucket(
    rows: np.ndarray, buckets: np.ndarray
) -> dict[int, list[np.ndarray]]:
    """Group ``rows`` by bucket, preserving ascending order, in batches small enough to compare within the CPU cache."""
    sorted_rows = rows[np.argsort(buckets[rows], kind="stable")]
    bucket_ids, starts = np.unique(buckets[sorted_rows], return_index=True)
    return {
        bucket_id: [
            members[start : start + _ROWS_PER_BATCH]
            for start in range(0, len(members), _ROWS_PER_BATCH)
        ]
        for bucket_id, members in zip(
            bucket_ids.tolist(), np.split(sorted_rows, starts[1:])
        )
    }
