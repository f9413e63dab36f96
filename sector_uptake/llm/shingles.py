"""Word shingle sets, with SuperMinHash signatures (Ertl, 2017) and exact intersection sizes."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sector_uptake.llm.arrays import (
    sizes_to_offsets,
    sizes_to_run_ids,
    positions_within_runs,
    random_bits,
)

_EMPTY = np.iinfo(np.int64).max
# Each 64-bit random value is split into bits that select a slot and bits for the fraction added to the rank.
_PICK_BITS, _FRACTION_BITS = 24, 40
_CELLS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class ShingleSets:
    """Concatenated shingle sets for a batch of texts, each stored as sorted, distinct 64-bit hashes."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Shingle ASCII-lowercased texts split on ASCII whitespace. Fewer than ``width`` words form one shingle."""
        word_hashes, word_counts = _hash_words(texts)
        # Zero padding stops shingles from crossing text boundaries and completes the shingle of a short text.
        starts = sizes_to_offsets(word_counts + width)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[
            np.repeat(starts[:-1], word_counts) + positions_within_runs(word_counts)
        ] = word_hashes
        shingles = padded[:-width]
        for offset in range(1, width):
            shingles = random_bits(shingles) + padded[offset : offset - width]
        shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        sets = [
            _sorted_unique(shingles[start : start + count])
            for start, count in zip(starts, shingle_counts)
        ]
        return cls(np.concatenate(sets), np.fromiter(map(len, sets), np.int64))

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit fingerprint of each set. Equal sets have equal fingerprints."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:stop])
            for start, stop in pairwise(sizes_to_offsets(self.sizes))
        ]

    def signatures(self, num_slots: int) -> np.ndarray:
        """Return one signature per set. Two match in a slot with probability equal to the sets' Jaccard similarity.

        Each element assigns the ranks 0, 1, 2, ... to the slots using its own Fisher-Yates permutation, and each slot
        keeps the minimum of rank plus a random fraction. Because an element can't rank first in every slot, the
        variance is lower than with independent hashes. All elements are processed one rank at a time, and a set
        exits early once all its slots are filled, since later ranks cannot lower the minimum.
        """
        signatures = np.full((len(self.sizes), num_slots), _EMPTY)
        elements = self.hashes
        set_ids = sizes_to_run_ids(self.sizes)
        permutations = row_offsets = None
        for rank in range(num_slots):
            bits = random_bits(elements, rank)
            swap_indices = rank + (
                (bits.view(np.int64) & (2**_PICK_BITS - 1)) * (num_slots - rank)
                >> _PICK_BITS
            )
            values = (bits >> np.uint64(_PICK_BITS)).view(np.int64) + (
                rank << _FRACTION_BITS
            )
            target_slots = (
                permutations[row_offsets + swap_indices] if rank else swap_indices
            )
            np.minimum.at(
                signatures.ravel(), set_ids * num_slots + target_slots, values
            )

            is_active = (signatures.max(axis=1) == _EMPTY)[set_ids]
            elements = elements[is_active]
            set_ids = set_ids[is_active]
            swap_indices = swap_indices[is_active]
            if not len(elements):
                break
            if rank:
                row_offsets = row_offsets[is_active]
            else:
                # Long texts finish at rank 0, so permutations are only stored for the elements of short texts.
                permutations = np.tile(
                    np.arange(num_slots, dtype=np.min_scalar_type(num_slots)),
                    len(elements),
                )
                row_offsets = np.arange(len(elements)) * num_slots
            permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        return signatures

    def overlaps(self, other: ShingleSets) -> np.ndarray:
        """Return the pairwise intersection sizes between these sets and those in ``other``."""
        shared = np.intersect1d(
            _sorted_unique(self.hashes),
            _sorted_unique(other.hashes),
            assume_unique=True,
        )
        overlaps = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        batch_size = max(1, _CELLS_PER_BATCH // max(overlaps.shape))
        for start in range(0, len(shared), batch_size):
            batch = shared[start : start + batch_size]
            overlaps += (self._holding(batch) @ other._holding(batch).T).astype(
                np.int64
            )
        return overlaps

    def _holding(self, shingles: np.ndarray) -> np.ndarray:
        """Return a binary set-by-shingle membership matrix. ``shingles`` must be sorted."""
        in_range = np.flatnonzero(
            (self.hashes >= shingles[0]) & (self.hashes <= shingles[-1])
        )
        columns = np.searchsorted(shingles, self.hashes[in_range])
        is_match = shingles[columns] == self.hashes[in_range]
        matrix = np.zeros((len(self.sizes), len(shingles)), np.float32)
        matrix[sizes_to_run_ids(self.sizes)[in_range[is_match]], columns[is_match]] = 1
        return matrix


def hash_bands(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per LSH band of each signature, seeded with the band index."""
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    for values in np.moveaxis(
        signatures.view(np.uint64).reshape(len(signatures), num_bands, -1), 2, 0
    ):
        keys = random_bits(keys) + values
    return keys.view(np.int64)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    word_counts = np.bincount(
        pc.list_parent_indices(tokens).to_numpy()[is_word], minlength=len(texts)
    )
    return hashes[encoded.indices.to_numpy()[is_word]], word_counts


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
