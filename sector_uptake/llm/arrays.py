"""NumPy helpers for ragged arrays and hashing."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


def random_bits(seeds: np.ndarray, draw_index: int = 0) -> np.ndarray:
    """Return the SplitMix64 output at ``draw_index`` for each seed. Deterministic across machines and task retries."""
    bits = seeds.view(np.uint64) + np.uint64((draw_index + 1) * GOLDEN_GAMMA % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    return bits ^ (bits >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run sizes to offsets, e.g. ``[2, 0, 3]`` to ``[0, 2, 2, 5]``."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """Convert run sizes to each element's run id, e.g. ``[2, 0, 3]`` to ``[0, 0, 2, 2, 2]``."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Convert run sizes to each element's index within its run, e.g. ``[2, 0, 3]`` to ``[0, 1, 0, 1, 2]``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
