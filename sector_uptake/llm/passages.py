"""Hashed word and prefix features per passage, and a logistic classifier that max-pools over a text's passages."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from sector_uptake.llm.arrays import (
    sizes_to_offsets,
    sizes_to_run_ids,
    positions_within_runs,
    random_bits,
)
from sector_uptake.llm.texts import iter_letter_windows

logger = logging.getLogger(__name__)

SLOT_BITS = 24
PASSAGE_WORDS = 400
# Prefixes of these lengths act as stems, so a word shares features with its inflections and compounds.
STEM_LENGTHS = 3, 4, 5, 6, 7, 8
MAX_STEPS = 5000
_PATIENCE = 50
_HASH_BASE = 0x100000001B3


def extract_word_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each window's feature hash slots, their word indices within the window, and its word count per text."""
    for code_points, offsets in iter_letter_windows(texts, whole_words=True):
        starts, ends = np.flatnonzero(np.diff(code_points > 0)).reshape(-1, 2).T + 1
        # Prefix sums of a polynomial hash let any substring be hashed with one subtraction.
        sums = np.cumsum(
            code_points.view(np.uint64)
            * np.cumprod(np.full(len(code_points), _HASH_BASE, np.uint64))
        )
        inverse_powers = np.cumprod(
            np.full(len(code_points), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )[starts]
        start_sums = sums[starts - 1]
        word_indices = [np.arange(len(starts))]
        hashes = [~((sums[ends - 1] - start_sums) * inverse_powers)]
        for length in STEM_LENGTHS:
            word_indices.append(eligible := np.flatnonzero(ends - starts >= length))
            hashes.append(
                (sums[starts[eligible] + length - 1] - start_sums[eligible])
                * inverse_powers[eligible]
            )
        slots = (random_bits(np.concatenate(hashes)) >> np.uint64(64 - SLOT_BITS)).view(
            np.int64
        )
        yield slots, np.concatenate(word_indices), np.diff(
            np.searchsorted(starts, offsets)
        )


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * vector[self.columns], self.height
        ).astype(float)

    def transposed_times(self, vector: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * vector[self.rows], num_columns
        ).astype(float)


def build_passage_matrix(
    texts: pa.Array, vocabulary: pd.Index
) -> tuple[SparseMatrix, np.ndarray]:
    """Return a matrix of square-rooted feature counts with one row per passage, and the passage count per text.

    Each text is split evenly into the fewest passages of at most ``PASSAGE_WORDS`` words, with a minimum of one.
    """
    lengths = np.zeros(len(texts), np.int64)
    known_features = []
    for slots, word_indices, word_counts in extract_word_features(texts):
        columns = vocabulary.get_indexer(slots)
        known_features.append(
            np.stack(
                [lengths.sum() + word_indices[columns >= 0], columns[columns >= 0]]
            )
        )
        lengths += word_counts
    word_indices, columns = np.hstack(known_features)
    counts = np.maximum(1, -(-lengths // PASSAGE_WORDS))
    offsets = sizes_to_offsets(lengths)
    text_ids = np.searchsorted(offsets, word_indices, "right") - 1
    rows = (
        sizes_to_offsets(counts)[text_ids]
        + (word_indices - offsets[text_ids]) * counts[text_ids] // lengths[text_ids]
    )
    keys, term_freqs = np.unique(rows << SLOT_BITS | columns, return_counts=True)
    return (
        SparseMatrix(
            keys >> SLOT_BITS,
            keys & (2**SLOT_BITS - 1),
            np.sqrt(term_freqs),
            int(counts.sum()),
        ),
        counts,
    )


def probabilities(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_max_passage_classifier(
    passages: SparseMatrix,
    passage_counts: np.ndarray,
    labels: np.ndarray,
    swaps: SparseMatrix,
    num_features: int,
    pairing_weight: float,
    reg_strength: float = 0.3,
    tolerance: float = 1e-3,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias with Adam, stopping early once the relative loss improvement stays below ``tolerance``.

    The loss is the mean log loss of each text's maximum passage logit, plus ``pairing_weight`` times the mean squared
    logit change of the ``swaps``, plus an elastic net penalty. Weights are constrained to be non-negative, so benign
    words can't offset harmful ones. The log loss is class-balanced, however rare either label is.
    """
    starts = sizes_to_offsets(passage_counts)[:-1]
    text_ids = sizes_to_run_ids(passage_counts)
    penalty = reg_strength / len(labels)
    inverse_freqs = 1 / (np.bincount(labels)[labels] + 0.5)
    sample_weights = inverse_freqs / inverse_freqs.sum()

    def compute_loss_and_gradient(
        weights: np.ndarray, bias: float
    ) -> tuple[float, np.ndarray]:
        scores = passages.times(weights)
        deltas = swaps.times(weights)
        max_scores = np.maximum.reduceat(scores, starts)
        errors = (probabilities(max_scores + bias) - labels) * sample_weights
        is_max = scores == max_scores[text_ids]
        score_grad = is_max * (errors / np.bincount(text_ids, is_max))[text_ids]
        swap_weight = pairing_weight / max(swaps.height, 1)
        loss = np.logaddexp(
            0, (1 - 2 * labels) * (max_scores + bias)
        ) @ sample_weights + swap_weight * (deltas @ deltas)
        grad = passages.transposed_times(
            score_grad, num_features
        ) + 2 * swap_weight * swaps.transposed_times(deltas, num_features)
        loss += penalty * (weights.sum() + weights @ weights / 2)
        return loss, np.append(grad + penalty * (1 + weights), errors.sum())

    params = np.append(
        np.full(num_features, 0.1),
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)),
    )
    first_moment = 0.0
    second_moment = 0.0
    best_loss = np.inf
    best_step = 0
    for step in range(1, MAX_STEPS + 1):
        loss, grad = compute_loss_and_gradient(params[:-1], params[-1])
        if loss < best_loss * (1 - tolerance):
            best_loss, best_step = loss, step
        elif step - best_step >= _PATIENCE:
            break
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        params -= (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
            / np.sqrt(step + 25)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    else:
        logger.warning("The fit was still improving after %d steps", MAX_STEPS)
    return params[:-1], float(params[-1])
