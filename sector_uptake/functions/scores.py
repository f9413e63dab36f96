"""Arithmetic on arrays of raw class scores (logits)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_logits(logits: Column | str, num_classes: int) -> Column:
    """Return whether the array consists of exactly ``num_classes`` finite values. Null input returns false."""
    # array_contains returns null, not false, if the array contains a null. NaN sorts above infinity.
    all_finite = ~F.array_contains(logits, -math.inf) & (F.array_max(logits) < math.inf)
    return F.coalesce((F.size(logits) == num_classes) & all_finite, F.lit(False))


def arg_max(values: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of the maximum value."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def softmax_weights(logits: Column | str) -> Column:
    """Compute the softmax numerators, subtracting the maximum logit to keep ``exp`` from overflowing."""
    return F.zip_with(
        logits,
        _array_full_like(F.array_max(logits), logits),
        lambda x, max_logit: F.exp(x - max_logit),
    )


def normalize_weights(weights: Column | str) -> Column:
    """Normalize the weights to sum to 1."""
    return F.zip_with(
        weights,
        _array_full_like(array_sum(weights), weights),
        lambda weight, total: weight / total,
    )


def mask_position(values: Column | str, position: Column) -> Column:
    """Set the value at zero-based ``position`` to ``-inf``. Masking the argmax leaves the second-largest as the max."""
    suffix = F.slice(values, position + 2, F.size(values))
    return F.concat(F.slice(values, 1, position), F.array(F.lit(-math.inf)), suffix)


def _array_full_like(fill_value: Column, array: Column | str) -> Column:
    # Referencing the value inside a lambda would re-evaluate it for every element.
    return F.array_repeat(fill_value, F.size(array))
