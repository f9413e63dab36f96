"""Exact medians of groups too large for one task.

Spark's ``median`` holds every distinct value of a group in one buffer. This module first uses a quantile
sketch to find lower and upper bounds for the median. Clamping values to those bounds preserves the median
and leaves few distinct values to count and sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sector_uptake.functions.literals import literal_array
from sector_uptake.operators.joins import skew_safe_join
from sector_uptake.session import materialize

MAX_VALUES_PER_TASK = 1_000_000
MAX_BROADCAST_GROUPS = 100_000
_CUTS = 1_000
_SKETCH_ACCURACY = 10 * _CUTS
# The bounds span the quantiles around the median, plus one on each side to allow for sketch error.
_SHRINK_PER_PASS = _CUTS // 5


def aggregate_with_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Compute ``value_count``, the exact ``median`` of ``value_col`` and any other ``aggregates`` per group.

    The grouping and value columns must not contain nulls.
    """
    null_bound = F.lit(None).cast("double")
    unbounded = df.withColumns({"_low": null_bound, "_high": null_bound})
    summary = materialize(
        _narrow_median_range(unbounded, group_cols, value_col, *aggregates)
    )
    group_count, max_values_in_range = summary.agg(
        F.count("*"), F.max("value_count") / _SHRINK_PER_PASS
    ).first()

    def join_bounds(bounds: DataFrame) -> DataFrame:
        values = df.select(*group_cols, value_col)
        bounds_lookup = bounds.select(*group_cols, "_low", "_high")
        if group_count <= MAX_BROADCAST_GROUPS:
            return values.join(F.broadcast(bounds_lookup), list(group_cols))
        return skew_safe_join(values, bounds_lookup, group_cols)

    bounds = summary
    while group_count and max_values_in_range > MAX_VALUES_PER_TASK:
        bounds = materialize(
            _narrow_median_range(join_bounds(bounds), group_cols, value_col)
        )
        max_values_in_range /= _SHRINK_PER_PASS
    return summary.drop("_low", "_high").join(
        _compute_median(join_bounds(bounds), group_cols, value_col), list(group_cols)
    )


def _narrow_median_range(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    is_below_range = F.coalesce(F.col(value_col) <= F.col("_low"), F.lit(False))
    value_in_range = F.when(
        ~is_below_range & F.coalesce(F.col(value_col) < F.col("_high"), F.lit(True)),
        F.col(value_col),
    )
    probabilities = literal_array([i / _CUTS for i in range(_CUTS + 1)], "double")
    group_stats = df.groupBy(*group_cols, "_low", "_high").agg(
        F.count("*").alias("value_count"),
        F.count_if(is_below_range).alias("_below"),
        F.count(value_in_range).alias("_inside"),
        F.percentile_approx(value_in_range, probabilities, _SKETCH_ACCURACY).alias(
            "_cuts"
        ),
        *aggregates,
    )
    lower_index, upper_index = (
        F.try_divide((position - F.col("_below")) * _CUTS, "_inside")
        for position in _median_positions(F.col("value_count"))
    )
    lower_bound = F.get(
        "_cuts",
        F.least(F.greatest(F.floor(lower_index) - 1, F.lit(-1)), F.lit(_CUTS)).cast(
            "int"
        ),
    )
    upper_bound = F.get(
        "_cuts",
        F.least(F.greatest(F.ceil(upper_index) + 1, F.lit(0)), F.lit(_CUTS + 1)).cast(
            "int"
        ),
    )
    narrowed = group_stats.withColumns(
        {
            "_low": F.coalesce(lower_bound, "_low"),
            "_high": F.coalesce(upper_bound, "_high"),
        }
    )
    return narrowed.drop("_below", "_inside", "_cuts")


def _compute_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    value_counts = df.groupBy(
        *group_cols, F.greatest(F.least(value_col, "_high"), "_low").alias("_value")
    ).count()
    group_window = Window.partitionBy(*group_cols)
    cumulative_counts = value_counts.withColumns(
        {
            "_through": F.sum("count").over(group_window.orderBy("_value")),
            "_total": F.sum("count").over(group_window),
        }
    )
    lower_median, upper_median = (
        F.min(F.when(F.col("_through") >= position, F.col("_value")))
        for position in _median_positions(F.col("_total"))
    )
    return cumulative_counts.groupBy(*group_cols).agg(
        ((lower_median + upper_median) / 2).alias("median")
    )


def _median_positions(count: Column) -> tuple[Column, Column]:
    return F.ceil(count / 2), F.floor(count / 2) + 1
