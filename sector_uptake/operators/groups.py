"""Ranks, shares, running totals and zero filling within groups.

Except in ``top_per_group``, the window functions are intended for pre-aggregated tables, where a
group has one row per month or industry regardless of input size.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sector_uptake.functions.literals import literal_array

# Up to this limit, Spark applies the rank filter in each task before the shuffle (windowGroupLimitThreshold).
_PARTIAL_LIMIT = 1000
_SLICES = 256
_BITS = 62


def rank_by(count_col: str, *group_cols: str) -> Column:
    """Return the 1-based rank within each group by descending count, breaking ties by ascending ``code``."""
    return F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc(count_col), "code")
    )


def group_total(count_col: str, *group_cols: str) -> Column:
    return F.sum(count_col).over(Window.partitionBy(*group_cols))


def share_of_group(count_col: str, *group_cols: str) -> Column:
    """Return a row's count as a fraction of its group total."""
    return F.col(count_col) / group_total(count_col, *group_cols)


def running_total(count_col: str, order_col: str, *group_cols: str) -> Column:
    """Return the cumulative sum within each group, including the current row."""
    window = Window.partitionBy(*group_cols).orderBy(order_col)
    return F.sum(count_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def top_code(count_col: str) -> Column:
    """Aggregate to the non-null ``code`` with the largest count, breaking ties by ascending ``code``."""
    return F.min(
        F.when(F.col("code").isNotNull(), F.struct(-F.col(count_col), "code"))
    )["code"]


def sum_if(condition: Column, count_col: str) -> Column:
    """Sum ``count_col`` over the rows that meet the condition, returning 0 if none do."""
    return F.sum(F.when(condition, F.col(count_col)).otherwise(0))


def collect_distinct_by_bitmask(
    column: Column | str, allowed_values: Iterable[Any], value_type: str = "string"
) -> Column:
    """Collect the sorted distinct values of a column that contains only ``allowed_values``.

    Encoding the set as a bitmask lets Spark use hash aggregation, which is about three times
    as fast as ``collect_set`` because that has to sort its input.
    """
    values = sorted(set(allowed_values))
    if len(values) > _BITS:
        return F.sort_array(F.collect_set(column))
    value_array = literal_array(values, value_type)
    position = F.array_position(
        value_array, F.col(column) if isinstance(column, str) else column
    ).cast("int")
    bitmask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), position))
    decoded_values = [
        F.when(bitmask.bitwiseAND(1 << position) != 0, value)
        for position, value in enumerate(values, 1)
    ]
    return F.array_except(F.array(*decoded_values), literal_array([None], value_type))


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows per group with their ``rank``, without shuffling a whole group to one task."""

    def rank_and_limit(
        input_df: DataFrame, partition_cols: Sequence[Column | str]
    ) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        return input_df.withColumn("rank", rank).filter(F.col("rank") <= limit)

    if limit > _PARTIAL_LIMIT:
        df = rank_and_limit(df, [*group_cols, F.pmod(F.xxhash64(*df.columns), _SLICES)])
    return rank_and_limit(df, group_cols)


def zero_fill(
    counts: DataFrame,
    group_cols: Sequence[str],
    axis_col: str,
    axis_values: Column,
    measures: Sequence[str],
) -> DataFrame:
    """Return one row per group and element of ``axis_values``, filling missing measures with 0.

    ``axis_values`` is an array that is constant within a group, such as the agent's months.
    A row with a null ``axis_col`` only ensures that its group appears in the output.
    """
    map_entry = F.when(
        F.col(axis_col).isNotNull(), F.struct(axis_col, F.struct(*measures))
    )
    grouped = (
        counts.withColumn("_positions", axis_values)
        .groupBy(*group_cols)
        .agg(
            F.first("_positions").alias("_positions"),
            F.map_from_entries(F.collect_list(map_entry)).alias("_cells"),
        )
    )
    measure_values = F.try_element_at("_cells", axis_col)
    return grouped.select(
        *group_cols, "_cells", F.explode("_positions").alias(axis_col)
    ).select(
        *group_cols,
        axis_col,
        *[
            F.coalesce(measure_values[measure], F.lit(0)).alias(measure)
            for measure in measures
        ],
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return ``columns`` from each key's most recently collected row, including nulls, plus any ``aggregates``."""
    # Rows tied on collected_at are duplicates, so every column comes from the same record.
    return df.groupBy(*keys).agg(
        *[F.max_by(name, "collected_at").alias(name) for name in columns], *aggregates
    )
