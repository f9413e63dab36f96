"""Distributed prefix sums that avoid processing a whole group in one task. Uses only the DataFrame API."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sector_uptake.operators.joins import equi_join
from sector_uptake.session import materialize_step, get_shuffle_partitions


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    value: Column,
    output_col: str,
    has_null_groups: bool = True,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in each group. Null is treated as a regular group key.

    ``df`` is scanned twice and must have a ``stretch`` column that splits the sort order into numbered buckets. Each
    bucket is summed in its own task, and only the bucket totals are accumulated per group. If group keys are never
    null, pass ``has_null_groups=False`` to shuffle the rows once instead of twice.
    """
    keys = [*group_cols, "stretch"]
    bucket_totals = df.groupBy(*keys).agg(F.sum(value).alias("_total"))
    preceding_buckets = _preceding_rows(
        Window.partitionBy(*group_cols).orderBy("stretch")
    )
    bucket_offsets = bucket_totals.select(
        *keys, F.sum("_total").over(preceding_buckets).alias("_carried")
    )
    local_sum = F.sum(value).over(
        _preceding_rows(Window.partitionBy(*keys).orderBy(*order_cols))
    )
    joined = equi_join(
        df.withColumn("_within", local_sum),
        bucket_offsets,
        keys,
        match_nulls=has_null_groups,
    )
    return joined.withColumn(
        output_col, F.zeroifnull("_carried") + F.zeroifnull("_within")
    ).drop("_carried", "_within")


def with_range_buckets(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Add a ``stretch`` bucket ID by range partitioning. The result is materialized because the bounds are sampled."""
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_cols
    )
    return materialize_step(partitioned.withColumn("stretch", F.spark_partition_id()))


def with_hash_buckets(df: DataFrame, hash_col: Column) -> DataFrame:
    """Add a ``stretch`` bucket ID from equal-width ranges of a 64-bit hash, without sampling or shuffling."""
    return df.withColumn(
        "stretch",
        F.shiftright(
            F.shiftright(hash_col, 32) * get_shuffle_partitions(df.sparkSession), 32
        ),
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
