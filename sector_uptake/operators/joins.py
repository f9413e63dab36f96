"""Join helpers that handle skewed keys and inputs too large to fit in memory."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sector_uptake.operators.bloom import KeyFilter
from sector_uptake.session import materialize_step, get_shuffle_partitions

MAX_BROADCAST_BYTES = 8 * 1024 * 1024
MAX_BROADCAST_ROWS = 500_000
MAX_HASHED_BYTES_PER_TASK = 4 * 1024 * 1024
ROWS_PER_SLICE = 500_000
SAMPLED_PER_SLICE = 100
MAX_BROADCAST_KEYS = 500_000


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate from Spark's plan statistics, which are derived from file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    return estimated_bytes(df) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the size limit; otherwise return it unchanged."""
    return F.broadcast(df) if is_small(df) else df


def hint_shuffle_hash_if_fits(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint if each shuffle partition would be small. Assumes ``df`` has no hot keys.

    For similarly sized inputs this is faster than a sort-merge or broadcast join. The hash table can't spill,
    so above the limit Spark chooses the join strategy.
    """
    fits_in_memory = estimated_bytes(
        df
    ) <= MAX_HASHED_BYTES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    return df.hint("shuffle_hash") if fits_in_memory else df


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join on same-named keys, keeping the left key columns. ``match_nulls`` enables null-safe equality."""
    if not match_nulls:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " and ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys with too many rows for one task, and the number of salt buckets (slices) for each.

    Adaptive query execution can't split a skewed join whose other side comes directly from an
    aggregation, which is the usual case here, so hot keys are salted explicitly.
    """

    keys: Sequence[str]
    slices: DataFrame | None

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys by sampling the key columns. The estimate affects only partitioning, not results."""
        if is_small(df):
            return cls(keys, None)
        sample = df.select(*keys).sample(
            min(1.0, SAMPLED_PER_SLICE / ROWS_PER_SLICE), seed=0
        )
        samples_per_slice = min(SAMPLED_PER_SLICE, ROWS_PER_SLICE)
        hot_key_counts = materialize_step(
            sample.groupBy(*keys).count().filter(F.col("count") > samples_per_slice)
        )
        hot_sample_count = hot_key_counts.agg(F.sum("count")).first()[0]
        if not hot_sample_count:
            return cls(keys, None)
        # Raise the slice size so that at most MAX_BROADCAST_KEYS keys exceed it and all of them can be broadcast.
        num_slices = F.ceil(
            F.col("count")
            / max(samples_per_slice, hot_sample_count / MAX_BROADCAST_KEYS)
        ).alias("_slices")
        return cls(
            keys,
            F.broadcast(
                hot_key_counts.select(*keys, num_slices).filter(F.col("_slices") > 1)
            ),
        )

    def reduce_first(
        self, df: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Pre-aggregate hot-key rows with ``reduce_fn``, passing other rows through unchanged.

        ``reduce_fn`` must preserve the columns. Key matching is null-safe.
        """
        if self.slices is None:
            return df
        hot_rows, other_rows = (
            equi_join(df, self.slices, self.keys, how, True)
            for how in ("left_semi", "left_anti")
        )
        return other_rows.unionByName(reduce_fn(hot_rows))

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        match_nulls: bool = False,
    ) -> DataFrame:
        """Run a salted inner, left, semi or anti join, replicating ``lookup`` rows to each slice of a hot key."""
        if self.slices is None:
            return equi_join(df, lookup, self.keys, how, match_nulls)

        def with_slice_counts(side: DataFrame) -> DataFrame:
            return equi_join(side, self.slices, self.keys, "left", match_nulls=True)

        # Salting by partition ID spreads even identical rows and, unlike rand(), is stable across task retries.
        num_slices = F.coalesce("_slices", F.lit(1))
        salted = (
            with_slice_counts(df)
            .withColumn("_slice", F.spark_partition_id() % num_slices)
            .drop("_slices")
        )
        replicated = with_slice_counts(lookup).withColumn(
            "_slice", F.explode(F.sequence(F.lit(0), num_slices - 1))
        )
        return equi_join(
            salted, replicated.drop("_slices"), [*self.keys, "_slice"], how, match_nulls
        ).drop("_slice")


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, to a ``lookup`` with few rows per key."""
    return HotKeys.find(df, keys).join(df, lookup, how, match_nulls)


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    how: str = "left_semi",
    match_nulls: bool = False,
) -> DataFrame:
    """Semi- or anti-join ``df`` to ``keys_df``, broadcasting the keys if their row count is within the limit.

    Above the limit, only a Bloom filter is broadcast. It identifies nearly all non-matching rows during the scan,
    so only candidate matches are shuffled for the exact join. An anti join then scans ``df`` twice.
    """
    lookup = keys_df.select(*keys)
    key_count = lookup.count()
    if key_count <= MAX_BROADCAST_ROWS:
        return equi_join(df, F.broadcast(lookup), keys, how, match_nulls)
    candidates, unmatched = KeyFilter.of(lookup, keys, key_count).split(df)
    joined = HotKeys.find(df, keys).join(
        candidates, lookup.distinct(), how, match_nulls
    )
    return joined.unionByName(unmatched) if how == "left_anti" else joined


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Drop non-matching rows during the scan, before an aggregation and an inner join to ``keys_df``.

    This is only an optimization, so it is skipped if ``df`` is small or ``keys_df`` is too large to broadcast.
    """
    lookup = keys_df.select(*keys)
    if is_small(df) or not _is_broadcastable_by_count(lookup):
        return df
    return equi_join(df, F.broadcast(lookup), keys, "left_semi", match_nulls)


def _is_broadcastable_by_count(keys_df: DataFrame) -> bool:
    """Check by row count whether a narrow, derived table can be broadcast, since file sizes don't reflect its size."""
    return keys_df.count() <= MAX_BROADCAST_ROWS
