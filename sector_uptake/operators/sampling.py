"""Fixed-size random sampling for manual review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sector_uptake.operators.groups import top_per_group

SAMPLE_SIZE = 1000


def sample_per_agent(
    candidates: DataFrame, keys: Sequence[str], size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample ``size`` candidates per agent, or all if there are fewer, and add the agent's ``population`` count.

    Candidates must be unique on ``keys``. They are ordered by a seeded hash of the keys, so the sample
    doesn't depend on row order, partitioning or retries. ``draw`` is the row's rank in that order.
    """
    sample_hash = F.xxhash64(F.lit(seed), "agent", *keys)
    sampled = top_per_group(
        candidates.withColumn("_lot", sample_hash), ["agent"], ["_lot", *keys], size
    )
    populations = candidates.groupBy("agent").agg(F.count("*").alias("population"))
    return (
        sampled.drop("_lot")
        .withColumnRenamed("rank", "draw")
        .join(populations, "agent")
    )
