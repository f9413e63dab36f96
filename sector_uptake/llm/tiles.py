"""Blockwise comparison of two sets of rows that share a join key, without materializing the pairs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from sector_uptake.operators.joins import broadcast_if_small
from sector_uptake.session import (
    materialize_step,
    register_pickle_by_value,
    get_shuffle_partitions,
)
from sector_uptake.sources.frames import as_struct

_TILE_KEY = "key", "left_block", "right_block"


def compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    spread: int = 1,
) -> DataFrame:
    """Call ``compare`` on each tile (pair of blocks), covering every left-right row pair per ``key`` exactly once.

    Both sides need ``load``, the fraction of a block that a row occupies, and ``lot``, a hash that assigns its
    block. Each key is split into blocks by total load, so a skewed key is distributed across tasks as tiles of
    bounded size. With ``spread``, each side first fills up to that many small blocks, which improves parallelism
    for medium-sized keys. Both sides are scanned twice; the first pass reads only keys and loads.
    """
    loads = left.select("key", F.col("load").alias("left")).unionByName(
        right.select("key", F.col("load").alias("right")), allowMissingColumns=True
    )
    block_count_exprs = [
        F.ceil(F.greatest(F.sum(side), F.least(F.sum(side), F.lit(1)) * spread)).alias(
            f"{side}_blocks"
        )
        for side in ("left", "right")
    ]
    block_counts = broadcast_if_small(
        materialize_step(loads.groupBy("key").agg(*block_count_exprs).dropna())
    )

    def group_by_tile(rows: DataFrame, side: str, other_side: str) -> GroupedData:
        assigned = rows.join(block_counts, "key").withColumn(
            f"{side}_block", F.pmod("lot", f"{side}_blocks")
        )
        replicated = assigned.withColumn(
            f"{other_side}_block",
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)),
        )
        columns = [
            *_TILE_KEY,
            *(name for name in rows.columns if name not in ("key", "load", "lot")),
        ]
        # Set the partition count explicitly: Spark coalesces by byte size, which underestimates a tile's compute cost.
        return (
            replicated.select(columns)
            .toDF(*columns)
            .repartition(get_shuffle_partitions(rows.sparkSession), *_TILE_KEY)
            .groupBy(*_TILE_KEY)
        )

    def compare_tile(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return (
            compare(left_rows, right_rows)
            if len(left_rows) and len(right_rows)
            else empty_result
        )

    register_pickle_by_value()
    empty_result = to_arrow_schema(as_struct(schema)).empty_table()
    return (
        group_by_tile(left, "left", "right")
        .cogroup(group_by_tile(right, "right", "left"))
        .applyInArrow(compare_tile, schema)
    )


def compare_among(
    rows: DataFrame,
    compare: Callable[[int, pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Self-join variant of ``compare_in_tiles`` that halves replication by using one tile per unordered block pair.

    ``compare`` receives the key, the tile, and the row indices of the first and second blocks. The second block's
    rows follow the first's. When a block is paired with itself, both index arrays cover the whole tile. Rows of a key
    that fits in one block are shuffled once.
    """
    large_keys = materialize_step(
        rows.groupBy("key")
        .agg(F.ceil(F.sum("load")).alias("blocks"))
        .where("blocks > 1")
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    assigned = rows.join(broadcast_if_small(large_keys), "key", "left").withColumn(
        "block", F.pmod("lot", num_blocks)
    )
    replicated = assigned.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    tile_columns = {
        "left_block": F.least("block", "other"),
        "right_block": F.greatest("block", "other"),
    }
    tiled = replicated.withColumns(tile_columns).drop("load", "lot", "blocks", "other")

    def compare_tile(tile: pa.Table) -> pa.Table:
        key, left_block, right_block = (tile[name][0].as_py() for name in _TILE_KEY)
        sorted_tile = tile if left_block == right_block else tile.sort_by("block")
        block_ids = sorted_tile["block"].to_numpy()
        return compare(
            key,
            sorted_tile,
            np.flatnonzero(block_ids == left_block),
            np.flatnonzero(block_ids == right_block),
        )

    register_pickle_by_value()
    return (
        tiled.repartition(get_shuffle_partitions(rows.sparkSession), *_TILE_KEY)
        .groupBy(*_TILE_KEY)
        .applyInArrow(compare_tile, schema)
    )
