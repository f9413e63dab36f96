"""Compute connected components with union-find inside each task, then graph contraction across tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sector_uptake.operators.components import connected_components
from sector_uptake.operators.joins import broadcast_if_small
from sector_uptake.session import materialize_step


def union_find(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest id in each id's component. ``left`` and ``right`` give the edges as indices into ``ids``.

    This reduces a tile's edges to at most one per row.
    """
    unique_ids, nodes = np.unique(ids, return_inverse=True)
    parents = np.arange(len(unique_ids))
    left, right = nodes[left], nodes[right]
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return unique_ids[parents[nodes]]


def with_connected_components(
    rows: DataFrame, id_column: str, edges: DataFrame
) -> DataFrame:
    """Add ``component_id``, the smallest id reachable via the two-column ``edges``, and ``kept``, true for that id."""
    components = connected_components(edges.toDF("left", "right"))
    min_ids = materialize_step(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    labels = components.join(broadcast_if_small(min_ids), "component").select(
        F.col("node").alias(id_column), "smallest"
    )
    component_id = F.coalesce("smallest", id_column)
    return rows.join(labels, id_column, "left").select(
        *rows.columns,
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col(id_column)).alias("kept"),
    )
