"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to the node with the smallest hash among itself and its neighbours. The
graph shrinks by a constant factor each time, so even a long chain converges in a logarithmic number of
iterations. A fully contracted component has no remaining edges.

Every join input is a materialized table or another join, never an aggregation, so adaptive query
execution can split the edges of a high-degree node across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sector_uptake.operators.joins import broadcast_if_small
from sector_uptake.session import materialize_step


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a ``left``/``right`` edge list to its ``component``, identified by an arbitrary member.

    Edges are undirected and may contain duplicates. Nodes with only self-loops are omitted.
    """
    remaining_edges = materialize_step(_deduplicate_edges(edges))
    mappings = []
    while not remaining_edges.isEmpty():
        mappings.append(
            materialize_step(_pick_representatives(remaining_edges, len(mappings)))
        )
        remaining_edges = materialize_step(
            _contract_edges(remaining_edges, mappings[-1])
        )

    components = (mappings.pop() if mappings else remaining_edges).toDF(
        "node", "component"
    )
    for mapping in reversed(mappings):
        resolved = mapping.join(
            components.toDF("representative", "component"), "representative", "left"
        )
        components = resolved.select(
            "node", F.coalesce("component", "representative").alias("component")
        )
    return materialize_step(components) if mappings else components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    return edges.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()


def _pick_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Pick each node's representative by smallest hash among itself and its neighbours.

    The first iteration orders by name instead: edges usually point to a group's smallest member, and such
    star graphs then contract in one step.
    """

    def build_candidate(endpoint: str) -> Column:
        priority = F.xxhash64(F.lit(iteration), endpoint) if iteration else F.lit(0)
        return F.struct(priority.alias("lot"), F.col(endpoint).alias("name"))

    best_candidate = F.least(build_candidate("left"), build_candidate("right"))
    candidates = edges.select(
        F.explode(F.array("left", "right")).alias("node"), best_candidate.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min("offer")["name"].alias("representative")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("left", "right"):
        edges = edges.join(
            broadcast_if_small(mapping.toDF(endpoint, f"new_{endpoint}")), endpoint
        )
    return _deduplicate_edges(
        edges.select("new_left", "new_right").toDF("left", "right")
    )
