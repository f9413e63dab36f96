"""Propagate manual labels between repositories through shared commit authors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sector_uptake.functions.text import is_bot
from sector_uptake.operators.joins import HotKeys
from sector_uptake.session import materialize_step
from sector_uptake.sources.frames import union_all


def build_author_links(commits: DataFrame) -> DataFrame:
    """Return distinct (repository, author) pairs, excluding bots and empty authors."""
    return (
        commits.filter((F.col("author") != "") & ~is_bot("author"))
        .select("nwo", "author")
        .distinct()
    )


def propagate_labels(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``nwo``, ``code`` and the ``round`` in which each repository was labelled (0 for seeds).

    Authors take the most frequent code of their labelled repositories, and unlabelled repositories take
    that of their authors, until convergence. A labelled author labels all their remaining repositories
    in the same round, so only the newest labels (the frontier) can propagate further. Each round therefore
    needs only the edges of frontier and unlabelled repositories, a set that keeps shrinking.
    """
    all_edges = materialize_step(edges)
    repo_hot_keys = HotKeys.find(all_edges, ["nwo"])
    author_hot_keys = HotKeys.find(all_edges, ["author"])
    labels_by_round = [seeds.withColumn("round", F.lit(0))]
    active_edges = materialize_step(repo_hot_keys.join(all_edges, seeds, "left"))
    while True:
        unlabelled_edges = active_edges.filter("code is null").drop("code")
        author_labels = (
            active_edges.filter("code is not null")
            .groupBy("author")
            .agg(_most_frequent_code())
        )
        repo_labels = (
            author_hot_keys.join(unlabelled_edges, author_labels)
            .groupBy("nwo")
            .agg(_most_frequent_code())
        )
        active_edges = materialize_step(
            repo_hot_keys.join(unlabelled_edges, repo_labels, "left")
        )
        frontier = active_edges.filter("code is not null")
        if frontier.isEmpty():
            return union_all(labels_by_round).distinct()
        labels_by_round.append(
            frontier.select("nwo", "code", F.lit(len(labels_by_round)).alias("round"))
        )


def _most_frequent_code() -> Column:
    return F.mode("code", deterministic=True).alias("code")
