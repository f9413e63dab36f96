"""Group repositories that share commit history into families: forks, mirrors and their transitive forks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sector_uptake.functions.dates import format_month, utc_month
from sector_uptake.operators.components import connected_components
from sector_uptake.operators.joins import skew_safe_join


def find_linked_repos(commits: DataFrame) -> DataFrame:
    """Return the ``nwo`` and connected ``component`` of every repository that shares a commit with another.

    Repositories sharing a commit are each linked to the one whose name sorts first, so a commit in n
    forks produces n edges rather than n squared.
    """
    # Nearly all commits belong to a single repository, so filter those out before joining.
    shared_commits = (
        commits.groupBy("event_id")
        .agg(F.min("nwo").alias("left"), F.max("nwo").alias("last"))
        .filter(F.col("left") != F.col("last"))
        .drop("last")
    )
    edges = skew_safe_join(
        commits.select("event_id", F.col("nwo").alias("right")),
        shared_commits,
        ["event_id"],
    )
    return connected_components(edges).withColumnRenamed("node", "nwo")


def assign_fork_families(commits: DataFrame) -> DataFrame:
    """Return every repository with its ``family`` (the member name that sorts first) and ``family_size``."""
    linked_repos = find_linked_repos(commits)
    families = linked_repos.groupBy("component").agg(
        F.min("nwo").alias("family"), F.count("*").alias("family_size")
    )
    return (
        commits.select("nwo")
        .distinct()
        .join(skew_safe_join(linked_repos, families, ["component"]), "nwo", "left")
        .selectExpr(
            "nwo",
            "coalesce(family, nwo) as family",
            "coalesce(family_size, 1) as family_size",
        )
    )


def count_monthly_by_family(first_use: DataFrame, commits: DataFrame) -> DataFrame:
    """Count repositories and fork families per agent and month of first use."""
    family_month_counts = (
        first_use.join(find_linked_repos(commits), "nwo", "left")
        .groupBy(
            "agent",
            F.coalesce("component", "nwo").alias("family"),
            utc_month("first_use_date").alias("start"),
        )
        .count()
    )
    return (
        family_month_counts.selectExpr(
            "*", "start = min(start) over (partition by agent, family) as is_first"
        )
        .groupBy("agent", format_month("start").alias("month"))
        .agg(
            F.sum("count").alias("new_repos"),
            F.count_if("is_first").alias("new_families"),
        )
    )
