"""Compare agents and profile their adopters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sector_uptake.functions.dates import MICROS_PER_DAY, micros_between
from sector_uptake.functions.literals import literal_array
from sector_uptake.functions.text import repo_owner
from sector_uptake.operators import repos as repo_rows
from sector_uptake.operators.first_use import earliest
from sector_uptake.operators.groups import (
    group_total,
    top_code,
    share_of_group,
    zero_fill,
)
from sector_uptake.operators.median import aggregate_with_median
from sector_uptake.operators.predictions import select_best_per_repo
from sector_uptake.session import materialize

UNKNOWN_BUCKET = "(unknown)"
STAR_LIMITS = (1, 10, 100)
AGE_LIMITS_DAYS = (1, 30, 365)


def compute_location_quotients(sector_counts: DataFrame) -> DataFrame:
    """Compute location quotients: a sector's share of an agent's adoptions divided by its share of all adoptions."""
    grand_total = sector_counts.agg(F.sum("repo_count")).scalar()
    return sector_counts.withColumns(
        {
            "agent_share": share_of_group("repo_count", "agent"),
            "overall_share": group_total("repo_count", "code") / grand_total,
        }
    ).withColumn("quotient", F.col("agent_share") / F.col("overall_share"))


def compute_rank_correlation(
    sector_counts: DataFrame, sectors: Sequence[str]
) -> DataFrame:
    """Compute the Spearman correlation of sector counts per agent pair, and flag pairs with the same top sector."""
    counts = zero_fill(
        sector_counts, ["agent"], "code", literal_array(sectors), ["repo_count"]
    )
    rank_window = Window.partitionBy("agent").orderBy("repo_count")
    mean_rank = (F.rank().over(rank_window) + F.count("*").over(rank_window)) / 2
    profiles = (
        counts.withColumn("deviation", mean_rank - (len(sectors) + 1) / 2)
        .groupBy("agent")
        .agg(
            F.sort_array(F.collect_list(F.struct("code", "deviation")))[
                "deviation"
            ].alias("deviations"),
            F.expr("sum(deviation * deviation) as spread"),
            top_code("repo_count").alias("leader"),
        )
    )
    dot_product = "aggregate(zip_with(a.deviations, b.deviations, (x, y) -> x * y), 0d, (sum, term) -> sum + term)"
    return _build_agent_pairs(profiles).selectExpr(
        "a.agent as agent_a",
        "b.agent as agent_b",
        f"try_divide({dot_product}, sqrt(a.spread * b.spread)) as rank_correlation",
        "a.leader = b.leader as same_leader",
    )


def compute_overlap(first_use: DataFrame) -> DataFrame:
    """Compute the shared repository count and Jaccard similarity per agent pair."""
    # Pre-aggregate by agent set so pairs are generated once per set rather than once per repository.
    agent_sets = materialize(
        first_use.filter("nwo is not null")
        .groupBy("nwo")
        .agg(F.sort_array(F.collect_set("agent")).alias("members"))
        .groupBy("members")
        .count()
    )
    totals = (
        agent_sets.withColumn("agent", F.explode("members"))
        .groupBy("agent")
        .agg(F.sum("count").alias("repos"))
    )
    shared = (
        _explode_member_pairs(agent_sets)
        .groupBy("a", "b")
        .sum("count")
        .toDF("agent_a", "agent_b", "shared")
    )
    return (
        _build_agent_pairs(totals)
        .selectExpr(
            "a.agent as agent_a",
            "b.agent as agent_b",
            "a.repos as repos_a",
            "b.repos as repos_b",
        )
        .join(shared, ["agent_a", "agent_b"], "left")
        .fillna(0, ["shared"])
        .withColumn("jaccard", F.expr("shared / (repos_a + repos_b - shared)"))
    )


def _build_agent_pairs(agent_stats: DataFrame) -> DataFrame:
    """Expand one summary row per agent into structs ``a`` and ``b`` for each pair of agents, in name order."""
    return _explode_member_pairs(
        agent_stats.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("members"))
    )


def _explode_member_pairs(df: DataFrame) -> DataFrame:
    exploded = df.select("*", F.posexplode("members").alias("place", "a"))
    return exploded.selectExpr(
        "*", "explode(slice(members, place + 2, size(members))) as b"
    )


def count_agent_transitions(first_use: DataFrame) -> DataFrame:
    """Count repositories per ordered pair of consecutively adopted agents, with the median gap in days."""
    repo_window = Window.partitionBy("nwo").orderBy("first_use_date", "agent")
    gap_days = (
        micros_between("first_use_date", F.lead("first_use_date").over(repo_window))
        / MICROS_PER_DAY
    )
    transitions = earliest(first_use).select(
        F.col("agent").alias("from_agent"),
        F.lead("agent").over(repo_window).alias("to_agent"),
        gap_days.alias("days"),
    )
    medians = aggregate_with_median(
        materialize(transitions.filter("to_agent is not null")),
        ["from_agent", "to_agent"],
        "days",
    )
    return medians.withColumnsRenamed(
        {"value_count": "repo_count", "median": "median_gap_days"}
    )


def aggregate_by_owner(first_use: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return each owner's repository, agent and industry counts, earliest first use and most common industry."""
    per_industry = (
        first_use.dropna(subset=["nwo", "first_use_date"])
        .groupBy("nwo")
        .agg(
            F.sort_array(F.collect_set("agent")).alias("agents"),
            F.min("first_use_date").alias("since"),
        )
        .join(select_best_per_repo(predictions), "nwo", "left")
        .groupBy(
            repo_owner("nwo").alias("owner"), F.col("predicted_naics").alias("code")
        )
        .agg(
            F.count("*").alias("repos"),
            _union_sets("agents").alias("agents"),
            F.min("since").alias("since"),
        )
    )
    return per_industry.groupBy("owner").agg(
        F.sum("repos").alias("repo_count"),
        F.size(_union_sets("agents")).cast("long").alias("agent_count"),
        F.min("since").alias("first_use_date"),
        F.count("code").alias("sector_count"),
        top_code("repos").alias("main_code"),
    )


def _union_sets(array_col: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(array_col)))


def profile_adopters(first_use: DataFrame, repos: DataFrame) -> DataFrame:
    """Break down each agent's adopters by language, stars and age at first use."""
    buckets = F.create_map(
        F.lit("language"),
        F.col("language"),
        F.lit("stars"),
        _bucketize(F.col("stars"), STAR_LIMITS),
        F.lit("age"),
        _bucketize(
            micros_between("created_at", "first_use_date"),
            AGE_LIMITS_DAYS,
            MICROS_PER_DAY,
        ),
    )
    return (
        earliest(first_use)
        .join(
            repo_rows.current(repos, "language", "stars", "created_at"), "nwo", "left"
        )
        .select("agent", F.explode(buckets).alias("dimension", "bucket"))
        .fillna(UNKNOWN_BUCKET, ["bucket"])
        .groupBy("agent", "dimension", "bucket")
        .agg(F.count("*").alias("repo_count"))
        .withColumn("share", share_of_group("repo_count", "agent", "dimension"))
    )


def _bucketize(value: Column, bounds: Sequence[int], unit: int = 1) -> Column:
    labels = [F.when(value < bound * unit, f"under_{bound}") for bound in bounds]
    return F.coalesce(*labels, F.when(value.isNotNull(), f"{bounds[-1]}_up"))
