"""Agent usage metrics: intensity, retention, and commit activity before and after adoption."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sector_uptake.functions.dates import (
    MICROS_PER_DAY,
    Period,
    micros_between,
    format_month,
    calendar_months_between,
    utc_day,
    utc_month,
)
from sector_uptake.operators.detections import agents_matched
from sector_uptake.operators.first_use import earliest
from sector_uptake.operators.groups import collect_distinct_by_bitmask, zero_fill
from sector_uptake.operators.joins import HotKeys
from sector_uptake.operators.matching import with_matches
from sector_uptake.sources.rules import COMMIT, Rule

COMMIT_KEY = ("event_id", "nwo")
_DATED_COMMIT = "nwo is not null and ts is not null"


def get_commit_times(commits: DataFrame) -> DataFrame:
    """Return the earliest ``ts`` per commit, ignoring rows with a null ``nwo`` or ``ts``."""
    return (
        commits.filter(_DATED_COMMIT).groupBy(*COMMIT_KEY).agg(F.min("ts").alias("ts"))
    )


def compute_intensity(commits: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Aggregate attributed commits per agent and repository: count, time span and share of commits since the first."""
    deduplicated_commits = (
        with_matches(commits.filter(_DATED_COMMIT), COMMIT, rules, keep_all=True)
        .select("*", "rule.agent")
        .groupBy(*COMMIT_KEY)
        .agg(F.min("ts").alias("ts"), agents_matched(rules).alias("agents"))
        .drop("event_id")
    )
    activity_spans = (
        deduplicated_commits.withColumn("agent", F.explode("agents"))
        .groupBy("agent", "nwo")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_distinct(utc_day("ts")).alias("days"),
        )
    )
    # Both sides of the join need the same commit columns, so Spark reuses a single scan and shuffle.
    return (
        HotKeys.find(commits, ["nwo"])
        .join(deduplicated_commits, activity_spans)
        .groupBy(activity_spans.columns)
        .agg(
            F.expr("count_if(array_contains(agents, agent)) as agent_commits"),
            F.expr("count_if(ts >= first_ts) as commits_since"),
        )
        .selectExpr(
            "agent",
            "nwo",
            "agent_commits",
            "first_ts",
            "last_ts",
            "days as active_days",
            "commits_since",
        )
        .withColumn("agent_share", F.col("agent_commits") / F.col("commits_since"))
    )


def retention(matches: DataFrame, period: Period) -> DataFrame:
    """Compute monthly repository retention per agent, with cohorts defined by first active month in the period."""
    first_month = F.lit(period.first_month)
    last_index = period.month_count - 1
    active_counts = (
        matches.filter(period.contains("ts"))
        .groupBy("agent", "nwo")
        .agg(
            collect_distinct_by_bitmask(
                calendar_months_between(first_month, utc_month("ts")),
                range(last_index + 1),
                "int",
            ).alias("months")
        )
        .select(
            "agent",
            F.array_min("months").alias("start"),
            F.explode_outer("months").alias("active"),
        )
        .groupBy(
            "agent", "start", (F.col("active") - F.col("start")).alias("month_offset")
        )
        .agg(F.count("*").alias("active_repos"))
    )
    offsets = F.sequence(F.lit(0), last_index - F.col("start"))
    cohort_size = F.max("active_repos").over(Window.partitionBy("agent", "start"))
    return zero_fill(
        active_counts, ["agent", "start"], "month_offset", offsets, ["active_repos"]
    ).select(
        "agent",
        format_month(F.add_months(first_month, F.col("start"))).alias("cohort"),
        "month_offset",
        cohort_size.alias("cohort_size"),
        "active_repos",
        (F.col("active_repos") / cohort_size).alias("retention"),
    )


def count_commits_around_adoption(
    first_use: DataFrame, commits: DataFrame, weeks: int
) -> DataFrame:
    """Count adopters' weekly commits, attributed or not, for ``weeks`` weeks before and after first use."""
    adopters = earliest(first_use)
    week_offset = F.floor(
        micros_between("first_use_date", "ts") / (7 * MICROS_PER_DAY)
    ).cast("int")
    weekly_activity = (
        HotKeys.find(commits, ["nwo"])
        .join(get_commit_times(commits).select("nwo", "ts"), adopters)
        .filter(week_offset.between(-weeks, weeks - 1))
        .groupBy("agent", week_offset.alias("week"))
        .agg(
            F.count("*").alias("commit_count"),
            F.count_distinct("nwo").alias("active_repos"),
        )
    )
    return (
        adopters.groupBy("agent")
        .agg(F.count("first_use_date").alias("adopters"))
        .withColumn("week", F.explode(F.sequence(F.lit(-weeks), F.lit(weeks - 1))))
        .join(weekly_activity, ["agent", "week"], "left")
        .fillna(0)
        .selectExpr(
            "agent",
            "week",
            "commit_count",
            "active_repos",
            "commit_count / adopters as commits_per_adopter",
        )
    )
