"""Adoption trends over time: growth, months since launch, and penetration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sector_uptake.functions.dates import (
    Period,
    format_month,
    month_range,
    calendar_months_between,
    utc_day,
    utc_month,
)
from sector_uptake.operators import repos as repo_rows
from sector_uptake.operators.first_use import earliest
from sector_uptake.operators.groups import group_total, running_total, sum_if, zero_fill
from sector_uptake.operators.joins import broadcast_if_small
from sector_uptake.operators.reports import DATED_AND_CODED


def build_calendar_grid(counts: DataFrame) -> DataFrame:
    """Return ``new_repos`` per agent, code and month, zero-filled from the agent's first month to its last."""
    valid_counts = counts.filter(DATED_AND_CODED).withColumnRenamed(
        "repo_count", "new_repos"
    )
    agent_window = Window.partitionBy("agent")
    months = month_range(
        F.min("month_start").over(agent_window), F.max("month_start").over(agent_window)
    )
    return zero_fill(
        valid_counts, ["agent", "code"], "month_start", months, ["new_repos"]
    )


def growth(counts: DataFrame) -> DataFrame:
    """Compute month-over-month ``change``, relative ``growth`` and ``acceleration`` per agent and industry."""
    month_window = Window.partitionBy("agent", "code").orderBy("month_start")
    lag_1, lag_2 = (F.lag("new_repos", offset).over(month_window) for offset in (1, 2))
    change = F.col("new_repos") - lag_1
    return build_calendar_grid(counts).select(
        "agent",
        "code",
        format_month("month_start").alias("month"),
        "new_repos",
        change.alias("change"),
        F.try_divide(change, lag_1).alias("growth"),
        (change - (lag_1 - lag_2)).alias("acceleration"),
    )


def count_since_launch(first_use: DataFrame, agents: DataFrame) -> DataFrame:
    """Count new and cumulative adopters by months since launch. Earlier first uses count only in ``before_launch``."""
    first_use_day = utc_day("first_use_date")
    month_offset = F.when(
        first_use_day >= F.col("launched_on"),
        calendar_months_between("launched_on", first_use_day),
    )
    agent_window = Window.partitionBy("agent")
    counts = (
        earliest(first_use)
        .join(broadcast_if_small(agents.select("agent", "launched_on")), "agent")
        .groupBy("agent", month_offset.alias("months_since_launch"))
        .agg(F.count("*").alias("new_repos"))
        .withColumn(
            "before_launch",
            sum_if(F.col("months_since_launch").isNull(), "new_repos").over(
                agent_window
            ),
        )
    )
    offsets = F.sequence(F.lit(0), F.max("months_since_launch").over(agent_window))
    return zero_fill(
        counts,
        ["agent", "before_launch"],
        "months_since_launch",
        offsets,
        ["new_repos"],
    ).select(
        "agent",
        "months_since_launch",
        "new_repos",
        running_total("new_repos", "months_since_launch", "agent").alias(
            "cumulative_repos"
        ),
        "before_launch",
    )


def compute_penetration(
    first_use: DataFrame, repos: DataFrame, predictions: DataFrame, period: Period
) -> DataFrame:
    """Compute the cumulative share of public repositories that adopted any agent, per sector and month of the period."""
    first_month = F.lit(period.first_month)
    last_month = F.lit(period.last_month)
    adopters = (
        first_use.dropna(subset=["nwo", "first_use_date"])
        .groupBy("nwo")
        .agg(
            F.greatest(utc_month(F.min("first_use_date")), first_month).alias(
                "month_start"
            )
        )
    )
    counts = (
        predictions.select("nwo", F.col("predicted_naics").alias("code"))
        .join(repo_rows.public(repos), "nwo")
        .join(adopters, "nwo", "left")
        .groupBy("code", "month_start")
        .count()
        .withColumn("population", group_total("count", "code"))
    )
    return (
        zero_fill(
            counts,
            ["code", "population"],
            "month_start",
            month_range(first_month, last_month),
            ["count"],
        )
        .withColumns(
            {
                "month": format_month("month_start"),
                "adopters": running_total("count", "month_start", "code"),
            }
        )
        .selectExpr(
            "code",
            "month",
            "population",
            "adopters",
            "adopters / population as penetration",
        )
    )


def estimate_adoption_by_repo_age(
    first_use: DataFrame, repos: DataFrame, predictions: DataFrame, period: Period
) -> DataFrame:
    """Estimate Kaplan-Meier curves per sector: the share of public repositories that adopted any agent by each age.

    Only repositories created in the period are included. Those with no first use by the end of the
    period are right-censored, so recently created repositories don't bias the estimate downwards.
    """
    observed_first_use = first_use.filter(~period.is_past("first_use_date"))
    adopters = observed_first_use.groupBy("nwo").agg(
        F.min("first_use_date").alias("since")
    )
    observed_until = F.coalesce(utc_month("since"), F.lit(period.last_month))
    exit_age = F.greatest(
        calendar_months_between(utc_month("created_at"), observed_until), F.lit(0)
    )
    exit_counts = (
        repo_rows.public(repos, "created_at")
        .filter(period.contains("created_at"))
        .join(predictions.select("nwo", F.col("predicted_naics").alias("code")), "nwo")
        .join(adopters, "nwo", "left")
        .groupBy("code", exit_age.alias("age_months"))
        .agg(F.count("*").alias("leaving"), F.count("since").alias("adopted"))
    )
    sector_window = Window.partitionBy("code")
    ages = F.sequence(F.lit(0), F.max("age_months").over(sector_window))
    survival_probability = F.product(F.expr("1 - adopted / at_risk")).over(
        sector_window.orderBy("age_months")
    )
    return (
        zero_fill(exit_counts, ["code"], "age_months", ages, ["leaving", "adopted"])
        .withColumn(
            "at_risk",
            F.sum("leaving").over(sector_window.orderBy(F.desc("age_months"))),
        )
        .select(
            "code",
            "age_months",
            "at_risk",
            "adopted",
            (1 - survival_probability).alias("adopted_share"),
        )
    )
