"""Sensitivity analysis of the industry metrics under alternative counting methods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sector_uptake.functions.codes import (
    THRESHOLDS_PCT,
    strictest_threshold,
    without_nan,
)
from sector_uptake.functions.dates import format_month, utc_month
from sector_uptake.functions.literals import literal_array
from sector_uptake.operators.adoptions import count_by_industry, count_by_repo
from sector_uptake.operators.first_use import earliest
from sector_uptake.operators.groups import rank_by, share_of_group, sum_if
from sector_uptake.operators.predictions import select_best_per_repo


def build_high_confidence_breakdown(
    first_use: DataFrame, predictions: DataFrame, threshold: float
) -> DataFrame:
    """Build the industry breakdown for confidence strictly above ``threshold``, alongside the unfiltered counts."""
    return (
        count_by_industry(
            first_use, predictions, confident=without_nan("confidence") > threshold
        )
        .groupBy("agent", "code")
        .agg(
            sum_if(F.col("confident"), "repo_count").alias("repo_count"),
            F.sum("repo_count").alias("all_count"),
        )
        .filter("repo_count > 0")
        .withColumns(
            {
                "rank": rank_by("repo_count", "agent"),
                "share_pct": share_of_group("repo_count", "agent") * 100,
            }
        )
        .select("agent", "code", "rank", "repo_count", "all_count", "share_pct")
    )


def rank_by_threshold(
    first_use: DataFrame,
    predictions: DataFrame,
    thresholds_pct: Sequence[int] = THRESHOLDS_PCT,
) -> DataFrame:
    """Return each industry's count, share and rank per confidence threshold, with its unfiltered ``base_rank``."""
    binned_counts = count_by_industry(
        first_use, predictions, passes=strictest_threshold("confidence", thresholds_pct)
    )
    threshold_aggs = [
        F.struct(
            F.lit(pct).alias("threshold_pct"),
            sum_if(F.col("passes") >= pct, "repo_count").alias("repo_count"),
        )
        for pct in thresholds_pct
    ]
    return (
        binned_counts.groupBy("agent", "code")
        .agg(
            F.sum("repo_count").alias("unfiltered"),
            F.array(*threshold_aggs).alias("passing"),
        )
        .withColumn("base_rank", rank_by("unfiltered", "agent"))
        .select("agent", "code", "base_rank", F.inline("passing"))
        .filter("repo_count > 0")
        .select(
            "agent",
            "threshold_pct",
            "code",
            "repo_count",
            (share_of_group("repo_count", "agent", "threshold_pct") * 100).alias(
                "share_pct"
            ),
            rank_by("repo_count", "agent", "threshold_pct").alias("rank"),
            "base_rank",
        )
    )


def compare_model_counts(
    first_use: DataFrame, predictions: DataFrame, rescored: DataFrame
) -> DataFrame:
    """Count adoptions per agent and code under the original and ``rescored`` predictions, and those unchanged."""
    transitions = (
        count_by_repo(first_use, predictions)
        .join(rescored.select("nwo", F.col("predicted_naics").alias("new_code")), "nwo")
        .groupBy("agent", "code", "new_code")
        .agg(F.sum("repo_count").alias("repo_count"))
    )
    unpivoted = transitions.selectExpr(
        "agent",
        "repo_count",
        "code = new_code as stays",
        "stack(2, code, true, new_code, false) as (end, is_old)",
    )
    return unpivoted.groupBy("agent", F.col("end").alias("code")).agg(
        sum_if(F.col("is_old"), "repo_count").alias("old_count"),
        sum_if(~F.col("is_old"), "repo_count").alias("new_count"),
        sum_if(F.col("is_old") & F.col("stays"), "repo_count").alias("unchanged"),
    )


def compute_expected_counts(
    first_use: DataFrame, predictions: DataFrame, sectors: Sequence[str]
) -> DataFrame:
    """Compute expected monthly adoptions per sector by summing probabilities, alongside the top-1 counts."""
    code = F.get(literal_array(sectors), "place")
    return (
        earliest(first_use)
        .select("agent", "nwo", utc_month("first_use_date").alias("month_start"))
        .join(predictions.select("nwo", "predicted_naics", "probabilities"), "nwo")
        .select(
            "agent",
            "month_start",
            "predicted_naics",
            F.posexplode_outer("probabilities").alias("place", "chance"),
        )
        .groupBy("agent", "month_start", "place")
        .agg(
            F.sum("chance").alias("expected_repos"),
            F.count_if(code == F.col("predicted_naics")).alias("top_repos"),
        )
        .select(
            "agent",
            format_month("month_start").alias("month"),
            code.alias("code"),
            "expected_repos",
            "top_repos",
        )
    )


def compute_usage_weighted_shares(
    detections: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Compute each industry's share of an agent's repositories and of the agent's detections."""
    return (
        detections.groupBy("agent", "nwo")
        .count()
        .join(select_best_per_repo(predictions), "nwo")
        .groupBy("agent", F.col("predicted_naics").alias("code"))
        .agg(F.count("*").alias("repo_count"), F.sum("count").alias("detections"))
        .withColumns(
            {
                "repo_share": share_of_group("repo_count", "agent"),
                "detection_share": share_of_group("detections", "agent"),
            }
        )
    )
