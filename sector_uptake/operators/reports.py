"""Summary tables. The adoption reports are built from the small ``adoptions.monthly_counts`` aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sector_uptake.functions import formats
from sector_uptake.functions.dates import format_month
from sector_uptake.operators.groups import (
    group_total,
    top_code,
    rank_by,
    running_total,
    share_of_group,
    top_per_group,
)
from sector_uptake.operators.joins import broadcast_if_small
from sector_uptake.operators.taxonomy import join_taxonomy
from sector_uptake.sources.frames import append_row

DATED_AND_CODED = "month_start is not null and code is not null"


def sum_by_industry(counts: DataFrame) -> DataFrame:
    """Sum adoptions per agent and non-null code across all months."""
    return (
        counts.filter("code is not null")
        .groupBy("agent", "code")
        .agg(F.sum("repo_count").alias("repo_count"))
    )


def industry_breakdown(counts: DataFrame, sector_codes: DataFrame) -> DataFrame:
    """Return each industry's rank, label, count and share of an agent's adoptions, excluding null codes."""
    share_pct = share_of_group("repo_count", "agent") * 100
    return join_taxonomy(sum_by_industry(counts), sector_codes, "report_label").select(
        "agent",
        "code",
        rank_by("repo_count", "agent").alias("rank"),
        F.coalesce("report_label", F.lit(formats.UNKNOWN_LABEL)).alias("industry"),
        "repo_count",
        share_pct.alias("share_pct"),
        formats.percent_text(share_pct).alias("percentage"),
    )


def monthly_adoption(counts: DataFrame) -> DataFrame:
    """Return new and cumulative adoptions per agent and month, omitting undated adoptions and empty months."""
    return (
        counts.filter("month_start is not null")
        .groupBy("agent", "month_start")
        .agg(F.sum("repo_count").alias("new_repos"))
        .select(
            "agent",
            format_month("month_start").alias("month"),
            "new_repos",
            running_total("new_repos", "month_start", "agent").alias(
                "cumulative_repos"
            ),
        )
    )


def get_latest_months(monthly: DataFrame, num_months: int) -> DataFrame:
    """Return each agent's latest ``num_months`` monthly rows; ``recency`` is 1 for the most recent."""
    latest = top_per_group(
        monthly, ["agent"], [F.desc("month")], num_months
    ).withColumnRenamed("rank", "recency")
    return latest.select("agent", "month", "recency", "new_repos", "cumulative_repos")


def count_input_rows(first_use: DataFrame, predictions: DataFrame) -> DataFrame:
    """Count ``first_use_rows`` and ``prediction_rows`` for every agent in either table."""
    combined = first_use.selectExpr("agent", "true as is_use").union(
        predictions.selectExpr("agent", "false")
    )
    return combined.groupBy("agent").agg(
        F.expr("count_if(not is_use) as prediction_rows"),
        F.expr("count_if(is_use) as first_use_rows"),
    )


def overview(
    counts: DataFrame,
    input_counts: DataFrame,
    agents: DataFrame,
    sector_codes: DataFrame,
) -> DataFrame:
    """Summarize row counts, date range and top industry per listed agent, omitting agents with no dates or no codes."""
    per_code = counts.groupBy("agent", "code").agg(
        F.sum("repo_count").alias("repo_count"),
        F.min("month_start").alias("first"),
        F.max("month_start").alias("last"),
    )
    classified_count = F.when(F.col("code").isNotNull(), F.col("repo_count"))
    per_agent = per_code.groupBy("agent").agg(
        F.sum("repo_count").alias("merged_rows"),
        formats.format_month_range(F.min("first"), F.max("last")).alias("date_range"),
        top_code("repo_count").alias("code"),
        formats.percent_text(
            F.max(classified_count) / F.sum(classified_count) * 100
        ).alias("top_industry_pct"),
    )
    label = F.coalesce("report_label", F.lit(formats.UNKNOWN_LABEL))
    return (
        join_taxonomy(
            per_agent.dropna(subset=["date_range", "code"]),
            sector_codes,
            "report_label",
        )
        .join(input_counts, "agent")
        .join(broadcast_if_small(agents), "agent")
        .select(
            "agent",
            "display_name",
            "prediction_rows",
            "first_use_rows",
            "merged_rows",
            "date_range",
            formats.format_industry_headline("code", label).alias("top_industry"),
            "top_industry_pct",
        )
    )


def totals_with_subtotals(counts: DataFrame) -> DataFrame:
    """Sum dated, classified adoptions per agent and code, per agent, per code and overall (present even if 0)."""
    levels = counts.filter(DATED_AND_CODED).selectExpr(
        "stack(4, 'agent_code', agent, code, 'agent', agent, null, 'code', null, code, 'total', null, null)"
        " as (level, agent, code)",
        "repo_count",
    )
    return (
        append_row(levels, "total", None, None, 0)
        .groupBy("level", "agent", "code")
        .agg(F.sum("repo_count").alias("repo_count"))
        .fillna(formats.ALL)
    )


def get_largest_industries(
    counts: DataFrame, sector_codes: DataFrame, limit: int
) -> DataFrame:
    """Return each agent's top ``limit`` industries by dated adoptions, with its total across all industries."""
    ranked = sum_by_industry(counts.filter(DATED_AND_CODED)).withColumns(
        {
            "rank": rank_by("repo_count", "agent"),
            "agent_total": group_total("repo_count", "agent"),
        }
    )
    label = F.coalesce("chart_label", F.lit(formats.UNKNOWN_LABEL)).alias("label")
    top_industries = join_taxonomy(
        ranked.filter(F.col("rank") <= limit), sector_codes, "chart_label"
    )
    return top_industries.select(
        "agent", "rank", "code", label, "repo_count", "agent_total"
    )


def pivot_month_by_sector(counts: DataFrame, sectors: Sequence[str]) -> DataFrame:
    """Pivot new adoptions per agent and month into one column per sector, plus ``unlisted`` for all other codes."""
    pivot_key = F.when(F.col("code").isin(list(sectors)), F.col("code")).otherwise(
        "unlisted"
    )
    return (
        counts.filter(DATED_AND_CODED)
        .withColumn("code", pivot_key)
        .groupBy("agent", format_month("month_start").alias("month"))
        .pivot("code", [*sectors, "unlisted"])
        .sum("repo_count")
        .toDF(
            "agent",
            "month",
            *[f"s_{sector.replace('-', '_')}" for sector in sectors],
            "unlisted",
        )
        .fillna(0)
    )
