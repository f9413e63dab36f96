"""Adoption time series by industry: long-format series, chart layers and dashboard documents.

The inputs are aggregated counts, so each agent has at most one row per month and code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sector_uptake.functions import formats
from sector_uptake.functions.dates import format_month
from sector_uptake.operators.groups import group_total, running_total, zero_fill
from sector_uptake.operators.reports import DATED_AND_CODED
from sector_uptake.operators.taxonomy import join_taxonomy


def build_ranked_grid(counts: DataFrame) -> DataFrame:
    """Build a zero-filled grid of ``new_repos`` over each agent's observed months and codes, with the code's ``rank``.

    Months in which the agent has no adoptions are omitted.
    """
    # Repartition by agent once so that the zero fill and all later windows reuse the same shuffle.
    monthly_counts = (
        counts.filter(DATED_AND_CODED)
        .withColumnRenamed("repo_count", "new_repos")
        .repartition("agent")
    )
    agent_window = Window.partitionBy("agent")
    ranked = monthly_counts.withColumn(
        "_total", group_total("new_repos", "agent", "code")
    ).withColumn(
        "rank", F.dense_rank().over(agent_window.orderBy(F.desc("_total"), "code"))
    )
    observed_months = F.collect_set("month_start").over(agent_window)
    return zero_fill(
        ranked, ["agent", "code", "rank"], "month_start", observed_months, ["new_repos"]
    )


def build_cumulative_series(counts: DataFrame) -> DataFrame:
    """Build the ranked grid with each industry's running total, carried forward through its empty months."""
    return build_ranked_grid(counts).select(
        "agent",
        format_month("month_start").alias("month"),
        "code",
        "new_repos",
        running_total("new_repos", "month_start", "agent", "code").alias(
            "cumulative_repos"
        ),
        "rank",
    )


def build_chart_layers(
    counts: DataFrame, sector_codes: DataFrame, top_n: int
) -> DataFrame:
    """Return monthly new repositories for the ``top_n`` industries, grouping any others into a final layer."""
    layers = (
        build_ranked_grid(counts)
        .withColumn("code", F.when(F.col("rank") <= top_n, F.col("code")))
        .groupBy(
            "agent",
            "month_start",
            F.least("rank", F.lit(top_n + 1)).alias("rank"),
            "code",
        )
        .agg(F.sum("new_repos").alias("new_repos"))
    )
    label = F.coalesce(
        formats.format_legend_label("code", "chart_label"), F.lit(formats.OTHER_LABEL)
    ).alias("label")
    return join_taxonomy(layers, sector_codes, "chart_label").select(
        "agent", "month_start", "rank", label, "new_repos"
    )


def to_documents(counts: DataFrame, sector_codes: DataFrame) -> DataFrame:
    """Build one nested row per agent with its ``months``, ``industries`` in rank order, and ``total_repos``."""
    industry_series = (
        build_cumulative_series(counts)
        .groupBy("agent", "code", "rank")
        .agg(
            _collect_sorted("month", "new_repos", "cumulative_repos").alias("points"),
            F.sum("new_repos").alias("total"),
        )
    )
    industry = F.struct(
        "code",
        formats.format_legend_label("code", "short_label").alias("name"),
        F.coalesce("color", F.lit(formats.DEFAULT_COLOR)).alias("color"),
        F.col("points.cumulative_repos").alias("values"),
        F.col("points.new_repos").alias("monthly"),
    )
    return (
        join_taxonomy(industry_series, sector_codes, "short_label", "color")
        .groupBy("agent")
        .agg(
            F.first("points.month").alias("months"),
            _collect_sorted("rank", industry.alias("industry"))["industry"].alias(
                "industries"
            ),
            F.sum("total").alias("total_repos"),
        )
    )


def _collect_sorted(*fields: Column | str) -> Column:
    # collect_list doesn't guarantee order, but consumers access the elements by position.
    return F.sort_array(F.collect_list(F.struct(*fields)))


def explode_industries(documents: DataFrame) -> DataFrame:
    """Return one row per document and industry, ranked by the industry's position in the document."""
    return documents.select(
        "*", F.posexplode("industries").alias("place", "industry")
    ).selectExpr(
        "agent",
        "industry.code",
        "place + 1 as rank",
        "industry.name",
        "industry.color",
        "months",
        "industry.monthly",
        "industry.values as cumulative",
        "total_repos",
    )


def explode_industry_months(documents: DataFrame) -> DataFrame:
    """Return one row per document, month and industry."""
    points = F.inline(F.arrays_zip("months", "monthly", "cumulative")).alias(
        "month", "new_repos", "cumulative_repos"
    )
    exploded = explode_industries(documents).select(
        "agent", "code", "total_repos", points
    )
    return exploded.select(
        "agent", "month", "code", "new_repos", "cumulative_repos", "total_repos"
    )


def truncate_at_month(documents: DataFrame, month: str) -> DataFrame:
    """Flatten the documents to long format, up to and including ``month`` (``YYYY-MM``)."""
    return (
        explode_industries(documents)
        .select(
            "agent",
            "code",
            "cumulative",
            F.posexplode("months").alias("month_index", "month"),
        )
        .filter(F.col("month") <= month)
        .selectExpr(
            "agent",
            "code",
            "month",
            "month_index",
            "cumulative[month_index] as cumulative_repos",
        )
    )


def compute_headline_metrics(documents: DataFrame) -> DataFrame:
    """Compute the summary metrics shown above each agent's dashboard chart."""
    sort_keys = F.transform(
        "industries",
        lambda industry: F.struct(
            -F.try_element_at(industry["values"], F.lit(-1)),
            industry["code"].alias("code"),
        ),
    )
    return documents.select(
        "agent",
        "total_repos",
        formats.compact_count(F.col("total_repos")).alias("total_text"),
        F.size("months").cast("long").alias("month_count"),
        F.size("industries").cast("long").alias("sector_count"),
        F.array_min(sort_keys)["code"].alias("top_code"),
    )
