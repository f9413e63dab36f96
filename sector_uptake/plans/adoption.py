"""Jobs that build the adoption table and its aggregates by month and industry.

An adoption is a first use joined to a prediction on agent and repository; see
``operators.adoptions``. Industry codes are counted as they appear in the input, without cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sector_uptake.operators import reports, series
from sector_uptake.operators.adoptions import adoption_rows, coverage, monthly_counts
from sector_uptake.sources.inputs import Folders, Inputs
from sector_uptake.sources.outputs import OutputDir, Outputs


def adoptions(
    spark: SparkSession, input_dir: Folders, output_dir: OutputDir = None
) -> DataFrame:
    """Write the row-level join of first uses and predictions, partitioned by agent.

    The reports only need aggregate counts. This table is for tracing a reported figure back to
    individual repositories.
    """
    data = Inputs(spark, input_dir)
    adoptions_df = adoption_rows(data.first_use, data.predictions)
    return Outputs(spark, output_dir).write_table("adoptions", adoptions_df, ["agent"])


def join_coverage(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Reconcile row counts to show what the adoption join drops or duplicates.

    A first use without a prediction is silently dropped from every report, so check this after each
    data delivery.
    """
    data = Inputs(spark, input_dir)
    return coverage(data.first_use, data.predictions)


def cumulative_by_industry(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Build the study's main time series: new and cumulative adopters by agent, industry and month.

    Each of an agent's codes has a row for every month in which the agent has any adoption, so
    cumulative totals carry forward through months in which the code has none.
    """
    data = Inputs(spark, input_dir)
    return series.build_cumulative_series(
        monthly_counts(data.first_use, data.predictions)
    )


def month_industry_pivot(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Pivot new adopter counts to one row per agent and month and one column per sector."""
    data = Inputs(spark, input_dir)
    return reports.pivot_month_by_sector(
        monthly_counts(data.first_use, data.predictions), sorted(data.sectors)
    )


def industry_totals(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Count adoptions per agent and industry, with subtotals for each and a grand total."""
    data = Inputs(spark, input_dir)
    return reports.totals_with_subtotals(
        monthly_counts(data.first_use, data.predictions)
    )


def top_industries(
    spark: SparkSession, input_dir: Folders, *, top: int = 5
) -> DataFrame:
    """Return each agent's top industries by adoption count, with the agent's total for comparison.

    As in the charts, adoptions without a date or an industry code are excluded.
    """
    data = Inputs(spark, input_dir)
    return reports.get_largest_industries(
        monthly_counts(data.first_use, data.predictions), data.sector_codes, top
    )


def recent_months(
    spark: SparkSession, input_dir: Folders, *, months: int = 12
) -> DataFrame:
    """Return the most recent months of each agent's adoption series.

    Months without adoptions are skipped, and the running total still starts at the agent's first
    month.
    """
    data = Inputs(spark, input_dir)
    return reports.get_latest_months(
        reports.monthly_adoption(monthly_counts(data.first_use, data.predictions)),
        months,
    )
