"""CSV report jobs: overview, industry breakdown, monthly adoption and confidence statistics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from sector_uptake.functions.codes import without_nan
from sector_uptake.operators import confidence, reports
from sector_uptake.operators.adoptions import count_by_industry, monthly_counts
from sector_uptake.session import materialize, run_concurrently
from sector_uptake.sources.frames import create_local_df, collect_settings_rows
from sector_uptake.sources.inputs import Folders, Inputs
from sector_uptake.sources.outputs import OutputDir, Outputs

logger = logging.getLogger(__name__)

# Map column names to the CSV headers that report consumers expect.
OVERVIEW_HEADERS = {
    "display_name": "Agent",
    "prediction_rows": "Repos with Predictions",
    "first_use_rows": "Repos with First Use",
    "merged_rows": "Merged Repos",
    "date_range": "Date Range",
    "top_industry": "Top Industry",
    "top_industry_pct": "Top Industry %",
}
BREAKDOWN_HEADERS = {
    "code": "NAICS Code",
    "industry": "Industry",
    "repo_count": "Repo Count",
    "percentage": "Percentage",
}
MONTHLY_HEADERS = {
    "month": "month",
    "new_repos": "new_repos",
    "cumulative_repos": "cumulative_repos",
}
CONFIDENCE_HEADERS = {
    "mean_confidence": "Mean Confidence",
    "median_confidence": "Median Confidence",
    "std_confidence": "Std Confidence",
    "min_confidence": "Min Confidence",
    "max_confidence": "Max Confidence",
    "above_90": "Repos > 0.9 conf",
    "above_80": "Repos > 0.8 conf",
    "above_70": "Repos > 0.7 conf",
}


def summary_reports_job(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: OutputDir = None,
    *,
    confidence_above: float | None = None,
) -> DataFrame:
    """Write all CSV reports, aggregating adoptions only once, and return the overview.

    Only listed agents are included. Agents with no first-use records or no predictions are logged and
    skipped, so late-arriving data doesn't block the others.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    predictions = inputs.of_listed_agents(inputs.predictions)
    overview_df, _ = run_concurrently(
        spark,
        lambda: write_adoption_reports(
            outputs, inputs, *count_listed_agents(inputs, confidence_above)
        ),
        lambda: write_confidence_reports(outputs, predictions),
    )
    return overview_df


def industry_breakdown_report(
    spark: SparkSession, input_dir: Folders, output_dir: OutputDir = None
) -> DataFrame:
    """Write a report for each agent that ranks industries by adopter count.

    Adoptions with a null date are included; those with a null code are not. Codes without a report
    label appear as Unknown.
    """
    inputs = Inputs(spark, input_dir)
    breakdown_df = materialize(
        reports.industry_breakdown(
            count_by_industry(inputs.first_use, inputs.predictions), inputs.sector_codes
        )
    )
    _write_breakdown(Outputs(spark, output_dir), breakdown_df)
    return breakdown_df


def monthly_adoption_report(
    spark: SparkSession, input_dir: Folders, output_dir: OutputDir = None
) -> DataFrame:
    """Write each agent's new and cumulative adopter counts by month.

    All adoptions with a date are included, even if the code is null. Months with no adoptions are omitted.
    """
    inputs = Inputs(spark, input_dir)
    monthly_df = materialize(
        reports.monthly_adoption(monthly_counts(inputs.first_use, inputs.predictions))
    )
    _write_monthly(Outputs(spark, output_dir), monthly_df)
    return monthly_df


def confidence_stats_report(
    spark: SparkSession, input_dir: Folders, output_dir: OutputDir = None
) -> DataFrame:
    """Write summary statistics of the sector model's confidence scores for each agent.

    All input scores are included, even for repositories with no first-use record. Agents with no
    scores are logged and skipped.
    """
    return write_confidence_reports(
        Outputs(spark, output_dir), Inputs(spark, input_dir).predictions
    )


def count_listed_agents(
    inputs: Inputs, confidence_above: float | None = None
) -> tuple[DataFrame, DataFrame]:
    """Compute the listed agents' monthly adoption counts and input row counts for reuse across outputs.

    Agents missing either input are logged. They have no adoptions, so they are absent from the monthly counts.
    If ``confidence_above`` is set, only predictions strictly above that threshold count toward adoptions.
    """
    first_use, predictions = inputs.of_listed_agents(
        inputs.first_use
    ), inputs.of_listed_agents(inputs.predictions)
    if confidence_above is not None:
        predictions = predictions.filter(without_nan("confidence") > confidence_above)
    counts_df, input_counts_df = run_concurrently(
        inputs.spark,
        lambda: materialize(monthly_counts(first_use, predictions)),
        lambda: count_listed_input_rows(inputs),
    )
    return counts_df, input_counts_df


def count_listed_input_rows(inputs: Inputs) -> DataFrame:
    """Count first-use and prediction rows per listed agent, and warn about agents missing either input."""
    input_counts_df = reports.count_input_rows(
        inputs.of_listed_agents(inputs.first_use),
        inputs.of_listed_agents(inputs.predictions),
    )
    count_rows = collect_settings_rows(input_counts_df, "agents")
    for source, column in (
        ("first uses", "first_use_rows"),
        ("predictions", "prediction_rows"),
    ):
        for agent in sorted(
            set(inputs.agent_names) - {row.agent for row in count_rows if row[column]}
        ):
            logger.warning("No %s for %s; skipped", source, agent)
    return create_local_df(inputs.spark, count_rows, input_counts_df.schema)


def write_adoption_reports(
    outputs: Outputs, inputs: Inputs, counts_df: DataFrame, input_counts_df: DataFrame
) -> DataFrame:
    """Write the overview, industry breakdown and monthly adoption reports, and return the overview."""
    overview_df = reports.overview(
        counts_df, input_counts_df, inputs.agents, inputs.sector_codes
    )
    run_concurrently(
        inputs.spark,
        lambda: outputs.write_report("overview", overview_df, OVERVIEW_HEADERS),
        lambda: _write_breakdown(
            outputs, reports.industry_breakdown(counts_df, inputs.sector_codes)
        ),
        lambda: _write_monthly(outputs, reports.monthly_adoption(counts_df)),
    )
    return overview_df


def _write_breakdown(outputs: Outputs, df: DataFrame) -> None:
    outputs.write_agent_reports("industry_breakdown", df, BREAKDOWN_HEADERS, ["rank"])


def _write_monthly(outputs: Outputs, df: DataFrame) -> None:
    outputs.write_agent_reports("monthly_adoption", df, MONTHLY_HEADERS, ["month"])


def write_confidence_reports(outputs: Outputs, predictions: DataFrame) -> DataFrame:
    """Write and return the confidence statistics, and warn about agents with no confidence scores."""

    def write_stats() -> DataFrame:
        stats_df = materialize(confidence.compute_exact_statistics(predictions))
        outputs.write_agent_reports("confidence_stats", stats_df, CONFIDENCE_HEADERS)
        return stats_df

    stats_df, agents_without_confidence = run_concurrently(
        outputs.spark,
        write_stats,
        lambda: collect_settings_rows(
            confidence.find_agents_without_confidence(predictions), "agents"
        ),
    )
    for row in agents_without_confidence:
        logger.warning("No confidences for %s; it gets no confidence report", row.agent)
    return stats_df
