"""Jobs that export data for the charts and web dashboard and compute the dashboard's derived metrics."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_uptake.functions.formats import format_month_range
from sector_uptake.operators import reports, series, stand_ins
from sector_uptake.operators.adoptions import monthly_counts
from sector_uptake.plans.reports import count_listed_agents
from sector_uptake.session import materialize, run_concurrently
from sector_uptake.sources import documents, files, schemas
from sector_uptake.sources.frames import collect_settings_rows
from sector_uptake.sources.inputs import Folders, Inputs
from sector_uptake.sources.outputs import OutputDir, Outputs

logger = logging.getLogger(__name__)

CHARTED_INDUSTRIES = 10
LOGGED_INDUSTRIES = 5


def adoption_chart_job(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: OutputDir = None,
    *,
    top: int = CHARTED_INDUSTRIES,
    confidence_above: float | None = None,
) -> DataFrame:
    """Write each listed agent's stacked-area chart data: its ``top`` industries, with the rest grouped as Other."""
    data = Inputs(spark, input_dir)
    counts, _ = count_listed_agents(data, confidence_above)
    return write_charts(Outputs(spark, output_dir), counts, data.sector_codes, top)


def web_series_export(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: OutputDir = None,
    *,
    confidence_above: float | None = None,
) -> DataFrame:
    """Write a JSON document of cumulative adoption for each listed agent, then read back and return the contents."""
    data = Inputs(spark, input_dir)
    counts, _ = count_listed_agents(data, confidence_above)
    return series.explode_industries(
        export_series(
            Outputs(spark, output_dir), counts, data.sector_codes, data.agent_names
        )
    )


def dashboard_headline(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: OutputDir = None,
    *,
    documents_dir: str | None = None,
) -> DataFrame:
    """Compute the dashboard's headline metrics from published series documents or a fresh export."""
    return series.compute_headline_metrics(
        _load_or_export_documents(spark, input_dir, output_dir, documents_dir)
    )


def series_as_of(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: OutputDir = None,
    *,
    month: str = "2025-09",
    documents_dir: str | None = None,
) -> DataFrame:
    """Return the series as of ``month``, matching what the dashboard's slider shows for that month.

    Reads the documents in ``documents_dir`` if given, and otherwise exports new ones. Industries that start
    after ``month`` are included with zero counts.
    """
    return series.truncate_at_month(
        _load_or_export_documents(spark, input_dir, output_dir, documents_dir), month
    )


def deliveries_from_series(
    spark: SparkSession, input_dir: Folders, output_dir: OutputDir = None
) -> DataFrame:
    """Generate synthetic first uses and predictions from ``web/`` documents to rerun reports without the source data.

    Documents with inconsistent counts are reported and skipped. As a round-trip check, the generated tables are
    re-exported to ``round_trip/web/`` and any differences from the source documents are logged.
    """
    data = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    folders = [files.join(folder, documents.FOLDER) for folder in data.folders]
    documents_dir = next(
        (folder for folder in folders if files.exists(spark, folder)), folders[0]
    )
    listed_agents = data.agent_names if data.find(schemas.AGENTS) else ()
    source_docs = materialize(
        documents.read_documents(spark, documents_dir, listed_agents, check_sums=True)
    )
    synthetic_repos = stand_ins.generate_synthetic_repos(source_docs)
    first_use, predictions = run_concurrently(
        spark,
        lambda: outputs.write_table(
            schemas.FIRST_USE.name, synthetic_repos.drop("predicted_naics"), ["agent"]
        ),
        lambda: outputs.write_table(
            schemas.PREDICTIONS.name, synthetic_repos.drop("first_use_date"), ["agent"]
        ),
    )
    counts = materialize(monthly_counts(first_use, predictions))
    exported_docs = export_series(
        Outputs(spark, outputs.path("round_trip")), counts, data.sector_codes
    )
    for agent, fields in sorted(
        collect_settings_rows(
            stand_ins.diff_documents(source_docs, exported_docs), "agents"
        )
    ):
        logger.warning(
            "The document of %s differs after the round trip in: %s",
            agent,
            ", ".join(fields),
        )
    return synthetic_repos


def write_charts(
    outputs: Outputs,
    counts: DataFrame,
    sector_codes: DataFrame,
    top: int = CHARTED_INDUSTRIES,
) -> DataFrame:
    """Write and return the chart tables built from adoption counts, logging a summary for each agent."""
    summaries = (
        counts.filter(reports.DATED_AND_CODED)
        .groupBy("agent")
        .agg(
            format_month_range(F.min("month_start"), F.max("month_start")),
            F.sum("repo_count"),
        )
    )
    top_industries = (
        reports.get_largest_industries(counts, sector_codes, LOGGED_INDUSTRIES)
        .groupBy("agent")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("rank", "code", "label", "repo_count"))
            )
        )
    )
    layers, summary_rows, top_industries_by_agent = run_concurrently(
        outputs.spark,
        lambda: outputs.write_table(
            "charts", series.build_chart_layers(counts, sector_codes, top), ["agent"]
        ),
        lambda: collect_settings_rows(summaries, "agents"),
        lambda: dict(collect_settings_rows(top_industries, "agents")),
    )
    for agent, month_range, total in sorted(summary_rows):
        industry_text = ", ".join(
            f"{row.code} ({row.label}) {row.repo_count}"
            for row in top_industries_by_agent[agent]
        )
        logger.info(
            "%s: %d repositories, %s; largest industries: %s",
            agent,
            total,
            month_range,
            industry_text,
        )
    return layers


def export_series(
    outputs: Outputs,
    counts: DataFrame,
    sector_codes: DataFrame,
    listed_agents: Sequence[str] = (),
) -> DataFrame:
    """Write the series documents from adoption counts, then read them back and return them."""
    agents_with_adoptions = (
        counts.filter(reports.DATED_AND_CODED).select("agent").distinct()
    )
    folder, agent_rows = run_concurrently(
        outputs.spark,
        lambda: documents.write_documents(
            outputs, series.to_documents(counts, sector_codes)
        ),
        lambda: collect_settings_rows(agents_with_adoptions, "agents"),
    )
    expected_agents = [row.agent for row in agent_rows]
    for agent in sorted(set(listed_agents) - set(expected_agents)):
        logger.warning("No adoptions for %s; it gets no series document", agent)
    return documents.read_documents(outputs.spark, folder, expected_agents)


def _load_or_export_documents(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: OutputDir,
    published: str | None,
) -> DataFrame:
    data = Inputs(spark, input_dir)
    if published:
        return documents.read_documents(
            spark, published, data.agent_names if data.find(schemas.AGENTS) else ()
        )
    counts = materialize(monthly_counts(data.first_use, data.predictions))
    return export_series(Outputs(spark, output_dir), counts, data.sector_codes)
