"""Resumable end-to-end pipeline for the study."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_uptake.functions.dates import STUDY_PERIOD, Period, utc_day
from sector_uptake.operators import first_use, predictions, series
from sector_uptake.operators.adoptions import monthly_counts
from sector_uptake.operators.matching import match_rules
from sector_uptake.plans import publishing, reports
from sector_uptake.session import materialize, run_concurrently
from sector_uptake.sources import files, schemas
from sector_uptake.sources.frames import as_struct, union_all
from sector_uptake.sources.inputs import Folders, Inputs
from sector_uptake.sources.outputs import OutputDir, Outputs
from sector_uptake.sources.stages import Stages

INPUT_TABLES = (
    schemas.COMMITS,
    schemas.PULLS,
    schemas.DETECTION_RULES,
    schemas.REPOS,
    schemas.SECTOR_SCORES,
    schemas.SECTOR_CODES,
    schemas.AGENTS,
)
SERIES_SCHEMA = (
    "agent string, month string, code string, new_repos bigint, cumulative_repos bigint"
)


def full_study_run(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: OutputDir = None,
    *,
    start: date = STUDY_PERIOD.start,
    end: date = STUDY_PERIOD.end,
) -> DataFrame:
    """Build all reports from crawled events and raw model scores, and return the cumulative series.

    Outputs are written under ``snapshot=<date of the latest crawl>``. Each stage reads the previous
    stage's output, so an interrupted run resumes at the first incomplete stage.
    ``detections`` has one row per fetched record and matching rule, so each date can be traced to its source.
    """
    raw_inputs = Inputs(spark, input_dir)
    period = Period(start, end)
    matches_df = match_rules(raw_inputs.events, raw_inputs.rules)
    scored_df = predictions.predict_from_scores(
        raw_inputs.sector_scores, raw_inputs.sectors
    )
    fingerprint = raw_inputs.fingerprint(INPUT_TABLES, period)
    outputs = _resolve_snapshot(Outputs(spark, output_dir), raw_inputs, fingerprint)
    stages = Stages(outputs, "study", fingerprint)
    staged_inputs = Inputs(spark, [outputs.folder, *raw_inputs.folders])

    def write_first_use() -> None:
        first_use_df = first_use.derive_from_matches_in_scope(
            outputs.read_table("detections", matches_df.schema),
            raw_inputs.repos,
            period,
        )
        outputs.write_table(schemas.FIRST_USE.name, first_use_df, ["agent"])

    def write_predictions() -> None:
        predictions_df = staged_inputs.first_use.join(scored_df, "nwo").select(
            "agent", "nwo", "predicted_naics", "confidence"
        )
        outputs.write_table(schemas.PREDICTIONS.name, predictions_df, ["agent"])

    def write_confidence_stats() -> None:
        reports.write_confidence_reports(
            outputs, staged_inputs.of_listed_agents(staged_inputs.predictions)
        )

    stages.run("detections", lambda: outputs.write_table("detections", matches_df))
    stages.run("first_use", write_first_use)
    stages.run("predictions", write_predictions)
    run_concurrently(
        spark,
        lambda: stages.run("confidence", write_confidence_stats),
        lambda: stages.run("reports", lambda: _publish(outputs, staged_inputs)),
    )
    return outputs.read_table("series", as_struct(SERIES_SCHEMA))


def _resolve_snapshot(
    outputs: Outputs, raw_inputs: Inputs, fingerprint: str
) -> Outputs:
    """Return an ``Outputs`` rooted at the snapshot directory for these inputs.

    Finding the snapshot date requires a scan, so it is cached in a marker for resumed runs.
    """
    marker_dir = outputs.path(f"_snapshot_dates/{fingerprint}")
    if not files.list_names(outputs.spark, marker_dir):
        crawl_times_df = union_all(
            df.select("collected_at")
            for df in (raw_inputs.commits, raw_inputs.pulls, raw_inputs.repos)
        )
        latest_date = crawl_times_df.agg(utc_day(F.max("collected_at"))).first()[0]
        files.create_marker(
            outputs.spark,
            files.join(marker_dir, latest_date.isoformat() if latest_date else "empty"),
        )
    return Outputs(
        outputs.spark,
        outputs.path(f"snapshot={files.list_names(outputs.spark, marker_dir)[0]}"),
    )


def _publish(outputs: Outputs, inputs: Inputs) -> None:
    """Write the series for all agents and the reports for listed agents, aggregating adoptions only once."""
    monthly_df = monthly_counts(inputs.first_use, inputs.predictions)
    sector_codes_df = inputs.sector_codes
    counts_df, input_counts_df = run_concurrently(
        outputs.spark,
        lambda: materialize(monthly_df),
        lambda: reports.count_listed_input_rows(inputs),
    )
    listed_counts_df = inputs.of_listed_agents(counts_df)
    run_concurrently(
        outputs.spark,
        lambda: outputs.write_table(
            "series", series.build_cumulative_series(counts_df).drop("rank")
        ),
        lambda: reports.write_adoption_reports(
            outputs, inputs, listed_counts_df, input_counts_df
        ),
        lambda: publishing.write_charts(outputs, listed_counts_df, sector_codes_df),
        lambda: publishing.export_series(
            outputs, listed_counts_df, sector_codes_df, inputs.agent_names
        ),
    )
