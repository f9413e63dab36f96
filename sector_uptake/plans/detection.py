"""Jobs that detect agents in crawled commits and pull requests and derive each repository's first-use date."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sector_uptake.functions.dates import STUDY_PERIOD, Period
from sector_uptake.operators import detections, events, first_use
from sector_uptake.operators.matching import match_rules, with_matched_agents
from sector_uptake.session import materialize, run_concurrently
from sector_uptake.sources import schemas
from sector_uptake.sources.inputs import Folders, Inputs
from sector_uptake.sources.outputs import OutputDir, Outputs
from sector_uptake.sources.rules import COMMIT, PULL, get_first_use_rules

ATTRIBUTION_COLUMNS = ("agent", "nwo", "event_id", "ts", "signals", "sets_first_use")


def first_use_job(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: OutputDir = None,
    *,
    start: date = STUDY_PERIOD.start,
    end: date = STUDY_PERIOD.end,
) -> DataFrame:
    """Derive the first-use date per agent and public repository, and write the table that the reports read."""
    data = Inputs(spark, input_dir)
    matches = match_rules(data.events, get_first_use_rules(data.rules))
    first_use_df = first_use.derive_from_matches_in_scope(
        matches, data.repos, Period(start, end)
    )
    return Outputs(spark, output_dir).write_table(
        schemas.FIRST_USE.name, first_use_df, ["agent"]
    )


def collection_scope(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: OutputDir = None,
    *,
    start: date = STUDY_PERIOD.start,
    end: date = STUDY_PERIOD.end,
) -> DataFrame:
    """Filter crawled events to the study scope: public repositories, within the period.

    Writes the in-scope rows with all their columns. Returns counts of kept rows and of excluded rows
    by reason.
    """
    data = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    period = Period(start, end)
    outcomes = materialize(events.count_scope_outcomes(data.events, data.repos, period))

    def write_in_scope_events(kind: str, df: DataFrame) -> None:
        outputs.write_table(
            f"{kind}s_in_scope", events.filter_in_scope(df, kind, outcomes, period)
        )

    run_concurrently(
        spark,
        *[partial(write_in_scope_events, kind, df) for kind, df in data.events.items()],
    )
    return events.summarize_scope(outcomes)


def detect_commits(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """List the commits that contain an agent's signature, with the signals that matched.

    A commit that matches two agents has a row for each. No period or repository visibility filter is applied.
    """
    data = Inputs(spark, input_dir)
    commit_detections = detections.describe_detections(
        match_rules({COMMIT: data.commits}, data.rules), data.rules
    )
    return commit_detections.select(*ATTRIBUTION_COLUMNS)


def detect_pull_requests(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Attribute pull requests to agents, and flag whether the signature is still present in the latest version."""
    data = Inputs(spark, input_dir)
    pull_detections = detections.describe_detections(
        match_rules({PULL: data.pulls}, data.rules), data.rules
    )
    return detections.with_still_present(pull_detections, data.pulls).select(
        *ATTRIBUTION_COLUMNS, "still_present"
    )


def adopting_repos(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """List the public repositories in which any agent was detected, with their current metadata.

    All matches are included, even those without a timestamp or from rules that don't set a first use.
    """
    data = Inputs(spark, input_dir)
    return detections.public_adopters(
        match_rules(data.events, data.rules), data.rules, data.repos
    )


def detection_volume(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Count the detected commits, pull requests and repositories per agent.

    The ``(all)`` row is deduplicated across agents, so it can be less than the sum of the per-agent
    rows.
    """
    data = Inputs(spark, input_dir)
    return detections.volume(match_rules(data.events, data.rules), data.rules)


def approx_unique_repos(
    spark: SparkSession, input_dir: Folders, output_dir: OutputDir = None
) -> DataFrame:
    """Estimate monthly and cumulative distinct active repositories, and write the sketches for reuse."""
    data = Inputs(spark, input_dir)
    sketches = detections.repo_sketches(match_rules(data.events, data.rules))
    return detections.unique_repos(
        Outputs(spark, output_dir).write_table("repo_sketches", sketches)
    )


def approx_heavy_repos(
    spark: SparkSession, input_dir: Folders, *, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: repositories that each account for at least ``share`` of an agent's matching commit rows.

    A single automated repository can skew any commit-based metric. Using a sketch avoids an exact
    count per repository.
    """
    data = Inputs(spark, input_dir)
    return detections.heavy_repos(
        with_matched_agents(data.commits, COMMIT, data.rules), share
    )
