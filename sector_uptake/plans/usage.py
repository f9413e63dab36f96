"""Agent usage jobs: intensity, retention, commit activity and fork-adjusted adoption."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sector_uptake.functions.dates import STUDY_PERIOD, Period
from sector_uptake.operators import first_use, forks, usage
from sector_uptake.operators.matching import match_rules
from sector_uptake.sources.inputs import Folders, Inputs
from sector_uptake.sources.rules import COMMIT, get_first_use_rules


def usage_intensity(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Compute post-adoption usage intensity for each agent and repository.

    ``agent_share`` is the agent's fraction of the repository's commits, starting at the agent's first commit.
    """
    inputs = Inputs(spark, input_dir)
    return usage.compute_intensity(inputs.commits, inputs.rules)


def retention_cohorts(
    spark: SparkSession,
    input_dir: Folders,
    *,
    start: date = STUDY_PERIOD.start,
    end: date = STUDY_PERIOD.end,
) -> DataFrame:
    """Compute retention for each monthly cohort of new adopters.

    A repository is active in a month if any of its events in that month matches one of the agent's rules.
    """
    inputs = Inputs(spark, input_dir)
    return usage.retention(match_rules(inputs.events, inputs.rules), Period(start, end))


def activity_around_adoption(
    spark: SparkSession, input_dir: Folders, *, weeks: int = 12
) -> DataFrame:
    """Count adopters' commits by week before and after their first use.

    All commits are included, not just the agent's. The result describes changes in activity and doesn't
    establish causation.
    """
    inputs = Inputs(spark, input_dir)
    return usage.count_commits_around_adoption(inputs.first_use, inputs.commits, weeks)


def fork_families(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Group repositories into fork families, the connected components formed by shared commits.

    A fork inherits its parent's agent-attributed commits and would otherwise count as a separate adopter.
    """
    return forks.assign_fork_families(Inputs(spark, input_dir).commits)


def fork_adjusted_adoption(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Compare monthly adoption counts before and after deduplicating by fork family.

    Each family is counted once, in the month of its earliest adoption.
    """
    inputs = Inputs(spark, input_dir)
    first_use_df = first_use.derive_from_matches(
        match_rules({COMMIT: inputs.commits}, get_first_use_rules(inputs.rules))
    )
    return forks.count_monthly_by_family(first_use_df, inputs.commits)
