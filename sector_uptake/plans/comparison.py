"""Jobs that compare agents by sector mix, repository overlap, adoption order and adopter characteristics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sector_uptake.functions.dates import STUDY_PERIOD, Period
from sector_uptake.models import sector_effects
from sector_uptake.operators import authors, comparison, predictions
from sector_uptake.operators.adoptions import count_by_industry
from sector_uptake.operators.taxonomy import filter_to_sectors
from sector_uptake.sources.inputs import Folders, Inputs


def sector_specialization(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Compute location quotients. A value above 1 means a sector is overrepresented for an agent relative to all agents.

    Only codes that exactly match a sector code are included.
    """
    return comparison.compute_location_quotients(
        _count_by_sector(Inputs(spark, input_dir))
    )


def sector_rank_agreement(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Compute the sector rank correlation for each pair of agents.

    Detection sensitivity varies by agent, so ranks are more comparable than raw counts.
    """
    data = Inputs(spark, input_dir)
    return comparison.compute_rank_correlation(_count_by_sector(data), data.sectors)


def _count_by_sector(data: Inputs) -> DataFrame:
    return filter_to_sectors(
        count_by_industry(data.first_use, data.predictions), data.sector_codes
    )


def agent_overlap(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Count the repositories shared by each pair of agents.

    Because of this overlap, per-agent totals can't be summed to get a distinct repository count.
    """
    return comparison.compute_overlap(Inputs(spark, input_dir).first_use)


def agent_succession(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Count transitions between agents that a repository adopts consecutively, with the median gap in days.

    A transition means that another agent was added, not that the previous one was abandoned.
    """
    return comparison.count_agent_transitions(Inputs(spark, input_dir).first_use)


def owner_adoption(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Aggregate adopting repositories by owner (user or organisation).

    An owner can have repositories in several industries; ``main_code`` is the industry with the most
    repositories.
    """
    data = Inputs(spark, input_dir)
    return comparison.aggregate_by_owner(data.first_use, data.predictions)


def adopter_profile(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Profile each agent's adopting repositories by language, stars and age.

    Each adopter is counted once per dimension, in the ``(unknown)`` bucket if the value is missing.
    """
    data = Inputs(spark, input_dir)
    return comparison.profile_adopters(data.first_use, data.repos)


def sector_effect_model(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Estimate adoption rates by industry, controlling for repository language, stars and age.

    If ``adjusted_rate`` varies as much as ``adopters / repo_count``, these covariates don't explain the differences.
    """
    data = Inputs(spark, input_dir)
    sector_predictions = predictions.predict_from_scores(
        data.sector_scores, data.sectors
    )
    return sector_effects.compute_adjusted_rates(
        data.first_use, data.repos, sector_predictions, data.agent_names
    )


def author_self_selection(
    spark: SparkSession,
    input_dir: Folders,
    *,
    start: date = STUDY_PERIOD.start,
    end: date = STUDY_PERIOD.end,
) -> DataFrame:
    """Measure self-selection bias by comparing pre-study activity of authors who credit an agent with other authors.

    If ``std_difference`` is far from 0, later differences may not be caused by the agent. Bots are excluded.
    """
    data = Inputs(spark, input_dir)
    return authors.measure_self_selection(
        data.events, data.rules, data.agent_names, Period(start, end)
    )
