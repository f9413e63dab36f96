"""Adoption trend jobs: growth, penetration and forecasting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sector_uptake.functions.dates import STUDY_PERIOD, Period
from sector_uptake.models import curves, forecast
from sector_uptake.operators import predictions, trends
from sector_uptake.operators.adoptions import monthly_counts
from sector_uptake.operators.taxonomy import filter_to_sectors
from sector_uptake.sources.inputs import Folders, Inputs


def sector_growth(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Compute first and second differences of each industry's monthly new adopter counts.

    Unlike the main series, missing months are zero-filled, so each difference spans exactly one month.
    """
    inputs = Inputs(spark, input_dir)
    return trends.growth(monthly_counts(inputs.first_use, inputs.predictions))


def launch_aligned_adoption(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Count adopters by months since launch, so agents with different launch dates are comparable."""
    inputs = Inputs(spark, input_dir)
    return trends.count_since_launch(inputs.first_use, inputs.agents)


def sector_penetration(
    spark: SparkSession,
    input_dir: Folders,
    *,
    start: date = STUDY_PERIOD.start,
    end: date = STUDY_PERIOD.end,
) -> DataFrame:
    """Compute each industry's penetration rate, normalizing adopter counts by industry size.

    The population is all public repositories with valid scores. Each adopter is counted once, starting
    from its first use of any agent.
    """
    inputs = Inputs(spark, input_dir)
    scored_df = predictions.predict_from_scores(inputs.sector_scores, inputs.sectors)
    return trends.compute_penetration(
        inputs.first_use, inputs.repos, scored_df, Period(start, end)
    )


def time_to_adoption(
    spark: SparkSession,
    input_dir: Folders,
    *,
    start: date = STUDY_PERIOD.start,
    end: date = STUDY_PERIOD.end,
) -> DataFrame:
    """Estimate the share of each industry's new repositories that have adopted any agent, by repository age."""
    inputs = Inputs(spark, input_dir)
    scored_df = predictions.predict_from_scores(inputs.sector_scores, inputs.sectors)
    return trends.estimate_adoption_by_repo_age(
        inputs.first_use, inputs.repos, scored_df, Period(start, end)
    )


def adoption_curve_fit(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Fit a logistic growth curve for each sector, estimating ``rate``, ``midpoint`` and ``ceiling``.

    A fit requires at least 30 adoptions across six distinct months. A ceiling of ten times the current
    count means the data show no sign of saturation.
    """
    inputs = Inputs(spark, input_dir)
    return curves.fit_curves(
        filter_to_sectors(
            monthly_counts(inputs.first_use, inputs.predictions), inputs.sector_codes
        )
    )


def adoption_forecast(
    spark: SparkSession,
    input_dir: Folders,
    *,
    months: int = 3,
    coverage: float = 0.8,
    as_of: date | None = None,
) -> DataFrame:
    """Forecast each industry's new adopters for ``months`` months after the last complete month.

    ``as_of`` is the last date covered by the data and defaults to the latest first-use date. A month that is
    incomplete on that date is forecast rather than used for fitting. ``coverage`` is the nominal coverage of
    the prediction interval. Only rely on rows where ``backtest_mae`` is below ``naive_mae``.
    """
    inputs = Inputs(spark, input_dir)
    counts_df = monthly_counts(
        forecast.filter_complete_months(inputs.first_use, as_of), inputs.predictions
    )
    return forecast.forecast(counts_df, inputs.agents, months, coverage)
