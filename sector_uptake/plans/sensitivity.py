"""Sensitivity analyses of industry shares and rankings under alternative counting methods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sector_uptake.models import shares
from sector_uptake.operators import detections, evaluation, predictions, sensitivity
from sector_uptake.operators.adoptions import count_by_industry
from sector_uptake.operators.matching import match_rules
from sector_uptake.operators.taxonomy import filter_to_sectors
from sector_uptake.sources.inputs import Folders, Inputs


def high_precision_breakdown(
    spark: SparkSession, input_dir: Folders, *, above: float = 0.7
) -> DataFrame:
    """Rank industries using only predictions with confidence greater than ``above``.

    ``all_count`` is the unfiltered count, which shows how much of each industry the threshold removes.
    """
    inputs = Inputs(spark, input_dir)
    return sensitivity.build_high_confidence_breakdown(
        inputs.first_use, inputs.predictions, above
    )


def ranking_sensitivity(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Rank industries at each confidence threshold from 0.5 to 0.9.

    A drop from ``base_rank`` indicates that an industry's rank depends on low-confidence predictions.
    """
    inputs = Inputs(spark, input_dir)
    return sensitivity.rank_by_threshold(inputs.first_use, inputs.predictions)


def model_change_impact(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Compare adoption counts from the input predictions with those derived from ``sector_scores``.

    Only adoptions that both models cover are compared, so old and new counts have the same total.
    """
    inputs = Inputs(spark, input_dir)
    rescored_df = predictions.predict_from_scores(inputs.sector_scores, inputs.sectors)
    return sensitivity.compare_model_counts(
        inputs.first_use, inputs.predictions, rescored_df
    )


def expected_sector_counts(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Compute expected adopter counts by summing each sector's predicted probabilities.

    Top-1 assignment is biased toward large sectors; compare with ``top_repos`` to measure the bias.
    """
    inputs = Inputs(spark, input_dir)
    scored_df = predictions.predict_from_scores(inputs.sector_scores, inputs.sectors)
    return sensitivity.compute_expected_counts(
        inputs.first_use, scored_df, inputs.sectors
    )


def intensity_weighted_breakdown(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Compare each industry's share of an agent's repositories with its share of the agent's detections.

    The main reports weight one-time and daily use equally. This shows where that affects the shares.
    """
    inputs = Inputs(spark, input_dir)
    detections_df = detections.distinct_detections(
        match_rules(inputs.events, inputs.rules)
    )
    return sensitivity.compute_usage_weighted_shares(detections_df, inputs.predictions)


def sector_share_intervals(
    spark: SparkSession,
    input_dir: Folders,
    *,
    resamples: int = shares.RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each sector's share and rank.

    Where rank intervals overlap, the order of two sectors may be due to sampling noise.
    """
    inputs = Inputs(spark, input_dir)
    counts_df = filter_to_sectors(
        count_by_industry(inputs.first_use, inputs.predictions), inputs.sector_codes
    )
    return shares.bootstrap_intervals(counts_df, resamples, seed)


def corrected_sector_shares(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Estimate true sector shares by correcting the predicted shares for misclassification.

    Misclassification rates are estimated from held-out labels.
    """
    inputs = Inputs(spark, input_dir)
    holdout_labels_df = evaluation.labels_outside_training(inputs.sector_labels)
    return shares.compute_corrected_shares(
        inputs.predictions, holdout_labels_df, inputs.sectors
    )
