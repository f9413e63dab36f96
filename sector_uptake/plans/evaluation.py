"""Jobs that evaluate the quality of the delivered sector predictions.

When a repository has multiple predictions, the one with the highest confidence across all agents is evaluated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_uptake.functions.codes import REVIEW_BELOW, needs_review, without_nan
from sector_uptake.operators import confidence, evaluation, predictions
from sector_uptake.operators.sampling import SAMPLE_SIZE, sample_per_agent
from sector_uptake.session import materialize
from sector_uptake.sources.inputs import Folders, Inputs
from sector_uptake.sources.outputs import OutputDir, Outputs


def classifier_metrics(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Return one row of overall classification metrics on the test set.

    Macro F1 weights all sectors equally, so it exposes poor performance on rare sectors that accuracy hides.
    """
    return evaluation.overall(
        _load_labeled_predictions(spark, input_dir, evaluation.TEST)
    )


def per_sector_metrics(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Compute classification metrics for each sector code on the test set.

    Low recall means a sector is undercounted; low precision means its count is inflated by false positives.
    """
    return evaluation.per_class(
        _load_labeled_predictions(spark, input_dir, evaluation.TEST)
    )


def sector_confusion(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Compute the confusion matrix of true and predicted codes on the test set.

    Each cell's mean confidence indicates whether a threshold would filter out that misclassification.
    """
    return evaluation.confusion(
        _load_labeled_predictions(spark, input_dir, evaluation.TEST)
    )


def threshold_tradeoff(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Compute coverage and accuracy at each confidence threshold on the validation set."""
    return evaluation.tradeoff(
        _load_labeled_predictions(spark, input_dir, evaluation.VALIDATION)
    )


def confidence_reliability(
    spark: SparkSession, input_dir: Folders, *, bins: int = 10
) -> DataFrame:
    """Compare predicted confidence with test set accuracy per bin to check whether calibration is needed."""
    return evaluation.reliability(
        _load_labeled_predictions(spark, input_dir, evaluation.TEST), bins
    )


def _load_labeled_predictions(
    spark: SparkSession, input_dir: Folders, label_set: str
) -> DataFrame:
    data = Inputs(spark, input_dir)
    return evaluation.verified(
        data.predictions, evaluation.labels_in(data.sector_labels, label_set)
    )


def metadata_quality_effect(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Measure how missing metadata affects model confidence and accuracy.

    Repositories are grouped by whether they have a description, topics and a README. Accuracy uses the
    labels outside the training set.
    """
    data = Inputs(spark, input_dir)
    labels = evaluation.labels_outside_training(data.sector_labels)
    return evaluation.by_metadata_quality(data.predictions, data.repos, labels)


def ambiguous_sector_pairs(
    spark: SparkSession, input_dir: Folders, *, margin: float = 0.1
) -> DataFrame:
    """Count near ties between each repository's two highest-scoring sectors.

    Sectors that often score within ``margin`` of each other may be better reported together.
    """
    data = Inputs(spark, input_dir)
    return predictions.close_calls(data.sector_scores, data.sectors, margin)


def confidence_histogram(
    spark: SparkSession, input_dir: Folders, *, bins: int = 10
) -> DataFrame:
    """Compute a histogram of confidence scores for each agent and code.

    Values outside [0, 1] are excluded.
    """
    return confidence.compute_histogram(Inputs(spark, input_dir).predictions, bins)


def approx_confidence_quantiles(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Compute the approximate 10th, 50th and 90th percentiles of confidence for each agent and code.

    This takes a single pass over the data, whereas an exact median takes at least two.
    """
    return confidence.compute_approx_quantiles(Inputs(spark, input_dir).predictions)


def review_flags(
    spark: SparkSession, input_dir: Folders, *, below: float = REVIEW_BELOW
) -> DataFrame:
    """Flag low-confidence predictions for manual review.

    All rows are returned. Rows with a missing confidence are not flagged.
    """
    return Inputs(spark, input_dir).predictions.select(
        "agent",
        "nwo",
        "predicted_naics",
        without_nan("confidence").alias("confidence"),
        needs_review("confidence", below).alias("needs_review"),
    )


def borderline_review_sample(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: OutputDir = None,
    *,
    low: float = 0.7,
    high: float = 0.8,
    size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Write a CSV sample of predictions with borderline confidence, where manual review is most informative."""
    borderline = Inputs(spark, input_dir).predictions.filter(
        F.col("confidence").between(low, high)
    )
    candidates = predictions.select_most_confident(
        borderline, ["nwo", "agent"], "repo_description", "repo_topics"
    )
    sample = materialize(sample_per_agent(candidates, ["nwo"], size, seed))
    headers = {
        name: name
        for name in (
            "nwo",
            "predicted_naics",
            "confidence",
            "repo_description",
            "repo_topics",
        )
    }
    report_df = sample.withColumn("repo_topics", F.to_json("repo_topics"))
    Outputs(spark, output_dir).write_agent_reports(
        "borderline_sample", report_df, headers, ["draw"], quoteAll=True
    )
    return sample.select("agent", "nwo", "predicted_naics", "confidence", "population")
