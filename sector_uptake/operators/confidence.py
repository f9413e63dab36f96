"""Confidence statistics for all sector model predictions, including those with no matching first use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sector_uptake.functions.codes import confidence_bin
from sector_uptake.operators.groups import share_of_group
from sector_uptake.operators.median import aggregate_with_median

HAS_CONFIDENCE = "confidence is not null and not isnan(confidence)"
REPORTED_THRESHOLDS_PCT = (90, 80, 70)
# The sketch's relative rank error is 1 / accuracy, or 0.1%.
QUANTILE_ACCURACY = 1000


def compute_exact_statistics(predictions: DataFrame) -> DataFrame:
    """Compute the confidence mean, median, standard deviation, range and counts above each threshold per agent.

    Agents with no confidence scores are omitted.
    """
    threshold_counts = {
        f"above_{pct}": F.count_if(F.col("confidence") > pct / 100)
        for pct in REPORTED_THRESHOLDS_PCT
    }
    statistics = aggregate_with_median(
        predictions.filter(HAS_CONFIDENCE),
        ["agent"],
        "confidence",
        F.avg("confidence").alias("mean_confidence"),
        F.stddev_samp("confidence").alias("std_confidence"),
        F.min("confidence").alias("min_confidence"),
        F.max("confidence").alias("max_confidence"),
        *[count.alias(name) for name, count in threshold_counts.items()],
    )
    return statistics.withColumnRenamed("median", "median_confidence").select(
        "agent",
        "mean_confidence",
        "median_confidence",
        "std_confidence",
        "min_confidence",
        "max_confidence",
        *threshold_counts,
    )


def find_agents_without_confidence(predictions: DataFrame) -> DataFrame:
    """Return the agents whose confidence scores are all null or NaN."""
    agents = predictions.groupBy("agent").agg(
        F.expr(f"bool_or({HAS_CONFIDENCE}) as scored")
    )
    return agents.filter("not scored").select("agent")


def compute_histogram(predictions: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the row count and share of each equal-width confidence bin, per agent and code."""
    return (
        predictions.filter("predicted_naics is not null and confidence between 0 and 1")
        .groupBy(
            "agent",
            F.col("predicted_naics").alias("code"),
            confidence_bin(num_bins).alias("bin"),
        )
        .agg(F.count("*").alias("row_count"))
        .withColumn("share", share_of_group("row_count", "agent", "code"))
    )


def compute_approx_quantiles(predictions: DataFrame) -> DataFrame:
    """Approximate the 10th, 50th and 90th percentiles per agent and code in one pass using mergeable sketches."""
    return (
        predictions.filter(f"predicted_naics is not null and {HAS_CONFIDENCE}")
        .groupBy("agent", F.col("predicted_naics").alias("code"))
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx("confidence", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias(
                "cuts"
            ),
        )
        .selectExpr(
            "agent",
            "code",
            "row_count",
            "cuts[0] as p10",
            "cuts[1] as p50",
            "cuts[2] as p90",
        )
    )
