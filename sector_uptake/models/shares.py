"""Confidence intervals and misclassification correction for industry shares.

Spark aggregates the rows into counts per agent and sector; each agent's small set of counts is then
processed with NumPy on the executors.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sector_uptake.session import materialize, register_pickle_by_value

RESAMPLES = 2000
CORRECTION_STEPS = 50
_INTERVAL_QUANTILES = (0.025, 0.975)


def bootstrap_intervals(
    sector_counts: DataFrame, resamples: int = RESAMPLES, seed: int = 0
) -> DataFrame:
    """Compute 95% bootstrap intervals for the share and rank of each agent's sectors.

    Resampling n adoptions with replacement and counting them is equivalent to one multinomial draw from
    their counts, so the rows themselves never have to be copied.
    """

    def resample(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("code")
        total = pdf["repo_count"].sum()
        share = pdf["repo_count"].to_numpy() / total
        rng = np.random.default_rng([seed, zlib.crc32(pdf["agent"].iloc[0].encode())])
        draws = rng.multinomial(total, share, size=resamples)
        ranks = 1 + (draws[:, None, :] > draws[:, :, None]).sum(axis=2)
        share_low, share_high = np.quantile(draws / total, _INTERVAL_QUANTILES, axis=0)
        rank_low, rank_high = np.quantile(
            ranks, _INTERVAL_QUANTILES, axis=0, method="inverted_cdf"
        )
        return pdf.assign(
            share=share,
            share_low=share_low,
            share_high=share_high,
            rank_low=rank_low,
            rank_high=rank_high,
        )

    register_pickle_by_value()
    return sector_counts.groupBy("agent").applyInPandas(
        resample,
        "agent string, code string, repo_count bigint, share double, "
        "share_low double, share_high double, rank_low int, rank_high int",
    )


def compute_corrected_shares(
    predictions: DataFrame, labels: DataFrame, sectors: Sequence[str]
) -> DataFrame:
    """Return each agent's sector shares, both observed and corrected for misclassification using a confusion matrix."""
    sectors = sorted(sectors)
    prediction_counts = materialize(
        predictions.where(F.col("predicted_naics").isin(sectors))
        .groupBy("nwo", "agent", "predicted_naics")
        .count()
        .join(labels.where(F.col("true_naics").isin(sectors)), "nwo", "left")
        .groupBy("agent", "predicted_naics", "true_naics")
        .agg(F.sum("count").alias("rows"))
    )
    confusion = np.eye(len(sectors))
    confusion_counts = (
        prediction_counts.dropna().groupBy("true_naics", "predicted_naics").sum("rows")
    )
    for true_code, predicted_code, count in confusion_counts.take(confusion.size):
        confusion[sectors.index(true_code), sectors.index(predicted_code)] += count

    def correct_shares(pdf: pd.DataFrame) -> pd.DataFrame:
        counts = (
            pdf.groupby("predicted_naics")["rows"]
            .sum()
            .reindex(sectors, fill_value=0)
            .to_numpy()
        )
        share = counts / counts.sum()
        columns = {
            "observed_share": share,
            "corrected_share": _estimate_true_shares(share, confusion),
        }
        return pd.DataFrame({"agent": pdf["agent"].iloc[0], "code": sectors, **columns})

    register_pickle_by_value()
    return prediction_counts.groupBy("agent").applyInPandas(
        correct_shares,
        "agent string, code string, observed_share double, corrected_share double",
    )


def _estimate_true_shares(observed: np.ndarray, confusion: np.ndarray) -> np.ndarray:
    """Estimate true shares by expectation-maximisation, which unlike matrix inversion can't give a negative share."""
    nonzero = observed > 0
    predicted_given_true = (confusion / confusion.sum(axis=1, keepdims=True))[
        :, nonzero
    ]
    true_shares = np.full(len(observed), 1 / len(observed))
    for _ in range(CORRECTION_STEPS):
        true_shares = true_shares * (
            predicted_given_true
            @ (observed[nonzero] / (true_shares @ predicted_given_true))
        )
    return true_shares
