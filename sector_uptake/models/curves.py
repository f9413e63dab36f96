"""Logistic curves of cumulative adoption: ``ceiling / (1 + exp(-rate * (month - midpoint)))``."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sector_uptake.functions.dates import calendar_months_between
from sector_uptake.session import register_pickle_by_value

MIN_REPOS = 30
MIN_MONTHS = 6
MAX_CEILING_FACTOR = 10
RATE_RANGE = (0.01, 3.0)
MIDPOINT_RANGE = (-24.0, 72.0)
_CURVE_SCHEMA = "agent string, code string, repo_count bigint, ceiling double, rate double, midpoint double, rmse double"
_MAX_REFINEMENTS = 20
_POINTS_PER_GRID = 11
_TOLERANCE = 1e-3


def fit_curves(counts: DataFrame) -> DataFrame:
    """Fit a curve for each agent and code with enough data. Month 0 is the agent's first month."""
    agent_window = Window.partitionBy("agent")
    series_window = Window.partitionBy("agent", "code")
    first_month = F.min("month_start").over(agent_window)
    cells = counts.where("month_start is not null").withColumns(
        {
            "month": calendar_months_between(first_month, "month_start"),
            "last_month": calendar_months_between(
                first_month, F.max("month_start").over(agent_window)
            ),
            "enough": (F.sum("repo_count").over(series_window) >= MIN_REPOS)
            & (F.count("*").over(series_window) >= MIN_MONTHS),
        }
    )
    register_pickle_by_value()
    return (
        cells.where("enough")
        .groupBy("agent", "code")
        .applyInPandas(_fit_group_curve, _CURVE_SCHEMA)
    )


def _fit_group_curve(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    monthly_counts = np.bincount(
        cells["month"], cells["repo_count"], minlength=cells["last_month"].iloc[0] + 1
    )
    return pd.DataFrame(
        [(*key, cells["repo_count"].sum(), *fit_logistic(monthly_counts.cumsum()))]
    )


def fit_logistic(cumulative: np.ndarray) -> tuple[float, float, float, float]:
    """Fit a logistic curve by bounded least squares and return its ceiling, rate, midpoint and RMSE.

    Early in adoption, the loss surface has a long flat valley where gradient methods stall. The rate is
    therefore found by coarse-to-fine grid search, evaluating each rate at its best midpoint and ceiling.
    """
    rates = np.geomspace(*RATE_RANGE, 40)
    for _ in range(_MAX_REFINEMENTS):
        midpoints, ceilings, errors = _best_fit_per_rate(cumulative, rates)
        best_idx = errors.argmin()
        best_fit = (
            ceilings[best_idx],
            rates[best_idx],
            midpoints[best_idx],
            errors[best_idx],
        )
        if _has_converged(errors):
            break
        rates = _refine_grids(rates[None, :], errors[None, :])[0]
    return best_fit


def _best_fit_per_rate(
    cumulative: np.ndarray, rates: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    months = np.arange(len(cumulative))
    total = cumulative[-1]
    midpoints = np.tile(np.linspace(*MIDPOINT_RANGE, 97), (len(rates), 1))
    for _ in range(_MAX_REFINEMENTS):
        sigmoids = 0.5 + 0.5 * np.tanh(
            0.5 * rates[:, None, None] * (months - midpoints[:, :, None])
        )
        unbounded_ceilings = (
            sigmoids @ cumulative / np.maximum((sigmoids**2).sum(axis=2), 1e-100)
        )
        ceilings = unbounded_ceilings.clip(total, MAX_CEILING_FACTOR * total)
        errors = np.sqrt(
            ((ceilings[:, :, None] * sigmoids - cumulative) ** 2).mean(axis=2)
        )
        best_idx = np.arange(len(rates)), errors.argmin(axis=1)
        best_fits = midpoints[best_idx], ceilings[best_idx], errors[best_idx]
        if _has_converged(errors):
            break
        midpoints = _refine_grids(midpoints, errors)
    return best_fits


def _has_converged(errors: np.ndarray) -> bool:
    """Return whether the error range on every grid is within tolerance, so no further refinement is needed."""
    return bool(
        (np.ptp(errors, axis=-1) < _TOLERANCE * (1 + errors.min(axis=-1))).all()
    )


def _refine_grids(grids: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Return a finer grid for each row, spanning the neighbours of its lowest-error point."""
    rows = np.arange(len(grids))
    best_idx = errors.argmin(axis=1)
    low = grids[rows, np.maximum(best_idx - 1, 0)]
    high = grids[rows, np.minimum(best_idx + 1, grids.shape[1] - 1)]
    return np.linspace(low, high, _POINTS_PER_GRID, axis=1)
