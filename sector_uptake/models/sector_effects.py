"""Adoption rates by industry, adjusted for language, stars and age (regression standardisation).

All four predictors are categorical, so Spark aggregates the repositories into one weighted cell per observed
combination. Each agent's logistic model is fitted exactly on those cells, whose count doesn't scale with input size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sector_uptake.functions.dates import utc_day
from sector_uptake.functions.literals import literal_array
from sector_uptake.operators import repos as repo_rows
from sector_uptake.operators.groups import collect_distinct_by_bitmask
from sector_uptake.session import register_pickle_by_value

STAR_BUCKET_BOUNDS = (1, 10, 100)
COVARIATES = ("code", "language", "stars", "year")
_TOLERANCE = 1e-9


def compute_adjusted_rates(
    first_use: DataFrame, repos: DataFrame, scored: DataFrame, agents: Sequence[str]
) -> DataFrame:
    """Count public scored repos and ``adopters`` per agent and code, and predict the rate if all had that code."""
    star_bucket = sum(
        (F.col("stars") >= bound).cast("int") for bound in STAR_BUCKET_BOUNDS
    )
    population = (
        repo_rows.public(repos, "language", "stars", "created_at")
        .select(
            "nwo",
            "language",
            star_bucket.alias("stars"),
            F.year(utc_day("created_at")).alias("year"),
        )
        .join(scored.select("nwo", F.col("predicted_naics").alias("code")), "nwo")
    )
    agents_by_repo = first_use.groupBy("nwo").agg(
        collect_distinct_by_bitmask("agent", agents).alias("used")
    )
    cells = (
        population.join(agents_by_repo, "nwo", "left")
        .withColumn("agent", F.explode(literal_array(agents)))
        .groupBy("agent", *COVARIATES)
        .agg(
            F.count("*").alias("repo_count"),
            F.count_if(F.array_contains("used", F.col("agent"))).alias("adopters"),
        )
    )
    register_pickle_by_value()
    schema = "agent string, code string, repo_count bigint, adopters bigint, adjusted_rate double"
    return cells.groupBy("agent").applyInPandas(_standardize_rates, schema)


def _standardize_rates(cells: pd.DataFrame) -> pd.DataFrame:
    feature_indices = [np.zeros(len(cells), int)]
    for covariate in COVARIATES:
        feature_indices.append(
            feature_indices[-1].max()
            + 1
            + pd.factorize(cells[covariate], use_na_sentinel=False)[0]
        )
    repo_counts = cells["repo_count"].to_numpy(float)
    effects = fit_logistic(
        np.array(feature_indices), repo_counts, cells["adopters"].to_numpy(float)
    )[np.array(feature_indices)]
    logits_without_code = effects.sum(axis=0) - effects[1]
    by_code = cells.assign(effect=effects[1]).groupby(
        ["agent", "code", "effect"], as_index=False
    )
    totals = by_code[["repo_count", "adopters"]].sum()
    rates = [
        np.average(_sigmoid(logits_without_code + effect), weights=repo_counts)
        for effect in totals.pop("effect")
    ]
    return totals.assign(adjusted_rate=rates)


def fit_logistic(
    feature_indices: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Return the coefficients minimising log loss plus an L2 penalty (half their sum of squares), by Newton's method.

    A cell's logit is the sum of the coefficients indexed by its column of ``feature_indices``.
    """

    def sum_by_feature(cell_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            feature_indices.ravel(), np.tile(cell_values, len(feature_indices))
        )

    def loss(coefficients: np.ndarray) -> float:
        logits = coefficients[feature_indices].sum(axis=0)
        return (
            trials @ np.logaddexp(0, logits)
            - successes @ logits
            + coefficients @ coefficients / 2
        )

    beta = np.zeros(feature_indices.max() + 1)
    while True:
        probs = _sigmoid(beta[feature_indices].sum(axis=0))
        gradient, variances = sum_by_feature(
            trials * probs - successes
        ) + beta, trials * probs * (1 - probs)
        step = _solve_conjugate_gradient(
            lambda vector, scale=variances: sum_by_feature(
                scale * vector[feature_indices].sum(axis=0)
            )
            + vector,
            sum_by_feature(variances) + 1,
            gradient,
        )
        if gradient @ step <= _TOLERANCE * (1 + loss(beta)):
            return beta - step
        while loss(beta - step) > loss(beta) - 1e-4 * (gradient @ step):
            step /= 2
        beta = beta - step


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a linear system by preconditioned conjugate gradients, avoiding a full language-by-language matrix."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / diagonal
    initial_sq_norm = sq_norm = residual @ direction
    while sq_norm > _TOLERANCE * initial_sq_norm:
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        sq_norm, prev_sq_norm = residual @ (residual / diagonal), sq_norm
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    return solution


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
