"""A classifier that separates true detections from false positives that only quote, revert or discuss a signature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sector_uptake.functions.text import is_bot, words
from sector_uptake.models.cross_fitting import cross_fit_probabilities
from sector_uptake.operators.audits import verdicts
from sector_uptake.operators.events import get_detection_texts
from sector_uptake.operators.matching import DETECTION_COLUMNS, DETECTION_KEY, Events
from sector_uptake.sources.rules import Rule

FOLDS = 3
SOLVER_SETTINGS = {"regParam": 0.04, "elasticNetParam": 0.5, "tol": 0.01}


def score_detections(
    events: Events, rules: Sequence[Rule], audits: DataFrame
) -> DataFrame:
    """Return every detection with its audit ``verdict``, if any, and the out-of-fold probability ``p_true``."""
    tokenized = get_detection_texts(events, rules).select(
        *DETECTION_KEY, _build_feature_tokens().alias("tokens")
    )
    with_verdicts = tokenized.join(verdicts(audits), list(DETECTION_KEY), "left")
    # Assign folds by event_id so a commit and its copies in forks share a fold, which prevents label leakage.
    scored = cross_fit_probabilities(
        with_verdicts,
        "verdict",
        "event_id",
        LogisticRegression(**SOLVER_SETTINGS),
        FOLDS,
    )
    return scored.select(*DETECTION_COLUMNS, "verdict", F.col("chance").alias("p_true"))


def _build_feature_tokens() -> Column:
    """Return the event's words plus tokens for its first word, author, bot flag, rule count and matched rules."""
    tokens = words(F.concat_ws(" ", "title", "body"))
    features = {
        "opens": F.get(tokens, 0),
        "author": F.lower("author"),
        "bot": is_bot("author"),
        "rules": F.size("rules"),
    }
    return F.concat(
        tokens,
        F.array(
            *[
                F.concat_ws("=", F.lit(name), value.cast("string"))
                for name, value in features.items()
            ]
        ),
        F.expr("transform(rules, id -> concat('rule=', id))"),
    )
