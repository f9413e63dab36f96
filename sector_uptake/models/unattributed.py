"""Estimate unattributed agent use with positive-unlabelled learning (Elkan and Noto, 2008).

Assume that agents sign a fraction c of their events, independent of style. A classifier predicts from style alone the
probability that an event is signed, and c is estimated as the signed rate of the highest-scoring events. An unsigned
event is then agent-assisted with probability (1 - c) / c times its odds of being signed. Human events occasionally
match a rule too, e.g. by quoting a signature. These baseline odds are estimated from the lowest-scoring events and
subtracted.

If the model's ``auc`` is below ``MIN_RELIABLE_AUC``, no group of events is clearly agent-assisted and c can't be
estimated. An assumed rate is used instead, and the bounds span the full range from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sector_uptake.functions.dates import format_month, utc_month
from sector_uptake.functions.text import build_alternation_regex, words
from sector_uptake.models.cross_fitting import cross_fit_probabilities
from sector_uptake.operators.events import union_events
from sector_uptake.operators.joins import broadcast_if_small
from sector_uptake.operators.matching import Events, with_matched_agents
from sector_uptake.session import materialize_step
from sector_uptake.sources.rules import Rule

# Fraction of signed events in the top tail of the ranking, and of unsigned events in the bottom tail.
EXTREME_SHARE = 0.2
MIN_RELIABLE_AUC = 0.7
ASSUMED_SIGNATURE_RATE = 0.8
SOLVER_SETTINGS = {"regParam": 0.001, "tol": 0.001}
# Critical value for 95% confidence intervals.
_Z_SCORE = 1.96
_TEXT_FIELDS = ("message", "title", "description")
_BINS_PER_LOG_ODDS = 50
_MAX_LOG_ODDS = 20


def estimate_event_probabilities(
    events: Events,
    rules: Sequence[Rule],
    changes: DataFrame | None,
    assumed_rate: float = ASSUMED_SIGNATURE_RATE,
) -> DataFrame:
    """Return one row per ``kind`` and ``event_id`` with ``month``, ``attributed`` and, if unattributed, ``p_agent``.

    ``p_low`` and ``p_high`` account for sampling error in both tails of the ranking. Style features come from
    ``changes``, or from the event text if that table is not provided. All events are scored out of fold.
    """
    fetches = union_events(
        {kind: with_matched_agents(df, kind, rules) for kind, df in events.items()},
        "agents",
    )
    aggs = format_month(utc_month(F.min("ts"))).alias("month"), F.expr(
        "bool_or(size(agents) > 0) as attributed"
    )
    by_event = fetches.groupBy("event_id", "kind")
    if changes is None:
        features = by_event.agg(
            *aggs, F.max(_tokenize_without_signatures(rules)).alias("tokens")
        )
    else:
        features = by_event.agg(*aggs).join(
            changes.select("event_id", _style_features().alias("tokens")),
            "event_id",
            "left",
        )
    features = features.withColumn(
        "tokens", F.array_append(F.coalesce("tokens", F.array()), F.upper("kind"))
    )
    classifier = LogisticRegression(**SOLVER_SETTINGS)
    scored = materialize_step(
        cross_fit_probabilities(features, "attributed", "event_id", classifier, folds=2)
    )
    bins = materialize_step(_aggregate_by_bin(scored, ["kind"], "chance", "attributed"))
    calibration = materialize_step(
        _calibrate_bins(bins).join(_compute_ranking_metrics(bins, ["kind"]), "kind")
    )

    def estimate_probability(z_score: float, fallback: Column) -> Column:
        share = F.greatest("signed_share", _tail_signed_rate("bottom", -z_score))
        estimate = _agent_probability(
            share,
            _tail_signed_rate("top", z_score),
            _tail_signed_rate("bottom", z_score),
        )
        return (
            F.when(F.col("attributed"), None)
            .when(F.col("reliable"), estimate)
            .otherwise(fallback)
        )

    return (
        scored.withColumn("band", _log_odds_bin("chance"))
        .join(broadcast_if_small(calibration), ["kind", "band"])
        .withColumn("reliable", (F.col("auc") >= MIN_RELIABLE_AUC).eqNullSafe(True))
        .withColumn(
            "p_agent",
            estimate_probability(
                0,
                _agent_probability(
                    F.col("signed_share"), F.lit(assumed_rate), F.lit(0)
                ),
            ),
        )
        .withColumns(
            {
                "p_low": estimate_probability(_Z_SCORE, F.lit(0)),
                "p_high": estimate_probability(-_Z_SCORE, F.lit(1)),
            }
        )
        .select(
            "kind",
            "event_id",
            "month",
            "attributed",
            "p_agent",
            "p_low",
            "p_high",
            "reliable",
        )
    )


def aggregate_monthly_estimates(estimates: DataFrame) -> DataFrame:
    """Aggregate ``estimate_event_probabilities`` output by kind and month, with survey responses in ``used_agent``."""
    sum_columns = {"unsigned_agent_events": "p_agent", "low": "p_low", "high": "p_high"}
    return estimates.groupBy("kind", "month", "reliable").agg(
        F.count("*").alias("event_count"),
        F.count_if("attributed").alias("attributed"),
        *(
            F.zeroifnull(F.sum(probability_col)).alias(name)
            for name, probability_col in sum_columns.items()
        ),
        F.expr(
            "count_if(not attributed) * avg(if(attributed, null, int(used_agent))) as surveyed_estimate"
        ),
    )


def compute_diagnostics(estimates: DataFrame) -> DataFrame:
    """Return one row: the estimated ``signed_share`` of agent events and ``survey_auc`` against survey responses."""
    signed_count = F.count_if("attributed")
    share = estimates.agg(
        F.try_divide(signed_count, signed_count + F.zeroifnull(F.sum("p_agent"))).alias(
            "signed_share"
        )
    )
    responses = estimates.filter(
        "not attributed and used_agent is not null"
    ).withColumn("all", F.lit(True))
    metrics = _compute_ranking_metrics(
        _aggregate_by_bin(responses, ["all"], "p_agent", "used_agent"), ["all"]
    )
    diagnostics = share.unionByName(
        metrics.selectExpr("auc as survey_auc"), allowMissingColumns=True
    )
    return diagnostics.agg(*(F.max(name).alias(name) for name in diagnostics.columns))


def _calibrate_bins(bins: DataFrame) -> DataFrame:
    """Smooth each bin's observed ``signed_share`` with isotonic regression so it is non-decreasing in the score."""
    training_df = bins.selectExpr(
        "*",
        "double(band) as score",
        "yes / (yes + no) as label",
        "double(yes + no) as size",
    )
    if bins.isEmpty():
        return training_df.selectExpr("kind", "band", "label as signed_share")
    model = IsotonicRegression(
        featuresCol="score", weightCol="size", predictionCol="signed_share"
    ).fit(training_df)
    return model.transform(training_df).select("kind", "band", "signed_share")


def _agent_probability(
    signed_share: Column, agent_rate: Column, human_rate: Column
) -> Column:
    """Rescale an event's odds of being signed between the human odds (0) and the agent odds (1), clipped to [0, 1]."""
    agent_share = F.try_divide(signed_share - human_rate, agent_rate - human_rate)
    return F.greatest(
        F.least(
            F.try_divide(agent_share * (1 - agent_rate), 1 - signed_share), F.lit(1.0)
        ),
        F.lit(0.0),
    )


def _tail_signed_rate(tail: str, z_score: float) -> Column:
    """Return the Wilson bound at ``z_score`` for the signed rate of the ``top`` tail (c) or the ``bottom`` tail."""
    rate = F.col(f"{tail}_rate")
    size = F.col(f"{tail}_size")
    margin = z_score * F.sqrt(size * rate * (1 - rate) + z_score**2 / 4)
    return (size * rate + z_score**2 / 2 + margin) / (size + z_score**2)


def _style_features() -> Column:
    """Build feature tokens from a change's binned sizes and ratios and the words of its first comment."""
    size_bins = {
        name: F.floor(F.log2(F.col(name) + 1))
        for name in ("files_changed", "lines_added", "lines_deleted")
    }
    denominators = {"test_files": "files_changed", "comment_lines": "lines_added"}
    ratio_bins = {
        name: F.ceil(10 * F.sqrt(F.try_divide(name, total_col)))
        for name, total_col in denominators.items()
    }
    tokens = [
        F.concat_ws("=", F.lit(name), bin_index)
        for name, bin_index in (size_bins | ratio_bins).items()
    ]
    return F.concat(F.array(*tokens), words("first_comment"))


def _tokenize_without_signatures(rules: Sequence[Rule]) -> Column:
    """Strip signatures and tokenize. After the first line, drop the whole matching line to avoid label leakage."""
    text = F.lower(F.concat_ws("\n", "title", "body"))
    signature = build_alternation_regex(
        [
            rule.pattern.lower()
            for rule in rules
            if rule.field in _TEXT_FIELDS and rule.pattern
        ]
    )
    cleaned = F.regexp_replace(text, rf"(?d)\n.*{signature}.*|{signature}", " ")
    return words(F.when(F.size("agents") > 0, cleaned).otherwise(text))


def _log_odds_bin(probability_col: str) -> Column:
    """Bin probabilities by log odds to preserve resolution near 0 and 1."""
    log_odds = 2 * F.atanh(2 * F.col(probability_col) - 1)
    return F.floor(
        F.greatest(F.least(log_odds, F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS))
        * _BINS_PER_LOG_ODDS
    )


def _aggregate_by_bin(
    df: DataFrame, group_cols: Sequence[str], probability_col: str, label_col: str
) -> DataFrame:
    counts = F.count_if(label_col).alias("yes"), F.count_if(~F.col(label_col)).alias(
        "no"
    )
    return df.groupBy(*group_cols, _log_odds_bin(probability_col).alias("band")).agg(
        *counts
    )


def _compute_ranking_metrics(bins: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's ROC AUC and the positive rate and size of its top and bottom score tails."""
    window = Window.partitionBy(*group_cols)
    higher, lower = (
        window.orderBy(order("band")).rowsBetween(Window.unboundedPreceding, -1)
        for order in (F.desc, F.asc)
    )
    ranked = (
        bins.withColumn("yes_above", F.zeroifnull(F.sum("yes").over(higher)))
        .withColumn(
            "is_top", F.col("yes_above") <= EXTREME_SHARE * F.sum("yes").over(window)
        )
        .withColumn(
            "is_bottom",
            F.zeroifnull(F.sum("no").over(lower))
            <= EXTREME_SHARE * F.sum("no").over(window),
        )
    )
    return ranked.groupBy(*group_cols).agg(
        F.expr("sum(if(is_top, yes, 0)) / sum(if(is_top, yes + no, 0)) as top_rate"),
        F.expr("sum(if(is_top, yes + no, 0)) as top_size"),
        F.expr(
            "sum(if(is_bottom, yes, 0)) / sum(if(is_bottom, yes + no, 0)) as bottom_rate"
        ),
        F.expr("sum(if(is_bottom, yes + no, 0)) as bottom_size"),
        F.expr(
            "try_divide(sum(no * (yes_above + yes / 2)), double(sum(yes)) * sum(no)) as auc"
        ),
    )
