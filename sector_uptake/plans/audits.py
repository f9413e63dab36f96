"""Jobs that evaluate detection quality: manual audit samples, precision metrics and false negative estimates."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_uptake.models import false_detections, unattributed
from sector_uptake.operators import audits, detections, events
from sector_uptake.operators.joins import broadcast_if_small, filter_by_keys
from sector_uptake.operators.matching import (
    DETECTION_COLUMNS,
    DETECTION_KEY,
    EVENT_KEY,
    match_rules,
)
from sector_uptake.operators.sampling import SAMPLE_SIZE, sample_per_agent
from sector_uptake.session import materialize, materialize_step, run_concurrently
from sector_uptake.sources import schemas
from sector_uptake.sources.frames import create_local_df
from sector_uptake.sources.inputs import Folders, Inputs
from sector_uptake.sources.outputs import OutputDir, Outputs
from sector_uptake.sources.rules import get_first_use_rules

logger = logging.getLogger(__name__)


def detection_audit_sample(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: OutputDir = None,
    *,
    size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Randomly sample detections per agent and write them to CSV files with an empty verdict column."""
    data = Inputs(spark, input_dir)
    candidates = detections.distinct_detections(match_rules(data.events, data.rules))
    sample = materialize(sample_per_agent(candidates, EVENT_KEY, size, seed))
    # Sample on keys only, then fetch the text columns for the few sampled events.
    sampled_events = {
        kind: filter_by_keys(df, sample, ["nwo", "event_id"])
        for kind, df in data.events.items()
    }
    audit_df = sample.join(
        events.get_detection_texts(sampled_events, data.rules), list(DETECTION_KEY)
    )
    headers = {
        name: name
        for name in ("kind", "nwo", "event_id", *events.TEXT_COLUMNS, "verdict")
    }
    Outputs(spark, output_dir).write_agent_reports(
        "audit_sample",
        audit_df.withColumn("verdict", F.lit("")),
        headers,
        ["draw"],
        quoteAll=True,
    )
    return sample.select(*DETECTION_COLUMNS, "population")


def detection_precision(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Compute each agent's detection precision from the audit verdicts.

    Uses the latest completed audit of each detection. Precision is null for an agent whose audits
    are all pending.
    """
    return audits.precision(Inputs(spark, input_dir).detection_audits)


def audit_adjusted_adoption(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Adjust each agent's monthly new adopter count for its audited precision, so that agents can be compared.

    A repository with many detections is almost certainly a true adopter, though possibly from a later month; one
    with a single detection gets a fractional weight. The estimate is null for an agent without verdicts.
    """
    data = Inputs(spark, input_dir)
    return audits.estimate_adjusted_adoption(
        match_rules(data.events, get_first_use_rules(data.rules)), data.detection_audits
    )


def audit_agreement(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Measure how often a repeat audit reverses the first verdict, which limits the accuracy of precision estimates."""
    return audits.compute_verdict_agreement(Inputs(spark, input_dir).detection_audits)


def rule_yield(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Report detection counts and precision per rule, to help decide which rules to keep.

    A rule with low precision and few detections unique to it is a candidate for removal.
    """
    data = Inputs(spark, input_dir)
    return audits.compute_rule_yield(
        match_rules(data.events, data.rules), data.rules, data.detection_audits
    )


def unknown_coauthor_trailers(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """List co-author trailers in commit messages that match no rule, as candidates for new rules.

    A name that appears in many repositories within a short time is probably a new agent, or a known one
    with a new email address.
    """
    data = Inputs(spark, input_dir)
    return audits.find_unknown_trailers(data.commits, data.rules)


def missed_adopter_estimate(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Estimate undetected adopters by capture-recapture between rule matches and the ``first_use`` input."""
    data = Inputs(spark, input_dir)
    return audits.estimate_capture_recapture(
        match_rules(data.events, data.rules), data.first_use
    )


def false_detection_model(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Score each detection's probability of being a true positive, so that audits can prioritize low scores.

    The model is trained on the existing verdicts. No detection is scored by a model trained on its own
    verdict.
    """
    data = Inputs(spark, input_dir)
    return false_detections.score_detections(
        data.events, data.rules, data.detection_audits
    )


def unattributed_use_estimate(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: OutputDir = None,
    *,
    assumed_signature_rate: float = unattributed.ASSUMED_SIGNATURE_RATE,
) -> DataFrame:
    """Estimate the probability that each unattributed event was agent-assisted, and write monthly totals with bounds.

    Assumes attributed events are distinguishable by their changes if ``event_changes`` exists, otherwise by their
    text. Where they are not, ``reliable`` is false and the share of agent work that carries a signature falls back
    to ``assumed_signature_rate``. ``author_survey`` responses are used only for evaluation, never for training.
    """
    data = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    changes = (
        data.read(schemas.EVENT_CHANGES) if data.find(schemas.EVENT_CHANGES) else None
    )
    survey_table = schemas.AUTHOR_SURVEY
    responses = (
        data.read(survey_table)
        if data.find(survey_table)
        else create_local_df(spark, [], survey_table.schema)
    )
    probabilities = unattributed.estimate_event_probabilities(
        data.events, data.rules, changes, assumed_signature_rate
    )
    scored_events = materialize_step(
        probabilities.join(broadcast_if_small(responses), "event_id", "left")
    )
    _, metrics = run_concurrently(
        spark,
        lambda: outputs.write_table(
            "unattributed_use", unattributed.aggregate_monthly_estimates(scored_events)
        ),
        lambda: outputs.write_table(
            "unattributed_use_checks", unattributed.compute_diagnostics(scored_events)
        ).first(),
    )
    logger.info(
        "Estimated signed share of agents' work: %s; area under the ROC curve on the survey: %s",
        *metrics,
    )
    return scored_events.select("kind", "event_id", "month", "attributed", "p_agent")
