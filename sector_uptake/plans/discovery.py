"""Discovery of candidate detection rules from crawled events."""

from __future__ import annotations

import logging
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from sector_uptake.operators import signatures
from sector_uptake.session import materialize
from sector_uptake.sources import schemas
from sector_uptake.sources.frames import create_local_df, collect_settings_rows
from sector_uptake.sources.inputs import Folders, Inputs
from sector_uptake.sources.outputs import OutputDir, Outputs

logger = logging.getLogger(__name__)

TRIAL_FOLDER = "with_proposals"


def signature_discovery_job(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: OutputDir = None,
    *,
    within_hours: int = 168,
    min_hits: int = 20,
    min_share: float = 0.5,
) -> DataFrame:
    """Propose detection rules from the authors, lines and prefixes that first appear when repositories adopt an agent.

    A pattern qualifies if it first appears within ``within_hours`` of the input first-use date in at least ``min_hits``
    repositories and at least ``min_share`` of those containing it. Patterns no rule covers are written as proposals.
    The input rules are not modified: to test the proposals, prepend ``with_proposals`` to a job's input directories.
    """
    data = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    candidates = signatures.find_predictive_patterns(
        data.events, data.first_use, within_hours, min_hits, min_share
    )
    patterns = outputs.write_table(
        "discovered_patterns",
        signatures.with_known_flag(materialize(candidates), data.rules),
    )

    next_id = max((rule.rule_id for rule in data.rules), default=0) + 1
    proposed = outputs.write_table(
        "proposed_rules",
        signatures.patterns_to_rules(patterns.filter("not known"), next_id),
    )
    all_rules = create_local_df(
        spark, map(astuple, data.rules), schemas.DETECTION_RULES.schema
    ).unionByName(proposed)
    Outputs(spark, outputs.path(TRIAL_FOLDER)).write_table(
        schemas.DETECTION_RULES.name, all_rules
    )

    agents_without_rules = (
        data.first_use.select("agent").distinct().join(all_rules, "agent", "left_anti")
    )
    for (agent,) in sorted(collect_settings_rows(agents_without_rules, "agents")):
        logger.warning("%s has first uses, but neither a rule nor a proposal", agent)
    return patterns
