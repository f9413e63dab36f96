"""Incrementally maintain detections and first uses as the rule set changes.

Matches are stored per *match key* (the part of a rule that is evaluated against events), and first uses per agent.
Each batch ID is a hash of all the batch's inputs, so an existing batch stays valid and is never recomputed, even if
its rule is renumbered or reassigned to another agent. Each rule set is stored as a manifest of its batches, and
committing the manifest atomically switches readers from the old tables to the new ones.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sector_uptake.functions.text import ascii_lower_str
from sector_uptake.operators.joins import broadcast_if_small
from sector_uptake.operators.matching import Events, match_rules
from sector_uptake.sources import schemas
from sector_uptake.sources.frames import create_local_df, collect_settings_rows
from sector_uptake.sources.rules import Rule, get_first_use_rules
from sector_uptake.sources.stored import StoredTableSpec

_MATCHES = StoredTableSpec("rule_matches", "nwo string, event_id string, ts timestamp")
_FIRST_USES = StoredTableSpec(
    "rule_first_uses", "agent string, nwo string, first_use_date timestamp"
)
_RULE_SETS = StoredTableSpec(
    "rule_sets",
    schemas.DETECTION_RULES.schema.add("matches", "string").add("first_uses", "string"),
)


class RuleStore:
    """Tables in an output directory as of the last committed rule set. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, output_dir: str | os.PathLike) -> None:
        self._spark = spark
        self._rule_sets = _RULE_SETS.open(spark, output_dir)
        self._matches = _MATCHES.open(spark, output_dir)
        self._first_uses = _FIRST_USES.open(spark, output_dir)
        self._current = collect_settings_rows(
            self._rule_sets.read_batches(*self._rule_sets.batches[-1:]),
            "detection rules",
        )

    @property
    def rules(self) -> list[Rule]:
        return [Rule(*row[:-2]) for row in sorted(self._current)]

    def detections(self) -> DataFrame:
        """Return one row per rule and matching event, with the event's earliest ``ts``."""
        return self._detections(self._current).select(
            "rule_id", "agent", "kind", "nwo", "event_id", "ts", "signal"
        )

    def first_uses(self) -> DataFrame:
        return self._first_uses.read_batches(*{row.first_uses for row in self._current})

    def update(
        self, rules: Sequence[Rule], events: Events, events_version: str
    ) -> None:
        """Commit ``rules``, scanning events only for match keys that have no batch for ``events_version`` yet."""
        match_batch_ids = {
            rule: _name(events_version, *_match_key(rule)) for rule in rules
        }

        def get_first_use_batch_id(agent: str) -> str:
            return _name(
                agent,
                *sorted(
                    {
                        match_batch_ids[rule]
                        for rule in get_first_use_rules(rules)
                        if rule.agent == agent
                    }
                ),
            )

        manifest = [
            Row(*self._rule_sets.schema.names)(
                *astuple(rule),
                match_batch_ids[rule],
                get_first_use_batch_id(rule.agent),
            )
            for rule in rules
        ]
        if sorted(manifest) == sorted(self._current):
            return
        if pending_matches := {
            batch_id: rule
            for rule, batch_id in match_batch_ids.items()
            if batch_id not in self._matches.batches
        }:
            # Evaluate each match key as a temporary rule whose agent field holds the batch ID.
            temp_rules = [
                Rule(0, batch_id, *_match_key(rule), "", False)
                for batch_id, rule in pending_matches.items()
            ]
            grouped_matches = match_rules(events, temp_rules).groupBy(
                "event_id", "nwo", F.col("agent").alias("batch")
            )
            self._matches.apply_all(
                grouped_matches.agg(F.min("ts").alias("ts")),
                even_if_empty=list(pending_matches),
            )
        if pending_first_uses := [
            row for row in manifest if row.first_uses not in self._first_uses.batches
        ]:
            detections = self._detections(pending_first_uses).filter(
                "sets_first_use and ts is not null"
            )
            grouped_detections = detections.groupBy(
                "nwo", "agent", F.col("first_uses").alias("batch")
            )
            batch_ids = [row.first_uses for row in pending_first_uses]
            self._first_uses.apply_all(
                grouped_detections.agg(F.min("ts").alias("first_use_date")),
                even_if_empty=batch_ids,
            )
        self._rule_sets.apply(
            str(len(self._rule_sets.batches)),
            create_local_df(self._spark, manifest, _RULE_SETS.schema),
        )
        self._current = manifest

    def _detections(self, manifest: Sequence[Row]) -> DataFrame:
        matches = self._matches.history(
            *{row.matches for row in manifest}
        ).withColumnRenamed("batch", "matches")
        return matches.join(
            broadcast_if_small(
                create_local_df(self._spark, manifest, _RULE_SETS.schema)
            ),
            "matches",
        )


def _match_key(rule: Rule) -> tuple[str, str, str, str]:
    return rule.kind, rule.field, rule.match_type, ascii_lower_str(rule.pattern)


def _name(*parts: str) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:24]
