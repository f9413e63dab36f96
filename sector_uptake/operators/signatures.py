"""Discover agent signatures that existing rules don't cover.

A signature is text that starts appearing in repositories when they adopt an agent. Every author, line, first title word
and branch prefix is a candidate *pattern*. A pattern is predictive of an agent if, in most repositories that contain
it, it first occurs close to that agent's first-use date as recorded by a separate collector.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sector_uptake.functions.dates import MICROS_PER_HOUR, micros_between
from sector_uptake.functions.text import ascii_lower
from sector_uptake.operators.adoptions import REPO_KEY
from sector_uptake.operators.joins import filter_by_keys, skew_safe_join
from sector_uptake.operators.matching import Events, with_matched_agents
from sector_uptake.session import materialize_step
from sector_uptake.sources.frames import union_all
from sector_uptake.sources.rules import TESTABLE_FIELDS, Rule

PATTERN_KEY = ("pattern", "field", "kind")
PADDING = " \t\r"
# The match type a rule needs in order to match a pattern extracted from each field.
MATCH_TYPE_OF_FIELD = {
    "author": "equals",
    "message": "contains",
    "description": "contains",
    "title": "prefix",
    "head_branch": "prefix",
}


def extract_candidate_patterns(events: Events) -> DataFrame:
    """Extract trimmed, lowercase patterns from each timestamped event, with its ``nwo`` and ``ts``."""

    def extract_for_kind(kind: str, df: DataFrame) -> DataFrame:
        fields = [
            F.struct(F.lit(name).alias("field"), _cuts(name).alias("cuts"))
            for name in TESTABLE_FIELDS[kind]
        ]
        by_field = df.filter("ts is not null").select(
            "nwo", "ts", F.inline(F.array(*fields))
        )
        return by_field.select(
            "nwo",
            "ts",
            F.lit(kind).alias("kind"),
            "field",
            F.explode("cuts").alias("pattern"),
        )

    raw_patterns = union_all(extract_for_kind(kind, df) for kind, df in events.items())
    trimmed = raw_patterns.withColumn(
        "pattern", F.btrim("pattern", F.lit(PADDING))
    ).filter("pattern != ''")
    return trimmed.withColumn("pattern", ascii_lower("pattern"))


def _cuts(field: str) -> Column:
    if field == "author":
        return F.array(field)
    if field == "title":
        return F.array(F.substring_index(field, " ", 1))
    if field == "head_branch":
        return F.array(F.left(field, F.instr(field, "/")))
    return F.split(field, "\n")


def find_first_occurrences(patterns: DataFrame, min_repos: int) -> DataFrame:
    """Return the earliest ``ts`` per repository for each pattern that may occur in at least ``min_repos`` repositories.

    Most lines occur only once, so a first pass counts hashes and only recurring patterns are shuffled as text. A hash
    collision can only cause a false positive, which passes a rare pattern on to the exact count.
    """
    hashed = patterns.withColumn("hash", F.xxhash64(*PATTERN_KEY))
    frequent_hashes = materialize_step(
        hashed.groupBy("hash")
        .count()
        .filter(F.col("count") >= min_repos)
        .select("hash")
    )
    return (
        filter_by_keys(hashed, frequent_hashes, ["hash"])
        .groupBy(*PATTERN_KEY, "nwo")
        .agg(F.min("ts").alias("ts"))
    )


def find_predictive_patterns(
    events: Events, first_use: DataFrame, hours: int, min_hits: int, min_share: float
) -> DataFrame:
    """Return ``repo_count`` and ``hits`` (first occurrences within ``hours`` of first use) per agent and pattern."""
    earliest_uses = first_use.groupBy(*REPO_KEY).agg(
        F.min("first_use_date").alias("date")
    )
    uses_per_repo = earliest_uses.groupBy("nwo").agg(
        F.collect_list(F.struct("agent", "date")).alias("uses")
    )
    uses_in_window = F.filter(
        "uses",
        lambda use: F.abs(micros_between("ts", use["date"])) <= hours * MICROS_PER_HOUR,
    )
    # Each first occurrence yields one null-agent row for the pattern's repository count, plus one row per matched agent.
    agent = F.explode(
        F.array_append(F.coalesce(uses_in_window["agent"], F.array()), None)
    ).alias("agent")
    occurrences = skew_safe_join(
        materialize_step(
            find_first_occurrences(extract_candidate_patterns(events), min_hits)
        ),
        uses_per_repo,
        ["nwo"],
        "left",
    )
    return (
        occurrences.select(*PATTERN_KEY, agent)
        .groupBy(*PATTERN_KEY, "agent")
        .agg(F.count("*").alias("hits"))
        .withColumn("repo_count", F.max("hits").over(Window.partitionBy(*PATTERN_KEY)))
        .select(
            "agent",
            "kind",
            "field",
            "pattern",
            "repo_count",
            "hits",
            F.expr("hits / repo_count as share"),
        )
        .filter(
            F.col("agent").isNotNull()
            & (F.col("hits") >= min_hits)
            & (F.col("share") >= min_share)
        )
    )


def with_known_flag(patterns: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``known``: whether a rule for the same agent would match an event whose field equals the pattern."""

    def flag_for_kind(kind: str) -> DataFrame:
        fields = {
            name: F.when(F.col("field") == name, F.col("pattern"))
            for name in TESTABLE_FIELDS[kind]
        }
        evaluated = with_matched_agents(
            patterns.filter(F.col("kind") == kind).withColumns(fields), kind, rules
        )
        return evaluated.select(
            *patterns.columns, F.array_contains("agents", F.col("agent")).alias("known")
        )

    return union_all(map(flag_for_kind, TESTABLE_FIELDS))


def patterns_to_rules(patterns: DataFrame, first_id: int) -> DataFrame:
    """Convert patterns to detection rules, with IDs increasing from ``first_id`` by agent and descending hits."""
    match_types = F.create_map(
        *(F.lit(text) for pair in MATCH_TYPE_OF_FIELD.items() for text in pair)
    )
    return patterns.orderBy("agent", F.desc("hits"), *PATTERN_KEY).select(
        (first_id + F.monotonically_increasing_id()).alias("rule_id"),
        "agent",
        "kind",
        "field",
        match_types[F.col("field")].alias("match_type"),
        "pattern",
        F.lit("proposed").alias("signal"),
        F.lit(True).alias("sets_first_use"),
    )
