"""Detection quality metrics: audit verdicts, rule yield and missed detections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sector_uptake.functions.dates import format_month, utc_month
from sector_uptake.functions.text import build_alternation_regex, ascii_lower
from sector_uptake.operators.groups import (
    collect_distinct_by_bitmask,
    running_total,
    sum_if,
)
from sector_uptake.operators.matching import DETECTION_KEY
from sector_uptake.sources.frames import create_local_df
from sector_uptake.sources.rules import Rule

TRAILER_PREFIX = "co-authored-by:"
_LINE_PADDING = " \t\r"
# Flags: ASCII case-insensitive (i), multiline (m), and line feed as the only line terminator (d).
_TRAILER_LINE = rf"(?imd)^[{_LINE_PADDING}]*({TRAILER_PREFIX}.*)"


def verdicts(audits: DataFrame) -> DataFrame:
    """Return the ``verdict`` of each audited detection's latest completed audit, or null if all are pending."""
    completed_audit_id = F.when(F.col("confirmed").isNotNull(), F.col("audit_id"))
    return audits.groupBy(*DETECTION_KEY).agg(
        F.max_by("confirmed", completed_audit_id).alias("verdict")
    )


def precision(audits: DataFrame) -> DataFrame:
    """Count audited, judged and confirmed detections per agent, and compute precision as confirmed / judged."""
    return (
        verdicts(audits)
        .groupBy("agent")
        .agg(
            F.count("*").alias("audited"),
            F.count("verdict").alias("judged"),
            F.count_if("verdict").alias("confirmed_count"),
            F.expr("avg(double(verdict)) as precision"),
        )
    )


def estimate_adjusted_adoption(matches: DataFrame, audits: DataFrame) -> DataFrame:
    """Count newly detected repositories per agent and month, with an expected count adjusted for false positives.

    If a detection is a false positive with probability q, a repository's first true positive falls in a month with
    k detections, after n earlier ones, with probability q^n (1 - q^k).
    """
    monthly_detections = (
        matches.filter("sets_first_use and ts is not null")
        .groupBy(*DETECTION_KEY)
        .agg(utc_month(F.min("ts")).alias("month_start"))
        .groupBy("nwo", "agent", "month_start")
        .count()
        .withColumn(
            "earlier",
            running_total("count", "month_start", "nwo", "agent") - F.col("count"),
        )
    )
    # Pre-aggregate repositories with the same counts, because the join key has low cardinality.
    repo_counts = monthly_detections.groupBy(
        "agent", "month_start", "earlier", "count"
    ).agg(F.count("*").alias("repos"))
    p_false_positive = 1 - F.col("precision")
    p_first_true_positive = p_false_positive ** F.col("earlier") * (
        1 - p_false_positive ** F.col("count")
    )
    return (
        repo_counts.join(
            precision(audits).select("agent", "precision"), "agent", "left"
        )
        .groupBy("agent", format_month("month_start").alias("month"), "precision")
        .agg(
            sum_if(F.col("earlier") == 0, "repos").alias("new_repos"),
            F.sum(F.col("repos") * p_first_true_positive).alias("expected_new_repos"),
        )
        .withColumn(
            "expected_cumulative", running_total("expected_new_repos", "month", "agent")
        )
    )


def compute_verdict_agreement(audits: DataFrame) -> DataFrame:
    """Compute per-agent agreement and Cohen's kappa between the first and last verdicts of re-audited detections."""
    return (
        audits.filter("confirmed is not null")
        .groupBy(*DETECTION_KEY)
        .agg(
            F.min_by("confirmed", "audit_id").alias("earlier"),
            F.max_by("confirmed", "audit_id").alias("later"),
            F.count("*").alias("verdicts"),
        )
        .filter("verdicts > 1")
        .groupBy("agent")
        .agg(
            F.count("*").alias("judged_twice"),
            F.expr("count_if(earlier and not later) as withdrawn"),
            F.expr("count_if(later and not earlier) as reinstated"),
            F.expr("avg(double(earlier = later)) as agreement"),
            F.expr("avg(double(earlier)) as p"),
            F.expr("avg(double(later)) as q"),
        )
        .selectExpr(
            "* except (p, q)",
            "1 - try_divide(1 - agreement, p * (1 - q) + q * (1 - p)) as kappa",
        )
    )


def compute_rule_yield(
    matches: DataFrame, rules: Sequence[Rule], audits: DataFrame
) -> DataFrame:
    """Compute total detections, exclusive detections and precision per rule, including rules with no matches."""
    rule_stats = (
        matches.groupBy(*DETECTION_KEY)
        .agg(
            collect_distinct_by_bitmask(
                "rule_id", [rule.rule_id for rule in rules], "bigint"
            ).alias("rules")
        )
        .join(verdicts(audits), list(DETECTION_KEY), "left")
        .selectExpr(
            "nwo", "verdict", "size(rules) = 1 as alone", "explode(rules) as rule_id"
        )
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("detections"),
            F.count_distinct("nwo").alias("repo_count"),
            F.count_if("alone").alias("sole_detections"),
            F.count("verdict").alias("judged"),
            F.expr("avg(double(verdict)) as precision"),
        )
    )
    rule_rows = [(rule.rule_id, rule.agent) for rule in rules]
    rules_df = create_local_df(
        matches.sparkSession, rule_rows, "rule_id bigint, agent string"
    )
    return rules_df.join(rule_stats, "rule_id", "left").fillna(
        0, ["detections", "repo_count", "sole_detections", "judged"]
    )


def find_unknown_trailers(commits: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Find co-authors whose trailers match no message rule, with commit and repository counts and first-seen time."""
    lines = F.regexp_extract_all("message", F.lit(_TRAILER_LINE), 1)
    trailers = commits.select(
        "nwo", "event_id", "collected_at", F.explode(lines).alias("line")
    )
    line = F.btrim("line", F.lit(_LINE_PADDING))
    is_known = line.rlike(
        "(?i)"
        + build_alternation_regex(
            [rule.pattern for rule in rules if rule.field == "message"]
        )
    )
    coauthor = F.btrim(
        F.substr(line, F.lit(len(TRAILER_PREFIX) + 1)), F.lit(_LINE_PADDING)
    )
    return (
        trailers.filter(~is_known & (coauthor != ""))
        .withColumn("coauthor", ascii_lower(coauthor))
        .groupBy("coauthor", "nwo")
        .agg(
            F.count_distinct("event_id").alias("commits"),
            F.min("collected_at").alias("first_seen"),
        )
        .groupBy("coauthor")
        .agg(
            F.sum("commits").alias("commit_count"),
            F.count("*").alias("repo_count"),
            F.min("first_seen").alias("first_seen"),
        )
    )


def estimate_capture_recapture(matches: DataFrame, first_use: DataFrame) -> DataFrame:
    """Compute the Lincoln-Petersen estimate of each agent's adopters from two samples and their overlap."""
    delivered = first_use.filter("nwo is not null").selectExpr("agent", "nwo", "false")
    return (
        matches.selectExpr("agent", "nwo", "true as by_rules")
        .union(delivered)
        .groupBy("agent", "nwo")
        .agg(
            F.expr("bool_or(by_rules) as detected"),
            F.expr("bool_or(not by_rules) as delivered"),
        )
        .groupBy("agent")
        .agg(
            F.expr("count_if(detected) as detected"),
            F.expr("count_if(delivered) as delivered"),
            F.expr("count_if(detected and delivered) as in_both"),
        )
        .selectExpr(
            "*",
            "try_divide(double(detected) * delivered, in_both) as estimated_total",
            "try_divide(delivered - in_both, delivered) as miss_rate",
        )
    )
