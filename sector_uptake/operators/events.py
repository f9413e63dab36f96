"""Crawled commits and pull requests: schema unification, deduplication and study scope filtering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sector_uptake.functions.dates import Period, format_month, utc_month
from sector_uptake.operators import repos as repo_rows
from sector_uptake.operators.groups import latest_per_key
from sector_uptake.operators.joins import filter_by_keys
from sector_uptake.operators.matching import (
    DETECTION_KEY,
    EVENT_KEY,
    Events,
    with_matches,
)
from sector_uptake.operators.placement import TASK, repartition_by_month
from sector_uptake.sources.frames import union_all
from sector_uptake.sources.rules import COMMIT, PULL, Rule

TEXT_COLUMNS = ("author", "title", "body", "head_branch")
_TEXT_BY_KIND = {
    COMMIT: (
        "author",
        "string(null) as title",
        "message as body",
        "string(null) as head_branch",
    ),
    PULL: ("author", "title", "description as body", "head_branch"),
}


def union_events(events: Events, *extra_columns: str) -> DataFrame:
    """Union all fetches into a common schema, where ``body`` is the commit message or pull request description."""
    return union_all(
        df.selectExpr(
            f"'{kind}' as kind",
            "nwo",
            "event_id",
            "ts",
            "collected_at",
            *_TEXT_BY_KIND[kind],
            *extra_columns,
        )
        for kind, df in events.items()
    )


def get_latest_fetches(events: Events) -> DataFrame:
    """Return each event's latest fetch, fetch count and first collection time, using one scan and one shuffle."""
    return _latest(union_events(events), EVENT_KEY)


def get_latest_fetches_by_month(events: Events) -> DataFrame:
    """Like ``get_latest_fetches``, but in balanced partitions that each cover few kinds and months.

    The text columns are still shuffled only once.
    """
    return _latest(
        repartition_by_month(union_events(events).drop("head_branch")),
        [*EVENT_KEY, TASK],
    )


def _latest(fetches: DataFrame, keys: Sequence[str]) -> DataFrame:
    # A distinct count would shuffle the text columns twice. The set holds one timestamp per crawl, even with duplicates.
    fetch_count = F.size(F.collect_set("collected_at")).cast("long").alias("fetches")
    first_collected_at = F.min("collected_at").alias("first_collected_at")
    month = format_month(utc_month("ts")).alias("month")
    return latest_per_key(
        fetches,
        keys,
        ["ts", "author", "title", "body"],
        fetch_count,
        first_collected_at,
    ).select(
        "kind",
        "nwo",
        "event_id",
        "ts",
        month,
        "author",
        "title",
        "body",
        "fetches",
        "first_collected_at",
    )


def get_detection_texts(events: Events, rules: Sequence[Rule]) -> DataFrame:
    """Return each detection's matched rule IDs (``rules``) and the text columns of its latest matching fetch."""
    matches_by_kind = {
        kind: with_matches(df, kind, rules) for kind, df in events.items()
    }
    fetches = union_events(matches_by_kind, "rule.agent", "rule.rule_id")
    return latest_per_key(
        fetches, DETECTION_KEY, TEXT_COLUMNS, F.collect_set("rule_id").alias("rules")
    )


def count_scope_outcomes(events: Events, repos: DataFrame, period: Period) -> DataFrame:
    """Count ``rows`` per kind, repository and ``outcome``, which is kept or the first exclusion reason."""
    timing = (
        F.when(F.col("ts").isNull(), "undated")
        .when(period.is_ahead("ts"), "before")
        .when(period.is_past("ts"), "after")
        .otherwise("kept")
    )
    visibility = repo_rows.current(repos, "is_public").selectExpr(
        "nwo", "is_public is true as visible"
    )
    outcome = (
        F.when(F.col("visible"), F.col("timing"))
        .when(~F.col("visible"), "not_public")
        .otherwise("unknown_repo")
    )
    return (
        union_events(events)
        .groupBy("kind", "nwo", timing.alias("timing"))
        .agg(F.count("*").alias("rows"))
        .join(visibility, "nwo", "left")
        .select("kind", "nwo", "timing", outcome.alias("outcome"), "rows")
    )


def filter_in_scope(
    df: DataFrame, kind: str, outcomes: DataFrame, period: Period
) -> DataFrame:
    """Return the rows that ``count_scope_outcomes`` counts as kept.

    Few repositories are private or unknown. Anti-joining on those, instead of joining on the public ones,
    keeps the lookup broadcastable for much larger inputs and avoids shuffling the text columns. Above the
    broadcast limit, a Bloom filter on the names restricts the shuffle to rows that may be excluded.
    """
    excluded_repos = outcomes.filter(
        (F.col("kind") == kind) & F.expr("timing = 'kept' and outcome != 'kept'")
    )
    return filter_by_keys(
        df.filter(period.contains("ts")), excluded_repos, ["nwo"], "left_anti"
    ).select(df.columns)


def summarize_scope(outcomes: DataFrame) -> DataFrame:
    """Count rows and distinct repositories per kind and outcome."""
    return outcomes.groupBy("kind", "outcome").agg(
        F.sum("rows").alias("row_count"), F.count_distinct("nwo").alias("repo_count")
    )
