"""Derive first-use dates, conform legacy deliveries, and merge and compare versions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sector_uptake.functions.dates import (
    Period,
    format_month,
    parse_instant,
    utc_midnight,
    utc_month,
)
from sector_uptake.operators import repos as repo_rows
from sector_uptake.operators.adoptions import REPO_KEY
from sector_uptake.operators.groups import running_total

_LOGGED_METRICS = ("inserted", "moved_earlier", "changed_month")


def earliest_or_null(first_use: DataFrame) -> DataFrame:
    """Return the earliest date per agent and non-null repository, or null if it has no date."""
    with_repo_name = first_use.filter("nwo is not null")
    return with_repo_name.groupBy(*REPO_KEY).agg(
        F.min("first_use_date").alias("first_use_date")
    )


def earliest(first_use: DataFrame) -> DataFrame:
    """Return the earliest date per agent and repository, dropping rows with a null repository or date."""
    return earliest_or_null(first_use.filter("first_use_date is not null"))


def derive_from_matches(matches: DataFrame) -> DataFrame:
    """Derive first uses from the earliest dated match of any rule with ``sets_first_use``."""
    return earliest(
        matches.filter("sets_first_use").withColumnRenamed("ts", "first_use_date")
    )


def derive_from_matches_in_scope(
    matches: DataFrame, repos: DataFrame, period: Period
) -> DataFrame:
    """Derive first uses within the period for public repositories.

    The visibility join runs after aggregation, when even the largest repository has only one row per agent.
    """
    first_use = derive_from_matches(matches.filter(period.contains("ts")))
    return first_use.join(repo_rows.public(repos), "nwo", "left_semi").select(
        "agent", "nwo", "first_use_date"
    )


def conform_legacy(legacy: DataFrame) -> DataFrame:
    """Map legacy deliveries to the current schema and add a date parsing ``status``: ok, missing or unreadable."""
    parsed = legacy.select(
        "agent",
        F.col("repo_nwo").alias("nwo"),
        F.col("first_claude_commit").alias("raw_date"),
        parse_instant("first_claude_commit").alias("first_use_date"),
    )
    status = F.when(F.col("first_use_date").isNotNull(), "ok").when(
        F.trim("raw_date") != "", "unreadable"
    )
    return parsed.withColumns(
        {
            "month": format_month(utc_month("first_use_date")),
            "status": status.otherwise("missing"),
        }
    )


def compute_merge_actions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each repository's merged date and merge ``action``: inserted, updated or kept."""
    joined = _outer_join_earliest_dates(
        stored=stored, incoming=incoming.filter("first_use_date is not null")
    )
    merged_date = F.least("stored_date", "incoming_date")
    action = F.when(~F.col("in_stored"), "inserted").when(
        merged_date.eqNullSafe(F.col("stored_date")), "kept"
    )
    return joined.select(
        "agent",
        "nwo",
        merged_date.alias("first_use_date"),
        action.otherwise("updated").alias("action"),
    )


def reconcile(delivered: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each repository's delivered and derived dates, and whether they fall in the same month."""
    derived = matches.filter("sets_first_use").withColumnRenamed("ts", "first_use_date")
    has_date = "first_use_date is not null"
    status = (
        F.when(F.col("derived_date").isNull(), "only_delivered")
        .when(F.col("delivered_date").isNull(), "only_derived")
        .when(utc_month("delivered_date") == utc_month("derived_date"), "same_month")
        .otherwise("other_month")
    )
    joined = _outer_join_earliest_dates(
        delivered=delivered.filter(has_date), derived=derived.filter(has_date)
    )
    return joined.select(
        "agent", "nwo", "delivered_date", "derived_date", status.alias("status")
    )


def diff_dates(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each repository's old and new dates and the ``change``: gained, lost, earlier, later or same."""
    change = (
        F.when(~F.col("in_old"), "gained")
        .when(~F.col("in_new"), "lost")
        .when(F.col("new_date") < F.col("old_date"), "earlier")
        .when(F.col("new_date") > F.col("old_date"), "later")
        .otherwise("same")
    )
    return _outer_join_earliest_dates(old=old, new=new).select(
        "agent", "nwo", "old_date", "new_date", change.alias("change")
    )


def _outer_join_earliest_dates(**sides: DataFrame) -> DataFrame:
    """Full outer join the earliest dates of two inputs, implemented as a single aggregation over their union."""
    left, right = (
        df.select(*REPO_KEY, "first_use_date", F.lit(name).alias("side"))
        for name, df in sides.items()
    )
    side_filters = {name: F.col("side") == name for name in sides}
    min_dates = [
        F.min(F.when(condition, F.col("first_use_date"))).alias(f"{name}_date")
        for name, condition in side_filters.items()
    ]
    presence_flags = [
        F.bool_or(condition).alias(f"in_{name}")
        for name, condition in side_filters.items()
    ]
    return (
        left.union(right)
        .filter("nwo is not null")
        .groupBy(*REPO_KEY)
        .agg(*min_dates, *presence_flags)
    )


def compute_restatement(matches: DataFrame, cutoff: date) -> DataFrame:
    """Compare monthly first-use counts from crawls before ``cutoff`` with all crawls, and break down the changes."""
    pre_cutoff_ts = F.when(F.col("collected_at") < utc_midnight(cutoff), F.col("ts"))
    first_use_months = (
        matches.filter("sets_first_use and ts is not null")
        .groupBy(*REPO_KEY)
        .agg(
            utc_month(F.min(pre_cutoff_ts)).alias("old"),
            utc_month(F.min("ts")).alias("new"),
        )
    )
    is_old_month = F.col("old") == F.col("month_start")
    is_new_month = F.col("new") == F.col("month_start")
    return (
        _explode_old_and_new_months(first_use_months)
        .groupBy("agent", format_month("month_start").alias("month"))
        .agg(
            F.count_if(is_old_month).alias("repos_before"),
            F.count_if(is_new_month).alias("repos_now"),
            F.count_if(F.col("old").isNull()).alias("found"),
            F.count_if(is_new_month & ~is_old_month).alias("moved_in"),
            F.count_if(is_old_month & ~is_new_month).alias("moved_out"),
        )
    )


def _explode_old_and_new_months(df: DataFrame) -> DataFrame:
    """Emit each row for its ``new`` month, and again for its ``old`` month if that differs."""
    months = F.explode(F.array("new", F.nullif("old", "new")))
    return df.withColumn("month_start", months).filter("month_start is not null")


def compute_restated_changes(
    existing_offers: DataFrame, new_offers: DataFrame
) -> DataFrame:
    """Return the date and ``previous_date`` per crawl month for the repositories in ``new_offers``.

    Both inputs hold offers (first-use candidates) for those repositories: the earliest ``first_use_date`` per agent,
    repository and ``crawl_month``. The history from ``existing_offers`` is retracted with ``sign`` -1 and the history
    from all offers is added with +1, so a late-arriving offer also corrects subsequent months. A running minimum
    backfills any number of months in one pass.
    """
    signed_existing = existing_offers.withColumn("sign", F.explode(F.lit([-1, 1])))
    preceding_window = (
        Window.partitionBy(*REPO_KEY, "sign")
        .orderBy("crawl_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        signed_existing.unionByName(new_offers.withColumn("sign", F.lit(1)))
        .groupBy(*REPO_KEY, "sign", "crawl_month")
        .agg(F.min("first_use_date").alias("first_use_date"))
        .withColumn("previous_date", F.min("first_use_date").over(preceding_window))
    )


def monthly_adjustments(changes: DataFrame) -> DataFrame:
    """Convert signed changes to monthly count deltas: +1 in a repository's new month and -1 in its old month."""
    transitions = changes.filter(
        "previous_date is null or first_use_date < previous_date"
    ).select(
        "sign",
        "agent",
        utc_month("previous_date").alias("old"),
        utc_month("first_use_date").alias("new"),
    )
    exploded = _explode_old_and_new_months(
        transitions.filter("not old <=> new")
    ).withColumn("month", format_month("month_start"))
    return add_adjustments(
        exploded.withColumn("new_repos", F.expr("if(month_start = new, sign, -sign)"))
    )


def add_adjustments(adjustments: DataFrame) -> DataFrame:
    """Sum adjustments into monthly counts, dropping months that net to zero."""
    return (
        adjustments.groupBy("agent", "month")
        .agg(F.sum("new_repos").alias("new_repos"))
        .filter("new_repos != 0")
    )


def log_adjustments(changes: DataFrame) -> DataFrame:
    """Convert signed changes to log deltas: repositories inserted, moved earlier, and moved to another month."""
    conditions = (
        F.col("previous_date").isNull(),
        F.col("first_use_date") < F.col("previous_date"),
        utc_month("first_use_date") < utc_month("previous_date"),
    )
    deltas = {
        name: F.when(condition, F.col("sign")).otherwise(0)
        for name, condition in zip(_LOGGED_METRICS, conditions)
    }
    return add_log_adjustments(changes.withColumns(deltas))


def add_log_adjustments(adjustments: DataFrame) -> DataFrame:
    return adjustments.groupBy("agent", "crawl_month").agg(
        *[F.sum(name).alias(name) for name in _LOGGED_METRICS]
    )


def refresh_history(log: DataFrame) -> DataFrame:
    """Return the refresh log by ``batch``, with each agent's cumulative ``total_repos``."""
    history = log.withColumnRenamed("crawl_month", "batch")
    return history.withColumn(
        "total_repos", running_total("inserted", "batch", "agent")
    )
