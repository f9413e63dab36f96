"""Monitor an ongoing crawl for drift in rule match rates and for incomplete months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sector_uptake.functions.dates import (
    MICROS_PER_DAY,
    Period,
    format_month,
    calendar_months_between,
    utc_day,
    utc_month,
)
from sector_uptake.operators.events import union_events
from sector_uptake.operators.groups import running_total, zero_fill
from sector_uptake.operators.joins import broadcast_if_small
from sector_uptake.operators.matching import Events, match_rules
from sector_uptake.session import materialize, materialize_step
from sector_uptake.sources.frames import create_local_df
from sector_uptake.sources.rules import Rule

BASELINE_MONTHS = 3


def detect_drift(events: Events, rules: Sequence[Rule], period: Period) -> DataFrame:
    """Return matched rows, rows expected at the trailing baseline rate, and a drift ``status`` per rule and month."""
    events_in_period = {
        kind: df.filter(period.contains("ts")) for kind, df in events.items()
    }
    month = utc_month("ts").alias("month_start")
    event_counts = (
        union_events(events_in_period)
        .groupBy("kind", month)
        .agg(F.count("*").alias("event_rows"))
    )
    match_counts = (
        match_rules(events_in_period, rules)
        .groupBy("rule_id", month)
        .agg(F.count("*").alias("matched_rows"))
    )
    rule_rows = [(rule.rule_id, rule.agent, rule.kind) for rule in rules]

    baseline_window = (
        Window.partitionBy("rule_id")
        .orderBy("month_start")
        .rowsBetween(-BASELINE_MONTHS, -1)
    )
    baseline_rate = F.sum("matched_rows").over(baseline_window) / F.sum(
        "event_rows"
    ).over(baseline_window)
    status = (
        F.when(F.col("expected_rows").isNull(), "no_baseline")
        .when(_significantly_exceeds("expected_rows", "matched_rows"), "dropped")
        .when(_significantly_exceeds("matched_rows", "expected_rows"), "surged")
        .otherwise("steady")
    )
    return (
        create_local_df(
            event_counts.sparkSession,
            rule_rows,
            "rule_id bigint, agent string, kind string",
        )
        .join(event_counts, "kind")
        .join(match_counts, ["rule_id", "month_start"], "left")
        .fillna(0, ["matched_rows"])
        .withColumns(
            {
                "month": format_month("month_start"),
                "expected_rows": baseline_rate * F.col("event_rows"),
            }
        )
        .select(
            "rule_id",
            "agent",
            "month",
            "event_rows",
            "matched_rows",
            "expected_rows",
            status.alias("status"),
        )
    )


def _significantly_exceeds(larger_col: str, smaller_col: str) -> Column:
    """Return whether ``larger_col`` is over twice ``smaller_col`` and over three Poisson standard deviations above it."""
    return F.expr(
        f"{larger_col} > 2 * {smaller_col} and {larger_col} - {smaller_col} > 3 * sqrt({larger_col})"
    )


def nowcast(matches: DataFrame, period: Period) -> DataFrame:
    """Return observed first uses, estimated completeness and the expected total per agent and month.

    Uses the chain-ladder method: older months give the fraction of first uses known after k months
    that were already known after k - 1, and a recent month's completeness is the product of its
    remaining fractions. Development periods end at the crawl's current offset within the month. On the
    11th, the open month is therefore compared with earlier months as of their own 11th.
    """
    agent_window = Window.partitionBy("agent")
    first_uses = materialize(
        matches.filter(F.col("sets_first_use") & period.contains("ts"))
        .groupBy("agent", "nwo")
        .agg(
            F.min(F.struct("ts", "collected_at")).alias("first"),
            F.max("collected_at").alias("last_seen"),
        )
    )
    latest_crawl_times = materialize_step(
        first_uses.groupBy("agent").agg(F.max("last_seen").alias("now"))
    )
    as_of_date = utc_day("now")
    month_start = utc_month("first.ts")
    is_after_cutoff = (
        _micros_since_month_start("first.collected_at")
        > _micros_since_month_start("now")
    ) & (as_of_date < F.last_day(as_of_date))
    delay = calendar_months_between(
        month_start, utc_month("first.collected_at")
    ) + is_after_cutoff.cast("int")
    development_cols = {
        "delay": F.greatest(delay, F.lit(0)),
        "age": F.greatest(calendar_months_between(month_start, as_of_date), F.lit(0)),
    }
    arrival_counts = (
        first_uses.join(broadcast_if_small(latest_crawl_times), "agent")
        .withColumns({"month_start": month_start, **development_cols})
        .groupBy("agent", "month_start", *development_cols)
        .agg(F.count("*").alias("arrived"))
    )
    development_triangle = zero_fill(
        arrival_counts,
        ["agent", "month_start", "age"],
        "delay",
        F.sequence(F.lit(0), "age"),
        ["arrived"],
    )
    following_window = agent_window.orderBy("delay").rowsBetween(
        1, Window.unboundedFollowing
    )
    return (
        development_triangle.withColumn(
            "known", running_total("arrived", "delay", "agent", "month_start")
        )
        .groupBy("agent", "delay")
        .agg(
            F.expr("1 - try_divide(sum(arrived), sum(known)) as known_before"),
            F.expr("max(if(delay = age, month_start, null)) as month_start"),
            F.expr("max(if(delay = age, known, null)) as known_repos"),
        )
        .withColumn(
            "completeness",
            F.coalesce(F.product("known_before").over(following_window), F.lit(1.0)),
        )
        .filter("month_start is not null")
        .select(
            "agent",
            format_month("month_start").alias("month"),
            "known_repos",
            "completeness",
            "delay",
        )
        .withColumns(
            {
                "expected_repos": F.try_divide("known_repos", "completeness"),
                "is_open": F.col("delay") == 0,
            }
        )
        .drop("delay")
    )


def _micros_since_month_start(timestamp_col: str) -> Column:
    return (
        F.unix_micros(timestamp_col)
        - F.unix_date(utc_month(timestamp_col)) * MICROS_PER_DAY
    )
