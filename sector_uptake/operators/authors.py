"""Measure self-selection by comparing authors who credit an agent with those who do not."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sector_uptake.functions.dates import Period, utc_day
from sector_uptake.functions.literals import literal_array
from sector_uptake.functions.text import is_bot
from sector_uptake.operators.detections import agents_matched
from sector_uptake.operators.events import union_events
from sector_uptake.operators.matching import Events, with_matches
from sector_uptake.sources.frames import append_row
from sector_uptake.sources.rules import Rule


def measure_self_selection(
    events: Events, rules: Sequence[Rule], agents: Sequence[str], period: Period
) -> DataFrame:
    """Compare mean pre-period activity of attributing and non-attributing authors, per agent and ``measure``."""
    human_events = {
        kind: df.filter((F.col("author") != "") & ~is_bot("author"))
        for kind, df in events.items()
    }
    measures = {
        "events": F.count_distinct("event_id", "kind"),
        "repos": F.count_distinct("nwo"),
        "active_days": F.count_distinct(utc_day("ts")),
    }
    prior_events_by_author = (
        union_events(human_events).filter(period.is_ahead("ts")).groupBy("author")
    )
    population = prior_events_by_author.agg(
        *[count.alias(name) for name, count in measures.items()]
    )
    matches = {
        kind: with_matches(df.filter(period.contains("ts")), kind, rules)
        for kind, df in human_events.items()
    }
    attributions = (
        union_events(matches, "rule.agent")
        .groupBy("author")
        .agg(agents_matched(rules).alias("credited"))
    )

    # Append an all-null row so every agent and measure appears in the output even if there are no authors.
    authors = append_row(
        population.join(attributions, "author", "left").drop("author"),
        *[None] * (len(measures) + 1),
    )
    unpivoted = authors.unpivot("credited", list(measures), "measure", "value")
    is_attributing = F.array_contains("credited", F.col("agent")).eqNullSafe(True)
    attributing_value = F.when(is_attributing, F.col("value"))
    other_value = F.when(~is_attributing, F.col("value"))
    return (
        unpivoted.withColumn("agent", F.explode(literal_array(agents)))
        .groupBy("agent", "measure")
        .agg(
            F.count(attributing_value).alias("attributing"),
            F.count(other_value).alias("others"),
            F.avg(attributing_value).alias("attributing_mean"),
            F.avg(other_value).alias("others_mean"),
            F.try_divide(
                F.avg(attributing_value) - F.avg(other_value), F.stddev_samp("value")
            ).alias("std_difference"),
        )
    )
