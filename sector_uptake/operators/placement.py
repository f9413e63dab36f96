"""Repartition fetches so that one shuffle serves both deduplication and writing by month.

Selecting an event's latest fetch requires its rows in one partition, and avoiding small files requires a month's rows
in few partitions. Run separately, these steps shuffle the text columns twice. Instead, a pass over only keys and dates
counts the events per month. Each month gets a contiguous range of offsets, the full range is split into equal
partitions, and the hash of an event's key determines its offset within its month. Large months therefore span as many
partitions as they need.

Events are identified only by kind and key hash here, so a hash collision may add a file but never changes the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sector_uptake.functions.dates import utc_month
from sector_uptake.operators.joins import HotKeys, broadcast_if_small
from sector_uptake.operators.matching import EVENT_KEY
from sector_uptake.session import materialize_step

TASK = "_task"
EVENTS_PER_TASK = 500_000
# Sentinel for null dates. Months are encoded as the epoch day they start on, and none starts on epoch day 1.
_UNDATED = 1


def repartition_by_month(fetches: DataFrame) -> DataFrame:
    """Repartition fetches by a new ``TASK`` column, so grouping by it and the event key needs no further shuffle.

    Exact duplicate rows are also removed for hot event keys.
    """
    month = F.coalesce(F.unix_date(utc_month("ts")), F.lit(_UNDATED))
    routing_cols = {"_lot": F.xxhash64(*EVENT_KEY), "_month": month}
    event_counts = materialize_step(
        _count_events_by_month(fetches.withColumns(routing_cols))
    )
    month_offsets = materialize_step(_compute_month_offsets(event_counts))
    total_events = month_offsets.agg(F.sum("_events")).first()[0] or 1
    num_partitions = max(
        fetches.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_events / EVENTS_PER_TASK),
    )

    reduced_fetches = (
        HotKeys.find(fetches, EVENT_KEY)
        .reduce_first(fetches, lambda df: df.distinct())
        .withColumns(routing_cols)
    )
    month_overrides = event_counts.filter("_lot is not null").select(
        "kind", "_lot", F.col("_month").alias("_latest")
    )
    with_latest_month = reduced_fetches.join(
        broadcast_if_small(month_overrides), ["kind", "_lot"], "left"
    )
    with_latest_month = with_latest_month.withColumn(
        "_month", F.coalesce("_latest", "_month")
    )
    event_offset = F.col("_before") + F.pmod("_lot", "_events")
    partition_id = F.call_function(
        "div", event_offset, F.lit(math.ceil(total_events / num_partitions))
    ).cast("int")
    with_offsets = with_latest_month.join(
        broadcast_if_small(month_offsets), ["kind", "_month"], "left"
    )
    return with_offsets.select(
        *fetches.columns, F.zeroifnull(partition_id).alias(TASK)
    ).repartitionById(num_partitions, TASK)


def _count_events_by_month(fetches: DataFrame) -> DataFrame:
    """Count ``_events`` per kind and month of latest fetch. Events that changed month keep their hash (``_lot``)."""
    events = fetches.groupBy("_lot", "kind").agg(
        F.max_by("_month", "collected_at").alias("latest"),
        (F.min("_month") < F.max("_month")).alias("moved"),
    )
    event_months = events.select(
        "kind",
        F.col("latest").alias("_month"),
        F.when(F.col("moved"), F.col("_lot")).alias("_lot"),
    )
    return event_months.groupBy(event_months.columns).agg(F.count("*").alias("_events"))


def _compute_month_offsets(event_counts: DataFrame) -> DataFrame:
    """Return the event count (``_events``) and starting offset (``_before``) per kind and month."""
    monthly_counts = event_counts.groupBy("kind", "_month").agg(
        F.sum("_events").alias("_events")
    )
    preceding_window = Window.orderBy("kind", "_month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return monthly_counts.withColumn(
        "_before", F.zeroifnull(F.sum("_events").over(preceding_window))
    )
