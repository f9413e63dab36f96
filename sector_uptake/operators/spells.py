"""Sessionize an agent's commits in a repository into spells: periods of use without a long inactivity gap.

Time is bucketed into slots as wide as the maximum allowed gap. Commits in one slot always belong to
the same spell, so each slot's first and last timestamps determine all spell boundaries, and even the
busiest repository reduces to a few rows per year.

A *tally* is a partial aggregate with ``agent``, ``nwo``, a sorted list of ``slots``, and the number of ``commits``
seen in exactly those slots. The list has multiple entries only if fetches of a commit disagree on its timestamp.
A single-slot tally also has that slot's ``first_ts`` and ``last_ts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sector_uptake.functions.dates import MICROS_PER_HOUR, micros_between
from sector_uptake.operators.adoptions import REPO_KEY

PAUSE_HOURS = 14 * 24
TALLY_SCHEMA = "agent string, nwo string, slots array<bigint>, commits bigint, first_ts timestamp, last_ts timestamp"


def time_slot(timestamp_col: str, max_gap_hours: int) -> Column:
    return F.floor(F.unix_seconds(timestamp_col) / (max_gap_hours * 3600))


def merge_tallies(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(*REPO_KEY, "slots").agg(
        F.sum("commits").alias("commits"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def sessionize_tallies(tallies: DataFrame, max_gap_hours: int) -> DataFrame:
    """Aggregate merged tallies into one row per spell, with its start, end and distinct commit count."""
    slot_window = Window.partitionBy(*REPO_KEY).orderBy("slot")
    previous_end = F.max("last_ts").over(
        slot_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        tallies.withColumn("slot", F.explode("slots"))
        .withColumn(
            "breaks",
            micros_between(previous_end, "first_ts") > max_gap_hours * MICROS_PER_HOUR,
        )
        .withColumn("spell", F.count_if("breaks").over(slot_window))
        .select(*tallies.columns, "spell")
        .distinct()
        .groupBy(*REPO_KEY, "spell")
        .agg(
            F.min("first_ts").alias("spell_start"),
            F.max("last_ts").alias("spell_end"),
            F.sum("commits").alias("commit_count"),
        )
        .drop("spell")
    )
