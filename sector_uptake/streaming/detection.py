"""Streaming jobs over crawled commits and pull requests.

Every job resumes from the checkpoints in its output folder. ``files_per_batch`` limits the micro-batch size, and
``poll_seconds`` keeps the job running instead of returning once all available input is processed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_uptake.functions.dates import MICROS_PER_HOUR, micros_between, utc_day
from sector_uptake.operators import spells
from sector_uptake.operators.adoptions import REPO_KEY
from sector_uptake.operators.matching import (
    DETECTION_COLUMNS,
    match_rules,
    with_matched_agents,
)
from sector_uptake.sources import schemas
from sector_uptake.sources.inputs import Folders, Inputs
from sector_uptake.sources.landing import Landing
from sector_uptake.sources.outputs import OutputDir, Outputs
from sector_uptake.sources.rules import COMMIT, PULL, get_first_use_rules
from sector_uptake.sources.stored import BATCHES_PER_SNAPSHOT, StoredTableSpec
from sector_uptake.streaming import running


def _get_earliest_events(rows: DataFrame) -> DataFrame:
    earliest = F.min(F.struct("first_use_date", "kind", "event_id")).alias("first")
    return rows.groupBy(*REPO_KEY).agg(earliest).select("agent", "nwo", "first.*")


def _sum_daily_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("agent", "day").agg(
        F.sum("commit_count").alias("commit_count"),
        F.sum("repo_count").alias("repo_count"),
    )


def _get_latest_revisions(rows: DataFrame) -> DataFrame:
    """Keep the latest revision of all sessions per repository and agent, which drops sessions that were merged."""
    return rows.withColumn(
        "latest", F.expr("max(revision) over (partition by nwo, agent)")
    ).filter("revision = latest")


DETECTIONS = StoredTableSpec(
    "live_detections", "agent string, kind string, nwo string, event_id string"
)
FIRST_USE = StoredTableSpec(
    "live_first_use",
    "agent string, nwo string, first_use_date timestamp, kind string, event_id string",
    _get_earliest_events,
)
DAILY_ACTIVITY = StoredTableSpec(
    "live_daily_activity",
    "agent string, day date, commit_count bigint, repo_count bigint",
    _sum_daily_counts,
    BATCHES_PER_SNAPSHOT,
)


def build_usage_sessions_spec(pause_hours: int = spells.PAUSE_HOURS) -> StoredTableSpec:
    """Build the sessions table spec. Each session gap has its own table and state, since gaps can't be mixed."""
    columns = "agent string, nwo string, spell_start timestamp, spell_end timestamp, commit_count bigint"
    return StoredTableSpec(
        f"live_usage_spells_{pause_hours}h",
        f"{columns}, revision string",
        _get_latest_revisions,
    )


def stream_detections(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: OutputDir = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append each new detection to a stored table while the crawl runs.

    Refetched events are deduplicated, no matter how late they arrive.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    detections = running.deduplicate_stream(
        match_rules(_events(inputs, files_per_batch), inputs.rules).select(
            *DETECTION_COLUMNS
        )
    )
    table = outputs.stored(DETECTIONS)
    running.run(
        spark,
        [
            running.build_foreach_batch_writer(
                detections, outputs, "detections", table.apply
            )
        ],
        poll_seconds,
    )
    return table.read()


def stream_first_use(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: OutputDir = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain the earliest timestamped event per agent and repository while the crawl runs.

    History is often backfilled after recent events, so a stored date can still be replaced by an earlier one.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    matches = match_rules(
        _events(inputs, files_per_batch), get_first_use_rules(inputs.rules)
    )
    first_uses = _get_earliest_events(
        matches.filter("ts is not null").withColumnRenamed("ts", "first_use_date")
    )
    table = outputs.stored(FIRST_USE)
    running.run(
        spark,
        [
            running.build_foreach_batch_writer(
                first_uses, outputs, "first_use", table.apply
            )
        ],
        poll_seconds,
    )
    return table.read()


def _events(inputs: Inputs, files_per_batch: int | None) -> dict[str, DataFrame]:
    return {
        COMMIT: inputs.read_stream(schemas.COMMITS, files_per_batch),
        PULL: inputs.read_stream(schemas.PULLS, files_per_batch),
    }


def stream_daily_activity(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: OutputDir = None,
    *,
    timely_hours: int = 168,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain daily commit and repository counts per agent while the crawl runs.

    A row is counted if it was fetched within ``timely_hours`` after its event time. Other matching rows go to
    ``untimely_commits``. A timestamp far in the future does not cause other rows to be treated as late.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    commits = inputs.read_stream(schemas.COMMITS, files_per_batch)
    is_timely = (
        micros_between("ts", "collected_at")
        .between(0, timely_hours * MICROS_PER_HOUR)
        .eqNullSafe(True)
    )

    # Explode each match into two rows: one for the commit, and one with a null event_id for the repository.
    activity_keys = match_rules(
        {COMMIT: commits.filter(is_timely)}, inputs.rules
    ).select(
        "agent",
        utc_day("ts").alias("day"),
        "nwo",
        F.explode(F.array("event_id", F.lit(None))).alias("event_id"),
    )
    increments = running.deduplicate_stream(activity_keys).selectExpr(
        "agent",
        "day",
        "bigint(event_id is not null) as commit_count",
        "bigint(event_id is null) as repo_count",
    )
    table = outputs.stored(DAILY_ACTIVITY)
    counts_writer = running.build_foreach_batch_writer(
        increments,
        outputs,
        "daily_activity",
        lambda batch_id, rows: table.apply(batch_id, _sum_daily_counts(rows)),
    )
    untimely = with_matched_agents(
        commits.filter(~is_timely), COMMIT, inputs.rules
    ).filter("size(agents) > 0")
    untimely_writer = running.build_checkpointed_writer(
        untimely, outputs, "untimely_commits"
    ).format("parquet")
    running.run(
        spark,
        [
            counts_writer,
            untimely_writer.option("path", outputs.path("untimely_commits")),
        ],
        poll_seconds,
    )
    return table.read()


def stream_usage_spells(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: OutputDir = None,
    *,
    pause_hours: int = spells.PAUSE_HOURS,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain usage sessions per repository and agent, split at inactivity gaps longer than ``pause_hours``.

    Each batch updates small partial aggregates and rebuilds the affected repositories' sessions from them,
    so a late commit can merge two sessions. Earlier commits are never reread.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    matches = match_rules(
        {COMMIT: inputs.read_stream(schemas.COMMITS, files_per_batch)}, inputs.rules
    )
    spec = build_usage_sessions_spec(pause_hours)
    table = outputs.stored(spec)
    running.require_checkpoint(outputs, f"{spec.name}_tallies", table.batches)
    landing = Landing(outputs, spec.name, spells.TALLY_SCHEMA)

    def stage_deltas(batch_id: str, deltas: DataFrame) -> bool:
        return landing.apply(batch_id, spells.merge_tallies(deltas))

    def update_sessions(batch_id: str, contributions: DataFrame) -> bool:
        aggregates = spells.merge_tallies(contributions)
        return table.apply(
            batch_id,
            spells.sessionize_tallies(aggregates, pause_hours).withColumn(
                "revision", F.lit(batch_id)
            ),
        )

    deltas = _compute_count_deltas(matches.filter("ts is not null"), pause_hours)
    writers = [
        running.build_foreach_batch_writer(
            deltas, outputs, f"{spec.name}_landing", stage_deltas
        ),
        running.build_foreach_batch_writer(
            _build_count_contributions(landing.stream()),
            outputs,
            f"{spec.name}_tallies",
            update_sessions,
        ),
    ]
    running.run_sequentially(spark, writers, poll_seconds)
    return table.read().drop("revision")


def _build_count_contributions(deltas: DataFrame) -> DataFrame:
    """Return the rows needed to rebuild all partial aggregates of each repository that a batch changes.

    A slot's time ranges are stored as a set and only nonzero count deltas are kept, so state grows by at most one of
    each per slot and staged batch, regardless of its number of commits. Refetched commits add no state.
    """
    time_range = F.when(
        F.col("first_ts").isNotNull(),
        F.struct(F.col("slots")[0].alias("slot"), "first_ts", "last_ts"),
    )
    count_delta = F.when(F.col("commits") != 0, F.struct("slots", "commits"))
    state = deltas.groupBy(*REPO_KEY).agg(
        F.collect_set(time_range).alias("times"),
        F.collect_list(count_delta).alias("counts"),
    )

    def build_row(
        slots: Column, commits: Column, first_ts: Column, last_ts: Column
    ) -> Column:
        return F.struct(
            slots.alias("slots"),
            commits.alias("commits"),
            first_ts.alias("first_ts"),
            last_ts.alias("last_ts"),
        )

    time_rows = F.transform(
        "times",
        lambda x: build_row(F.array(x["slot"]), F.lit(0), x["first_ts"], x["last_ts"]),
    )
    count_rows = F.transform(
        "counts",
        lambda x: build_row(x["slots"], x["commits"], F.lit(None), F.lit(None)),
    )
    return state.select(*REPO_KEY, F.inline(F.concat(time_rows, count_rows)))


def _compute_count_deltas(matches: DataFrame, pause_hours: int) -> DataFrame:
    """Compute each batch's deltas to the partial aggregates.

    State holds the first and last timestamp of each slot, and the slots in which each commit was
    seen. A refetched commit is retracted from the count for its previous slots and added to the new one.
    """
    state = (
        matches.withColumns(
            {
                "slot": spells.time_slot("ts", pause_hours),
                "batch": F.current_timestamp(),
            }
        )
        .selectExpr("*", "stack(2, event_id, null, null, slot) as (of_commit, of_slot)")
        .groupBy("of_commit", *REPO_KEY, "of_slot")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.collect_set(
                F.when(F.col("of_slot").isNull(), F.struct("slot", "batch"))
            ).alias("seen"),
        )
        .withColumn("now", F.current_timestamp())
    )

    def build_delta(slots: Column, commits: int, include_times: bool = False) -> Column:
        time_cols = [
            (F.col(name) if include_times else F.lit(None)).alias(name)
            for name in ("first_ts", "last_ts")
        ]
        distinct_slots = F.sort_array(F.array_distinct(slots)).alias("slots")
        return F.struct(distinct_slots, F.lit(commits).alias("commits"), *time_cols)

    seen_before = F.filter("seen", lambda x: x["batch"] != F.col("now"))
    deltas = F.array(
        build_delta(F.array_compact(F.array("of_slot")), 0, include_times=True),
        build_delta(F.col("seen.slot"), 1),
        build_delta(seen_before["slot"], -1),
    )
    return state.select(*REPO_KEY, F.inline(deltas)).filter("size(slots) > 0")
