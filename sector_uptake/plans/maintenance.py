"""Jobs that update stored tables between snapshots and report differences between versions.

Use the same output directory for every run, because the stored tables are persisted there.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_uptake.operators import first_use, predictions, repos
from sector_uptake.operators.crawl_months import (
    crawl_month,
    find_overlapping_batches,
    next_batch_id,
)
from sector_uptake.operators.events import union_events
from sector_uptake.operators.matching import match_rules
from sector_uptake.operators.offer_shards import SHARDS, OfferShards
from sector_uptake.operators.rule_store import RuleStore
from sector_uptake.session import materialize, run_concurrently
from sector_uptake.sources import schemas
from sector_uptake.sources.inputs import Folders, Inputs
from sector_uptake.sources.outputs import OutputDir, Outputs
from sector_uptake.sources.rules import COMMIT, PULL, Rule, get_first_use_rules
from sector_uptake.sources.stored import StoredTableSpec, StoredTable, Transform
from sector_uptake.sources.unread import IncrementalFileTracker

logger = logging.getLogger(__name__)

_DATED = "agent string, nwo string, first_use_date timestamp"
MERGED_FIRST_USE = StoredTableSpec(
    "merged_first_use", _DATED, first_use.earliest_or_null
)
CURRENT_REPOS = StoredTableSpec(
    "current_repos",
    schemas.REPOS.schema.add("first_seen", schemas.INSTANT),
    repos.merge_crawls,
)
REFRESH_OFFERS = StoredTableSpec("refresh_offers", f"{_DATED}, crawl_month string")
REFRESHED_FIRST_USE = StoredTableSpec("refreshed_first_use", _DATED, first_use.earliest)
REFRESHED_COUNTS = StoredTableSpec(
    "refreshed_monthly_counts",
    "agent string, month string, new_repos bigint",
    first_use.add_adjustments,
)
REFRESH_LOG = StoredTableSpec(
    "refresh_history",
    "agent string, crawl_month string, inserted bigint, moved_earlier bigint, changed_month bigint",
    first_use.add_log_adjustments,
)


def merge_first_use(
    spark: SparkSession, input_dir: Folders, output_dir: OutputDir = None
) -> DataFrame:
    """Upsert legacy deliveries into the stored first-use table, keeping the earlier date on a key match.

    The table is initialized from the delivered first uses. Only changed rows are written, in one atomic
    commit, so an interrupted run leaves either the old version or the new one.
    """
    data = Inputs(spark, input_dir)
    store = Outputs(spark, output_dir).stored(MERGED_FIRST_USE)
    if not store.batches:
        store.apply("delivered", first_use.earliest_or_null(data.first_use))
    merged = materialize(
        first_use.compute_merge_actions(
            store.read(), first_use.conform_legacy(data.legacy_first_use)
        )
    )
    store.apply(f"merge-{len(store.batches)}", merged.filter("action != 'kept'"))
    return merged


def repo_snapshot_upsert(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: OutputDir = None,
    *,
    through: str | None = None,
) -> DataFrame:
    """Upsert newly crawled files into the stored repository metadata by month and return the current rows.

    The job can run at any time and handles arbitrarily late files. ``through`` (``YYYY-MM``) defers later months
    to a future run. Use ``read_through(month)`` on the stored table to read earlier versions.
    """
    outputs = Outputs(spark, output_dir)
    store = outputs.stored(CURRENT_REPOS)
    tracker = IncrementalFileTracker(
        Inputs(spark, input_dir), outputs, "upsert", through
    )
    crawled_df = tracker.rows(schemas.REPOS)
    staged_df = crawled_df.withColumns(
        {"batch": next_batch_id(store.batches), "first_seen": F.col("collected_at")}
    )
    existing_df = store.history(*find_overlapping_batches(crawled_df, store.batches))
    updates = repos.merge_crawls(staged_df, "batch").join(
        existing_df, ["nwo", "collected_at", "first_seen"], "left_anti"
    )
    store.apply_all(updates)
    tracker.mark_as_read()
    return store.read().drop("created_at", "readme")


def incremental_first_use_refresh(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: OutputDir = None,
    *,
    through: str | None = None,
    shards: int = SHARDS,
) -> DataFrame:
    """Incrementally update the stored first uses and their monthly counts without rereading old crawls.

    Returns the change history by crawl month. A late-arriving file restates the history from its month onward,
    reading only the ``shards`` of earlier offers (candidate first-use dates) that contain its repositories.
    ``through`` (``YYYY-MM``) defers later months to a future run.
    """
    data = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    offer_store = outputs.stored(REFRESH_OFFERS)
    tracker = IncrementalFileTracker(data, outputs, "refresh", through)
    events = {COMMIT: tracker.rows(schemas.COMMITS), PULL: tracker.rows(schemas.PULLS)}
    offers = (
        match_rules(events, get_first_use_rules(data.rules))
        .filter("ts is not null")
        .groupBy(
            "agent",
            "nwo",
            crawl_month().alias("crawl_month"),
            next_batch_id(offer_store.batches).alias("batch"),
        )
        .agg(F.min("ts").alias("first_use_date"))
    )
    existing_df = offer_store.read_batches(
        *find_overlapping_batches(union_events(events), offer_store.batches)
    )
    offer_store.apply_all(
        offers.join(existing_df, offer_store.schema.names, "left_anti")
    )
    tracker.mark_as_read()
    _propagate_offers(offer_store, OfferShards(outputs, offer_store, shards), outputs)
    return first_use.refresh_history(outputs.stored(REFRESH_LOG).read())


def _propagate_offers(
    source: StoredTable, shards: OfferShards, outputs: Outputs
) -> None:
    """Upsert committed offers into the first-use table, and adjust the monthly counts and the refresh log.

    A batch is final after its single commit to ``source``. Each of the three downstream tables then applies its
    own pending batches, so any inconsistency left by an interrupted run is resolved by the next run.
    """

    def upsert(table: StoredTable) -> None:
        if pending := sorted(set(source.batches) - set(table.batches)):
            table.apply_all(source.history(*pending))

    def get_pending_batches(table: StoredTable) -> tuple[str, ...]:
        return tuple(
            source.batches[
                source.batches.index(table.batches[-1]) + 1 if table.batches else 0 :
            ]
        )

    def apply_adjustments(table: StoredTable, compute_adjustments: Transform) -> None:
        if pending := get_pending_batches(table):
            table.apply(pending[-1], compute_adjustments(changes[pending]))

    # Unless a run was interrupted between their commits, both tables have the same pending batches
    # and share a single read of the offers.
    counts_table = outputs.stored(REFRESHED_COUNTS)
    log_table = outputs.stored(REFRESH_LOG)
    changes = {
        pending: materialize(
            first_use.compute_restated_changes(
                shards.known_before(pending), source.read_batches(*pending)
            )
        )
        for pending in {
            get_pending_batches(counts_table),
            get_pending_batches(log_table),
        }
        if pending
    }
    run_concurrently(
        outputs.spark,
        lambda: upsert(outputs.stored(REFRESHED_FIRST_USE)),
        lambda: apply_adjustments(counts_table, first_use.monthly_adjustments),
        lambda: apply_adjustments(log_table, first_use.log_adjustments),
    )


def rule_change_backfill(
    spark: SparkSession, input_dir: Folders, output_dir: OutputDir = None
) -> DataFrame:
    """Backfill the stored detections and first uses for the current rules and return the changes per repository.

    The baseline is the rule set stored by the previous run, so a first run reports everything as ``gained``. Only new
    and modified signatures are matched, unless the events have also changed. Use ``RuleStore`` to read the tables.
    """
    data = Inputs(spark, input_dir)
    return apply_rule_changes(data, Outputs(spark, output_dir), data.rules)


def apply_rule_changes(
    data: Inputs,
    outputs: Outputs,
    new: Sequence[Rule],
    old: Sequence[Rule] | None = None,
) -> DataFrame:
    """Update the store to the ``new`` rules, with ``old`` as the baseline if given, then log and return the changes."""
    store = RuleStore(data.spark, outputs.folder)
    fingerprint = data.fingerprint([schemas.COMMITS, schemas.PULLS])
    if old is not None:
        store.update(old, data.events, fingerprint)
    previous_first_uses = store.first_uses()
    store.update(new, data.events, fingerprint)
    changes = outputs.write_table(
        "rule_changes", first_use.diff_dates(previous_first_uses, store.first_uses())
    )
    for agent, change, count in sorted(
        changes.groupBy("agent", "change").count().collect()
    ):
        logger.info("%s: %d repositories %s", agent, count, change)
    return changes


def snapshot_restatement(
    spark: SparkSession, input_dir: Folders, *, cutoff: date = date(2026, 1, 1)
) -> DataFrame:
    """Report how monthly counts from crawls before ``cutoff`` change when later crawls are included."""
    data = Inputs(spark, input_dir)
    return first_use.compute_restatement(
        match_rules(data.events, get_first_use_rules(data.rules)), cutoff
    )


def first_use_reconciliation(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Reconcile the delivered first-use dates with those derived from the detection rules.

    The two come from separate collectors. Each repository is returned with both dates and a status
    indicating whether the monthly counts would differ.
    """
    data = Inputs(spark, input_dir)
    return first_use.reconcile(
        data.first_use, match_rules(data.events, get_first_use_rules(data.rules))
    )


def rescore_queue(
    spark: SparkSession, input_dir: Folders, output_dir: OutputDir = None
) -> DataFrame:
    """Queue adopting repositories that are unscored or whose metadata changed after scoring, with the text to score."""
    data = Inputs(spark, input_dir)
    repos_to_score = materialize(
        predictions.find_repos_to_score(data.first_use, data.predictions, data.repos)
    )
    queue = repos.with_current_texts(repos_to_score, data.repos)
    return (
        Outputs(spark, output_dir)
        .write_table("rescore_queue", queue)
        .select(repos_to_score.columns)
    )
