"""Incrementally update the dashboard's documents as deliveries arrive.

The first query conforms incoming files and stages one merged row per repository and batch. The second keeps each
repository's month and code in Spark's state store, and stages them only when they improve. The third keeps this
small change history, so it knows where a repository was counted, and applies each batch's deltas to the counts.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_uptake.functions.codes import without_nan
from sector_uptake.functions.dates import utc_month
from sector_uptake.operators import series
from sector_uptake.operators.adoptions import REPO_KEY
from sector_uptake.session import materialize_step
from sector_uptake.sources import deliveries, documents, schemas
from sector_uptake.sources.frames import (
    create_local_df,
    collect_settings_rows,
    union_all,
)
from sector_uptake.sources.inputs import Folders, Inputs
from sector_uptake.sources.landing import Landing
from sector_uptake.sources.outputs import OutputDir, Outputs
from sector_uptake.sources.stored import BATCHES_PER_SNAPSHOT, StoredTableSpec
from sector_uptake.streaming import running
from sector_uptake.streaming.arrivals import FileStreamSource

logger = logging.getLogger(__name__)

_NEWS = (
    "nwo string, agent string, first_use_date timestamp, code string, confidence double"
)


def _build_prediction_sort_key() -> Column:
    """Build a sort key that orders the most confident code first. The key is null if the code is null."""
    sort_key = F.struct(
        F.isnull("confidence").alias("unscored"),
        (-F.col("confidence")).alias("doubt"),
        "code",
    )
    return F.when(F.col("code").isNotNull(), sort_key)


def _merge_repo_records(df: DataFrame) -> DataFrame:
    """Return each repository's earliest date and most confident code, regardless of row order."""
    best = F.min(_build_prediction_sort_key())
    earliest = F.min("first_use_date").alias("first_use_date")
    return df.groupBy(*REPO_KEY).agg(
        earliest, best["code"].alias("code"), (-best["doubt"]).alias("confidence")
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("agent", "month_start", "code").agg(
        F.sum("repo_count").alias("repo_count")
    )
    return totals.filter("repo_count != 0")


REPO_COUNTS = StoredTableSpec(
    "live_repo_counts",
    "agent string, month_start date, code string, repo_count bigint",
    _sum_counts,
    BATCHES_PER_SNAPSHOT,
)
UNREADABLE_DATES = StoredTableSpec(
    "live_quarantined_dates", "agent string, nwo string, raw_date string"
)


def stream_delivery_publishing(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: OutputDir = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Stream legacy and current deliveries, and keep each listed agent's series document up to date.

    This job counts a repository once, at its earliest date and under its most confident code, so a later
    delivery can reassign it. Unparseable dates are quarantined. Returns the documents as a long-format table.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    file_source = FileStreamSource(inputs, deliveries.SOURCES)
    counts, quarantine = map(outputs.stored, (REPO_COUNTS, UNREADABLE_DATES))
    for step in ("best", "moves"):
        running.require_checkpoint(
            outputs, f"{REPO_COUNTS.name}_{step}", counts.batches
        )
    landing = Landing(outputs, REPO_COUNTS.name, _NEWS)
    changelog = Landing(outputs, f"{REPO_COUNTS.name}_best", _NEWS)
    listed_agents = inputs.agent_names if inputs.find(schemas.AGENTS) else None

    def stage_updates(batch_id: str, paths: DataFrame) -> bool:
        first_use_tables = file_source.load(
            paths, deliveries.FIRST_USE
        ) + file_source.load(paths, deliveries.LEGACY_FIRST_USE)
        updates = _build_repo_updates(
            first_use_tables, file_source.rows(paths, deliveries.PREDICTIONS)
        )
        if invalid_date_dfs := [
            df for loaded in first_use_tables for df in loaded.unreadable_dates()
        ]:
            quarantine.apply(batch_id, union_all(invalid_date_dfs))
            for agent, count in collect_settings_rows(
                quarantine.read_batches(batch_id).groupBy("agent").count(), "agents"
            ):
                logger.warning(
                    "%d unreadable dates of %s were quarantined", count, agent
                )
        return landing.apply(batch_id, updates)

    def publish_batch(batch_id: str, deltas: DataFrame) -> bool:
        was_consumed = counts.apply(batch_id, _sum_counts(deltas))
        current_counts = materialize_step(
            counts.read()
            if listed_agents is None
            else inputs.of_listed_agents(counts.read())
        )
        _warn_missing_sources(current_counts, listed_agents or [])
        documents.update_documents(
            Outputs(spark, outputs.folder),
            series.to_documents(current_counts, inputs.sector_codes),
        )
        return was_consumed

    writers = [
        running.build_foreach_batch_writer(
            file_source.stream(files_per_batch),
            outputs,
            f"{REPO_COUNTS.name}_landing",
            stage_updates,
        ),
        running.build_foreach_batch_writer(
            _get_changed_repos(landing.stream()),
            outputs,
            f"{REPO_COUNTS.name}_best",
            changelog.apply,
        ),
        running.build_foreach_batch_writer(
            _moves(changelog.stream()),
            outputs,
            f"{REPO_COUNTS.name}_moves",
            publish_batch,
        ),
    ]
    running.run_sequentially(spark, writers, poll_seconds)
    if not counts.batches:
        _warn_missing_sources(counts.read(), listed_agents or [])
    return series.explode_industry_months(
        documents.read_documents(spark, outputs.path(documents.FOLDER))
    )


def _build_repo_updates(
    first_use_tables: list[schemas.Loaded], predictions: DataFrame
) -> DataFrame:
    first_uses = union_all(
        [loaded.rows for loaded in first_use_tables]
        or [create_local_df(predictions.sparkSession, [], _NEWS)]
    )
    codes = predictions.withColumns(
        {"code": F.col("predicted_naics"), "confidence": without_nan("confidence")}
    )
    return _merge_repo_records(
        first_uses.unionByName(codes, allowMissingColumns=True).filter(
            "nwo is not null"
        )
    )


def _get_changed_repos(updates: DataFrame) -> DataFrame:
    """Like ``_merge_repo_records`` across batches, but emit only new repositories or those with a better month or code.

    Each best value is stored with the batch where it first appeared, so a duplicate or worse delivery emits nothing.
    """
    month = utc_month("first_use_date")
    date_key = F.struct(
        month.isNull().alias("undated"),
        month.alias("month_start"),
        "batch",
        "first_use_date",
    )
    code_key = F.struct(
        F.isnull("code").alias("uncoded"),
        _build_prediction_sort_key().alias("best"),
        "batch",
    )
    return (
        updates.withColumn("batch", F.current_timestamp())
        .groupBy(*REPO_KEY)
        .agg(F.min(date_key).alias("dated"), F.min(code_key).alias("coded"))
        .withColumn("now", F.current_timestamp())
        .filter("now in (dated.batch, coded.batch)")
        .selectExpr(
            *REPO_KEY,
            "dated.first_use_date",
            "coded.best.code",
            "-coded.best.doubt as confidence",
        )
    )


def _moves(changes: DataFrame) -> DataFrame:
    """Emit count deltas: -1 for each repository's previous month and code, and +1 for its current ones."""
    candidate = F.struct(
        utc_month("first_use_date").alias("month_start"),
        _build_prediction_sort_key().alias("preference"),
        "batch",
    )
    state = (
        changes.withColumn("batch", F.current_timestamp())
        .groupBy(*REPO_KEY)
        .agg(F.collect_list(candidate).alias("offers"))
        .withColumn("now", F.current_timestamp())
        .withColumn("earlier", F.filter("offers", lambda x: x["batch"] != F.col("now")))
    )

    def build_delta(candidates_col: str, sign: int) -> Column:
        month = F.array_min(f"{candidates_col}.month_start")
        code = F.array_min(f"{candidates_col}.preference")["code"]
        count = F.when(F.size(candidates_col) > 0, sign).otherwise(0)
        return F.struct(
            month.alias("month_start"), code.alias("code"), count.alias("repo_count")
        )

    return state.select(
        "agent", F.inline(F.array(build_delta("offers", 1), build_delta("earlier", -1)))
    )


def _warn_missing_sources(counts: DataFrame, listed_agents: list[str]) -> None:
    agent_rows = collect_settings_rows(
        counts.groupBy("agent").agg(F.count("month_start"), F.count("code")), "agents"
    )
    counts_by_agent = dict.fromkeys(listed_agents, (0, 0)) | {
        agent: (n_dates, n_codes) for agent, n_dates, n_codes in agent_rows
    }
    for agent in sorted(counts_by_agent):
        for source, count in zip(("first uses", "predictions"), counts_by_agent[agent]):
            if not count:
                logger.warning(
                    "No %s for %s yet; it is taken up once they arrive", source, agent
                )
