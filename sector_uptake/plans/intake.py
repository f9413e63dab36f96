"""Ingestion jobs that conform, validate and land deliveries and crawl data."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_uptake.operators import events, first_use, predictions
from sector_uptake.operators.joins import HotKeys, broadcast_if_small, equi_join
from sector_uptake.session import (
    materialize,
    materialize_step,
    run_concurrently,
    get_shuffle_partitions,
)
from sector_uptake.sources import deliveries, schemas
from sector_uptake.sources.buckets import CROWDED
from sector_uptake.sources.frames import (
    create_local_df,
    collect_settings_rows,
    union_all,
)
from sector_uptake.sources.inputs import Folders, Inputs
from sector_uptake.sources.outputs import OutputDir, Outputs

logger = logging.getLogger(__name__)


def ingest_deliveries(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: OutputDir = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Union the listed agents' delivery files into first-use and prediction tables and return a load report.

    Both tables are bucketed by repository name into the same number of ``buckets``, so reports can join them without
    a shuffle. The default is the session's shuffle partition count; 0 disables bucketing. A hot key that would skew
    its bucket in either table is stored separately in both, and the reports shuffle only those keys.
    """
    data = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    loaded = {
        source.name: source.load(spark, data.folders, data.agent_names)
        for source in deliveries.SOURCES
    }
    num_buckets = get_shuffle_partitions(spark) if buckets is None else buckets

    def get_deliveries(table: schemas.Table) -> list[deliveries.AgentDeliveries]:
        return [
            loaded[source.name]
            for source in deliveries.SOURCES
            if source.table is table
        ]

    def write(table: schemas.Table, df: DataFrame) -> None:
        has_invalid_date = F.isnotnull("raw_date")
        columns = df.drop("raw_date").columns
        _, invalid_count = outputs.write_counting(
            table.name, df, has_invalid_date, columns, ["agent"], num_buckets
        )
        if invalid_count:
            for delivery in get_deliveries(table):
                delivery.reported()

    tables = schemas.FIRST_USE, schemas.PREDICTIONS
    unioned_dfs = [
        union_all(delivery.with_raw_dates() for delivery in get_deliveries(table))
        for table in tables
    ]
    flagged_dfs = _flag_hot_keys(unioned_dfs) if num_buckets else unioned_dfs
    run_concurrently(
        spark, *(partial(write, table, df) for table, df in zip(tables, flagged_dfs))
    )
    return _build_load_report(spark, loaded, data.agent_names)


def _flag_hot_keys(dfs: list[DataFrame]) -> list[DataFrame]:
    """Flag a repository name's rows in every DataFrame if it has too many rows for one task in any of them."""
    hot_key_dfs = [
        slices.select("nwo")
        for df in dfs
        if (slices := HotKeys.find(df, ["nwo"]).slices) is not None
    ]
    if not hot_key_dfs:
        return dfs
    hot_keys = broadcast_if_small(
        materialize_step(
            union_all(hot_key_dfs).distinct().withColumn(CROWDED, F.lit(True))
        )
    )
    return [
        equi_join(df, hot_keys, ["nwo"], "left", match_nulls=True).fillna(
            {CROWDED: False}
        )
        for df in dfs
    ]


def _build_load_report(
    spark: SparkSession,
    loaded: dict[str, deliveries.AgentDeliveries],
    agents: list[str],
) -> DataFrame:
    status_rows = []
    for source, delivery in loaded.items():
        for agent in agents:
            columns = (
                delivery.by_agent[agent].stored_columns
                if agent in delivery.by_agent
                else []
            )
            has_confidence = (
                source == deliveries.PREDICTIONS.name and "confidence" in columns
            )
            status_rows.append(
                (agent, source, "loaded" if columns else "missing", has_confidence)
            )
    repos = union_all(
        delivery.rows.select("agent", F.lit(source).alias("source"), "nwo")
        for source, delivery in loaded.items()
    )
    counts = repos.groupBy("agent", "source").agg(
        F.count("*").alias("row_count"), F.count_distinct("nwo").alias("repo_count")
    )
    return (
        create_local_df(
            spark,
            status_rows,
            "agent string, source string, status string, has_confidence boolean",
        )
        .join(counts, ["agent", "source"], "left")
        .select(
            "agent", "source", "status", "row_count", "repo_count", "has_confidence"
        )
        .fillna(0)
    )


def conform_legacy_first_use(
    spark: SparkSession, input_dir: Folders, output_dir: OutputDir = None
) -> DataFrame:
    """Convert legacy deliveries with string dates to the current first-use schema.

    Rows with unparseable dates are counted and quarantined; no date is inferred. The result includes
    every row, with its raw date string and status.
    """
    outputs = Outputs(spark, output_dir)
    conformed_df = materialize(
        first_use.conform_legacy(Inputs(spark, input_dir).legacy_first_use)
    )
    valid_df = conformed_df.filter("status != 'unreadable'").select(
        *schemas.FIRST_USE.columns
    )
    invalid_df = conformed_df.filter("status = 'unreadable'").select(
        "agent", "nwo", "raw_date"
    )
    _, invalid_count = run_concurrently(
        spark,
        lambda: outputs.write_table("conformed_first_use", valid_df),
        lambda: outputs.write_table("quarantined_first_use", invalid_df).count(),
    )
    logger.log(
        logging.WARNING if invalid_count else logging.INFO,
        "%d unreadable dates were quarantined",
        invalid_count,
    )
    return conformed_df


def validate_predictions(
    spark: SparkSession, input_dir: Folders, output_dir: OutputDir = None
) -> DataFrame:
    """Split delivered predictions into clean and quarantine tables, and return the failed rows with reasons."""
    data = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    flagged_df = materialize(
        predictions.with_validation_flags(data.predictions, data.sectors)
    )
    invalid_df = flagged_df.filter("failed").drop("failed")
    failure_counts = invalid_df.groupBy("agent").agg(
        *[F.count_if(check).alias(check) for check in predictions.CHECKS]
    )
    _, quarantined_df, failure_count_rows = run_concurrently(
        spark,
        lambda: outputs.write_table(
            "clean_predictions",
            flagged_df.filter("not failed").select(data.predictions.columns),
        ),
        lambda: outputs.write_table("quarantined_predictions", invalid_df),
        lambda: collect_settings_rows(failure_counts, "agents"),
    )
    for row in sorted(failure_count_rows):
        summary = ", ".join(f"{check} {row[check]}" for check in predictions.CHECKS)
        logger.warning("Predictions of %s failed checks: %s", row.agent, summary)
    return quarantined_df.select("agent", "nwo", "predicted_naics", *predictions.CHECKS)


def land_events(
    spark: SparkSession, input_dir: Folders, output_dir: OutputDir = None
) -> DataFrame:
    """Write the latest fetch of each crawled commit and pull request, partitioned by kind and month."""
    latest_events = events.get_latest_fetches_by_month(Inputs(spark, input_dir).events)
    return Outputs(spark, output_dir).write_placed(
        "landed_events", latest_events, ["kind", "month"]
    )
