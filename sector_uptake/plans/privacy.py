"""Job that purges private repositories from the stored study data."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sector_uptake.operators import purging
from sector_uptake.operators.crawl_months import crawl_month
from sector_uptake.plans.publishing import export_series
from sector_uptake.plans.reports import count_listed_agents
from sector_uptake.session import materialize_step, run_concurrently
from sector_uptake.sources import files, schemas
from sector_uptake.sources.frames import as_struct, union_all
from sector_uptake.sources.inputs import Folders, Inputs
from sector_uptake.sources.outputs import OutputDir, Outputs

logger = logging.getLogger(__name__)

STORE = "store"
# The stored tables and their partition columns.
STORED_TABLES = (
    (schemas.COMMITS, "crawl_month"),
    (schemas.PULLS, "crawl_month"),
    (schemas.FIRST_USE, "agent"),
    (schemas.PREDICTIONS, "agent"),
)
_BEFORE = "counts_as_stored"


def private_repo_purge_job(
    spark: SparkSession, input_dir: Folders, output_dir: OutputDir = None
) -> DataFrame:
    """Delete repositories that are now private from the stored study data and regenerate its series documents.

    The first run copies events and deliveries to ``store``, which other jobs use as input; the original inputs are
    never modified. Every run then purges the repositories that the latest crawl marks as private, ignoring case and
    surrounding spaces in names, and retains no earlier file versions. Returns the initial and current counts for
    each table partition and each agent's series.
    """
    data = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    store = Outputs(spark, outputs.path(STORE))
    if files.qualify_path(spark, store.folder) in [
        files.qualify_path(spark, folder) for folder in data.folders
    ]:
        raise ValueError(
            f"{store.folder} is what this job deletes from, so it can't also be an input"
        )

    def export_and_count(count_col: str) -> DataFrame:
        counts, _ = count_listed_agents(Inputs(spark, [store.folder, *data.folders]))
        published = export_series(
            Outputs(spark, outputs.folder), counts, data.sector_codes, data.agent_names
        )
        series_counts = published.selectExpr(
            "'series' as source", "agent as part", "total_repos as count"
        )
        partition_counts = [
            _count_partition_rows(store, *spec) for spec in STORED_TABLES
        ]
        return union_all([series_counts, *partition_counts]).withColumnRenamed(
            "count", count_col
        )

    def purge_table(table: schemas.Table, part: str) -> None:
        file_schema = StructType(
            [field for field in table.schema if field.name != part]
        )
        logger.info(
            "%d files of %s were rewritten",
            purging.purge(store, table.name, file_schema, private_repos),
            table.name,
        )

    _warn_of_orphaned_files(store)
    private_repos = materialize_step(purging.get_private_repo_names(data.repos))
    with files.scratch_folder(spark, store.staging()):
        if not files.exists(spark, outputs.path(f"{_BEFORE}.parquet")):
            run_concurrently(
                spark,
                *(
                    partial(_store_if_absent, data, store, *spec)
                    for spec in STORED_TABLES
                ),
            )
            outputs.write_table(_BEFORE, export_and_count("count_before"))
        run_concurrently(
            spark, *(partial(purge_table, *spec) for spec in STORED_TABLES)
        )
    initial_counts = outputs.read_table(
        _BEFORE, as_struct("source string, part string, count_before bigint")
    )
    purge_counts = initial_counts.join(
        export_and_count("count_after"), ["source", "part"], "left"
    ).fillna(0)
    return outputs.write_table("purge_counts", purge_counts)


def _store_if_absent(
    data: Inputs, store: Outputs, table: schemas.Table, part: str
) -> None:
    if files.exists(store.spark, table.path_in(store.folder)):
        return
    if part == "agent":
        df = data.first_use if table is schemas.FIRST_USE else data.predictions
    else:
        df = data.read(table).withColumn(part, crawl_month())
    store.write_table(table.name, df, [part])


def _count_partition_rows(store: Outputs, table: schemas.Table, part: str) -> DataFrame:
    df = store.read_table(table.name, as_struct(f"nwo string, {part} string"))
    return df.groupBy(
        F.lit(table.name).alias("source"), F.col(part).alias("part")
    ).count()


def _warn_of_orphaned_files(store: Outputs) -> None:
    """Warn about partially written staging files left by a killed run.

    Each run cleans up only its own files, so these must be removed manually.
    """
    for folder in files.list_visible_paths(
        store.spark, store.staging().rpartition("/")[0]
    ):
        logger.warning(
            "%s was left by a run that was killed and may hold private rows; please remove it",
            folder,
        )
