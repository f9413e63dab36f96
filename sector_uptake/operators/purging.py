"""Permanently delete the rows of selected repositories from a stored Parquet table.

Only files that contain matching rows are rewritten, and each rewritten file atomically replaces its original under the
same name. Every other row therefore appears exactly once at all times, and no earlier version is left behind. After an
interruption, a rerun only needs to rewrite the files that still contain matching rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sector_uptake.functions.text import ascii_lower
from sector_uptake.operators import repos as repo_rows
from sector_uptake.operators.joins import filter_by_keys
from sector_uptake.session import materialize_step
from sector_uptake.sources import files
from sector_uptake.sources.outputs import Outputs

# File paths are collected on the driver, so files are rewritten in batches of this size.
FILES_PER_WAVE = 10_000
_NAME = "plain_name"


def get_private_repo_names(repos: DataFrame) -> DataFrame:
    """Return the normalized names of repositories that are private as of their latest crawl, excluding unknowns."""
    return (
        repo_rows.current(repos, "is_public")
        .filter("is_public is false")
        .select(_normalized_name())
        .distinct()
    )


def purge(
    store: Outputs, table: str, file_schema: StructType, repo_names: DataFrame
) -> int:
    """Delete rows matching ``repo_names`` from a stored table and return the number of files rewritten."""
    spark = store.spark

    def read_files(*paths: str) -> DataFrame:
        reader = spark.read.schema(file_schema).option("recursiveFileLookup", True)
        path = F.col("_metadata.file_path")
        file_id = F.md5(F.substring_index(path, "/", -2)).alias("file")
        return reader.parquet(*map(files.literal_glob, paths)).select(
            "*", _normalized_name(), path.alias("path"), file_id
        )

    def rewrite_files(batch: Sequence[Row], staging_dir: str) -> None:
        retained = filter_by_keys(
            read_files(*(unquote(row.path) for row in batch)),
            repo_names,
            [_NAME],
            "left_anti",
        )
        writer = (
            retained.select("file", *file_schema.names)
            .repartition("file")
            .write.partitionBy("file")
        )
        writer.option("maxRecordsPerFile", 0).parquet(files.join(staging_dir, "kept"))
        retained.select(file_schema.names).limit(0).write.parquet(
            files.join(staging_dir, "empty")
        )
        for row in batch:
            partition_dir = files.join(staging_dir, "kept", f"file={row.file}")
            if not row.staying:
                files.copy(
                    spark,
                    next(
                        files.iter_data_files(spark, files.join(staging_dir, "empty"))
                    ),
                    partition_dir,
                )
            files.move_over(
                spark,
                next(files.iter_data_files(spark, partition_dir)),
                unquote(row.path),
            )

    row_counts = materialize_step(
        read_files(store.path(f"{table}.parquet"))
        .groupBy("path", "file", _NAME)
        .count()
    )
    deletion_deltas = filter_by_keys(row_counts, repo_names, [_NAME]).withColumn(
        "count", -F.col("count")
    )
    per_file = row_counts.unionByName(deletion_deltas).groupBy("path", "file")
    affected_files = per_file.agg(
        F.sum("count").alias("staying"), F.min("count").alias("least")
    ).filter("least < 0")
    pending_files = materialize_step(affected_files).toLocalIterator()
    rewritten_count = 0
    while batch := list(islice(pending_files, FILES_PER_WAVE)):
        with files.scratch_folder(
            spark, store.staging(uuid.uuid4().hex)
        ) as staging_dir:
            rewrite_files(batch, staging_dir)
        rewritten_count += len(batch)
    return rewritten_count


def _normalized_name() -> Column:
    return ascii_lower(F.trim("nwo")).alias(_NAME)
