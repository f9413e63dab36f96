"""Tables bucketed by repository name so that first uses join to predictions without a shuffle.

Spark only reads bucket specs from its catalog. To make the directory self-describing, an empty marker file encodes the
bucket count and table size in its name, and readers use it to register an external table. A directory modified after
the write, e.g. by adding a file manually, no longer matches its marker and is read as plain Parquet.

Each bucket is read by a single task, so skewed keys must be excluded from the buckets. They are stored separately in
``crowded=true`` partitions that are written and read in parallel, while all other keys remain bucketed.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sector_uptake.sources import files

KEY = "nwo"
PARTITION = "agent"
CROWDED = "crowded"
_BUCKET_METADATA = "_buckets"
# Metadata keys on the bucket column: either all rows are bucketed, or only those with non-skewed keys.
_NOTE, _SPLIT_NOTE = "buckets", "split_buckets"
_UNBUCKETED = "_apart_from_buckets"


def repartition_by_bucket(df: DataFrame, num_buckets: int) -> DataFrame:
    """Repartition to one task per bucket, giving one file per agent and bucket.

    Skewed rows (flagged ``CROWDED``) are spread across all tasks.
    """
    if CROWDED not in df.columns:
        return df.repartition(num_buckets, KEY)
    return df.repartition(
        num_buckets,
        F.when(F.col(CROWDED), F.spark_partition_id().cast("string")).otherwise(
            F.col(KEY)
        ),
    )


def write(df: DataFrame, path: str, num_buckets: int, run_id: str) -> None:
    """Write the output of ``repartition_by_bucket`` to a new directory, partitioned by agent.

    All tables with the same ``run_id`` must flag the same keys as skewed.
    """
    spark = df.sparkSession
    table_name = f"sector_uptake_{uuid.uuid4().hex}"
    is_split = CROWDED in df.columns
    partition_cols = [PARTITION, CROWDED] if is_split else [PARTITION]
    try:
        df.write.partitionBy(*partition_cols).bucketBy(num_buckets, KEY).sortBy(
            KEY
        ).saveAsTable(table_name, "parquet", path=path)
    finally:
        # The table is external, so dropping it only removes the catalog entry.
        spark.sql(f"drop table if exists {table_name}")
    marker = (
        f"{num_buckets}_{files.get_total_bytes(spark, path)}_{uuid.uuid4().hex}"
        + (f"_{run_id}" if is_split else "")
    )
    files.create_marker(spark, files.join(path, _BUCKET_METADATA, marker))


def read(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """Register and read the bucketed table at ``path``. Return ``None`` if its marker is missing or stale."""
    for marker in files.list_names(spark, files.join(path, _BUCKET_METADATA)):
        num_buckets, expected_bytes, _, *run_suffix = marker.split("_")
        if int(expected_bytes) == files.get_total_bytes(spark, path):
            location = files.qualify_path(spark, path)
            table_name = f"sector_uptake_{hashlib.sha256(f'{location} {marker}'.encode()).hexdigest()[:32]}"
            escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
            schema_ddl = (
                f"{schema.toDDL()}, {CROWDED} boolean" if run_suffix else schema.toDDL()
            )
            partition_cols = f"{PARTITION}, {CROWDED}" if run_suffix else PARTITION
            spark.sql(
                f"create table if not exists {table_name} ({schema_ddl}) using parquet partitioned by ({partition_cols}) "
                f"clustered by ({KEY}) into {int(num_buckets)} buckets location '{escaped_location}'"
            )
            spark.catalog.recoverPartitions(table_name)
            if not run_suffix:
                return (
                    spark.table(table_name)
                    .select(schema.names)
                    .withMetadata(KEY, {_NOTE: int(num_buckets)})
                )
            bucketed_df = (
                spark.table(table_name)
                .filter(~F.col(CROWDED))
                .withColumn(_UNBUCKETED, F.lit(False))
            )
            skewed_df = (
                spark.read.schema(schema_ddl)
                .parquet(files.literal_glob(path))
                .filter(CROWDED)
            )
            combined_df = bucketed_df.unionByName(
                skewed_df.withColumn(_UNBUCKETED, F.lit(True))
            )
            return combined_df.select(schema.names).withMetadata(
                KEY, {_SPLIT_NOTE: f"{num_buckets}_{run_suffix[0]}"}
            )
    return None


def parts(*dfs: DataFrame) -> list[Sequence[DataFrame]]:
    """Split the DataFrames into bucketed and skewed parts, or leave them whole if they can't be split consistently.

    Per-key operations can run on each part and be unioned. Like ``are_co_bucketed``, this only affects the query plan.
    """
    split_spec, *other_specs = {df.schema[KEY].metadata.get(_SPLIT_NOTE) for df in dfs}
    if other_specs or split_spec is None:
        return [dfs]
    try:
        # A filter can reference a column dropped by an earlier ``select``. Spark then prunes the other scan.
        bucketed_dfs = [
            df.filter(~F.col(_UNBUCKETED)).withMetadata(KEY, {_NOTE: split_spec})
            for df in dfs
        ]
    except AnalysisException:
        # An intermediate step, such as a checkpoint, has discarded both that column and the bucketing.
        return [dfs]
    return [bucketed_dfs, [df.filter(F.col(_UNBUCKETED)) for df in dfs]]


def are_co_bucketed(*dfs: DataFrame) -> bool:
    """Return whether the DataFrames share a bucket spec. This only affects the query plan, never the results."""
    bucket_specs = {df.schema[KEY].metadata.get(_NOTE) for df in dfs}
    return len(bucket_specs) == 1 and None not in bucket_specs
