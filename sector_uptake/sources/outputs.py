"""Write Parquet tables, CSV reports and other artifacts to a job's output directory."""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sector_uptake.session import get_shared_dir
from sector_uptake.sources import buckets, files
from sector_uptake.sources.frames import quoted
from sector_uptake.sources.stored import StoredTableSpec, StoredTable

logger = logging.getLogger(__name__)

OutputDir = str | os.PathLike | None
SUPERSEDED = "_superseded"

# RFC 4180 quoting. Spark's defaults escape with a backslash and trim values such as ' 51'.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_SINGLE_FILE_OPTIONS = {"maxRecordsPerFile": "0"}


class Outputs:
    """Named outputs below one folder. Without a folder, a new one in ``spark.checkpoint.dir`` is used.

    Writing a name again replaces it. The earlier output is moved to ``_superseded`` rather than
    deleted, so a mistyped folder can't destroy data.
    """

    def __init__(self, spark: SparkSession, folder: OutputDir = None) -> None:
        self.spark = spark
        self._run = (
            f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        )
        self.folder = (
            str(folder)
            if folder
            else files.join(get_shared_dir(spark), f"sector-uptake-{self._run}")
        )

    def path(self, name: str) -> str:
        return files.join(self.folder, name)

    def staging(self, *segments: str) -> str:
        """Return a run-specific staging path for output that is moved into place once complete."""
        return files.join(self.folder, "_staging", self._run, *segments)

    def vacant_path(self, name: str) -> str:
        """Archive any existing output for ``name`` and return the path to write to."""
        path = self.path(name)
        if files.exists(self.spark, path):
            files.move(self.spark, path, self._superseded(name))
        logger.info("Writing %s", path)
        return path

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``<name>.parquet``, which any job can read as input, and return the written table.

        The previous table stays in place until the new one is complete. Rebalancing writes each small partition
        as one file and splits large partitions across tasks.
        """
        return self._write(
            name, _repartition_for_write(df, partition_by, None), partition_by, None
        )

    def write_placed(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        """Like ``write_table``, but skip the shuffle. Use when each task already holds few output partitions."""
        return self._write(name, df, partition_by, None)

    def write_counting(
        self,
        name: str,
        df: DataFrame,
        condition: Column,
        columns: Sequence[str],
        partition_by: Sequence[str] = (),
        bucket_count: int | None = None,
    ) -> tuple[DataFrame, int]:
        """Write ``columns`` as in ``write_table``, returning the table and the count of rows matching ``condition``.

        If ``bucket_count`` is set, the table is partitioned by agent and bucketed by repository name.
        """
        metrics = Observation()
        # Observe after the shuffle, in the write stage, so that retried tasks are not double-counted.
        observed_df = _repartition_for_write(df, partition_by, bucket_count).observe(
            metrics, F.count_if(condition).alias("rows")
        )
        return (
            self._write(name, observed_df.select(*columns), partition_by, bucket_count),
            metrics.get["rows"],
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        bucket_count: int | None,
    ) -> DataFrame:
        staging_dir = self.staging(name)
        if bucket_count:
            buckets.write(
                df, files.qualify_path(self.spark, staging_dir), bucket_count, self._run
            )
        else:
            df.write.partitionBy(*partition_by).parquet(staging_dir)
        files.move(self.spark, staging_dir, self.vacant_path(f"{name}.parquet"))
        return self.read_table(name, df.schema)

    def read_table(self, name: str, schema: StructType) -> DataFrame:
        path = files.literal_glob(self.path(f"{name}.parquet"))
        return (
            self.spark.read.schema(schema)
            .parquet(path)
            .select(*map(quoted, schema.names))
        )

    def stored(self, spec: StoredTableSpec) -> StoredTable:
        """Open a table in this directory that persists across runs and is updated in batches."""
        return spec.open(self.spark, self.folder)

    def write_report(
        self, name: str, df: DataFrame, headers: Mapping[str, str]
    ) -> None:
        """Write a table with one row per agent to ``<name>.csv``. ``headers`` maps columns to display names."""
        report_df = (
            df.repartition(1)
            .sortWithinPartitions("agent")
            .select(*headers)
            .toDF(*headers.values())
        )
        parts_dir = self.staging(name)
        report_df.write.options(**CSV_OPTIONS, **_SINGLE_FILE_OPTIONS).csv(parts_dir)
        files.move(
            self.spark,
            next(files.iter_data_files(self.spark, parts_dir)),
            self.vacant_path(f"{name}.csv"),
        )

    def write_agent_reports(
        self,
        name: str,
        df: DataFrame,
        headers: Mapping[str, str],
        order_by: Sequence[str] = (),
        **options: bool,
    ) -> None:
        """Write an aggregated table or a sample as ``<name>/<name>_<agent>.csv``, one sorted file per agent."""
        report_df = (
            df.repartition("agent")
            .sortWithinPartitions("agent", *order_by)
            .select("agent", *headers)
        )
        writer = (
            report_df.toDF("agent", *headers.values())
            .write.format("csv")
            .options(**CSV_OPTIONS, **options)
        )
        self.write_agent_files(name, writer, f"{name}_{{agent}}.csv")

    def write_agent_files(
        self, name: str, writer: DataFrameWriter, file_template: str
    ) -> str:
        """Write one file per agent, with stable names for users and browsers, and return the directory path.

        Each agent's rows must be in a single partition. The directory is published only once it is complete.
        """
        files.move(
            self.spark,
            self._stage_agent_files(name, writer, file_template),
            self.vacant_path(name),
        )
        return self.path(name)

    def update_agent_files(
        self, name: str, writer: DataFrameWriter, file_template: str
    ) -> str:
        """Like ``write_agent_files``, but replace each file atomically, for a directory that is being served."""
        staging_dir = self._stage_agent_files(name, writer, file_template)
        for file in files.list_names(self.spark, staging_dir):
            target = self.path(files.join(name, file))
            if files.exists(self.spark, target):
                files.copy(self.spark, target, self._superseded(name, file))
            files.move_over(self.spark, files.join(staging_dir, file), target)
        return self.path(name)

    def _stage_agent_files(
        self, name: str, writer: DataFrameWriter, file_template: str
    ) -> str:
        parts_dir = self.staging(name, "parts")
        renamed_dir = self.staging(name, "named")
        writer.partitionBy("agent").options(**_SINGLE_FILE_OPTIONS).save(parts_dir)
        files.create_marker(self.spark, files.join(renamed_dir, "_SUCCESS"))
        for entry in files.list_names(self.spark, parts_dir):
            if entry.startswith("agent="):
                target = file_template.format(
                    agent=files.encode_file_name(unquote(entry.removeprefix("agent=")))
                )
                part_file = next(
                    files.iter_data_files(self.spark, files.join(parts_dir, entry))
                )
                files.move(self.spark, part_file, files.join(renamed_dir, target))
        return renamed_dir

    def _superseded(self, *segments: str) -> str:
        return files.join(self.folder, SUPERSEDED, self._run, *segments)


def _repartition_for_write(
    df: DataFrame, partition_by: Sequence[str], bucket_count: int | None
) -> DataFrame:
    if bucket_count:
        return buckets.repartition_by_bucket(df, bucket_count)
    return df.hint("rebalance", *partition_by) if partition_by else df
