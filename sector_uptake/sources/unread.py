"""Track which input files an incremental job has not yet processed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sector_uptake.functions.dates import month_period
from sector_uptake.session import materialize_step
from sector_uptake.sources import files, schemas
from sector_uptake.sources.frames import union_all
from sector_uptake.sources.inputs import Inputs
from sector_uptake.sources.outputs import Outputs
from sector_uptake.sources.stored import StoredTableSpec

MAX_NAMED_FILES = 10_000
_FILE = ["path", "length", "changed"]
_ALL_MONTHS = "9999-12"


class IncrementalFileTracker:
    """A manifest of the crawl files that a job has ingested, stored in its output directory.

    A file is unread if it is new or modified, regardless of the dates it contains, or was read only up to a month
    before ``through`` (``YYYY-MM``). Files may be reprocessed after an interruption, so ingestion must be idempotent.

    The manifest is never collected to the driver. Up to ``MAX_NAMED_FILES`` unread files are loaded by path. Above
    that, as on a first run, the scan filters on their modification time range, which may include other files.
    """

    def __init__(
        self, inputs: Inputs, outputs: Outputs, job: str, through: str | None = None
    ) -> None:
        self._data, self._through = inputs, through
        self._read = outputs.stored(
            StoredTableSpec(
                f"_read_by_{job}",
                "path string, length long, changed long, through string",
            )
        )
        self._offered: list[DataFrame] = []

    def rows(self, table: schemas.Table) -> DataFrame:
        """Return the rows in the table's unread files that were collected by the end of the ``through`` month."""
        spark = self._data.spark
        path = self._data.path_of(table)
        through = self._through or _ALL_MONTHS
        files_df = (
            files.list_file_metadata(spark, path)
            .select("path", "length", F.unix_micros("modificationTime"))
            .toDF(*_FILE)
        )
        ingested_df = self._read.read().filter(F.col("through") >= through)
        unread_df = materialize_step(
            files_df.join(ingested_df, _FILE, "left_anti").withColumn(
                "through", F.lit(through)
            )
        )
        unread_paths = [
            file.path for file in unread_df.select("path").take(MAX_NAMED_FILES + 1)
        ]
        if unread_paths:
            self._offered.append(unread_df)
        if len(unread_paths) <= MAX_NAMED_FILES:
            df = table.load(spark, path, only=unread_paths).reported()
        else:
            df = _filter_to_changed_files(table.load(spark, path), unread_df).reported()
        return (
            df.filter(~month_period(self._through).is_past("collected_at"))
            if self._through
            else df
        )

    def mark_as_read(self) -> None:
        """Commit the pending files to the manifest. Call only after all returned rows are durably stored."""
        if self._offered:
            self._read.apply(str(len(self._read.batches)), union_all(self._offered))


def _filter_to_changed_files(
    table: schemas.Loaded, unread_df: DataFrame
) -> schemas.Loaded:
    """Filter to the unread files' modification time range. Spark prunes other files using ``_metadata``."""
    mtime_range = unread_df.agg(F.min("changed"), F.max("changed")).first()
    in_range = F.unix_micros(F.col("_metadata.file_modification_time")).between(
        *mtime_range
    )
    return replace(table, parts=[part.filter(in_range) for part in table.parts])
