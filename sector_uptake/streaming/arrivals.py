"""Streaming file source for deliveries.

A row stream has a fixed schema, but column names and types vary between delivery files.
Spark's file source therefore only tracks new files, and each micro-batch validates and conforms its own files.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sector_uptake.sources import files
from sector_uptake.sources.deliveries import DeliverySource
from sector_uptake.sources.frames import create_local_df, union_all
from sector_uptake.sources.inputs import Inputs
from sector_uptake.sources.schemas import Loaded

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
# Each batch's paths are collected to the driver, so a larger backlog is split across several batches.
MAX_FILES_PER_BATCH = 10_000


class FileStreamSource:
    """Streams the files of sources that are delivered per agent or as one stacked table, and may not exist yet."""

    def __init__(self, inputs: Inputs, sources: Sequence[DeliverySource]) -> None:
        self._spark = inputs.spark
        self._folders = inputs.folders
        self._stacked = {
            source.name: source.find_stacked(inputs.spark, inputs.folders)
            for source in sources
        }
        self._sources = sources

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream each file's ``source`` and ``path`` once, without reading its content."""
        reader = self._spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        reader = reader.options(recursiveFileLookup=True, **files.EVERY_NEW_FILE)
        reader = reader.option(
            "maxFilesPerTrigger", files_per_batch or MAX_FILES_PER_BATCH
        )
        return union_all(
            reader.load(self._pattern(source)).select(
                F.lit(source.name).alias("source"), "path"
            )
            for source in self._sources
        )

    def load(self, batch_df: DataFrame, source: DeliverySource) -> list[Loaded]:
        """Load one source's files in a micro-batch. A missing required column raises an error naming the file."""
        paths = [
            row.path
            for row in batch_df.filter(F.col("source") == source.name).collect()
        ]
        if stacked_path := self._stacked[source.name]:
            return [source.table.load(self._spark, stacked_path, only=paths)]
        delivery_pattern = re.compile(
            rf".*/{source.subfolder}/([^/]*){re.escape(source.suffix)}"
        )
        paths_by_delivery = defaultdict(list)
        for path in paths:
            paths_by_delivery[delivery_pattern.match(path).group(0, 1)].append(path)
        return [
            source.table.load(
                self._spark, delivery_path, only=file_paths, agent=unquote(agent)
            )
            for (delivery_path, agent), file_paths in paths_by_delivery.items()
        ]

    def rows(self, batch_df: DataFrame, source: DeliverySource) -> DataFrame:
        """Return one source's conformed rows. Unparseable dates become null and are counted in a warning."""
        dfs = [loaded.reported() for loaded in self.load(batch_df, source)]
        return union_all(dfs or [create_local_df(self._spark, [], source.table.schema)])

    def _pattern(self, source: DeliverySource) -> str:
        if stacked_path := self._stacked[source.name]:
            return files.to_stream_glob(self._spark, stacked_path)
        base_dir = next(
            (folder for folder in self._folders if source.find(self._spark, [folder])),
            self._folders[0],
        )
        return files.join(
            files.literal_glob(base_dir), source.subfolder, f"[^_.]*{source.suffix}"
        )
