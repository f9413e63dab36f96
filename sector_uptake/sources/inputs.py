"""Resolve a study's input tables by name and validate them against the data dictionary."""

from __future__ import annotations

import hashlib
import logging
import os
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_uptake.session import materialize
from sector_uptake.sources import absent, buckets, deliveries, files, schemas
from sector_uptake.sources.frames import collect_settings_rows
from sector_uptake.sources.naics import standard_sector_codes
from sector_uptake.sources.rules import COMMIT, DEFAULT_RULES, PULL, Rule, load_rules

logger = logging.getLogger(__name__)

Folders = str | os.PathLike | Sequence[str]


class Inputs:
    """Input tables in one or more directories, each stored as a file or directory named ``<table>.parquet``.

    Earlier directories take precedence, so one job's output directory can be listed ahead of
    the raw data for a downstream job. Tables are loaded lazily on first access.
    """

    def __init__(self, spark: SparkSession, folders: Folders) -> None:
        self.spark = spark
        is_sequence = not isinstance(folders, str | os.PathLike)
        self.folders = (
            [str(folder) for folder in folders] if is_sequence else [str(folders)]
        )

    def find(self, table: schemas.Table) -> str | None:
        """Return the table's path in the first directory that contains it, or ``None``."""
        paths = (table.path_in(folder) for folder in self.folders)
        return next((path for path in paths if files.exists(self.spark, path)), None)

    def path_of(self, table: schemas.Table) -> str:
        """Return the table's path, raising ``FileNotFoundError`` if it is missing or partially written."""
        path = self.find(table)
        if path is None:
            raise FileNotFoundError(
                f"No {table.name}.parquet in {', '.join(self.folders)}"
            )
        if files.is_incomplete_write(self.spark, path):
            raise FileNotFoundError(
                f"{path} is unfinished: the job that writes it is running or was stopped"
            )
        return path

    def read(self, table: schemas.Table) -> DataFrame:
        """Read the table with its declared schema. A missing required column raises an error naming the file."""
        path = self.path_of(table)
        may_be_bucketed = table in (
            schemas.FIRST_USE,
            schemas.PREDICTIONS,
        ) and files.is_folder(self.spark, path)
        bucketed_df = (
            buckets.read(self.spark, path, table.schema) if may_be_bucketed else None
        )
        return (
            table.load(self.spark, path).reported()
            if bucketed_df is None
            else bucketed_df
        )

    def read_stream(
        self, table: schemas.Table, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream.

        A stream has a fixed schema, so existing files are checked for consistency. A new file missing a required
        column fails the stream with an error naming the file. Once fixed, it is reprocessed on the next run.
        """
        path = self.path_of(table)
        layouts = table.layouts(self.spark, path)
        for layout in layouts:
            table.check(self.spark, layout)
        if len(layouts) > 1:
            raise schemas.SchemaError(
                f"{layouts[0].first_file} and {layouts[1].first_file} differ in their types"
            )
        schema = layouts[0].schema if layouts else table.schema
        required = table.required_sources(schema.names)
        read_schema = absent.with_sentinel_defaults(
            schema, [name for names in required.values() for name in names]
        )
        reader = self.spark.readStream.schema(read_schema).options(
            **files.EVERY_NEW_FILE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return table.conform(
            absent.fail_on_missing_columns(
                reader.parquet(files.to_stream_glob(self.spark, path)), required
            )
        )

    def fingerprint(self, tables: Sequence[schemas.Table], *settings: object) -> str:
        """Return a short hash that changes when any of the tables, their deliveries or the settings change."""
        paths = list(map(self.find, tables))
        for source in deliveries.SOURCES:
            if source.table in tables:
                paths += source.find(self.spark, self.folders).values()
        fingerprints = [
            path and files.get_fingerprint(self.spark, path) for path in paths
        ]
        return hashlib.sha256(repr((fingerprints, settings)).encode()).hexdigest()[:16]

    @cached_property
    def agents(self) -> DataFrame:
        """The agents in the study. Defaults to all agents in ``first_use``, with their keys as display names."""
        if self.find(schemas.AGENTS):
            return self.read(schemas.AGENTS)
        agents_df = materialize(self.first_use.select("agent").distinct())
        return schemas.AGENTS.conform(
            agents_df.withColumn("display_name", F.col("agent"))
        )

    @cached_property
    def agent_names(self) -> list[str]:
        return sorted(row.agent for row in collect_settings_rows(self.agents, "agents"))

    def of_listed_agents(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("agent").isin(self.agent_names))

    @cached_property
    def sector_codes(self) -> DataFrame:
        """The sector taxonomy. Defaults to standard NAICS if the table is missing."""
        if self.find(schemas.SECTOR_CODES):
            return self.read(schemas.SECTOR_CODES)
        return standard_sector_codes(self.spark)

    @cached_property
    def sectors(self) -> list[str]:
        """The sector codes in the order of a model's class scores: by ``class_index``, falling back to code order."""
        index_by_code = dict(
            collect_settings_rows(
                self.sector_codes.filter("code = sector").select("code", "class_index"),
                "sectors",
            )
        )
        unused_indices = (
            index
            for index in range(len(index_by_code))
            if index not in index_by_code.values()
        )
        code_by_index = {
            next(unused_indices) if index is None else index: code
            for code, index in sorted(index_by_code.items())
        }
        if sorted(code_by_index) != list(range(len(index_by_code))):
            raise ValueError(
                "sector_codes.class_index must number the sectors from 0, each once"
            )
        return [code_by_index[index] for index in sorted(code_by_index)]

    @cached_property
    def rules(self) -> list[Rule]:
        """The detection rules. Defaults to the built-in public signatures if the table is missing."""
        if self.find(schemas.DETECTION_RULES):
            return load_rules(self.read(schemas.DETECTION_RULES))
        covered_agents = " and ".join(sorted({rule.agent for rule in DEFAULT_RULES}))
        logger.warning(
            "There is no detection_rules table; the built-in signatures find only %s",
            covered_agents,
        )
        return list(DEFAULT_RULES)

    @cached_property
    def first_use(self) -> DataFrame:
        return self._stacked_or_delivered(deliveries.FIRST_USE)

    @cached_property
    def predictions(self) -> DataFrame:
        return self._stacked_or_delivered(deliveries.PREDICTIONS)

    @cached_property
    def legacy_first_use(self) -> DataFrame:
        return self.read(schemas.LEGACY_FIRST_USE)

    @cached_property
    def repos(self) -> DataFrame:
        return self.read(schemas.REPOS)

    @cached_property
    def commits(self) -> DataFrame:
        return self.read(schemas.COMMITS)

    @cached_property
    def pulls(self) -> DataFrame:
        return self.read(schemas.PULLS)

    @property
    def events(self) -> dict[str, DataFrame]:
        """Commits and pull requests, keyed by event type."""
        return {COMMIT: self.commits, PULL: self.pulls}

    @cached_property
    def sector_scores(self) -> DataFrame:
        return self.read(schemas.SECTOR_SCORES)

    @cached_property
    def sector_labels(self) -> DataFrame:
        return self.read(schemas.SECTOR_LABELS)

    @cached_property
    def detection_audits(self) -> DataFrame:
        return self.read(schemas.DETECTION_AUDITS)

    def _stacked_or_delivered(self, source: deliveries.DeliverySource) -> DataFrame:
        if not source.find_stacked(self.spark, self.folders) and source.find(
            self.spark, self.folders
        ):
            return source.load(self.spark, self.folders).reported()
        return self.read(source.table)
