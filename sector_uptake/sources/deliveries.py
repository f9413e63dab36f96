"""Per-agent delivery files, where the agent name appears only in the path.

::

    predictions/<agent>_predictions.parquet
    adoption_timing/<agent>_first_use.parquet
    legacy_timing/<agent>_first_use.parquet

Schemas vary between files, so each file is conformed to the declared schema before the union.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from sector_uptake.sources import files, schemas
from sector_uptake.sources.frames import create_local_df, union_all

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class AgentDeliveries:
    """The loaded deliveries of one source, keyed by agent."""

    empty: DataFrame
    by_agent: dict[str, schemas.Loaded]

    @property
    def rows(self) -> DataFrame:
        return union_all(
            [delivery.rows for delivery in self.by_agent.values()] or [self.empty]
        )

    def with_raw_dates(self) -> DataFrame:
        """Return all rows with a ``raw_date`` column holding the original text of unparseable dates."""
        empty_df = self.empty.selectExpr("*", "string(null) as raw_date")
        return union_all(
            [delivery.with_raw_dates() for delivery in self.by_agent.values()]
            or [empty_df]
        )

    def reported(self) -> DataFrame:
        """The rows, after a warning for each delivery with unreadable dates. That scans those with text dates."""
        for delivery in self.by_agent.values():
            delivery.warn_of_unreadable_dates()
        return self.rows


@dataclass(frozen=True)
class DeliverySource:
    """The file location and target table for one type of delivery."""

    name: str
    subfolder: str
    table: schemas.Table

    @property
    def suffix(self) -> str:
        return f"_{self.table.name}.parquet"

    def path(self, folder: str, agent: str) -> str:
        """Return the path for an agent's delivery."""
        return files.join(
            folder, self.subfolder, files.encode_file_name(agent) + self.suffix
        )

    def stacked_path(self, folder: str) -> str:
        """Return the path of the combined table that holds all agents' deliveries."""
        return files.join(folder, f"{self.name}.parquet")

    def find_stacked(self, spark: SparkSession, folders: Sequence[str]) -> str | None:
        """Return the combined table's path, or ``None`` if it is missing or an earlier directory has per-agent files."""
        for folder in folders:
            if files.exists(spark, self.stacked_path(folder)):
                return self.stacked_path(folder)
            if self.find(spark, [folder]):
                break
        return None

    def find(self, spark: SparkSession, folders: Sequence[str]) -> dict[str, str]:
        """Return each agent's delivery path. Earlier directories take precedence."""
        paths: dict[str, str] = {}
        for delivery_dir in (files.join(folder, self.subfolder) for folder in folders):
            for name in files.list_names(spark, delivery_dir):
                if name.endswith(self.suffix):
                    paths.setdefault(
                        unquote(name.removesuffix(self.suffix)),
                        files.join(delivery_dir, name),
                    )
        return paths

    def load(
        self,
        spark: SparkSession,
        folders: Sequence[str],
        agents: Sequence[str] | None = None,
    ) -> AgentDeliveries:
        """Load deliveries for the given agents (all by default). Missing deliveries are logged and skipped."""
        paths = self.find(spark, folders)
        if agents is not None:
            for agent in sorted(set(agents) - set(paths)):
                logger.warning("No %s delivery for %s; skipped", self.name, agent)
            paths = {agent: paths[agent] for agent in agents if agent in paths}
        tables_by_agent = {
            agent: self.table.load(spark, path, agent=agent)
            for agent, path in paths.items()
        }
        return AgentDeliveries(
            create_local_df(spark, [], self.table.schema), tables_by_agent
        )


FIRST_USE = DeliverySource("first_use", "adoption_timing", schemas.FIRST_USE)
LEGACY_FIRST_USE = DeliverySource(
    "legacy_first_use", "legacy_timing", schemas.FIRST_USE
)
PREDICTIONS = DeliverySource("predictions", "predictions", schemas.PREDICTIONS)
SOURCES = (FIRST_USE, LEGACY_FIRST_USE, PREDICTIONS)
