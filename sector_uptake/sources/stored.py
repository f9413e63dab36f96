"""A Parquet table with atomic, exactly-once batch commits.

::

    data/<write>/batch=<name>/      immutable data files for one batch
    commits/<n>_<write>_<name>      empty marker file that commits the batch
    compacted/<n>_<write>           empty marker file recording data/<write> as a snapshot of the first n batches

An upsert writes only its own rows, so its cost scales with the batch size rather than the table size.
A failure before the commit marker leaves orphan files that readers ignore. Concurrent writers are not supported.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sector_uptake.sources import files
from sector_uptake.sources.frames import as_struct, create_local_df

Transform = Callable[[DataFrame], DataFrame]
BATCHES_PER_SNAPSHOT = 24


@dataclass(frozen=True)
class StoredTableSpec:
    """The definition of a stored table.

    ``merge`` reduces any mix of old and new rows to the current state; without it the table is append-only.
    Small, frequently read aggregate tables can be compacted every ``batches_per_snapshot`` batches.
    """

    name: str
    schema: StructType | str
    merge: Transform | None = None
    batches_per_snapshot: int | None = None

    def open(self, spark: SparkSession, output_dir: str | os.PathLike) -> StoredTable:
        """Open the table in ``output_dir`` at its latest commit. It is empty if the job hasn't run there."""
        return StoredTable(spark, files.join(output_dir, self.name), self)


class StoredTable:
    """A handle for reading and writing a stored table."""

    def __init__(
        self, spark: SparkSession, folder: str, definition: StoredTableSpec
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = as_struct(definition.schema)
        self._merge = definition.merge
        self._batches_per_snapshot = definition.batches_per_snapshot
        self._batches: dict[str, str] = {}
        for marker in files.list_names(spark, files.join(self.folder, "commits")):
            _, write_id, batch = marker.split("_", 2)
            self._batches[batch] = self._data(write_id, f"batch={batch}")
        self._compacted = 0, []
        for marker in files.list_names(spark, files.join(self.folder, "compacted")):
            compacted_count, write_id = marker.split("_")
            self._compacted = int(compacted_count), [self._data(write_id)]

    @property
    def batches(self) -> list[str]:
        """The names of the committed batches, in commit order."""
        return list(self._batches)

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        compacted_count, snapshot_paths = self._compacted
        return self._merged(
            snapshot_paths + list(self._batches.values())[compacted_count:]
        )

    def read_through(self, cutoff: str) -> DataFrame:
        """Read the table as of ``cutoff``, including batches whose names sort before it or start with it."""
        return self.read_batches(
            *[batch for batch in self._batches if batch[: len(cutoff)] <= cutoff]
        )

    def read_batches(self, *batches: str) -> DataFrame:
        """Read and merge only the given batches."""
        return self._merged([self._batches[batch] for batch in batches])

    def history(self, *batches: str) -> DataFrame:
        """Return the unmerged rows of the given batches with a ``batch`` column."""
        if not batches:
            return self.read_batches().withColumn("batch", F.lit(""))
        batch_col = F.regexp_extract("_metadata.file_path", r"/batch=([^/]+)/[^/]+$", 1)
        return self._scan([self._batches[name] for name in batches]).withColumn(
            "batch", batch_col
        )

    def apply(self, batch: str, df: DataFrame) -> bool:
        """Write and commit a batch with at most one row per key. Return ``False`` if it was already committed."""
        if batch in self._batches:
            return False
        write_id = uuid.uuid4().hex
        df.select(self.schema.names).write.parquet(
            self._data(write_id, f"batch={batch}")
        )
        self._commit(write_id, [batch])
        return True

    def apply_all(self, df: DataFrame, even_if_empty: Sequence[str] = ()) -> None:
        """Write all new batches named in the ``batch`` column in one pass, then commit them in sorted order."""
        write_id = uuid.uuid4().hex
        pending_df = df.filter(~F.col("batch").isin(self.batches)).select(
            "batch", *self.schema.names
        )
        pending_df.hint("rebalance", "batch").write.partitionBy("batch").parquet(
            self._data(write_id)
        )
        names = files.list_names(self.spark, self._data(write_id))
        written_batches = {
            name.removeprefix("batch=") for name in names if name.startswith("batch=")
        }
        empty_batches = set(even_if_empty) - written_batches - set(self._batches)
        for batch in empty_batches:
            files.create_marker(
                self.spark, self._data(write_id, f"batch={batch}", "_EMPTY")
            )
        self._commit(write_id, sorted(written_batches | empty_batches))

    def compact(self) -> None:
        """Write a snapshot of the current table for subsequent reads to start from."""
        write_id = uuid.uuid4().hex
        batch_count = len(self._batches)
        self.read().hint("rebalance").write.parquet(self._data(write_id))
        files.create_marker(
            self.spark,
            files.join(self.folder, "compacted", f"{batch_count:010d}_{write_id}"),
        )
        self._compacted = batch_count, [self._data(write_id)]

    def _commit(self, write_id: str, batches: Sequence[str]) -> None:
        for batch in batches:
            marker = f"{len(self._batches) + 1:010d}_{write_id}_{batch}"
            files.create_marker(self.spark, files.join(self.folder, "commits", marker))
            self._batches[batch] = self._data(write_id, f"batch={batch}")
        if (
            self._batches_per_snapshot
            and len(self._batches) - self._compacted[0] >= self._batches_per_snapshot
        ):
            self.compact()

    def _merged(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        df = self._scan(paths)
        return (
            self._merge(df).select(self.schema.names)
            if self._merge and len(paths) > 1
            else df
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(files.literal_glob, paths))

    def _data(self, *segments: str) -> str:
        return files.join(self.folder, "data", *segments)
