"""A job's landing zone for prepared data, which downstream steps read as a table or a stream."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from sector_uptake.sources import files
from sector_uptake.sources.frames import as_struct
from sector_uptake.sources.outputs import Outputs


class Landing:
    """Parquet data in ``batch=<name>`` partitions, each staged and then renamed for atomic, idempotent writes."""

    def __init__(self, outputs: Outputs, name: str, schema: str) -> None:
        self._spark = outputs.spark
        self._outputs = outputs
        self._folder = outputs.path(f"_landed/{name}")
        self._schema = schema

    @property
    def batches(self) -> list[str]:
        return [
            path.rpartition("batch=")[2]
            for path in files.list_visible_paths(self._spark, self._folder)
        ]

    def apply(
        self, batch_id: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> bool:
        """Append a batch. Return ``False`` without evaluating ``df`` if the batch already exists."""
        target_path = files.join(self._folder, f"batch={batch_id}")
        staging_path = self._outputs.staging(uuid.uuid4().hex)
        if files.exists(self._spark, target_path):
            return False
        projected_df = df.select(as_struct(self._schema).names)
        output_df = (
            projected_df.hint("rebalance", *partition_by)
            if partition_by
            else projected_df
        )
        output_df.write.partitionBy(*partition_by).parquet(staging_path)
        files.move(self._spark, staging_path, target_path)
        return True

    def read(self) -> DataFrame:
        """Read all rows with their ``batch`` column. Requires at least one batch and supports partition pruning."""
        return self._spark.read.schema(f"{self._schema}, batch string").parquet(
            files.literal_glob(self._folder)
        )

    def stream(self) -> DataFrame:
        """Stream each row exactly once as batches arrive."""
        reader = self._spark.readStream.schema(self._schema).options(
            recursiveFileLookup=True, **files.EVERY_NEW_FILE
        )
        return reader.parquet(files.join(files.literal_glob(self._folder), "batch=*"))
