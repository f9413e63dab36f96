"""Spark session setup and utilities for jobs that run in a caller-provided session."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from sector_uptake.sources import files

# These settings affect only performance and file formats. Results do not depend on them.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
}
MAX_CONCURRENT_ACTIONS = 8
# Thread-local Spark property, inherited by the worker threads of ``run_concurrently``.
_SCRATCH_SCOPE_KEY = "sector_uptake.scratch_scope"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` when using spark-submit."""
    builder = SparkSession.builder.appName("sector-uptake")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session without that setting falls back on a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sector-uptake-"))
    return sc.getCheckpointDir()


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    spark = table.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return table.checkpoint()


def materialize_step(table: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet to reset its size statistics. Use instead of ``materialize`` in loops.

    A checkpoint retains its plan's size estimate. Joins multiply estimates, so after about twenty
    iterations they have millions of digits and planning takes longer than execution. The output
    directory is deleted when the enclosing ``scratch_scope`` exits, or otherwise when the application ends.
    """
    spark = table.sparkSession
    scratch_dir = spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE_KEY)
    path = files.join(
        scratch_dir or get_shared_dir(spark), f"sector-uptake-step-{uuid.uuid4().hex}"
    )
    table.write.parquet(path)
    if not scratch_dir:
        files.remove_at_exit(spark, path)
    return spark.read.schema(table.schema).parquet(files.literal_glob(path))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's ``materialize_step`` outputs on exit. The block must save its results before it ends."""
    sc = spark.sparkContext
    scratch_dir = files.join(
        get_shared_dir(spark), f"sector-uptake-steps-{uuid.uuid4().hex}"
    )
    outer_scope = sc.getLocalProperty(_SCRATCH_SCOPE_KEY)
    with files.scratch_folder(spark, scratch_dir):
        sc.setLocalProperty(_SCRATCH_SCOPE_KEY, scratch_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCRATCH_SCOPE_KEY, outer_scope)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_evenly(table: DataFrame) -> DataFrame:
    """Repartition round-robin before a step that is compute-heavy relative to its input size."""
    return table.repartition(get_shuffle_partitions(table.sparkSession))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value so that executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
