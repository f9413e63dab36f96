"""Shared helpers for building and running streaming queries.

These streams use no watermarks. A commit can be crawled months late, or have a timestamp in 2037, and
neither may affect the results. State is therefore retained indefinitely, on disk in RocksDB, where a
micro-batch reads and writes only its own keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sector_uptake.session import scratch_scope, session_settings
from sector_uptake.sources import files
from sector_uptake.sources.absent import as_schema_errors
from sector_uptake.sources.outputs import Outputs

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # With version 3, a join uses one RocksDB instance per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def build_foreach_batch_writer(
    df: DataFrame,
    outputs: Outputs,
    name: str,
    apply_batch: Callable[[str, DataFrame], bool],
    mode: str = "update",
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to ``apply_batch`` with an ID that is stable across replays.

    ``apply_batch`` returns False if it did not consume the rows because the batch was already stored. Its scratch
    tables are released after each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(outputs.spark):
            if not apply_batch(f"{batch_id:010d}", batch_df):
                # The state store only commits once the batch's rows are consumed.
                batch_df.write.format("noop").mode("append").save()

    return (
        build_checkpointed_writer(df, outputs, name)
        .outputMode(mode)
        .foreachBatch(process_batch)
    )


def require_checkpoint(outputs: Outputs, name: str, batch_ids: Sequence[str]) -> None:
    """Raise if stored batches have no checkpoint, since batch IDs would restart and new rows would be skipped."""
    if batch_ids and not files.exists(
        outputs.spark, _get_checkpoint_path(outputs, name)
    ):
        raise FileNotFoundError(
            f"{_get_checkpoint_path(outputs, name)} is missing; start again in a new output folder"
        )


def _get_checkpoint_path(outputs: Outputs, name: str) -> str:
    return outputs.path(f"_checkpoints/{name}")


def build_checkpointed_writer(
    df: DataFrame, outputs: Outputs, name: str
) -> DataStreamWriter:
    """Build a writer that checkpoints to the output folder, so that the next run can resume."""
    return df.writeStream.option(
        "checkpointLocation", _get_checkpoint_path(outputs, name)
    )


def run(
    spark: SparkSession, writers: Sequence[DataStreamWriter], poll_seconds: int | None
) -> None:
    """Process all available files and return, or keep polling for new ones if ``poll_seconds`` is set."""
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    queries = []
    try:
        with session_settings(spark, STATE_SETTINGS):
            for writer in writers:
                queries.append(writer.trigger(**trigger).start())
        active_queries = queries
        with as_schema_errors():
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
    finally:
        for query in queries:
            query.stop()


def run_sequentially(
    spark: SparkSession, writers: Sequence[DataStreamWriter], poll_seconds: int | None
) -> None:
    """Run queries that each read the previous one's output: in order, or concurrently when polling."""
    for writer_group in [writers] if poll_seconds else [[writer] for writer in writers]:
        run(spark, writer_group, poll_seconds)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task; an aggregation combines them before
    the shuffle. In a stream, ``current_timestamp`` is the batch's logged timestamp, which is stable across replays.
    """
    return (
        df.withColumn("_batch", F.current_timestamp())
        .groupBy(df.columns)
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
