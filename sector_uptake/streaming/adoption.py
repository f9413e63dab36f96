"""Streaming jobs over first-use and prediction files, delivered per agent or combined.

Each job runs two queries. The first conforms incoming files and writes them to a landing zone, pre-aggregating
duplicates into counts so that a hot key reduces to a few rows. The second runs a stream-stream join on the landed
data: both sides stay in Spark's state store indefinitely, and each micro-batch looks up only its own join keys.

Every job resumes from its output directory. ``files_per_batch`` limits the size of a micro-batch, and
``poll_seconds`` keeps the job running instead of returning once it has caught up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sector_uptake.functions.dates import format_month, utc_month
from sector_uptake.operators.adoptions import REPO_KEY, replicate_rows
from sector_uptake.operators.joins import equi_join, filter_by_keys, skew_safe_join
from sector_uptake.session import materialize_step
from sector_uptake.sources import deliveries
from sector_uptake.sources.inputs import Folders, Inputs
from sector_uptake.sources.landing import Landing
from sector_uptake.sources.outputs import OutputDir, Outputs
from sector_uptake.sources.stored import BATCHES_PER_SNAPSHOT, StoredTableSpec
from sector_uptake.streaming import running
from sector_uptake.streaming.arrivals import FileStreamSource

# Hot key threshold, in distinct dates per batch. Hot keys' dates go to an overflow table to avoid state store skew.
MAX_DATES_IN_STATE = 1000
_NAME = "nwo string, agent string"


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("agent", "month", "code").agg(
        F.sum("new_repos").alias("new_repos")
    )


SECTOR_COUNTS = StoredTableSpec(
    "live_sector_counts",
    "agent string, month string, code string, new_repos bigint",
    _sum_counts,
    BATCHES_PER_SNAPSHOT,
)
ADOPTIONS = StoredTableSpec(
    "live_adoptions", "agent string, nwo string, first_use_date timestamp, code string"
)


def stream_sector_counts(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: OutputDir = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update the stored first-use counts per agent, month and code.

    Predictions are loaded into the state store once, so each batch looks up only its own keys. Late predictions
    still join to earlier first uses. There is no watermark, so late rows are never dropped.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    table = outputs.stored(SECTOR_COUNTS)
    running.require_checkpoint(outputs, f"{SECTOR_COUNTS.name}_state", table.batches)

    def count_by_month(batch: str, uses_df: DataFrame) -> DataFrame:
        month = format_month(utc_month("first_use_date")).alias("month")
        return (
            uses_df.filter("first_use_date is not null")
            .groupBy(*REPO_KEY, month)
            .agg(F.count("*").alias("uses"))
        )

    def write_batch(batch: str, joined_df: DataFrame) -> bool:
        counts_df = joined_df.filter("code is not null").withColumn(
            "new_repos", F.col("uses") * F.col("predictions")
        )
        return table.apply(batch, _sum_counts(counts_df))

    writers = _build_join_writers(
        inputs,
        outputs,
        SECTOR_COUNTS.name,
        "month string",
        count_by_month,
        write_batch,
        files_per_batch,
    )
    running.run_sequentially(spark, writers, poll_seconds)
    return table.read()


def stream_adoption_match(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: OutputDir = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append an adoption as soon as both its first use and its prediction have arrived.

    A hot key with many dates, such as a null repository name, is kept in state as one placeholder row per batch.
    Its dates are written to an overflow table and joined across many tasks whenever the placeholder matches.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    table = outputs.stored(ADOPTIONS)
    running.require_checkpoint(outputs, f"{ADOPTIONS.name}_state", table.batches)
    overflow = Landing(
        outputs, "crowded_names", f"{_NAME}, first_use_date timestamp, uses bigint"
    )

    def count_by_date(batch: str, uses_df: DataFrame) -> DataFrame:
        dates_df = materialize_step(
            uses_df.groupBy(*REPO_KEY, "first_use_date").agg(F.count("*").alias("uses"))
        )
        hot_keys_df = (
            dates_df.groupBy(*REPO_KEY)
            .count()
            .filter(F.col("count") > MAX_DATES_IN_STATE)
            .drop("count")
        )
        if hot_keys_df.isEmpty():
            return dates_df.withColumn("aside_in", F.lit(None).cast("string"))
        hot_keys_df = materialize_step(hot_keys_df)
        overflow.apply(
            batch, filter_by_keys(dates_df, hot_keys_df, REPO_KEY, match_nulls=True)
        )
        non_skewed_df = filter_by_keys(
            dates_df, hot_keys_df, REPO_KEY, "left_anti", match_nulls=True
        )
        return non_skewed_df.unionByName(
            hot_keys_df.withColumn("aside_in", F.lit(batch)), allowMissingColumns=True
        )

    def write_batch(batch: str, joined_df: DataFrame) -> bool:
        matches_df = materialize_step(joined_df)
        placeholders_df = matches_df.filter("aside_in is not null").selectExpr(
            *REPO_KEY, "aside_in as batch", "code", "predictions"
        )
        if overflow_batches := [
            row.batch for row in placeholders_df.select("batch").distinct().collect()
        ]:
            dates_df = overflow.read().filter(F.col("batch").isin(overflow_batches))
            skewed_df = skew_safe_join(
                dates_df, placeholders_df, [*REPO_KEY, "batch"], match_nulls=True
            )
            matches_df = matches_df.filter("aside_in is null").unionByName(
                skewed_df, allowMissingColumns=True
            )
        table.apply(
            batch, replicate_rows(matches_df, F.col("uses") * F.col("predictions"))
        )
        return True

    first_use_ddl = "first_use_date timestamp, aside_in string"
    writers = _build_join_writers(
        inputs,
        outputs,
        ADOPTIONS.name,
        first_use_ddl,
        count_by_date,
        write_batch,
        files_per_batch,
    )
    running.run_sequentially(spark, writers, poll_seconds)
    return table.read()


def _build_join_writers(
    inputs: Inputs,
    outputs: Outputs,
    name: str,
    first_use_ddl: str,
    count_uses: Callable[[str, DataFrame], DataFrame],
    write_batch: Callable[[str, DataFrame], bool],
    files_per_batch: int | None,
) -> list[DataStreamWriter]:
    """Build the writers for the landing query and the stream-stream join query.

    ``count_uses`` counts a batch's first uses as ``uses``, grouped by repository key and the ``first_use_ddl`` columns.
    ``write_batch`` receives each match of such a row with a ``code`` and its ``predictions`` count exactly once.
    """
    source = FileStreamSource(inputs, [deliveries.FIRST_USE, deliveries.PREDICTIONS])
    landing = Landing(
        outputs,
        name,
        f"{_NAME}, {first_use_ddl}, uses bigint, code string, predictions bigint",
    )

    def land_batch(batch: str, paths_df: DataFrame) -> bool:
        use_counts_df = count_uses(batch, source.rows(paths_df, deliveries.FIRST_USE))
        by_code = source.rows(paths_df, deliveries.PREDICTIONS).groupBy(
            *REPO_KEY, F.expr("predicted_naics as code")
        )
        code_counts_df = by_code.agg(F.count("*").alias("predictions"))
        return landing.apply(
            batch, use_counts_df.unionByName(code_counts_df, allowMissingColumns=True)
        )

    landing_stream = landing.stream()
    uses_stream = landing_stream.filter("predictions is null").drop(
        "code", "predictions"
    )
    predictions_stream = landing_stream.filter("predictions is not null").select(
        *REPO_KEY, "code", "predictions"
    )
    joined_stream = equi_join(
        uses_stream, predictions_stream, REPO_KEY, match_nulls=True
    )
    return [
        running.build_foreach_batch_writer(
            source.stream(files_per_batch), outputs, f"{name}_landing", land_batch
        ),
        running.build_foreach_batch_writer(
            joined_stream, outputs, f"{name}_state", write_batch, "append"
        ),
    ]
