"""Jobs for predicted industry codes: normalization, title lookup, and checks for unmapped or conflicting codes."""

from __future__ import annotations

import logging
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_uptake.functions.codes import normalize_code
from sector_uptake.operators import predictions, taxonomy
from sector_uptake.sources.inputs import Folders, Inputs
from sector_uptake.sources.outputs import OutputDir, Outputs

logger = logging.getLogger(__name__)

CODED_ROW = ("agent", "nwo", "predicted_naics")
CODES_PER_LINE = 100


def taxonomy_usage(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Return each taxonomy code with its prediction and repository counts.

    Unused codes are included. Range codes and their member codes are counted separately.
    """
    inputs = Inputs(spark, input_dir)
    return taxonomy.count_code_usage(inputs.sector_codes, inputs.predictions)


def normalize_codes(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Truncate each prediction's code, such as 541511, to its two-digit sector prefix.

    Whitespace is trimmed and range codes are preserved. The result isn't validated against the taxonomy.
    """
    predictions_df = Inputs(spark, input_dir).predictions
    return predictions_df.select(
        *CODED_ROW, normalize_code("predicted_naics").alias("normalized_code")
    )


def validate_codes(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Flag whether each prediction's code is in the taxonomy, and add its title if so.

    Surrounding whitespace is ignored, but codes that would only match after truncation are invalid.
    """
    inputs = Inputs(spark, input_dir)
    return taxonomy.with_validity(
        inputs.predictions.select(*CODED_ROW), inputs.sector_codes, "predicted_naics"
    )


def describe_codes(
    spark: SparkSession, input_dir: Folders, output_dir: OutputDir = None
) -> DataFrame:
    """Add the taxonomy title for each prediction's code and write the result.

    The lookup uses exact matching. Unmapped rows are kept and their codes are logged as a warning. They
    are counted during the write, so a fully mapped table is scanned only once.
    """
    inputs = Inputs(spark, input_dir)
    enriched_df = taxonomy.with_titles(
        inputs.predictions.select(*CODED_ROW), inputs.sector_codes, "predicted_naics"
    )
    outputs = Outputs(spark, output_dir)
    is_unmapped = F.isnull("naics_description")
    written_df, unmapped_count = outputs.write_counting(
        "describe_codes", enriched_df, is_unmapped, enriched_df.columns
    )
    if unmapped_count:
        _warn_of_unmapped(written_df.filter(is_unmapped))
    return written_df


def _warn_of_unmapped(unmapped_df: DataFrame) -> None:
    """Log all unmapped codes in batches, fetching one partition at a time to limit driver memory use."""
    counts_df = (
        unmapped_df.groupBy("predicted_naics")
        .count()
        .sortWithinPartitions(F.desc("count"), "predicted_naics")
    )
    row_iter = counts_df.toLocalIterator()
    batch_totals = []
    while counts_by_code := dict(islice(row_iter, CODES_PER_LINE)):
        batch_totals.append(sum(counts_by_code.values()))
        logger.warning(
            "%d rows have unmapped codes: %s", batch_totals[-1], list(counts_by_code)
        )
    if len(batch_totals) > 1:
        logger.warning("%d rows have unmapped codes in all", sum(batch_totals))


def unmapped_codes(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Count predictions per unmapped code, so the codes can be reported to the data provider.

    These codes have no title in reports. Null, empty and whitespace-padded codes are counted separately.
    """
    inputs = Inputs(spark, input_dir)
    return taxonomy.count_unmapped_codes(inputs.predictions, inputs.sector_codes)


def consolidated_sector_breakdown(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Count adopters by sector after rolling codes up to sectors and deduplicating repositories per agent."""
    inputs = Inputs(spark, input_dir)
    return predictions.build_consolidated_breakdown(
        inputs.first_use, inputs.predictions, inputs.sector_codes
    )


def prediction_conflicts(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Return repositories with conflicting industry predictions.

    These repositories are counted under different industries across agents, or double-counted within one agent.
    """
    return predictions.find_conflicts(Inputs(spark, input_dir).predictions)


def top_topics_by_sector(
    spark: SparkSession, input_dir: Folders, *, top: int = 10
) -> DataFrame:
    """Return the most common repository topics in each sector.

    This is a sanity check that the predicted sectors are consistent with their titles.
    """
    inputs = Inputs(spark, input_dir)
    return predictions.get_top_topics(inputs.predictions, inputs.sector_codes, top)
