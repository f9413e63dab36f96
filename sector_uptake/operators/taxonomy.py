"""Taxonomy lookups for code titles, labels, validity and usage counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sector_uptake.functions.text import strip
from sector_uptake.operators.groups import group_total
from sector_uptake.operators.joins import broadcast_if_small


def join_taxonomy(
    df: DataFrame, sector_codes: DataFrame, *columns: str, code: Column | str = "code"
) -> DataFrame:
    """Left join taxonomy ``columns`` on an exact ``code`` match; they are null for unknown codes."""
    lookup = broadcast_if_small(
        sector_codes.select(F.col("code").alias("_entry"), *columns)
    )
    join_key = F.col(code) if isinstance(code, str) else code
    return df.join(lookup, join_key.cast("string") == F.col("_entry"), "left").drop(
        "_entry"
    )


def with_titles(
    df: DataFrame, sector_codes: DataFrame, code: str = "code"
) -> DataFrame:
    """Add ``naics_description`` to a DataFrame with a string or integer code column. Codes are not normalized."""
    titles = sector_codes.withColumnRenamed("description", "naics_description")
    return join_taxonomy(
        df.drop("naics_description"), titles, "naics_description", code=code
    )


def with_validity(
    df: DataFrame, sector_codes: DataFrame, code: str = "code"
) -> DataFrame:
    """Add ``is_valid`` and ``description``. Codes must match exactly, apart from surrounding whitespace."""
    valid_codes = sector_codes.withColumn("is_valid", F.lit(True))
    joined = join_taxonomy(
        df,
        valid_codes,
        "is_valid",
        "description",
        code=strip(F.col(code).cast("string")),
    )
    return joined.fillna({"is_valid": False})


def count_unmapped_codes(predictions: DataFrame, sector_codes: DataFrame) -> DataFrame:
    """Count rows per agent and code missing from the taxonomy, including null, with each agent's unmapped total."""
    code_counts = predictions.groupBy(
        "agent", F.col("predicted_naics").alias("code")
    ).agg(F.count("*").alias("row_count"))
    unmapped = code_counts.join(
        broadcast_if_small(sector_codes.select("code")), "code", "left_anti"
    )
    return unmapped.select(
        "agent",
        "code",
        "row_count",
        group_total("row_count", "agent").alias("agent_unmapped"),
    )


def build_code_list(sector_codes: DataFrame) -> DataFrame:
    """List every code with the flags ``is_primary`` (two digits) and ``is_sector`` (one of the 20 sectors)."""
    return sector_codes.selectExpr(
        "code",
        "description",
        "not contains(code, '-') as is_primary",
        "code = sector as is_sector",
    )


def count_code_usage(sector_codes: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the code list with the number of prediction rows and distinct repositories per code."""
    code_counts = predictions.groupBy(F.col("predicted_naics").alias("code")).agg(
        F.count("*").alias("prediction_rows"),
        F.count_distinct("nwo").alias("repo_count"),
    )
    return (
        build_code_list(sector_codes)
        .join(code_counts, "code", "left")
        .fillna(0, ["prediction_rows", "repo_count"])
    )


def filter_to_sectors(
    df: DataFrame, sector_codes: DataFrame, code: str = "code"
) -> DataFrame:
    """Filter to rows whose code exactly matches a sector."""
    sectors = broadcast_if_small(sector_codes.select(F.col("sector").alias("_sector")))
    return df.join(sectors, F.col(code) == F.col("_sector"), "left_semi")
