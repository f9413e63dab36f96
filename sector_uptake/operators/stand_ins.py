"""Generate synthetic rows that reproduce the counts in published series documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sector_uptake.operators import series
from sector_uptake.operators.adoptions import replicate_rows


def generate_synthetic_repos(documents: DataFrame) -> DataFrame:
    """Generate one synthetic repository per adoption, named ``code/month-number`` and dated the 1st of the month."""
    return replicate_rows(
        series.explode_industry_months(documents), F.col("new_repos")
    ).select(
        "agent",
        F.format_string("%s/%s-%d", "code", "month", "number").alias("nwo"),
        F.col("code").alias("predicted_naics"),
        F.concat("month", F.lit("-01T00:00:00Z"))
        .cast("timestamp")
        .alias("first_use_date"),
    )


def diff_documents(source: DataFrame, exported: DataFrame) -> DataFrame:
    """Return the agents whose source and exported documents differ, with the mismatched ``fields``."""
    fields = [name for name in source.columns if name != "agent"]
    joined = source.join(
        exported.withColumnsRenamed({name: f"_{name}" for name in fields}),
        "agent",
        "left",
    )
    mismatched_fields = F.array_compact(
        F.array(*[F.when(~F.equal_null(name, f"_{name}"), name) for name in fields])
    )
    return joined.select("agent", mismatched_fields.alias("fields")).filter(
        "size(fields) > 0"
    )
