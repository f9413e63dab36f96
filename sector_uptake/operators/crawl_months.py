"""Assign crawled rows to batches by the UTC month of ``collected_at``.

Months are never closed. Late-arriving rows for an already applied month go into a follow-up batch, e.g. ``2026-03.15``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sector_uptake.functions.dates import format_month, utc_month


def crawl_month() -> Column:
    return format_month(utc_month("collected_at"))


def next_batch_id(applied_batches: Sequence[str]) -> Column:
    """Return a row's batch ID: its crawl month, with a follow-up suffix if that month is in ``applied_batches``."""
    return F.concat(
        crawl_month(),
        F.when(
            crawl_month().isin(applied_batches), f".{len(applied_batches)}"
        ).otherwise(""),
    )


def find_overlapping_batches(
    crawled_df: DataFrame, applied_batches: Sequence[str]
) -> list[str]:
    """Return the applied batches that share a crawl month with ``crawled_df`` and may already contain its rows."""
    if not applied_batches:
        return []
    months = (
        crawled_df.select(crawl_month().alias("month"))
        .filter(F.col("month").isin(applied_batches))
        .distinct()
    )
    overlapping_months = {row.month for row in months.collect()}
    return [
        batch
        for batch in applied_batches
        if batch.partition(".")[0] in overlapping_months
    ]
