"""Number and label formatting for reports, charts and the dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sector_uptake.functions.dates import format_month

ALL = "(all)"
UNKNOWN_LABEL = "Unknown"
OTHER_LABEL = "Other"
DEFAULT_COLOR = "#666666"
HEADLINE_LABEL_LENGTH = 20


def percent_text(percentage: Column | str) -> Column:
    """Format a percentage to one decimal place, e.g. ``27.8%``, using half-even rounding."""
    return F.concat(F.format_number(percentage, 1), F.lit("%"))


def format_month_range(first_month: Column | str, last_month: Column | str) -> Column:
    """Format a month range, e.g. ``2025-01 to 2026-02``."""
    return F.concat(format_month(first_month), F.lit(" to "), format_month(last_month))


def format_industry_headline(code: Column | str, label: Column | str) -> Column:
    """``54 (Professional, Scient...)``. The dots follow even a label that wasn't cut."""
    return F.concat(
        code, F.lit(" ("), F.substring(label, 1, HEADLINE_LABEL_LENGTH), F.lit("...)")
    )


def format_legend_label(code: Column | str, label: Column | str) -> Column:
    """Format a legend entry, e.g. ``52: Finance``. A null label falls back to the code."""
    return F.concat(code, F.lit(": "), F.coalesce(label, code))


def compact_count(count: Column) -> Column:
    """Format a count as ``1.2M``, ``391.5K`` or plain digits, matching JavaScript rounding."""
    return (
        F.when(
            count >= 1_000_000,
            F.concat(_format_one_decimal_half_up(count / 1_000_000), F.lit("M")),
        )
        .when(
            count >= 1_000,
            F.concat(_format_one_decimal_half_up(count / 1_000), F.lit("K")),
        )
        .otherwise(count.cast("string"))
    )


def _format_one_decimal_half_up(value: Column) -> Column:
    # format_number uses the double's exact value (1.15 is just below the tie) but rounds exact
    # ties to even. Only .25 and .75 are exact ties in binary, and .75 already rounds up.
    adjusted = F.when(value % 1 == 0.25, value + 0.01).otherwise(value)
    return F.replace(F.format_number(adjusted, 1), F.lit(","))
