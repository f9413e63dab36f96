"""The standard NAICS sectors, used as a fallback when the input has no ``sector_codes`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sector_uptake.sources.frames import create_local_df
from sector_uptake.sources.schemas import SECTOR_CODES

# The 20 sectors in code order: code, full title, short label, dashboard colour.
SECTORS = (
    ("11", "Agriculture, Forestry, Fishing and Hunting", "Agriculture", "#DAA520"),
    ("21", "Mining, Quarrying, and Oil and Gas Extraction", "Mining", "#2F4F4F"),
    ("22", "Utilities", "Utilities", "#4169E1"),
    ("23", "Construction", "Construction", "#CD853F"),
    ("31-33", "Manufacturing", "Manufacturing", "#8B4513"),
    ("42", "Wholesale Trade", "Wholesale Trade", "#708090"),
    ("44-45", "Retail Trade", "Retail Trade", "#00A6A6"),
    ("48-49", "Transportation and Warehousing", "Transportation", "#7B2D8E"),
    ("51", "Information", "Information", "#A23B72"),
    ("52", "Finance and Insurance", "Finance", "#F18F01"),
    ("53", "Real Estate and Rental and Leasing", "Real Estate", "#20B2AA"),
    (
        "54",
        "Professional, Scientific, and Technical Services",
        "Professional Services",
        "#2E86AB",
    ),
    ("55", "Management of Companies and Enterprises", "Management", None),
    (
        "56",
        "Administrative and Support and Waste Management Services",
        "Admin Services",
        "#95C623",
    ),
    ("61", "Educational Services", "Education", "#C73E1D"),
    ("62", "Health Care and Social Assistance", "Healthcare", "#E36397"),
    ("71", "Arts, Entertainment, and Recreation", "Entertainment", "#6A0572"),
    ("72", "Accommodation and Food Services", "Accommodation", "#FF6B6B"),
    (
        "81",
        "Other Services (except Public Administration)",
        "Other Services",
        "#5C8001",
    ),
    ("92", "Public Administration", "Public Admin", "#4A7C59"),
)
# Shortened titles for reports, and sectors that charts label by code only.
REPORT_LABELS = {"56": "Administrative and Support Services", "81": "Other Services"}
WITHOUT_CHART_LABEL = {"55"}


def standard_sector_codes(spark: SparkSession) -> DataFrame:
    return create_local_df(spark, standard_code_rows(), SECTOR_CODES.schema)


def standard_code_rows() -> list[tuple]:
    """Return rows for all 27 codes: the 20 sectors plus the two-digit codes within the three sector ranges."""
    rows = []
    for index, (sector, title, label, color) in enumerate(SECTORS):
        chart_label = None if sector in WITHOUT_CHART_LABEL else label
        rows.append(
            (
                sector,
                sector,
                title,
                REPORT_LABELS.get(sector, title),
                label,
                chart_label,
                color,
                index,
            )
        )
        rows.extend(
            (code, sector, title, None, None, None, None, None)
            for code in _expand_sector_range(sector)
        )
    return rows


def _expand_sector_range(sector: str) -> list[str]:
    first, _, last = sector.partition("-")
    return [str(code) for code in range(int(first), int(last) + 1)] if last else []
