"""Monitoring checks to run after each crawl, before its results are published."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sector_uptake.functions.dates import STUDY_PERIOD, Period
from sector_uptake.operators import monitoring
from sector_uptake.operators.matching import match_rules
from sector_uptake.sources.inputs import Folders, Inputs
from sector_uptake.sources.rules import get_first_use_rules


def signature_drift(
    spark: SparkSession,
    input_dir: Folders,
    *,
    start: date = STUDY_PERIOD.start,
    end: date = STUDY_PERIOD.end,
) -> DataFrame:
    """Flag months in which a rule's match rate drops or rises sharply, e.g. when an agent changes its signature."""
    data = Inputs(spark, input_dir)
    return monitoring.detect_drift(data.events, data.rules, Period(start, end))


def adoption_nowcast(
    spark: SparkSession,
    input_dir: Folders,
    *,
    start: date = STUDY_PERIOD.start,
    end: date = STUDY_PERIOD.end,
) -> DataFrame:
    """Scale up recent monthly counts for first uses not yet crawled, so crawl lag isn't mistaken for a slowdown."""
    data = Inputs(spark, input_dir)
    return monitoring.nowcast(
        match_rules(data.events, get_first_use_rules(data.rules)), Period(start, end)
    )
