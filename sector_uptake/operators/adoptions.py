"""Build adoptions by joining each first use of an agent to the repository's predicted industry.

Rows join on exact agent and repository name. Null names match each other and duplicate rows fan out,
because the published figures count rows as delivered. Both sides are aggregated before the join, so
heavily duplicated names only require multiplying counts instead of materializing every pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sector_uptake.functions.dates import format_month, utc_month
from sector_uptake.operators.groups import sum_if
from sector_uptake.operators.joins import (
    HotKeys,
    hint_shuffle_hash_if_fits,
    skew_safe_join,
)
from sector_uptake.session import repartition_evenly
from sector_uptake.sources import buckets
from sector_uptake.sources.frames import union_all

# The highest-cardinality column comes first, because Spark sorts are only fast when the first key decides the order.
REPO_KEY = ("nwo", "agent")
# Null-free encoding of the same key. A null-safe join would add another shuffle.
_JOIN_KEY = ["_name", "_unnamed", "agent"]
_COPIES_PER_BLOCK = 10_000


def monthly_counts(first_use: DataFrame, predictions: DataFrame) -> DataFrame:
    """Count adoptions (``repo_count``) per ``agent``, ``month_start`` and ``code``, the base table for all reports.

    Null months and codes are retained because each report filters them differently.
    """
    pairs = _counted_pairs(
        first_use, predictions, {"month_start": utc_month("first_use_date")}, {}
    )
    return pairs.groupBy("agent", "month_start", "code").agg(
        F.sum("repo_count").alias("repo_count")
    )


def count_by_industry(
    first_use: DataFrame, predictions: DataFrame, **dimensions: Column
) -> DataFrame:
    """Count adoptions, including undated ones, per ``agent``, non-null ``code`` and extra prediction dimensions."""
    pairs = count_by_repo(first_use, predictions, **dimensions)
    return pairs.groupBy("agent", "code", *dimensions).agg(
        F.sum("repo_count").alias("repo_count")
    )


def count_by_repo(
    first_use: DataFrame, predictions: DataFrame, **dimensions: Column
) -> DataFrame:
    """Return the repository-level counts that ``count_by_industry`` aggregates."""
    return _counted_pairs(
        first_use, predictions.filter("predicted_naics is not null"), {}, dimensions
    )


def _counted_pairs(
    first_use: DataFrame,
    predictions: DataFrame,
    of_use: dict[str, Column],
    of_prediction: dict[str, Column],
) -> DataFrame:
    return union_all(
        _count_pairs_in_split(*split, of_use, of_prediction)
        for split in buckets.parts(first_use, predictions)
    )


def _count_pairs_in_split(
    first_use: DataFrame,
    predictions: DataFrame,
    of_use: dict[str, Column],
    of_prediction: dict[str, Column],
) -> DataFrame:
    codes = predictions.withColumns({"code": F.col("predicted_naics"), **of_prediction})
    if buckets.are_co_bucketed(first_use, predictions):
        return _count_bucketed_pairs(
            first_use.withColumns(of_use), codes, [*of_use], ["code", *of_prediction]
        )
    use_counts = hint_shuffle_hash_if_fits(
        _count_identical_rows(first_use.withColumns(of_use), [*of_use], "_uses")
    )
    pairs = use_counts.join(
        _count_identical_rows(codes, ["code", *of_prediction], "_predictions"),
        _JOIN_KEY,
    )
    output_exprs = (
        *of_use,
        "code",
        *of_prediction,
        "_uses * _predictions as repo_count",
    )
    return pairs.selectExpr("if(_unnamed, null, _name) as nwo", "agent", *output_exprs)


def _count_bucketed_pairs(
    uses: DataFrame, codes: DataFrame, of_use: list[str], of_prediction: list[str]
) -> DataFrame:
    """Count matching pairs in tables bucketed by name. Each task aggregates and joins one bucket from each side."""

    def count_each_side(condition: Column, *name: str) -> tuple[DataFrame, DataFrame]:
        left = (
            uses.filter(condition)
            .groupBy(*name, "agent", *of_use)
            .agg(F.count("*").alias("_uses"))
        )
        right = (
            codes.filter(condition)
            .groupBy(*name, "agent", *of_prediction)
            .agg(F.count("*").alias("_predictions"))
        )
        return left, right

    left, right = count_each_side(F.isnotnull("nwo"), "nwo")
    # An equality predicate would make agent a second join key and force a shuffle of both sides.
    same_agent = F.col("agent").between(F.col("_agent"), F.col("_agent"))
    non_null_pairs = (
        left.hint("merge")
        .join(right.withColumnRenamed("agent", "_agent"), "nwo")
        .filter(same_agent)
    )
    left, right = count_each_side(F.isnull("nwo"))
    pairs = non_null_pairs.unionByName(
        left.join(right, "agent"), allowMissingColumns=True
    )
    return pairs.selectExpr(
        *REPO_KEY, *of_use, *of_prediction, "_uses * _predictions as repo_count"
    )


def _count_identical_rows(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Count identical rows, reusing the join's shuffle. Only hot keys need an extra pre-aggregation shuffle."""

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*_JOIN_KEY, *columns).agg(F.sum(name).alias(name))

    keyed = df.selectExpr(
        "coalesce(nwo, '') as _name",
        "nwo is null as _unnamed",
        "agent",
        *columns,
        f"1L as {name}",
    )
    return sum_counts(
        HotKeys.find(keyed, _JOIN_KEY)
        .reduce_first(keyed, sum_counts)
        .repartition(*_JOIN_KEY)
    )


def count_prediction_codes(predictions: DataFrame) -> DataFrame:
    """Count predictions (``copies``) per agent, repository name and ``code``."""
    return predictions.groupBy(*REPO_KEY, F.col("predicted_naics").alias("code")).agg(
        F.count("*").alias("copies")
    )


def adoption_rows(first_use: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row per adoption with ``agent``, ``nwo``, ``first_use_date``, ``month`` and ``code``."""
    return union_all(
        _join_rows_in_split(*split) for split in buckets.parts(first_use, predictions)
    )


def _join_rows_in_split(first_use: DataFrame, predictions: DataFrame) -> DataFrame:
    if buckets.are_co_bucketed(first_use, predictions):
        codes = predictions.withColumn("code", F.col("predicted_naics"))
        pairs = replicate_rows(
            _count_bucketed_pairs(first_use, codes, ["first_use_date"], ["code"]),
            F.col("repo_count"),
        )
    else:
        pairs = join_counted_rows(
            first_use.withColumn("copies", F.lit(1)),
            count_prediction_codes(predictions),
        )
    month = format_month(utc_month("first_use_date")).alias("month")
    return pairs.select("agent", "nwo", "first_use_date", month, "code")


def join_counted_rows(use_counts: DataFrame, code_counts: DataFrame) -> DataFrame:
    """Join first uses to codes and expand the result. Each input row represents ``copies`` identical rows."""
    lookup = code_counts.select(
        *REPO_KEY, "code", F.col("copies").alias("_code_copies")
    )
    uses = use_counts.select(*REPO_KEY, "first_use_date", "copies")
    pairs = skew_safe_join(uses, lookup, REPO_KEY, match_nulls=True)
    return replicate_rows(pairs, F.col("copies") * F.col("_code_copies")).select(
        *REPO_KEY, "first_use_date", "code"
    )


def replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times, adding a 1-based copy index as ``number``.

    A single row can expand to billions, so large counts are split into blocks and distributed across tasks.
    """
    counted = df.withColumn("_times", num_copies)
    single_block = counted.filter(
        F.col("_times").between(1, _COPIES_PER_BLOCK)
    ).withColumn("_first", F.lit(1))
    block_starts = F.explode(F.sequence(F.lit(1), "_times", F.lit(_COPIES_PER_BLOCK)))
    multi_block = repartition_evenly(
        counted.filter(F.col("_times") > _COPIES_PER_BLOCK).withColumn(
            "_first", block_starts
        )
    )
    copy_numbers = F.sequence(
        "_first", F.least("_times", F.col("_first") + _COPIES_PER_BLOCK - 1)
    )
    return single_block.union(multi_block).select(
        *df.columns, F.explode(copy_numbers).alias("number")
    )


def _count_rows_per_repo(first_use: DataFrame, predictions: DataFrame) -> DataFrame:
    """Count each input's rows per repository and agent.

    A union of co-bucketed tables preserves bucketing, so ingested deliveries are counted without a shuffle.
    """
    uses = first_use.selectExpr(*REPO_KEY, "first_use_date", "true as is_use")
    combined = uses.unionByName(
        predictions.selectExpr(*REPO_KEY, "false as is_use"), allowMissingColumns=True
    )
    return combined.groupBy(*REPO_KEY).agg(
        F.count_if("is_use").alias("uses"),
        F.count_if(~F.col("is_use")).alias("predictions"),
        F.min("first_use_date").alias("earliest"),
        F.max("first_use_date").alias("latest"),
    )


def coverage(first_use: DataFrame, predictions: DataFrame) -> DataFrame:
    """Summarize join coverage per agent: input, joined and unmatched row counts, and the month range of matches."""
    repo_counts = union_all(
        _count_rows_per_repo(*split) for split in buckets.parts(first_use, predictions)
    )
    has_prediction = F.col("predictions") > 0
    return repo_counts.groupBy("agent").agg(
        F.sum("uses").alias("first_use_rows"),
        F.sum("predictions").alias("prediction_rows"),
        F.sum(F.col("uses") * F.col("predictions")).alias("merged_rows"),
        sum_if(~has_prediction, "uses").alias("unmatched_first_use"),
        sum_if(F.col("uses") == 0, "predictions").alias("unmatched_predictions"),
        format_month(utc_month(F.min(F.when(has_prediction, F.col("earliest"))))).alias(
            "first_month"
        ),
        format_month(utc_month(F.max(F.when(has_prediction, F.col("latest"))))).alias(
            "last_month"
        ),
    )
