"""Derive sector predictions from model scores, validate them and deduplicate them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sector_uptake.functions import scores
from sector_uptake.functions.codes import normalize_code, without_nan
from sector_uptake.functions.literals import literal_array
from sector_uptake.functions.text import ascii_lower, is_repo_name
from sector_uptake.operators import repos as repo_rows
from sector_uptake.operators.adoptions import REPO_KEY
from sector_uptake.operators.groups import share_of_group, top_per_group
from sector_uptake.operators.joins import skew_safe_join
from sector_uptake.operators.taxonomy import join_taxonomy, filter_to_sectors

CHECKS = ("bad_name", "bad_code", "bad_confidence", "repeated_key")


def predict_from_scores(sector_scores: DataFrame, sectors: Sequence[str]) -> DataFrame:
    """Filter to rows with valid ``logits`` and add ``predicted_naics``, ``confidence`` and ``probabilities``.

    Columns that the caller doesn't select are never computed.
    """
    return (
        sector_scores.filter(scores.is_valid_logits("logits", len(sectors)))
        .withColumn("_weights", scores.softmax_weights("logits"))
        .withColumns(
            {
                "predicted_naics": F.get(
                    literal_array(sectors), scores.arg_max("logits")
                ),
                "confidence": 1 / scores.array_sum("_weights"),
                "probabilities": scores.normalize_weights("_weights"),
            }
        )
        .drop("_weights")
    )


def find_unusable_scores(sector_scores: DataFrame, sectors: Sequence[str]) -> DataFrame:
    """Return the rows that ``predict_from_scores`` rejects, with the reason in ``problem``."""
    problem = F.when(F.col("logits").isNull(), "missing").when(
        F.size("logits") != len(sectors), "wrong_length"
    )
    rejected = sector_scores.filter(~scores.is_valid_logits("logits", len(sectors)))
    return rejected.withColumn("problem", problem.otherwise("not_finite"))


def select_most_confident(
    predictions: DataFrame, keys: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Return the most confident row per key, ignoring null names and codes and breaking ties by smallest code."""
    best = F.min(
        F.struct(-F.col("confidence"), "predicted_naics", "confidence", *extra_cols)
    )
    best_per_key = (
        predictions.filter("nwo is not null and predicted_naics is not null")
        .groupBy(*keys)
        .agg(best.alias("best"))
    )
    return best_per_key.select(
        *keys,
        *[f"best.{name}" for name in ("predicted_naics", "confidence", *extra_cols)],
    )


def select_best_per_repo(predictions: DataFrame) -> DataFrame:
    """Return each repository's most confident prediction across all agents, requiring a confidence in [0, 1]."""
    return select_most_confident(
        predictions.filter("confidence between 0 and 1"), ["nwo"]
    )


def with_validation_flags(predictions: DataFrame, sectors: Sequence[str]) -> DataFrame:
    """Add a non-null failure flag for each check, and ``failed``, which is true if any check fails."""
    duplicate_keys = (
        predictions.filter("nwo is not null")
        .groupBy(*REPO_KEY)
        .agg((F.count("*") > 1).alias("repeated_key"))
        .filter("repeated_key")
    )
    flagged = skew_safe_join(predictions, duplicate_keys, REPO_KEY, "left").select(
        *predictions.columns,
        (~is_repo_name("nwo")).alias("bad_name"),
        F.coalesce(~F.col("predicted_naics").isin(list(sectors)), F.lit(True)).alias(
            "bad_code"
        ),
        F.expr("(confidence between 0 and 1) is false as bad_confidence"),
        F.expr("repeated_key is true as repeated_key"),
    )
    return flagged.withColumn("failed", F.expr(" or ".join(CHECKS)))


def find_conflicts(predictions: DataFrame) -> DataFrame:
    """Find repositories with conflicting codes and flag conflicts within a single agent's predictions."""
    codes_per_repo = (
        predictions.filter("nwo is not null and predicted_naics is not null")
        .groupBy("nwo")
        .agg(F.collect_set(F.struct("agent", "predicted_naics")).alias("claims"))
    )
    agents = F.sort_array(F.array_distinct("claims.agent"))
    return codes_per_repo.select(
        "nwo",
        F.sort_array(F.array_distinct("claims.predicted_naics")).alias("codes"),
        agents.alias("agents"),
        (F.size("claims") > F.size(agents)).alias("within_agent"),
    ).filter("size(codes) > 1")


def build_consolidated_breakdown(
    first_use: DataFrame, predictions: DataFrame, sector_codes: DataFrame
) -> DataFrame:
    """Count repositories per agent and sector after normalizing codes and deduplicating repositories."""
    sort_key = F.struct(
        without_nan("confidence").isNull(), -without_nan("confidence"), "sector"
    )
    return (
        join_taxonomy(
            predictions, sector_codes, "sector", code=normalize_code("predicted_naics")
        )
        .filter("nwo is not null and sector is not null")
        .groupBy(*REPO_KEY)
        .agg(F.min(sort_key)["sector"].alias("sector"))
        .join(first_use.select(*REPO_KEY).distinct(), list(REPO_KEY))
        .groupBy("agent", "sector")
        .agg(F.count("*").alias("repo_count"))
        .withColumn("share_pct", share_of_group("repo_count", "agent") * 100)
    )


def find_repos_to_score(
    first_use: DataFrame, predictions: DataFrame, repos: DataFrame
) -> DataFrame:
    """Find adopting repositories that are ``unscored`` or ``stale`` (no prediction used their current metadata)."""
    # Hash the metadata to avoid shuffling text. Joining on the hash also reduces skew from frequently scored repositories.
    current_hashes = repo_rows.current(
        repos.select("nwo", "collected_at", _metadata_hash()), "hash"
    )
    prediction_status = (
        predictions.filter("predicted_naics is not null")
        .select(*REPO_KEY, _metadata_hash())
        .distinct()
        .join(
            current_hashes.withColumn("is_current", F.lit(True)),
            ["nwo", "hash"],
            "left",
        )
        .selectExpr(*REPO_KEY, "false as adopts", "is_current is true as is_current")
    )
    return (
        prediction_status.union(first_use.selectExpr(*REPO_KEY, "true", "null"))
        .filter("nwo is not null")
        .groupBy(*REPO_KEY)
        .agg(
            F.bool_or("adopts").alias("adopts"),
            F.bool_or("is_current").alias("is_current"),
        )
        .filter("adopts and is_current is not true")
        .selectExpr(
            "agent", "nwo", "if(is_current is null, 'unscored', 'stale') as reason"
        )
    )


def _metadata_hash() -> Column:
    topics = F.sort_array(F.array_except("repo_topics", literal_array([None])))
    return F.xxhash64(F.coalesce("repo_description", F.lit("")), topics).alias("hash")


def get_top_topics(
    predictions: DataFrame, sector_codes: DataFrame, limit: int
) -> DataFrame:
    """Return each sector's top ``limit`` topics by repository count, ignoring ASCII case and surrounding spaces."""
    topic_counts = (
        filter_to_sectors(
            predictions.filter("nwo is not null"), sector_codes, "predicted_naics"
        )
        .select("predicted_naics", "nwo", F.explode("repo_topics").alias("entry"))
        .filter(F.trim("entry") != "")
        .groupBy(
            F.col("predicted_naics").alias("code"),
            ascii_lower(F.trim("entry")).alias("topic"),
        )
        .agg(F.count_distinct("nwo").alias("repo_count"))
    )
    ranked = top_per_group(
        topic_counts, ["code"], [F.desc("repo_count"), "topic"], limit
    )
    return ranked.select("code", "rank", "topic", "repo_count")


def close_calls(
    sector_scores: DataFrame, sectors: Sequence[str], margin: float
) -> DataFrame:
    """Count how often the top two probabilities differ by less than ``margin``, per best and second-best sector."""
    predictions = predict_from_scores(sector_scores, sectors).withColumn(
        "others", scores.mask_position("logits", scores.arg_max("logits"))
    )
    probability_gap = F.col("confidence") * (
        1 - F.exp(F.array_max("others") - F.array_max("logits"))
    )
    return (
        predictions.groupBy(
            F.col("predicted_naics").alias("first_code"),
            F.get(literal_array(sectors), scores.arg_max("others")).alias(
                "second_code"
            ),
        )
        .agg(
            F.count("*").alias("repo_count"),
            F.count_if(probability_gap < margin).alias("close_calls"),
        )
        .withColumn("close_share", F.col("close_calls") / F.col("repo_count"))
    )
