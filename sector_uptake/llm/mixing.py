"""Mix sources to target weights by systematic sampling, using only DataFrame functions.

All documents in a source have the same expected copy count: the source's target divided by its size. The cumulative
sum of these counts, shifted by one random offset per source, gives each document an interval, and the document is
sampled once per integer in it. Its copy count is therefore the expected count rounded up or down. Documents are sorted
by size to sample short and long ones evenly, so a source deviates from its target by at most its longest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sector_uptake.llm.prefix_sums import with_range_buckets, with_exclusive_prefix_sum
from sector_uptake.operators.joins import broadcast_if_small, equi_join
from sector_uptake.session import materialize_step

Weights = Mapping[str | None, float] | Sequence[float]
# Expected copy counts are fixed-point multiples of 2**-24, so sums are exact and reproducible on any cluster.
_FRACTION_BITS = 24


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan with ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    Sizes are word counts. ``budget`` times the corpus size is allocated across sources by ``weights``: either a mapping
    from source to weight (0 if missing), or a list cycled over the sources in code point order, nulls last. Each
    target is capped at ``max_copies`` times its source's size, and the excess is redistributed by weight.

    Null is treated as its own source. Documents without words are never sampled. Rows with the same id and source,
    including null ids, count as one document with their sizes summed. Size ties are broken by id. Other columns are
    ignored, texts are never truncated, and empty input produces an empty plan.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0 or budget < 0 or max_copies < 1:
        raise ValueError(
            "A mix needs weights, none of them negative, a budget of 0 or more and at least one copy"
        )
    doc_sizes = materialize_step(
        docs.groupBy("doc_id", "source").agg(F.sum(word_count("text")).alias("size"))
    )
    sources = _with_weights(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    targets = _with_targets(materialize_step(sources), budget, max_copies)

    bucketed = with_range_buckets(doc_sizes, "source", "size", "doc_id")
    plan = equi_join(
        bucketed, broadcast_if_small(targets), ["source"], match_nulls=True
    )
    sampling_rate = F.when(
        F.col("size") > 0, F.try_divide("target", "source_size")
    ).otherwise(0)
    plan = plan.withColumn(
        "expected", F.rint(sampling_rate * 2**_FRACTION_BITS).cast("long")
    )
    plan = with_exclusive_prefix_sum(
        plan, ["source"], ["size", "doc_id"], F.col("expected"), "before"
    )
    start = F.col("before") + F.pmod(
        F.xxhash64(F.lit(seed), "source"), F.lit(2**_FRACTION_BITS)
    )
    copies = F.shiftright(start + F.col("expected"), _FRACTION_BITS) - F.shiftright(
        start, _FRACTION_BITS
    )
    return plan.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its planned copy count, preserving all columns."""
    sampled = materialize_step(
        plan.filter("copies > 0").select("doc_id", "source", "copies")
    )
    keyed = docs.select("doc_id", "source", F.struct("*").alias("row"))
    joined = equi_join(
        keyed, broadcast_if_small(sampled), ["doc_id", "source"], match_nulls=True
    )
    return joined.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    order = F.asc_nulls_last("source")
    ranked = with_exclusive_prefix_sum(
        with_range_buckets(sources, order), [], [order], F.lit(1), "place"
    )
    weight_array = F.lit([float(weight) for weight in weights])
    return ranked.select(
        "source",
        "source_size",
        weight_array[F.col("place") % len(weights)].alias("weight"),
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until no more sources reach their cap."""
    cap = F.col("source_size") * max_copies
    weight = F.col("weight")
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= weight * scale)
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), weight * scale)
            )
        scale = max(
            scale, (budget * total_words - (capped_words or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped
