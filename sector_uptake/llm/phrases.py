"""Frequent phrase mining with Toivonen's sampling algorithm (VLDB 1996), and collocation ranking.

Candidates are mined from a sample at a lowered support threshold. One pass over the full corpus counts them and their
*negative border*: the non-candidates whose proper subphrases are all candidates. No phrase beyond the border can be
frequent unless one on it is. Frequent border phrases become candidates too, and another pass counts the expanded
border, until no more are found. Each phrase is fully counted in one pass, and there are at most ``max_words`` passes.

Candidates are broadcast as a Bloom filter of bounded size. A false positive only adds another candidate, so the
sample and the filter affect shuffle size but never the result.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sector_uptake.llm.phrase_counts import count_phrases, bloom_positions, hash_phrases
from sector_uptake.llm.texts import map_batches, slices, sanitize_text
from sector_uptake.operators.groups import top_per_group
from sector_uptake.operators.joins import broadcast_if_small, skew_safe_join
from sector_uptake.session import materialize_step
from sector_uptake.sources.frames import union_all

logger = logging.getLogger(__name__)

UNDETERMINED = "und"
# The sample's support threshold is this fraction of the proportionally scaled minimum count.
LOWERING = 0.8
# At 64 bits per cell, this caps the Bloom filter at 32 MB.
MAX_FILTER_CELLS = 1 << 22
PHRASES_PER_CELL = 4
_BYTES_AT_ONCE = 6 << 20
# Scores are at most one million, so the histogram has at most 320 bands.
_BANDS_PER_DOUBLING = 16


def find_frequent_phrases(
    docs: DataFrame, min_count: int = 10, max_words: int = 3, fraction: float = 0.2
) -> DataFrame:
    """Return, per ``lang``, each ``phrase`` with ``words <= max_words`` and ``count >= min_count``.

    ``text`` is ASCII-lowercased, split into segments at ``.,;:!?`` and line breaks, then split into words at spaces
    and tabs. All occurrences within a segment count, including overlapping ones. The empty phrase holds the total
    word count. Initial candidates come from a sampled ``fraction`` of the rows, which doesn't affect the result.

    A null language becomes ``und``. Null and empty texts have no words, texts are never truncated, and duplicate rows
    are counted each time. Other columns are ignored, and empty input produces empty output.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError(
            "Phrases need a count of at least 1 and room for at least 2 words"
        )
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias("lang"),
        sanitize_text(),
    )
    sample_min_count = math.ceil(LOWERING * fraction * min_count)
    match_all_bloom = np.array([-1])
    candidates = _run_count_pass(
        texts.sample(float(fraction), seed=0),
        sample_min_count,
        max_words - 1,
        match_all_bloom,
    )
    cells = min(MAX_FILTER_CELLS, 1024 + candidates.count() // PHRASES_PER_CELL)

    pass_results = []
    bloom = _build_bloom_filter(candidates, max_words, cells)
    prev_bloom = None
    while prev_bloom is None or (bloom != prev_bloom).any():
        pass_results.append(
            _run_count_pass(texts, min_count, max_words, bloom, prev_bloom)
        )
        bloom, prev_bloom = (
            bloom | _build_bloom_filter(pass_results[-1], max_words, cells),
            bloom,
        )
    logger.info("The negative border held after %d full passes", len(pass_results))
    return union_all(pass_results)


def _run_count_pass(
    texts: DataFrame,
    min_count: int,
    max_words: int,
    bloom: np.ndarray,
    prev_bloom: np.ndarray | None = None,
) -> DataFrame:
    """Run one counting pass. Map-side aggregation shuffles one row per task for even the most frequent phrase."""
    filters = texts.sparkSession.sparkContext.broadcast((bloom, prev_bloom))

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            for lang in batch["lang"].unique():
                lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for phrases, counts in count_phrases(
                    lang_texts, max_words, *filters.value
                ):
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(counts)),
                            "phrase": phrases,
                            "count": counts,
                        }
                    )

    counts = map_batches(
        texts, count_partition, "lang string, phrase string, count long"
    )
    totals = (
        counts.groupBy("phrase", "lang")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
    )
    word_count = (
        F.when(F.col("phrase") == "", 0)
        .otherwise(F.size(F.split("phrase", " ")))
        .alias("words")
    )
    frequent = materialize_step(totals.select("lang", "phrase", word_count, "count"))
    filters.unpersist()
    return frequent


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge small batches so that more repeated phrases are pre-aggregated and fewer rows are emitted."""
    pending: list[pa.RecordBatch] = []
    for batch in slices(batches):
        pending.append(batch)
        if sum(pending_batch.nbytes for pending_batch in pending) >= _BYTES_AT_ONCE:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)


def _build_bloom_filter(phrases: DataFrame, max_words: int, cells: int) -> np.ndarray:
    """Build a Bloom filter of phrases shorter than ``max_words``, across languages. Only its cells are collected."""

    def build_partial_filter(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bloom = np.zeros(cells, np.int64)
        for batch in batches:
            np.bitwise_or.at(
                bloom, *bloom_positions(hash_phrases(batch["phrase"]), cells)
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(bloom), "bits": bloom[bloom != 0]}
        )

    subphrases = phrases.filter(F.col("words").between(1, max_words - 1)).select(
        "phrase"
    )
    partials = map_batches(subphrases, build_partial_filter, "cell long, bits long")
    merged = partials.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    bloom = np.zeros(cells, np.int64)
    bloom[merged["cell"].to_numpy()] = merged["bits"].to_numpy()
    return bloom


def rank_collocations(
    phrases: DataFrame, top: int = 2000, absorbed_pct: int = 50
) -> DataFrame:
    """Return each language's ``top`` collocations by association score, from ``find_frequent_phrases`` output.

    A phrase with count ``a``, split into parts with counts ``l`` and ``r``, has the ``score``
    ``floor(1,000,000 * a^2 / (l * r))`` in exact arithmetic. The lowest-scoring split is used, with ties going to the
    first. ``n`` is the language's total word count. A phrase is dropped if a longer phrase containing it accounts for
    at least ``absorbed_pct`` percent of its occurrences. ``rank`` orders by descending score, then descending ``a``,
    then the phrase's bytes.
    """
    candidates = phrases.filter("words >= 2").select(
        "lang", "phrase", "words", F.col("count").alias("a")
    )
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    )
    for count_col, index_expr in (("l", "cut"), ("r", "cut - words")):
        counts = phrases.select(
            "lang", F.col("phrase").alias("part"), F.col("count").alias(count_col)
        )
        parts = splits.withColumn(
            "part", F.expr(f"substring_index(phrase, ' ', {index_expr})")
        )
        splits = materialize_step(
            skew_safe_join(parts, counts, ["part", "lang"]).drop("part")
        )
    score_expr = (
        "(1000000 * cast(a as decimal(19)) * a) div (cast(l as decimal(19)) * r)"
    )
    split_score = F.struct(F.expr(score_expr).alias("score"), "cut", "a", "l", "r")
    scored = splits.select("lang", "phrase", split_score.alias("weakest"))

    # A phrase is never more frequent than its subphrases, so only phrases one word longer need checking.
    subphrase = F.expr(
        "explode(array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words)))"
    )
    parent_counts = candidates.filter("words >= 3").select(
        "lang", subphrase.alias("phrase"), F.col("a").alias("longer")
    )
    collocations = (
        scored.unionByName(parent_counts, allowMissingColumns=True)
        .groupBy("phrase", "lang")
        .agg(
            F.min("weakest").alias("weakest"),
            F.zeroifnull(F.max("longer")).alias("longer"),
        )
        .filter(100 * F.col("longer") < absorbed_pct * F.col("weakest.a"))
        .select("lang", "phrase", "weakest.*")
    )
    ranked = top_per_group(
        _prune_candidates(collocations, top),
        ["lang"],
        [F.desc("score"), F.desc("a"), "phrase"],
        top,
    )
    totals = phrases.filter("words = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _prune_candidates(phrases: DataFrame, top: int) -> DataFrame:
    """Use a score histogram to drop phrases that cannot rank in the ``top``, keeping each language's sort small."""
    banded = materialize_step(
        phrases.withColumn(
            "band", F.floor(_BANDS_PER_DOUBLING * F.log2(F.col("score") + 1))
        )
    )
    window = (
        Window.partitionBy("lang")
        .orderBy(F.desc("band"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    histogram = (
        banded.groupBy("lang", "band")
        .count()
        .withColumn("above", F.zeroifnull(F.sum("count").over(window)))
    )
    top_bands = materialize_step(histogram.filter(F.col("above") < top))
    return banded.join(broadcast_if_small(top_bands), ["lang", "band"], "left_semi")
