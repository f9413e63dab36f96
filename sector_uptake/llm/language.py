"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram vector is the product of its letter vectors, each
rotated by its distance from the end, so order matters and different trigrams are nearly orthogonal. Texts and
languages are encoded as sums of trigram vectors, and each text is assigned the most similar language by cosine.

Trigrams are weighted by the square root of their count, so that a repeated word can't dominate the vector.
Weights are integers, which makes every sum exact and the result independent of partitioning.
"""

from __future__ import annotations

import logging
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sector_uptake.llm.arrays import (
    sizes_to_run_ids,
    positions_within_runs,
    random_bits,
)
from sector_uptake.llm.texts import (
    iter_letter_windows,
    map_batches,
    slices,
    apply_text_udf,
    sanitize_text,
)
from sector_uptake.operators.joins import broadcast_if_small, filter_by_keys
from sector_uptake.session import materialize_step
from sector_uptake.sources.frames import create_local_df

logger = logging.getLogger(__name__)

UNDETERMINED = "und"
VECTOR_DIMENSIONS = 2048
MAX_LANGUAGES = 2000
_CODE_POINT_BITS = 21
_CELLS_PER_BATCH = 1 << 21
# Text length is measured in distinct trigrams and bucketed on a log scale, with two buckets per doubling.
_LENGTH_BUCKETS = 64
# Break-even ratio: multiplying a trigram into this many texts costs as much as adding it directly to one.
_TEXTS_PER_ADDITION = 32
# Maximum number of bits that can be summed without overflowing a uint8.
_ADDITIONS_PER_BATCH = 255
_TEXT_KEY = ["hash", "checksum"]


@dataclass(frozen=True)
class LanguageProfiles:
    """Language labels in code point order, with one prototype vector per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def learn(
        cls, docs: DataFrame, dimensions: int = VECTOR_DIMENSIONS
    ) -> LanguageProfiles:
        """Train one profile per ``lang`` from the trigrams in ``text``, skipping rows with no language or no letters.

        Trigram counts are pre-aggregated per task, then shuffled by language and trigram to avoid skew from large
        languages. Texts are never truncated, duplicate rows count separately, and other columns are ignored. Empty
        input produces no profiles.
        """
        if dimensions < 64 or dimensions % 64:
            raise ValueError("The dimensions must be a multiple of 64")

        def count_trigrams(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for language, batch in _split_by_language(slices(batches)):
                for trigrams, _ in _iter_trigrams(batch["text"]):
                    codes, grams = pd.factorize(trigrams)
                    columns = {
                        "lang": pa.repeat(language, len(grams)),
                        "gram": grams,
                        "n": np.bincount(codes),
                    }
                    yield pa.record_batch(columns)

        def sum_trigram_vectors(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for language, batch in _split_by_language(batches):
                grams = batch["gram"].to_numpy()
                text_ids = np.zeros(len(batch), np.int64)
                vector = TrigramCounts(
                    grams, np.arange(len(batch)), text_ids, batch["n"].to_numpy(), 1
                ).vectors(dimensions)[0]
                yield pa.record_batch(
                    {"lang": pa.repeat(language, 1), "vector": [vector]}
                )

        labelled = docs.select(F.col("lang").cast("string"), sanitize_text()).where(
            "lang is not null"
        )
        partial_counts = map_batches(
            labelled, count_trigrams, "lang string, gram long, n long"
        )
        total_counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        vectors = map_batches(
            total_counts, sum_trigram_vectors, "lang string, vector array<double>"
        )
        sums = (
            vectors.select("lang", F.posexplode("vector"))
            .groupBy("lang", "pos")
            .agg(F.sum("col").alias("value"))
        )
        entries = sums.limit(MAX_LANGUAGES * dimensions + 1).toArrow()
        if len(entries) > MAX_LANGUAGES * dimensions:
            raise ValueError(
                f"Expected at most {MAX_LANGUAGES:,} languages; is this the right column?"
            )
        entries = entries.sort_by([("lang", "ascending"), ("pos", "ascending")])
        return cls(
            tuple(entries["lang"].unique().to_pylist()),
            entries["value"].to_numpy().reshape(-1, dimensions),
        )

    @property
    def chance(self) -> float:
        """The standard deviation of the cosine similarity between a prototype and an unrelated text."""
        return self.prototypes.shape[1] ** -0.5

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the nearest ``lang`` and its ``score``, the cosine similarity clipped to [0, 1].

        Ties resolve to the first language. Returns ``und`` and 0 if the text is null or has no letters, or if
        there are no profiles. Texts are never truncated.
        """
        return apply_text_udf(
            self._identify, text, "struct<lang: string, score: double>"
        )

    def grade(self, docs: DataFrame) -> DataFrame:
        """Return each row's text key, ``nearest`` language, ``score``, main ``script`` and length bucket (``size``).

        ``lang`` is passed through if present. The script is null for a text without letters.
        """

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            languages = pa.array(self.languages)
            for batch in slices(batches):
                trigram_counts = TrigramCounts.of(batch["text"])
                cosines = self._cosines(
                    trigram_counts.vectors(self.prototypes.shape[1])
                )
                lengths = np.bincount(trigram_counts.owners, minlength=len(batch))
                score_columns = {
                    "nearest": languages.take(cosines.argmax(axis=1)),
                    "score": cosines.max(axis=1).clip(0, 1),
                    "script": trigram_counts.scripts(),
                    "size": (2 * np.log2(lengths.clip(1))).astype(np.int64),
                }
                yield pa.record_batch(
                    {
                        **{name: batch[name] for name in (*_TEXT_KEY, "lang")},
                        **score_columns,
                    }
                )

        label = (
            (F.col("lang") if "lang" in docs.columns else F.lit(None))
            .cast("string")
            .alias("lang")
        )
        schema = "hash long, checksum long, lang string, nearest string, score double, script string, size long"
        return map_batches(
            docs.select(*_text_key(), label, sanitize_text()), score_batches, schema
        )

    def _cosines(self, vectors: np.ndarray) -> np.ndarray:
        norm_products = np.outer(
            np.linalg.norm(vectors, axis=1), np.linalg.norm(self.prototypes, axis=1)
        )
        return vectors @ self.prototypes.T / np.maximum(norm_products, 1)

    def _identify(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            vectors = encode_texts(texts, self.prototypes.shape[1])
            cosines = self._cosines(vectors)
            labels = np.where(
                vectors.any(axis=1),
                np.array(self.languages, object)[cosines.argmax(axis=1)],
                labels,
            )
            scores = cosines.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang", "score"]
        )


def filter_identified_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    num_stddevs: float = 3.0,
    baseline_ratio: float = 0.6,
    labelled: DataFrame | None = None,
    quantile: float = 0.25,
    min_samples: int = 10,
) -> DataFrame:
    """Return the rows whose ``text`` matches a trained language profile, preserving all columns.

    Thresholds are calibrated per language, since some score lower, such as those with thousands of characters.
    A text's score must exceed ``baseline_ratio`` times the baseline, minus ``num_stddevs`` times ``profiles.chance``.
    The baseline is the score ``quantile`` for its nearest language, script and length bucket. It is computed from
    ``labelled``, which defaults to the rows of ``docs`` that have a ``lang``. If no length bucket for that language
    and script has ``min_samples`` texts, the threshold falls back to the lower of that noise margin and the lowest
    threshold of any language in the same script and length bucket.

    Texts that are null or have no letters are always dropped; with no profiles, nothing else is. Identical texts are
    kept or dropped together. Each row is scored once, and drop counts are logged per language.
    """
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    margin = num_stddevs * profiles.chance
    scored = materialize_step(profiles.grade(docs))
    baselines = _compute_baseline_scores(
        scored if labelled is None else profiles.grade(labelled), quantile, min_samples
    )
    thresholds = baselines.withColumn(
        "own_bar", baseline_ratio * F.col("usual") - margin
    )
    min_thresholds = thresholds.groupBy("script", "size").agg(
        F.min("own_bar").alias("lowest_bar")
    )
    joined = scored.join(
        broadcast_if_small(thresholds), ["nearest", "script", "size"], "left"
    )
    joined = joined.join(broadcast_if_small(min_thresholds), ["script", "size"], "left")
    is_rejected = F.isnull("script") | (
        F.col("score") <= F.coalesce("own_bar", F.least("lowest_bar", F.lit(margin)))
    )
    dropped = materialize_step(
        joined.where(is_rejected).groupBy(*_TEXT_KEY, "lang").count()
    )
    for language, count in dropped.groupBy("lang").sum("count").toLocalIterator():
        logger.info(
            "%d texts labelled %s resemble no learned language and are dropped",
            count,
            language,
        )
    keyed = docs.select(F.struct("*").alias("row"), *_text_key())
    return filter_by_keys(keyed, dropped, _TEXT_KEY, "left_anti").select("row.*")


def _text_key() -> list[Column]:
    text = F.coalesce("text", F.lit(""))
    return [
        hash_fn(text).alias(name)
        for hash_fn, name in zip((F.xxhash64, F.crc32), _TEXT_KEY)
    ]


def _compute_baseline_scores(
    scored: DataFrame, quantile: float, min_samples: int
) -> DataFrame:
    """Compute the baseline (``usual``) per ``nearest``, ``script`` and ``size`` from correctly classified texts.

    Duplicates count once. A length bucket with too few samples uses the nearest bucket's score, scaled by the square
    root of their length ratio if that bucket is longer. Languages, scripts and buckets all have bounded cardinality.
    """
    samples = (
        scored.where("nearest = lang and score > 0")
        .select("nearest", "script", "size", "score")
        .distinct()
    )
    # Round so that the exact percentile tracks at most 101 distinct values.
    agg_exprs = F.percentile(F.round("score", 2), quantile).alias("usual"), F.count(
        "*"
    ).alias("n")
    stats = (
        samples.groupBy("nearest", "script", "size")
        .agg(*agg_exprs)
        .where(F.col("n") >= min_samples)
    )
    rows, buckets = [], np.arange(_LENGTH_BUCKETS)
    for key, group in (
        stats.toArrow().sort_by("size").to_pandas().groupby(["nearest", "script"])
    ):
        nearest = group.iloc[
            np.abs(buckets[:, None] - group["size"].to_numpy()).argmin(axis=1)
        ]
        baselines = nearest["usual"].to_numpy() * 2 ** (
            np.minimum(buckets - nearest["size"].to_numpy(), 0) / 4
        )
        rows += [
            (*key, bucket, score) for bucket, score in enumerate(baselines.tolist())
        ]
    return create_local_df(
        scored.sparkSession,
        rows,
        "nearest string, script string, size long, usual double",
    )


def encode_texts(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Encode each text as a hypervector. Texts without letters map to the zero vector."""
    return TrigramCounts.of(texts).vectors(dimensions)


class TrigramCounts(NamedTuple):
    """Sparse counts for a batch of size ``texts``: text ``owners[i]`` has ``grams[codes[i]]`` ``counts[i]`` times."""

    grams: np.ndarray
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray
    texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> TrigramCounts:
        """Count trigrams, merging after each window so memory scales with distinct trigrams rather than text length."""
        acc = cls(*np.empty((4, 0), np.int64), len(texts))
        for trigrams, sizes in _iter_trigrams(texts):
            codes, grams = pd.factorize(np.append(acc.grams[acc.codes], trigrams))
            pair_codes, pair_keys = pd.factorize(
                codes * len(texts) + np.append(acc.owners, sizes_to_run_ids(sizes))
            )
            counts = np.bincount(pair_codes)
            counts[: len(acc.counts)] += acc.counts - 1
            acc = cls(grams, *np.divmod(pair_keys, len(texts)), counts, len(texts))
        return acc

    def scripts(self) -> pa.Array:
        """Return each text's dominant script, using the first word of the Unicode name of trigrams' middle letters."""
        letter_ids, code_points = pd.factorize(_code_points_at(self.grams, 1))
        letter_scripts = [
            unicodedata.name(chr(code_point), "").partition(" ")[0]
            for code_point in code_points
        ]
        script_names, script_ids = np.unique([*letter_scripts, ""], return_inverse=True)
        flat_indices = (
            self.owners * len(script_names) + script_ids[letter_ids][self.codes]
        )
        script_counts = np.bincount(
            flat_indices, minlength=self.texts * len(script_names)
        ).reshape(self.texts, -1)
        return pa.array(
            script_names[script_counts.argmax(axis=1)].tolist(),
            pa.string(),
            mask=~script_counts.any(axis=1),
        )

    def vectors(self, dimensions: int) -> np.ndarray:
        """Return the weighted sum of trigram vectors for each text.

        Trigrams shared by many texts use a dense matrix product. Rare trigrams, which are nearly all of them in
        scripts with thousands of characters, are added only to the texts that contain them.
        """
        weights = np.rint(2 * np.sqrt(self.counts))
        encoder = TrigramEncoder(self.grams, dimensions)
        weight_sums = np.bincount(self.owners, weights, minlength=self.texts)
        bit_sums = np.zeros(
            (self.texts, dimensions),
            np.float32 if weight_sums.max() < 2**24 else np.float64,
        )
        is_common = (
            np.bincount(self.codes, minlength=len(self.grams))
            > 2 + self.texts / _TEXTS_PER_ADDITION
        )
        self._multiply(bit_sums, is_common, weights, encoder)
        self._add(bit_sums, np.flatnonzero(~is_common[self.codes]), weights, encoder)
        return weight_sums[:, None] - 2.0 * bit_sums

    def _multiply(
        self,
        bit_sums: np.ndarray,
        is_common: np.ndarray,
        weights: np.ndarray,
        encoder: TrigramEncoder,
    ) -> None:
        common_codes = np.flatnonzero(is_common)
        block_size = _CELLS_PER_BATCH // max(bit_sums.shape)
        blocks, columns = np.divmod(
            np.where(is_common, is_common.cumsum() - 1, -1), block_size
        )
        block_ids = blocks[self.codes]
        for block, start in enumerate(range(0, len(common_codes), block_size)):
            bits = encoder.bits(common_codes[start : start + block_size])
            indices = np.flatnonzero(block_ids == block)
            weight_matrix = np.zeros((self.texts, len(bits)), bit_sums.dtype)
            weight_matrix[self.owners[indices], columns[self.codes[indices]]] = weights[
                indices
            ]
            bit_sums += weight_matrix @ bits.astype(bit_sums.dtype)

    def _add(
        self,
        bit_sums: np.ndarray,
        indices: np.ndarray,
        weights: np.ndarray,
        encoder: TrigramEncoder,
    ) -> None:
        """Add the selected entries to ``bit_sums`` in place, summing each text's equal-weight trigrams as uint8."""
        run_keys = weights[indices].astype(np.int64) * self.texts + self.owners[indices]
        indices = indices[run_keys.argsort()]
        run_sizes = np.unique(run_keys, return_counts=True)[1]
        codes = self.codes[indices]
        text_ids = self.owners[indices]
        weights = weights[indices].astype(bit_sums.dtype)
        starts = np.flatnonzero(
            positions_within_runs(run_sizes) % _ADDITIONS_PER_BATCH == 0
        )
        for start, stop in pairwise([*starts.tolist(), len(indices)]):
            bit_sums[text_ids[start]] += weights[start] * encoder.bits(
                codes[start:stop]
            ).sum(axis=0, dtype=np.uint8)


class TrigramEncoder:
    """Encodes trigrams from letter vectors. Each letter's rotations are precomputed and stored as packed bits."""

    def __init__(self, grams: np.ndarray, dimensions: int) -> None:
        rows, code_points = pd.factorize(
            np.concatenate([_code_points_at(grams, distance) for distance in range(3)])
        )
        bits = letter_bits(code_points, dimensions)
        self._rotated = np.vstack(
            [
                np.packbits(np.roll(bits, distance, axis=1), axis=1)
                for distance in range(3)
            ]
        )
        self._rows = rows.reshape(3, -1) + len(code_points) * np.arange(3)[:, None]

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """Return the bit vectors of the given trigrams. A set bit represents -1, so multiplication is XOR."""
        last, middle, first = self._rotated.take(self._rows.take(codes, axis=1), axis=0)
        return np.unpackbits(last ^ middle ^ first, axis=1)


def letter_bits(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a random bit vector seeded by each code point, so any script is supported. A set bit represents -1."""
    seeds = code_points[:, None] << 32 | np.arange(dimensions // 64)
    return np.unpackbits(random_bits(seeds).astype("<u8").view(np.uint8), axis=1)


def _iter_trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each window's trigrams (a letter and its two neighbours packed into an integer) and the count per text."""
    for code_points, offsets in iter_letter_windows(texts):
        trigram_starts = np.flatnonzero(code_points[1:-1])
        trigrams = (
            code_points[:-2] << _CODE_POINT_BITS | code_points[1:-1]
        ) << _CODE_POINT_BITS | code_points[2:]
        yield trigrams[trigram_starts], np.diff(
            np.searchsorted(trigram_starts, offsets)
        )


def _code_points_at(grams: np.ndarray, distance: int) -> np.ndarray:
    """Extract the code point ``distance`` positions from the end of each trigram."""
    return grams >> (distance * _CODE_POINT_BITS) & (2**_CODE_POINT_BITS - 1)


def _split_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique():
            yield language, batch.filter(pc.equal(batch["lang"], language))
