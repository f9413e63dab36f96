"""A toxicity classifier with counterfactual logit pairing (Garg et al., AIES 2019).

Frequently targeted groups appear mostly in toxic examples, so a standard classifier learns to associate their
identity terms with toxicity and flags neutral mentions. Here every labelled passage with an identity term is paired
with a counterfactual about another group, and training penalises any difference between their logits.

A document's score is the maximum over its passages, so length neither dilutes nor inflates it.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sector_uptake.llm.arrays import sizes_to_offsets, sizes_to_run_ids
from sector_uptake.llm.identities import IDENTITY_TERMS, IdentitySwap
from sector_uptake.llm.passages import (
    SLOT_BITS,
    SparseMatrix,
    fit_max_passage_classifier,
    build_passage_matrix,
    probabilities,
    extract_word_features,
)
from sector_uptake.llm.texts import (
    select_id_and_text,
    map_batches,
    slices,
    apply_text_udf,
)
from sector_uptake.operators.joins import broadcast_if_small
from sector_uptake.session import materialize_step

logger = logging.getLogger(__name__)

_NUM_BUCKETS = 256
_SPARSE_ENTRIES_TYPE = "array<struct<passage: int, column: int, value: float>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A linear toxicity model: the hash slots of features that indicate toxicity, their weights, and the bias."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        pairing: float = 1.0,
        identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
        max_labels: int = 50_000,
        max_cells: int = 2_000_000,
        min_enrichment: float = 2.0,
        min_g_statistic: float = 6.63,
    ) -> ToxicityModel:
        """Train on the full ``text`` of ``docs``, joined on ``doc_id`` to the ``toxic`` values (1 or 0) in ``labels``.

        ``pairing`` is the weight of the counterfactual penalty. Training uses at most ``max_labels`` labelled
        documents, sampled by a hash of their ids. A feature is selected if it is more than ``min_enrichment`` times
        as common in toxic texts and its G-test statistic reaches ``min_g_statistic``, by default the 1% level.
        Passage features are extracted in parallel, then a single task minimises the loss, whatever the input size.
        That task receives a hash-based sample of whole examples, up to ``max_cells`` passages and features in total.

        Null labels, other label values, labels without a document and extra columns are ignored. Identical texts
        are deduplicated and count as toxic if any of their labels is. If no feature is selected, every text scores
        the smoothed share of toxic labels, or 0.5 if there are no labels.
        """
        examples = materialize_step(_select_training_examples(docs, labels, max_labels))
        num_toxic, num_clean = examples.agg(
            F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
        ).first()
        slots = _select_feature_slots(
            examples, num_toxic, num_clean, min_enrichment, min_g_statistic
        )
        if not len(slots):
            return cls(
                slots, np.zeros(0), float(np.log((num_toxic + 0.5) / (num_clean + 0.5)))
            )

        encoded = materialize_step(
            _encode_examples(examples, slots, IdentitySwap(identity_terms))
        )
        coefficients = _fit_weights(_within(encoded, max_cells), len(slots), pairing)
        nonzero = np.flatnonzero(coefficients[:-1])
        return cls(slots[nonzero], coefficients[nonzero], float(coefficients[-1]))

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, assuming balanced classes.

        This makes thresholds independent of the class balance of the training labels. Texts are never truncated;
        null and empty texts get the lowest score.
        """
        return apply_text_udf(self._score, text, "double")

    def _score(self, texts: pa.Array) -> pa.Array:
        passages, passage_counts = build_passage_matrix(texts, pd.Index(self.slots))
        max_scores = np.maximum.reduceat(
            passages.times(self.weights), sizes_to_offsets(passage_counts)[:-1]
        )
        return pa.array(probabilities(max_scores + self.bias))


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        "doc_id is not null and toxic in (0, 1)"
    )
    any_toxic = F.max("toxic").alias("toxic")
    sampled_labels = materialize_step(
        valid_labels.groupBy("doc_id")
        .agg(any_toxic)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labels)
    )
    return (
        select_id_and_text(docs)
        .join(broadcast_if_small(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(any_toxic)
    )


def _select_feature_slots(
    examples: DataFrame,
    num_toxic: int,
    num_clean: int,
    min_enrichment: float,
    min_g_statistic: float,
) -> np.ndarray:
    """Return the slots significantly enriched in toxic texts. At most ``2**SLOT_BITS`` are collected to the driver."""

    def count_document_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freq, toxic_freq = np.zeros((2, 2**SLOT_BITS), np.int32)
        for batch in slices(batches):
            doc_slot_keys = np.empty(0, np.int64)
            for slots, word_indices, lengths in extract_word_features(batch["text"]):
                doc_slot_keys = pd.unique(
                    np.append(
                        doc_slot_keys,
                        sizes_to_run_ids(lengths)[word_indices] << SLOT_BITS | slots,
                    )
                )
            doc_indices, slots = np.divmod(doc_slot_keys, 2**SLOT_BITS)
            np.add.at(doc_freq, slots, np.int32(1))
            np.add.at(
                toxic_freq,
                slots[batch["toxic"].to_numpy()[doc_indices] == 1],
                np.int32(1),
            )
        seen = np.flatnonzero(doc_freq)
        yield pa.record_batch(
            {
                "slot": seen,
                "toxic": toxic_freq[seen],
                "clean": doc_freq[seen] - toxic_freq[seen],
            }
        )

    counts = (
        map_batches(
            examples, count_document_frequencies, "slot long, toxic int, clean int"
        )
        .groupBy("slot")
        .sum("toxic", "clean")
    )
    in_toxic = F.col("sum(toxic)")
    in_clean = F.col("sum(clean)")
    per_class_log_likelihood = _log_likelihood(in_toxic, num_toxic) + _log_likelihood(
        in_clean, num_clean
    )
    g_statistic = 2 * (
        per_class_log_likelihood
        - _log_likelihood(in_toxic + in_clean, num_toxic + num_clean)
    )
    selected = counts.where(
        (in_toxic * num_clean > in_clean * num_toxic * min_enrichment)
        & (g_statistic >= min_g_statistic)
    )
    return np.sort(selected.select("slot").toArrow()["slot"].to_numpy())


def _log_likelihood(successes: Column, trials: int) -> Column:
    return sum(
        F.zeroifnull(count * F.log(count / max(trials, 1)))
        for count in (successes, trials - successes)
    )


def _encode_examples(
    examples: DataFrame, slots: np.ndarray, identity_swap: IdentitySwap
) -> DataFrame:
    """Encode each example as sparse passage features, along with its counterfactual if it has an identity term."""

    def to_sparse_entries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        matrix, passage_counts = build_passage_matrix(texts, pd.Index(slots))
        passage_offsets = sizes_to_offsets(passage_counts)
        entry_offsets = np.searchsorted(matrix.rows, passage_offsets)
        passage_indices = matrix.rows - np.repeat(
            passage_offsets[:-1], np.diff(entry_offsets)
        )
        fields = (
            passage_indices.astype(np.int32),
            matrix.columns.astype(np.int32),
            matrix.values.astype(np.float32),
        )
        entries = pa.StructArray.from_arrays(fields, ["passage", "column", "value"])
        return (
            pa.ListArray.from_arrays(entry_offsets.astype(np.int32), entries),
            passage_counts,
        )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counterfactuals = identity_swap.swapped(batch["text"])
            has_counterfactual = pc.not_equal(counterfactuals, batch["text"])
            (entries, passage_counts), (swapped_entries, _) = to_sparse_entries(
                batch["text"]
            ), to_sparse_entries(pc.if_else(has_counterfactual, counterfactuals, ""))
            features = {
                "passages": passage_counts,
                "cells": entries,
                "has_twin": has_counterfactual,
                "twin_cells": swapped_entries,
            }
            yield pa.record_batch(
                {"lot": batch["lot"], "toxic": batch["toxic"], **features}
            )

    schema = f"lot long, toxic int, passages long, cells {_SPARSE_ENTRIES_TYPE}, has_twin boolean, twin_cells {_SPARSE_ENTRIES_TYPE}"
    return map_batches(
        examples.withColumn("lot", F.xxhash64("text")), encode_batches, schema
    )


def _within(encoded: DataFrame, max_cells: int) -> DataFrame:
    """Sample examples by hash bucket to fit within ``max_cells``. Only bucket sizes are collected to the driver."""
    size = F.expr("passages + size(cells) + size(twin_cells)")
    bucket = F.pmod("lot", F.lit(_NUM_BUCKETS))
    eligible = encoded.where(size <= max_cells)
    remaining_cells = max_cells
    excluded_buckets = []
    for bucket_id, bucket_size in sorted(
        eligible.groupBy(bucket).agg(F.sum(size)).collect()
    ):
        if bucket_size <= remaining_cells:
            remaining_cells -= bucket_size
        else:
            excluded_buckets.append(bucket_id)
    return eligible.where(~bucket.isin(excluded_buckets))


def _fit_weights(encoded: DataFrame, num_features: int, pairing: float) -> np.ndarray:
    """Fit the classifier in a single task and return the weights followed by the bias."""

    def fit(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("lot").combine_chunks()
        passage_counts = examples["passages"].to_numpy()
        has_counterfactual = examples["has_twin"].to_numpy()
        passages = _to_sparse_matrix(examples["cells"], passage_counts)
        counterfactuals = _to_sparse_matrix(examples["twin_cells"], passage_counts)
        differences = _counterfactual_differences(
            passages, counterfactuals, np.repeat(has_counterfactual, passage_counts)
        )
        coefficients = np.append(
            *fit_max_passage_classifier(
                passages,
                passage_counts,
                examples["toxic"].to_numpy(),
                differences,
                num_features,
                pairing,
            )
        )
        return pa.table(
            {
                "point": [coefficients],
                "texts": [len(examples)],
                "twins": [has_counterfactual.sum()],
            }
        )

    results = (
        encoded.groupBy(F.lit("all"))
        .applyInArrow(fit, "point array<double>, texts long, twins long")
        .collect()
    )
    if not results:
        raise ValueError("No labelled text is short enough for max_cells")
    logger.info(
        "Toxicity was learned from %d texts, %d of them with a counterfactual twin",
        *results[0][1:],
    )
    return np.array(results[0].point)


def _to_sparse_matrix(
    entries: pa.ChunkedArray, passage_counts: np.ndarray
) -> SparseMatrix:
    passage_indices, columns, values = (
        field.to_numpy() for field in pc.list_flatten(entries).flatten()
    )
    passage_offsets = np.repeat(
        sizes_to_offsets(passage_counts)[:-1], pc.list_value_length(entries).to_numpy()
    )
    return SparseMatrix(
        passage_offsets + passage_indices,
        columns.astype(np.int64),
        values,
        int(passage_counts.sum()),
    )


def _counterfactual_differences(
    passages: SparseMatrix,
    counterfactuals: SparseMatrix,
    has_counterfactual: np.ndarray,
) -> SparseMatrix:
    """Return original minus counterfactual features, one row per passage whose features the identity swap changed."""
    paired = has_counterfactual[passages.rows]
    rows = np.append(passages.rows[paired], counterfactuals.rows)
    columns = np.append(passages.columns[paired], counterfactuals.columns)
    entry_keys, inverse = np.unique(rows << SLOT_BITS | columns, return_inverse=True)
    values = np.bincount(
        inverse, np.append(passages.values[paired], -counterfactuals.values)
    )
    entry_keys = entry_keys[values != 0]
    values = values[values != 0]
    changed_passages, rows = np.unique(entry_keys >> SLOT_BITS, return_inverse=True)
    return SparseMatrix(
        rows, entry_keys & (2**SLOT_BITS - 1), values, len(changed_passages)
    )
