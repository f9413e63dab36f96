"""Document quality scoring with a byte-level convolutional network.

Byte input needs no tokenizer or vocabulary, so one model handles any script, markup or noise. Spark draws a bounded
sample of the labelled documents, and a single task fits the network's few thousand weights on it. The weights are then
shipped with the scoring tasks, which process every byte of the corpus without a shuffle.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sector_uptake.llm.byte_network import Network, probability, train
from sector_uptake.llm.texts import select_id_and_text, apply_text_udf
from sector_uptake.operators.joins import broadcast_if_small
from sector_uptake.session import materialize_step, register_pickle_by_value
from sector_uptake.sources.frames import union_all

logger = logging.getLogger(__name__)

LABELS = (0, 1)


@dataclass(frozen=True)
class QualityModel:
    """A trained network with its bias adjusted for the class priors."""

    network: Network

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_per_label: int = 4000,
        max_bytes_per_label: int = 32 << 20,
        steps: int = 1200,
        seed: int = 0,
    ) -> QualityModel:
        """Train on the full ``text`` of documents with a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

        Training runs for ``steps`` batches on a sample selected by ID hash and capped at ``max_per_label`` documents
        and ``max_bytes_per_label`` bytes per label; the longest texts are dropped first. Class priors are computed
        over all labelled documents. Training is deterministic.

        Invalid, null and unmatched labels are ignored, as are other columns. A document with both labels is treated
        as 0, and duplicate rows count once. If either class is missing, as with empty input, training is skipped and
        every text scores the smoothed prior of label 1.
        """
        texts = select_id_and_text(docs)
        valid_labels = labels.select("doc_id", F.col("quality").cast("int")).filter(
            F.col("quality").isin(*LABELS)
        )
        doc_labels = valid_labels.groupBy("doc_id").agg(
            F.min("quality").alias("quality")
        )
        doc_labels = materialize_step(
            doc_labels.join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        counts = dict(doc_labels.groupBy("quality").count().collect())
        sampled_labels = union_all(
            doc_labels.filter(F.col("quality") == label)
            .orderBy(F.xxhash64("doc_id"))
            .limit(max_per_label)
            for label in LABELS
        )
        network = _fit_network(
            _sample_texts(texts, materialize_step(sampled_labels), max_bytes_per_label),
            steps,
            seed,
        )
        prior_odds = (counts.get(1, 0) + 0.5) / (counts.get(0, 0) + 0.5)
        logger.info(
            "Quality was learned from %d good and %d bad documents",
            counts.get(1, 0),
            counts.get(0, 0),
        )
        return cls(network._replace(bias=network.bias + np.log(prior_odds)))

    def score(self, text: Column | str) -> Column:
        """Return P(label = 1). Texts are never truncated, null is treated as empty, and equal texts score identically."""
        return apply_text_udf(self._score, text, "double")

    def _score(self, texts: pa.Array) -> pa.Array:
        return pa.array(probability(self.network.logits(texts)))


def _sample_texts(
    texts: DataFrame, sampled_labels: DataFrame, max_bytes: int
) -> DataFrame:
    """Return distinct sampled texts up to ``max_bytes`` per label. The window shuffles only sizes, not texts."""
    examples = (
        texts.join(broadcast_if_small(sampled_labels), "doc_id")
        .select("quality", "text")
        .distinct()
    )
    examples = materialize_step(
        examples.withColumns(
            {"size": F.octet_length("text"), "lot": F.xxhash64("text")}
        )
    )
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy("quality").orderBy("size", "lot")
    )
    within_budget = (
        examples.drop("text")
        .withColumn("so_far", cumulative_bytes)
        .filter(F.col("so_far") <= max_bytes)
    )
    return examples.join(
        broadcast_if_small(within_budget), ["lot", "size", "quality"], "left_semi"
    )


def _fit_network(sample: DataFrame, steps: int, seed: int) -> Network:
    untrained = Network.drawn(np.random.default_rng(seed))

    def fit(examples: pa.Table) -> pa.Table:
        ordered = examples.sort_by("lot")
        class_texts = [
            ordered["text"].filter(pc.equal(ordered["quality"], label)).combine_chunks()
            for label in LABELS
        ]
        network = (
            train(class_texts, steps, seed) if all(map(len, class_texts)) else untrained
        )
        return pa.table({"weights": [[np.ravel(weights) for weights in network]]})

    register_pickle_by_value()
    results = (
        sample.groupBy(F.lit("all"))
        .applyInArrow(fit, "weights array<array<double>>")
        .collect()
    )
    if not results:
        return untrained
    return Network(
        *(
            np.reshape(values, template.shape)
            for values, template in zip(results[0].weights, untrained)
        )
    )
