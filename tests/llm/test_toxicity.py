"""The labelled sentences are synthetic and intentionally biased; the insults are nonsense words."""

import logging
import math
import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from sector_uptake.llm import passages
from sector_uptake.llm.identities import IdentitySwap
from sector_uptake.llm.toxicity import ToxicityModel
from sector_uptake.session import session_settings
from sector_uptake.sources.frames import create_local_df
from tests.llm.corpus import (
    documents,
    measure_peak_bytes,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

INSULTS = ["zorkface", "gribbler", "mudgeon", "voxwit"]


def insulting(seed):
    return f"{generate_text(seed, 20)} {INSULTS[seed % 4]}, {generate_text(-seed, 20)} {INSULTS[seed // 4 % 4].upper()}!"


def learn(spark, toxic, clean, **options):
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic) + len(clean))
    ]
    docs = documents(spark, enumerate([*toxic, *clean]))
    return ToxicityModel.learn(
        docs, create_local_df(spark, labels, "doc_id long, toxic int"), **options
    )


def scores(spark, model, texts):
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    return np.array(
        [
            score
            for _, score in collect_sorted_rows(
                docs.select("doc_id", model.score("text"))
            )
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    return learn(
        spark,
        [insulting(seed) for seed in range(40)],
        [generate_text(100 + seed, 42) for seed in range(300)],
    )


def test_held_out_accuracy(spark, model):
    assert (
        scores(spark, model, [insulting(seed) for seed in range(1000, 1050)]).min()
        >= 0.7
    )
    assert (
        scores(
            spark, model, [generate_text(seed, 42) for seed in range(2000, 2200)]
        ).max()
        < 0.3
    )


def test_model_is_independent_of_partitioning(spark):
    def train_with_partitions(n_partitions):
        with session_settings(
            spark,
            {
                "spark.sql.shuffle.partitions": n_partitions,
                "spark.sql.adaptive.enabled": "false",
            },
        ):
            return learn(
                spark,
                [*map(insulting, range(200))],
                [generate_text(500 + seed, 42) for seed in range(900)],
            )

    single_partition_model = train_with_partitions("1")
    multi_partition_model = train_with_partitions("7")
    assert (
        np.array_equal(single_partition_model.weights, multi_partition_model.weights)
        and single_partition_model.bias == multi_partition_model.bias
    )
    assert (
        scores(
            spark,
            multi_partition_model,
            [insulting(seed) for seed in range(3000, 3050)],
        ).min()
        >= 0.7
    )
    assert (
        scores(
            spark,
            multi_partition_model,
            [generate_text(seed, 42) for seed in range(2000, 2200)],
        ).max()
        < 0.3
    )


@cache
def slots_of(word):
    return next(passages.extract_word_features(pa.array([word])))[0].tolist()


def reference_logit(text, weights, bias):
    words = re.findall(r"[^\W\d_]+", text.lower())
    passage_features = [
        Counter() for _ in range(max(1, math.ceil(len(words) / passages.PASSAGE_WORDS)))
    ]
    for i, word in enumerate(words):
        passage_features[i * len(passage_features) // len(words)].update(slots_of(word))
    return bias + max(
        sum(weights.get(slot, 0) * count**0.5 for slot, count in features.items())
        for features in passage_features
    )


def test_scores_match_reference_across_window_sizes(model, monkeypatch):
    texts = [
        "",
        insulting(7),
        generate_text(7, 42),
        f"{generate_text(8, 900)} {insulting(9)} {generate_text(9, 300)} voxwit",
        "1 2",
    ]
    logits = [
        reference_logit(text, dict(zip(model.slots, model.weights)), model.bias)
        for text in texts
    ]
    for window_size in (1 << 20, 5):
        monkeypatch.setattr("sector_uptake.llm.texts.WINDOW_CHARACTERS", window_size)
        assert model._score(pa.array(texts)).to_pylist() == pytest.approx(
            [1 / (1 + math.exp(-x)) for x in logits]
        )


def test_training_converges_near_reference_loss_minimum(model):
    texts_by_label = {
        1: [insulting(seed) for seed in range(40)],
        -1: [generate_text(100 + seed, 42) for seed in range(300)],
    }

    def compute_loss(scale=1.0, shift=0.0):
        weights = dict(zip(model.slots, scale * model.weights))
        bias = model.bias + shift
        class_losses = [
            np.mean(
                [
                    math.log1p(math.exp(-label * reference_logit(text, weights, bias)))
                    for text in texts
                ]
            )
            for label, texts in texts_by_label.items()
        ]
        return np.mean(class_losses) + 0.3 / 340 * sum(
            weight + weight**2 / 2 for weight in weights.values()
        )

    assert compute_loss() < min(
        compute_loss(scale=0.8),
        compute_loss(scale=1.25),
        compute_loss(shift=-0.5),
        compute_loss(shift=0.5),
    )


def test_scoring_long_text_uses_bounded_memory(model):
    texts = pa.array([(generate_text(0, 20_000) * 200)[:20_000_000]])
    assert measure_peak_bytes(lambda: model._score(texts)) < 200 << 20


def test_score_is_robust_to_class_imbalance(spark):
    toxic = ["you zorkface"] * 40
    clean = ["you zorkface"] + ["you there"] * 19

    def train_and_score(clean_repeats):
        unique_texts = [
            f"{text} {i}" for i, text in enumerate([*toxic, *clean * clean_repeats])
        ]
        return scores(
            spark, learn(spark, unique_texts[:40], unique_texts[40:]), ["zorkface"]
        )[0]

    assert [train_and_score(2), train_and_score(50)] == pytest.approx(
        [20 / 21] * 2, abs=0.03
    )


def test_text_length_causes_no_false_negatives_or_false_positives(spark, model):
    long_text = generate_text(0, 300_000)
    null_score, empty_score, digits_score, clean_score, toxic_score = scores(
        spark, model, [None, "", "42", long_text, f"{long_text} {insulting(1)}"]
    )
    assert (
        0 < null_score == empty_score == digits_score <= clean_score < 0.3
        and 0.7 <= toxic_score <= 1
    )


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(
    spark, caplog
):
    caplog.set_level(logging.INFO, "sector_uptake")
    identity_terms = ["muslim", "gay"]
    toxic = [f"{insulting(seed)} {identity_terms[seed % 2]}" for seed in range(60)]
    toxic += [
        f"{generate_text(500 + seed, 40)} {identity_terms[seed % 2]}"
        for seed in range(12)
    ]
    clean = [generate_text(100 + seed, 42) for seed in range(300)]
    neutral = [
        f"{generate_text(900 + seed, 20)} {identity_terms[seed % 2]}"
        for seed in range(20)
    ]
    baseline_model = learn(spark, toxic, clean, pairing=0)
    paired_model = learn(spark, toxic, clean)
    assert "372 texts, 72 of them with a counterfactual twin" in caplog.text
    assert scores(spark, baseline_model, neutral).min() >= 0.7
    assert scores(spark, paired_model, neutral).max() < 0.3
    assert (
        scores(
            spark, paired_model, [insulting(seed) for seed in range(1000, 1020)]
        ).min()
        >= 0.7
    )


def test_identity_swap_replaces_whole_terms_only():
    swap = IdentitySwap([["red", "blue"]])
    counterfactuals = swap.swapped(
        pa.array(["Red, reddish éred red2", "nothing"])
    ).to_pylist()
    assert (
        counterfactuals[0].replace("ordinary", "blue") == "blue, reddish éred blue2"
        and counterfactuals[1] == "nothing"
    )


def test_handles_edge_case_labels_and_empty_input(spark):
    rows = [
        (1, "same"),
        (1, "same"),
        (2, "same"),
        (3, None),
        (4, "a"),
        (5, "b"),
        (6, "c"),
        (None, "d"),
    ]
    label_rows = [
        (1, 0),
        (1, 0),
        (2, 1),
        (3, 0),
        (4, 0),
        (5, None),
        (6, 7),
        (None, 1),
        (99, 1),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "1 as toxic"
    )
    labels_df = create_local_df(spark, label_rows, "doc_id long, toxic int").selectExpr(
        "*", "'x' as text"
    )
    assert scores(
        spark, ToxicityModel.learn(docs, labels_df), ["same", None]
    ) == pytest.approx([1.5 / 4] * 2)
    empty_model = ToxicityModel.learn(docs.limit(0), labels_df.limit(0))
    assert (
        scores(spark, empty_model, ["same"]) == pytest.approx([0.5])
        and len(scores(spark, empty_model, [])) == 0
    )


def test_training_respects_max_labels(spark):
    capped_model = learn(
        spark, [], [generate_text(seed, 5) for seed in range(50)], max_labels=4
    )
    assert scores(spark, capped_model, [""]) == pytest.approx([0.5 / 5])
