import math

import numpy as np
import pyarrow as pa
import pytest

from sector_uptake.llm import byte_network
from sector_uptake.llm.byte_network import (
    CHUNK,
    PADDING,
    STRIDE,
    WIDTH,
    Chunks,
    Network,
)
from sector_uptake.llm.quality import QualityModel
from sector_uptake.sources.frames import create_local_df
from tests.llm.corpus import (
    documents,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)


def generate_low_quality_text(seed, n_words):
    """Generate synthetic low-quality text: all caps, symbol noise or a single repeated word."""
    words = generate_text(seed, n_words).split()
    variants = [
        [f"{word.upper()}!!" for word in words],
        [f"{word}#$%" for word in words],
        words[:1] * n_words,
    ]
    return " ".join(variants[seed % 3])


EXAMPLES = [(seed, generate_text(seed, 10 + seed % 60), 1) for seed in range(300)]
EXAMPLES += [
    (seed, generate_low_quality_text(seed, 20 + seed % 60), 0)
    for seed in range(300, 450)
]


def train_model(spark, examples, labels=(), partitions=3, **options):
    docs = with_conflicting_columns(
        documents(spark, [row[:2] for row in examples])
    ).selectExpr("*", "7 as quality")
    labels_df = create_local_df(
        spark,
        [*((row[0], row[2]) for row in examples), *labels],
        "doc_id long, quality int",
    )
    return QualityModel.learn(
        docs.repartition(partitions),
        labels_df.selectExpr("*", "'other' as text"),
        **options,
    )


def scores(spark, model, texts):
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    return [
        score
        for _, score in collect_sorted_rows(docs.select("doc_id", model.score("text")))
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "no id", 0),
        (900, None, 1),
        (901, "no label", None),
        (902, "another label", 2),
        *EXAMPLES[:3],
    ]
    return train_model(spark, EXAMPLES + edge_cases, labels=[(999, 0)])


@pytest.fixture(scope="module")
def network():
    rng = np.random.default_rng(1)
    return Network(
        *(weights + rng.normal(0, 0.1, weights.shape) for weights in Network.drawn(rng))
    )


def reference_logit(network, text):
    byte_ids = list(text.encode())
    byte_ids += [PADDING] * (CHUNK - len(byte_ids))
    typical_peaks = byte_network.USUAL_PEAK * np.linalg.norm(network.filters, axis=0)
    chunk_activations = []
    for start in [*range(0, len(byte_ids) - CHUNK, STRIDE), len(byte_ids) - CHUNK]:
        windows = [
            byte_ids[offset : offset + WIDTH]
            for offset in range(start, start + CHUNK - WIDTH + 1)
        ]
        pooled = np.max(
            [network.embedding[window].ravel() @ network.filters for window in windows],
            axis=0,
        )
        chunk_activations.append(
            np.maximum(
                (pooled - typical_peaks) @ network.hidden + network.hidden_bias, 0
            )
        )
    return (
        np.concatenate(
            [np.max(chunk_activations, axis=0), np.mean(chunk_activations, axis=0)]
        )
        @ network.output
        + network.bias
    )


TEXTS = [
    "",
    "é",
    "x" * CHUNK,
    generate_text(1, 200)[: CHUNK + 1],
    generate_text(2, 40, "cc"),
    generate_text(3, 2000),
]


def test_logits_match_sliding_window_reference(network):
    assert network.logits(pa.array(TEXTS)) == pytest.approx(
        [reference_logit(network, text) for text in TEXTS], abs=1e-4
    )


def test_chunks_cover_every_window():
    for size in range(WIDTH, 4 * CHUNK):
        starts = Chunks.of(pa.array(["x" * size])).starts
        assert {
            start + offset for start in starts for offset in range(CHUNK - WIDTH + 1)
        } >= set(range(size - WIDTH + 1))


@pytest.mark.parametrize("layer", Network._fields)
def test_gradients_match_finite_differences(network, layer):
    texts = TEXTS[:5]
    labels = np.array([0, 1, 0, 1, 1])
    direction = np.random.default_rng(2).normal(size=np.shape(getattr(network, layer)))

    def compute_loss(step):
        perturbed_network = network._replace(
            **{layer: getattr(network, layer) + step * direction}
        )
        logits = np.array([reference_logit(perturbed_network, text) for text in texts])
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    directional_derivative = np.sum(
        getattr(network.gradient(pa.array(texts), labels), layer) * direction
    )
    assert directional_derivative == pytest.approx(
        (compute_loss(1e-7) - compute_loss(-1e-7)) / 2e-7, rel=1e-3, abs=1e-6
    )


def test_held_out_accuracy(spark, model):
    seeds = range(1000, 1150)
    high_quality_scores = scores(
        spark, model, [generate_text(seed, 10 + seed % 300) for seed in seeds]
    )
    low_quality_scores = scores(
        spark,
        model,
        [generate_low_quality_text(seed, 20 + seed % 300) for seed in seeds],
    )
    assert (
        np.mean(np.array(high_quality_scores) >= 0.7) > 0.98
        and np.mean(np.array(low_quality_scores) < 0.7) > 0.98
    )


def test_edge_case_texts_are_scored_consistently_without_truncation(spark, model):
    clean_prefix = generate_text(1, 3000)
    text = generate_text(2, 30)
    actual = scores(
        spark,
        model,
        [
            None,
            "",
            text,
            clean_prefix,
            clean_prefix + f" {generate_low_quality_text(3, 1000)}" * 400,
            text,
            "😀\x00",
        ],
    )
    assert (
        actual[0] == actual[1]
        and actual[2] == actual[5] == scores(spark, model, [text])[0]
    )
    assert actual[3] > 0.7 > actual[4] and all(0 <= score <= 1 for score in actual)


def test_training_sample_is_bounded_and_model_is_independent_of_partitioning(spark):
    options = {"max_per_label": 500, "max_bytes_per_label": 5000, "steps": 5}
    baseline = train_model(spark, EXAMPLES, **options).network
    retrained = train_model(
        spark,
        [(2000, generate_text(0, 5000), 1), *EXAMPLES[::-1]],
        partitions=5,
        **options,
    ).network
    assert (
        all(
            np.array_equal(expected, actual)
            for expected, actual in zip(baseline[:-1], retrained[:-1])
        )
        and baseline.output.any()
    )
    assert retrained.bias - baseline.bias == pytest.approx(math.log(301.5 / 300.5))


@pytest.mark.parametrize(("examples", "share"), [([], 0.5), (EXAMPLES[:3], 0.875)])
def test_scores_fall_back_to_class_prior_when_a_class_is_missing(
    spark, examples, share
):
    model = train_model(spark, examples)
    assert (
        scores(spark, model, ["anything", None]) == pytest.approx([share] * 2)
        and scores(spark, model, []) == []
    )
