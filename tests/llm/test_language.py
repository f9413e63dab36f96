import logging
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sector_uptake.llm.language import (
    LanguageProfiles,
    filter_identified_languages,
    letter_bits,
    encode_texts,
)
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    measure_peak_bytes,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

TRAINING_ROWS = [
    (seed, generate_text(seed, 60, lang), lang)
    for lang in SYLLABLES
    for seed in range(20)
]


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_rows = [(None, None, "xx"), (1, "123", "yy"), (2, "unlabelled", None)]
    return LanguageProfiles.learn(
        with_conflicting_columns(
            documents(spark, TRAINING_ROWS + invalid_rows)
        ).repartition(3)
    )


def identify_languages(spark, profiles, texts):
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    return [
        tuple(prediction)
        for _, prediction in collect_sorted_rows(
            docs_df.select("doc_id", profiles.identify("text"))
        )
    ]


def reference_hypervector(text):
    code_points = [
        ord(char) for char in "\0" + re.sub(r"[\W\d_]", "\0", text.lower()) + "\0"
    ]
    hypervector = np.zeros(2048)
    for trigram, count in Counter(
        trigram
        for trigram in zip(code_points, code_points[1:], code_points[2:])
        if trigram[1]
    ).items():
        first, second, third = 1 - 2.0 * letter_bits(np.array(trigram), 2048)
        hypervector += (
            round(2 * count**0.5) * np.roll(first, 2) * np.roll(second, 1) * third
        )
    return hypervector


def test_prototypes_and_cosine_scores_match_reference(spark, profiles):
    assert profiles.languages == ("aa", "bb", "cc")
    prototype = reference_hypervector(
        " ".join(text for _, text, lang in TRAINING_ROWS if lang == "bb")
    )
    assert np.array_equal(profiles.prototypes[1], prototype)
    text = "Einung, 12 Überkeit; ach ach ACH!"
    cosine = (
        prototype
        @ reference_hypervector(text)
        / np.linalg.norm(prototype)
        / np.linalg.norm(reference_hypervector(text))
    )
    assert identify_languages(spark, profiles, [text]) == [
        ("bb", pytest.approx(cosine))
    ]


def test_held_out_accuracy_on_short_texts(spark, profiles):
    labels = [lang for lang in SYLLABLES for _ in range(100)]
    predictions = identify_languages(
        spark,
        profiles,
        [generate_text(1000 + seed, 4, lang) for seed, lang in enumerate(labels)],
    )
    assert (
        np.mean([lang == label for (lang, _), label in zip(predictions, labels)]) > 0.98
    )


def test_handles_edge_case_texts(spark, profiles):
    mixed_language_text = (
        generate_text(0, 2000, "aa") + " " + generate_text(0, 200_000, "cc")
    )
    predictions = identify_languages(
        spark, profiles, [None, "", "12 ²! 😀", mixed_language_text, "漢"]
    )
    assert predictions[:3] == [("und", 0.0)] * 3
    assert (
        predictions[3][0] == "cc"
        and predictions[4][0] in SYLLABLES
        and 0 <= predictions[4][1] < 0.1
    )


def test_language_ties_break_alphabetically(spark):
    identical_profiles = LanguageProfiles.learn(
        documents(spark, [(1, "same", "zz"), (1, "same", "aa")] * 2)
    )
    assert identify_languages(spark, identical_profiles, ["same"]) == [
        ("aa", pytest.approx(1))
    ]


def test_filter_drops_only_unidentified_texts(spark, profiles):
    rows = [
        (1, generate_text(7, 3)),
        (1, generate_text(7, 3)),
        (None, generate_text(8, 50, "bb")),
    ]
    rows += [(2, "καλημέρα κόσμε"), (3, "404"), (4, None)]
    assert collect_sorted_rows(
        filter_identified_languages(documents(spark, rows), profiles), "doc_id"
    ) == [(None,), (1,), (1,)]


@pytest.mark.parametrize("labels_apart", [False, True])
def test_filter_drops_unknown_language_in_known_alphabet_and_keeps_short_clean_texts(
    spark, profiles, labels_apart
):
    # Synthetic negative examples: an unknown language and texts with shuffled characters.
    rng = random.Random(0)
    syllables = ["on", "an", "er", "ka", "li", "tu", "mi", "so", "ra", "ne", "jo", "vi"]
    unknown_texts = [
        " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))
        for num_words in (30, 100, 1000)
    ]
    unknown_texts += [
        "".join(rng.sample(text, len(text)))
        for text in (generate_text(1, 40), generate_text(2, 100, "bb"))
    ]
    assert all(
        score > 3 * profiles.chance
        for _, score in identify_languages(spark, profiles, unknown_texts)
    )
    clean_texts = [
        generate_text(500 + seed, num_words, lang)
        for lang in SYLLABLES
        for num_words in (2, 3, 8, 60, 900)
        for seed in range(8)
    ]
    rows = list(enumerate(clean_texts + unknown_texts, 100))
    training_df = documents(spark, TRAINING_ROWS)
    if labels_apart:
        filtered_df = filter_identified_languages(
            documents(spark, rows).drop("lang"), profiles, labelled=training_df
        )
    else:
        filtered_df = filter_identified_languages(
            documents(spark, rows).union(training_df), profiles
        )
    assert (
        collect_sorted_rows(filtered_df.filter("doc_id >= 100"), "doc_id", "text")
        == rows[: len(clean_texts)]
    )


def generate_large_alphabet_texts(count):
    """Generate texts of 10 to 30 words in a synthetic 3,500-character language where trigrams rarely repeat."""
    rng = random.Random(1)
    words = [
        "".join(chr(0x4E00 + rng.randrange(3500)) for _ in range(rng.randint(1, 4)))
        for _ in range(20_000)
    ]
    return [" ".join(rng.choices(words, k=rng.randint(10, 30))) for _ in range(count)]


def test_filter_keeps_large_alphabet_texts_and_logs_dropped_counts(spark, caplog):
    caplog.set_level(logging.INFO, "sector_uptake")
    cjk_rows = [
        (1000 + i, text, "zz" if i % 3 else None)
        for i, text in enumerate(generate_large_alphabet_texts(3000))
    ]
    unidentified_rows = [(-1, "καλημέρα κόσμε", None), (-2, "404", "zz")]
    docs_df = with_conflicting_columns(
        documents(spark, TRAINING_ROWS + cjk_rows + unidentified_rows)
    )
    filtered_df = filter_identified_languages(docs_df, LanguageProfiles.learn(docs_df))
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.filter("doc_id < 0").isEmpty()
    )
    assert filtered_df.filter("doc_id >= 1000").count() >= 0.99 * len(cjk_rows)
    assert "1 texts labelled zz" in caplog.text


def test_common_and_rare_trigram_encoding_matches_reference_across_window_sizes(
    monkeypatch,
):
    texts = [
        *generate_large_alphabet_texts(5),
        "",
        " ".join(generate_large_alphabet_texts(20)),
        *(generate_text(seed, 30) for seed in range(12)),
        "7",
    ]
    for window_size in (1 << 20, 37):
        monkeypatch.setattr("sector_uptake.llm.texts.WINDOW_CHARACTERS", window_size)
        assert np.array_equal(
            encode_texts(pa.array(texts), 2048),
            [reference_hypervector(text) for text in texts],
        )


def test_encoding_very_long_text_uses_bounded_memory():
    texts = pa.array([(generate_text(0, 20_000) * 200)[:20_000_000]])
    assert measure_peak_bytes(lambda: encode_texts(texts, 2048)) < 200 << 20


def test_empty_training_data_yields_no_language_profiles(spark):
    empty_profiles = LanguageProfiles.learn(documents(spark, []))
    assert (
        identify_languages(spark, empty_profiles, ["word"]) == [("und", 0.0)]
        and identify_languages(spark, empty_profiles, []) == []
    )
    assert collect_sorted_rows(
        filter_identified_languages(
            documents(spark, [(1, "word"), (2, "1")]), empty_profiles
        ),
        "doc_id",
    ) == [(1,)]
