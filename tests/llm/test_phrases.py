import logging
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sector_uptake.llm import phrases
from sector_uptake.llm.phrase_counts import count_phrases, bloom_positions, hash_phrases
from sector_uptake.llm.phrases import rank_collocations, find_frequent_phrases
from sector_uptake.sources.frames import create_local_df
from tests.llm.corpus import (
    documents,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

MATCH_ALL_FILTER = np.array([-1])


def iter_phrase_occurrences(text, max_words):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
        words = re.findall(r"[^\x20\x09]+", segment)
        yield from [""] * len(words)
        for size in range(1, max_words + 1):
            yield from (
                " ".join(words[start : start + size])
                for start in range(len(words) - size + 1)
            )


def reference_phrase_counts(rows, min_count, max_words=3):
    counts = Counter(
        (lang or "und", phrase)
        for _, text, lang in rows
        for phrase in iter_phrase_occurrences(text, max_words)
    )
    return {key: count for key, count in counts.items() if count >= min_count}


def reference_top_phrases(counts, top_n):
    candidates = []
    for (lang, phrase), freq in counts.items():
        words, lang_counts = phrase.split(" "), {
            other: count
            for (other_lang, other), count in counts.items()
            if other_lang == lang
        }
        superphrase_counts = [
            count
            for other, count in lang_counts.items()
            if other != phrase and f" {phrase} " in f" {other} "
        ]
        if len(words) > 1 and 100 * max(superphrase_counts, default=0) < 50 * freq:
            split_counts = [
                (lang_counts[" ".join(words[:k])], lang_counts[" ".join(words[k:])])
                for k in range(1, len(words))
            ]
            score, _, *part_counts = min(
                (10**6 * freq * freq // (pair[0] * pair[1]), k, *pair)
                for k, pair in enumerate(split_counts)
            )
            candidates.append(
                (lang, -score, -freq, phrase.encode(), *part_counts, lang_counts[""])
            )
    ranks, ranked = Counter(), []
    for lang, neg_score, freq, phrase, *rest in sorted(candidates):
        ranks[lang] += 1
        ranked.append((lang, ranks[lang], phrase.decode(), -freq, *rest, -neg_score))
    return [row for row in ranked if row[1] <= top_n]


def corpus():
    rng = random.Random(1)
    words = ["a", "A", "b", "É", "é", "😀", "～", "a b", *(f"w{i}" for i in range(40))]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\x0b", "\r\n", "?!"]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    texts = [
        "".join(
            word + rng.choice(separators) for word in rng.choices(words, weights, k=40)
        )
        for _ in range(150)
    ]
    rows = [
        (doc_id, text, rng.choice(["aa", "bb", "und", None]))
        for doc_id, text in enumerate(texts)
    ]
    rows += [(None, "rare set phrase", "aa")] * 4 + [(1, "ha " * 9, "cc")]
    return [*rows, (2, None, "aa"), (3, "", "dd"), (4, " .\t", None)]


def count_candidate_phrases(texts, candidate_filter, previous_filter=None):
    batches = count_phrases(
        pa.array(texts, pa.string()), 3, candidate_filter, previous_filter
    )
    return {
        phrase: count
        for phrase_array, counts in batches
        for phrase, count in zip(phrase_array.to_pylist(), counts)
    }


def build_bloom_filter(*members):
    bloom = np.zeros(64, np.int64)
    np.bitwise_or.at(
        bloom, *bloom_positions(hash_phrases(pa.array(members)), len(bloom))
    )
    return bloom


@settings(deadline=None)
@given(st.lists(st.text("aAbÉ \t.\n\x00", max_size=25), min_size=1, max_size=5))
def test_batch_counts_match_python_reference(texts):
    assert count_candidate_phrases(texts, MATCH_ALL_FILTER) == Counter(
        phrase for text in texts for phrase in iter_phrase_occurrences(text, 3)
    )


def test_each_pass_counts_only_new_candidates_and_negative_border():
    first_filter = build_bloom_filter("a", "b", "a b", "b a")
    second_filter = build_bloom_filter("a", "b", "a b", "b a", "c", "b b")
    texts = ["a b a c a b b"]
    assert count_candidate_phrases(texts, first_filter) == {
        "": 7,
        "a": 3,
        "b": 3,
        "c": 1,
        "a b": 2,
        "b a": 1,
        "b b": 1,
        "a b a": 1,
    }
    assert count_candidate_phrases(texts, second_filter, first_filter) == {
        "a c": 1,
        "c a": 1,
        "a b b": 1,
    }


@pytest.mark.parametrize(
    ("sample", "max_words", "passes"), [(0, 3, 3), (0.3, 4, None), (1, 3, 1)]
)
def test_sample_fraction_affects_pass_count_but_not_result(
    spark, caplog, sample, max_words, passes
):
    caplog.set_level(logging.INFO, "sector_uptake")
    docs = with_conflicting_columns(documents(spark, corpus())).selectExpr(
        "*", "1 as phrase", "2 as words"
    )
    result_df = find_frequent_phrases(docs.repartition(3), 4, max_words, sample)
    expected = reference_phrase_counts(corpus(), 4, max_words)
    assert {
        (lang, phrase): count for lang, phrase, _, count in result_df.collect()
    } == expected
    assert result_df.count() == len(expected)
    assert passes is None or f"after {passes} full passes" in caplog.text


def test_collocations_match_reference_with_saturated_bloom_filter_and_skewed_words(
    spark, everything_is_large, monkeypatch
):
    monkeypatch.setattr(phrases, "MAX_FILTER_CELLS", 1)
    result_df = rank_collocations(
        find_frequent_phrases(documents(spark, corpus()), 3, 4), top=60
    )
    assert collect_sorted_rows(result_df) == reference_top_phrases(
        reference_phrase_counts(corpus(), 3, 4), 60
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    freq = 3 * 10**14 + 1
    counts = {
        "": 9 * freq,
        "x": freq + 1,
        "y": 4 * freq,
        "z": freq,
        "x y": freq + 2,
        "y z": freq,
        "x y z": freq,
    }
    rows = [
        ("aa", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    result_df = rank_collocations(
        create_local_df(
            spark, rows, "lang string, phrase string, words int, count long"
        )
    )
    assert collect_sorted_rows(result_df) == [
        ("aa", 1, "x y z", freq, freq + 1, freq, 9 * freq, 999_999)
    ]


def test_long_text_is_not_truncated(spark):
    text = f"{generate_text(1, 1000)} " * 1500 + "the very end. " * 10
    counts = dict(
        collect_sorted_rows(
            find_frequent_phrases(documents(spark, [(1, text, "aa")])),
            "phrase",
            "count",
        )
    )
    assert (counts[""], counts["the very end"]) == (1_500_030, 10)


def test_empty_input_returns_no_collocations(spark):
    assert (
        collect_sorted_rows(
            rank_collocations(find_frequent_phrases(documents(spark, [])))
        )
        == []
    )
