from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sector_uptake.llm import near_duplicates
from sector_uptake.llm.arrays import random_bits
from sector_uptake.llm.grouping import union_find
from sector_uptake.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
)
from sector_uptake.llm.shingles import ShingleSets
from tests.llm.corpus import (
    documents,
    mutate_text,
    generate_text,
    collect_sorted_rows,
    get_shingles,
    reference_connected_components,
    with_conflicting_columns,
)


def brute_force(rows, width):
    shingle_sets = {doc_id: get_shingles(text, width) for doc_id, text in rows}
    pairs = combinations(shingle_sets.items(), 2)
    groups = reference_connected_components(
        shingle_sets,
        [(i, j) for (i, a), (j, b) in pairs if a and 5 * len(a & b) >= 4 * len(a | b)],
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), groups[doc_id], groups[doc_id] == doc_id)
        for doc_id in sorted(shingle_sets)
    ]


def reference_signature(elements, num_slots):
    signature = [2**63 - 1] * num_slots
    for element in elements:
        permutation = list(range(num_slots))
        for rank in range(num_slots):
            fraction, swap_bits = divmod(
                int(random_bits(np.array([element]), rank)[0]), 2**24
            )
            swap_index = rank + swap_bits * (num_slots - rank) // 2**24
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank * 2**40 + fraction
            )
    return signature


def test_early_stopping_preserves_signatures():
    shingle_sets = ShingleSets.of(
        pa.array(
            [
                generate_text(seed, num_words)
                for seed, num_words in enumerate([1, 300, 0, 5, 12, 60])
            ]
        ),
        2,
    )
    hashes_per_doc = np.split(shingle_sets.hashes, np.cumsum(shingle_sets.sizes)[:-1])
    assert shingle_sets.signatures(20).tolist() == [
        reference_signature(hashes, 20) for hashes in hashes_per_doc
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_independent_hashes():
    texts = [
        " ".join(f"{pair}-{n}" for n in range(start, start + 30))
        for pair in range(500)
        for start in (0, 10)
    ]
    signatures = ShingleSets.of(pa.array(texts), 1).signatures(128)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 128


def test_union_find_matches_flood_fill():
    rng = np.random.default_rng(0)
    ids = rng.permutation(2000) - 1000
    edges = rng.integers(2000, size=(2, 1200))
    expected = reference_connected_components(ids.tolist(), ids[edges].T.tolist())
    assert union_find(ids, *edges).tolist() == [expected[node] for node in ids]


@pytest.mark.parametrize("block_bytes", [2**21, 30_000])
def test_groups_match_brute_force(spark, block_bytes, request):
    if block_bytes < 2**21:
        request.getfixturevalue("everything_is_large")
    original = generate_text(1, 150)
    prefix = generate_text(2, 80)
    chain = [generate_text(3, 200)]
    for step in range(30):
        chain.append(mutate_text(chain[-1], 4, step))
    variants = [mutate_text(original, 1 + seed % 5, seed) for seed in range(150)]
    shared_prefix_texts = [
        f"{prefix} {generate_text(100 + seed, 5 + seed)}" for seed in range(40)
    ]
    texts = [
        *variants,
        *chain,
        *shared_prefix_texts,
        *[generate_text(4, 50)] * 120,
        *(generate_text(200 + seed, seed) for seed in range(60)),
    ]
    rows = list(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))
    groups_df = group_near_duplicates(
        documents(spark, rows), width=4, block_bytes=block_bytes
    )
    assert collect_sorted_rows(groups_df) == brute_force(rows, 4)


def test_pages_sharing_a_template_avoid_pairwise_comparison(spark, monkeypatch):
    pages = [
        f"{generate_text(0, 75)} {generate_text(seed, 25)}" for seed in range(1, 1000)
    ]
    rows = list(enumerate([*pages, mutate_text(pages[-1], 1, 0)]))
    bucket_sizes = []

    def compare_spy(left, *args, compare=near_duplicates.compare_in_tiles):
        bucket_sizes.extend(size for _, size in left.groupBy("key").count().collect())
        return compare(left, *args)

    monkeypatch.setattr(near_duplicates, "compare_in_tiles", compare_spy)
    assert collect_sorted_rows(
        group_near_duplicates(documents(spark, rows), width=4)
    ) == brute_force(rows, 4)
    assert max(bucket_sizes) < near_duplicates.CROWD


def test_handles_edge_case_texts(spark):
    long_text = generate_text(0, 200_000)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "Two  WORDS",
        "two\x0bwords\r\n",
        "two\xa0words",
        "Éa",
        "éa",
    ]
    texts += ["a b c", "a b c d"]
    texts += [
        "1 2 3 4 5 6 7 8",
        "1 2 3 4 5 6 7",
        "x " * 9,
        "x " * 4,
        long_text,
        f"{long_text} end",
        long_text[: len(long_text) // 2],
    ]
    rows = list(enumerate(texts))
    actual = collect_sorted_rows(
        group_near_duplicates(with_conflicting_columns(documents(spark, rows)), width=4)
    )
    assert actual == brute_force(rows, 4)
    assert [doc_id for doc_id, _, _, is_canonical in actual if not is_canonical] == [
        5,
        12,
        14,
        16,
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, mutate_text(text_a, 1, 0)),
        (3, text_b),
        (None, text_b),
        (4, None),
        (5, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows).select("source", "text", "doc_id")
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, text_b),
        (1, text_a),
        (3, text_b),
        (4, None),
        (5, None),
    ]


def test_handles_empty_input(spark):
    assert collect_sorted_rows(drop_near_duplicates(documents(spark, []))) == []
