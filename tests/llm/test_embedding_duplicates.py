import numpy as np
import pytest

from sector_uptake.llm import band_links
from sector_uptake.llm.band_links import BandIndex
from sector_uptake.llm.binary_codes import (
    RandomRotation,
    nearest_cells,
    normalize_rows,
    cell_probe_mask,
)
from sector_uptake.llm.embedding_duplicates import CellIndex, group_embeddings
from sector_uptake.llm.sign_bands import SIGN_WORDS, SIGN_BITS, SignBands
from sector_uptake.sources.frames import create_local_df
from tests.llm.corpus import (
    collect_sorted_rows,
    reference_connected_components,
    with_conflicting_columns,
)


def table(spark, rows):
    return create_local_df(spark, rows, "vec_id long, embedding array<double>")


def generate_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, generate a random unit vector with exactly the given cosine similarity."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def reference_duplicate_groups(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    groups = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, adjacency[i].sum() - 1, groups[i], groups[i] == i)
        for i in range(len(unit_vectors))
    ]


def test_cosine_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(0)
    stored = np.eye(1, 48, dtype=np.float32)
    query = generate_vectors_at_cosine(stored.astype(float), 0.9, rng)
    errors, margins = [], []
    for seed in range(1000):
        rotation = RandomRotation.random(48, seed)
        codes, factors = rotation.encode(stored)
        errors.append(
            rotation.estimates(codes, factors, rotation.rotate(query)).item() - 0.9
        )
        margins.append(rotation.margins(factors, 0.9, deviations=1).item())
    assert abs(np.mean(errors)) < 0.004
    assert 0.9 < np.std(np.divide(errors, margins)) < 1.1


@pytest.mark.parametrize(
    "index", [CellIndex(cell_rows=40, probes=100), BandIndex(bucket_rows=40)]
)
def test_chains_duplicates_and_near_misses_match_brute_force(spark, index):
    rng = np.random.default_rng(1)
    base_vectors = normalize_rows(rng.normal(size=(300, 32))).astype(float)
    chain = generate_vectors_at_cosine(base_vectors[:60], 0.9001, rng)
    cluster = generate_vectors_at_cosine(
        np.repeat(base_vectors[100:101], 250, axis=0), 0.95, rng
    )
    below_threshold = generate_vectors_at_cosine(base_vectors[200:260], 0.8999, rng)
    vectors = np.vstack(
        [
            base_vectors,
            chain * 7,
            generate_vectors_at_cosine(chain, 0.91, rng),
            cluster,
            below_threshold,
            cluster[:1].repeat(80, 0),
        ]
    )
    groups_df = group_embeddings(table(spark, enumerate(vectors.tolist())), index=index)
    assert collect_sorted_rows(groups_df) == reference_duplicate_groups(vectors)


def test_recall_at_the_threshold_with_many_cells(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.normal(size=(2000, 64))).astype(float)
    vectors = np.vstack(
        [base_vectors, generate_vectors_at_cosine(base_vectors, 0.9001, rng)]
    )
    index = CellIndex(cell_rows=16, sample_components=64 * 500)
    actual = collect_sorted_rows(
        group_embeddings(table(spark, enumerate(vectors.tolist())), index=index)
    )
    assert [row[1] for row in actual[:2000]] == [row[1] for row in actual[2000:]]
    assert all(
        row == (row[0], 1, row[0] % 2000, row[0] < 2000)
        or row == (row[0], 0, row[0], True)
        for row in actual
    )
    assert np.mean([row[1] for row in actual]) > 0.99


@pytest.mark.parametrize(
    "index", [CellIndex(cell_rows=16), BandIndex(), BandIndex(bucket_rows=12)]
)
def test_dense_cluster_spanning_cells_or_blocks_retains_all_edges(spark, index):
    rng = np.random.default_rng(3)
    base_vectors = normalize_rows(rng.normal(size=(400, 64))).astype(float)
    cluster = generate_vectors_at_cosine(
        np.repeat(base_vectors[:1], 800, axis=0), 0.955, rng
    )
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            generate_vectors_at_cosine(base_vectors, 0.9001, rng),
            cluster[:20],
        ]
    )
    groups_df = group_embeddings(table(spark, enumerate(vectors.tolist())), index=index)
    assert collect_sorted_rows(groups_df) == reference_duplicate_groups(vectors)


@pytest.mark.parametrize("width", [2, 8, 64])
def test_probe_mask_covers_similar_pairs_in_at_least_one_direction_without_full_scan(
    width,
):
    rng = np.random.default_rng(4)
    centroids, vectors = (
        normalize_rows(rng.normal(size=(count, width))) for count in (300, 5000)
    )
    sides = vectors, normalize_rows(
        generate_vectors_at_cosine(vectors.astype(float), 0.9, rng)
    )
    assignments = [nearest_cells(side, centroids, 1)[:, 0] for side in sides]
    left_mask, right_mask = (
        cell_probe_mask(side, centroids[cell_ids], centroids, 0.9)
        for side, cell_ids in zip(sides, assignments)
    )
    rows = np.arange(len(vectors))
    assert (left_mask[rows, assignments[1]] | right_mask[rows, assignments[0]]).all()
    assert left_mask[rows, assignments[0]].all() and left_mask.mean() < 0.5


@pytest.mark.parametrize("width", [64, 768])
def test_lsh_finds_pairs_at_similarity_threshold(spark, width):
    rng = np.random.default_rng(5)
    base_vectors = normalize_rows(rng.normal(size=(1000, width))).astype(float)
    vectors = np.vstack(
        [
            base_vectors,
            generate_vectors_at_cosine(base_vectors[:800], 0.9001, rng),
            generate_vectors_at_cosine(base_vectors[800:], 0.8999, rng),
        ]
    )
    assert collect_sorted_rows(
        group_embeddings(table(spark, enumerate(vectors.tolist())))
    ) == reference_duplicate_groups(vectors)


@pytest.mark.parametrize("width", [8, 64, 768])
@pytest.mark.parametrize("bits", [8, 14])
def test_lsh_false_negatives_stay_within_miss_rate(width, bits):
    rng = np.random.default_rng(6)
    vectors = normalize_rows(rng.normal(size=(10_000, width)))
    neighbors = normalize_rows(
        generate_vectors_at_cosine(vectors.astype(float), 0.9, rng)
    )
    rotation = RandomRotation.random(width, 0, SIGN_BITS)
    bands = SignBands.plan(0.9, bits, miss_rate=0.02, seed=0)
    left, right = (rotation.encode(side)[0] for side in (vectors, neighbors))
    within_hamming_radius = (
        np.bitwise_count((left ^ right)[:, :SIGN_WORDS].view(np.uint64)).sum(axis=1)
        <= bands.reach
    )
    is_candidate = within_hamming_radius & (
        bands.buckets(left) == bands.buckets(right)
    ).any(axis=1)
    assert 0.98 <= is_candidate.mean() < 0.999


def test_code_replication_is_constant_up_to_a_million_vectors_then_grows_slower_than_sqrt():
    bands_50k, bands_1m, bands_100m = (
        len(BandIndex().layout(count, 0.9)[0].places)
        for count in (50_000, 1_000_000, 100_000_000)
    )
    assert bands_50k == bands_1m < 64 and bands_100m < np.sqrt(100) * bands_1m


def test_shuffles_only_candidate_vectors_and_isolated_pairs_only_once(
    spark, monkeypatch
):
    row_counts = []
    compare_among = band_links.compare_among

    def compare_spy(rows, *args):
        row_counts.append(rows.count())
        return compare_among(rows, *args)

    monkeypatch.setattr(band_links, "compare_among", compare_spy)
    rng = np.random.default_rng(7)
    base_vectors = normalize_rows(rng.normal(size=(900, 256))).astype(float)
    group_embeddings(
        table(
            spark,
            enumerate(
                np.vstack(
                    [
                        base_vectors,
                        generate_vectors_at_cosine(base_vectors[:100], 0.99, rng),
                    ]
                ).tolist()
            ),
        )
    )
    assert row_counts == [1000 * len(BandIndex().layout(1000, 0.9)[0].places), 200]


def test_confidence_bounds_select_candidates_for_exact_comparison(spark):
    rng = np.random.default_rng(8)
    base_vectors = normalize_rows(rng.normal(size=(300, 64))).astype(float)
    vectors_df = table(
        spark,
        enumerate(
            np.vstack(
                [base_vectors, generate_vectors_at_cosine(base_vectors, 0.9001, rng)]
            ).tolist()
        ),
    )
    # Without a margin, an unbiased estimate falls below the threshold half of the time.
    assert (
        0.4
        < np.mean(
            [
                row[1]
                for row in collect_sorted_rows(
                    group_embeddings(vectors_df, index=BandIndex(deviations=0))
                )
            ]
        )
        < 0.6
    )


def test_band_index_rejects_unsupported_settings():
    with pytest.raises(ValueError, match="miss rate"):
        BandIndex(miss_rate=0)
    with pytest.raises(ValueError, match="bands"):
        BandIndex().layout(10**9, 0.2)


@pytest.mark.parametrize("index", [BandIndex(), CellIndex()])
def test_handles_edge_case_rows(spark, index):
    nan, infinity = float("nan"), float("inf")
    similar_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e299]),
        (3, [1e-300]),
    ]
    unmatched_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [nan, 0.0],
        [infinity, 0.0],
        [-1.0, 0.0],
    ]
    rows = [*similar_rows, (None, [1.0, 0.0]), *enumerate(unmatched_vectors, 4)]
    expected = [
        (None, 0, None, True),
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (3, 3, 1, False),
    ]
    groups_df = group_embeddings(
        with_conflicting_columns(table(spark, rows)), index=index
    )
    assert collect_sorted_rows(groups_df) == expected + [
        (vec_id, 0, vec_id, True) for vec_id in range(4, 12)
    ]
    assert collect_sorted_rows(group_embeddings(table(spark, []), index=index)) == []
