import numpy as np
import pytest
from pyspark.errors import PythonException

from sector_uptake.llm import top_k
from sector_uptake.llm.top_k import TopKSearch, Vectors, quantize, top_k_inner_products
from sector_uptake.sources.frames import create_local_df
from tests.llm.corpus import collect_sorted_rows, with_conflicting_columns


def table(spark, rows):
    return create_local_df(spark, rows, "vec_id long, vector array<long>")


def reference_top_k(queries, items, k):
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, item)), vec_id)
            for vec_id, item in items
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(results)


def generate_clustered_vectors(count, dim, norm_sigma, seed):
    """Generate integer vectors clustered by direction, with ``norm_sigma`` controlling the spread of their norms."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(40, dim))[rng.integers(40, size=count)] + rng.normal(
        0, 0.1, (count, dim)
    )
    return list(
        enumerate(
            (vectors * rng.lognormal(3, norm_sigma, (count, 1))).astype(int).tolist()
        )
    )


@pytest.mark.parametrize("spread", [0.01, 1.0])
def test_multi_round_search_matches_brute_force(spark, spread):
    items = generate_clustered_vectors(1000, 8, spread, seed=1) + [
        (2000 + i, [30] * 8) for i in range(500)
    ]
    queries = [*items[::20], (-1, [0] * 8)]
    result_df = top_k_inner_products(
        table(spark, queries), table(spark, items), k=4, block_components=8 * 50
    )
    assert collect_sorted_rows(result_df) == reference_top_k(queries, items, 4)


def test_norm_and_coordinate_pruning_are_both_used_and_results_are_exact(monkeypatch):
    items = generate_clustered_vectors(5000, 16, 0.01, seed=2)
    query_counts = {"_by_length": 0, "_by_coordinates": 0}
    for name in query_counts:

        def count_and_prune(
            self, query_indices, *args, name=name, prune=getattr(TopKSearch, name)
        ):
            query_counts[name] += len(query_indices)
            return prune(self, query_indices, *args)

        monkeypatch.setattr(TopKSearch, name, count_and_prune)
    values = np.array([vector for _, vector in items])
    vectors = Vectors(np.arange(len(values)), values, np.linalg.norm(values, axis=1))
    search = TopKSearch(vectors.take(np.arange(100)), np.full(100, -(2**63)), 3)
    search.scan(vectors)
    expected = [
        (query_id, item_id, score)
        for query_id, _, item_id, score in reference_top_k(items[:100], items, 3)
    ]
    assert [tuple(row.values()) for row in search.best().to_pylist()] == expected
    assert min(query_counts.values()) > 0 and sum(query_counts.values()) < 100 * 5


def test_handles_edge_case_vectors_and_empty_input(spark):
    nan, infinity = float("nan"), float("inf")
    valid_rows = [
        (1, [1.0, -0.3]),
        (1, [1.0, -0.3]),
        (2, [0.5]),
        (3, []),
        (4, [-1.0, 0.0]),
        (5, [0.5, 0.0]),
    ]
    invalid_rows = [
        (6, None),
        (7, [None, 1.0]),
        (8, [nan, 1.0]),
        (9, [-infinity, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = create_local_df(
        spark, valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    vectors_df = with_conflicting_columns(
        vectors_df.select("vec_id", quantize("embedding", 4).alias("vector"))
    )
    result_df = top_k_inner_products(
        vectors_df.filter("vec_id in (1, 7)"), vectors_df, k=5
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 2, 8),
        (1, 2, 5, 8),
        (1, 3, 3, 0),
        (1, 4, 4, -16),
    ]
    assert (
        collect_sorted_rows(top_k_inner_products(vectors_df, table(spark, []), k=5))
        == []
    )
    assert (
        collect_sorted_rows(
            top_k_inner_products(table(spark, []), table(spark, []), k=5)
        )
        == []
    )


def test_inner_products_beyond_double_precision_are_exact(spark):
    items = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3])]
    assert collect_sorted_rows(
        top_k_inner_products(table(spark, items), table(spark, items), k=1)
    ) == reference_top_k(items, items, 1)


def test_items_are_shuffled_once_across_search_rounds(spark, monkeypatch):
    def record_plan_and_materialize(df, materialize=top_k.materialize_step):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    plans = []
    items = generate_clustered_vectors(300, 8, 0.3, seed=3)
    monkeypatch.setattr(top_k, "materialize_step", record_plan_and_materialize)
    result_df = top_k_inner_products(
        table(spark, items[:30]), table(spark, items), k=3, block_components=8 * 10
    )
    assert collect_sorted_rows(result_df) == reference_top_k(items[:30], items, 3)
    _, item_storage_plan, *round_plans = plans
    assert item_storage_plan.count("Exchange") == 1 and len(round_plans) >= 3
    assert not any(
        "Exchange" in plan.partition("MapInArrow")[2] for plan in round_plans
    )


def test_duplicate_ids_keep_lexicographically_largest_vector(spark):
    items_df = table(spark, [(1, [1, 9]), (1, [2, 0]), (2, [1, 1])])
    assert collect_sorted_rows(top_k_inner_products(items_df, items_df, k=2)) == [
        (1, 1, 2, 2),
        (2, 1, 1, 2),
    ]


def test_potential_inner_product_overflow_raises_error(spark):
    items_df = table(spark, [(1, [2**32]), (2, [2**32])])
    with pytest.raises(PythonException, match="too long for their products"):
        top_k_inner_products(items_df, items_df, k=1).collect()
