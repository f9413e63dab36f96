"""Tests for the operators that handle large, skewed data, checked against brute-force results."""

import random
import re
import statistics

import pytest
from pyspark.sql import functions as F

from sector_uptake.operators import components, joins, median
from sector_uptake.operators.adoptions import (
    adoption_rows,
    monthly_counts,
    join_counted_rows,
    count_by_repo,
)
from sector_uptake.operators.events import get_latest_fetches
from sector_uptake.operators.groups import top_per_group
from sector_uptake.plans import adoption, detection, usage
from sector_uptake.session import session_settings
from sector_uptake.sources.frames import create_local_df
from sector_uptake.sources.inputs import Inputs
from tests.support import RULES, at, commit, rows, write_tables

SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def get_physical_plan(spark, df):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        return df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_join_matches_unsalted_join(
    spark, everything_is_large, how, match_nulls
):
    keys = (
        ["hot"] * 20 + [None] * 9 + ["hot, unmatched"] * 9 + ["cold", "cold, unmatched"]
    )
    facts_df = create_local_df(
        spark, [(key, i % 3) for i, key in enumerate(keys)], "key string, fact int"
    )
    lookup_df = create_local_df(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("cold", 4), ("spare", 5)],
        "key string, value int",
    )
    salted_df = joins.skew_safe_join(facts_df, lookup_df, ["key"], how, match_nulls)
    assert "_slice" in get_physical_plan(spark, salted_df)
    assert rows(salted_df) == rows(
        joins.equi_join(facts_df, lookup_df, ["key"], how, match_nulls)
    )


def test_identical_hot_key_rows_are_spread_across_partitions(
    spark, everything_is_large, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 1000)
    facts_df = spark.range(90_000, numPartitions=32).select(
        F.expr("if(id % 3 = 0, -1, id) as key")
    )
    lookup_df = spark.range(-1, 90_000).toDF("key")
    with session_settings(
        spark, {**SHUFFLE_JOIN_SETTINGS, "spark.sql.shuffle.partitions": "32"}
    ):
        partition_sizes = [
            size
            for _, size in rows(
                joins.skew_safe_join(facts_df, lookup_df, ["key"])
                .groupBy(F.spark_partition_id())
                .count()
            )
        ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 9_000


def test_only_small_tables_are_broadcast(spark):
    with session_settings(spark, SHUFFLE_JOIN_SETTINGS):
        plans = [
            get_physical_plan(
                spark,
                spark.range(9).join(joins.broadcast_if_small(spark.range(size)), "id"),
            )
            for size in (9, 10**9)
        ]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]


def test_shuffle_hash_join_is_used_only_when_build_side_fits(spark):
    large_df = spark.range(10**10)
    plans = [
        get_physical_plan(
            spark,
            large_df.join(joins.hint_shuffle_hash_if_fits(spark.range(size)), "id"),
        )
        for size in (10**6, 10**10)
    ]
    assert ["ShuffledHashJoin" in plan for plan in plans] == [True, False]


@pytest.mark.parametrize(("limit", "kept"), [(2, 2), (1, 10)])
def test_prefilter_applies_only_when_keys_fit_broadcast_limit(
    spark, everything_is_large, monkeypatch, limit, kept
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    df = spark.range(10).selectExpr("nullif(id, 0) as key")
    assert (
        joins.prefilter_by_keys(
            df, df.filter("key is null or key = 1"), ["key"], match_nulls=True
        ).count()
        == kept
    )


def test_many_to_many_join_multiplies_counts_without_expanding_rows(spark):
    keys_df = spark.range(300_000).selectExpr("'alfa' as agent", "string(null) as nwo")
    first_use_df = keys_df.withColumn("first_use_date", F.lit(at("2025-01-01")))
    counts_df = monthly_counts(
        first_use_df, keys_df.withColumn("predicted_naics", F.lit("54"))
    )
    assert rows(counts_df, "repo_count") == [(300_000**2,)]


def test_counted_rows_expand_exactly_across_blocks(spark):
    first_use_df = create_local_df(
        spark,
        [("alfa", "o/a", None, 7)],
        "agent string, nwo string, first_use_date timestamp, copies bigint",
    )
    sizes = [1, 2857, 10_000]
    codes_df = create_local_df(
        spark,
        [("alfa", "o/a", size, size) for size in sizes],
        "agent string, nwo string, code int, copies bigint",
    )
    assert rows(join_counted_rows(first_use_df, codes_df).groupBy("code").count()) == [
        (size, 7 * size) for size in sizes
    ]


def test_adoption_rows_for_hot_key_are_evenly_partitioned(spark):
    first_use_df = spark.range(1).selectExpr(
        "'alfa' as agent", "'o/a' as nwo", "timestamp(null) as first_use_date"
    )
    predictions_df = spark.range(400_000).selectExpr(
        "'alfa' as agent", "'o/a' as nwo", "'54' as predicted_naics"
    )
    partition_counts_df = (
        adoption_rows(first_use_df, predictions_df)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert rows(partition_counts_df, "count") == [(100_000,)] * 4


@pytest.mark.parametrize("values_per_task", [10**6, 1])
def test_median_is_exact(spark, monkeypatch, values_per_task):
    monkeypatch.setattr(median, "MAX_VALUES_PER_TASK", values_per_task)
    rng = random.Random(1)
    groups = {
        "one": [3.0],
        "two": [1.0, 2.0],
        "halves": [0.0, 1.0] * 10_000,
        "a third equal": [0.5] * 15_000 + [rng.random() for _ in range(30_000)],
        "even": [rng.lognormvariate(0, 5) for _ in range(60_000)],
        "odd": [-float("inf"), float("inf")]
        + [rng.gauss(0, 1e-9) for _ in range(25_001)],
    }
    df = create_local_df(
        spark,
        [(name, value) for name in groups for value in groups[name]],
        "name string, value double",
    )
    assert rows(
        median.aggregate_with_median(df, ["name"], "value"),
        "name",
        "value_count",
        "median",
    ) == sorted(
        (name, len(values), statistics.median(values))
        for name, values in groups.items()
    )


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_rows_per_group(spark, limit):
    df = spark.range(4000).withColumn("kind", F.col("id") % 2)
    top_df = top_per_group(df, ["kind"], ["id"], limit)
    assert rows(top_df, "id", "rank") == [(i, i // 2 + 1) for i in range(2 * limit)]


def test_connected_components_on_long_chain_star_and_small_graphs(
    spark, everything_is_large
):
    chain = [f"chain{i:04d}" for i in range(1000)]
    star = [f"star{i}" for i in range(300)]
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, star[7]) for leaf in star],
        ("a", "b"),
        ("b", "a"),
        ("", "é"),
        ("loop", "loop"),
    ]
    components_df = components.connected_components(
        create_local_df(spark, edges, "left string, right string")
    )
    members = rows(
        components_df.groupBy("component").agg(F.sort_array(F.collect_list("node")))
    )
    assert all(component_id in nodes for component_id, nodes in members)
    assert sorted(nodes for _, nodes in members) == [
        ["", "é"],
        ["a", "b"],
        chain,
        sorted(star),
    ]


def test_fork_jobs_on_long_chain_star_and_isolated_repo(spark, input_dir):
    chain = [f"chain/{i:02d}" for i in range(40)]
    star = [f"star/{i}" for i in range(9)]
    commits = [
        commit(f"link{n}", nwo, "2025-01-01", "")
        for n in range(39)
        for nwo in chain[n : n + 2]
    ]
    commits += [
        commit(f"own {nwo}", nwo, day)
        for nwo, day in ((chain[39], "2025-02-01"), (chain[0], "2025-03-01"))
    ]
    commits += [commit("root", nwo, "2025-03-01") for nwo in star] + [
        commit("single", "un/linked", "2025-03-01")
    ]
    write_tables(input_dir, repo_commits=commits, detection_rules=RULES)
    expected_families = [
        (nwo, group[0], len(group))
        for group in (chain, star, ["un/linked"])
        for nwo in group
    ]
    assert rows(usage.fork_families(spark, input_dir)) == expected_families
    assert rows(usage.fork_adjusted_adoption(spark, input_dir).drop("agent")) == [
        ("2025-02", 1, 1),
        ("2025-03", 11, 2),
    ]


def test_adoption_join_shuffles_each_side_once(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    with session_settings(spark, SHUFFLE_JOIN_SETTINGS):
        plan = (
            count_by_repo(inputs.first_use, inputs.predictions)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert plan.count("Exchange") == 2


def test_get_latest_fetches_uses_one_scan_per_table_and_one_shuffle(spark, awkward_dir):
    with session_settings(spark, SHUFFLE_JOIN_SETTINGS):
        plan = (
            get_latest_fetches(Inputs(spark, awkward_dir).events)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 1)


def test_scans_prune_unused_columns(spark, awkward_dir):
    def get_scanned_columns(job):
        read_schemas = re.findall(
            r"ReadSchema: struct<(.*)>",
            get_physical_plan(spark, job(spark, awkward_dir)),
        )
        return set(re.findall(r"(\w+):", " ".join(read_schemas)))

    assert get_scanned_columns(adoption.cumulative_by_industry) == {
        "agent",
        "nwo",
        "first_use_date",
        "predicted_naics",
    }
    assert not {"readme", "event_id", "ts"} & get_scanned_columns(
        detection.adopting_repos
    )


def test_period_filter_is_pushed_down_and_message_is_lowercased_once(
    spark, awkward_dir
):
    plan = get_physical_plan(spark, usage.retention_cohorts(spark, awkward_dir))
    assert (
        len(
            re.findall(r"PushedFilters: .*GreaterThanOrEqual\(ts,.*LessThan\(ts,", plan)
        )
        == 2
    )
    assert plan.count("lower(message") == 1
