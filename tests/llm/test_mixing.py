import math
from collections import Counter
from fractions import Fraction

import pytest

from sector_uptake.llm.mixing import apply_mix, plan_mix
from sector_uptake.session import session_settings
from tests.llm.corpus import documents, collect_sorted_rows, with_conflicting_columns


def create_sized_documents(spark, sizes_by_source):
    """Create documents from a mapping of source to per-document word counts."""
    rows = [
        ("w " * size, None, source)
        for source, doc_sizes in sizes_by_source.items()
        for size in doc_sizes
    ]
    return documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    # Of 1,500 words, Z's 577 are capped at 20. The null source rises to 925, capped at 640, leaving 840 to split 2:1.
    docs_df = create_sized_documents(
        spark, {"Z": [10], "a": [300], "é": [370], None: [320]}
    )
    targets = dict(
        collect_sorted_rows(
            plan_mix(docs_df, (5, 2, 1), budget=1.5), "source", "target"
        )
    )
    assert targets == pytest.approx({"Z": 20, "a": 560, "é": 280, None: 640})


def test_copy_counts_round_sampling_rate_and_meet_source_targets(spark):
    sizes_by_source = {
        "hot": [1 + n % 97 for n in range(1500)],
        "b": [1 + n % 13 for n in range(2000)],
        "ties": [5] * 900,
    }
    docs_df = create_sized_documents(spark, sizes_by_source)
    weights = {"hot": 10, "b": 5, "ties": 0.7}
    plan_rows = collect_sorted_rows(
        plan_mix(docs_df, weights, budget=0.8, max_copies=3)
    )
    for source, doc_sizes in sizes_by_source.items():
        target = 0.8 * sum(map(sum, sizes_by_source.values())) * weights[source] / 15.7
        source_rows, rate = [
            row for row in plan_rows if row[1] == source
        ], target / sum(doc_sizes)
        assert source_rows[0][3:5] == (sum(doc_sizes), pytest.approx(target))
        assert {row[5] for row in source_rows} == {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row[5] for row in source_rows) - rate * len(doc_sizes)) < 1
        assert abs(sum(row[2] * row[5] for row in source_rows) - target) <= max(
            doc_sizes
        )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        assert (
            collect_sorted_rows(
                plan_mix(docs_df.repartition(5), weights, budget=0.8, max_copies=3)
            )
            == plan_rows
        )
    assert (
        collect_sorted_rows(
            plan_mix(docs_df, weights, budget=0.8, max_copies=3, seed=1)
        )
        != plan_rows
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, "a b", None, "s")] * 2 + [
        (2, None, None, "s"),
        (3, " \t\x0b", None, "s"),
        (None, "a\xa0b", None, None),
    ]
    rows += [
        (4, "w " * 300_000, None, None),
        (5, "", None, "wordless"),
        (6, "a", None, "unnamed"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    plan_df = plan_mix(docs_df, {"s": 1, None: 1, "wordless": 1}, budget=5)
    assert collect_sorted_rows(plan_df, "doc_id", "size", "copies") == [
        (None, 1, 2),
        (1, 4, 2),
        (2, 0, 0),
        (3, 0, 0),
        (4, 300_000, 2),
        (5, 0, 0),
        (6, 1, 0),
    ]
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {None: 2, 1: 4, 4: 2}


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert collect_sorted_rows(apply_mix(empty_df, plan_mix(empty_df, (1,)))) == []


def test_copy_counts_match_reference_systematic_sampler(spark):
    sizes_by_source = {
        "hot": [n % 31 for n in range(700)],
        None: [3] * 50,
        "long": [5000, 1, 1, 40],
    }
    plan_df = plan_mix(
        create_sized_documents(spark, sizes_by_source), (5, 2, 1), budget=1.2, seed=7
    )
    offsets = dict(
        collect_sorted_rows(
            plan_df.selectExpr(
                "source", "pmod(xxhash64(7, source), 1 << 24)"
            ).distinct()
        )
    )
    running_totals = {
        source: Fraction(offset, 2**24) for source, offset in offsets.items()
    }
    for size, _, source, source_size, target, copies in collect_sorted_rows(
        plan_df, "size", *plan_df.drop("size").columns
    ):
        previous_total = running_totals[source]
        running_totals[source] += Fraction(
            round(target / source_size * 2**24), 2**24
        ) * (size > 0)
        assert copies == math.floor(running_totals[source]) - math.floor(previous_total)
