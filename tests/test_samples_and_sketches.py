import bisect
import random
import statistics
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from sector_uptake.plans import (
    audits,
    audits_sql,
    detection,
    detection_sql,
    evaluation,
    evaluation_sql,
)
from tests.support import (
    ALFA_TRAILER,
    RULES,
    at,
    commit,
    read_report,
    rows,
    run_sql,
    write_tables,
)


def test_audit_samples_are_fixed_size_unbiased_and_independent_of_row_order(
    spark, tmp_path
):
    commits = [
        commit(f"c{index}", "o/big" if index < 800 else f"o/r{index}", "2025-02-01")
        for index in range(2400)
    ]
    # The large repository's commits are fetched five times, which must not increase their sampling probability.
    refetched = commits + [
        row[:-1] + (at(f"2025-03-0{day}"),)
        for row in commits[:800]
        for day in range(1, 5)
    ]
    random.Random(0).shuffle(refetched)
    pull_requests = [
        (
            "p1",
            "o/a",
            None,
            None,
            'A "title",\r\nbroken',
            None,
            "brio/x",
            at("2025-02-01"),
        )
    ]

    def draw_sample(run_name, commit_rows, **options):
        data_dir = write_tables(
            tmp_path / run_name,
            files=3,
            repo_commits=commit_rows,
            pull_requests=pull_requests,
            detection_rules=RULES,
        )
        return rows(
            audits.detection_audit_sample(spark, data_dir, data_dir / "out", **options)
        )

    sample = draw_sample("once", commits)
    assert draw_sample("refetched", refetched) == sample
    assert draw_sample("reseeded", commits, seed=1) != sample
    assert Counter((row[0], row[-1]) for row in set(sample)) == {
        ("alfa", 2400): 1000,
        ("brio", 1): 1,
    }
    assert abs(sum(row[2] == "o/big" for row in sample) / 1000 - 1 / 3) < 0.05
    assert read_report(tmp_path / "once/out", "audit_sample", "brio") == [
        [
            "kind",
            "nwo",
            "event_id",
            "author",
            "title",
            "body",
            "head_branch",
            "verdict",
        ],
        ["pull", "o/a", "p1", "", 'A "title",\r\nbroken', "", "brio/x", ""],
    ]
    csv_rows = read_report(tmp_path / "refetched/out", "audit_sample", "alfa")[1:]
    assert [row[5] for row in csv_rows] == [ALFA_TRAILER] * 1000


def test_sample_includes_all_rows_of_small_population(spark, awkward_dir, output_dir):
    detections = run_sql(awkward_dir, audits_sql.DETECTIONS_WITH_VERDICTS).drop(
        "verdict"
    )
    assert rows(
        audits.detection_audit_sample(spark, awkward_dir, output_dir).drop("population")
    ) == rows(detections)
    candidates = run_sql(awkward_dir, evaluation_sql.BORDERLINE_CANDIDATES)
    borderline_df = evaluation.borderline_review_sample(spark, awkward_dir, output_dir)
    assert rows(borderline_df.drop("population")) == rows(candidates)


def test_borderline_sample_is_unbiased_and_round_trips_through_csv(
    spark, input_dir, output_dir
):
    description = ' Says "hi", twice\r\nand\nends in \\'
    confidences = [0.7 + index / 30_000 for index in range(3000)]
    predictions = [
        (f"o/r{confidence}", "alfa", "54", confidence, description, ['a,"b"', None])
        for confidence in confidences
    ]
    sample_df = evaluation.borderline_review_sample(
        spark, write_tables(input_dir, predictions=predictions), output_dir
    )

    sampled_confidences = [
        confidence for (confidence,) in rows(sample_df, "confidence")
    ]
    assert (len(set(sampled_confidences)), set(rows(sample_df, "population"))) == (
        1000,
        {(3000,)},
    )
    assert (
        abs(statistics.mean(sampled_confidences) - statistics.mean(confidences)) < 0.005
    )
    csv_rows = read_report(output_dir, "borderline_sample", "alfa")[1:]
    assert [row[3:] for row in csv_rows] == [[description, '["a,\\"b\\"",null]']] * 1000


def test_approx_unique_repos_is_within_tolerance_and_stores_mergeable_sketches(
    spark, data_root, output_dir
):
    data_dir = data_root / "sf0.1"
    estimated_rows = rows(detection.approx_unique_repos(spark, data_dir, output_dir))
    exact_rows = rows(run_sql(data_dir, detection_sql.EXACT_UNIQUE_REPOS))
    assert [row[:2] for row in estimated_rows] == [row[:2] for row in exact_rows]
    for estimated_row, exact_row in zip(estimated_rows, exact_rows):
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(estimated_row[2:], exact_row[2:])
        )
    sketches_df = spark.read.parquet(str(output_dir / "repo_sketches.parquet"))
    union_estimate = sketches_df.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    ).first()[0]
    assert abs(union_estimate / max(row[3] for row in exact_rows) - 1) < 0.05


def test_approx_unique_repos_handles_edge_case_rows(spark, awkward_dir, output_dir):
    estimates_df = detection.approx_unique_repos(spark, awkward_dir, output_dir)
    assert rows(estimates_df) == rows(
        run_sql(awkward_dir, detection_sql.EXACT_UNIQUE_REPOS)
    )


def test_approx_heavy_repos_finds_all_heavy_hitters_and_excludes_infrequent_repos(
    spark, data_root, awkward_dir
):
    for data_dir in (data_root / "sf0.1", awkward_dir):
        heavy_hitters = {
            (agent, nwo): counts
            for agent, nwo, *counts in rows(
                detection.approx_heavy_repos(spark, data_dir)
            )
        }
        for agent, nwo, repo_rows, agent_rows in rows(
            run_sql(data_dir, detection_sql.EXACT_ROWS_PER_REPO)
        ):
            if (agent, nwo) in heavy_hitters:
                estimated, total = heavy_hitters.pop((agent, nwo))
                assert total == agent_rows
                assert repo_rows >= 0.005 * agent_rows >= abs(estimated - repo_rows)
            else:
                assert repo_rows < 0.01 * agent_rows
        assert not heavy_hitters


def test_approx_quantiles_are_within_rank_error_bound(spark, data_root, awkward_dir):
    valid_predictions_sql = """
        select agent, predicted_naics, confidence from predictions
        where predicted_naics is not null and not isnan(confidence)
    """
    for data_dir in (data_root / "sf0.1", awkward_dir):
        confidences_by_group = defaultdict(list)
        for agent, code, confidence in rows(run_sql(data_dir, valid_predictions_sql)):
            bisect.insort(confidences_by_group[agent, code], confidence)
        quantile_rows = rows(evaluation.approx_confidence_quantiles(spark, data_dir))
        assert [row[:3] for row in quantile_rows] == [
            (*key, len(values)) for key, values in confidences_by_group.items()
        ]
        for agent, code, size, *quantiles in quantile_rows:
            for probability, quantile in zip((0.1, 0.5, 0.9), quantiles):
                ranks = [
                    rank
                    for rank, value in enumerate(confidences_by_group[agent, code], 1)
                    if value == quantile
                ]
                assert any(
                    abs(rank - probability * size) <= 0.01 * size + 1 for rank in ranks
                )
