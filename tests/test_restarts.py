"""Tests for idempotency, failure recovery and incremental processing of stored tables and the full study run."""

import logging
from unittest.mock import Mock

import pytest

from sector_uptake.operators import adoptions
from sector_uptake.plans import (
    maintenance,
    maintenance_sql,
    study,
    study_sql,
    terms_sql,
)
from sector_uptake.sources import files, schemas
from sector_uptake.sources.inputs import Inputs
from sector_uptake.sources.outputs import Outputs
from sector_uptake.sources.unread import IncrementalFileTracker
from tests.support import (
    RULES,
    Stopped,
    assert_same_rows,
    at,
    commit,
    partitions,
    rows,
    run_sql,
    inject_failure,
    write_tables,
)


def run_until_stopped(job, spark, input_dir, output_dir, *marker_parts):
    """Run a job and inject a failure just before it creates a marker whose path contains all of `marker_parts`."""
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        inject_failure(
            patch,
            files,
            "create_marker",
            lambda _, path: all(part in path for part in marker_parts),
        )
        job(spark, input_dir, output_dir)


def test_merge_is_atomic_and_idempotent(spark, awkward_dir, output_dir):
    def read_stored_rows():
        return rows(maintenance.MERGED_FIRST_USE.open(spark, output_dir).read())

    run_until_stopped(
        maintenance.merge_first_use, spark, awkward_dir, output_dir, "_merge-"
    )
    pre_merge_sql = "select agent, nwo, min(first_use_date) from first_use where nwo is not null group by all"
    assert read_stored_rows() == rows(run_sql(awkward_dir, pre_merge_sql))

    merged_df = maintenance.merge_first_use(spark, awkward_dir, output_dir)
    assert_same_rows(merged_df, run_sql(awkward_dir, maintenance_sql.MERGE_FIRST_USE))
    assert read_stored_rows() == rows(merged_df.drop("action"))

    assert set(
        rows(maintenance.merge_first_use(spark, awkward_dir, output_dir), "action")
    ) == {("kept",)}
    assert read_stored_rows() == rows(merged_df.drop("action"))


def test_snapshot_upsert_is_resumable_idempotent_and_versioned(
    spark, awkward_dir, output_dir
):
    def open_store():
        return maintenance.CURRENT_REPOS.open(spark, output_dir)

    run_until_stopped(
        maintenance.repo_snapshot_upsert, spark, awkward_dir, output_dir, "_2025-03"
    )
    assert open_store().batches == ["2024-12", "2025-01", "2025-02"]
    for _ in range(2):
        result_df = maintenance.repo_snapshot_upsert(spark, awkward_dir, output_dir)
        assert_same_rows(
            result_df, run_sql(awkward_dir, maintenance_sql.REPO_SNAPSHOT_UPSERT)
        )
    assert len(open_store().batches) == 8
    march_snapshot_sql = """
        select *, min(collected_at) over (partition by nwo) from repos where collected_at < '2025-04-01'
        qualify row_number() over (partition by nwo order by collected_at desc) = 1
    """
    assert_same_rows(
        open_store().read_through("2025-03"), run_sql(awkward_dir, march_snapshot_sql)
    )


def test_late_arriving_crawl_does_not_overwrite_newer_snapshot(
    spark, input_dir, output_dir
):
    for crawl in (
        {"stars": None, "collected_at": at("2025-05-01")},
        {"stars": 3, "collected_at": at("2025-02-01")},
    ):
        result_df = maintenance.repo_snapshot_upsert(
            spark, write_tables(input_dir, repos=[{"nwo": "o/a", **crawl}]), output_dir
        )
    assert rows(result_df, "stars", "collected_at", "first_seen") == [
        (None, at("2025-05-01"), at("2025-02-01"))
    ]


def test_partially_loaded_month_accepts_later_rows(spark, input_dir, output_dir):
    write_tables(input_dir, pull_requests=[], detection_rules=RULES)
    for day, nwo, ts in (
        ("10", "o/a", "2025-05-09"),
        ("20", "o/b", "2025-05-19"),
        ("30", "o/a", "2025-01-05"),
    ):
        crawl = {"nwo": nwo, "stars": int(day), "collected_at": at(f"2025-05-{day}")}
        write_tables(
            input_dir,
            repos=[crawl],
            repo_commits=[commit(day, nwo, ts, collected=f"2025-05-{day}")],
        )
        current_repos_df = maintenance.repo_snapshot_upsert(
            spark, input_dir, output_dir
        )
        refresh_log_df = maintenance.incremental_first_use_refresh(
            spark, input_dir, output_dir
        )
    assert rows(current_repos_df, "nwo", "stars") == [("o/a", 30), ("o/b", 20)]
    assert rows(refresh_log_df) == rows(
        maintenance.incremental_first_use_refresh(spark, input_dir)
    )
    assert rows(refresh_log_df) == [("alfa", "2025-05", 2, 0, 0, 2)]
    counts_store = maintenance.REFRESHED_COUNTS.open(spark, output_dir)
    assert rows(counts_store.read()) == [("alfa", "2025-01", 1), ("alfa", "2025-05", 1)]


def test_refresh_after_late_file_for_past_month_matches_full_recompute(
    spark, input_dir, output_dir, tmp_path
):
    def write_crawl(nwo, ts, collected_at):
        repo = {
            "nwo": nwo,
            "stars": int(collected_at[5:7]),
            "collected_at": at(collected_at),
        }
        write_tables(
            input_dir,
            repos=[repo],
            repo_commits=[commit(collected_at, nwo, ts, collected=collected_at)],
        )

    def run_jobs(target_dir):
        result_dfs = [job(spark, input_dir, target_dir) for job in jobs]
        may_snapshot_df = maintenance.CURRENT_REPOS.open(
            spark, target_dir
        ).read_through("2025-05")
        return [
            rows(df)
            for df in (
                *result_dfs,
                may_snapshot_df,
                *(table.open(spark, target_dir).read() for table in tables),
            )
        ]

    jobs = maintenance.incremental_first_use_refresh, maintenance.repo_snapshot_upsert
    tables = maintenance.REFRESHED_FIRST_USE, maintenance.REFRESHED_COUNTS
    write_tables(input_dir, pull_requests=[], detection_rules=RULES)
    write_crawl("o/a", "2025-05-01", "2025-05-10")
    write_crawl("o/b", "2025-04-01", "2025-06-10")
    write_crawl("o/c", "2025-06-01", "2025-06-10")
    run_jobs(output_dir)
    for nwo in ("o/b", "o/c", "o/d"):
        write_crawl(nwo, "2025-05-20", "2025-05-31T23:59")
    run_until_stopped(jobs[0], spark, input_dir, output_dir, "refreshed_monthly_counts")

    incremental_results = run_jobs(output_dir)
    assert incremental_results == run_jobs(tmp_path / "fresh")
    assert incremental_results[0] == [
        ("alfa", "2025-05", 4, 0, 0, 4),
        ("alfa", "2025-06", 0, 1, 1, 4),
    ]
    assert incremental_results[-1] == [("alfa", "2025-04", 1), ("alfa", "2025-05", 3)]


def test_file_tracker_reads_only_unread_files(spark, input_dir, output_dir):
    def consume_unread(through=None):
        tracker = IncrementalFileTracker(
            Inputs(spark, input_dir), Outputs(spark, output_dir), "job", through
        )
        repo_names = [nwo for (nwo,) in rows(tracker.rows(schemas.REPOS), "nwo")]
        tracker.mark_as_read()
        return repo_names

    crawls = [
        {"nwo": f"o/{month}", "collected_at": at(f"2025-0{month}-01")}
        for month in (1, 2, 3)
    ]
    write_tables(input_dir, repos=crawls[1:])
    assert [
        consume_unread("2025-02"),
        consume_unread("2025-02"),
        consume_unread(),
        consume_unread(),
    ] == [["o/2"], [], ["o/2", "o/3"], []]
    write_tables(input_dir, repos=crawls[:1])
    assert consume_unread() == ["o/1"]


def test_incremental_refresh_with_restarts_matches_full_recompute(
    spark, awkward_dir, output_dir
):
    refresh = maintenance.incremental_first_use_refresh
    for month in ("2025-01", "2025-02"):
        assert max(
            rows(refresh(spark, awkward_dir, output_dir, through=month), "batch")
        ) == (month,)
    run_until_stopped(
        refresh, spark, awkward_dir, output_dir, "refresh_offers", "_2025-04"
    )
    run_until_stopped(
        refresh, spark, awkward_dir, output_dir, "refreshed_first_use", "_2025-10"
    )
    refresh_log_df = refresh(spark, awkward_dir, output_dir)

    assert_same_rows(
        refresh_log_df,
        run_sql(awkward_dir, maintenance_sql.INCREMENTAL_FIRST_USE_REFRESH),
    )
    assert (
        sum(changed_count for (changed_count,) in rows(refresh_log_df, "changed_month"))
        > 0
    )
    recompute_sql = f"""
        with {terms_sql.MATCHES}
        select agent, nwo, min(ts) as ts from matches where sets_first_use and ts is not null group by all
    """
    assert_same_rows(
        maintenance.REFRESHED_FIRST_USE.open(spark, output_dir).read(),
        run_sql(awkward_dir, recompute_sql),
    )
    monthly_counts_sql = f"select agent, strftime(ts, '%Y-%m'), count(*) from ({recompute_sql}) group by all"
    assert_same_rows(
        maintenance.REFRESHED_COUNTS.open(spark, output_dir).read(),
        run_sql(awkward_dir, monthly_counts_sql),
    )


def test_study_resumes_from_first_incomplete_stage(
    spark, awkward_dir, output_dir, caplog, monkeypatch
):
    run_until_stopped(
        study.full_study_run, spark, awkward_dir, output_dir, "/predictions"
    )
    caplog.set_level(logging.INFO, "sector_uptake")
    caplog.clear()
    join_spy = Mock(wraps=adoptions._counted_pairs)
    monkeypatch.setattr(adoptions, "_counted_pairs", join_spy)

    assert_same_rows(
        study.full_study_run(spark, awkward_dir, output_dir),
        run_sql(awkward_dir, study_sql.FULL_STUDY_RUN),
    )

    skipped_stages = [
        record.args[0] for record in caplog.records if "already finished" in record.msg
    ]
    assert skipped_stages == ["detections", "first_use"]
    assert join_spy.call_count == 1
    assert partitions(output_dir) == ["2026-05-23"]
    assert {
        path.name for path in (output_dir / "snapshot=2026-05-23").glob("[a-z]*")
    } == {
        "detections.parquet",
        "first_use.parquet",
        "predictions.parquet",
        "series.parquet",
        "overview.csv",
        "industry_breakdown",
        "monthly_adoption",
        "confidence_stats",
        "charts.parquet",
        "web",
    }
