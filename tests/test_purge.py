"""Tests for purging private repositories from the store: deleted rows, retained rows and failure recovery."""

import pyarrow.parquet as pq
import pytest

from sector_uptake.operators import purging
from sector_uptake.plans import privacy, publishing
from sector_uptake.sources import files
from sector_uptake.sources.inputs import Inputs
from tests.support import (
    SETTINGS,
    Stopped,
    at,
    commit,
    read_document,
    rows,
    inject_failure,
    visible_names,
    write_tables,
)

PURGED_REPOS = ["o/gone", " O/Gone "]
RETAINED_REPOS = ["o/open", "o/unsure", "o/unknown", "\to/gone"]
EXPECTED = [
    ("first_use", "alfa", 7, 5),
    ("first_use", "brio", 1, 0),
    ("predictions", "alfa", 7, 5),
    ("predictions", "brio", 1, 0),
    ("repo_commits", "2025-01", 12, 8),
    ("repo_commits", "2025-02", 1, 0),
    ("repo_commits", "2025-03", 1, 1),
    ("series", "alfa", 7, 5),
    ("series", "brio", 1, 0),
]


def make_crawl_row(nwo, is_public, crawl_date):
    return {"nwo": nwo, "is_public": is_public, "collected_at": at(crawl_date)}


@pytest.fixture
def study(input_dir):
    repos = [
        make_crawl_row("o/Gone", True, "2025-01-01"),
        make_crawl_row("o/Gone", False, "2025-02-01"),
    ]
    repos += [
        make_crawl_row("o/open", False, "2025-01-01"),
        make_crawl_row("o/open", True, "2025-02-01"),
    ]
    repos += [make_crawl_row("o/unsure", None, "2025-02-01")]
    commits = [
        commit("a", nwo, "2025-01-31T23:00") for nwo in PURGED_REPOS + RETAINED_REPOS
    ] * 2
    commits += [
        commit("b", "o/gone", "2025-02-01"),
        commit("c", "o/open", "2025-03-01"),
    ]
    repo_agent_keys = [
        (nwo, "alfa") for nwo in [*PURGED_REPOS, *RETAINED_REPOS, None]
    ] + [("o/gone", "brio")]
    first_uses, predictions = (
        [(*key, value) for key in repo_agent_keys] for value in (at("2025-01-01"), "54")
    )
    tables = {
        "repos": repos,
        "repo_commits": commits,
        "pull_requests": [],
        "first_use": first_uses,
        "predictions": predictions,
    }
    return write_tables(input_dir, **tables, **SETTINGS)


def read_parquet_bytes(data_dir):
    return {
        path: path.read_bytes()
        for path in data_dir.rglob("*.parquet")
        if path.is_file()
    }


def collect_repo_names(data_dir):
    tables = [pq.ParquetFile(path).read() for path in read_parquet_bytes(data_dir)]
    return {
        nwo
        for table in tables
        if "nwo" in table.column_names
        for nwo in table["nwo"].to_pylist()
    }


def test_purge_removes_private_rows_from_all_files_and_is_idempotent(
    spark, study, tmp_path
):
    input_snapshot = read_parquet_bytes(study)
    output_dir = tmp_path / "out 50%"
    assert rows(privacy.private_repo_purge_job(spark, study, output_dir)) == EXPECTED
    assert (
        collect_repo_names(output_dir) == {*RETAINED_REPOS, None}
        and read_parquet_bytes(study) == input_snapshot
    )
    data_dirs = [output_dir / privacy.STORE, study]
    input_commits = rows(Inputs(spark, study).commits)
    assert rows(Inputs(spark, data_dirs).commits) == [
        row for row in input_commits if row[1] in RETAINED_REPOS
    ]

    publishing.web_series_export(spark, data_dirs, tmp_path / "fresh")
    assert visible_names(output_dir / "web") == ["alfa_cumulative.json"]
    assert read_document(output_dir, "alfa") == read_document(
        tmp_path / "fresh", "alfa"
    )

    store_snapshot = read_parquet_bytes(output_dir / privacy.STORE)
    assert rows(privacy.private_repo_purge_job(spark, study, output_dir)) == EXPECTED
    assert read_parquet_bytes(output_dir / privacy.STORE) == store_snapshot
    with pytest.raises(ValueError, match="can't also be an input"):
        privacy.private_repo_purge_job(spark, data_dirs, output_dir)


def test_rerun_recovers_from_failures_during_store_write_and_purge(
    spark, study, output_dir, monkeypatch
):
    monkeypatch.setattr(purging, "FILES_PER_WAVE", 1)
    for operation, failure_path in (
        ("move", "store/predictions.parquet"),
        ("move_over", "crawl_month=2025-01"),
    ):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
            inject_failure(
                patch,
                files,
                operation,
                lambda _, __, target, failure_path=failure_path: failure_path in target,
            )
            privacy.private_repo_purge_job(spark, study, output_dir)
    assert rows(privacy.private_repo_purge_job(spark, study, output_dir)) == EXPECTED
    assert collect_repo_names(output_dir) == {*RETAINED_REPOS, None}
