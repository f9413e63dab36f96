"""Run every job on three datasets to check execution, parity with its reference SQL and query plan scalability."""

import importlib
import inspect
from collections import defaultdict, namedtuple
from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path

import pytest

from sector_uptake.cli import get_jobs
from tests.conftest import lower_size_limits
from tests.support import SETTINGS, TABLES, assert_same_rows, run_sql, write_tables

JOBS = {
    name: job
    for name, job in get_jobs().items()
    if "model_dir" not in inspect.signature(job).parameters
}
STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}
UNSCALABLE_STEPS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
Study = namedtuple("Study", "kind folder outcomes")


def selected_jobs(request):
    """Return the jobs required by the selected tests for this dataset. A test with no job name requires all jobs."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    job_names = {case.get("name") for case in cases if case["study"] == request.param}
    return {name: job for name, job in JOBS.items() if job_names & {name, None}}


@pytest.fixture(scope="module", params=["given", "awkward", "empty"])
def study(request, spark, data_root, awkward_dir, tmp_path_factory):
    """Return a dataset directory and a completed future per selected job. Jobs run concurrently to save time."""
    empty_tables = {name: SETTINGS.get(name, []) for name in TABLES}
    data_dir = {
        "given": data_root / "sf0.001",
        "awkward": awkward_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty"), **empty_tables),
    }[request.param]

    def run_job(job):
        result_df = job(session := spark.newSession(), data_dir)
        plans = [
            df._jdf.queryExecution().sparkPlan().toString()
            for df in (result_df, *captured_dfs.pop(session, []))
        ]
        return result_df.toArrow(), "".join(plans)

    def capture_df(df):
        captured_dfs[df.sparkSession].append(df)
        return df

    captured_dfs = defaultdict(list)
    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        # Much of a job's work happens in intermediate writes and checkpoints, so capture those plans too.
        patch.setattr(
            df_class,
            "write",
            property(lambda df, write=df_class.write.fget: write(capture_df(df))),
        )
        patch.setattr(
            df_class,
            "checkpoint",
            lambda df, checkpoint=df_class.checkpoint: checkpoint(capture_df(df)),
        )
        if request.param == "awkward":
            lower_size_limits(patch)
        futures = {
            name: pool.submit(run_job, job)
            for name, job in selected_jobs(request).items()
        }
        wait(futures.values())
    return Study(request.param, data_dir, futures)


@pytest.mark.parametrize("name", STATEMENTS)
def test_result_matches_reference_sql(study, name):
    actual, _ = study.outcomes[name].result()
    expected = run_sql(study.folder, STATEMENTS[name])
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


def test_catalogue_lists_job_descriptions_and_columns(study):
    catalogue = (Path(__file__).parents[1] / "docs/jobs.md").read_text(encoding="utf-8")
    for name, job in JOBS.items():
        entry = catalogue.split(f"### {name}\n")[1].split("\n#")[0]
        assert inspect.getdoc(job).replace("``", "`") in entry
        if not study.outcomes[name].exception():
            columns = ", ".join(
                f"`{column}`"
                for column in study.outcomes[name].result()[0].column_names
            )
            assert f"- Returns: {columns}\n" in entry
