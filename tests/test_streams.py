"""However a stream is split, ordered or interrupted, it ends with what the SQL gives for the whole."""

import os
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from sector_uptake.plans import terms_sql
from sector_uptake.session import get_shared_dir
from sector_uptake.sources import files
from sector_uptake.sources.landing import Landing
from sector_uptake.sources.schemas import SchemaError
from sector_uptake.sources.stored import StoredTable
from sector_uptake.streaming import (
    adoption,
    adoption_sql,
    detection,
    detection_sql,
    publishing,
    publishing_sql,
)
from tests import awkward_study
from tests.support import (
    AGENTS,
    RULES,
    SETTINGS,
    Stopped,
    assert_same_rows,
    at,
    commit,
    write_input_file,
    read_document,
    rows,
    run_sql,
    write_tables,
)

STREAMS = {
    detection.stream_detections: detection_sql.STREAM_DETECTIONS,
    detection.stream_first_use: detection_sql.STREAM_FIRST_USE,
    detection.stream_daily_activity: detection_sql.STREAM_DAILY_ACTIVITY,
    detection.stream_usage_spells: detection_sql.STREAM_USAGE_SPELLS,
    adoption.stream_sector_counts: adoption_sql.STREAM_SECTOR_COUNTS,
    adoption.stream_adoption_match: adoption_sql.STREAM_ADOPTION_MATCH,
    publishing.stream_delivery_publishing: publishing_sql.STREAM_DELIVERY_PUBLISHING,
}


@pytest.fixture(scope="module")
def interrupted_runs(spark, tmp_path_factory):
    """Each stream gets a third of the rows, is stopped right after storing the second, and resumes."""
    tables = awkward_study.generate_tables()
    apply, stopped = StoredTable.apply, set()

    def apply_then_stop_once(table, batch, batch_rows):
        was_new = apply(table, batch, batch_rows)
        job_folder = table.folder.rpartition("/")[0]
        if int(batch) == 1 and job_folder not in stopped:
            stopped.add(job_folder)
            raise Stopped()
        return was_new

    def run(job, folder):
        session = spark.newSession()
        source = folder / "in"
        target = folder / "out"
        fixed = (
            {**SETTINGS, "predictions": tables["predictions"]}
            if job is adoption.stream_sector_counts
            else SETTINGS
        )
        write_tables(source, **fixed)

        def arrive(third):
            write_tables(
                source,
                **{
                    name: table[third::3]
                    for name, table in tables.items()
                    if name not in fixed
                },
            )

        arrive(0)
        job(session, source, target)
        arrive(1)
        arrive(2)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job(session, source, target, files_per_batch=1)
        return job(session, source, target, files_per_batch=1).toArrow(), source, target

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(STREAMS)
    ) as pool:
        patch.setattr(StoredTable, "apply", apply_then_stop_once)
        runs = {
            job: pool.submit(run, job, tmp_path_factory.mktemp(job.__name__))
            for job in STREAMS
        }
        wait(runs.values())
    return runs


@pytest.mark.parametrize("job", STREAMS)
def test_an_interrupted_stream_loses_and_repeats_nothing(interrupted_runs, job):
    result, source, _ = interrupted_runs[job].result()
    assert result.num_rows > 0
    assert_same_rows(result, run_sql(source, STREAMS[job]))


def test_untimely_matching_rows_are_set_aside_once(spark, interrupted_runs):
    _, source, target = interrupted_runs[detection.stream_daily_activity].result()
    untimely = f"""
        with {terms_sql.MATCHES}
        select distinct on (row_id) nwo, event_id, ts, collected_at from matches
        where kind = 'commit' and (collected_at between ts and ts + interval 168 hours) is not true
    """
    set_aside = spark.read.parquet(str(target / "untimely_commits")).select(
        "nwo", "event_id", "ts", "collected_at"
    )
    assert_same_rows(set_aside, run_sql(source, untimely))


def test_a_late_commit_merges_two_spells_and_a_redated_one_then_counts_once(
    spark, input_dir, output_dir
):
    def spells_after(*commits):
        result = detection.stream_usage_spells(
            spark, write_tables(input_dir, repo_commits=commits), output_dir
        )
        return rows(result, "spell_start", "spell_end", "commit_count")

    write_tables(input_dir, detection_rules=RULES)
    first, last = at("2025-03-01"), at("2025-03-29")
    apart = spells_after(
        commit("a", "o/a", "2025-03-01"),
        commit("a", "o/a", "2025-03-29"),
        commit("b", "o/a", "2025-03-29"),
    )
    assert apart == [(first, first, 1), (last, last, 2)]
    assert spells_after(commit("c", "o/a", "2025-03-15", collected="2026-01-01")) == [
        (first, last, 3)
    ]


def test_a_stream_can_start_before_any_file_has_arrived(spark, input_dir, output_dir):
    write_tables(input_dir, predictions=[("o/a", "alfa", "54")])
    (input_dir / "first_use.parquet").mkdir()
    assert rows(adoption.stream_sector_counts(spark, input_dir, output_dir)) == []
    write_tables(input_dir, first_use=[("o/a", "alfa", at("2025-01-01"))])
    assert rows(adoption.stream_sector_counts(spark, input_dir, output_dir)) == [
        ("alfa", "2025-01", "54", 1)
    ]


def test_a_polling_stream_takes_files_until_it_is_stopped(spark, input_dir, output_dir):
    session = spark.newSession()
    write_tables(
        input_dir,
        predictions=[("o/a", "alfa", "54")],
        first_use=[("o/a", "alfa", at("2025-01-01"))],
    )
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            adoption.stream_sector_counts,
            session,
            input_dir,
            output_dir,
            poll_seconds=1,
        )
        while len(session.streams.active) < 2 and not job.done():
            wait([job], timeout=0.1)
        queries = session.streams.active
        try:
            # The queries are listed in no order, and one reads what the other lands.
            for query in queries * 2:
                query.processAllAvailable()
            write_tables(input_dir, first_use=[("o/a", "alfa", at("2025-01-31"))])
            for query in queries * 2:
                query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()
        assert rows(job.result()) == [("alfa", "2025-01", "54", 2)]


def test_a_stream_reads_a_table_that_is_divided_by_agent(spark, input_dir, output_dir):
    write_tables(input_dir, predictions=[("o/a", "alfa", "54")])
    folder = input_dir / "first_use.parquet/agent=alfa"
    folder.mkdir(parents=True)
    pq.write_table(
        pa.table({"nwo": ["o/a"], "first_use_date": [at("2025-01-01")]}),
        folder / "part.parquet",
    )
    assert rows(adoption.stream_sector_counts(spark, input_dir, output_dir)) == [
        ("alfa", "2025-01", "54", 1)
    ]


def test_a_stream_without_a_required_column_fails_by_name(spark, input_dir, output_dir):
    write_tables(input_dir, predictions=[])
    pq.write_table(
        pa.table({"nwo": ["o/a"], "agent": ["alfa"]}), input_dir / "first_use.parquet"
    )
    with pytest.raises(SchemaError, match="first_use_date"):
        adoption.stream_sector_counts(spark, input_dir, output_dir)


def test_a_file_with_an_old_time_of_change_is_not_ignored(spark, input_dir, output_dir):
    write_tables(
        input_dir,
        predictions=[("o/a", "alfa", "54")],
        first_use=[("o/a", "alfa", at("2025-01-01"))],
    )
    adoption.stream_sector_counts(spark, input_dir, output_dir)
    write_input_file(
        input_dir,
        "first_use.parquet/copied.parquet",
        nwo=["o/a"],
        agent=["alfa"],
        first_use_date=["2025-01-02"],
    )
    os.utime(input_dir / "first_use.parquet/copied.parquet", (10**9, 10**9))
    assert rows(adoption.stream_sector_counts(spark, input_dir, output_dir)) == [
        ("alfa", "2025-01", "54", 2)
    ]


def test_delivery_streams_read_files_per_agent(spark, input_dir):
    write_input_file(
        input_dir,
        "adoption_timing/alfa_first_use.parquet",
        repo_nwo=["o/a"],
        first_claude_commit=["2025-01-02"],
    )
    write_input_file(
        input_dir,
        "adoption_timing/brio_first_use.parquet/part",
        nwo=["o/a"],
        first_use_date=[at("2025-02-01")],
    )
    for agent, code in (("alfa", "54"), ("brio", 51)):
        write_input_file(
            input_dir,
            f"predictions/{agent}_predictions.parquet",
            nwo=["o/a"],
            predicted_naics=[code],
        )
    counts = rows(adoption.stream_sector_counts(spark, input_dir))
    assert counts == [("alfa", "2025-01", "54", 1), ("brio", "2025-02", "51", 1)]
    assert rows(adoption.stream_adoption_match(spark, input_dir), "agent", "code") == [
        ("alfa", "54"),
        ("brio", "51"),
    ]


def test_later_deliveries_move_repositories_and_bring_in_waiting_agents(
    spark, input_dir, output_dir, caplog
):
    def publish():
        caplog.clear()
        return rows(publishing.stream_delivery_publishing(spark, input_dir, output_dir))

    write_tables(input_dir, agents=AGENTS[:2])
    assert publish() == [] and "No first uses for alfa yet" in caplog.text
    for agent in ("alfa", "brio"):
        write_input_file(
            input_dir,
            f"adoption_timing/{agent}_first_use.parquet",
            nwo=["o/a"],
            first_use_date=[at("2025-03-01")],
        )
    write_input_file(
        input_dir,
        "predictions/alfa_predictions.parquet/1.parquet",
        nwo=["o/a"],
        predicted_naics=["51"],
    )
    assert (
        publish() == [("alfa", "2025-03", "51", 1, 1, 1)]
        and "No predictions for brio yet" in caplog.text
    )

    old = {"repo_nwo": ["o/a", "o/b"], "first_claude_commit": ["2025-01-02", "soon"]}
    write_input_file(input_dir, "legacy_timing/alfa_first_use.parquet", **old)
    for name in ("alfa_predictions.parquet/2.parquet", "brio_predictions.parquet"):
        write_input_file(
            input_dir,
            f"predictions/{name}",
            nwo=["o/a"],
            predicted_naics=["54"],
            confidence=[0.1],
        )
    assert publish() == [
        ("alfa", "2025-01", "54", 1, 1, 1),
        ("brio", "2025-03", "54", 1, 1, 1),
    ]
    assert "1 unreadable dates of alfa" in caplog.text and " yet" not in caplog.text
    assert rows(publishing.UNREADABLE_DATES.open(spark, output_dir).read()) == [
        ("alfa", "o/b", "soon")
    ]

    write_input_file(
        input_dir, "legacy_timing/brio_first_use.parquet", repo_nwo=["o/a"]
    )
    with pytest.raises(
        SchemaError,
        match="brio_first_use.parquet lacks required column.*first_use_date",
    ):
        publish()
    assert read_document(output_dir, "alfa")["months"] == ["2025-01"]


@pytest.fixture
def progress(monkeypatch):
    """What Spark reports of the last micro-batch of each query, in the order in which the queries end."""
    reports, stop = [], StreamingQuery.stop

    def note_and_stop(query):
        reports.append(query.lastProgress)
        stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", note_and_stop)
    return reports


@pytest.mark.parametrize(
    ("job", "known", "measure"),
    [
        (adoption.stream_sector_counts, 40_000, "sum(new_repos)"),
        (adoption.stream_adoption_match, 40_000, "count(*)"),
        (detection.stream_usage_spells, 5000, "count(*)"),
        (publishing.stream_delivery_publishing, 5000, "sum(cumulative_repos)"),
    ],
)
def test_a_batch_of_a_thousand_late_keys_does_not_scan_the_state(
    spark, tmp_path, progress, job, known, measure
):
    def arrive(names, day):
        uses = [(nwo, "alfa", at(day)) for nwo in names]
        commits = [commit(day, nwo, day) for nwo in names]
        result = job(
            spark,
            write_tables(tmp_path / "in", first_use=uses, repo_commits=commits),
            tmp_path / "out",
        )
        return result.selectExpr(measure).first()[0]

    names = [f"o/r{number}" for number in range(known)]
    write_tables(
        tmp_path / "in",
        detection_rules=RULES,
        predictions=[(nwo, "alfa", "54") for nwo in names],
    )
    assert (arrive(names, "2025-06-01"), arrive(names[:1000], "2021-01-01")) == (
        known,
        known + 1000,
    )
    [state] = progress[-1].stateOperators
    assert (
        state.numRowsTotal >= known
        and state.numRowsUpdated == 1000
        and progress[-1].numInputRows <= 2000
    )
    assert state.customMetrics["rocksdbTotalBytesReadThroughIterator"] == 0
    assert state.customMetrics["rocksdbGetCount"] < known


def get_state_operator_names(reports):
    return {state.operatorName for report in reports for state in report.stateOperators}


def test_publishing_calls_no_python_per_repository_and_remembers_only_improvements(
    spark, tmp_path, progress
):
    def arrive(first_use, predictions):
        uses = [(nwo, "alfa", day and at(day)) for nwo, day in first_use]
        codes = [
            dict(nwo=nwo, agent="alfa", predicted_naics=code, confidence=sure)
            for nwo, code, sure in predictions
        ]
        source = write_tables(tmp_path / "in", first_use=uses, predictions=codes)
        result = publishing.stream_delivery_publishing(spark, source, tmp_path / "out")
        return rows(result.filter("new_repos > 0"), "month", "code", "new_repos")

    uses = [
        ("o/same", "2025-03-09"),
        ("o/tie", "2025-03-09"),
        ("o/nan", "2025-03-09"),
        ("o/undated", None),
    ]
    codes = [
        ("o/same", "54", 0.5),
        ("o/tie", "54", 0.5),
        ("o/nan", "11", float("nan")),
        ("o/undated", "54", None),
    ]
    assert arrive(uses, codes) == [("2025-03", "11", 1), ("2025-03", "54", 2)]
    assert get_state_operator_names(progress) == {"stateStoreSave"}

    uses += [
        ("o/same", "2025-03-01"),
        ("o/same", "2025-04-01"),
        ("o/undated", "2025-01-31"),
    ]
    codes += [
        ("o/same", "11", 0.4),
        ("o/same", None, 0.9),
        ("o/tie", "51", 0.5),
        ("o/nan", "51", 0.0),
    ]
    assert arrive(uses, codes) == [
        ("2025-01", "54", 1),
        ("2025-03", "51", 2),
        ("2025-03", "54", 1),
    ]
    assert progress[-1].stateOperators[0].numRowsUpdated == 3


def test_spells_call_no_python_per_repository_and_repeated_commits_take_no_state(
    spark, tmp_path, progress
):
    def arrive(*commits):
        source = write_tables(tmp_path / "in", repo_commits=commits)
        result = detection.stream_usage_spells(spark, source, tmp_path / "out")
        return rows(result, "spell_start", "spell_end", "commit_count")

    def bytes_of_state():
        return progress[-1].stateOperators[0].customMetrics["rocksdbTotalBytesWritten"]

    write_tables(tmp_path / "in", detection_rules=RULES)
    times = "2025-03-01", "2025-03-15", "2025-03-29T00:00:00.000001"
    commits = [commit(time, "o/a", time) for time in times]
    first, second, third = map(at, times)
    assert arrive(*commits) == [(first, second, 2), (third, third, 1)]
    assert get_state_operator_names(progress) == {"stateStoreSave"}

    before = bytes_of_state()
    assert arrive(*commits) == [(first, second, 2), (third, third, 1)]
    assert 0 < bytes_of_state() <= before


def test_a_much_repeated_name_takes_a_row_of_state_per_batch(
    spark, input_dir, output_dir, progress
):
    def arrive(**tables):
        result = adoption.stream_adoption_match(
            spark, write_tables(input_dir, **tables), output_dir
        )
        assert_same_rows(result, run_sql(input_dir, adoption_sql.STREAM_ADOPTION_MATCH))
        return progress[-1].stateOperators[0].numRowsTotal

    dates = [at("2025-01-01") + timedelta(seconds=second) for second in range(3000)]
    crowded = [(None, "alfa", day) for day in [*dates, dates[0], None]] + [
        ("o/a", "alfa", dates[0])
    ] * 3000
    assert (
        arrive(
            first_use=crowded, predictions=[("o/a", "alfa", "54"), (None, "alfa", "51")]
        )
        == 4
    )
    assert arrive(first_use=crowded[:2000], predictions=[(None, "alfa", "52")] * 2) == 6


def test_a_stop_between_landing_and_its_commit_lands_nothing_twice(
    spark, input_dir, output_dir
):
    def land_then_stop(landing, batch, batch_rows, apply=Landing.apply):
        apply(landing, batch, batch_rows)
        raise Stopped()

    write_tables(
        input_dir,
        predictions=[("o/a", "alfa", "54")],
        first_use=[("o/a", "alfa", at("2025-01-01"))],
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(Landing, "apply", land_then_stop)
        adoption.stream_adoption_match(spark, input_dir, output_dir)

    scratch = files.list_names(spark, get_shared_dir(spark))
    assert rows(
        adoption.stream_adoption_match(spark, input_dir, output_dir), "nwo"
    ) == [("o/a",)]
    assert set(files.list_names(spark, get_shared_dir(spark))) <= set(scratch)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (adoption.stream_sector_counts, adoption.SECTOR_COUNTS),
        (adoption.stream_adoption_match, adoption.ADOPTIONS),
        (publishing.stream_delivery_publishing, publishing.REPO_COUNTS),
        (detection.stream_usage_spells, detection.build_usage_sessions_spec()),
    ],
)
def test_a_table_without_its_state_is_not_added_to(
    spark, awkward_dir, output_dir, job, table
):
    orphan = table.open(spark, output_dir)
    orphan.apply("0000000000", orphan.read())
    with pytest.raises(FileNotFoundError, match="start again in a new output folder"):
        job(spark, awkward_dir, output_dir)


def test_a_file_that_lacks_columns_stops_a_running_stream_and_counts_once_mended(
    spark, input_dir, output_dir
):
    write_tables(
        input_dir,
        repo_commits=[commit("c1", "o/a", "2025-03-01")],
        pull_requests=[],
        **SETTINGS,
    )
    folder = input_dir / "repo_commits.parquet"
    late = pq.read_table(folder).set_column(1, "nwo", [["o/late"]])
    apply = StoredTable.apply

    def apply_then_deliver(table, batch, batch_rows):
        was_new = apply(table, batch, batch_rows)
        if int(batch):
            raise Stopped()
        pq.write_table(late.drop_columns(["ts", "message"]), folder / ".part")
        (folder / ".part").rename(folder / "late.parquet")
        return was_new

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "apply", apply_then_deliver)
        with pytest.raises(
            SchemaError, match=r"late.parquet lacks required column\(s\): ts, message$"
        ):
            detection.stream_first_use(spark, input_dir, output_dir, poll_seconds=1)
    pq.write_table(late, folder / "late.parquet")
    assert rows(detection.stream_first_use(spark, input_dir, output_dir), "nwo") == [
        ("o/a",),
        ("o/late",),
    ]
