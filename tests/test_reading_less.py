"""Plans that leave most of the data where it is: Bloom filters, buckets, pruned folders and shared passes."""

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from sector_uptake.functions.dates import STUDY_PERIOD
from sector_uptake.operators import bloom, events, joins, placement
from sector_uptake.operators.adoptions import (
    adoption_rows,
    coverage,
    monthly_counts,
    count_by_repo,
)
from sector_uptake.operators.offer_shards import OfferShards
from sector_uptake.plans import (
    intake,
    intake_sql,
    maintenance,
    maintenance_sql,
    taxonomy,
)
from sector_uptake.session import materialize, session_settings
from sector_uptake.sources import buckets, documents, files, schemas, unread
from sector_uptake.sources.inputs import Inputs
from sector_uptake.sources.outputs import Outputs
from sector_uptake.streaming.adoption import stream_adoption_match
from tests.support import (
    AGENTS,
    RULES,
    assert_same_rows,
    at,
    commit,
    write_input_file,
    rows,
    run_sql,
    inject_failure,
    write_tables,
)

SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def steps(plan, name):
    """The steps of a physical plan whose names start so."""
    children = plan.children()
    below = [
        step
        for place in range(children.size())
        for step in steps(children.apply(place), name)
    ]
    return [plan, *below] if plan.nodeName().startswith(name) else below


def get_executed_plan(table):
    table.collect()
    return table._jdf.queryExecution().executedPlan()


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize(("match_nulls", "max_blocks"), [(False, 1 << 20), (True, 1)])
def test_a_bloom_filter_changes_no_result_even_when_full(
    spark, monkeypatch, how, match_nulls, max_blocks
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    facts = spark.range(3000).selectExpr(
        "int(nullif(id % 2000, 0)) as key", "id % 3 as fact"
    )
    listed = spark.range(0, 6000, 3).selectExpr("nullif(id % 3000, 0) as key")
    filtered = joins.filter_by_keys(facts, listed, ["key"], how, match_nulls)
    assert rows(filtered) == rows(
        joins.equi_join(facts, listed, ["key"], how, match_nulls)
    )


def test_a_bloom_filter_holds_every_listed_key_and_few_others(spark):
    possible, unlisted = bloom.KeyFilter.of(spark.range(50_000), ["id"], 50_000).split(
        spark.range(250_000)
    )
    assert (
        unlisted.filter("id < 50000").isEmpty() and 50_000 <= possible.count() < 50_600
    )


def test_beyond_a_broadcast_only_events_that_may_be_hidden_are_shuffled(
    spark, input_dir, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    names = [f"o/r{number}" for number in range(5000)]
    repos = [
        {"nwo": nwo, "is_public": nwo[-1] != "7", "collected_at": at("2025-01-01")}
        for nwo in names
    ]
    commits = [commit(event, nwo, "2025-02-01") for nwo in names for event in "ab"]
    data = Inputs(
        spark,
        write_tables(input_dir, repos=repos, repo_commits=commits, pull_requests=[]),
    )
    with session_settings(spark, SHUFFLE_JOIN_SETTINGS):
        outcomes = events.count_scope_outcomes(data.events, data.repos, STUDY_PERIOD)
        kept = events.filter_in_scope(data.commits, "commit", outcomes, STUDY_PERIOD)
        [with_texts] = [
            step
            for step in steps(get_executed_plan(kept), "Exchange")
            if "message" in step.output().toString()
        ]
    assert 1000 <= with_texts.metrics().apply("shuffleRecordsWritten").value() < 1100
    assert rows(kept) == sorted(row for row in commits if row[1][-1] != "7")


@pytest.fixture
def delivered(input_dir):
    names = [f"o/r{number % 150}" for number in range(200)] + [None, None, ""]
    for agent, code in (("alfa", "54"), ("brio", "51")):
        days = [f"2025-0{1 + place % 3}-01" for place in range(len(names))]
        write_input_file(
            input_dir,
            f"adoption_timing/{agent}_first_use.parquet",
            nwo=names,
            first_use_date=days,
        )
        write_input_file(
            input_dir,
            f"predictions/{agent}_predictions.parquet",
            nwo=names[20:],
            predicted_naics=[code] * 183,
        )
    return write_tables(input_dir, agents=AGENTS)


def collect_monthly_counts(spark, folder):
    data = Inputs(spark, folder)
    return rows(monthly_counts(data.first_use, data.predictions))


def test_ingested_tables_are_joined_without_an_exchange(spark, delivered, tmp_path):
    intake.ingest_deliveries(spark, delivered, ingested := tmp_path / "it's out")
    data = Inputs(session := spark.newSession(), ingested)
    with session_settings(session, SHUFFLE_JOIN_SETTINGS):
        plan = get_executed_plan(
            count_by_repo(data.first_use, data.predictions.filter("agent != 'cato'"))
        )
    [by_name] = [
        join
        for join in steps(plan, "SortMergeJoin")
        if "nwo" in join.leftKeys().toString()
    ]
    assert steps(by_name, "Exchange") == [] and len(steps(by_name, "Scan parquet")) == 2
    assert collect_monthly_counts(session, ingested) == collect_monthly_counts(
        spark, delivered
    )

    write_input_file(
        ingested,
        "first_use.parquet/agent=alfa/added.parquet",
        nwo=["o/r30"],
        first_use_date=[at("2026-01-01")],
    )
    assert not buckets.are_co_bucketed(Inputs(spark, ingested).first_use)
    assert (
        len(collect_monthly_counts(spark, ingested))
        == len(collect_monthly_counts(spark, delivered)) + 1
    )


def test_adoption_rows_and_coverage_leave_ingested_names_in_their_buckets(
    spark, delivered, output_dir
):
    intake.ingest_deliveries(spark, delivered, output_dir)
    raw = Inputs(spark, delivered)
    ingested = Inputs(spark, output_dir)
    for operator in (adoption_rows, coverage):
        with session_settings(spark, SHUFFLE_JOIN_SETTINGS):
            exchanges = steps(
                get_executed_plan(operator(ingested.first_use, ingested.predictions)),
                "Exchange",
            )
        # What does travel is each task's totals per agent, and its tallies of the unnamed rows.
        assert (
            sum(
                step.metrics().apply("shuffleRecordsWritten").value()
                for step in exchanges
            )
            < 20
        )
        expected = rows(operator(raw.first_use, raw.predictions))
        assert rows(operator(ingested.first_use, ingested.predictions)) == expected


@pytest.fixture
def crowded(spark, delivered, output_dir):
    """The raw and the ingested tables, where one name floods the first uses and the null name the predictions."""
    write_input_file(
        delivered,
        "legacy_timing/alfa_first_use.parquet",
        nwo=["o/r30"] * 200,
        first_use_date=["2025-01-01"] * 200,
    )
    names = [None] * 200 + [f"o/r{number}" for number in range(100)]
    write_input_file(
        delivered,
        "predictions/brio_predictions.parquet",
        nwo=names,
        predicted_naics=["51"] * 300,
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
        patch.setattr(joins, "ROWS_PER_SLICE", 50)
        intake.ingest_deliveries(spark, delivered, output_dir)
    return Inputs(spark, delivered), Inputs(spark, output_dir)


def test_hot_names_are_kept_apart_and_the_others_stay_in_their_buckets(spark, crowded):
    _, ingested = crowded
    plain = [
        table.load(spark, ingested.path_of(table)).rows
        for table in (schemas.FIRST_USE, schemas.PREDICTIONS)
    ]
    assert [table.count() for table in plain] == [2 * 203 + 200, 183 + 300]
    assert [rows(ingested.first_use), rows(ingested.predictions)] == [
        rows(table) for table in plain
    ]
    inside, apart = buckets.parts(
        ingested.first_use, ingested.predictions.filter("agent != 'cato'")
    )
    assert buckets.are_co_bucketed(*inside) and not buckets.are_co_bucketed(*apart)
    assert all(set(rows(table, "nwo")) == {(None,), ("o/r30",)} for table in apart)

    for operator in (monthly_counts, coverage):
        with session_settings(spark, SHUFFLE_JOIN_SETTINGS):
            exchanges = steps(get_executed_plan(operator(*inside)), "Exchange")
        by_name = [step for step in exchanges if "nwo" in step.output().toString()]
        assert (
            sum(
                step.metrics().apply("shuffleRecordsWritten").value()
                for step in by_name
            )
            == 0
        )
    for operator in (monthly_counts, adoption_rows, coverage):
        assert rows(operator(ingested.first_use, ingested.predictions)) == rows(
            operator(*plain)
        )


def test_a_stream_reads_the_hot_names_too(spark, crowded, output_dir):
    _, ingested = crowded
    streamed = stream_adoption_match(spark, output_dir)
    assert rows(streamed) == rows(
        adoption_rows(ingested.first_use, ingested.predictions), *streamed.columns
    )


def test_tables_that_were_not_split_alike_are_joined_whole(crowded):
    raw, ingested = crowded
    expected = rows(monthly_counts(ingested.first_use, ingested.predictions))
    for predictions in (raw.predictions, materialize(ingested.predictions)):
        assert len(buckets.parts(ingested.first_use, predictions)) == 1
        assert rows(monthly_counts(ingested.first_use, predictions)) == expected


def test_writing_jobs_scan_again_only_if_there_is_something_to_name(
    spark, delivered, output_dir, monkeypatch
):
    inject_failure(
        monkeypatch,
        schemas.Loaded,
        "unreadable_dates",
        lambda loaded: loaded.table is schemas.FIRST_USE,
    )
    inject_failure(monkeypatch, taxonomy, "_warn_of_unmapped", lambda _: True)
    assert (
        intake.ingest_deliveries(spark, delivered, output_dir)
        .filter("status = 'loaded'")
        .count()
        == 4
    )
    assert taxonomy.describe_codes(spark, delivered, output_dir).count() == 2 * 183


@pytest.mark.parametrize("size", [0, 10])
@pytest.mark.parametrize("bucket_count", [None, 2])
def test_a_write_counts_its_notable_rows(spark, output_dir, size, bucket_count):
    table = spark.range(size).selectExpr("string(id) as nwo", "'alfa' as agent", "id")
    kept = ["nwo", "agent"]
    outputs = Outputs(spark, output_dir)
    is_odd = F.col("id") % 2 == 1
    written, odd = outputs.write_counting(
        "names", table, is_odd, kept, ["agent"], bucket_count
    )
    assert (written.columns, written.count(), odd) == (kept, size, size // 2)


def test_a_small_late_file_reads_a_small_share_of_the_earlier_offers(
    spark, input_dir, output_dir
):
    crawled = [
        commit(day, f"o/r{number}", day)
        for number in range(3000)
        for day in ("2025-03-05", "2025-04-05")
    ]
    write_tables(
        input_dir, repo_commits=crawled, pull_requests=[], detection_rules=RULES
    )
    maintenance.incremental_first_use_refresh(spark, input_dir, output_dir)
    late = [
        commit("late", nwo, "2025-01-01", collected="2025-03-09")
        for nwo in ("o/r7", "o/r8", "o/new")
    ]
    refreshed = maintenance.incremental_first_use_refresh(
        spark, write_tables(input_dir, repo_commits=late), output_dir
    )
    assert_same_rows(
        refreshed, run_sql(input_dir, maintenance_sql.INCREMENTAL_FIRST_USE_REFRESH)
    )

    recorded = (outputs := Outputs(spark, output_dir)).stored(
        maintenance.REFRESH_OFFERS
    )
    with session_settings(spark, SHUFFLE_JOIN_SETTINGS):
        known = OfferShards(outputs, recorded).known_before(recorded.batches[-1:])
        scan = steps(get_executed_plan(known), "Scan parquet")[0]
    assert "dynamicpruning" in scan.partitionFilters().toString() and known.count() == 4
    assert scan.metrics().apply("numOutputRows").value() < len(crawled) / 10


def write_crawl_files(folder, second, **tables):
    """Add each table's rows in three files that were last changed so many seconds into 1970."""
    before = set(folder.glob("*/*.parquet"))
    for file in (
        set(write_tables(folder, files=3, **tables).glob("*/*.parquet")) - before
    ):
        os.utime(file, (second, second))
    return folder


def test_more_unread_files_than_can_be_named_are_picked_by_the_scan(
    spark, input_dir, output_dir, monkeypatch
):
    def read(second, *names):
        if names:
            write_crawl_files(
                input_dir,
                second,
                repo_commits=[commit("c", nwo, "2025-03-05") for nwo in names],
            )
        with session_settings(spark, SHUFFLE_JOIN_SETTINGS):
            tracked = unread.IncrementalFileTracker(
                Inputs(spark, input_dir), Outputs(spark, output_dir), "job"
            )
            offered = tracked.rows(schemas.COMMITS)
            opened = sum(
                scan.metrics().apply("numFiles").value()
                for scan in steps(get_executed_plan(offered), "Scan parquet")
            )
        tracked.mark_as_read()
        return "".join(nwo for (nwo,) in rows(offered, "nwo")), opened

    monkeypatch.setattr(unread, "MAX_NAMED_FILES", 2)
    assert read(2000, *"abc") == ("abc", 3)
    assert read(3000, *"def") == ("def", 3)
    assert read(1000, *"ghi") == ("ghi", 3)
    assert read(4000) == ("", 0)


def test_files_that_are_offered_again_within_a_span_change_nothing(
    spark, input_dir, output_dir, monkeypatch
):
    def arrive(second, day, collected):
        names = [f"o/r{second // 1000 + number}" for number in range(3)]
        repos = [
            {"nwo": nwo, "stars": second, "collected_at": at(collected)}
            for nwo in names
        ]
        write_crawl_files(
            input_dir,
            second,
            repos=repos,
            repo_commits=[commit(day, it, day, collected=collected) for it in names],
        )

    def refresh():
        for job in (
            maintenance.incremental_first_use_refresh,
            maintenance.repo_snapshot_upsert,
        ):
            expected = run_sql(
                input_dir, getattr(maintenance_sql, job.__name__.upper())
            )
            assert_same_rows(job(spark, input_dir, output_dir), expected)

    monkeypatch.setattr(unread, "MAX_NAMED_FILES", 2)
    write_tables(input_dir, pull_requests=[], detection_rules=RULES)
    arrive(2000, "2025-03-05", "2025-03-06")
    refresh()
    arrive(1000, "2025-01-05", "2025-03-09")
    arrive(3000, "2025-02-05", "2025-04-02")
    refresh()


@pytest.fixture
def refetched(input_dir):
    """A crowded month, a much repeated commit, and commits that a later fetch moves to another month or to none."""
    crowded = [commit(f"c{number}", "o/a", "2025-03-05") for number in range(3000)]
    others = [
        commit(f"d{number}", "o/b", f"2025-0{4 + number % 5}-05")
        for number in range(1000)
    ]
    moved = [
        commit(f"c{number}", "o/a", "2025-08-01", "redated", collected="2025-09-01")
        for number in range(100)
    ]
    undated = [
        commit(f"d{number}", "o/b", None, None, collected="2025-09-01")
        for number in range(100)
    ]
    fetches = crowded + others + moved + undated + crowded[:1] * 2000
    return write_tables(input_dir, files=3, repo_commits=fetches, pull_requests=[])


def test_landed_texts_are_shuffled_once_into_even_tasks_of_few_months(
    spark, refetched, monkeypatch
):
    monkeypatch.setattr(placement, "EVENTS_PER_TASK", 250)
    with session_settings(spark, SHUFFLE_JOIN_SETTINGS):
        landed = events.get_latest_fetches_by_month(Inputs(spark, refetched).events)
        assert len(steps(get_executed_plan(landed), "Exchange")) == 1
        per_task = landed.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.count_distinct(F.array("month"))
        )
        _, sizes, months = zip(*per_task.collect())
    assert len(sizes) >= 16 and max(sizes) < 1.3 * 250
    assert sum(months) < len(sizes) + 7


@pytest.mark.parametrize("most_broadcast", [joins.MAX_BROADCAST_BYTES, -1])
def test_an_event_lands_once_in_the_month_of_its_latest_fetch(
    spark, refetched, monkeypatch, most_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", most_broadcast)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 100)
    assert_same_rows(
        intake.land_events(spark, refetched), run_sql(refetched, intake_sql.LAND_EVENTS)
    )


def test_five_hundred_documents_take_one_scan_and_a_bad_one_is_named(
    spark, tmp_path, caplog, monkeypatch
):
    agents = [f"agent{number}" for number in range(496)] + [
        "c++ é/50%",
        "_hidden",
        "a%20b",
    ]
    document = {
        "months": ["2025-01"],
        "industries": [{"code": "54", "values": [1], "monthly": [1]}],
        "total_repos": 1,
    }
    for agent in agents:
        (
            tmp_path / f"{files.encode_file_name(agent)}{documents.FILE_SUFFIX}"
        ).write_text(json.dumps(document))
    # Deliberately cut short for the test.
    (tmp_path / f"torn{documents.FILE_SUFFIX}").write_text(json.dumps(document)[:30])
    (tmp_path / "index.html").write_text("<html></html>")

    plans, materialize = [], documents.materialize
    monkeypatch.setattr(
        documents,
        "materialize",
        lambda table: plans.append(table) or materialize(table),
    )
    assert rows(documents.read_documents(spark, tmp_path), "agent") == sorted(
        zip(agents)
    )
    assert (
        len(
            re.findall(
                "FileScan json", plans[0]._jdf.queryExecution().sparkPlan().toString()
            )
        )
        == 1
    )
    assert "document of torn is rejected" in caplog.text
