from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sector_uptake.session import (
    materialize_step,
    run_concurrently,
    scratch_scope,
    session_settings,
    get_shared_dir,
)
from sector_uptake.sources import files
from sector_uptake.sources.frames import create_local_df
from sector_uptake.sources.outputs import SUPERSEDED, Outputs
from sector_uptake.sources.stored import StoredTableSpec
from tests.support import Stopped, read_report, rows, inject_failure

SCHEMA = "name string, amount bigint"


def add_up(table):
    return table.groupBy("name").agg(F.sum("amount").alias("amount"))


@pytest.fixture
def open_table(spark, output_dir):
    return lambda: StoredTableSpec(
        "amounts", SCHEMA, add_up, batches_per_snapshot=2
    ).open(spark, output_dir)


def test_applying_batch_is_idempotent(spark, open_table):
    batch_df = create_local_df(spark, [("a", 1), (None, 2)], SCHEMA)
    assert rows(open_table().read()) == []
    assert open_table().apply("first_batch", batch_df)
    assert not open_table().apply("first_batch", batch_df)
    assert rows(open_table().read()) == [(None, 2), ("a", 1)]


def test_failure_before_commit_leaves_table_unchanged(spark, open_table):
    batch_df = create_local_df(spark, [("a", 1)], SCHEMA)
    open_table().apply("1", batch_df)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        inject_failure(patch, files, "create_marker", lambda *_: True)
        open_table().apply("2", batch_df)
    assert rows(open_table().read()) == [("a", 1)]
    open_table().apply("2", batch_df)
    assert rows(open_table().read()) == [("a", 2)]


def test_snapshots_reduce_files_read_and_keep_old_versions_readable(spark, open_table):
    for batch_id in range(1, 6):
        open_table().apply(
            str(batch_id), create_local_df(spark, [("a", batch_id)], SCHEMA)
        )
    table = open_table()
    assert rows(table.read()) == [("a", 15)]
    assert len(table.read().inputFiles()) == 2
    assert rows(table.read_through("3")) == [("a", 6)]


def test_table_without_snapshot_interval_is_compacted_only_on_request(
    spark, output_dir
):
    table = StoredTableSpec("appended", SCHEMA).open(spark, output_dir)
    for batch_id in range(3):
        table.apply(str(batch_id), create_local_df(spark, [("a", 1)], SCHEMA))
    assert len(table.read().inputFiles()) == 3
    table.compact()
    table.apply("3", create_local_df(spark, [("a", 1)], SCHEMA))
    reloaded_df = StoredTableSpec("appended", SCHEMA).open(spark, output_dir).read()
    assert len(reloaded_df.inputFiles()) == 2 and rows(reloaded_df) == [("a", 1)] * 4


def test_scratch_scope_cleans_up_only_its_own_files(spark, tmp_path):
    unscoped_df = materialize_step(spark.range(1))
    with scratch_scope(spark):
        [scoped_files] = run_concurrently(
            spark, lambda: materialize_step(spark.range(2)).inputFiles()
        )
    with pytest.raises(FileExistsError), files.scratch_folder(spark, str(tmp_path)):
        pass
    assert (
        not files.exists(spark, scoped_files[0])
        and unscoped_df.count() == 1
        and tmp_path.exists()
    )


def test_apply_all_commits_in_order_and_skips_applied_batches(spark, open_table):
    open_table().apply("b", create_local_df(spark, [("x", 1)], SCHEMA))
    incoming_rows = [("x", 100, "c"), ("x", 1000, "b"), ("x", 10, "a")]
    open_table().apply_all(
        create_local_df(spark, incoming_rows, f"{SCHEMA}, batch string")
    )
    assert open_table().batches == ["b", "a", "c"]
    assert rows(open_table().history("a", "b")) == [("x", 1, "b"), ("x", 10, "a")]
    assert rows(open_table().read()) == [("x", 111)]


def test_overwrite_archives_old_output_and_preserves_other_files(spark, output_dir):
    output_dir.mkdir()
    (output_dir / "notes.txt").write_text("mine")
    Outputs(spark, output_dir).write_table(
        "amounts", create_local_df(spark, [("old", 1)], SCHEMA), ["name"]
    )
    written_df = Outputs(spark, output_dir).write_table(
        "amounts", create_local_df(spark, [("new", 2)], SCHEMA), ["name"]
    )
    assert rows(written_df) == [("new", 2)]
    assert list((output_dir / SUPERSEDED).glob("*/amounts.parquet/name=old/*.parquet"))
    assert (output_dir / "notes.txt").read_text() == "mine"


def test_failed_rerun_leaves_old_table_readable(spark, output_dir):
    df = create_local_df(spark, [("old", 1)], SCHEMA)
    Outputs(spark, output_dir).write_table("amounts", df)
    failing_df = df.withColumn("name", F.raise_error("lost").cast("string"))
    with pytest.raises(Exception, match="lost"):
        Outputs(spark, output_dir).write_table("amounts", failing_df)
    assert rows(Outputs(spark, output_dir).read_table("amounts", df.schema)) == [
        ("old", 1)
    ]


def test_report_is_complete_and_sorted_regardless_of_max_records_per_file(
    spark, output_dir
):
    df = spark.range(50, numPartitions=5).selectExpr(
        "if(id % 2 = 0, 'alfa', 'brio') as agent", "id", "-id as place"
    )
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "3"}):
        Outputs(spark, output_dir).write_agent_reports(
            "numbers", df, {"id": "No."}, ["place"]
        )
    assert read_report(output_dir, "numbers", "alfa") == [
        ["No."],
        *[[str(i)] for i in range(48, -1, -2)],
    ]


def test_output_dir_defaults_to_unique_path_under_shared_dir(spark):
    first_dir = Outputs(spark).folder
    second_dir = Outputs(spark).folder
    assert first_dir != second_dir
    assert first_dir.startswith(get_shared_dir(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    assert (
        get_shared_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_session_settings_are_restored_after_error(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "11",
        "spark.sql.legacy.parquet.nanosAsLong": "true",
    }
    original_settings = {key: spark.conf.get(key) for key in overrides}
    with pytest.raises(Stopped), session_settings(spark, overrides):
        raise Stopped()
    assert {key: spark.conf.get(key) for key in overrides} == original_settings
