"""Tests for the side outputs that validation and landing jobs write in addition to their returned result."""

from sector_uptake.operators.taxonomy import with_titles
from sector_uptake.plans import detection, intake, maintenance, taxonomy, terms_sql
from sector_uptake.sources import schemas
from sector_uptake.sources.frames import create_local_df
from sector_uptake.sources.inputs import Inputs
from sector_uptake.sources.naics import standard_sector_codes
from tests.support import assert_same_rows, partitions, rows, run_sql, write_tables


def read_output(spark, output_dir, table_name):
    return spark.read.parquet(str(output_dir / f"{table_name}.parquet"))


def test_legacy_rows_are_conformed_or_quarantined(
    spark, awkward_dir, output_dir, caplog
):
    result_df = intake.conform_legacy_first_use(spark, awkward_dir, output_dir)
    conformed_df = read_output(spark, output_dir, "conformed_first_use")
    quarantined_rows = rows(read_output(spark, output_dir, "quarantined_first_use"))
    assert conformed_df.schema == schemas.FIRST_USE.schema
    assert rows(conformed_df) == rows(
        result_df.filter("status in ('ok', 'missing')"), *conformed_df.columns
    )
    assert quarantined_rows == rows(
        result_df.filter("status = 'unreadable'"), "agent", "nwo", "raw_date"
    )
    assert f"{len(quarantined_rows)} unreadable dates" in caplog.text


def test_union_of_clean_and_quarantined_predictions_equals_input(
    spark, awkward_dir, output_dir, caplog
):
    failures_df = intake.validate_predictions(spark, awkward_dir, output_dir)
    clean_df = read_output(spark, output_dir, "clean_predictions")
    union_df = clean_df.union(
        read_output(spark, output_dir, "quarantined_predictions").select(
            clean_df.columns
        )
    )
    input_df = Inputs(spark, awkward_dir).predictions
    assert union_df.count() == input_df.count()
    assert union_df.exceptAll(input_df).isEmpty()
    bad_name_count = failures_df.filter("agent = 'alfa' and bad_name").count()
    assert (
        f"Predictions of alfa failed checks: bad_name {bad_name_count}, bad_code"
        in caplog.text
    )


def test_land_events_is_idempotent_and_retains_undated_events(
    spark, awkward_dir, output_dir
):
    first_run_rows = rows(intake.land_events(spark, awkward_dir, output_dir))
    assert rows(intake.land_events(spark, awkward_dir, output_dir)) == first_run_rows
    assert partitions(output_dir / "landed_events.parquet") == ["commit", "pull"]
    assert {"1969-12", "2037-06", "__HIVE_DEFAULT_PARTITION__"} < set(
        partitions(output_dir / "landed_events.parquet/kind=commit")
    )


def test_in_scope_rows_are_written_with_all_columns(
    spark, awkward_dir, output_dir, everything_is_large
):
    detection.collection_scope(spark, awkward_dir, output_dir)
    for output_name, table in (
        ("commits_in_scope", "repo_commits"),
        ("pulls_in_scope", "pull_requests"),
    ):
        expected_sql = f"""
            with {terms_sql.CURRENT_REPOS}
            select * from {table} where {terms_sql.IN_PERIOD} and nwo in (select nwo from current_repos where is_public)
        """
        assert_same_rows(
            read_output(spark, output_dir, output_name),
            run_sql(awkward_dir, expected_sql),
        )


def test_first_use_output_is_readable_as_report_input(spark, awkward_dir, output_dir):
    first_use_df = detection.first_use_job(spark, awkward_dir, output_dir)
    assert rows(Inputs(spark, output_dir).first_use, *first_use_df.columns) == rows(
        first_use_df
    )
    assert partitions(output_dir / "first_use.parquet") == [
        "alfa",
        "brio",
        "cato",
        "unlisted",
    ]


def test_rescore_queue_includes_current_metadata(spark, awkward_dir, output_dir):
    queue_df = maintenance.rescore_queue(spark, awkward_dir, output_dir)
    text_columns = ("repo_description", "repo_topics", "readme")
    current_repos = run_sql(
        awkward_dir, f"with {terms_sql.CURRENT_REPOS} select * from current_repos"
    )
    metadata = {
        nwo: tuple(values) for nwo, *values in rows(current_repos, "nwo", *text_columns)
    }
    assert rows(
        read_output(spark, output_dir, "rescore_queue"),
        *queue_df.columns,
        *text_columns,
    ) == [(agent, nwo, reason, *metadata[nwo]) for agent, nwo, reason in rows(queue_df)]


def test_describe_codes_warns_about_unmapped_codes(spark, input_dir, caplog):
    write_tables(
        input_dir,
        predictions=[("o/a", "alfa", code) for code in ("31", "99", "99", " 51", None)],
    )
    taxonomy.describe_codes(spark, input_dir)
    assert "4 rows have unmapped codes: ['99', None, ' 51']" in caplog.text


def test_unmapped_codes_are_logged_without_truncation(spark, input_dir, caplog):
    codes = [f"x{i}" for i in range(150)]
    taxonomy.describe_codes(
        spark,
        write_tables(input_dir, predictions=[("o/a", "alfa", code) for code in codes]),
    )
    assert [code for code in codes if repr(code) not in caplog.text] == []
    assert "150 rows have unmapped codes in all" in caplog.text


def test_with_titles_accepts_integer_codes(spark):
    result_df = with_titles(
        create_local_df(spark, [(51,), (99,), (None,)], "code int"),
        standard_sector_codes(spark),
    )
    assert rows(result_df) == [(None, None), (51, "Information"), (99, None)]
