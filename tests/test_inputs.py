from datetime import date, datetime

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sector_uptake.plans.intake import ingest_deliveries
from sector_uptake.plans.reports import summary_reports_job
from sector_uptake.sources.absent import as_schema_errors
from sector_uptake.sources.inputs import Inputs
from sector_uptake.sources.layouts import discover_layouts
from sector_uptake.sources.rules import RuleError
from sector_uptake.sources.schemas import COMMITS, SchemaError
from tests.support import (
    AGENTS,
    RULES,
    at,
    commit,
    write_input_file,
    partitions,
    rows,
    write_tables,
)


@pytest.fixture
def deliveries(input_dir):
    """Write delivery files that differ in column names, date types and confidence precision."""
    ns_timestamps = pa.array([1_738_367_999_999_999_999, -1], pa.timestamp("ns", "UTC"))
    write_input_file(
        input_dir,
        "adoption_timing/alfa_first_use.parquet",
        repo_nwo=["o/a", "o/b"],
        first_claude_commit=ns_timestamps,
    )
    write_input_file(
        input_dir,
        "adoption_timing/brio_first_use.parquet",
        nwo=["o/a"],
        first_use_date=[datetime(2025, 3, 9, 2, 30)],
    )
    write_input_file(
        input_dir,
        "adoption_timing/cato_first_use.parquet",
        nwo=["o/c"],
        first_use_date=[date(2025, 7, 1)],
        extra=[1],
    )
    write_input_file(
        input_dir,
        "legacy_timing/alfa_first_use.parquet",
        repo_nwo=["o/a", "o/a", None],
        first_claude_commit=["2025-01-31T23:30:00-02:00", "soon", None],
    )
    write_input_file(
        input_dir,
        "predictions/alfa_predictions.parquet",
        nwo=["o/a"],
        predicted_naics=["54"],
        confidence=pa.array([0.8], pa.float32()),
    )
    write_input_file(
        input_dir,
        "predictions/brio_predictions.parquet",
        nwo=["o/a"],
        predicted_naics=[51],
    )
    return input_dir


def test_ingest_conforms_unions_and_reports_deliveries(
    spark, deliveries, output_dir, caplog
):
    report_df = ingest_deliveries(
        spark, write_tables(deliveries, agents=AGENTS), output_dir
    )

    assert rows(report_df) == [
        ("alfa", "first_use", "loaded", 2, 2, False),
        ("alfa", "legacy_first_use", "loaded", 3, 1, False),
        ("alfa", "predictions", "loaded", 1, 1, True),
        ("brio", "first_use", "loaded", 1, 1, False),
        ("brio", "legacy_first_use", "missing", 0, 0, False),
        ("brio", "predictions", "loaded", 1, 1, False),
        ("cato", "first_use", "loaded", 1, 1, False),
        ("cato", "legacy_first_use", "missing", 0, 0, False),
        ("cato", "predictions", "missing", 0, 0, False),
    ]
    assert "No predictions delivery for cato" in caplog.text
    assert "1 dates of alfa in" in caplog.text
    ingested = Inputs(spark, output_dir)
    assert rows(ingested.first_use, "agent", "nwo", "first_use_date") == [
        ("alfa", None, None),
        ("alfa", "o/a", None),
        ("alfa", "o/a", at("2025-01-31T23:59:59.999999")),
        ("alfa", "o/a", at("2025-02-01T01:30")),
        ("alfa", "o/b", at("1969-12-31T23:59:59.999999")),
        ("brio", "o/a", at("2025-03-09T02:30")),
        ("cato", "o/c", at("2025-07-01")),
    ]
    predictions = rows(ingested.predictions, "agent", "predicted_naics", "confidence")
    assert predictions == [("alfa", "54", 0.8), ("brio", "51", None)]
    assert partitions(output_dir / "predictions.parquet") == ["alfa", "brio"]


def test_reports_run_on_raw_deliveries_with_standard_taxonomy(
    spark, deliveries, output_dir
):
    assert rows(
        summary_reports_job(spark, deliveries, output_dir),
        "display_name",
        "date_range",
        "top_industry",
    ) == [
        ("alfa", "2025-01 to 2025-01", "54 (Professional, Scient...)"),
        ("brio", "2025-03 to 2025-03", "51 (Information...)"),
    ]


@pytest.mark.parametrize(
    "name", ["predictions.parquet", "predictions/alfa_predictions.parquet"]
)
def test_schema_error_names_missing_required_column(spark, input_dir, name):
    write_input_file(input_dir, name, nwo=["o/a"], agent=["alfa"])
    with pytest.raises(
        SchemaError, match=f"{name} lacks required column.*predicted_naics"
    ):
        Inputs(spark, input_dir).predictions.count()


@pytest.mark.parametrize(("sound", "faulty"), [("alfa", "brio"), ("brio", "alfa")])
def test_schema_error_names_part_file_missing_required_column(
    spark, input_dir, sound, faulty
):
    write_input_file(
        input_dir,
        f"predictions.parquet/agent={sound}/part.parquet",
        nwo=["o/a"],
        predicted_naics=["54"],
    )
    write_input_file(
        input_dir, f"predictions.parquet/agent={faulty}/part.parquet", nwo=["o/a"]
    )
    with pytest.raises(
        SchemaError,
        match=f"agent={faulty}/part.parquet lacks required column.*predicted_naics",
    ):
        Inputs(spark, input_dir).predictions.count()


@pytest.mark.parametrize(
    "table", ["first_use.parquet/agent=alfa", "adoption_timing/alfa_first_use.parquet"]
)
def test_part_files_with_different_schemas_are_conformed(
    spark, tmp_path, caplog, table
):
    data_dir = tmp_path / "day=1 [a b]"
    write_input_file(
        data_dir, f"{table}/new.parquet", nwo=["o/a"], first_use_date=[at("2025-01-01")]
    )
    dates = ["2025-02-01", "2025-03-01 10:00", "soon", " "]
    write_input_file(
        data_dir,
        f"{table}/old.parquet",
        repo_nwo=["o/b", "o/c", "o/d", "o/e"],
        first_claude_commit=dates,
    )
    dated_rows = [("o/a", "alfa", at("2025-01-01")), ("o/b", "alfa", at("2025-02-01"))]
    assert rows(Inputs(spark, data_dir).first_use) == dated_rows + [
        (nwo, "alfa", None) for nwo in ("o/c", "o/d", "o/e")
    ]
    assert "2 dates of alfa in" in caplog.text


def test_files_with_same_schema_are_read_from_single_path(spark, input_dir):
    repo_names = [f"o/{i:02d}" for i in range(20)]
    for i, nwo in enumerate(repo_names):
        write_input_file(
            input_dir,
            f"predictions.parquet/agent=alfa/{i}.parquet",
            nwo=[nwo],
            predicted_naics=["54"],
        )
    [layout] = discover_layouts(
        spark, str(input_dir / "predictions.parquet"), ["nwo", "agent"]
    )
    assert layout.schema.names == ["nwo", "agent"] and len(layout.paths) == 1
    assert rows(Inputs(spark, input_dir).predictions.select("nwo", "agent")) == [
        (nwo, "alfa") for nwo in repo_names
    ]


def test_files_with_conflicting_column_types_are_read_separately(spark, input_dir):
    dates = {
        "alfa/1": at("2025-01-01"),
        "alfa/2": "2025-01-02",
        "alfa/3": date(2025, 1, 3),
        "brio/1": "2025-01-04",
    }
    for name, day in dates.items():
        write_input_file(
            input_dir,
            f"first_use.parquet/agent={name}.parquet",
            nwo=[name],
            first_use_date=[day],
        )
    expected = [
        (name, name[:4], at(f"2025-01-0{day}")) for day, name in enumerate(dates, 1)
    ]
    assert rows(Inputs(spark, input_dir).first_use) == expected


@pytest.mark.parametrize(
    "column", ["nwo", "stars", "created_at", "is_public", "readme", "repo_topics"]
)
def test_schema_error_names_file_and_missing_column_of_any_type(
    spark, input_dir, column
):
    repos = [
        {"nwo": "o/a", "is_public": flag, "collected_at": at("2025-01-01")}
        for flag in (True, False, None)
    ]
    table_dir = write_tables(input_dir, files=3, repos=repos) / "repos.parquet"
    assert len(rows(Inputs(spark, input_dir).repos)) == 3
    pq.write_table(
        pq.read_table(table_dir).drop_columns(column), table_dir / "faulty.parquet"
    )
    with pytest.raises(
        SchemaError, match=rf"faulty.parquet lacks required column\(s\): {column}$"
    ), as_schema_errors():
        Inputs(spark, input_dir).repos.collect()


def test_schema_validation_reads_only_footers_of_valid_files(spark, input_dir):
    write_tables(
        input_dir,
        files=2,
        repo_commits=[commit(f"c{i}", "o/a", "2025-01-01") for i in range(4)],
    )
    for path in (input_dir / "repo_commits.parquet").iterdir():
        # Deliberately corrupt the data pages, leaving the footer intact.
        content = path.read_bytes()
        footer_size = pq.read_metadata(path).serialized_size + 8
        path.write_bytes(
            content[:4]
            + b"\xff" * (len(content) - footer_size - 4)
            + content[-footer_size:]
        )
    commits_df = Inputs(spark, input_dir).commits
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        commits_df.collect()


def test_schema_validation_preserves_column_pruning_and_predicate_pushdown(
    spark, input_dir
):
    write_tables(input_dir, files=2, repo_commits=[commit("c", "o/a", "2025-01-01")])
    projected_df = (
        Inputs(spark, input_dir).commits.where("nwo = 'o/a'").select("event_id")
    )
    scan = (
        projected_df._jdf.queryExecution().sparkPlan().collectLeaves().head().metadata()
    )
    assert [
        name for name in COMMITS.columns if f"{name}:" in scan.apply("ReadSchema")
    ] == ["event_id", "nwo"]
    assert "EqualTo(nwo,o/a)" in scan.apply("PushedFilters")


def test_reads_pandas_and_legacy_spark_parquet_files(spark, input_dir):
    input_dir.mkdir()
    predictions_pdf = pd.DataFrame(
        {"nwo": ["o/a"], "agent": "alfa", "predicted_naics": "54", "repo_topics": None},
        index=[7],
    )
    predictions_pdf.astype({"predicted_naics": "category"}).to_parquet(
        input_dir / "predictions.parquet"
    )
    first_use = pa.table(
        {"nwo": ["o/a"], "agent": ["alfa"], "first_use_date": [at("2025-03-09T02:30")]}
    )
    pq.write_table(
        first_use, input_dir / "first_use.parquet", use_deprecated_int96_timestamps=True
    )
    inputs = Inputs(spark, input_dir)
    assert rows(inputs.predictions) == [("o/a", "alfa", "54", None, None, None)]
    assert rows(inputs.first_use) == [("o/a", "alfa", at("2025-03-09T02:30"))]


def test_error_names_non_parquet_file(spark, input_dir):
    input_dir.mkdir()
    (input_dir / "repos.parquet").write_text("nwo")
    with pytest.raises(ValueError, match="repos.parquet is not a Parquet file"):
        Inputs(spark, input_dir).repos.count()


def test_partially_written_table_is_not_treated_as_empty(spark, input_dir):
    (input_dir / "first_use.parquet/_temporary").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="first_use.parquet is unfinished"):
        Inputs(spark, input_dir).first_use.count()


def test_error_names_missing_table(spark, input_dir):
    with pytest.raises(FileNotFoundError, match="repos.parquet"):
        Inputs(spark, input_dir).repos.count()


def test_first_directory_containing_table_takes_precedence(spark, tmp_path):
    new_dir = write_tables(tmp_path / "new [1]", first_use=[("o/new", "alfa")])
    old_dir = write_tables(
        tmp_path / "old", first_use=[("o/old", "alfa")], agents=AGENTS
    )
    inputs = Inputs(spark, [new_dir, old_dir])
    assert rows(inputs.first_use, "nwo") == [("o/new",)]
    assert inputs.agent_names == ["alfa", "brio", "cato"]


def test_directory_order_sets_precedence_between_deliveries_and_table(
    spark, deliveries, tmp_path
):
    ingested_dir = write_tables(
        tmp_path / "stacked", predictions=[("o/a", "cato", "92")]
    )
    assert rows(Inputs(spark, [deliveries, ingested_dir]).predictions, "agent") == [
        ("alfa",),
        ("brio",),
    ]
    assert rows(Inputs(spark, [ingested_dir, deliveries]).predictions, "agent") == [
        ("cato",)
    ]


@pytest.mark.parametrize(("scored", "unscored"), [("alfa", "brio"), ("brio", "alfa")])
def test_optional_column_is_read_where_present(spark, input_dir, scored, unscored):
    columns = {"nwo": ["o/a"], "predicted_naics": ["54"]}
    write_input_file(
        input_dir,
        f"predictions.parquet/agent={scored}/part.parquet",
        **columns,
        confidence=[0.9],
    )
    write_input_file(
        input_dir, f"predictions.parquet/agent={unscored}/part.parquet", **columns
    )
    assert dict(rows(Inputs(spark, input_dir).predictions, "agent", "confidence")) == {
        scored: 0.9,
        unscored: None,
    }


def test_numeric_agent_partition_value_is_read_as_string(spark, input_dir):
    write_input_file(
        input_dir,
        "first_use.parquet/agent=007/part.parquet",
        nwo=["o/a"],
        first_use_date=[at("2025-01-01")],
    )
    assert rows(Inputs(spark, input_dir).first_use, "agent") == [("007",)]


def test_standard_taxonomy_has_27_codes_in_20_sectors(spark, input_dir):
    inputs = Inputs(spark, input_dir)
    sector_by_code = dict(rows(inputs.sector_codes, "code", "sector"))
    assert (len(sector_by_code), len(inputs.sectors)) == (27, 20)
    assert inputs.sectors == sorted(set(sector_by_code.values()))
    assert [sector_by_code[code] for code in ("32", "45", "48")] == [
        "31-33",
        "44-45",
        "48-49",
    ]


def test_sectors_are_ordered_by_class_index_with_gaps_filled_by_code(spark, tmp_path):
    def load_sectors(**indexes):
        code_rows = [
            {"code": code, "sector": code, "class_index": index}
            for code, index in indexes.items()
        ]
        return Inputs(
            spark, write_tables(tmp_path / "".join(indexes), sector_codes=code_rows)
        ).sectors

    assert load_sectors(a=2, d=None, b=None, c=0) == ["c", "b", "a", "d"]
    with pytest.raises(ValueError, match="class_index"):
        load_sectors(a=0, b=0)


@pytest.mark.parametrize(
    ("kind", "field", "match_type", "complaint"),
    [
        ("issue", "author", "equals", "unknown kind"),
        ("commit", "title", "equals", "unknown field"),
        ("pull", "title", "regex", "unknown match_type"),
        ("pull", None, "equals", "no field"),
    ],
)
def test_invalid_rule_is_rejected(spark, input_dir, kind, field, match_type, complaint):
    write_tables(
        input_dir,
        detection_rules=[
            *RULES,
            (99, "alfa", kind, field, match_type, "x", "title", True),
        ],
    )
    with pytest.raises(RuleError, match=f"Rule 99 has {complaint}"):
        len(Inputs(spark, input_dir).rules)
