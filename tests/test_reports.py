"""Tests for reports, charts and series documents, using a dataset small enough to verify by hand."""

import json
import logging
import math

import pytest

from sector_uptake import cli
from sector_uptake.operators import series
from sector_uptake.plans import publishing, reports
from sector_uptake.sources.documents import read_documents
from tests.support import (
    AGENTS,
    at,
    partitions,
    read_csv,
    read_document,
    read_report,
    rows,
    visible_names,
    write_tables,
)

FIRST_USE = [
    ("o/a", "alfa", at("2025-01-31T23:30:00-02:00")),
    ("o/b", "alfa", at("2025-01-01")),
    ("o/c", "alfa", at("2025-04-10T12:00")),
    ("o/d", "alfa", None),
    ("o/e", "alfa", at("2025-04-30T23:59:59")),
    ("o/f", "alfa", at("2025-01-15")),
    ("o/h", "alfa", at("2025-02-10")),
    (None, "brio", at("2025-06-01")),
    ("o/a", "cato", at("2025-06-01")),
    ("o/a", "unlisted", at("2025-06-01")),
]
PREDICTIONS = [
    ("o/a", "alfa", "54", 0.9),
    ("o/b", "alfa", "51", 0.95),
    ("o/c", "alfa", "54", 0.8),
    ("o/d", "alfa", "51", 0.7),
    ("o/e", "alfa", None, math.nan),
    ("o/g", "alfa", "55", 0.45),
    ("o/h", "alfa", "31-33", 0.75),
    ("o/h", "alfa", "31-33", 0.75),
    *[(None, "brio", "55")] * 15,
    (None, "brio", " 51"),
    ("o/a", "unlisted", "54", 0.5),
]


@pytest.fixture
def study(input_dir):
    return write_tables(
        input_dir, first_use=FIRST_USE, predictions=PREDICTIONS, agents=AGENTS
    )


def test_summary_writes_all_four_reports(spark, study, output_dir, caplog):
    overview_df = reports.summary_reports_job(spark, study, output_dir)

    header, *csv_rows = read_csv(output_dir / "overview.csv")
    assert header[:4] == [
        "Agent",
        "Repos with Predictions",
        "Repos with First Use",
        "Merged Repos",
    ]
    assert header[4:] == ["Date Range", "Top Industry", "Top Industry %"]
    assert csv_rows == [
        [
            'Alfa, the "First"',
            "8",
            "7",
            "7",
            "2025-01 to 2025-04",
            "31-33 (Manufacturing...)",
            "33.3%",
        ],
        [
            "Brio Éditeur",
            "16",
            "1",
            "16",
            "2025-06 to 2025-06",
            "55 (Management of Compan...)",
            "93.8%",
        ],
    ]
    assert [list(map(str, row[1:])) for row in rows(overview_df)] == csv_rows
    assert read_report(output_dir, "industry_breakdown", "alfa") == [
        ["NAICS Code", "Industry", "Repo Count", "Percentage"],
        ["31-33", "Manufacturing", "2", "33.3%"],
        ["51", "Information", "2", "33.3%"],
        ["54", "Professional, Scientific, and Technical Services", "2", "33.3%"],
    ]
    assert read_report(output_dir, "industry_breakdown", "brio")[2] == [
        " 51",
        "Unknown",
        "1",
        "6.2%",
    ]
    assert read_report(output_dir, "monthly_adoption", "alfa") == [
        ["month", "new_repos", "cumulative_repos"],
        ["2025-01", "1", "1"],
        ["2025-02", "3", "4"],
        ["2025-04", "2", "6"],
    ]
    header, stats = read_report(output_dir, "confidence_stats", "alfa")
    assert header[:5] == [
        "Mean Confidence",
        "Median Confidence",
        "Std Confidence",
        "Min Confidence",
        "Max Confidence",
    ]
    assert header[5:] == ["Repos > 0.9 conf", "Repos > 0.8 conf", "Repos > 0.7 conf"]
    assert list(map(float, stats)) == pytest.approx(
        [0.757143, 0.75, 0.161835, 0.45, 0.95, 1, 2, 5], abs=1e-6
    )
    assert visible_names(output_dir / "monthly_adoption") == [
        "monthly_adoption_alfa.csv",
        "monthly_adoption_brio.csv",
    ]
    assert visible_names(output_dir / "confidence_stats") == [
        "confidence_stats_alfa.csv"
    ]
    assert "No predictions for cato" in caplog.text
    assert "No confidences for brio" in caplog.text


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (reports.industry_breakdown_report, "industry_breakdown"),
        (reports.monthly_adoption_report, "monthly_adoption"),
        (reports.confidence_stats_report, "confidence_stats"),
        (publishing.adoption_chart_job, "charts.parquet"),
        (publishing.web_series_export, "web"),
    ],
)
def test_job_overwrites_previous_output(spark, input_dir, output_dir, job, folder):
    for stale_dir in ("agent=gone", "_temporary"):
        (output_dir / folder / stale_dir).mkdir(parents=True)
    job(
        spark,
        write_tables(input_dir, first_use=FIRST_USE[:1], predictions=PREDICTIONS[:1]),
        output_dir,
    )
    [name] = visible_names(output_dir / folder)
    assert "alfa" in name
    assert not (output_dir / folder / "_temporary").exists()


@pytest.mark.parametrize(("top", "last_layer"), [(2, "Other"), (3, "51: Information")])
def test_charts_add_other_layer_only_for_industries_outside_top_n(
    spark, study, output_dir, caplog, top, last_layer
):
    caplog.set_level(logging.INFO, "sector_uptake")
    layers_df = publishing.adoption_chart_job(spark, study, output_dir, top=top).filter(
        "agent = 'alfa'"
    )
    assert [
        (label, new_repos)
        for _, _, label, new_repos in rows(
            layers_df, "rank", "month_start", "label", "new_repos"
        )
    ] == [
        *[("31-33: Manufacturing", new_repos) for new_repos in (0, 2, 0)],
        *[("54: Professional Services", new_repos) for new_repos in (0, 1, 1)],
        *[(last_layer, new_repos) for new_repos in (1, 0, 0)],
    ]
    assert (
        "alfa: 5 repositories, 2025-01 to 2025-04; largest industries: 31-33 (Manufacturing) 2, 54"
        in caplog.text
    )


def test_documents_nest_aligned_series_in_rank_order(spark, study, output_dir, caplog):
    publishing.web_series_export(spark, study, output_dir)

    def make_series(code, label, color, values, monthly):
        return {
            "code": code,
            "name": f"{code}: {label}",
            "color": color,
            "values": values,
            "monthly": monthly,
        }

    assert read_document(output_dir, "alfa") == {
        "months": ["2025-01", "2025-02", "2025-04"],
        "industries": [
            make_series("31-33", "Manufacturing", "#8B4513", [0, 2, 2], [0, 2, 0]),
            make_series("54", "Professional Services", "#2E86AB", [0, 1, 2], [0, 1, 1]),
            make_series("51", "Information", "#A23B72", [1, 1, 1], [1, 0, 0]),
        ],
        "total_repos": 5,
    }
    assert read_document(output_dir, "brio")["industries"] == [
        make_series("55", "Management", "#666666", [15], [15]),
        make_series(" 51", " 51", "#666666", [1], [1]),
    ]
    assert "No adoptions for cato" in caplog.text


def test_published_documents_can_be_filtered_by_confidence_and_read_back(
    spark, study, output_dir, caplog
):
    publishing.web_series_export(spark, study, output_dir, confidence_above=0.8)
    headline_df = publishing.dashboard_headline(
        spark, study, documents_dir=output_dir / "web"
    )
    assert rows(headline_df) == [("alfa", 2, "2", 2, 2, "51")]
    assert "The series document of brio is missing" in caplog.text


def test_special_agent_names_round_trip_through_file_names(
    spark, input_dir, output_dir
):
    agents = sorted(["_hidden", "a/b: 100% [é]+*", "007"])
    first_use = [("o/a", agent, at("2025-01-01")) for agent in agents]
    write_tables(
        input_dir,
        first_use=first_use,
        predictions=[("o/a", agent, "54") for agent in agents],
    )
    assert rows(
        publishing.dashboard_headline(spark, input_dir, output_dir), "agent"
    ) == [(agent,) for agent in agents]


def test_read_documents_parses_multiline_json_and_logs_invalid_documents(
    spark, tmp_path, caplog
):
    def make_json(values):
        industries = [
            {"code": "51", "values": [1, 250]},
            {"code": "54", "values": values},
        ]
        return json.dumps(
            {
                "months": ["2025-01", "2025-03"],
                "industries": industries,
                "total_repos": 1250,
            },
            indent=2,
        )

    # The malformed documents are synthetic test data.
    json_by_agent = {
        "sound": make_json([0, 1000]),
        "ragged": make_json([1000]),
        "cut": make_json([0, 1000])[:90],
        "blank": "",
    }
    for agent, content in json_by_agent.items():
        (tmp_path / f"{agent}_cumulative.json").write_text(content)

    documents_df = read_documents(spark, tmp_path, [*json_by_agent, "absent"])

    assert rows(series.compute_headline_metrics(documents_df)) == [
        ("sound", 1250, "1.3K", 2, 2, "54")
    ]
    assert rows(series.truncate_at_month(documents_df, "2025-02")) == [
        ("sound", "51", "2025-01", 0, 1),
        ("sound", "54", "2025-01", 0, 0),
    ]
    assert (
        "of ragged is rejected: its series and months differ in length" in caplog.text
    )
    assert "of cut is rejected: it is unreadable" in caplog.text
    assert "of absent is missing" in caplog.text
    assert "of blank is" in caplog.text


@pytest.fixture
def run_command(spark, study, output_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda job, *options: cli.main(
        [job, "--input", str(study), "--output", str(output_dir), *options]
    )


def test_cli_runs_write_job_with_options(run_command, output_dir, capsys):
    run_command("adoption_chart_job", "--top", "1")
    assert partitions(output_dir / "charts.parquet") == ["alfa", "brio"]
    assert "Other" in capsys.readouterr().out


def test_cli_saves_result_of_read_only_job(spark, run_command, output_dir):
    run_command("recent_months", "--months", "1", "--show", "0")
    stored_df = spark.read.parquet(str(output_dir / "recent_months.parquet"))
    assert rows(stored_df.filter("agent = 'alfa'")) == [("alfa", "2025-04", 1, 2, 6)]


def test_cli_reports_missing_table_and_exits(run_command):
    with pytest.raises(SystemExit, match="fork_families: No repo_commits.parquet"):
        run_command("fork_families")


def test_cli_exposes_every_job_as_a_command():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.get_jobs())
    options = cli.build_parser().parse_args(
        ["first_use_job", "--input", "a", "b", "--output", "c", "--end", "2025-06-01"]
    )
    assert (options.input, options.end.month) == (["a", "b"], 6)
