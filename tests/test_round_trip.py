"""Round-trip tests that convert a handwritten series document to rows and back."""

import copy
import json

import pytest

from sector_uptake.plans.publishing import deliveries_from_series, web_series_export
from tests.support import at, read_document, rows

DOCUMENT = {
    "months": ["2024-12", "2025-02"],
    "industries": [
        {
            "code": "55",
            "name": "55: Management",
            "color": "#666666",
            "values": [2, 25_002],
            "monthly": [2, 25_000],
        },
        {
            "code": "",
            "name": ": ",
            "color": "#666666",
            "values": [0, 1],
            "monthly": [0, 1],
        },
        {
            "code": " 51",
            "name": " 51:  51",
            "color": "#666666",
            "values": [1, 1],
            "monthly": [1, 0],
        },
    ],
    "total_repos": 25_004,
}


def write_web_document(data_dir, agent, **overrides):
    document = copy.deepcopy(DOCUMENT)
    for field, value in overrides.items():
        (document if field in document else document["industries"][1])[field] = value
    (data_dir / "web").mkdir(parents=True, exist_ok=True)
    (data_dir / "web" / f"{agent}_cumulative.json").write_text(
        json.dumps(document, indent=2)
    )


def test_rebuilt_rows_reproduce_original_document(
    spark, input_dir, output_dir, tmp_path, caplog
):
    write_web_document(input_dir, "alfa")
    rebuilt_df = deliveries_from_series(spark, input_dir, output_dir)
    assert rebuilt_df.distinct().count() == 25_004
    assert rows(
        rebuilt_df.filter("nwo not like '55/2025%' or nwo like '%-25000'").drop("agent")
    ) == [
        (" 51/2024-12-1", " 51", at("2024-12-01")),
        ("/2025-02-1", "", at("2025-02-01")),
        ("55/2024-12-1", "55", at("2024-12-01")),
        ("55/2024-12-2", "55", at("2024-12-01")),
        ("55/2025-02-25000", "55", at("2025-02-01")),
    ]
    assert "differs" not in caplog.text
    web_series_export(spark, output_dir, tmp_path / "again")
    assert (
        read_document(tmp_path / "again", "alfa")
        == read_document(output_dir / "round_trip", "alfa")
        == DOCUMENT
    )


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"monthly": [1]}, "is rejected: its series and months differ in length"),
        (
            {"monthly": None},
            "is rejected: its monthly counts and months differ in length",
        ),
        ({"values": [1, 1]}, "is rejected: its values aren't the running sums"),
        ({"total_repos": 7}, "is rejected: its total"),
        ({"months": ["2024-12", "2025-13"]}, "is rejected: a month or code"),
        ({"code": "55"}, "is rejected: a month or code"),
        ({"color": "#123456"}, "differs after the round trip in: industries"),
    ],
)
def test_invalid_document_is_logged_with_reason(
    spark, input_dir, caplog, changes, complaint
):
    write_web_document(input_dir, "brio", **changes)
    assert deliveries_from_series(spark, input_dir).isEmpty() == (
        "rejected" in complaint
    )
    assert f"document of brio {complaint}" in caplog.text
