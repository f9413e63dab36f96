"""Test helpers for building small input tables and comparing results."""

import csv
import json
import uuid
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from sector_uptake.sources import schemas
from sector_uptake.sources.naics import standard_code_rows

TABLES = {
    table.name: table
    for table in vars(schemas).values()
    if isinstance(table, schemas.Table)
}

# The agents, their signatures and all addresses are synthetic test data.
AGENTS = [
    ("alfa", 'Alfa, the "First"', date(2025, 1, 20)),
    ("brio", "Brio Éditeur", date(2024, 12, 31)),
    ("cato", "Cato", date(2025, 6, 1)),
]
ALFA_TRAILER = "Co-Authored-By: Alfa <kit@alfa.example>"
RULES = [
    (1, "alfa", "commit", "message", "contains", ALFA_TRAILER, "trailer", True),
    (
        2,
        "alfa",
        "commit",
        "message",
        "contains",
        "Made with [Alfa] 100%_",
        "message",
        False,
    ),
    (3, "brio", "commit", "author", "equals", "brio[bot]", "bot_author", True),
    (4, "brio", "pull", "head_branch", "prefix", "brio/", "branch", True),
    (
        5,
        "brio",
        "pull",
        "description",
        "contains",
        "Écrit par Brio",
        "description",
        False,
    ),
    (6, "cato", "pull", "title", "prefix", "[cato]", "title", True),
    (7, "cato", "pull", "author", "equals", "never-seen", "bot_author", True),
    (8, "unlisted", "commit", "message", "prefix", "it's \\auto.*", "message", True),
]
SETTINGS = {
    "agents": AGENTS,
    "detection_rules": RULES,
    "sector_codes": standard_code_rows(),
}
SECTORS = [code for code, sector, *_ in standard_code_rows() if code == sector]


def at(text):
    """Parse an ISO 8601 string into a UTC datetime, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def commit(event_id, nwo, ts, message=ALFA_TRAILER, author="dev", collected=None):
    """Build a commit row. The collection time, ``collected``, defaults to the event time, ``ts``."""
    return (event_id, nwo, ts and at(ts), author, message, at(collected or ts))


def write_tables(folder, files=1, **tables):
    """Append rows to Parquet tables in ``folder``. Each row is a dict or a tuple of the leading columns."""
    for name, table_rows in tables.items():
        schema = to_arrow_schema(TABLES[name].schema)
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in table_rows
        ]
        table_dir = Path(folder, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        for file_index in range(files):
            # Write to a hidden file, then rename it, so a running stream never reads a partial file.
            pq.write_table(
                pa.Table.from_pylist(records[file_index::files], schema),
                table_dir / ".part",
            )
            (table_dir / ".part").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return folder


def write_input_file(folder, name, **columns):
    """Write a single Parquet file with exactly the given columns."""
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def run_sql(folder, query):
    """Run a DuckDB query against the Parquet tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("set timezone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def records(table):
    """Return the rows of a Spark DataFrame or Arrow table as dicts, with timestamps in UTC."""
    return (table if isinstance(table, pa.Table) else table.toArrow()).to_pylist()


def rows(table, *columns):
    """Return the rows as sorted tuples, nulls first, optionally selecting only ``columns``."""
    projected_rows = [
        tuple(record[name] for name in columns or record) for record in records(table)
    ]
    return sorted(projected_rows, key=_sort_key)


def _sort_key(values):
    def normalize(value):
        if isinstance(value, float):
            return round(value, 6)
        return _sort_key(value) if isinstance(value, list) else value

    return [(False,) if value is None else (True, normalize(value)) for value in values]


def assert_same_rows(actual, expected):
    """Assert that both tables contain the same multiset of rows, within floating-point tolerance."""
    approx_expected = [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in rows(expected)
    ]
    assert rows(actual) == approx_expected


def read_csv(path):
    """Return the rows of a CSV file, parsed with the standard library reader."""
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def read_report(folder, name, agent):
    return read_csv(folder / name / f"{name}_{agent}.csv")


def read_document(folder, agent):
    return json.loads(
        (folder / "web" / f"{agent}_cumulative.json").read_text(encoding="utf-8")
    )


def visible_names(folder):
    return sorted(
        path.name for path in folder.iterdir() if not path.name.startswith(("_", "."))
    )


def partitions(folder):
    """Return the sorted partition values from the ``column=value`` subdirectories of ``folder``."""
    return sorted(path.name.partition("=")[2] for path in Path(folder).glob("*=*"))


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def inject_failure(monkeypatch, target, name, should_fail):
    """Patch ``target.name`` to raise ``Stopped`` when ``should_fail`` returns true for the call's arguments."""
    original = getattr(target, name)

    def wrapper(*args, **kwargs):
        if should_fail(*args, **kwargs):
            raise Stopped()
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
