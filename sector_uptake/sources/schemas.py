"""Input table schemas, and the logic to validate and conform source files to them."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sector_uptake.functions.dates import to_utc_timestamp
from sector_uptake.sources import absent, files
from sector_uptake.sources.absent import SchemaError
from sector_uptake.sources.frames import create_local_df, union_all
from sector_uptake.sources.layouts import Layout, discover_layouts

logger = logging.getLogger(__name__)

TEXT = StringType()
TEXT_LIST = ArrayType(TEXT)
INSTANT = TimestampType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
# Large string and array columns, for which Parquet stores no statistics.
BULKY_COLUMNS = (
    "message",
    "description",
    "readme",
    "repo_description",
    "repo_topics",
    "logits",
)


@dataclass(frozen=True)
class Table:
    """An input table definition: column types, optional columns and legacy column names."""

    name: str
    columns: Mapping[str, DataType]
    optional: tuple[str, ...] = ()
    old_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )

    def path_in(self, folder: str) -> str:
        return files.join(folder, f"{self.name}.parquet")

    def layouts(
        self, spark: SparkSession, path: str, only: Sequence[str] | None = None
    ) -> list[Layout]:
        """Discover the physical names and types of the declared columns in the files at ``path``."""
        return discover_layouts(
            spark, path, [*self.columns, *self.old_names.values()], only
        )

    def load(
        self,
        spark: SparkSession,
        path: str,
        only: Sequence[str] | None = None,
        **constants: str,
    ) -> Loaded:
        """Load the table at ``path``, or just the files listed in ``only``, adding ``constants`` as literal columns.

        A missing required column raises an error naming the file. Validation is eager, except that a bulky column
        present in other files is checked at read time. A directory with no files loads as an empty table.
        """
        parts = []
        literal_cols = {name: F.lit(value) for name, value in constants.items()}
        for layout in self.layouts(spark, path, only):
            deferred_cols = self.check(spark, layout, *constants)
            df = absent.with_missing_column_guards(
                layout.scan(
                    spark, absent.with_sentinel_defaults(layout.schema, deferred_cols)
                )
            )
            parts.append(df.withColumns(literal_cols) if literal_cols else df)
        return Loaded(self, path, parts or [create_local_df(spark, [], self.schema)])

    def check(self, spark: SparkSession, layout: Layout, *given: str) -> list[str]:
        """Raise if a file lacks a required column not in ``given``. Return the bulky columns to check at read time."""
        required = self.required_sources(
            [*layout.schema.names, *given], layout.first_file
        )
        if layout.is_one_file:
            return []
        eager_cols = {
            name: names
            for name, names in required.items()
            if name not in (*BULKY_COLUMNS, *given)
        }
        absent.search(
            layout.scan(
                spark, absent.with_sentinel_defaults(layout.schema, layout.schema.names)
            ),
            eager_cols,
        )
        for bool_col in (
            col.name
            for col in layout.schema
            if col.name in eager_cols and col.dataType == FLAG
        ):
            probe_schemas = (
                absent.with_defaults(layout.schema, {bool_col: default})
                for default in ("true", "false")
            )
            absent.check_boolean_column(
                *(layout.scan(spark, schema) for schema in probe_schemas), bool_col
            )
        return [name for name in required if name in BULKY_COLUMNS]

    def sources(self, stored: Sequence[str], origin: str = "") -> dict[str, list[str]]:
        """Map each declared column to its source columns in ``stored``. Raise if a required column is missing."""
        mapping = {
            name: [col for col in (name, self.old_names.get(name)) if col in stored]
            for name in self.columns
        }
        if missing := [
            name
            for name, source_cols in mapping.items()
            if not source_cols and name not in self.optional
        ]:
            raise SchemaError.of(origin or self.name, ", ".join(missing))
        return {
            name: source_cols for name, source_cols in mapping.items() if source_cols
        }

    def required_sources(
        self, stored: Sequence[str], origin: str = ""
    ) -> dict[str, list[str]]:
        return {
            name: cols
            for name, cols in self.sources(stored, origin).items()
            if name not in self.optional
        }

    def values(self, stored: StructType) -> dict[str, Column]:
        """Build an expression per declared column that casts and coalesces its current and legacy source columns."""
        sources = self.sources(stored.names)

        def resolve_column(name: str, target_type: DataType) -> Column:
            casts = [
                _cast_column(source, stored[source].dataType, target_type)
                for source in sources.get(name, [])
            ]
            return (
                F.coalesce(*casts)
                if len(casts) > 1
                else next(iter(casts), F.lit(None).cast(target_type))
            )

        return {
            name: resolve_column(name, target_type)
            for name, target_type in self.columns.items()
        }

    def conform(self, df: DataFrame, *extra_cols: Column) -> DataFrame:
        """Conform ``df`` to the declared schema and append ``extra_cols``. Missing optional columns become null."""
        if [(column.name, column.dataType) for column in df.schema] == list(
            self.columns.items()
        ) and not extra_cols:
            return df
        return df.select(
            *(expr.alias(name) for name, expr in self.values(df.schema).items()),
            *extra_cols,
        )


@dataclass(frozen=True)
class Loaded:
    """A table's raw data, with one DataFrame per layout."""

    table: Table
    path: str
    parts: Sequence[DataFrame]

    @property
    def rows(self) -> DataFrame:
        return union_all(map(self.table.conform, self.parts))

    @property
    def stored_columns(self) -> list[str]:
        return sorted({name for part in self.parts for name in part.columns})

    def with_raw_dates(self) -> DataFrame:
        """Return the rows with ``raw_date`` set to any non-blank date string that failed to parse, otherwise null."""
        return union_all(map(self._with_raw_date, self.parts))

    def unreadable_dates(self) -> list[DataFrame]:
        """Return the rows with unparseable dates from each part that stores dates as strings."""
        return [
            self._with_raw_date(df).filter("raw_date is not null")
            for df in self.parts
            if self._text_dates(df)
        ]

    def reported(self) -> DataFrame:
        """Return the conformed rows after logging a warning with the count of unparseable dates set to null."""
        self.warn_of_unreadable_dates()
        return self.rows

    def warn_of_unreadable_dates(self) -> None:
        if invalid_dfs := self.unreadable_dates():
            group_key = (
                F.col("agent")
                if "agent" in self.table.columns
                else F.lit(self.table.name)
            )
            for name, count in (
                union_all(invalid_dfs).groupBy(group_key).count().toLocalIterator()
            ):
                logger.warning(
                    "%d dates of %s in %s are unreadable and count as missing",
                    count,
                    name,
                    self.path,
                )

    def _text_dates(self, part: DataFrame) -> list[tuple[str, str]]:
        return [
            (name, source)
            for name, sources in self.table.sources(part.columns).items()
            for source in sources
            if self.table.columns[name] == INSTANT
            and part.schema[source].dataType == TEXT
        ]

    def _with_raw_date(self, part: DataFrame) -> DataFrame:
        exprs = self.table.values(part.schema)
        raw_dates = [
            F.when(exprs[name].isNull() & (F.trim(c) != ""), F.col(c))
            for name, c in self._text_dates(part)
        ]
        return self.table.conform(
            part, F.coalesce(*raw_dates, F.lit(None).cast(TEXT)).alias("raw_date")
        )


def _cast_column(name: str, source_type: DataType, target_type: DataType) -> Column:
    if source_type == NullType():
        return F.lit(None).cast(target_type)
    column = F.col(name)
    if source_type == target_type:
        return column
    if target_type == INSTANT:
        return to_utc_timestamp(column, source_type)
    if isinstance(source_type, FloatType):
        # Cast via string: widening a 32-bit 0.8 directly gives 0.80000001, which compares greater than 0.8.
        return column.cast(TEXT).cast(target_type)
    return column.cast(target_type)


AGENTS = Table(
    "agents",
    {"agent": TEXT, "display_name": TEXT, "launched_on": DateType()},
    ("launched_on",),
)
DETECTION_RULES = Table(
    "detection_rules",
    {
        "rule_id": LONG,
        "agent": TEXT,
        "kind": TEXT,
        "field": TEXT,
        "match_type": TEXT,
        "pattern": TEXT,
        "signal": TEXT,
        "sets_first_use": FLAG,
    },
)
SECTOR_CODES = Table(
    "sector_codes",
    {
        "code": TEXT,
        "sector": TEXT,
        "description": TEXT,
        "report_label": TEXT,
        "short_label": TEXT,
        "chart_label": TEXT,
        "color": TEXT,
        "class_index": IntegerType(),
    },
)
REPOS = Table(
    "repos",
    {
        "nwo": TEXT,
        "repo_description": TEXT,
        "repo_topics": TEXT_LIST,
        "language": TEXT,
        "created_at": INSTANT,
        "stars": LONG,
        "readme": TEXT,
        "is_public": FLAG,
        "collected_at": INSTANT,
    },
)
COMMITS = Table(
    "repo_commits",
    {
        "event_id": TEXT,
        "nwo": TEXT,
        "ts": INSTANT,
        "author": TEXT,
        "message": TEXT,
        "collected_at": INSTANT,
    },
)
PULLS = Table(
    "pull_requests",
    {
        "event_id": TEXT,
        "nwo": TEXT,
        "ts": INSTANT,
        "author": TEXT,
        "title": TEXT,
        "description": TEXT,
        "head_branch": TEXT,
        "collected_at": INSTANT,
    },
)
FIRST_USE = Table(
    "first_use",
    {"nwo": TEXT, "agent": TEXT, "first_use_date": INSTANT},
    old_names={"nwo": "repo_nwo", "first_use_date": "first_claude_commit"},
)
LEGACY_FIRST_USE = Table(
    "legacy_first_use", {"repo_nwo": TEXT, "agent": TEXT, "first_claude_commit": TEXT}
)
PREDICTIONS = Table(
    "predictions",
    {
        "nwo": TEXT,
        "agent": TEXT,
        "predicted_naics": TEXT,
        "confidence": DOUBLE,
        "repo_description": TEXT,
        "repo_topics": TEXT_LIST,
    },
    ("confidence", "repo_description", "repo_topics"),
)
SECTOR_SCORES = Table("sector_scores", {"nwo": TEXT, "logits": ArrayType(DOUBLE)})
SECTOR_LABELS = Table(
    "sector_labels", {"nwo": TEXT, "true_naics": TEXT, "label_set": TEXT}
)
DETECTION_AUDITS = Table(
    "detection_audits",
    {
        "audit_id": LONG,
        "agent": TEXT,
        "kind": TEXT,
        "nwo": TEXT,
        "event_id": TEXT,
        "confirmed": FLAG,
    },
)
EVENT_CHANGES = Table(
    "event_changes",
    {
        "event_id": TEXT,
        "files_changed": LONG,
        "test_files": LONG,
        "lines_added": LONG,
        "comment_lines": LONG,
        "lines_deleted": LONG,
        "first_comment": TEXT,
    },
)
AUTHOR_SURVEY = Table("author_survey", {"event_id": TEXT, "used_agent": FLAG})
