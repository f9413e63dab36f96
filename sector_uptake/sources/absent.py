"""Detect files with missing columns during a Spark scan.

Spark reads a missing column as null unless it has a default. Each required column therefore defaults to a *sentinel*
that never occurs in real data, and a row containing it identifies the invalid file. Three checks are available:

- ``search`` validates eagerly. Sentinels sort above all real values, so Parquet statistics let Spark skip valid files.
- ``with_missing_column_guards`` validates a column lazily on read, at no cost to jobs that don't read it. This suits
  long strings and arrays, which have no statistics.
- ``fail_on_missing_columns`` validates every column of every row. This suits streams, whose future files can't be
  validated up front.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_, or_

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

# Maps each required column to its accepted source column names (aliases).
ColumnSources = Mapping[str, Sequence[str]]

_EXISTS_DEFAULT_KEY = "EXISTS_DEFAULT"
# SQL literals keyed by storage type. Nanosecond timestamps are read as long.
_SENTINELS = {
    "string": "'\U0010ffffabsent\uffff'",
    "timestamp": "timestamp'9999-12-30 01:02:03.456789Z'",
    "timestamp_ntz": "timestamp_ntz'9999-12-30 01:02:03.456789'",
    "date": "date'9999-12-30'",
    "bigint": "9123456789123456789L",
    "int": "2123456789",
    "smallint": "32123S",
    "tinyint": "123Y",
    "double": "1.23456789E308D",
    "float": "1.234567E38F",
}


class SchemaError(ValueError):
    """Raised when an input is missing a column required by the data dictionary."""

    @classmethod
    def of(cls, source: str, missing_columns: str) -> SchemaError:
        return cls(f"{source} lacks required column(s): {missing_columns}")


def with_sentinel_defaults(schema: StructType, columns: Collection[str]) -> StructType:
    """Return a read schema in which the given columns default to sentinel values."""
    return with_defaults(
        schema,
        {
            field.name: _get_sentinel(field.dataType)
            for field in schema
            if field.name in columns
        },
    )


def with_defaults(schema: StructType, defaults: Mapping[str, str | None]) -> StructType:
    """Return a read schema that fills columns missing from a file with the given SQL literals."""
    metadata = {
        name: {_EXISTS_DEFAULT_KEY: literal}
        for name, literal in defaults.items()
        if literal
    }
    return StructType(
        [
            StructField(field.name, field.dataType, metadata=metadata.get(field.name))
            for field in schema
        ]
    )


def search(df: DataFrame, sources: ColumnSources) -> None:
    """Raise ``SchemaError`` if a file has none of a required column's aliases. Requires sentinel defaults."""
    if is_missing := _build_missing_conditions(df, sources):
        invalid_df = df.filter(reduce(or_, is_missing.values()))
        if violation := invalid_df.agg(
            F.min(F.struct("_metadata.file_path", _format_missing_columns(is_missing)))
        ).first()[0]:
            raise SchemaError.of(*violation)


def check_boolean_column(
    default_true_df: DataFrame, default_false_df: DataFrame, column: str
) -> None:
    """Raise ``SchemaError`` if a file is missing a boolean column.

    Booleans have no spare value for a sentinel, so compare per-file counts under true and false defaults instead.
    """
    file_col = F.col("_metadata.file_path").alias("file")
    true_counts = [
        df.groupBy(file_col).agg(F.count_if(column))
        for df in (default_true_df, default_false_df)
    ]
    if (
        invalid_file := true_counts[0]
        .subtract(true_counts[1])
        .agg(F.min("file"))
        .first()[0]
    ):
        raise SchemaError.of(invalid_file, column)


def with_missing_column_guards(df: DataFrame) -> DataFrame:
    """Guard columns that have sentinel defaults so that reading a missing one fails with the file path."""
    is_missing = _build_missing_conditions(df, {name: [name] for name in df.columns})

    def guard_column(name: str) -> Column:
        return (
            F.when(is_missing[name], F.raise_error(_format_schema_error(F.lit(name))))
            .otherwise(F.col(name))
            .alias(name)
        )

    return (
        df.select(
            *(guard_column(name) if name in is_missing else name for name in df.columns)
        )
        if is_missing
        else df
    )


def fail_on_missing_columns(df: DataFrame, sources: ColumnSources) -> DataFrame:
    """Add a per-row assertion that reports the file path and all missing columns. Requires sentinel defaults."""
    missing_columns = _format_missing_columns(_build_missing_conditions(df, sources))
    validated_df = df.filter(
        F.assert_true(
            missing_columns == "", _format_schema_error(missing_columns)
        ).isNull()
    )
    # Sentinels are expected in aliases that a file doesn't use, so replace them with null.
    is_unused = _build_missing_conditions(
        df,
        {
            name: [name]
            for names in sources.values()
            if len(names) > 1
            for name in names
        },
    )
    columns = {
        name: (
            F.when(~is_unused[name], F.col(name)) if name in is_unused else F.col(name)
        )
        for name in df.columns
    }
    return validated_df.select(
        *(column.alias(name, metadata={}) for name, column in columns.items())
    )


@contextmanager
def as_schema_errors() -> Iterator[None]:
    """Re-raise schema failures from tasks as ``SchemaError``, since Spark only reports them in its exception text."""
    try:
        yield
    except PySparkException as exc:
        if match := re.search(rf"\b{SchemaError.__name__}: (.*)", str(exc)):
            raise SchemaError(match[1]) from exc
        raise


def _get_sentinel(data_type: DataType) -> str | None:
    if isinstance(data_type, ArrayType):
        element_sentinel = _get_sentinel(data_type.elementType)
        return element_sentinel and f"array({element_sentinel})"
    return _SENTINELS.get(data_type.simpleString())


def _build_missing_conditions(
    df: DataFrame, sources: ColumnSources
) -> dict[str, Column]:
    sentinels = {
        field.name: field.metadata[_EXISTS_DEFAULT_KEY]
        for field in df.schema
        if _EXISTS_DEFAULT_KEY in field.metadata
    }
    return {
        column: reduce(and_, (F.col(name) == F.expr(sentinels[name]) for name in names))
        for column, names in sources.items()
        if sentinels.keys() >= set(names)
    }


def _format_missing_columns(is_missing: Mapping[str, Column]) -> Column:
    return F.concat_ws(
        ", ", *(F.when(condition, name) for name, condition in is_missing.items())
    )


def _format_schema_error(missing_columns: Column) -> Column:
    # Streaming exceptions include the query plan, so the plan text must not match the ``as_schema_errors`` pattern.
    template = "%s: %s lacks required column(s): %s\n"
    return F.format_string(
        template, F.lit(SchemaError.__name__), "_metadata.file_path", missing_columns
    )
