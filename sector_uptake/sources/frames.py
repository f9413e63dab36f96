"""DataFrame helpers for moving small tables between Python and Spark. Collects always enforce a row limit."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

MAX_SETTINGS_ROWS = 10_000


def as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def quoted(name: str) -> str:
    """Quote a column name with backticks so that ``select`` treats it literally, even if it contains dots."""
    return f"`{name.replace('`', '``')}`"


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which gives it a known size and avoids starting Python workers."""
    struct_type = as_struct(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def append_row(df: DataFrame, *values: Any) -> DataFrame:
    """Append a row of literals, so that a grand total is produced even for empty input."""
    return df.union(
        df.sparkSession.range(1, numPartitions=1).select(*map(F.lit, values))
    )


def collect_settings_rows(df: DataFrame, description: str) -> list[Row]:
    """Collect a manually maintained config table used to build the query plan, such as the rules or taxonomy."""
    rows = df.take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(
            f"Expected at most {MAX_SETTINGS_ROWS:,} {description}; is this the right table?"
        )
    return rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
