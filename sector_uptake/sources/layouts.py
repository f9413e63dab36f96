"""Discover the physical column names and types of a Parquet table using Spark's schema merging.

Schema merging reads the footers on the executors and returns a single schema regardless of the number of files. It
can't identify which file is missing a column; the ``absent`` module handles that.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from sector_uptake.sources import files

# Without these settings, Spark rejects the nanosecond timestamps and all-null columns that pandas writes.
# They are never reset, since other threads may be opening tables concurrently and no other read is affected.
PANDAS_SETTINGS = {
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    "spark.sql.parquet.reader.respectUnknownTypeAnnotation.enabled": "true",
}


class Layout(NamedTuple):
    """A group of files or directories with a compatible schema. ``home`` is the table's base path."""

    home: str
    schema: StructType
    paths: Sequence[str]
    first_file: str

    @property
    def is_one_file(self) -> bool:
        return list(self.paths) == [self.first_file]

    def scan(self, spark: SparkSession, schema: StructType) -> DataFrame:
        reader = spark.read.schema(schema)
        if list(self.paths) != [self.home]:
            reader = reader.option("basePath", self.home)
        return reader.parquet(*map(files.literal_glob, self.paths))


def discover_layouts(
    spark: SparkSession,
    path: str,
    columns: Collection[str],
    file_paths: Sequence[str] | None = None,
) -> list[Layout]:
    """Return the layouts of ``columns`` in the table at ``path``, optionally restricted to ``file_paths``.

    A full table has a single layout pointing at ``path`` unless its files have conflicting column types. Partition
    directories such as ``agent=x`` are treated as string columns. A table with no files has no layouts.
    """
    read_all = file_paths is None or (file_paths and not files.is_folder(spark, path))
    groups, first_files = defaultdict(list), {}
    for schema, paths, first_file in _group_by_compatible_schema(
        spark, [path] if read_all else sorted(file_paths)
    ):
        partition_cols = _parse_partition_columns(first_file, path)
        types = {column.name: column.dataType for column in schema} | dict.fromkeys(
            partition_cols, StringType()
        )
        key = (
            tuple((name, types[name]) for name in columns if name in types),
            partition_cols,
        )
        groups[key] += paths
        first_files.setdefault(key, first_file)
    return [
        Layout(
            path,
            StructType([StructField(*column) for column in key[0]]),
            paths,
            first_files[key],
        )
        for key, paths in groups.items()
    ]


def _group_by_compatible_schema(
    spark: SparkSession, paths: Sequence[str]
) -> Iterator[tuple[StructType, Sequence[str], str]]:
    """Yield ``(schema, paths, first_file)`` groups, bisecting paths or directory contents only on a schema conflict."""
    first_file = next(
        (file for path in paths for file in files.iter_data_files(spark, path)), None
    )
    if first_file is None:
        return
    if paths == [first_file]:
        yield _read_file_schema(
            spark, first_file, files.get_fingerprint(spark, first_file)
        ), paths, first_file
    elif (merged_schema := _try_merge_schemas(spark, paths)) is not None:
        yield merged_schema, paths, first_file
    else:
        subpaths = (
            paths if len(paths) > 1 else files.list_visible_paths(spark, paths[0])
        )
        for half in (subpaths[: len(subpaths) // 2], subpaths[len(subpaths) // 2 :]):
            yield from _group_by_compatible_schema(spark, half)


@lru_cache(maxsize=64)
def _read_file_schema(spark: SparkSession, file: str, version: str) -> StructType:
    """Read a file's schema, cached per ``version`` because nearly every job opens the same few reference tables."""
    return _try_merge_schemas(spark, [file])


def _try_merge_schemas(spark: SparkSession, paths: Sequence[str]) -> StructType | None:
    for setting in PANDAS_SETTINGS.items():
        spark.conf.set(*setting)
    reader = spark.read.options(mergeSchema=True, recursiveFileLookup=True)
    try:
        return reader.parquet(*map(files.literal_glob, paths)).schema
    except (Py4JJavaError, PySparkException) as exc:
        if "CANNOT_MERGE_SCHEMAS" in str(
            exc
        ) or "CANNOT_MERGE_INCOMPATIBLE_DATA_TYPE" in str(exc):
            return None
        if non_parquet_match := re.search(
            r"(\w+:/[^:\n]*) is not a Parquet file", str(exc)
        ):
            raise ValueError(
                f"{unquote(non_parquet_match[1])} is not a Parquet file"
            ) from exc
        raise


def _parse_partition_columns(file: str, path: str) -> tuple[str, ...]:
    relative_path = f"{file}/".rpartition(f"/{path.rpartition('/')[2]}/")[2]
    return tuple(re.findall(r"(?:^|/)(\w+)=", relative_path))
