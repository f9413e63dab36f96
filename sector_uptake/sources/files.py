"""File operations using the Hadoop FileSystem API, so that they work on any storage Spark supports.

Outputs are archived rather than deleted. Only a run's own scratch tables are ever removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

# By default, a file stream ignores new files whose modification time is over a week older than the latest it has seen.
EVERY_NEW_FILE = {"maxFileAge": "36500d"}


def join(folder: str, *segments: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def encode_file_name(text: str) -> str:
    """Percent-encode text for use in a file name, including a leading ``_`` or ``.`` that would hide the file."""
    return re.sub(r"^[_.]", lambda match: f"%{ord(match[0]):02X}", quote(text, safe=""))


def literal_glob(path: str) -> str:
    """Escape glob characters such as ``*``, ``[`` and ``{`` so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def get_full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, for libraries that don't use Spark's Hadoop configuration."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Like ``get_full_uri``, but without percent-encoding, as a Spark SQL ``LOCATION`` clause expects."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def to_stream_glob(spark: SparkSession, path: str) -> str:
    """Convert a path for the file stream source, which accepts a directory or glob but not a single file."""
    parent, name = literal_glob(path).rsplit("/", 1)
    return join(parent, name if is_folder(spark, path) else f"{{{name}}}")


def is_incomplete_write(spark: SparkSession, path: str) -> bool:
    """Return whether Spark started writing to this directory but has not committed."""
    write_started = is_folder(spark, path) and exists(spark, join(path, "_temporary"))
    return write_started and not exists(spark, join(path, "_SUCCESS"))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_visible_paths(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of a directory's direct children, excluding hidden entries that Spark ignores."""
    return [
        join(folder, name)
        for name in list_names(spark, folder)
        if not name.startswith(("_", "."))
    ]


def iter_data_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Recursively yield the non-hidden files under ``path``, or ``path`` itself if it is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        yield path
        return
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        if not name.startswith(("_", ".")):
            yield from iter_data_files(spark, join(path, name))


def list_file_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Return each data file's ``path``, ``length`` and ``modificationTime`` using Spark's parallel file listing."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(literal_glob(path)).drop("content")


def get_total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of file count, size and modification time, used to detect overwrites and appends."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{summary.getFileCount()} files, {summary.getLength()} bytes, changed {modified_at}"


def create_marker(spark: SparkSession, path: str) -> None:
    """Atomically create an empty marker file. Fails if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def copy(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _get_fs_and_path(spark, source)
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        fs,
        source_path,
        *_get_fs_and_path(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def move_over(spark: SparkSession, source: str, target: str) -> None:
    """Atomically rename a file, overwriting any existing target. Readers see either the old file or the new one."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        # HDFS only supports rename with overwrite through the FileContext API.
        rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
        file_context_cls.getFileContext(fs.getUri(), fs.getConf()).rename(
            source_path, target_path, options
        )


def remove_at_exit(spark: SparkSession, scratch_folder: str) -> None:
    """Schedule a scratch directory created by this run for deletion when the application exits."""
    fs, hadoop_path = _get_fs_and_path(spark, scratch_folder)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def scratch_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a temporary directory and delete it on exit. The path must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise FileExistsError(f"Could not make a new folder {path}")
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
